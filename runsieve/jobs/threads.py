"""Run a job's independent steps concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run the steps in a thread pool and return their results in order.

    Concurrency keeps executors busy during stages with few tasks. Steps start in order and inherit
    the caller's job tags and scratch scope. The first failure is raised only after all steps have
    finished, so none is still writing when the caller cleans up.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
