"""Cancel Spark jobs that exceed a timeout."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_TIMEOUT_SECONDS = 120.0

_CANCEL_INTERVAL_SECONDS = 0.2

_WHOLE_STAGE_CODEGEN_KEY = "spark.sql.codegen.wholeStage"

# Time limits may overlap, so they are reference-counted per session: the first to enter disables
# codegen and the last to exit restores the setting.
_CODEGEN_LOCK = threading.Lock()
_active_limit_counts: Counter[SparkSession] = Counter()
_saved_codegen_settings: dict[SparkSession, str | None] = {}


@contextmanager
def _disable_whole_stage_codegen(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen, whose generated loops can miss a cancellation.

    A ``range`` under a union never detects it: the job fails, but its tasks hold their cores
    indefinitely.
    """
    with _CODEGEN_LOCK:
        if not _active_limit_counts[spark]:
            _saved_codegen_settings[spark] = spark.conf.get(
                _WHOLE_STAGE_CODEGEN_KEY, None
            )
            spark.conf.set(_WHOLE_STAGE_CODEGEN_KEY, "false")
        _active_limit_counts[spark] += 1
    try:
        yield
    finally:
        with _CODEGEN_LOCK:
            _active_limit_counts[spark] -= 1
            if not _active_limit_counts[spark]:
                del _active_limit_counts[spark]
                if (saved_setting := _saved_codegen_settings.pop(spark)) is None:
                    spark.conf.unset(_WHOLE_STAGE_CODEGEN_KEY)
                else:
                    spark.conf.set(_WHOLE_STAGE_CODEGEN_KEY, saved_setting)


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None = None) -> Iterator[None]:
    """Cancel the jobs this thread starts in the block once ``seconds`` have elapsed.

    The block then raises ``TimeoutError``. Other threads' jobs keep running. Whole-stage codegen
    is disabled for the session while the block runs, which is slower but does not change results.

    A cancelled task stops when it next reads a row. For code that never does, such as an infinite
    loop in a JVM function, configure ``spark.task.reaper`` on the cluster.
    """
    seconds = DEFAULT_TIMEOUT_SECONDS if seconds is None else seconds
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # The timeout may expire between two jobs, so keep cancelling until the block exits.
        while not finished.wait(
            _CANCEL_INTERVAL_SECONDS if timed_out.is_set() else seconds
        ):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    saved_interrupt_setting = sc.getLocalProperty("spark.job.interruptOnCancel")
    sc.addJobTag(tag)
    sc.setInterruptOnCancel(True)
    watchdog.start()
    try:
        with _disable_whole_stage_codegen(spark):
            yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(
                f"cancelled at its time limit of {seconds:g} seconds"
            ) from error
        raise
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(tag)
        sc.setLocalProperty("spark.job.interruptOnCancel", saved_interrupt_setting)
