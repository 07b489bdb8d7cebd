"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from runsieve.sources import files

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="runsieve-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(parent: str) -> str:
    return files.temporary_folder(SparkSession.active(), parent, "runsieve-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up when the current scope or application ends."""
    parent = _scope_folder.get() or _application_folder(shared_folder(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so that they do not accumulate."""
    parent = _application_folder(shared_folder(spark))
    with files.new_folder(spark, parent, "scope-", keep=False) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def store(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, for plans that read it several times."""
    return store(df, scratch_path(df.sparkSession, "step"), compression)
