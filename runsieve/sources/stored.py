"""Versioned Parquet tables that support overwrite, append and upsert with snapshot isolation."""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from runsieve.sources import files

# Minimum number of similarly sized versions that triggers compaction. This keeps reads cheap while
# rewriting each row only a few times over the lifetime of a stream.
FOLD = 16

# Versions count as similarly sized if none exceeds this fraction of their total bytes.
LARGEST_FOLDED_SHARE = 0.25


class Version(NamedTuple):
    """A committed write, stored in the folder ``name`` under the table root."""

    number: int
    name: str
    size_bytes: int


def _commit_path(root: str, commit_id: int) -> str:
    return f"{root}/_commits/{commit_id}.json"


def _count_commits(spark: SparkSession, root: str) -> int:
    """Count commits by exponential search over their contiguous IDs, avoiding a file listing."""

    def is_missing(commit_id: int) -> bool:
        return not files.exists(spark, _commit_path(root, commit_id))

    low, high = 0, 0
    while not is_missing(high):
        low, high = high + 1, 32 * high + 1
    return bisect_left(range(high), True, low, key=is_missing)


def live_versions(
    spark: SparkSession, root: str, before: int | None = None
) -> list[Version]:
    """List the live versions, oldest first, as of now or just ``before`` a version number."""
    for commit_id in reversed(range(_count_commits(spark, root))):
        manifest = json.loads(files.read_text(spark, _commit_path(root, commit_id)))
        versions = [Version(**version) for version in manifest]
        if before is None or versions[-1].number < before:
            return versions
    return []


def current_folder(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest committed version under ``root``."""
    versions = live_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"nothing has been stored at {root}")
    return f"{root}/{versions[-1].name}"


@contextmanager
def new_version(
    spark: SparkSession,
    root: str,
    number: int | None = None,
    keep: Sequence[Version] = (),
) -> Iterator[str]:
    """Yield a folder for a new version, which readers see only after the block succeeds.

    The new version replaces all versions except those in ``keep``. The commit is a small, atomically
    written manifest of the live versions. Only one writer per ``root`` is supported at a time.
    """
    if number is None:
        number = max(
            (version.number + 1 for version in live_versions(spark, root)), default=0
        )
    with files.new_folder(spark, f"{root}/version={number}", "attempt=") as folder:
        yield folder
    written = Version(
        number, folder.removeprefix(f"{root}/"), files.size_in_bytes(spark, folder)
    )
    manifest = json.dumps([version._asdict() for version in [*keep, written]])
    files.write_text_atomically(
        spark, _commit_path(root, _count_commits(spark, root)), manifest
    )


def _find_compaction_start(versions: Sequence[Version]) -> int | None:
    """Return the start index of the longest suffix of versions eligible for compaction, if any."""
    for start in range(len(versions) - FOLD + 1):
        sizes = [version.size_bytes for version in versions[start:]]
        if max(sizes) <= LARGEST_FOLDED_SHARE * sum(sizes):
            return start
    return None


@dataclass(frozen=True)
class StoredTable:
    """A table stored as versioned Parquet folders under ``root``. Files are never overwritten.

    If ``key`` is set, appends act as upserts: a row replaces any earlier row with the same key.
    Keys must be unique within each write.
    """

    spark: SparkSession
    root: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, _commit_path(self.root, 0))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        versions = self._versions()
        if len(versions) > 1:
            return self._scan(versions)
        schema = self._schema(versions[0])
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.root}/{versions[0].name}")
            .to(schema)
        )

    def read_partitions(
        self, values: Collection[str], before: int | None = None
    ) -> DataFrame:
        """Read the rows whose first partition column is in ``values``, which must need no escaping.

        Other partitions are pruned without listing their files. ``before`` excludes that version
        and all later ones, so a replayed micro-batch reads the same data as its first attempt.
        """
        versions = self._versions(before)
        column = self.partition_by[0]
        partition_names = {f"{column}={value}" for value in values}
        folders = [
            folder
            for version in versions
            for folder in files.find(
                self.spark, f"{self.root}/{version.name}", f"{column}=*"
            )
            if folder.rpartition("/")[2] in partition_names
        ]
        return self._scan(versions, folders)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the new snapshot."""
        with new_version(self.spark, self.root) as folder:
            self._write(df, folder)
        return self.read()

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows. Repeating a ``version`` is a no-op, so micro-batch replay is idempotent."""
        versions = live_versions(self.spark, self.root)
        if version is not None and versions and version <= versions[-1].number:
            return
        with new_version(self.spark, self.root, version, versions) as folder:
            self._write(df, folder)
        versions = self._versions()
        if (start := _find_compaction_start(versions)) is not None:
            with new_version(
                self.spark, self.root, versions[-1].number, versions[:start]
            ) as folder:
                self._write(
                    self._scan(versions[start:]).hint("rebalance", *self.partition_by),
                    folder,
                )

    def _versions(self, before: int | None = None) -> list[Version]:
        versions = live_versions(self.spark, self.root, before)
        if not versions:
            raise FileNotFoundError(f"nothing has been stored at {self.root}")
        return versions

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(*self.partition_by).parquet(folder)
        files.write_text(self.spark, f"{folder}/_schema.json", df.schema.json())

    def _schema(self, version: Version) -> StructType:
        schema_json = files.read_text(
            self.spark, f"{self.root}/{version.name}/_schema.json"
        )
        return StructType.fromJson(json.loads(schema_json)).toNullable()

    def _scan(
        self, versions: Sequence[Version], folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the versions, or only the partition ``folders``, keeping the latest row per key."""
        schema = self._schema(versions[-1])
        columns = schema.fieldNames()
        if folders is None:
            folders = [f"{self.root}/{version.name}" for version in versions]
        reader = self.spark.read.schema(
            schema.add("version", "long").add("attempt", "string")
        )
        df = reader.option("basePath", self.root).parquet(*folders)
        if self.key and len(versions) > 1:
            value_cols = [name for name in columns if name not in self.key]
            df = df.groupBy(*self.key).agg(
                *[max_by(c, "version").alias(c) for c in value_cols]
            )
        return df.select(columns)
