"""A Python data source for raw comma-separated files whose lines Spark's CSV source would miscount.

The CSV source treats the first line with visible characters as the header, skips lines of control
characters and splits lines at a bare carriage return. This source follows the parsing rules of
``landing`` exactly. It is slower, and a session must ``register`` it before reading such a table.
"""

import hashlib
import io
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from runsieve.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN

PREFIX = "comma_separated_lines_"

_READ_CHUNK_BYTES = 4 * 1024**2

# Pickle the reader by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def register(spark: SparkSession, folder: str, task_bytes: int = 128 * 1024**2) -> str:
    """Register a data source for the fully qualified ``folder`` and return its format name.

    Spark does not pass the table location to a Python data source, so each folder gets its own.
    """
    format_name = PREFIX + hashlib.sha256(folder.encode()).hexdigest()[:16]

    class LineDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def reader(self, schema: StructType) -> DataSourceReader:
            return _LineReader(folder, schema, task_bytes)

    # Spark checks the name against the active session, which may differ from this one.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(LineDataSource)
    return format_name


class _LineReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType, task_bytes: int):
        uri = quote(folder, safe=":/@").replace("s3a://", "s3://", 1)
        self._system, self._folder = fs.FileSystem.from_uri(uri)
        self._kinds = {field.name: field.dataType.simpleString() for field in schema}
        self._task_bytes = task_bytes

    def partitions(self) -> list[InputPartition]:
        """Partition non-hidden files by byte range, splitting large ones and packing small ones."""
        task_splits, current_bytes = [[]], 0
        for file in self._system.get_file_info(
            fs.FileSelector(self._folder, recursive=True)
        ):
            path_parts = file.path.removeprefix(self._folder).split("/")
            if not file.is_file or any(
                part.startswith(("_", ".")) for part in path_parts
            ):
                continue
            for start in range(0, file.size, self._task_bytes):
                if current_bytes >= self._task_bytes:
                    task_splits.append([])
                    current_bytes = 0
                task_splits[-1].append((file.path, start))
                current_bytes += min(file.size - start, self._task_bytes)
        return list(map(InputPartition, task_splits))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path, start in partition.value:
            with io.BufferedReader(self._system.open_input_file(path)) as file:
                # Skip the first line: it is either the header or part of the previous split.
                file.seek(start)
                file.readline()
                while (remaining := start + self._task_bytes - file.tell()) >= 0:
                    if not (
                        text := file.read(min(remaining, _READ_CHUNK_BYTES))
                        + file.readline()
                    ):
                        break
                    yield self._parse(text.decode(errors="replace"))

    def _parse(self, text: str) -> pa.RecordBatch:
        lines = pa.array(f"{text}\n".replace("\r\n", "\n").split("\n"))
        lines = lines.filter(pc.not_equal(pc.ascii_trim(lines, " "), ""))
        padded = pc.binary_join_element_wise(lines, "," * len(self._kinds), "")
        fields = pc.split_pattern(padded, ",", max_splits=len(self._kinds))
        indexed_types = enumerate(self._kinds.values())
        columns = [
            _cast_field(pc.list_element(fields, i), dtype) for i, dtype in indexed_types
        ]
        return pa.record_batch(columns, list(self._kinds))


def _cast_field(field: pa.Array, dtype: str) -> pa.Array:
    if dtype == "string":
        return pc.if_else(pc.equal(field, ""), None, field)
    is_valid = pc.match_substring_regex(
        field, INTEGER_PATTERN if dtype == "int" else DECIMAL_PATTERN
    )
    number = pc.if_else(is_valid, pc.ascii_ltrim(field, "+"), None).cast(pa.float64())
    if dtype == "double":
        return pc.if_else(pc.is_finite(number), number, None)
    in_range = pc.and_(pc.greater_equal(number, -(2**31)), pc.less(number, 2**31))
    return pc.if_else(in_range, number, None).cast(pa.int32())
