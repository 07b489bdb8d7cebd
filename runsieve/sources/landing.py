"""Parse raw run files in the landing zone: a header line followed by comma-separated records.

The format has no quoting, and an invalid field becomes null without dropping its row. The same
parser handles batch reads, file streams, and tables with one row per raw line.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    size,
    split,
)
from pyspark.sql.streaming import DataStreamReader

from runsieve.functions.logic import any_of, first_match
from runsieve.functions.parsing import (
    prevent_inlining,
    is_blank,
    parse_field,
    strip_carriage_return,
)
from runsieve.functions.times import parse_time
from runsieve.schema import CSV_SCHEMA, NUMERIC_COLUMNS, RUN_COLUMNS, RUN_TYPES
from runsieve.sources import files
from runsieve.sources.published import current_snapshot
from runsieve.sources.quoted_csv import read_csv

# CSV source options for a landing folder. An empty quote character disables quoting.
TABLE_OPTIONS = {"header": "true", "quote": "", "recursiveFileLookup": "true"}

# By default, a file stream ignores files a week older than the newest, such as restored ones.
_MAX_FILE_AGE = "365000d"

# A nonzero hash of the file path for the first split of each file, and 0 for all other splits.
_FILE_START_MARKER = "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening"


class LineCount(NamedTuple):
    """A folder's data line count, and whether Spark's CSV source would read the same lines."""

    data_lines: int
    suits_csv_source: bool


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Drop rows with a blank ``line_text`` and split the rest into a ``fields`` array."""
    text = strip_carriage_return(col("line_text"))
    fields = prevent_inlining(split(text, ",").alias("fields"))
    return lines_df.filter(~is_blank(text)).select("*", fields)


def _field(column: str) -> Column:
    return get("fields", RUN_COLUMNS.index(column))


def run_columns() -> Column:
    """Parse ``fields`` by position into typed run columns. Missing fields are null."""
    return prevent_inlining(
        *[
            parse_field(_field(name), dtype).alias(name)
            for name, dtype in RUN_TYPES.items()
        ]
    )


def rejection_reason() -> Column:
    """Return the first validation check that ``fields`` fails, or null for a valid run."""
    timestamp = _field("run_timestamp")
    invalid_number_conditions = (
        (_field(name) != "") & parse_field(_field(name), RUN_TYPES[name]).isNull()
        for name in NUMERIC_COLUMNS
    )
    return first_match(
        {
            "field_count": size("fields") != len(RUN_COLUMNS),
            "stray_header": _field("run_id") == "run_id",
            "missing_run_id": _field("run_id") == "",
            "bad_timestamp": (timestamp != "") & parse_time(timestamp).isNull(),
            "bad_number": any_of(invalid_number_conditions),
        }
    )


def read_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one typed run per line under ``folder``, skipping blanks and each file's first line.

    If runs were published to ``folder``, read the current snapshot instead.
    """
    if snapshot_path := current_snapshot(spark, folder):
        return read_csv(spark, snapshot_path, CSV_SCHEMA).toDF(*RUN_COLUMNS)
    lines_df = _mark_first_lines(_read_text(spark, folder))
    return split_lines(lines_df.filter("NOT is_first")).select(run_columns())


def count_lines(spark: SparkSession, folder: str) -> LineCount:
    """Count the runs in a folder of raw files, without parsing them.

    Each file's header is subtracted after counting, so only one row per file is shuffled and no
    line leaves the JVM.
    """
    text = strip_carriage_return(col("value"))
    lines_df = _read_text(spark, folder).select(
        expr(_FILE_START_MARKER),
        monotonically_increasing_id().alias("place"),
        (~is_blank(text)).alias("filled"),
        text.rlike(r"\A[\x00-\x20]*\z").alias("invisible"),
        (text.contains("\r") | text.contains("\0")).alias("broken"),
    )
    split_stats_df = lines_df.groupBy("opening").agg(
        expr(
            "count_if(filled) - int(opening != 0 AND min_by(filled, place)) AS data_lines"
        ),
        expr("bool_or(broken OR (filled AND invisible)) AS odd_line"),
        expr("opening != 0 AND min_by(invisible, place) AS odd_header"),
    )
    agg_exprs = "coalesce(sum(data_lines), 0)", "count_if(odd_line OR odd_header) = 0"
    return LineCount(*split_stats_df.selectExpr(*agg_exprs).first())


def landing_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=max_batch_bytes,
    )


def stream_run_files(
    spark: SparkSession, folder: str, max_batch_bytes: int
) -> DataFrame:
    """Stream incoming files, parsed as in ``read_run_files``, with each run's ``file_path``."""
    if current_snapshot(spark, folder):
        raise ValueError(
            f"{folder} holds a published copy, which cannot be followed as a stream"
        )
    text_df = landing_reader(spark, max_batch_bytes).text(folder, lineSep="\n")
    lines_df = _mark_first_lines(text_df, "_metadata.file_path")
    return split_lines(lines_df.filter("NOT is_first")).select(
        "file_path", run_columns()
    )


def _read_text(spark: SparkSession, folder: str) -> DataFrame:
    files.require_path(spark, folder, "the folder of run files")
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)


def _mark_first_lines(text_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``line_text`` with ``is_first`` set on each file's first line, regardless of content.

    Spark's header option uses the first line with visible characters instead. A task reads its
    file splits sequentially, so a first line is the first row of a split at offset 0. Large files
    are still split across tasks, and no shuffle is needed.
    """

    def add_is_first(batches):
        last_marker = 0
        for batch in batches:
            markers = np.append(last_marker, batch["opening"])
            is_first = (markers[1:] != markers[:-1]) & (markers[1:] != 0)
            last_marker = markers[-1]
            yield batch.drop_columns("opening").append_column(
                "is_first", pa.array(is_first)
            )

    lines_df = text_df.select(
        col("value").alias("line_text"), *extra_cols, expr(_FILE_START_MARKER)
    )
    return lines_df.mapInArrow(
        add_is_first, f"{lines_df.drop('opening').schema.toDDL()}, is_first boolean"
    )
