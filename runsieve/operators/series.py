"""Skew-resistant window operations over ordered groups.

``Window.partitionBy(group)`` sends each group to a single task, which stalls a job when one group
holds a third of the table. This module splits large groups into consecutive blocks at sampled
boundary rows. Windows run within each block, and a small amount of state is carried over from
preceding blocks. Sampling only affects load balancing, never the results.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_first,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lag,
    last,
    least,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from runsieve.functions.logic import all_of
from runsieve.operators.frames import repeat_rows
from runsieve.operators.joins import null_safe_join, key_hash, key_hash_in
from runsieve.settings import MIN_SPLIT_ROWS, SHUFFLE_PARTITIONS

# Caps the size of the sample, boundary list and broadcast summaries, regardless of table size.
MAX_BLOCKS = 32_768

_BLOCKS_PER_PARTITION = 8
_SAMPLED_ROWS_PER_BLOCK = 16

_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Series:
    """A table grouped on ``by``, with each group sorted by ``order`` ascending, nulls last.

    ``rows`` is counted and sampled to choose block boundaries, so it should be cheap to read and
    must not change. Methods that take a DataFrame accept any similar one, such as a filtered and
    deduplicated version of the same table. In that DataFrame, ``order`` must uniquely identify
    each row within its group.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], order: Sequence[str]):
        self.by = list(by)
        self.order = list(order)
        self._rows = rows
        self._sort = [asc_nulls_last(name) for name in order]
        self._key = _sort_key(by, order)
        self._key_type = rows.select(self._key).schema[0].dataType
        boundaries, self._has_crowded_key = _choose_block_boundaries(
            rows, self._key, self._key_type
        )
        self._cuts = [boundary.json for boundary in boundaries]
        self._is_cut = (
            key_hash_in(by, {boundary.group for boundary in boundaries})
            if boundaries
            else None
        )
        self._block_columns = [*by, "_block"] if boundaries else self.by
        self._within_block = Window.partitionBy(*self._block_columns).orderBy(
            *self._sort
        )
        self._across_blocks = Window.partitionBy(*by).orderBy("_block")

    def with_previous(self, columns: Sequence[str]) -> DataFrame:
        """Deduplicate rows and add ``prev_<column>`` from the previous row, even if null."""
        rows = self._rows.distinct() if self._has_crowded_key else self._rows
        return (
            self._lag(rows, columns, in_order=False)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def history(self, columns: Sequence[str]) -> DataFrame:
        """Return all rows with ``prev_<column>``, sorted by group and order.

        Duplicates are kept and immediately follow the original row.
        """
        if not self._has_crowded_key:
            return self._lag(self._rows, columns, in_order=True).drop("_is_copy")
        # Collapse duplicates into counts to avoid skewing a block, then expand them afterwards.
        row_counts = self._rows.groupBy(*self._rows.columns).agg(
            count("*").alias("_copies")
        )
        originals = self._lag(row_counts, columns, in_order=False).drop("_is_copy")
        duplicates = repeat_rows(row_counts, col("_copies") - 1)
        return (
            originals.withColumn("copy_no", lit(0))
            .unionByName(
                duplicates.withColumns({f"prev_{name}": col(name) for name in columns})
            )
            .orderBy(*map(asc_nulls_last, self.by), *self._sort, "copy_no")
            .drop("_copies", "copy_no")
        )

    def latest_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the last non-null ``value`` from the preceding rows of the group."""
        blocks = self._with_block(df)
        windowed = blocks.withColumn(
            output_col, last(value, True).over(_preceding_frame(self._within_block))
        )
        if self._is_cut is None:
            return windowed.drop("_block")
        last_value = max_by(value, when(value.isNotNull(), self._key)).alias("_last")
        carry_expr = (
            last("_last", True)
            .over(_preceding_frame(self._across_blocks))
            .alias("_carried")
        )
        joined = self._carry(windowed, blocks, [last_value], [carry_expr])
        return joined.select(
            *df.columns, coalesce(output_col, "_carried").alias(output_col)
        )

    def running_sums(
        self, df: DataFrame, terms: Mapping[str, Column], totals: Collection[str] = ()
    ) -> DataFrame:
        """Add the cumulative sum of each non-null term through the current row, under its name.

        For the terms listed in ``totals``, also add the group total as ``<name>_total``.
        """
        blocks = self._with_block(df)
        local_exprs = {}
        carry_exprs = []
        combined_exprs = {}
        for name, term in terms.items():
            local_exprs[name] = F.sum(term).over(_cumulative_frame(self._within_block))
            carry_exprs.append(
                F.sum(name)
                .over(_preceding_frame(self._across_blocks))
                .alias(f"_before{name}")
            )
            combined_exprs[name] = col(name) + coalesce(f"_before{name}", lit(0))
            if name in totals:
                local_exprs[f"{name}_total"] = F.sum(term).over(
                    _unbounded_frame(self._within_block)
                )
                carry_exprs.append(
                    F.sum(name)
                    .over(_unbounded_frame(self._across_blocks))
                    .alias(f"_all{name}")
                )
                combined_exprs[f"{name}_total"] = coalesce(
                    f"_all{name}", f"{name}_total"
                )
        windowed = blocks.withColumns(local_exprs)
        if self._is_cut is None:
            return windowed.drop("_block")
        block_sums = [F.sum(term).alias(name) for name, term in terms.items()]
        joined = self._carry(windowed, blocks, block_sums, carry_exprs)
        return joined.withColumns(combined_exprs).select(*df.columns, *combined_exprs)

    def running_min(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the cumulative minimum of ``value_col`` through the current row."""
        blocks = self._with_block(df)
        windowed = blocks.withColumn(
            output_col, F.min(value_col).over(_cumulative_frame(self._within_block))
        )
        if self._is_cut is None:
            return windowed.drop("_block")
        carry_expr = (
            F.min("_least")
            .over(_preceding_frame(self._across_blocks))
            .alias("_carried")
        )
        joined = self._carry(
            windowed, blocks, [F.min(value_col).alias("_least")], [carry_expr]
        )
        return joined.select(
            *df.columns, least(output_col, "_carried").alias(output_col)
        )

    def trailing(
        self, df: DataFrame, rows: int, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add rolling aggregates over up to ``rows`` preceding rows, excluding the current row."""
        frame = self._within_block.rowsBetween(-rows, -1)
        window_exprs = {
            name: aggregate.over(frame) for name, aggregate in aggregates.items()
        }
        blocks = self._with_block(df)
        if self._is_cut is None:
            return blocks.withColumns(window_exprs).drop("_block")
        overlap_rows = self._lead_in(blocks, rows).withColumn("_borrowed", lit(True))
        padded = blocks.withColumn("_borrowed", lit(False)).unionByName(overlap_rows)
        return (
            padded.withColumns(window_exprs)
            .filter("NOT _borrowed")
            .drop("_block", "_borrowed")
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add ``_block``, the number of boundaries below the row's key, for split groups.

        Uses a binary search unrolled into one projection per step, which supports code generation.
        """
        if self._is_cut is None:
            return df
        block_id = col("_block")
        rows = df.withColumns({"_key": self._key, "_block": when(self._is_cut, 0)})
        for power in reversed(range(len(self._cuts).bit_length())):
            step = 2**power
            midpoints = self._constant(self._cuts[step - 1 :: 2 * step])
            is_above = get(midpoints, shiftright(block_id, power + 1)) < col("_key")
            rows = rows.withColumn(
                "_block", when(is_above, block_id + step).otherwise(block_id)
            )
        return rows.drop("_key")

    def _constant(self, boundaries: Sequence[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(self._key_type), _EXACT_JSON
        )

    def _lag(
        self, rows: DataFrame, columns: Sequence[str], in_order: bool
    ) -> DataFrame:
        """Add lagged columns in one shuffle by copying each boundary row into the next block."""
        padded = self._with_block(rows).withColumn("_borrowed", lit(0))
        if self._is_cut is not None:
            is_boundary = get(self._constant(self._cuts), "_block").eqNullSafe(
                self._key
            )
            block_offsets = when(is_boundary, lit([0, 1])).otherwise(lit([0]))
            padded = padded.withColumn("_borrowed", explode(block_offsets))
            padded = padded.withColumn("_block", col("_block") + col("_borrowed"))
        partition_cols = self._block_columns
        if in_order and partition_cols:
            # Range partitioning the blocks keeps the window output sorted without a second shuffle.
            null_flags = {f"_no_{name}": isnull(name) for name in self.by}
            partition_cols = [
                *chain.from_iterable(zip(null_flags, self.by)),
                *partition_cols[len(self.by) :],
            ]
            padded = padded.withColumns(null_flags).repartitionByRange(*partition_cols)
        window = Window.partitionBy(*partition_cols).orderBy(*self._sort)
        lag_exprs = {f"prev_{name}": lag(name).over(window) for name in columns}
        lag_exprs["_is_copy"] = (row_number().over(window) > 1) & all_of(
            lag(name).over(window).eqNullSafe(col(name)) for name in self.order
        )
        lagged = padded.withColumns(lag_exprs).filter("_borrowed = 0")
        if in_order:
            lagged = lagged.orderBy(*partition_cols, *self._sort)
        return lagged.select(*rows.columns, *lag_exprs)

    def _carry(
        self,
        rows: DataFrame,
        blocks: DataFrame,
        aggregates: list[Column],
        carry_exprs: list[Column],
    ) -> DataFrame:
        """Evaluate ``carry_exprs`` over per-block ``aggregates`` and join the results to ``rows``.

        Only split groups are aggregated, so at most two rows per boundary are broadcast.
        """
        block_summaries = (
            blocks.filter(self._is_cut).groupBy(*self._block_columns).agg(*aggregates)
        )
        carry_values = broadcast(
            block_summaries.select(*self._block_columns, *carry_exprs)
        )
        return null_safe_join(rows, carry_values, self._block_columns, "left")

    def _lead_in(self, blocks: DataFrame, rows: int) -> DataFrame:
        """Return copies of the ``rows`` rows preceding each block, assigned to that block."""
        columns = [name for name in blocks.columns if name != "_block"]
        reverse_order = [desc_nulls_first(name) for name in self.order]
        reverse_rank = row_number().over(
            Window.partitionBy(*self._block_columns).orderBy(*reverse_order)
        )
        ranked = blocks.filter(self._is_cut).withColumn("_from_end", reverse_rank)
        group_window = Window.partitionBy(*self.by).orderBy(*self._sort)
        with_preceding = ranked.filter(col("_from_end") <= rows).select(
            "_block",
            (lag("_block").over(group_window) != col("_block")).alias("opens_block"),
            collect_list(struct(*columns))
            .over(group_window.rowsBetween(-rows, -1))
            .alias("before"),
        )
        return with_preceding.filter("opens_block").select(inline("before"), "_block")


def _sort_key(by: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct that sorts by group hash, then by ``order`` with nulls last."""
    fields = [expr(key_hash(by)).alias("group")]
    for i, name in enumerate(order):
        fields += [isnull(name).alias(f"missing_{i}"), col(name).alias(f"value_{i}")]
    return struct(*fields)


def _choose_block_boundaries(
    rows: DataFrame, key: Column, key_type: DataType
) -> tuple[list[Row], bool]:
    """Sample sorted, distinct boundary keys spaced about one block apart.

    Also returns whether there is a hot key, whose duplicates fill at least half a block.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    num_blocks = min(_BLOCKS_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark), MAX_BLOCKS)
    rows_per_block = max(row_count // num_blocks, MIN_SPLIT_ROWS.get(spark))
    if row_count <= rows_per_block:
        return [], False
    stride = min(_SAMPLED_ROWS_PER_BLOCK, rows_per_block)
    sample = (
        rows.sample(stride / rows_per_block, seed=0)
        .select(key.alias("key"))
        .withColumn("json", to_json("key", _EXACT_JSON))
        .filter(from_json("json", key_type, _EXACT_JSON) == col("key"))
        .orderBy("key")
        .select("key.group", "json")
        .head(2 * stride * num_blocks)
    )
    groups = groupby(sample, lambda row: row.group)
    boundaries = dict.fromkeys(
        boundary for _, keys in groups for boundary in list(keys)[stride::stride]
    )
    return list(boundaries), any(
        a == b for a, b in zip(sample, sample[(stride + 1) // 2 :])
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
