"""Skew-resistant lags, row numbers, running maxima and as-of joins.

`Window.partitionBy(key)` sorts all rows of a key in one task, and a single hot series can hold a third of a
table. These operators split each key's rows into consecutive blocks, evaluate the window per block, and carry
only the required state between blocks. The results match those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from frostline.functions.timestamps import bucket_start
from frostline.session import materialize

BLOCK_COL = "_block"
SERIES_BLOCK_WIDTH = timedelta(days=30)
IDS_PER_BLOCK = 1 << 16
NUM_ID_BUCKETS = 4096


@dataclass(frozen=True)
class Ordering:
    """Sort order within each non-null key. `order` must have no ties, and `block` must be non-decreasing in it."""

    keys: Sequence[str]
    order: Sequence[str]
    block: Column

    def with_block(self, df: DataFrame) -> DataFrame:
        """Drop rows with null keys and add `BLOCK_COL`."""
        # A later join would push this filter down into only some branches, preventing shuffle reuse.
        return df.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
        ).withColumn(BLOCK_COL, self.block)

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, BLOCK_COL]

    @property
    def within_block(self) -> WindowSpec:
        """The window over the rows of one block."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """The window over one key's block summaries."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COL)

    @property
    def earlier_blocks(self) -> WindowSpec:
        """The window frame over the summaries of all preceding blocks."""
        return self.across_blocks.rowsBetween(Window.unboundedPreceding, -1)


def by_series_time(block_width: timedelta = SERIES_BLOCK_WIDTH) -> Ordering:
    """Return an ordering by `ts` within each series. The default block holds 240 rows of the 3-hour grid."""
    return Ordering(["series_id"], ["ts"], bucket_start("ts", block_width))


def id_block(id_col: str, size: int = IDS_PER_BLOCK) -> Column:
    """Bucket consecutive ids into blocks. If ids are unique, a block has at most about `size` rows."""
    return F.expr(f"{id_col} div {size}")


def assign_range_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: int | None = None,
) -> tuple[DataFrame, Ordering]:
    """Split rows into evenly sized blocks, for orderings where many rows can share a timestamp or version.

    Each block is a range partition; by default, adaptive query execution chooses the partition count. The
    result is checkpointed because recomputing it would produce different range boundaries.
    """
    partitioned_df = df.repartitionByRange(
        *([blocks] if blocks else []), *keys, *order_by
    )
    return materialize(
        partitioned_df.withColumn(BLOCK_COL, F.spark_partition_id())
    ), Ordering(keys, order_by, F.col(BLOCK_COL))


def with_lags(
    df: DataFrame, ordering: Ordering, lags: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """For each `name: (column, offset)` in `lags`, add `column` lagged by `offset` rows as `name`.

    Only the first few rows of a block need values from outside it. Each block emits one summary row with its
    trailing values and receives the trailing values across all preceding blocks, regardless of their size or gaps.
    """
    max_offset = max(offset for _, offset in lags.values())
    value_cols_sql = ", ".join(dict.fromkeys(column for column, _ in lags.values()))
    blocked_df = (
        ordering.with_block(df)
        .filter(F.isnotnull(BLOCK_COL))
        .repartition(*ordering.block_keys)
    )

    last_rows = top_n_per_key(
        blocked_df,
        ordering.block_keys,
        [F.desc(name) for name in ordering.order],
        max_offset,
        "_back",
    )
    summaries = last_rows.groupBy(*ordering.block_keys).agg(
        F.expr(
            f"reverse(sort_array(collect_list(struct(_back, {value_cols_sql})))) AS _last"
        )
    )
    preceding_values = F.flatten(
        F.collect_list("_last").over(
            ordering.across_blocks.rowsBetween(-max_offset, -1)
        )
    )
    carry_df = summaries.select(
        *ordering.block_keys,
        F.slice(F.reverse(preceding_values), 1, max_offset).alias("_carry"),
    )

    over_clause = f"OVER (PARTITION BY {', '.join(ordering.block_keys)} ORDER BY {', '.join(ordering.order)})"
    block_lag_exprs = [
        f"lag({column}, {offset}) {over_clause} AS {name}"
        for name, (column, offset) in lags.items()
    ]
    merged_lag_exprs = [
        f"IF(_place > {offset}, {name}, get(_carry, {offset} - _place).{column}) AS {name}"
        for name, (column, offset) in lags.items()
    ]
    lagged_df = blocked_df.selectExpr(
        "*", f"row_number() {over_clause} AS _place", *block_lag_exprs
    )
    return lagged_df.join(carry_df, ordering.block_keys, "left").selectExpr(
        *df.drop(BLOCK_COL).columns, *merged_lag_exprs
    )


def _with_prefix_aggregate(
    df: DataFrame,
    ordering: Ordering,
    block_agg: Column,
    combine: Callable[[Column], Column],
) -> DataFrame:
    """Add `BLOCK_COL` and `_carry`, which combines `block_agg` over all preceding blocks of the key."""
    blocked_df = ordering.with_block(df)
    carry_df = blocked_df.groupBy(*ordering.block_keys).agg(
        combine(block_agg).over(ordering.earlier_blocks).alias("_carry")
    )
    return blocked_df.join(carry_df, ordering.block_keys)


def with_position(
    df: DataFrame, ordering: Ordering, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    position = F.coalesce("_carry", F.lit(0)) + F.row_number().over(
        ordering.within_block
    )
    return (
        _with_prefix_aggregate(df, ordering, F.count("*"), F.sum)
        .withColumn(output_col, position)
        .drop(BLOCK_COL, "_carry")
    )


def with_ids(
    df: DataFrame,
    output_col: str,
    key: str,
    order_by: Sequence[str],
    base_id: int,
    above_base: bool = True,
) -> DataFrame:
    """Add unique ids, all above or all below `base_id`, that increase with `order_by` within each `key`.

    Keys are hashed into buckets that generate independent, interleaved id sequences. This avoids a global
    sort and is deterministic across task retries.
    """
    bucket = F.expr(f"pmod(xxhash64({key}), {NUM_ID_BUCKETS})")
    bucket_window = Window.partitionBy(bucket).orderBy(
        *map(F.asc if above_base else F.desc, [key, *order_by])
    )
    offset = (
        (F.row_number().over(bucket_window).cast("bigint") - 1) * NUM_ID_BUCKETS
        + bucket
        + 1
    )
    return df.withColumn(
        output_col, base_id + offset if above_base else base_id - offset
    )


def with_running_max(
    df: DataFrame, ordering: Ordering, value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of `value_col`, including the current row."""
    running_window = ordering.within_block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_max = F.greatest("_carry", F.max(value_col).over(running_window))
    return (
        _with_prefix_aggregate(df, ordering, F.max(value_col), F.max)
        .withColumn(output_col, running_max)
        .drop(BLOCK_COL, "_carry")
    )


def asof_join(
    probe_df: DataFrame, lookup_df: DataFrame, ordering: Ordering, value_col: str
) -> DataFrame:
    """Add to each probe row the last non-null `value_col` from strictly earlier lookup rows with the same key.

    Both sides must have the ordering's keys and its single sort column. Uses a union and sort instead of a join.
    """
    (order_col,) = ordering.order
    lookup_rows = ordering.with_block(
        lookup_df.select(*ordering.keys, order_col, value_col).filter(
            F.isnotnull(value_col)
        )
    )
    probe_rows = ordering.with_block(probe_df).withColumn("_probe", F.lit(True))
    timeline = lookup_rows.unionByName(probe_rows, allowMissingColumns=True)

    block_last_value = F.max_by(value_col, F.when(F.isnull("_probe"), F.col(order_col)))
    carry_value = F.last(block_last_value, ignorenulls=True).over(
        ordering.earlier_blocks
    )
    # Seed rows have a null sort column, so they sort first within their block.
    seed_rows = timeline.groupBy(*ordering.block_keys).agg(carry_value.alias(value_col))
    running_window = (
        Window.partitionBy(*ordering.block_keys)
        .orderBy(order_col, F.asc_nulls_last("_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(value_col, F.last(value_col, ignorenulls=True).over(running_window))
        .filter("_probe")
        .select(*probe_df.columns, value_col)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle, so each task shuffles at most
    `n` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {n}")
