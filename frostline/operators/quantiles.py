"""Exact quantiles of groups too large for one task.

`percentile` holds all of a group's distinct values in one task's memory. This module uses iterative histogram
refinement instead: each pass counts the values per bin, and the bin containing the target rank becomes the range
that the next pass subdivides. Only the final, small range is sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators.joins import lookup_join
from frostline.session import materialize

NUM_BINS = 256
MAX_SORT_ROWS = 100_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute the named quantiles of the non-null values in `column`, returning one row per non-null key.

    The q-quantile of n sorted values is linearly interpolated at the zero-based position q * (n - 1).
    """
    values = materialize(
        df.selectExpr(*keys, f"{column} AS value").filter("value IS NOT NULL")
    )
    positions = {name: f"({q}D * (n - 1))" for name, q in quantiles.items()}

    ranges = _build_initial_ranges(values, keys, list(positions.values()))
    n_oversized = None
    while n_oversized != 0:
        ranges = materialize(ranges)
        n_ranges, n_oversized = ranges.selectExpr(
            "count(*)", f"count_if(size > {max_sort_rows} AND low < high)"
        ).first()
        ranges = _narrow_ranges(
            lookup_join(values, ranges, keys, "value", size=n_ranges),
            keys,
            max_sort_rows,
        )

    quantile_exprs = [
        _interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranges.groupBy(*keys, "n").agg(*quantile_exprs).drop("n")


def _bin_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _count_in_preceding_bins(keys: Sequence[str]) -> Column:
    return F.sum("size").over(Window.partitionBy(*keys).orderBy("bin")) - F.col("size")


def _filter_bins_containing_rank(bins: DataFrame) -> DataFrame:
    return bins.filter("rank >= below AND rank < below + size").drop("bin")


def _build_initial_ranges(
    values: DataFrame, keys: Sequence[str], positions: Sequence[str]
) -> DataFrame:
    """Build ranges for the floor and ceiling rank of each position. Log-scale bins need no prior value bounds."""
    rank_exprs = ", ".join(
        f"floor({position}), ceil({position})" for position in positions
    )
    return _filter_bins_containing_rank(
        values.groupBy(
            *keys,
            F.expr(f"floor(signum(value) * log1p(abs(value)) * {NUM_BINS}) AS bin"),
        )
        .agg(*_bin_agg_exprs())
        .withColumns(
            {
                "below": _count_in_preceding_bins(keys),
                "n": F.sum("size").over(Window.partitionBy(*keys)),
            }
        )
        .selectExpr("*", f"explode(array_distinct(array({rank_exprs}))) AS rank")
    )


def _narrow_ranges(
    values_with_ranges: DataFrame, keys: Sequence[str], max_sort_rows: int
) -> DataFrame:
    """Narrow each range to the bin containing its rank. Ranges small enough to sort use one bin per distinct value."""
    bin_expr = f"coalesce(IF(size > {max_sort_rows}, width_bucket(value, low, high, {NUM_BINS}), NULL), value) AS bin"
    return _filter_bins_containing_rank(
        values_with_ranges.filter("value BETWEEN low AND high")
        .groupBy(*keys, "n", "rank", "below", F.expr(bin_expr))
        .agg(*_bin_agg_exprs())
        .withColumn("below", F.col("below") + _count_in_preceding_bins([*keys, "rank"]))
    )


def _interpolate(position: str) -> Column:
    lower, upper = (
        f"max(IF(rank = {round_fn}({position}), low, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")
