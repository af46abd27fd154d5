"""Operators on the append-only forecast log, where a higher `forecast_id` means a later write.

A batch is the set of rows that share a series, issue time and model.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.config import HORIZON, STEP
from frostline.functions.periods import has_prefix
from frostline.functions.timestamps import (
    EPOCH,
    MICROSECOND,
    timestamp_literal,
    count_whole_intervals,
)
from frostline.operators.sequences import IDS_PER_BLOCK, Ordering, id_block, with_ids
from frostline.session import repartition_by_size

TARGET_KEYS = ["series_id", "target_ts"]
BATCH_KEYS = ["series_id", "issued_at", "model_id"]

# A typical batch has adjacent IDs and gets one salt value (`lane`). A very large batch is spread across all of them.
_BATCH_SALT_EXPR = "pmod(forecast_id div 4096, 1024)"


def get_latest_forecasts(log: DataFrame) -> DataFrame:
    """Return the last-written row per series and target, even if it contains nulls, with its `n_versions` count.

    Each column is aggregated separately so that Spark can prune those the caller does not use.
    """
    value_columns = [
        name for name in log.columns if name not in (*TARGET_KEYS, "forecast_id")
    ]
    return log.groupBy(*TARGET_KEYS).agg(
        F.max("forecast_id").alias("forecast_id"),
        *(F.expr(f"max_by({name}, forecast_id) AS {name}") for name in value_columns),
        F.count("*").alias("n_versions"),
    )


def get_forecasts_by_time_prefix(
    log: DataFrame, prefix: str | None = None
) -> DataFrame:
    """Return the latest forecasts whose target timestamp matches a year, month, day or hour `prefix`."""
    return get_latest_forecasts(log.filter(has_prefix("target_ts", prefix))).select(
        *TARGET_KEYS, "predicted", "model_id"
    )


def get_forecasts_with_min_lead(
    log: DataFrame, observations: DataFrame, min_lead: timedelta
) -> DataFrame:
    """Return the latest forecast issued at least `min_lead` before each target, with the `actual` value if known."""
    eligible_forecasts = log.filter(
        F.col("target_ts") - F.col("issued_at") >= F.lit(min_lead)
    )
    actuals = observations.selectExpr(
        "series_id", "ts AS target_ts", "temperature AS actual"
    )
    return (
        get_latest_forecasts(eligible_forecasts)
        .join(actuals, TARGET_KEYS, "left")
        .select(*TARGET_KEYS, "forecast_id", "issued_at", "predicted", "actual")
    )


def with_forecast_ids(
    batch: DataFrame, boundary_id: int, above: bool = True
) -> DataFrame:
    """Assign unique IDs above (or below) `boundary_id` that increase with issue time and step within each series."""
    return with_ids(
        batch, "forecast_id", "series_id", ["issued_at", "step"], boundary_id, above
    )


def get_batch_starts(log: DataFrame) -> DataFrame:
    """Return each batch's `first_target`, with one row per salt value (`lane`) present in the batch."""
    first_target = F.min(F.min("target_ts")).over(Window.partitionBy(*BATCH_KEYS))
    return log.groupBy(*BATCH_KEYS, F.expr(_BATCH_SALT_EXPR).alias("lane")).agg(
        first_target.alias("first_target")
    )


def join_batches(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Join batch-level columns onto the log. `batches` must be keyed like the output of `get_batch_starts`."""
    # Wrap the model ID in a struct to make the join key null-safe.
    model_key = F.struct("model_id")
    salted_log = log.withColumns({"lane": F.expr(_BATCH_SALT_EXPR), "model": model_key})
    lookup = batches.withColumn("model", model_key).drop("model_id")
    return salted_log.join(lookup, ["series_id", "issued_at", "model", "lane"]).drop(
        "model", "lane"
    )


def with_step(forecasts: DataFrame, log: DataFrame) -> DataFrame:
    """Add `step` to `forecasts` from the log: 1 plus the whole 3-hour intervals since their batch's first target."""
    step = (count_whole_intervals("first_target", "target_ts", STEP) + 1).cast("int")
    return (
        join_batches(forecasts, get_batch_starts(log))
        .withColumn("step", step)
        .drop("first_target")
    )


def audit_batch_completeness(log: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Summarize each batch. A `complete` batch has exactly `horizon` forecasts, all non-null, at consecutive steps."""
    grid_offset = F.pmod(
        count_whole_intervals(timestamp_literal(EPOCH), "target_ts", MICROSECOND),
        STEP // MICROSECOND,
    )
    target_counts = log.groupBy(*BATCH_KEYS, "target_ts").agg(
        F.count("*").alias("n"), F.count("predicted").alias("filled")
    )
    is_evenly_spaced = (F.min(grid_offset) == F.max(grid_offset)) & (
        F.max("target_ts") - F.min("target_ts") == F.lit((horizon - 1) * STEP)
    )
    has_expected_counts = F.expr(
        f"count(*) = {horizon} AND sum(n) = {horizon} AND sum(filled) = {horizon}"
    )
    return target_counts.groupBy(*BATCH_KEYS).agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_targets"),
        F.expr("sum(n - filled) AS n_null"),
        F.min("target_ts").alias("first_target"),
        F.max("target_ts").alias("last_target"),
        F.expr("sum(IF(target_ts <= issued_at, n, 0)) AS n_past"),
        (has_expected_counts & is_evenly_spaced).alias("complete"),
    )


def summarize_revisions(
    log: DataFrame, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Summarize how the prediction changed for each target with at least two non-null forecasts.

    Versions are pre-aggregated per ID block, and changes across block boundaries are derived from those aggregates.
    The log is counted up front so that both stages can be repartitioned to a fixed task size.
    """
    ordering = Ordering(
        TARGET_KEYS, ["forecast_id"], id_block("forecast_id", ids_per_block)
    )
    n_rows = log.count()
    block_stats = (
        repartition_by_size(
            ordering.with_block(log.filter("predicted IS NOT NULL")),
            ordering.block_keys,
            n_rows,
        )
        .withColumn(
            "jump",
            F.abs(F.col("predicted") - F.lag("predicted").over(ordering.within_block)),
        )
        .groupBy(*ordering.block_keys)
        .agg(
            F.count("*").alias("n"),
            F.min("forecast_id").alias("first_id"),
            F.min_by("predicted", "forecast_id").alias("first"),
            F.max_by("predicted", "forecast_id").alias("last"),
            F.min("predicted").alias("lowest"),
            F.max("predicted").alias("highest"),
            F.max("jump").alias("jump_within"),
        )
    )
    return (
        repartition_by_size(block_stats, TARGET_KEYS, n_rows)
        .withColumn(
            "jump_into",
            F.abs(F.col("first") - F.lag("last").over(ordering.across_blocks)),
        )
        .groupBy(*TARGET_KEYS)
        .agg(
            F.sum("n").alias("n_versions"),
            F.min_by("first", "first_id").alias("first_predicted"),
            F.max_by("last", "first_id").alias("last_predicted"),
            F.expr("max(highest) - min(lowest) AS spread"),
            F.max(F.greatest("jump_within", "jump_into")).alias("largest_jump"),
        )
        .filter("n_versions >= 2")
    )


def compute_monthly_coverage(log: DataFrame, observations: DataFrame) -> DataFrame:
    """Count matched, observation-only and forecast-only timestamps per series and month."""
    observed_times = observations.selectExpr(
        "series_id", "ts", "true AS observed", "false AS forecast"
    )
    forecast_times = log.selectExpr(
        "series_id", "target_ts AS ts", "false AS observed", "true AS forecast"
    )
    return (
        observed_times.union(forecast_times)
        .groupBy("series_id", "ts")
        .agg(
            F.bool_or("observed").alias("observed"),
            F.bool_or("forecast").alias("forecast"),
        )
        .groupBy("series_id", F.expr("trunc(CAST(ts AS date), 'month') AS month_start"))
        .agg(
            F.expr("count_if(observed AND forecast) AS n_matched"),
            F.expr("count_if(NOT forecast) AS n_only_observed"),
            F.expr("count_if(NOT observed) AS n_only_forecast"),
        )
    )
