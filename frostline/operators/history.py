"""Build each series' 3-hourly history, select its latest rows and run data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.config import HISTORY_ROWS, STEP
from frostline.errors import EmptyStoreError
from frostline.functions.timestamps import (
    MICROSECOND,
    timestamp_literal,
    time_text,
    count_whole_intervals,
)
from frostline.operators.joins import lookup_join
from frostline.operators.sequences import (
    by_series_time,
    top_n_per_key,
    with_lags,
    with_position,
)

RECENT_ROWS = 15

# The reason a tail from `collect_series_tails` is unusable for forecasting, or null if it is valid.
TAIL_ERROR_REASON = f"""
    CASE
        WHEN newest IS NULL THEN 'empty'
        WHEN size(newest) < {HISTORY_ROWS} THEN 'short'
        WHEN exists(newest, row -> row.temperature IS NULL) THEN 'null_in_tail'
    END
"""


def require_observations(observations: DataFrame) -> DataFrame:
    """Return `observations`, or raise `EmptyStoreError` if there are none."""
    if observations.isEmpty():
        raise EmptyStoreError(
            "the observation store is empty; run the ingest job first"
        )
    return observations


def extend_archive(archive: DataFrame, observations: DataFrame) -> DataFrame:
    """Union the archive with observations newer than their series' last archived row, adding a `source` column.

    Stored observations are provisional, so they never overwrite archive rows or backfill gaps between them.
    """
    archive_ends = archive.groupBy("series_id").agg(F.max("ts").alias("archive_end"))
    newer_rows = lookup_join(
        observations, archive_ends, ["series_id"], "ts", "left"
    ).filter("archive_end IS NULL OR ts > archive_end")
    columns = ["series_id", "ts", "temperature"]
    return archive.selectExpr(*columns, "'archive' AS source").union(
        newer_rows.selectExpr(*columns, "'store' AS source")
    )


def summarize_source_coverage(history: DataFrame) -> DataFrame:
    """Compute row counts and time ranges per series and source, with totals over sources (`all`) and series (null)."""
    source_stats = history.groupBy("series_id", "source").agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        source_stats.cube("series_id", "source")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .fillna("all", ["source"])
    )


def get_latest_rows(observations: DataFrame, limit: int = HISTORY_ROWS) -> DataFrame:
    """Return the latest `limit` rows of each series."""
    return top_n_per_key(observations, ["series_id"], [F.desc("ts")], limit).drop(
        "place"
    )


def collect_series_tails(
    observations: DataFrame, limit: int = HISTORY_ROWS
) -> DataFrame:
    """Collect each series' latest `limit` timestamps and temperatures into the array `newest`, oldest first."""
    tail_array = F.sort_array(F.collect_list(F.struct("ts", "temperature")))
    return (
        get_latest_rows(observations, limit)
        .groupBy("series_id")
        .agg(tail_array.alias("newest"))
    )


def get_numbered_recent_rows(
    observations: DataFrame, limit: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest `limit` rows of each series, with a 1-based `position` in chronological order."""
    return (
        collect_series_tails(observations, limit)
        .select("series_id", F.posexplode("newest").alias("index", "row"))
        .selectExpr("series_id", "index + 1 AS position", "row.ts", "row.temperature")
    )


def format_export_rows(observations: DataFrame) -> DataFrame:
    """Add each row's `position` within its series and format its timestamp and date as strings."""
    return with_position(observations, by_series_time()).select(
        "series_id",
        "position",
        time_text("ts").alias("time_text"),
        F.col("ts").cast("date").cast("string").alias("day_text"),
        "temperature",
    )


def check_readiness(
    sites: DataFrame, observations: DataFrame, stale_before: datetime
) -> DataFrame:
    """Return the forecast readiness status of every configured or observed series.

    `empty`, `short` and `null_in_tail` block forecasting. `stale` and `gap_in_tail` only warn of unreliable inputs.
    """
    first_ts = F.expr("newest[0].ts")
    last_ts = F.expr("element_at(newest, -1).ts")
    warning_reason = F.when(last_ts < timestamp_literal(stale_before), "stale").when(
        last_ts - first_ts > F.lit((HISTORY_ROWS - 1) * STEP), "gap_in_tail"
    )
    observed_series = collect_series_tails(observations).join(
        observations.groupBy("series_id").count(), "series_id"
    )
    return (
        sites.selectExpr("series_id", "true AS known")
        .join(observed_series, "series_id", "full")
        .select(
            "series_id",
            F.isnotnull("known").alias("known"),
            F.coalesce("count", F.lit(0)).alias("n_rows"),
            last_ts.alias("last_ts"),
            F.coalesce(F.expr(TAIL_ERROR_REASON), warning_reason, F.lit("ready")).alias(
                "status"
            ),
        )
    )


def find_gaps(observations: DataFrame) -> DataFrame:
    """Find consecutive non-null observations more than one step apart and count the missing steps between them."""
    non_null_rows = observations.filter("temperature IS NOT NULL").select(
        "series_id", "ts"
    )
    n_missing = count_whole_intervals(
        "before_ts", F.col("ts") - F.lit(MICROSECOND), STEP
    )
    return (
        with_lags(non_null_rows, by_series_time(), {"before_ts": ("ts", 1)})
        .filter(F.col("ts") - F.col("before_ts") > F.lit(STEP))
        .select(
            "series_id",
            "before_ts",
            F.col("ts").alias("after_ts"),
            n_missing.alias("n_missing"),
        )
    )


def compute_archive_drift(observations: DataFrame, archive: DataFrame) -> DataFrame:
    """Summarize per-series differences between stored and archived temperatures at matching timestamps."""
    archived_values = archive.selectExpr("series_id", "ts", "temperature AS settled")
    return (
        observations.filter("temperature IS NOT NULL")
        .join(archived_values, ["series_id", "ts"])
        .selectExpr("series_id", "temperature - settled AS difference")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("difference").alias("mean_difference"),
            F.avg(F.abs("difference")).alias("mean_abs_difference"),
            F.max(F.abs("difference")).alias("max_abs_difference"),
        )
    )
