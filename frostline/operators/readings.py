"""Clean, deduplicate and resample the hourly readings pushed by the two feeds."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.config import STEP
from frostline.functions.measures import is_number, nan_to_null
from frostline.functions.timestamps import DAY, bucket_start, timestamp_literal

# Number of days before the provider finalizes a day's values.
SETTLING_DAYS = 5


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null timestamp and a numeric temperature."""
    return readings.filter(F.isnotnull("ts") & is_number("temperature"))


def deduplicate_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the distinct valid readings. Rows with the same id are exact duplicates."""
    return filter_valid_readings(readings).distinct()


def resample(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "temperature",
    step: timedelta = STEP,
) -> DataFrame:
    """Average the non-null values of `value_col` per key and time bucket, labelled by bucket start.

    Partial buckets are kept and empty buckets produce no row. Supports streaming DataFrames.
    """
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, bucket_start("ts", step).alias("ts"))
        .agg(F.avg(value_col).alias(value_col), F.count("*").alias("n_readings"))
    )


def as_series(
    df: DataFrame, series_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Map the given columns to `series_id`, `ts` and `value`, dropping rows with nulls or non-finite values."""
    series_df = df.select(
        F.col(series_col).alias("series_id"),
        F.col(time_col).cast("timestamp_ntz").alias("ts"),
        F.col(value_col).cast("double").alias("value"),
    )
    return series_df.dropna().filter(F.abs("value") < float("inf"))


def filter_ingest_windows(
    readings: DataFrame, run_day: date, archive_days: int = 35, recent_days: int = 7
) -> DataFrame:
    """Return the deduplicated readings in the ingest windows for `run_day`, with NaN converted to null.

    The archive feed's window covers its last finalized day and the preceding `archive_days`. The recent
    feed's window covers `run_day` and the preceding `recent_days`.
    """

    def in_feed_window(feed: str, last_day: date, lookback_days: int) -> Column:
        start = timestamp_literal(last_day - lookback_days * DAY)
        end = timestamp_literal(last_day + DAY)
        return (F.col("feed") == feed) & (F.col("ts") >= start) & (F.col("ts") < end)

    in_window = in_feed_window(
        "archive", run_day - SETTLING_DAYS * DAY, archive_days
    ) | in_feed_window("recent", run_day, recent_days)
    return (
        readings.filter(in_window)
        .select(
            "reading_id",
            "series_id",
            "feed",
            "ts",
            nan_to_null("temperature").alias("temperature"),
        )
        .distinct()
    )


def get_first_arrivals(readings: DataFrame) -> DataFrame:
    """Return the first reading received per series and timestamp. Expects `deduplicate_valid_readings` output."""
    first_arrival = F.min(F.struct("received_at", "feed", "reading_id", "temperature"))
    return (
        readings.groupBy("series_id", "ts")
        .agg(first_arrival.alias("first"))
        .select(
            "series_id", "ts", "first.reading_id", "first.feed", "first.temperature"
        )
    )
