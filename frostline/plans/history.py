"""Queries on each series' observation history and its data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.jobs.ingest import export_series
from frostline.jobs.studies import diagnose_series
from frostline.operators import history
from frostline.plans.workspace import new_store
from frostline.session import materialize
from frostline.sources.archive_csv import archive_from_files
from frostline.sources.dataset import read_table

STALE_BEFORE = datetime(2025, 2, 25)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_from_files(read_table(spark, data_dir, "archive_files"))


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' archive extended with newer stored observations."""
    return history.extend_archive(
        materialize(_read_archive(spark, data_dir)),
        read_table(spark, data_dir, "observations"),
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training row counts and date ranges by source (archive or store), per series and overall."""
    return history.summarize_source_coverage(extend_history(spark, data_dir))


def provisional_vs_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-series drift between the values stored at first ingest and the finalized archive."""
    return history.compute_archive_drift(
        read_table(spark, data_dir, "observations"), _read_archive(spark, data_dir)
    )


def export_ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored observations in time order within each series, with timestamps formatted as strings."""
    return export_series(new_store(spark, data_dir, "observations"))


def recent_history(
    spark: SparkSession, data_dir: str, count: int = history.RECENT_ROWS
) -> DataFrame:
    """Return the latest `count` observations per series, oldest first. Raises an error if the store is empty."""
    return history.get_numbered_recent_rows(
        history.require_observations(read_table(spark, data_dir, "observations")), count
    )


def forecast_readiness(
    spark: SparkSession, data_dir: str, stale_before: datetime = STALE_BEFORE
) -> DataFrame:
    """Report whether each site is ready for forecasting, with the reason if it is not."""
    sites, observations = (
        read_table(spark, data_dir, name) for name in ("sites", "observations")
    )
    return history.check_readiness(sites, observations, stale_before)


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series' 3-hour grid. After a gap, row-based lags are older than their offset implies."""
    return history.find_gaps(read_table(spark, data_dir, "observations"))


def series_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' ACF, PACF and unit-root test, for selecting lags and model orders."""
    return diagnose_series(new_store(spark, data_dir, "observations"))
