"""Queries that ingest raw exports, downloads and readings into tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.jobs.archive import load_exports, load_provider_files
from frostline.jobs.ingest import ingest_downloads, initialise, load_readings
from frostline.operators.downloads import account_for, first_offers, with_offers
from frostline.operators.readings import (
    resample,
    filter_ingest_windows,
    deduplicate_valid_readings,
)
from frostline.plans.workspace import new_store
from frostline.session import materialize
from frostline.sources.archive_csv import malformed_lines, parse_lines, split_lines
from frostline.sources.dataset import read_table, table_path
from frostline.sources.feed_json import (
    distinct_downloads,
    downloads_to_parse,
    hourly_rows,
    parse_downloads,
    rejected_downloads,
)
from frostline.sources.landing import write_text_files, sanitize_file_name

RUN_DAY = date(2025, 2, 25)


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the observation store and forecast log twice to exercise idempotency, and return table statistics."""
    store = new_store(spark, data_dir)
    source_paths = table_path(data_dir, "observations"), table_path(
        data_dir, "forecast_log"
    )
    initialise(store, *source_paths)
    return initialise(store, *source_paths)


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed downloads into the observations table and return it, with each new row's source `fetch_id`."""
    store = new_store(spark, data_dir, "observations")
    ingest_downloads(store, table_path(data_dir, "feed_payloads"))
    return store.observations.read()


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an ingest and report each download's outcome, candidate row count and new row count."""
    payloads, observations = (
        read_table(spark, data_dir, name) for name in ("feed_payloads", "observations")
    )
    downloads = materialize(with_offers(parse_downloads(downloads_to_parse(payloads))))
    return account_for(
        downloads,
        first_offers(downloads).join(observations, ["series_id", "ts"], "left_anti"),
    )


def read_hourly_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rows of valid downloads, and quarantine invalid downloads with a rejection reason."""
    parsed = materialize(
        parse_downloads(
            distinct_downloads(read_table(spark, data_dir, "feed_payloads"))
        )
    )
    new_store(spark, data_dir).rejected_downloads.replace(rejected_downloads(parsed))
    return hourly_rows(parsed)


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports to a landing directory as CSV files and load them into a table of 3-hour means."""
    store = new_store(spark, data_dir)
    files = read_table(spark, data_dir, "archive_files")
    write_text_files(
        files.withColumn("name", F.format_string("%d_%d.csv", "series_id", "file_id")),
        f"{store.root}/landing",
    )
    return load_exports(store, f"{store.root}/landing")


def ingest_provider_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land exports and responses as files without series IDs, then load them, matching sites by coordinates."""
    exports = read_table(spark, data_dir, "archive_files").select(
        F.format_string(
            "%d-%s.csv",
            "file_id",
            sanitize_file_name(F.regexp_replace("file_name", r"\.csv$", "")),
        ),
        "content",
    )
    successful_payloads = read_table(spark, data_dir, "feed_payloads").filter(
        "http_status = 200 AND body IS NOT NULL"
    )
    responses = distinct_downloads(successful_payloads).select(
        F.format_string("%d.json", "fetch_id"), "body"
    )
    store = new_store(spark, data_dir)
    write_text_files(
        exports.union(responses).toDF("name", "content"), f"{store.root}/landing"
    )
    return load_provider_files(
        store, f"{store.root}/landing", read_table(spark, data_dir, "sites")
    )


def read_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export data line with its position and parse status. Also quarantine malformed lines as raw text."""
    lines = parse_lines(split_lines(read_table(spark, data_dir, "archive_files")))
    new_store(spark, data_dir).rejected_lines.replace(malformed_lines(lines))
    return lines.drop("line")


def feed_windows(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    archive_days: int = 35,
    recent_days: int = 7,
) -> DataFrame:
    """Return the archive (final) and recent (provisional) readings within the ingest windows for `run_day`."""
    return filter_ingest_windows(
        read_table(spark, data_dir, "hourly_readings"),
        run_day,
        archive_days,
        recent_days,
    )


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample hourly readings to 3-hour means per series and feed."""
    return resample(
        deduplicate_valid_readings(read_table(spark, data_dir, "hourly_readings")),
        ["series_id", "feed"],
    )


def insert_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings into an insert-only table, keeping the first value received per series and timestamp."""
    return load_readings(
        new_store(spark, data_dir), read_table(spark, data_dir, "hourly_readings")
    )
