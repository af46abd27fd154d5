"""Service telemetry queries over requests, counters and gauges."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from frostline.config import LATENCY_BUCKET_BOUNDS
from frostline.functions.histogram import Histogram
from frostline.functions.timestamps import MINUTE
from frostline.jobs.monitoring import (
    dashboard_from_log,
    load_service_log,
    write_gauge_status,
    write_request_panel,
)
from frostline.operators import counters, gauges, requests
from frostline.operators.requests import REFRESH_INTERVAL, Panel
from frostline.plans.workspace import new_store
from frostline.sources.dataset import read_table

CHART_START = datetime(2025, 2, 25, 23)
CHART_END = datetime(2025, 2, 26, 1)


def request_dashboard(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = MINUTE,
    refresh: timedelta = REFRESH_INTERVAL,
    bounds: Sequence[float] = LATENCY_BUCKET_BOUNDS,
) -> DataFrame:
    """Write and return the panel of request rate, error rate and latency quantiles per endpoint and sliding window."""
    panel = Panel(window, refresh, Histogram(tuple(bounds)))
    return write_request_panel(
        new_store(spark, data_dir), read_table(spark, data_dir, "api_requests"), panel
    )


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's latency in milliseconds, log level and log message."""
    return requests.build_log_records(read_table(spark, data_dir, "api_requests"))


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of requests and errors per endpoint at one-minute granularity."""
    return requests.compute_running_counters(
        read_table(spark, data_dir, "api_requests")
    )


def latency_histogram(
    spark: SparkSession, data_dir: str, bounds: Sequence[float] = LATENCY_BUCKET_BOUNDS
) -> DataFrame:
    """Build each endpoint's cumulative latency histogram, with its sum and count."""
    return requests.build_endpoint_histograms(
        read_table(spark, data_dir, "api_requests"), Histogram(tuple(bounds))
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's latency percentiles from raw latencies, at finer resolution than histogram buckets."""
    return requests.estimate_latency_percentiles(
        read_table(spark, data_dir, "api_requests")
    )


def approx_series_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of series requested per endpoint, by five-minute window and overall."""
    return requests.estimate_distinct_series(
        read_table(spark, data_dir, "api_requests")
    )


def parse_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into a table of typed requests and return it. Non-matching lines are quarantined."""
    return load_service_log(
        new_store(spark, data_dir), read_table(spark, data_dir, "service_log")
    )


def service_log_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the service dashboard panel using only the raw log lines."""
    return dashboard_from_log(
        new_store(spark, data_dir), read_table(spark, data_dir, "service_log")
    )


def scraped_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request rate over one-minute windows from scraped counters, handling counter resets."""
    return counters.compute_counter_rates(
        read_table(spark, data_dir, "counter_scrapes"), "requests_total", "request_rate"
    )


def scraped_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors per second from a scraped counter that is absent until the first error."""
    return counters.compute_counter_rates(
        read_table(spark, data_dir, "counter_scrapes"), "errors_total", "error_rate"
    )


def scraped_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide latency quantiles per endpoint and minute from all instances' scraped histograms."""
    return counters.compute_fleet_latency_quantiles(
        read_table(spark, data_dir, "counter_scrapes")
    )


def counter_totals_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime request count, error count and mean latency per instance and endpoint across restarts."""
    return counters.compute_lifetime_totals(
        read_table(spark, data_dir, "counter_scrapes")
    )


def accuracy_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each gauge's latest value with its green, yellow or red threshold band."""
    return write_gauge_status(
        new_store(spark, data_dir), read_table(spark, data_dir, "gauge_updates")
    )


def gauge_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CHART_START,
    end: datetime = CHART_END,
    tick: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Sample each series' MAE and RMSE gauges at `tick` intervals for the dashboard's time series chart."""
    return gauges.sampled_history(
        read_table(spark, data_dir, "gauge_updates"), start, end, tick
    )


def accuracy_band_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous intervals that each series' MAE gauge spent in the green, yellow or red band."""
    return gauges.band_episodes(read_table(spark, data_dir, "gauge_updates"))
