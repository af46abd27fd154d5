"""Compute service metrics from a log with one record per completed HTTP request."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.histogram import LATENCY_HISTOGRAM, Histogram
from frostline.functions.timestamps import (
    MICROSECOND,
    MINUTE,
    bucket_start,
    format_duration,
)

REFRESH_INTERVAL = timedelta(seconds=5)
_IS_ERROR = "status >= 400"


@dataclass(frozen=True)
class Panel:
    """Dashboard panel settings: sliding window length, refresh (slide) interval and histogram for quantiles."""

    window: timedelta = MINUTE
    refresh: timedelta = REFRESH_INTERVAL
    histogram: Histogram = LATENCY_HISTOGRAM

    @property
    def pane(self) -> timedelta:
        """The pane duration: the greatest common divisor of the window length and refresh interval."""
        return (
            math.gcd(self.window // MICROSECOND, self.refresh // MICROSECOND)
            * MICROSECOND
        )


DEFAULT_PANEL = Panel()


def build_log_records(requests: DataFrame) -> DataFrame:
    """Return each request's latency in milliseconds, log level and service log message."""
    message_expr = """
        concat('[', method, '] ', endpoint, ' | status=', status, ' | latency=', format_string('%.2f', latency_ms),
               'ms | model=', coalesce(model_id, 'unknown'))
    """
    return requests.selectExpr(
        "*", "bround(latency_s * 1000, 2) AS latency_ms"
    ).selectExpr(
        "request_id",
        "latency_ms",
        f"IF({_IS_ERROR}, 'WARNING', 'INFO') AS level",
        f"{message_expr} AS message",
    )


def compute_running_counters(requests: DataFrame) -> DataFrame:
    """Count requests and errors per endpoint and minute, with running totals through the end of each minute."""
    running_window = (
        Window.partitionBy("endpoint")
        .orderBy("minute_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        "requests_total": F.sum("n_requests").over(running_window),
        "errors_total": F.sum("n_errors").over(running_window),
    }
    return (
        requests.groupBy("endpoint", bucket_start("ts", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("n_requests"),
            F.expr(f"count_if({_IS_ERROR}) AS n_errors"),
        )
        .withColumns(totals)
    )


def build_endpoint_histograms(
    requests: DataFrame, histogram: Histogram = LATENCY_HISTOGRAM
) -> DataFrame:
    """Return one row per endpoint and latency bucket, including empty buckets. The last `upper_bound` is null."""
    bounds = [*(f"{bound}D" for bound in histogram.bounds), "CAST(NULL AS double)"]
    bucket_structs = ", ".join(
        f"struct({bucket_no} AS bucket_no, {bound} AS upper_bound, {column} AS n_at_most)"
        for bucket_no, (bound, column) in enumerate(
            zip(bounds, histogram.columns, strict=True), start=1
        )
    )
    return (
        requests.groupBy("endpoint")
        .agg(*histogram.count("latency_s"), F.sum("latency_s").alias("latency_sum_s"))
        .selectExpr(
            "endpoint",
            f"inline(array({bucket_structs}))",
            f"{histogram.total} AS n_requests",
            "latency_sum_s",
        )
    )


def request_panes(requests: DataFrame, panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Aggregate error counts and latency histograms per endpoint and pane. Supports streaming DataFrames."""
    return requests.groupBy(
        "endpoint", bucket_start("ts", panel.pane).alias("pane_start")
    ).agg(
        F.expr(f"count_if({_IS_ERROR}) AS n_errors"),
        *panel.histogram.count("latency_s"),
    )


def compute_panel_metrics(panes: DataFrame, panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Compute per-second rates and latency quantiles for each non-empty sliding window.

    Pre-aggregated panes, rather than individual requests, are replicated across the overlapping windows.
    """
    window_seconds = panel.window.total_seconds()
    return (
        panes.groupBy(
            "endpoint",
            F.window(
                "pane_start",
                format_duration(panel.window),
                format_duration(panel.refresh),
            ),
        )
        .agg(F.sum("n_errors").alias("n_errors"), *panel.histogram.merge())
        .select(
            "endpoint",
            F.col("window.end").alias("window_end"),
            (F.col(panel.histogram.total) / window_seconds).alias("request_rate"),
            (F.col("n_errors") / window_seconds).alias("error_rate"),
            *panel.histogram.panel_quantiles(),
        )
    )


def estimate_latency_percentiles(
    requests: DataFrame, accuracy: int = 4000
) -> DataFrame:
    """Compute the maximum and approximate p50, p95 and p99 latency per endpoint.

    The relative rank error of each percentile is at most 1 / `accuracy`.
    """
    return (
        requests.groupBy("endpoint")
        .agg(
            F.count("*").alias("n_requests"),
            F.max("latency_s").alias("max_latency_s"),
            F.expr(
                f"percentile_approx(latency_s, array(0.5, 0.95, 0.99), {accuracy}) AS p"
            ),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99")
    )


def estimate_distinct_series(
    requests: DataFrame, window: timedelta = 5 * MINUTE, sketch_bits: int = 15
) -> DataFrame:
    """Estimate the number of distinct series requested from each endpoint, per window and overall (null window).

    Overall rows merge the per-window HyperLogLog sketches. 15 bits give a standard error of 0.6%.
    """
    return (
        requests.filter("series_id IS NOT NULL")
        .groupBy("endpoint", bucket_start("ts", window).alias("window_start"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("series_id", sketch_bits).alias("sketch"),
        )
        .groupingSets(
            [["endpoint", "window_start"], ["endpoint"]], "endpoint", "window_start"
        )
        .agg(
            F.sum("n").alias("n_requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_series"),
        )
    )
