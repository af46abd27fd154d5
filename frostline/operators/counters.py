"""Service metrics from scraped cumulative counters, which reset to zero when an instance restarts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.histogram import LATENCY_HISTOGRAM, Histogram
from frostline.functions.timestamps import (
    MICROSECOND,
    MINUTE,
    bucket_start,
    format_duration,
    count_whole_intervals,
)
from frostline.operators.requests import REFRESH_INTERVAL
from frostline.operators.sequences import Ordering, with_lags

COUNTER_KEYS = ["instance_id", "endpoint"]


def _with_previous_sample(scrapes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate samples and add a `previous_` lag column for each of `columns`."""
    ordering = Ordering(
        COUNTER_KEYS, ["scraped_at"], bucket_start("scraped_at", MINUTE)
    )
    samples = scrapes.select(*COUNTER_KEYS, "scraped_at", *columns).distinct()
    return with_lags(
        samples, ordering, {f"previous_{column}": (column, 1) for column in columns}
    )


def compute_counter_rates(
    scrapes: DataFrame,
    counter_col: str,
    rate_col: str,
    window: timedelta = MINUTE,
    refresh_interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Compute the per-second rate of `counter_col` at every tick whose trailing window has at least two samples.

    The increase between samples is extrapolated to the window boundaries. If a boundary is at least 1.1 average
    sample intervals away, the counter is assumed absent there and is extrapolated by only half an interval on that
    side. Backward extrapolation also stops at the time the counter would have been zero.
    """
    samples = _with_previous_sample(
        scrapes.selectExpr("*", f"{counter_col} AS total").filter("total IS NOT NULL"),
        ["total"],
    )
    # Windows must cover (start, tick], so each sample is shifted back by one microsecond.
    window_end = F.window(
        "placed_at", format_duration(window), format_duration(refresh_interval)
    )["end"]
    window_stats = (
        samples.selectExpr(
            "*", "IF(total >= previous_total, total - previous_total, total) AS rise"
        )
        .withColumn("placed_at", F.col("scraped_at") - F.lit(MICROSECOND))
        .groupBy(*COUNTER_KEYS, window_end.alias("tick"))
        .agg(
            F.count("*").alias("n_samples"),
            F.expr("sum(rise) - min_by(rise, scraped_at) AS increase"),
            F.min_by("total", "scraped_at").alias("first_total"),
            F.min("scraped_at").alias("first_at"),
            F.max("scraped_at").alias("last_at"),
        )
    )
    durations_us = {
        "span": count_whole_intervals("first_at", "last_at", MICROSECOND),
        "head": count_whole_intervals(
            F.col("tick") - F.lit(window), "first_at", MICROSECOND
        ),
        "tail": count_whole_intervals("last_at", "tick", MICROSECOND),
    }
    start_extrapolation, end_extrapolation = (
        f"IF(10 * {gap_col} * (n_samples - 1) >= 11 * span, span / (n_samples - 1) / 2, {gap_col})"
        for gap_col in ("head", "tail")
    )
    extrapolated_span = f"span + least({start_extrapolation}, span * try_divide(first_total, increase)) + {end_extrapolation}"
    rate = f"increase * ({extrapolated_span}) / span / {window.total_seconds()}D"
    return (
        window_stats.filter("n_samples >= 2")
        .withColumns(durations_us)
        .selectExpr(
            *COUNTER_KEYS, "tick", "n_samples", "increase", f"{rate} AS {rate_col}"
        )
    )


def compute_fleet_latency_quantiles(
    scrapes: DataFrame, histogram: Histogram = LATENCY_HISTOGRAM
) -> DataFrame:
    """Compute latency quantiles per endpoint and minute from histogram bucket increases summed across instances."""
    bucket_exprs = {
        column: (
            f"get(latency_buckets, {index})",
            f"get(previous_latency_buckets, {index})",
        )
        for index, column in enumerate(histogram.columns)
    }
    is_reset = " OR ".join(
        f"{current} < {previous}" for current, previous in bucket_exprs.values()
    )
    bucket_increases = [
        F.expr(f"sum({current} - IF(restarted, 0, {previous})) AS {column}")
        for column, (current, previous) in bucket_exprs.items()
    ]
    return (
        _with_previous_sample(scrapes, ["latency_buckets"])
        .filter("previous_latency_buckets IS NOT NULL")
        .withColumn("restarted", F.expr(is_reset))
        .groupBy("endpoint", bucket_start("scraped_at", MINUTE).alias("minute_start"))
        .agg(*bucket_increases)
        .filter(f"{histogram.total} > 0")
        .select(
            "endpoint",
            "minute_start",
            F.col(histogram.total).alias("n_requests"),
            *histogram.panel_quantiles(),
        )
    )


def compute_lifetime_totals(scrapes: DataFrame) -> DataFrame:
    """Compute each counter's total across restarts: its latest value plus its value before each reset."""

    def build_total_expr(column: str) -> str:
        return f"sum(IF(reset, previous_{column}, 0)) + max_by({column}, scraped_at)"

    return (
        _with_previous_sample(
            scrapes.fillna(0, ["errors_total"]),
            ["requests_total", "errors_total", "latency_sum_s"],
        )
        .selectExpr("*", "requests_total < previous_requests_total AS reset")
        .groupBy(*COUNTER_KEYS)
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if("reset").alias("n_resets"),
            F.expr(f"{build_total_expr('requests_total')} AS n_requests"),
            F.expr(f"{build_total_expr('errors_total')} AS n_errors"),
            F.expr(
                f"try_divide({build_total_expr('latency_sum_s')}, {build_total_expr('requests_total')}) AS mean_latency_s"
            ),
        )
    )
