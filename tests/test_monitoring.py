"""Tests for monitoring metrics and approximate aggregates beyond the defaults covered by the reference SQL."""

import re
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest

from frostline.config import FEATURES
from frostline.functions.histogram import Histogram
from frostline.operators.forecast_log import summarize_revisions
from frostline.operators.requests import (
    Panel,
    build_endpoint_histograms,
    compute_panel_metrics,
    request_panes,
    estimate_distinct_series,
)
from frostline.plans import accuracy, features, forecasting_sql, telemetry
from frostline.sources import schemas
from frostline.sources.dataset import read_table
from tests import brute_force
from tests.building import START, STEP, at, make_df, collect_tuples
from tests.comparing import assert_rows, assert_same_rows, run_sql

SECOND = timedelta(seconds=1)
TIMESTAMPS = [START + index * STEP for index in range(-9, 480)] + [
    at("2025-01-02 00:00:00.5"),
    at("2025-03-30 02:30"),
]
REQUESTS_SCHEMA = "endpoint string, ts timestamp_ntz, status int, latency_s double"


def filter_timestamps(spark, condition):
    return [
        ts
        for (ts,) in collect_tuples(
            make_df(spark, "ts timestamp_ntz", zip(TIMESTAMPS)).filter(condition)
        )
    ]


def filter_timestamps_by_text(predicate):
    return sorted(ts for ts in TIMESTAMPS if predicate(f"{ts:%Y-%m-%d %H:%M:%S}"))


def assert_approx_quantiles(values, estimates, rank_tolerance):
    assert list(estimates.values()) == sorted(estimates.values())
    for q, estimate in estimates.items():
        assert (
            sum(value < estimate - 1e-9 for value in values)
            <= (q + rank_tolerance) * len(values) + 1
        )
        assert (
            sum(value <= estimate + 1e-9 for value in values)
            >= (q - rank_tolerance) * len(values) - 1
        )


def test_panel_interpolates_quantiles_within_buckets(spark):
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [("/a", START, 200, 0.02)] * 5 + [("/a", START, 404, 0.2)] * 5,
    )
    expected = [
        ("/a", START + 5 * n * SECOND, 10 / 60, 5 / 60, 0.025, 0.235, 0.247)
        for n in range(1, 13)
    ]
    assert_rows(compute_panel_metrics(request_panes(requests_df)), expected)


def test_panel_supports_window_not_divisible_by_refresh_interval(spark):
    panel = Panel(10 * SECOND, 4 * SECOND, Histogram((1.0, 2.0)))
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [("/a", START + SECOND, 200, 0.5), ("/a", START + 3 * SECOND, 500, 9.0)],
    )
    assert_rows(
        compute_panel_metrics(request_panes(requests_df, panel), panel).drop(
            "endpoint", "p99"
        ),
        [
            (START + 2 * SECOND, 0.1, 0.0, 0.5, 0.95),
            *((START + end * SECOND, 0.2, 0.1, 1.0, 2.0) for end in (6, 10)),
        ],
    )


def test_histogram_supports_custom_bounds(spark):
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [("/a", START, 200, latency) for latency in (1e-6, 3.0, 3.5)],
    )
    result_df = build_endpoint_histograms(requests_df, Histogram((1e-05, 3)))
    assert collect_tuples(result_df, "bucket_no", "upper_bound", "n_at_most") == [
        (1, 1e-05, 1),
        (2, 3.0, 2),
        (3, None, 3),
    ]


@pytest.mark.parametrize("bounds", [(), (2.0, 1.0), (0.0, 1.0), (1.0, float("inf"))])
def test_histogram_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError, match="bounds"):
        Histogram(bounds)


@pytest.mark.parametrize("ids_per_block", [1, 2**40])
def test_revisions_are_independent_of_block_size(spark, odd_data, ids_per_block):
    result_df = summarize_revisions(
        read_table(spark, odd_data, "forecast_log"), ids_per_block
    )
    assert_same_rows(result_df, run_sql(forecasting_sql.FORECAST_REVISIONS, odd_data))


def test_revision_partition_count_scales_with_log_size(spark, monkeypatch):
    monkeypatch.setattr("frostline.session.ROWS_PER_TASK", 10)
    n_tasks = spark.sparkContext.defaultParallelism + 3
    rows = [
        (i, i // 2, START, START + STEP, i % 2 * 1.5, "m") for i in range(10 * n_tasks)
    ]
    result_df = summarize_revisions(make_df(spark, schemas.FORECAST_LOG, rows))
    assert result_df.rdd.getNumPartitions() == n_tasks
    assert_rows(
        result_df,
        [
            (series_id, START + STEP, 2, 0.0, 1.5, 1.5, 1.5)
            for series_id in range(5 * n_tasks)
        ],
    )


def test_approx_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    for request in brute_force.read_rows(data_dir, "api_requests"):
        latencies[request["endpoint"]].append(request["latency_s"])
    for row in telemetry.approx_latency_percentiles(spark, data_dir).collect():
        values = latencies.pop(row.endpoint)
        assert (row.n_requests, row.max_latency_s) == (len(values), max(values))
        assert_approx_quantiles(
            values, {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}, 0.001
        )
    assert not latencies


def test_approx_error_quantiles(spark, data_dir):
    actuals = {
        series_id: dict(rows)
        for series_id, rows in brute_force.read_series(data_dir).items()
    }
    errors = defaultdict(list)
    for row in brute_force.read_rows(data_dir, "forecast_log"):
        actual = actuals.get(row["series_id"], {}).get(row["target_ts"])
        if actual is not None and row["predicted"] is not None:
            errors[row["model_id"], (row["target_ts"] - row["issued_at"]).days].append(
                abs(actual - row["predicted"])
            )
    for row in accuracy.approx_error_quantiles(spark, data_dir).collect():
        values = errors.pop((row.model_id, row.lead_days))
        assert (row.n_points, row.max_abs_error) == (len(values), max(values))
        assert_approx_quantiles(
            values, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, 0.001
        )
    assert not errors


def test_approx_feature_quantiles(spark, data_dir):
    examples = brute_force.build_examples(data_dir)
    rows = features.approx_feature_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (split, name) for split in ("train", "test") for name in FEATURES
    )
    for row in rows:
        values = [
            example.inputs[FEATURES.index(row.feature)]
            for example in examples
            if example.split == row.split
        ]
        assert (row.n_rows, row.mean_value) == (
            len(values),
            pytest.approx(statistics.fmean(values), abs=1e-9),
        )
        assert_approx_quantiles(
            values, {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}, 0.005
        )


def test_approx_series_served(spark, data_dir):
    requested_series = defaultdict(list)
    for request in brute_force.read_rows(data_dir, "api_requests"):
        window_start = request["ts"] - (request["ts"] - START) % timedelta(minutes=5)
        for start in (window_start, None) if request["series_id"] is not None else ():
            requested_series[request["endpoint"], start].append(request["series_id"])
    for row in telemetry.approx_series_served(spark, data_dir).collect():
        series_ids = requested_series.pop((row.endpoint, row.window_start))
        assert (row.n_requests, row.n_series) == (
            len(series_ids),
            pytest.approx(len(set(series_ids)), abs=1),
        )
    assert not requested_series


def test_distinct_series_estimate_is_accurate_per_window_and_overall(spark):
    requests_df = spark.range(300_000).selectExpr(
        "'/a' AS endpoint",
        "id % 100000 AS series_id",
        "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 5 MILLISECOND AS ts",
    )
    estimates = [
        n_series
        for _, n_series in collect_tuples(
            estimate_distinct_series(requests_df), "window_start", "n_series"
        )
    ]
    assert estimates == pytest.approx([100_000] + [60_000] * 5, rel=0.03)
