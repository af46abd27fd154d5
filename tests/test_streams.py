"""Tests that each stream matches a single pass over its input, regardless of micro-batch boundaries and restarts."""

import os
from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise
from typing import NamedTuple
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from frostline.cli import STREAMS
from frostline.plans import streams
from frostline.plans.workspace import new_store
from frostline.sources import schemas
from frostline.sources.dataset import stream_input, table_path
from frostline.streaming.forecasting import current_forecasts, start_serving
from frostline.streaming.ingest import bucket_report
from tests.building import (
    START,
    STEP,
    Stopped,
    at,
    make_df,
    observations,
    make_series,
    stopping_before_write_to,
    collect_tuples,
)
from tests.comparing import assert_same_rows


class StreamCase(NamedTuple):
    in_one_pass: Callable
    last_table: str
    result: Callable | str
    arrival_order: str | None = None
    starts_with: tuple[str, ...] = ()


CASES = {
    "ingest": StreamCase(
        streams.stream_ingest,
        "downloads",
        "observations",
        "fetch_id",
        ("observations",),
    ),
    "resample": StreamCase(streams.stream_resample, "reading_means", "reading_means"),
    "close-buckets": StreamCase(
        streams.stream_closed_buckets, "open_means", bucket_report, "received_at"
    ),
    "features": StreamCase(
        streams.stream_features, "feature_tails", "live_features", "ts"
    ),
    "forecast": StreamCase(
        streams.stream_forecast,
        "current_forecasts",
        current_forecasts,
        None,
        ("saved_models",),
    ),
    "serve": StreamCase(
        streams.stream_latest_forecasts, "served_forecasts", "served_forecasts"
    ),
    "accuracy": StreamCase(
        streams.stream_accuracy,
        "live_accuracy",
        "live_accuracy",
        None,
        ("forecast_log",),
    ),
    "request-panel": StreamCase(
        streams.stream_request_metrics, "request_panel", "request_panel", "ts"
    ),
    "band-alerts": StreamCase(
        streams.stream_band_alerts, "gauge_states", "band_alerts", "update_id"
    ),
}


def fail_before_batch_commit():
    """Patch foreachBatch to fail after the sink finishes writing but before Spark commits the micro-batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_sink(writer, sink):
        def write_and_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, write_and_fail)

    return patch.object(DataStreamWriter, "foreachBatch", register_failing_sink)


def run_stream_to_completion(store, name, input_dir):
    start_stream, table_name = STREAMS[name]
    start_stream(
        store, stream_input(store.spark, str(input_dir), table_name, files_per_batch=1)
    ).awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_batch_boundaries_and_restarts(
    spark, odd_data, tmp_path, name
):
    case = CASES[name]
    store = new_store(spark, odd_data, *case.starts_with)
    rows = pq.read_table(table_path(odd_data, STREAMS[name][1]))
    rows = rows.sort_by(case.arrival_order) if case.arrival_order else rows
    boundaries = [
        0,
        len(rows) // 3,
        len(rows) // 3 + 1,
        len(rows) * 3 // 4,
        len(rows) * 3 // 4,
        len(rows),
    ]
    batches = enumerate(rows[start:end] for start, end in pairwise(boundaries))

    def write_next_batch():
        batch_id, batch = next(batches)
        pq.write_table(batch, tmp_path / f"{batch_id}.parquet")
        os.utime(tmp_path / f"{batch_id}.parquet", (START.timestamp() + batch_id,) * 2)

    write_next_batch()
    run_stream_to_completion(store, name, tmp_path)
    write_next_batch()
    run_stream_to_completion(store, name, tmp_path)
    write_next_batch()
    for injected_failure in (
        stopping_before_write_to(getattr(store, case.last_table)),
        fail_before_batch_commit(),
    ):
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream_to_completion(store, name, tmp_path)
    write_next_batch()
    write_next_batch()
    run_stream_to_completion(store, name, tmp_path)

    result_df = (
        case.result(store)
        if callable(case.result)
        else getattr(store, case.result).read()
    )
    assert_same_rows(result_df, case.in_one_pass(spark, odd_data))


def test_bucket_closes_after_grace_period_and_late_readings_are_quarantined(
    spark, store, tmp_path
):
    def ingest_reading(reading_id, temperature, received_time):
        row = (
            reading_id,
            1,
            "recent",
            START,
            temperature,
            at(f"2025-01-01 {received_time}"),
        )
        make_df(spark, schemas.HOURLY_READINGS, [row]).write.parquet(
            f"{tmp_path}/readings", mode="append"
        )
        run_stream_to_completion(store, "close-buckets", f"{tmp_path}/readings")

    ingest_reading(1, 1.0, "05:00:00")
    ingest_reading(1, 1.0, "05:00:00")
    ingest_reading(2, 3.0, "05:00:00")
    assert (
        collect_tuples(store.open_means.read()),
        collect_tuples(store.closed_means.read()),
    ) == ([(1, START, 2.0, 2)], [])
    ingest_reading(3, 50.0, "05:00:01")
    assert (
        collect_tuples(store.open_means.read()),
        collect_tuples(store.closed_means.read()),
    ) == ([], [(1, START, 2.0, 2)])
    assert collect_tuples(store.late_readings.read(), "reading_id") == [(3,)]


def test_readings_from_late_arriving_file_are_counted_once(spark, store, tmp_path):
    current_rows = [(1, 1, "recent", at("2025-02-20"), 9.0, at("2025-02-20"))]
    delayed_rows = [
        (2, 1, "recent", START, 4.0, at("2025-01-01 01:00")),
        (3, 1, "recent", START, 50.0, at("2025-01-02")),
    ]
    for rows in (current_rows, delayed_rows, delayed_rows):
        make_df(spark, schemas.HOURLY_READINGS, rows).coalesce(1).write.parquet(
            f"{tmp_path}/readings", mode="append"
        )
        run_stream_to_completion(store, "close-buckets", f"{tmp_path}/readings")
    assert collect_tuples(bucket_report(store)) == [
        (1, START, 4.0, 1, 1),
        (1, at("2025-02-20"), 9.0, 1, 0),
    ]
    assert collect_tuples(store.late_readings.read(), "reading_id") == [(3,)]


def test_late_request_rewrites_only_affected_windows(spark, store, tmp_path):
    def make_request(endpoint, minute):
        return (
            0,
            START + timedelta(minutes=minute),
            "GET",
            endpoint,
            200,
            0.1,
            *[None] * 5,
        )

    on_time_rows = [
        make_request(endpoint, minute)
        for endpoint in ("/a", "/b")
        for minute in range(30)
    ]
    for rows in (on_time_rows, [make_request("/a", 2), make_request("/b", 30)]):
        make_df(spark, schemas.API_REQUESTS, rows).coalesce(1).write.parquet(
            f"{tmp_path}/requests", mode="append"
        )
        run_stream_to_completion(store, "request-panel", f"{tmp_path}/requests")
    rewritten_df = store.request_panel.read_commits(store.request_panel.commits()[-1:])
    assert collect_tuples(rewritten_df.groupBy("endpoint").count()) == [
        ("/a", 12),
        ("/b", 12),
    ]


def test_out_of_order_observation_is_quarantined(spark, store, tmp_path):
    rows = make_series([float(value) for value in range(12)])
    for batch in (rows[:9] + rows[10:11], [rows[9], rows[11]]):
        observations(spark, batch).coalesce(1).write.parquet(
            f"{tmp_path}/arrivals", mode="append"
        )
        run_stream_to_completion(store, "features", f"{tmp_path}/arrivals")
    assert collect_tuples(store.live_features.read(), "temperature", "lag_1") == [
        (8.0, 7.0),
        (10.0, 8.0),
        (11.0, 10.0),
    ]
    assert collect_tuples(store.late_observations.read()) == [rows[9]]


def test_null_latest_observation_retracts_forecast(spark, odd_data, tmp_path):
    store = new_store(spark, odd_data, "saved_models")
    for rows, n_steps in [
        (make_series([1.0] * 8), 24),
        ([(1, START - STEP, None)], 24),
        ([(1, START + 8 * STEP, None)], 0),
    ]:
        observations(spark, rows).coalesce(1).write.parquet(
            f"{tmp_path}/arrivals", mode="append"
        )
        run_stream_to_completion(store, "forecast", f"{tmp_path}/arrivals")
        assert current_forecasts(store).count() == n_steps


def test_stream_with_processing_time_trigger_stays_active(spark, store, tmp_path):
    stream_df = stream_input(spark, f"{tmp_path}/log", "forecast_log")
    query = start_serving(store, stream_df, every=timedelta(milliseconds=200))
    try:
        for forecast_id in (2, 1):
            row = (forecast_id, 1, START, START, float(forecast_id), None)
            make_df(spark, schemas.FORECAST_LOG, [row]).write.parquet(
                f"{tmp_path}/log", mode="append"
            )
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_tuples(store.served_forecasts.read(), "predicted", "n_versions") == [
        (2.0, 2)
    ]


def test_stream_preserves_session_config(spark, odd_data):
    original_conf = spark.conf.getAll
    streams.stream_latest_forecasts(spark, odd_data)
    assert spark.conf.getAll == original_conf
