"""Tests for series diagnostics against a NumPy reference, and for the shadow test job."""

import numpy as np
import pytest

from frostline.config import FEATURES
from frostline.jobs.studies import diagnose_series, run_shadow_test
from frostline.plans.history import series_diagnostics
from frostline.sources import schemas
from tests import brute_force
from tests.building import (
    START,
    STEP,
    make_daily_cycle,
    make_df,
    observations,
    make_series,
    collect_tuples,
)
from tests.comparing import assert_rows


def compute_reference_diagnostics(values):
    y = np.array(values) - np.mean(values)
    acf = np.array([y[lag:] @ y[: len(y) - lag] for lag in range(25)]) / (y @ y)
    toeplitz = acf[np.abs(np.subtract.outer(range(24), range(24)))]
    pacf = [
        np.linalg.solve(toeplitz[:order, :order], acf[1 : order + 1])[-1]
        for order in range(1, 25)
    ]
    diffs = np.diff(y)
    design = np.array([[y[t], 1, *diffs[t - 8 : t]] for t in range(8, len(diffs))])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, diffs[8:])
    adf_stat = coefficients[0] / np.sqrt(
        rss / (len(y) - 19) * np.linalg.inv(design.T @ design)[0, 0]
    )
    return len(y), acf[1:].tolist(), pacf, adf_stat, bool(adf_stat < -2.86)


def test_diagnostics_match_numpy(spark, data_dir):
    non_null_values = {
        series_id: [y for _, y in rows if y is not None]
        for series_id, rows in brute_force.read_series(data_dir).items()
    }
    expected = [
        (series_id, *compute_reference_diagnostics(y))
        for series_id, y in non_null_values.items()
        if len(y) >= 56 and len(set(y)) > 1
    ]
    assert_rows(series_diagnostics(spark, data_dir), expected, 1e-7)


def test_degenerate_series_have_null_adf_stat_or_are_reported_as_skipped(spark, store):
    cycle = make_daily_cycle(56)
    series_values = [
        cycle,
        [value + 1e6 for value in cycle],
        [0.1 * t for t in range(70)],
        [*cycle[:9]] * 9,
        [2.5] * 60,
        cycle[1:],
    ]
    rows = [
        row
        for series_id, values in enumerate(series_values)
        for row in make_series([None, *values], series_id)
    ]
    store.observations.append(
        observations(spark, rows).selectExpr("*", "1L AS fetch_id")
    )
    *_, adf_stat, stationary = compute_reference_diagnostics(cycle)
    expected = [
        (0, adf_stat, stationary),
        (1, adf_stat, stationary),
        (2, None, None),
        (3, None, None),
    ]
    assert_rows(
        diagnose_series(store).select("series_id", "adf_stat", "stationary"),
        expected,
        1e-6,
    )
    assert collect_tuples(store.diagnostics_skipped.read()) == [
        (4, "all values equal"),
        (5, "fewer than 56 values"),
    ]


def test_shadow_predictor_receives_named_features_and_skipped_batches_are_reported(
    spark, store
):
    def predict_lag_plus_one(inputs):
        assert tuple(inputs.columns) == FEATURES
        return inputs["lag_1"] + 1

    targets = [(None, 8), (None, 9), (None, 10), ("early", 7), ("unseen", 30)]
    log_rows = [
        (forecast_id, 1, START, START + step * STEP, 6.0, model_id)
        for forecast_id, (model_id, step) in enumerate(targets)
    ]
    store.observations.append(
        observations(spark, make_series([5.0] * 12)).selectExpr("*", "1L AS fetch_id")
    )
    log_commit = store.forecast_log.append(
        make_df(spark, schemas.FORECAST_LOG, log_rows)
    )
    assert collect_tuples(run_shadow_test(store, predict_lag_plus_one, horizon=2)) == [
        (1, START, None, START + 7 * STEP, 2, 1.0, 1.5)
    ]
    assert collect_tuples(store.shadow_skipped.read(), "model_id", "reason") == [
        ("early", "no eight known values before it"),
        ("unseen", "no observed target in common"),
    ]
    assert store.forecast_log.commits() == [log_commit]


@pytest.mark.parametrize("query", [series_diagnostics])
def test_query_returns_no_rows_for_empty_tables(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()
