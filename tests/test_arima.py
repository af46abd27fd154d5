"""Test the seasonal ARIMA baseline on synthetic series with known behaviour and on held-out sample data."""

from collections import defaultdict

import numpy as np
import pytest

from frostline.jobs.studies import compare_forecast_methods, forecast_with_arima
from frostline.models.arima import (
    TOO_SHORT_REASON,
    fit_seasonal_arima,
    forecast_seasonal_arima,
)
from frostline.plans.workspace import new_store
from frostline.sources.dataset import read_table
from tests import brute_force
from tests.building import (
    START,
    STEP,
    make_daily_cycle,
    observations,
    make_series,
    collect_tuples,
)
from tests.comparing import assert_rows


def test_fit_recovers_coefficients_of_simulated_process(spark):
    shocks = np.random.default_rng(3).normal(0, 0.5, 6000)
    deviations = np.zeros(len(shocks))
    values = np.array(make_daily_cycle(len(shocks), noise=0))
    for t in range(8, len(shocks)):
        deviations[t] = 0.9 * deviations[t - 1] - 0.3 * deviations[t - 2] + shocks[t]
        values[t] = values[t - 8] + deviations[t] - 0.7 * deviations[t - 8]
    model = fit_seasonal_arima(
        observations(spark, make_series(values.tolist()))
    ).first()
    assert (model.ar_1, model.ar_2, model.seasonal_ma, model.sigma) == pytest.approx(
        (0.9, -0.3, 0.7, 0.5), abs=0.04
    )


def test_forecast_extends_noiseless_cycle_across_gaps_and_skips_short_series(spark):
    cycle = make_daily_cycle(70, noise=0)
    rows_with_gaps = [
        row
        for index, row in enumerate(make_series([None, *cycle[1:60], None]))
        if index % 13 != 5
    ]
    models_df = fit_seasonal_arima(
        observations(spark, rows_with_gaps, make_series(cycle[:20], series_id=2))
    )
    assert_rows(
        forecast_seasonal_arima(models_df, horizon=10).select(
            "series_id", "step", "target_ts", "predicted"
        ),
        [
            (1, step, START + (59 + step) * STEP, cycle[59 + step])
            for step in range(1, 11)
        ],
    )


def test_forecast_preserves_seasonality_after_long_gaps_and_reports_skipped_series(
    spark, store
):
    cycle = make_daily_cycle(1600, noise=0)
    rows = make_series([1.0] * 20, series_id=8) + make_series([None], series_id=9)
    for gap_days in (80, 95, 700):
        rows += [
            *make_series(cycle, series_id=gap_days),
            (gap_days, START + (1600 + 8 * gap_days) * STEP, cycle[0]),
        ]
    store.observations.append(
        observations(spark, rows).selectExpr("*", "1L AS fetch_id")
    )
    expected = [
        (gap_days, step, cycle[step])
        for gap_days in (80, 95, 700)
        for step in range(1, 9)
    ]
    assert_rows(
        forecast_with_arima(store, horizon=8).select("series_id", "step", "predicted"),
        expected,
    )
    assert collect_tuples(store.arima_skipped.read()) == [
        (8, TOO_SHORT_REASON),
        (9, "no values"),
    ]


def test_methods_are_compared_on_the_same_held_out_targets(spark, data_dir):
    model = brute_force.read_serving_model(data_dir)
    history = brute_force.read_series(data_dir)
    training = {
        series_id: [row for row in rows if row[0] <= rows[-1][0] - 24 * STEP]
        for series_id, rows in history.items()
    }
    models_df = fit_seasonal_arima(
        observations(
            spark,
            [(series_id, *row) for series_id, rows in training.items() for row in rows],
        )
    )
    arima_forecasts = {
        (row.series_id, row.target_ts): row.predicted
        for row in forecast_seasonal_arima(models_df).collect()
    }

    errors = defaultdict(list)
    skipped_ids = set(history)
    for series_id, rows in training.items():
        for step, target, predicted in brute_force.forecast(model, rows):
            actual = dict(history[series_id]).get(target)
            if actual is not None and (series_id, target) in arima_forecasts:
                skipped_ids.discard(series_id)
                errors[step].append(
                    [
                        actual - forecast
                        for forecast in (
                            predicted,
                            arima_forecasts[series_id, target],
                            rows[-1][1],
                        )
                    ]
                )
    expected = [
        (step, len(step_errors), *np.abs(step_errors).mean(axis=0))
        for step, step_errors in errors.items()
    ]
    store = new_store(spark, data_dir, "observations", "saved_models")
    assert_rows(compare_forecast_methods(store), expected)
    assert collect_tuples(store.comparison_skipped.read(), "series_id") == [
        (series_id,) for series_id in sorted(skipped_ids)
    ]
