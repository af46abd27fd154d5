"""Series diagnostics and model experiments. These jobs report skipped inputs and never modify the forecast log."""

from pyspark.sql import DataFrame

from frostline.config import HORIZON
from frostline.models.arima import (
    fit_seasonal_arima,
    forecast_seasonal_arima,
    unfitted_series,
)
from frostline.models.diagnostics import diagnose, compute_series_levels
from frostline.models.predictors import Predictor
from frostline.models.rivals import compare_with_baselines
from frostline.models.saved import load_serving_model
from frostline.operators.shadow import (
    get_batch_origins,
    compute_shadow_errors,
    find_skipped_batches,
)
from frostline.session import materialize
from frostline.sources.store import Store


def diagnose_series(store: Store) -> DataFrame:
    """Write and return autocorrelations and unit-root test results per series.

    Skipped series are recorded in `diagnostics_skipped`.
    """
    observations = store.read_observations()
    levels = materialize(compute_series_levels(observations))
    store.diagnostics_skipped.replace(levels.filter("reason IS NOT NULL"))
    store.diagnostics.replace(diagnose(observations, levels))
    return store.diagnostics.read()


def forecast_with_arima(store: Store, horizon: int = HORIZON) -> DataFrame:
    """Return a seasonal ARIMA forecast per series. Series with too few values are recorded in `arima_skipped`."""
    observations = store.read_observations()
    models = materialize(fit_seasonal_arima(observations))
    store.arima_skipped.replace(unfitted_series(observations, models))
    return forecast_seasonal_arima(models, horizon)


def compare_forecast_methods(store: Store, horizon: int = HORIZON) -> DataFrame:
    """Compare the serving model with the baselines at each forecast step.

    Skipped series are recorded in `comparison_skipped`.
    """
    model = load_serving_model(store.saved_models.read())
    metrics_by_step, skipped_series = compare_with_baselines(
        store.read_observations(), model, horizon
    )
    store.comparison_skipped.replace(skipped_series)
    return metrics_by_step


def run_shadow_test(
    store: Store, predictor: Predictor, horizon: int = HORIZON
) -> DataFrame:
    """Backtest `predictor` on each logged batch, then write and return its scores.

    Skipped batches are recorded in `shadow_skipped`.
    """
    forecast_log = store.forecast_log.read()
    observations = store.read_observations()
    origins = materialize(get_batch_origins(forecast_log, observations))
    store.shadow_scores.replace(
        compute_shadow_errors(origins, forecast_log, observations, predictor, horizon)
    )
    store.shadow_skipped.replace(
        find_skipped_batches(origins, store.shadow_scores.read())
    )
    return store.shadow_scores.read()
