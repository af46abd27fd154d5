"""Compare a fitted model with seasonal ARIMA and last-value baselines over the full forecast horizon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.config import HORIZON, STEP
from frostline.functions.measures import mae
from frostline.models.arima import fit_seasonal_arima, forecast_seasonal_arima
from frostline.models.predictors import Predictor
from frostline.operators.forecast_log import TARGET_KEYS
from frostline.operators.forecasting import (
    as_origins,
    last_value_forecast,
    recursive_forecast,
)
from frostline.operators.history import collect_series_tails
from frostline.operators.joins import lookup_join
from frostline.session import materialize


def compare_with_baselines(
    observations: DataFrame, predictor: Predictor, horizon: int = HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Hold out the last `horizon` steps of each series and return the per-step MAE of the model and both baselines.

    Only targets forecast by all three methods are scored, so no method benefits from skipping difficult series. The
    second DataFrame lists the series with no scored target, each with a `reason`.
    """
    cutoffs_df = observations.groupBy("series_id").agg(
        (F.max("ts") - F.lit(horizon * STEP)).alias("cut")
    )
    history_df = (
        lookup_join(observations, cutoffs_df, ["series_id"], "ts")
        .filter("ts <= cut")
        .drop("cut")
    )

    model_forecasts_df = recursive_forecast(
        as_origins(collect_series_tails(history_df)), predictor, horizon
    )
    arima_forecasts_df = forecast_seasonal_arima(
        fit_seasonal_arima(history_df), horizon
    )
    forecasts_df = materialize(
        model_forecasts_df.selectExpr(*TARGET_KEYS, "step", "predicted AS model")
        .join(
            arima_forecasts_df.selectExpr(*TARGET_KEYS, "predicted AS arima"),
            TARGET_KEYS,
            "left",
        )
        .join(
            last_value_forecast(history_df, horizon).selectExpr(
                *TARGET_KEYS, "predicted AS last_value"
            ),
            TARGET_KEYS,
        )
        .join(observations.withColumnRenamed("ts", "target_ts"), TARGET_KEYS, "left")
    )

    is_scored = "arima IS NOT NULL AND temperature IS NOT NULL"
    mae_cols = [
        mae(F.expr(f"temperature - {name}")).alias(f"{name}_mae")
        for name in ("model", "arima", "last_value")
    ]
    reason_sql = f"""
        CASE WHEN count(step) = 0 THEN 'no eight known values before the held-back hours'
             WHEN count(arima) = 0 THEN 'no ARIMA forecast for these targets'
             WHEN count_if({is_scored}) = 0 THEN 'no target was observed' END AS reason
    """
    skip_reasons_df = (
        cutoffs_df.join(forecasts_df, "series_id", "left")
        .groupBy("series_id")
        .agg(F.expr(reason_sql))
    )
    return (
        forecasts_df.filter(is_scored)
        .groupBy("step")
        .agg(F.count("*").alias("n_points"), *mae_cols),
        skip_reasons_df.dropna(),
    )
