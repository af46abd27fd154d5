"""Shadow evaluation: backtest an undeployed predictor against the logged forecast batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.config import HORIZON, STEP
from frostline.functions.measures import mae
from frostline.functions.timestamps import add_intervals, count_whole_intervals
from frostline.models.predictors import Predictor
from frostline.operators.accuracy import match_forecasts
from frostline.operators.forecast_log import BATCH_KEYS, get_batch_starts, join_batches
from frostline.operators.forecasting import origins_before, with_forecast


def get_batch_origins(forecast_log: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each batch with the forecast origin before its earliest target. `tail` is null if there is none."""
    return origins_before(
        get_batch_starts(forecast_log).withColumnRenamed("first_target", "ts"),
        observations,
    ).drop("ts")


def compute_shadow_errors(
    origins: DataFrame,
    forecast_log: DataFrame,
    observations: DataFrame,
    predictor: Predictor,
    horizon: int = HORIZON,
) -> DataFrame:
    """Compute the per-batch MAE of the logged and shadow forecasts on their common observed targets."""
    shadow_forecasts = with_forecast(
        origins.filter("tail IS NOT NULL"),
        [predictor],
        [*BATCH_KEYS, "lane", "last_ts"],
        horizon,
    )
    paired_forecasts = (
        join_batches(forecast_log.filter("predicted IS NOT NULL"), shadow_forecasts)
        .withColumn("step", count_whole_intervals("last_ts", "target_ts", STEP))
        .filter(
            F.col("step").between(1, horizon)
            & (add_intervals("last_ts", "step", STEP) == F.col("target_ts"))
        )
        .selectExpr(
            *BATCH_KEYS,
            "last_ts AS origin_ts",
            "target_ts",
            "predicted",
            "forecast[step - 1] AS shadow"
        )
    )
    return (
        match_forecasts(
            observations.filter("temperature IS NOT NULL"), paired_forecasts
        )
        .groupBy(*BATCH_KEYS, "origin_ts")
        .agg(
            F.count("*").alias("n_points"),
            mae().alias("logged_mae"),
            mae(F.expr("actual - shadow")).alias("shadow_mae"),
        )
    )


def find_skipped_batches(origins: DataFrame, shadow_errors: DataFrame) -> DataFrame:
    """Return the batches missing from `shadow_errors`, with the `reason` each was skipped."""
    reason_expr = "IF(tail IS NULL, 'no eight known values before it', 'no observed target in common') AS reason"
    evaluated_batches = shadow_errors.select(F.struct(*BATCH_KEYS).alias("batch"))
    return (
        origins.join(
            evaluated_batches, F.struct(*BATCH_KEYS) == F.col("batch"), "left_anti"
        )
        .selectExpr(*BATCH_KEYS, reason_expr)
        .distinct()
    )
