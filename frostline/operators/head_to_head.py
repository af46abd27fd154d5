"""Pairwise comparison of logged models on their shared targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.accuracy import match_forecasts
from frostline.operators.forecast_log import TARGET_KEYS


def compare_models(observations: DataFrame, log: DataFrame) -> DataFrame:
    """Compute MAE and win counts per model pair, over targets where both models' latest forecasts can be scored.

    Errors are collected into one row per target. Model pairs are aggregated as they are generated, not materialized.
    """
    latest_per_model = (
        log.filter("model_id IS NOT NULL")
        .groupBy(*TARGET_KEYS, "model_id")
        .agg(F.max_by("predicted", "forecast_id").alias("predicted"))
    )
    shared_targets = (
        match_forecasts(observations, latest_per_model)
        .filter("error IS NOT NULL")
        .groupBy("series_id", "ts")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(model_id, abs(error) AS error))) AS entries"
            )
        )
        .filter("size(entries) > 1")
    )
    return (
        shared_targets.selectExpr("entries", "posexplode(entries) AS (place, a)")
        .selectExpr("a", "explode(slice(entries, place + 2, size(entries))) AS b")
        .groupBy(
            F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b")
        )
        .agg(
            F.count("*").alias("n_common"),
            F.avg("a.error").alias("mae_a"),
            F.avg("b.error").alias("mae_b"),
            F.expr("count_if(a.error < b.error) AS wins_a"),
            F.expr("count_if(b.error < a.error) AS wins_b"),
        )
    )
