"""Training run tracking: model versions, leaderboards and diffs between consecutive versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.measures import nan_to_null
from frostline.operators.joins import salted_join
from frostline.operators.sequences import (
    assign_range_blocks,
    top_n_per_key,
    with_lags,
    with_position,
)


def get_run_metric(name: str) -> Column:
    """Return the latest value of metric `name`, or null if it is missing or NaN. Array position breaks ties."""
    entries_expr = "transform(metrics, (entry, place) -> struct(entry.logged_at, place, entry.name, entry.value))"
    return nan_to_null(
        F.array_max(
            F.filter(F.expr(entries_expr), lambda entry: entry["name"] == name)
        )["value"]
    )


def get_run_param(name: str) -> Column:
    """Return the string value of parameter `name`, or null if it is missing."""
    return F.get(F.filter("params", lambda entry: entry["name"] == name), 0)["value"]


def find_unregistered_versions(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows missing from `registry`: already versioned runs, and finished runs assigned a new version.

    New versions increment from the model's maximum version in start time order. Gaps are not filled.
    """
    metric_cols = {
        name.lower(): get_run_metric(name) for name in ("MAE", "RMSE", "MAPE")
    }
    unregistered_runs = (
        runs.withColumns(
            {
                "is_new": F.isnull("version"),
                "features_count": get_run_param("features_count"),
                **metric_cols,
            }
        )
        .drop("params", "metrics")
        .join(registry, "run_id", "left_anti")
    )
    max_versions = (
        runs.select("model_name", "version")
        .union(registry.select("model_name", "version"))
        .groupBy("model_name")
        .agg(F.expr("coalesce(max(version), 0) AS highest"))
    )
    finished_runs = unregistered_runs.filter("is_new AND status = 'FINISHED'")
    numbered_runs = with_position(
        *assign_range_blocks(finished_runs, ["model_name"], ["started_at", "run_id"])
    )
    new_versions = salted_join(
        numbered_runs, max_versions, ["model_name"], "run_id"
    ).withColumn("version", F.expr("CAST(highest + position AS int)"))
    return (
        unregistered_runs.filter("NOT is_new")
        .select(*registry.columns)
        .union(new_versions.select(*registry.columns))
    )


def build_leaderboard(runs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each model's `top_n` finished runs, ranked by MAE, then RMSE, then most recent start time."""
    scored_runs = runs.withColumns(
        {"mae": get_run_metric("MAE"), "rmse": get_run_metric("RMSE")}
    ).filter("status = 'FINISHED' AND mae IS NOT NULL")
    rank_order = ["mae", F.asc_nulls_last("rmse"), F.desc("started_at"), "run_id"]
    return top_n_per_key(scored_runs, ["model_name"], rank_order, top_n).select(
        "model_name", "place", "run_id", "version", "mae", "rmse"
    )


def diff_versions(runs: DataFrame) -> DataFrame:
    """Return the changed parameters (compared as strings) and MAE delta for each version after a model's first."""
    versions = runs.filter("version IS NOT NULL").select(
        "run_id", "model_name", "version", "params", get_run_metric("MAE").alias("mae")
    )
    lags = {
        f"previous_{column}": (column, 1) for column in ("version", "params", "mae")
    }
    param_diff_expr = "concat(array_except(params, previous_params), array_except(previous_params, params))"
    return (
        with_lags(
            *assign_range_blocks(versions, ["model_name"], ["version", "run_id"]), lags
        )
        .filter("previous_version IS NOT NULL")
        .selectExpr(
            "run_id",
            "model_name",
            "version",
            "previous_version",
            f"sort_array(array_distinct({param_diff_expr}.name)) AS changed_params",
            "mae - previous_mae AS mae_change",
        )
    )
