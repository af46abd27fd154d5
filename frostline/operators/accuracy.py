"""Forecast accuracy metrics. Error is defined as the observed minus the predicted temperature."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.measures import (
    get_error_band,
    build_gauge_aggregates,
    mae,
    rmse,
)
from frostline.functions.periods import in_period
from frostline.functions.timestamps import DAY, count_intervals_floor
from frostline.operators.forecast_log import (
    TARGET_KEYS,
    get_batch_starts,
    join_batches,
    get_latest_forecasts,
    with_step,
)
from frostline.operators.joins import lookup_join, salted_join
from frostline.operators.quantiles import exact_quantiles
from frostline.operators.sequences import by_series_time, asof_join, top_n_per_key
from frostline.session import materialize

# Partial aggregates that can be rolled up into the MAE and RMSE of any coarser group.
_ERROR_SUMS = (
    "count(*) AS n",
    "sum(abs(error)) AS abs_sum",
    "sum(error * error) AS square_sum",
)


def match_forecasts(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join forecasts to observations at the exact target time, adding `ts`, `actual` and `error`. Nulls are kept."""
    actuals = observations.selectExpr("series_id", "ts", "temperature AS actual")
    return actuals.join(
        forecasts.withColumnRenamed("target_ts", "ts"), ["series_id", "ts"]
    ).withColumn("error", F.expr("actual - predicted"))


def match_latest_forecasts(observations: DataFrame, log: DataFrame) -> DataFrame:
    """Join each observation to its latest forecast."""
    return match_forecasts(observations, get_latest_forecasts(log))


def match_forecasts_in_period(
    observations: DataFrame, log: DataFrame, start: str, end: str
) -> DataFrame:
    """Run `match_latest_forecasts` for a period, filtering both inputs before the join."""
    return match_latest_forecasts(
        observations.filter(in_period("ts", start, end)),
        log.filter(in_period("target_ts", start, end)),
    )


def _filter_complete_matches(matches: DataFrame) -> DataFrame:
    return matches.filter("actual IS NOT NULL AND predicted IS NOT NULL")


def compute_residuals(matches: DataFrame) -> DataFrame:
    """Return the error, absolute error and squared error of each match."""
    return matches.selectExpr(
        "series_id",
        "ts",
        "actual",
        "predicted",
        "error",
        "abs(error) AS abs_error",
        "error * error AS squared_error",
    )


def compute_series_accuracy(matches: DataFrame) -> DataFrame:
    """Compute the match count, rounded MAE and RMSE, and error bands for each series."""
    bands = {
        "mae_band": get_error_band("mae", "model_mae"),
        "rmse_band": get_error_band("rmse", "model_rmse"),
    }
    return (
        matches.groupBy("series_id").agg(*build_gauge_aggregates()).withColumns(bands)
    )


def compute_trailing_accuracy(matches: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute error metrics per series for each day and for the `window_days` calendar days ending on that day."""
    trailing_window = (
        Window.partitionBy("series_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        _filter_complete_matches(matches)
        .groupBy("series_id", F.col("ts").cast("date").alias("day"))
        .agg(*map(F.expr, _ERROR_SUMS))
        .withColumns(
            {
                f"week_{name}": F.sum(name).over(trailing_window)
                for name in ("n", "abs_sum", "square_sum")
            }
        )
        .selectExpr(
            "series_id",
            "day",
            "n AS n_day",
            "abs_sum / n AS mae_day",
            "week_n AS n_week",
            "week_abs_sum / week_n AS mae_week",
            "sqrt(week_square_sum / week_n) AS rmse_week",
        )
    )


def compute_hourly_bias(matches: DataFrame) -> DataFrame:
    """Compute error metrics per series and hour of day. A positive bias means the forecasts were too low."""
    return (
        _filter_complete_matches(matches)
        .groupBy("series_id", F.hour("ts").alias("hour_of_day"))
        .agg(
            F.count("*").alias("n_points"),
            F.avg("error").alias("bias"),
            F.stddev_samp("error").alias("error_std"),
            mae().alias("mae"),
        )
    )


def get_largest_errors(matches: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` largest absolute errors per series, breaking ties by earliest timestamp."""
    errors = _filter_complete_matches(matches).withColumn("abs_error", F.abs("error"))
    return top_n_per_key(
        errors, ["series_id"], [F.desc("abs_error"), "ts"], limit
    ).select("series_id", "place", "ts", "actual", "predicted", "model_id", "abs_error")


def compute_regional_accuracy(
    matches: DataFrame, sites: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Roll up error metrics by `cell_degrees` grid cell, by latitude band and overall, weighting matches equally."""
    cells = sites.selectExpr(
        "series_id",
        f"CAST(floor(latitude / {cell_degrees}) * {cell_degrees} AS int) AS lat_cell",
        f"CAST(floor(longitude / {cell_degrees}) * {cell_degrees} AS int) AS lon_cell",
    )
    return (
        _filter_complete_matches(matches)
        .groupBy("series_id")
        .agg(*map(F.expr, _ERROR_SUMS))
        .join(cells, "series_id")
        .rollup("lat_cell", "lon_cell")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'cell' WHEN 1 THEN 'belt' ELSE 'all' END AS level"
            ),
            F.count("*").alias("n_series"),
            F.sum("n").alias("n_points"),
            F.expr("sum(abs_sum) / sum(n) AS mae"),
            F.expr("sqrt(sum(square_sum) / sum(n)) AS rmse"),
        )
        .select("level", "lat_cell", "lon_cell", "n_series", "n_points", "mae", "rmse")
    )


def compute_step_accuracy(observations: DataFrame, log: DataFrame) -> DataFrame:
    """Compute error metrics per model and step over all issued forecasts, including superseded ones."""
    return (
        _filter_complete_matches(match_forecasts(observations, with_step(log, log)))
        .groupBy("model_id", "step")
        .agg(
            F.count("*").alias("n_points"),
            F.avg("error").alias("bias"),
            mae().alias("mae"),
            rmse().alias("rmse"),
        )
    )


def compute_lead_error_quantiles(
    observations: DataFrame, log: DataFrame, accuracy: int = 4000
) -> DataFrame:
    """Compute the maximum and approximate p50, p90 and p99 absolute error per model and lead time in days.

    The relative rank error of each percentile is at most 1 / `accuracy`.
    """
    return (
        _filter_complete_matches(match_forecasts(observations, log))
        .groupBy(
            "model_id",
            count_intervals_floor("issued_at", "ts", DAY)
            .cast("int")
            .alias("lead_days"),
        )
        .agg(
            F.count("*").alias("n_points"),
            F.expr("max(abs(error)) AS max_abs_error"),
            F.expr(
                f"percentile_approx(abs(error), array(0.5, 0.9, 0.99), {accuracy}) AS p"
            ),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def compute_persistence_skill(observations: DataFrame, log: DataFrame) -> DataFrame:
    """Score each series against a persistence baseline: the last temperature before each batch's first target."""
    batch_starts = materialize(get_batch_starts(log))
    first_targets = batch_starts.selectExpr(
        "series_id", "first_target AS ts"
    ).distinct()
    baselines = (
        asof_join(first_targets, observations, by_series_time(), "temperature")
        .filter("temperature IS NOT NULL")
        .selectExpr("series_id", "ts AS first_target", "temperature AS baseline")
    )
    batches = salted_join(
        batch_starts, baselines, ["series_id", "first_target"], "issued_at"
    )
    return (
        _filter_complete_matches(
            match_forecasts(observations, join_batches(log, batches))
        )
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_points"),
            mae().alias("mae"),
            mae(F.expr("actual - baseline")).alias("baseline_mae"),
        )
        .selectExpr("*", "1 - try_divide(mae, baseline_mae) AS skill")
    )


def compute_prediction_intervals(
    observations: DataFrame,
    log: DataFrame,
    lower_quantile: float = 0.05,
    upper_quantile: float = 0.95,
) -> DataFrame:
    """Return the latest forecasts after each series' last observation, with bounds from per-step error quantiles."""
    errors = _filter_complete_matches(
        match_forecasts(observations, with_step(log, log))
    )
    error_quantiles = exact_quantiles(
        errors,
        ["step"],
        "error",
        {"low_error": lower_quantile, "high_error": upper_quantile},
    )

    last_observed = observations.groupBy("series_id").agg(F.max("ts").alias("last_ts"))
    future_forecasts = lookup_join(
        log, last_observed, ["series_id"], "forecast_id", "left"
    ).filter("last_ts IS NULL OR target_ts > last_ts")
    latest_forecasts = with_step(
        get_latest_forecasts(future_forecasts).filter("predicted IS NOT NULL"), log
    )
    return salted_join(
        latest_forecasts, error_quantiles, ["step"], "forecast_id", "left"
    ).selectExpr(
        *TARGET_KEYS,
        "step",
        "predicted",
        "predicted + low_error AS lower_bound",
        "predicted + high_error AS upper_bound",
    )
