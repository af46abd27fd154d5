"""Forecast error metrics and their dashboard severity bands."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.config import ERROR_BAND_THRESHOLDS

GAUGE_DECIMALS = 4


def is_number(column: str) -> Column:
    """Return whether `column` is neither null nor NaN."""
    return F.expr(f"{column} IS NOT NULL AND NOT isnan({column})")


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null, so that aggregates skip it instead of propagating it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def mae(error: Column | str = "error") -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(error))


def rmse(error: Column | str = "error") -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def mape(error: Column | str = "error", actual: Column | str = "actual") -> Column:
    """Compute the mean absolute percentage error.

    The denominator is floored at machine epsilon, so a single actual of 0 degrees Celsius can make the result huge.
    """
    return 100 * F.avg(
        F.abs(error) / F.greatest(F.abs(actual), F.lit(sys.float_info.epsilon))
    )


def round_gauge_value(value: Column) -> Column:
    """Round a metric half-even to the precision published by gauges."""
    return F.bround(value, GAUGE_DECIMALS)


def build_gauge_aggregates() -> list[Column]:
    """Build the accuracy gauge aggregates. Matched rows with a null error count only towards `n_points`."""
    return [
        F.count("*").alias("n_points"),
        round_gauge_value(mae()).alias("mae"),
        round_gauge_value(rmse()).alias("rmse"),
    ]


def get_error_band(value_col: str, metric: str) -> Column:
    """Classify a value of `metric` as green, yellow or red. A value equal to a threshold gets the worse band."""
    yellow_min, red_min = ERROR_BAND_THRESHOLDS[metric]
    error = F.col(value_col)
    return (
        F.when(error >= red_min, "red")
        .when(error >= yellow_min, "yellow")
        .when(error < yellow_min, "green")
    )


def get_gauge_band(metric_col: str = "metric", value_col: str = "value") -> Column:
    """Return the severity band for any gauge, or null if its metric has no bands."""
    band = F.when(
        F.col(metric_col) == "model_info",
        F.when(F.col(value_col) >= 1, "green").otherwise("red"),
    )
    for metric in ERROR_BAND_THRESHOLDS:
        band = band.when(F.col(metric_col) == metric, get_error_band(value_col, metric))
    return band
