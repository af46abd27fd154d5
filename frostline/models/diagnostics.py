"""Diagnostics for selecting lags and ARIMA orders: ACF, PACF and the augmented Dickey-Fuller (ADF) test.

All are derived from sums of products of a series' values and their lags. Spark aggregates the sums, so no task holds
a whole series in memory, and NumPy solves the small linear systems for a batch of series at once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.models.predictors import map_to_arrays
from frostline.operators.joins import lookup_join
from frostline.operators.sequences import by_series_time, with_lags

MIN_VALUES = 56
MAX_LAG = 24
ADF_LAGS = 8
# Asymptotic 5% critical value for the ADF test with a constant.
ADF_CRITICAL_VALUE = -2.86

# The regressors, with the lagged level last, followed by the dependent variable.
_ADF_TERMS = [
    "1",
    *(f"(d{lag} - d{lag + 1})" for lag in range(1, ADF_LAGS + 1)),
    "d1",
    "(d0 - d1)",
]
_UPPER_TRIANGLE_INDICES = np.triu_indices(len(_ADF_TERMS))
# A column is treated as collinear with earlier ones if less than this fraction of its sum of squares is unexplained.
_ZERO_TOLERANCE = 1e-11


def compute_series_levels(observations: DataFrame) -> DataFrame:
    """Return each series' mean `level`, with a `reason` if the series cannot be tested."""
    reason_sql = f"""
        CASE WHEN count(temperature) < {MIN_VALUES} THEN 'fewer than {MIN_VALUES} values'
             WHEN min(temperature) = max(temperature) THEN 'all values equal' END AS reason
    """
    return observations.groupBy("series_id").agg(
        F.avg("temperature").alias("level"), F.expr(reason_sql)
    )


def compute_pacf(acf: np.ndarray) -> np.ndarray:
    """Compute partial autocorrelations for each row of `acf` using the Durbin-Levinson recursion."""
    pacf = np.empty_like(acf)
    ar_coefs = acf[:, :0]
    variance = np.ones(len(acf))
    for order in range(acf.shape[1]):
        last_coef = pacf[:, order] = (
            acf[:, order] - (ar_coefs[:, ::-1] * acf[:, :order]).sum(axis=1)
        ) / variance
        ar_coefs = np.column_stack(
            [ar_coefs - last_coef[:, None] * ar_coefs[:, ::-1], last_coef]
        )
        variance *= 1 - last_coef * last_coef
    return pacf


def compute_adf_statistic(cross_products: np.ndarray) -> np.ndarray:
    """Compute the t-statistic of the lagged level for each row of `cross_products`, or NaN where it is undefined.

    Gaussian elimination partials out each regressor in turn, leaving the level's sums and the residual sum of squares.
    """
    n_terms = len(_ADF_TERMS)
    gram = np.zeros((len(cross_products), n_terms, n_terms))
    gram[:, *_UPPER_TRIANGLE_INDICES] = gram[:, *_UPPER_TRIANGLE_INDICES[::-1]] = (
        cross_products
    )
    tolerances = _ZERO_TOLERANCE * gram.diagonal(axis1=1, axis2=2)
    with np.errstate(all="ignore"):
        for pivot in range(n_terms - 1):
            row = gram[:, pivot, pivot + 1 :]
            gram[:, pivot + 1 :, pivot + 1 :] -= (
                row[:, :, None] * row[:, None] / gram[:, pivot, pivot, None, None]
            )
        variance = gram[:, -1, -1] / (gram[:, 0, 0] - (n_terms - 1))
        statistic = gram[:, -2, -1] / np.sqrt(gram[:, -2, -2] * variance)
    return np.where(
        (gram.diagonal(axis1=1, axis2=2) > tolerances).all(axis=1), statistic, np.nan
    )


def _compute_batch_diagnostics(batch: pa.RecordBatch) -> np.ndarray:
    lag_products, cross_products = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("lagged", "products")
    )
    acf = lag_products[:, 1:] / lag_products[:, :1]
    return np.column_stack(
        [acf, compute_pacf(acf), compute_adf_statistic(cross_products)]
    )


def diagnose(observations: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute `acf`, `pacf`, `adf_stat` and `stationary` for each testable series in `levels`. Lags skip null rows."""
    non_null_df = observations.filter("temperature IS NOT NULL")
    testable_df = levels.filter("reason IS NULL").drop("reason")
    joined_df = lookup_join(non_null_df, testable_df, ["series_id"], "ts")
    centred_df = joined_df.selectExpr("series_id", "ts", "temperature - level AS d0")
    lag_products_sql = ", ".join(f"sum(d0 * d{lag})" for lag in range(MAX_LAG + 1))
    cross_products_sql = ", ".join(
        f"sum(regressed * {_ADF_TERMS[i]} * {_ADF_TERMS[j]})"
        for i, j in zip(*_UPPER_TRIANGLE_INDICES, strict=True)
    )
    sums_df = (
        with_lags(
            centred_df,
            by_series_time(),
            {f"d{lag}": ("d0", lag) for lag in range(1, MAX_LAG + 1)},
        )
        .selectExpr("*", f"IF(d{ADF_LAGS + 1} IS NULL, NULL, 1D) AS regressed")
        .groupBy("series_id")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n_values",
                    f"array({lag_products_sql}) AS lagged",
                    f"array({cross_products_sql}) AS products",
                ),
            )
        )
    )
    return map_to_arrays(
        sums_df,
        ["series_id", "n_values"],
        ["lagged", "products"],
        "solved",
        _compute_batch_diagnostics,
    ).selectExpr(
        "series_id",
        "n_values",
        f"slice(solved, 1, {MAX_LAG}) AS acf",
        f"slice(solved, {MAX_LAG + 1}, {MAX_LAG}) AS pacf",
        "nanvl(element_at(solved, -1), NULL) AS adf_stat",
        f"adf_stat < {ADF_CRITICAL_VALUE}D AS stationary",
    )
