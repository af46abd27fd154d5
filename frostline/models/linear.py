"""Least-squares regression from sufficient statistics (sums of cross products).

The sums are a regular aggregation, so a single pass fits one model per group regardless of group size, and
they are additive across groups. Only the small system of normal equations is solved in NumPy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.config import FEATURES
from frostline.errors import NotEnoughDataError
from frostline.models.predictors import map_to_arrays
from frostline.models.saved import Model

# A linear combination of features, as a mapping from feature name to weight.
Term = Mapping[str, float]


def _term_to_sql(term: Term) -> str:
    return " + ".join(f"{weight}D * {name}" for name, weight in term.items()) or "0D"


def _term_to_weights(term: Term) -> list[float]:
    return [term.get(name, 0.0) for name in FEATURES]


@dataclass(frozen=True)
class Regression:
    """Linear regression of temperature on `terms`, with an intercept, a fixed `offset` and a ridge `penalty`."""

    terms: Sequence[Term]
    offset: Term = field(default_factory=dict)
    penalty: float = 0.0

    def sums(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Aggregate the row count, time range and `sums` (upper triangle of the Gram matrix, target last) per key."""
        columns = [
            "1D",
            *map(_term_to_sql, self.terms),
            f"temperature - ({_term_to_sql(self.offset)})",
        ]
        cross_products_sql = ", ".join(
            f"sum(x{i} * x{j})"
            for i, j in zip(*np.triu_indices(len(columns)), strict=True)
        )
        return (
            df.selectExpr(
                *keys, "ts", *(f"{column} AS x{i}" for i, column in enumerate(columns))
            )
            .groupBy(*keys)
            .agg(
                F.count("*").alias("n_train"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.expr(f"array({cross_products_sql}) AS sums"),
            )
        )

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Return the intercept followed by the eleven weights for each row of `sums`. Supports collinear terms."""
        size = len(self.terms) + 2
        gram = np.empty((len(sums), size, size))
        row_indices, col_indices = np.triu_indices(size)
        gram[:, row_indices, col_indices] = gram[:, col_indices, row_indices] = sums

        counts = gram[:, :1, :1]
        means = gram[:, 1:, :1] / counts
        centred = gram[:, 1:, 1:] - counts * means * means.transpose(0, 2, 1)
        normal_matrix = centred[:, :-1, :-1] + self.penalty * np.eye(len(self.terms))
        slopes = (
            np.linalg.pinv(normal_matrix, rcond=1e-13, hermitian=True)
            @ centred[:, :-1, -1:]
        )[:, :, 0]

        intercept = means[:, -1, 0] - (slopes * means[:, :-1, 0]).sum(axis=1)
        weights = slopes @ np.array(
            [_term_to_weights(term) for term in self.terms]
        ) + _term_to_weights(self.offset)
        return np.column_stack([intercept, weights])

    def model(self, sums: Sequence[float], model_id: str) -> Model:
        """Build a model from a single array of `sums`."""
        intercept, *weights = self.solve(np.array([sums]))[0].tolist()
        return Model(model_id, intercept, tuple(weights))

    def fit(self, df: DataFrame, model_id: str) -> Model:
        """Fit a single model on all rows of `df`."""
        n_train, sums = self.sums(df).select("n_train", "sums").first()
        if n_train == 0:
            raise NotEnoughDataError("there are no training rows")
        return self.model(sums, model_id)

    def solve_each(
        self, sums_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Solve one model per row of `sums_df`, returning `passthrough_cols` with its `base` and `weights`."""

        def solve_batch(batch):
            return self.solve(
                batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
            )

        return map_to_arrays(
            sums_df, passthrough_cols, ["sums"], "solution", solve_batch
        ).selectExpr(
            *passthrough_cols,
            "solution[0] AS base",
            f"slice(solution, 2, {len(FEATURES)}) AS weights",
        )


# Exclude `trend`: it is the difference of two other features, so it is redundant in a linear model.
ALL_FEATURES_REGRESSION = Regression(
    [{name: 1.0} for name in FEATURES if name != "trend"]
)

# A site may have only a few weeks of data from one season. Its model predicts the change from the last value
# using features that do not depend on the seasonal level, and is regularised towards no change.
NON_SEASONAL_REGRESSION = Regression(
    terms=[
        {"hour_sin": 1.0},
        {"hour_cos": 1.0},
        *(
            {name: 1.0, "lag_1": -1.0}
            for name in ("lag_2", "lag_3", "lag_8", "roll_mean_8")
        ),
    ],
    offset={"lag_1": 1.0},
    penalty=0.1,
)


def with_linear_errors(df: DataFrame) -> DataFrame:
    """Add `error` and `baseline_error` to feature rows that include their model's `base` and `weights`."""
    prediction_sql = " + ".join(
        ["base", *(f"weights[{index}] * {name}" for index, name in enumerate(FEATURES))]
    )
    return df.selectExpr(
        "*",
        f"temperature - ({prediction_sql}) AS error",
        "temperature - lag_1 AS baseline_error",
    )
