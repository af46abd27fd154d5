"""Running any predictor inside tasks, on whole Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from frostline.config import DAYS_PER_YEAR, FEATURES, HISTORY_ROWS, LAGS, STEP


class FeatureMatrix(pd.DataFrame):
    """The eleven inputs as named columns in model order. `inputs[rows, columns]` also picks by position."""

    def __getitem__(self, key):
        return (
            self.to_numpy()[key] if isinstance(key, tuple) else super().__getitem__(key)
        )


class HasPredict(Protocol):
    """A fitted estimator in the usual Python style."""

    def predict(self, inputs: FeatureMatrix) -> ArrayLike:
        """One temperature per row of `inputs`."""


# Maps the model inputs to one temperature per row. It has to be picklable.
Predictor = HasPredict | Callable[[FeatureMatrix], ArrayLike]


def predict_with(predictor: Predictor, inputs: np.ndarray) -> np.ndarray:
    """Call either form of predictor. A single number stands for all rows."""
    predicted = getattr(predictor, "predict", predictor)(
        FeatureMatrix(inputs, columns=FEATURES, copy=False)
    )
    return np.broadcast_to(np.ravel(predicted).astype(np.float64), len(inputs))


def build_feature_matrix(targets: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """The eleven inputs for each target time, from the row of `tails` that precedes it, oldest value first.

    This is `functions.inputs` for the inside of the forecast loop, where predictions have to be fed back.
    """
    days = targets.astype("datetime64[D]")
    day_angle = 2 * np.pi * ((targets - days) // np.timedelta64(1, "h")) / 24
    year_angle = (
        2
        * np.pi
        * ((days - days.astype("datetime64[Y]")).astype(np.int64) + 1)
        / DAYS_PER_YEAR
    )
    calendar = [
        wave(angle) for angle in (day_angle, year_angle) for wave in (np.sin, np.cos)
    ]
    lags = [tails[:, -distance] for distance in LAGS]
    return np.column_stack(
        [
            *calendar,
            *lags,
            tails.mean(axis=1),
            tails.std(axis=1, ddof=1),
            lags[0] - lags[1],
        ]
    )


def forecast_recursively(
    predictor: Predictor, last_ts: np.ndarray, tails: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast all origins of a batch together, with one call of the predictor per step."""
    values = np.hstack([tails, np.empty((len(tails), horizon))])
    for step in range(horizon):
        inputs = build_feature_matrix(
            last_ts + (step + 1) * np.timedelta64(STEP),
            values[:, step : step + HISTORY_ROWS],
        )
        values[:, step + HISTORY_ROWS] = predict_with(predictor, inputs)
    return values[:, HISTORY_ROWS:]


def map_to_arrays(
    rows: DataFrame,
    keep: Sequence[str],
    reads: Sequence[str],
    name: str,
    compute: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """The `keep` columns, and in the array column `name` the matrix that `compute` makes of the `reads` columns."""
    kept = list(dict.fromkeys(keep))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = compute(batch)
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
            arrays = pa.ListArray.from_arrays(
                offsets, pa.array(matrix.ravel(), pa.float64())
            )
            yield pa.RecordBatch.from_arrays(
                [*(batch[column] for column in kept), arrays], [*kept, name]
            )

    needed = rows.selectExpr(*dict.fromkeys([*kept, *reads]))
    schema = StructType(
        [*needed.schema.fields[: len(kept)], StructField(name, ArrayType(DoubleType()))]
    )
    return needed.mapInArrow(extend, schema)
