"""A seasonal ARIMA(2,0,0)(0,1,1) model per series, with daily seasonality.

    (1 - ar_1 B - ar_2 B^2) (1 - B^8) y = (1 - seasonal_ma B^8) e

For a given `seasonal_ma`, the seasonal component is an exponentially smoothed daily profile. Deviations from that
profile follow an AR(2) process, fitted from three sums using the Yule-Walker equations. Each 90-day segment of a
series yields these sums for a grid of `seasonal_ma` values, conditional on its own first day. Spark aggregates
them and selects the value with the lowest innovation variance, so no task holds a whole series in memory.
The profile used to initialise forecasts is carried forward across all segments, regardless of gaps between them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.config import HORIZON, STEP
from frostline.functions.timestamps import DAY, bucket_start, count_whole_intervals
from frostline.models.predictors import map_to_arrays
from frostline.operators.forecasting import forecast_steps
from frostline.operators.joins import lookup_join
from frostline.operators.readings import resample

SEASONAL_PERIOD = DAY // STEP
SEASONAL_MA_GRID = (0.0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.95)
SEGMENT_DAYS = 90
MIN_DEVIATIONS = 2 * SEASONAL_PERIOD
TOO_SHORT_REASON = (
    f"fewer than {MIN_DEVIATIONS} values that repeat an earlier time of day"
)

_STEPS_PER_SEGMENT = SEGMENT_DAYS * SEASONAL_PERIOD
# Summary layout per segment and `seasonal_ma` value: these sums, the last two deviations, the daily profile, and
# the number of observed days for each profile value.
_SUM_COLUMNS = ("n_fit", "c0", "c1", "c2")
_PROFILE_OFFSET = len(_SUM_COLUMNS) + 2
_SUMMARY_WIDTH = _PROFILE_OFFSET + 2 * SEASONAL_PERIOD
_SEGMENT_BATCH_SIZE = 256


def _segments_to_grid(segments: pa.ListArray) -> np.ndarray:
    """Return temperatures indexed by (segment, day, time of day), oldest first, with NaN for missing values."""
    points = segments.flatten()
    grid = np.full((len(segments), _STEPS_PER_SEGMENT), np.nan)
    segment_indices = np.repeat(np.arange(len(segments)), segments.value_lengths())
    grid[segment_indices, points.field("slot").to_numpy()] = points.field(
        "temperature"
    ).to_numpy()
    return grid.reshape(-1, SEGMENT_DAYS, SEASONAL_PERIOD)


def _summarise_segments(grid: np.ndarray) -> np.ndarray:
    """Compute the sums and final state of each segment for every value in `SEASONAL_MA_GRID`."""
    smoothing = 1 - np.array(SEASONAL_MA_GRID)[:, None]
    is_observed = ~np.isnan(grid[:, None])
    running_counts = is_observed.cumsum(axis=2)
    profile = np.zeros((len(grid), len(smoothing), SEASONAL_PERIOD))
    deviations = np.zeros((len(grid), len(smoothing), SEGMENT_DAYS, SEASONAL_PERIOD))
    for day in range(SEGMENT_DAYS):
        deviations[:, :, day] = np.nan_to_num(grid[:, None, day] - profile)
        # Warm up with a running mean until 1 / count drops below the smoothing factor.
        profile += (
            np.maximum(smoothing, 1 / np.maximum(running_counts[:, :, day], 1))
            * deviations[:, :, day]
        )

    fit_mask = np.broadcast_to(is_observed & (running_counts > 1), deviations.shape)
    flat_deviations = (deviations * fit_mask).reshape(
        len(grid), len(smoothing), _STEPS_PER_SEGMENT
    )
    sums = [
        fit_mask.sum(axis=(2, 3)),
        *(
            (
                flat_deviations[..., lag:]
                * flat_deviations[..., : _STEPS_PER_SEGMENT - lag]
            ).sum(-1)
            for lag in range(3)
        ),
    ]
    profile = np.where(
        running_counts[:, :, -1] > 0,
        profile,
        np.nanmean(grid, axis=(1, 2), keepdims=True),
    )
    n_days = np.broadcast_to(running_counts[:, :, -1], profile.shape)
    return np.concatenate(
        [np.stack(sums, axis=-1), flat_deviations[..., -2:], profile, n_days], axis=-1
    ).reshape(len(grid), -1)


def _summarise_batch(batch: pa.RecordBatch) -> np.ndarray:
    starts = range(0, len(batch), _SEGMENT_BATCH_SIZE)
    return np.vstack(
        [
            _summarise_segments(
                _segments_to_grid(batch["points"].slice(start, _SEGMENT_BATCH_SIZE))
            )
            for start in starts
        ]
    )


def _split_into_segments(observations: DataFrame) -> DataFrame:
    """Resample each series and split it into segments, numbered backwards so segment 0 ends at the latest value."""
    latest_df = (
        observations.filter("temperature IS NOT NULL")
        .groupBy("series_id")
        .agg(F.max("ts").alias("ts"))
    )
    last_ts_df = latest_df.select(
        "series_id", bucket_start("ts", STEP).alias("last_ts")
    )
    return (
        lookup_join(
            resample(observations, ["series_id"]), last_ts_df, ["series_id"], "ts"
        )
        .withColumn("age", count_whole_intervals("ts", "last_ts", STEP))
        .groupBy(
            "series_id", "last_ts", F.expr(f"age div {_STEPS_PER_SEGMENT} AS stretch")
        )
        .agg(
            F.expr(
                f"collect_list(struct({_STEPS_PER_SEGMENT - 1} - age % {_STEPS_PER_SEGMENT} AS slot, temperature)) AS points"
            )
        )
    )


def _build_final_state() -> Column:
    """Return the last two deviations and the profile. Earlier segments decay by `seasonal_ma` per observed day."""
    latest_summary = F.element_at("oldest_first", -1)

    def merge_profiles(slot: Column) -> Column:
        def smooth(acc: Column, summary: Column) -> Column:
            current = summary[_PROFILE_OFFSET + slot]
            n_days = summary[_PROFILE_OFFSET + SEASONAL_PERIOD + slot]
            smoothed = current + F.pow("seasonal_ma", n_days) * (
                F.coalesce(acc, current) - current
            )
            return F.when(n_days > 0, smoothed).otherwise(acc)

        return F.coalesce(
            F.aggregate("oldest_first", F.lit(None).cast("double"), smooth),
            latest_summary[_PROFILE_OFFSET + slot],
        )

    return F.concat(
        F.slice(latest_summary, len(_SUM_COLUMNS) + 1, 2),
        F.transform(F.lit(list(range(SEASONAL_PERIOD))), merge_profiles),
    )


def fit_seasonal_arima(observations: DataFrame) -> DataFrame:
    """Fit each series with at least three days of data. Return coefficients, innovation `sigma` and final `state`."""
    segment_keys = ["series_id", "last_ts", "stretch"]
    candidates_df = (
        map_to_arrays(
            _split_into_segments(observations),
            segment_keys,
            ["points"],
            "summaries",
            _summarise_batch,
        )
        .select(
            "*",
            F.posexplode(F.lit(list(SEASONAL_MA_GRID))).alias("index", "seasonal_ma"),
        )
        .withColumn(
            "summary",
            F.expr(f"slice(summaries, index * {_SUMMARY_WIDTH} + 1, {_SUMMARY_WIDTH})"),
        )
        .groupBy("series_id", "last_ts", "seasonal_ma")
        .agg(
            *(
                F.expr(f"sum(summary[{index}]) AS {name}")
                for index, name in enumerate(_SUM_COLUMNS)
            ),
            F.expr(
                "sort_array(collect_list(struct(stretch, summary)), false).summary AS oldest_first"
            ),
        )
        .filter(f"n_fit >= {MIN_DEVIATIONS}")
        .withColumn("state", _build_final_state())
        .selectExpr(
            "*",
            "coalesce(try_divide(c1, c0), 0) AS r1",
            "coalesce(try_divide(c2, c0), 0) AS r2",
        )
        .selectExpr(
            "*",
            "r1 * (1 - r2) / (1 - r1 * r1) AS ar_1",
            "(r2 - r1 * r1) / (1 - r1 * r1) AS ar_2",
        )
        .selectExpr("*", "sqrt(c0 / n_fit * (1 - ar_1 * r1 - ar_2 * r2)) AS sigma")
    )
    best_fit = F.min(F.struct("sigma", "seasonal_ma", "ar_1", "ar_2", "state"))
    return (
        candidates_df.groupBy("series_id", "last_ts")
        .agg(best_fit.alias("best"))
        .select("series_id", "last_ts", "best.*")
    )


def unfitted_series(observations: DataFrame, models: DataFrame) -> DataFrame:
    """Return the observed series that have no fitted model, each with a `reason`."""
    reason = (
        F.when(F.count("temperature") == 0, "no values")
        .otherwise(TOO_SHORT_REASON)
        .alias("reason")
    )
    return (
        observations.groupBy("series_id")
        .agg(reason)
        .join(models, "series_id", "left_anti")
    )


def forecast_seasonal_arima(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each fitted series from its latest value. Return one row per step, with the model's coefficients."""

    def forecast_batch(batch):
        ar_1, ar_2, seasonal_ma = (
            batch[name].to_numpy() for name in ("ar_1", "ar_2", "seasonal_ma")
        )
        prev_deviation, deviation, *profile = (
            batch["state"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        predictions = []
        for step in range(horizon):
            prev_deviation, deviation = (
                deviation,
                ar_1 * deviation + ar_2 * prev_deviation,
            )
            predictions.append(profile[step] + deviation)
            profile.append(profile[step] + (1 - seasonal_ma) * deviation)
        return np.column_stack(predictions)

    param_cols = ["ar_1", "ar_2", "seasonal_ma", "sigma"]
    forecasts_df = map_to_arrays(
        models,
        ["series_id", "last_ts", *param_cols],
        ["state"],
        "forecast",
        forecast_batch,
    )
    return forecast_steps(forecasts_df).select(
        "series_id", "step", "target_ts", "predicted", *param_cols
    )
