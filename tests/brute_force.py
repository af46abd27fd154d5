"""Row-by-row reference implementations used to verify the distributed model computations."""

import math
import statistics
from collections import defaultdict
from datetime import datetime
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.building import STEP

TRAIN_END = datetime(2023, 12, 31, 23)
TEST_START = datetime(2024, 12, 31, 23)


class Example(NamedTuple):
    series_id: int
    ts: datetime
    actual: float
    inputs: list[float]
    split: str


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_series(data_dir):
    """Return the (timestamp, temperature) pairs of each series, sorted by timestamp."""
    series = defaultdict(list)
    for row in sorted(read_rows(data_dir, "observations"), key=lambda row: row["ts"]):
        series[row["series_id"]].append((row["ts"], row["temperature"]))
    return series


def read_models(data_dir):
    return {row["slot"]: row for row in read_rows(data_dir, "saved_models")}


def read_serving_model(data_dir):
    models = read_models(data_dir)
    return models.get("primary") or models["fallback"]


def get_last_eight_values(rows):
    """Return the last eight temperatures, or None if there are fewer than eight or any is null."""
    values = [value for _, value in rows[-8:]]
    return values if len(values) == 8 and None not in values else None


def compute_features(target_ts, values):
    day_angle = math.tau * target_ts.hour / 24
    year_angle = math.tau * target_ts.timetuple().tm_yday / 365.25
    calendar = [
        math.sin(day_angle),
        math.cos(day_angle),
        math.sin(year_angle),
        math.cos(year_angle),
    ]
    rolling_stats = [statistics.fmean(values[-8:]), statistics.stdev(values[-8:])]
    return [
        *calendar,
        values[-1],
        values[-2],
        values[-3],
        values[-8],
        *rolling_stats,
        values[-1] - values[-2],
    ]


def predict(model, features):
    prediction = model["base"] + math.sumprod(model["weights"], features)
    for tree in model["trees"]:
        node = tree[0]
        while node["leaf"] is None:
            node = tree[
                (
                    node["low"]
                    if features[node["feature"]] <= node["threshold"]
                    else node["high"]
                )
            ]
        prediction += node["leaf"]
    return prediction


def forecast(model, rows, horizon=24):
    """Yield (step, target timestamp, prediction) for each step, provided `rows` ends in eight non-null values."""
    values = get_last_eight_values(rows)
    for step in range(1, horizon + 1) if values else []:
        target_ts = rows[-1][0] + step * STEP
        values.append(predict(model, compute_features(target_ts, values)))
        yield step, target_ts, values[-1]


def build_examples(data_dir, split=None):
    """Return the usable observations with their features, optionally filtered to one split."""
    examples = []
    for series_id, rows in read_series(data_dir).items():
        in_test_period = False
        for index, (ts, actual) in enumerate(rows):
            values = get_last_eight_values(rows[max(index - 8, 0) : index])
            if values and actual is not None:
                row_split = (
                    "train"
                    if ts <= TRAIN_END
                    else "test" if in_test_period else "unused"
                )
                examples.append(
                    Example(
                        series_id, ts, actual, compute_features(ts, values), row_split
                    )
                )
                in_test_period = ts >= TEST_START
    return [example for example in examples if split in (None, example.split)]


def mae(errors):
    return statistics.fmean(abs(error) for error in errors)


def rmse(errors):
    return math.sqrt(statistics.fmean(error * error for error in errors))
