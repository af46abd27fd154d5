"""Configuration shared by ingestion, training, forecasting and monitoring."""

from dataclasses import dataclass
from datetime import datetime, timedelta

STEP = timedelta(hours=3)
HORIZON = 24
HISTORY_ROWS = 8

# Model features. Order matters because saved models reference features by index.
CALENDAR_FEATURES = ("hour_sin", "hour_cos", "year_sin", "year_cos")
HISTORY_FEATURES = (
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_8",
    "roll_mean_8",
    "roll_std_8",
    "trend",
)
FEATURES = CALENDAR_FEATURES + HISTORY_FEATURES
LAGS = (1, 2, 3, 8)
DAYS_PER_YEAR = 365.25

# Upper bounds of the latency histogram buckets, in seconds. A final +Inf bucket covers slower requests.
LATENCY_BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

# Yellow and red thresholds for each accuracy gauge, in degrees Celsius.
ERROR_BAND_THRESHOLDS = {"model_mae": (1.0, 2.0), "model_rmse": (1.5, 2.5)}

POOLED_MODEL_NAME = "temp_pooled"


@dataclass(frozen=True)
class SplitCutoffs:
    """Cutoffs for the time-based split: training data ends at `train_end` and test data starts at `test_start`."""

    train_end: datetime = datetime(2023, 12, 31, 23)
    test_start: datetime = datetime(2024, 12, 31, 23)

    def __post_init__(self) -> None:
        if self.train_end >= self.test_start:
            raise ValueError(
                f"training must end before testing starts: {self.train_end} >= {self.test_start}"
            )


DEFAULT_CUTOFFS = SplitCutoffs()
