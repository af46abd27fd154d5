"""Column expressions for the eleven model features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.config import DAYS_PER_YEAR, HISTORY_ROWS

# Lagged temperature columns, most recent first.
LAG_COLUMNS = tuple(f"lag_{offset}" for offset in range(1, HISTORY_ROWS + 1))


def build_calendar_features(ts: str) -> dict[str, Column]:
    """Build cyclical sin/cos encodings of hour of day and day of year, so that 23:00 is adjacent to 00:00."""
    day_angle = f"2 * pi() * hour({ts}) / 24"
    year_angle = f"2 * pi() * dayofyear({ts}) / {DAYS_PER_YEAR}D"
    return {
        "hour_sin": F.expr(f"sin({day_angle})"),
        "hour_cos": F.expr(f"cos({day_angle})"),
        "year_sin": F.expr(f"sin({year_angle})"),
        "year_cos": F.expr(f"cos({year_angle})"),
    }


def build_rolling_features() -> dict[str, Column]:
    """Build the mean, sample standard deviation and trend of `LAG_COLUMNS`. Each is null if a lag it uses is null.

    Uses arithmetic on lag columns because it supports whole-stage codegen, unlike a sliding window frame.
    """
    mean = f"(({' + '.join(LAG_COLUMNS)}) / {HISTORY_ROWS})"
    sum_of_squares = " + ".join(f"pow({lag} - {mean}, 2)" for lag in LAG_COLUMNS)
    return {
        "roll_mean_8": F.expr(mean),
        "roll_std_8": F.expr(f"sqrt(({sum_of_squares}) / {HISTORY_ROWS - 1})"),
        "trend": F.expr("lag_1 - lag_2"),
    }
