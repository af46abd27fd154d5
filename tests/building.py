"""Helpers for building small test inputs."""

import json
import math
import random
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

from frostline.session import from_records
from frostline.sources import schemas
from frostline.sources.table import Table

STEP = timedelta(hours=3)
START = datetime(2025, 1, 1)
FIFTEEN_VALUES = [
    5.0,
    5.5,
    6.0,
    6.5,
    7.0,
    7.5,
    8.0,
    7.5,
    7.0,
    6.5,
    6.0,
    5.5,
    5.0,
    4.5,
    4.0,
]

at = datetime.fromisoformat


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples that follow the column order of the DDL `schema`."""
    columns = from_records(spark, [], schema).columns
    return from_records(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_series(values, series_id=1, start=START):
    """Build observation rows at 3-hour intervals."""
    return [
        (series_id, start + index * STEP, value) for index, value in enumerate(values)
    ]


def observations(spark, *row_lists):
    """Create an observations DataFrame from one or more lists of rows."""
    return make_df(
        spark, schemas.OBSERVATIONS, [row for rows in row_lists for row in rows]
    )


def make_daily_cycle(count, seed=0, level=5.0, noise=0.3):
    """Generate synthetic temperatures with a daily cycle and Gaussian noise."""
    rng = random.Random(seed)
    return [
        level + 3 * math.sin(2 * math.pi * index / 8) + rng.gauss(0, noise)
        for index in range(count)
    ]


def body(times, temperatures):
    """Build the JSON response body of a download."""
    return json.dumps({"hourly": {"time": times, "temperature_2m": temperatures}})


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class Stopped(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stopping_before_write_to(table):
    """Simulate a crash just before the job writes to `table`."""
    original_write = Table._write

    def write_or_raise(self, *args):
        if self.path == table.path:
            raise Stopped(table.path)
        return original_write(self, *args)

    with patch.object(Table, "_write", write_or_raise):
        yield
