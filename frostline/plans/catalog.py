"""Registry of named queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from frostline.plans import (
    accuracy,
    features,
    forecasting,
    history,
    ingest,
    streams,
    telemetry,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            history,
            features,
            training,
            forecasting,
            accuracy,
            telemetry,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
