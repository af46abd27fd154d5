"""Intermediate tables materialised in the cluster's shared directory to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from frostline.llm.frames import broadcast_if_small
from frostline.session import new_folder

TableSaver = Callable[..., DataFrame]

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TABLE_STATS: WeakKeyDictionary[DataFrame, dict[str, Any]] = WeakKeyDictionary()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete shuffle files when each query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF_KEY)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def save_table(
    rows: DataFrame, path: str | None = None, **aggregates: Column
) -> DataFrame:
    """Write `rows` to a new Parquet table, in the shared directory by default, and read it back.

    The row count and any `aggregates` are observed during the write, so `get_table_stats` needs no extra job.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = path or new_folder(spark, "table")
    metrics = (
        aggregate.alias(name)
        for name, aggregate in {"n_rows": F.count(F.lit(1)), **aggregates}.items()
    )
    with _enable_shuffle_cleanup(spark):
        rows.observe(observation, *metrics).write.parquet(path, compression="zstd")
    table = spark.read.schema(rows.schema).parquet(path)
    _TABLE_STATS[table] = observation.get
    return table


def get_table_stats(table: DataFrame) -> dict[str, Any]:
    """Return `n_rows` and the aggregates recorded for a table returned by `save_table`."""
    return _TABLE_STATS[table]


def with_broadcast_hint_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `table` is small. Expects a `save_table` result with a few fixed-width columns."""
    return broadcast_if_small(table, get_table_stats(table)["n_rows"])


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[TableSaver]:
    """Yield a `save_table` wrapper that writes to a new temporary directory, which is deleted on exit."""
    scratch_dir = new_folder(spark, "scratch")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield lambda rows, **aggregates: save_table(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}", **aggregates
        )
    finally:
        fs.delete(hadoop_path, True)
