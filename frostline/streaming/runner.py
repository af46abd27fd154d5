"""Helpers for starting streaming queries that are checkpointed alongside their output tables."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from frostline.sources.store import Store

# A sink receives a micro-batch and a batch key that stays the same when the batch is replayed after a restart.
Sink = Callable[[DataFrame, str], object]

# Most of these streams accept arbitrarily late data, so their state would outgrow the heap. Store it in RocksDB.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Without this cap, listing a batch of small files launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
_START_LOCK = threading.Lock()


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for unset session configs. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    store: Store,
    name: str,
    df: DataFrame,
    sink: Sink,
    interval: timedelta | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Stream `df` to `sink` at the given trigger `interval` or, by default, until all available data is processed.

    When restarted with the same store, the query resumes from its checkpoint.
    """
    trigger = (
        {"processingTime": f"{interval.total_seconds()} seconds"}
        if interval
        else {"availableNow": True}
    )
    with _START_LOCK, unless_set(df.sparkSession, _STREAM_DEFAULTS):
        return (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{store.root}/stream_progress/{name}")
            .foreachBatch(
                lambda batch_df, batch_id: sink(batch_df, f"{name}-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )


def start_upserts(
    store: Store,
    name: str,
    agg_df: DataFrame,
    upsert: Callable[[DataFrame], object],
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Pass the updated rows of a streaming aggregation to `upsert`. Upserts are idempotent, so replays are safe."""
    return start_stream(
        store,
        name,
        agg_df,
        lambda updates_df, _: upsert(updates_df),
        interval,
        mode="update",
    )
