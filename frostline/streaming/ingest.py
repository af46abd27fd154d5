"""Streaming ingestion of downloads and individual readings."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.config import STEP
from frostline.functions.timestamps import bucket_start, timestamp_literal
from frostline.jobs.ingest import merge_downloads
from frostline.operators.downloads import BY_LANDING
from frostline.operators.readings import filter_valid_readings, resample
from frostline.session import SMALL_SPLIT_SETTINGS, materialize, run_concurrently
from frostline.sources.store import Store
from frostline.streaming.runner import start_stream, start_upserts, unless_set

GRACE_PERIOD = timedelta(hours=2)


def start_ingest(
    store: Store, payloads: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Merge downloads into the store as they arrive, in `fetch_id` order.

    All state lives in the store. There is no watermark, so new keys are accepted however late they arrive.
    """

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        merge_downloads(store, batch_df, BY_LANDING, commit_name)

    return start_stream(store, "ingest", payloads, process_batch, every)


def ingest_backlog(store: Store, payloads: DataFrame) -> None:
    """Run `start_ingest` over all available data, using small splits so scan task size is independent of the backlog.

    A file stream reads its split size from the session that created it, so the setting must apply for the whole run.
    """
    with unless_set(payloads.sparkSession, SMALL_SPLIT_SETTINGS):
        start_ingest(store, payloads).awaitTermination()


def _deduplicate_within_batches(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by `reading_id` within each Arrow batch.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would otherwise shuffle to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["reading_id"].to_numpy(), return_index=True)[1]
            )

    return readings.mapInArrow(deduplicate, readings.schema)


def start_resampling(
    store: Store, readings: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate and resample readings into `reading_means`. Input may be out of order or arbitrarily late."""
    deduplicated_df = _deduplicate_within_batches(
        filter_valid_readings(readings)
    ).dropDuplicates(["reading_id"])
    means_df = resample(deduplicated_df, ["series_id", "feed"])
    return start_upserts(store, "resample", means_df, store.reading_means.upsert, every)


def _merge_partial_means(means_df: DataFrame) -> DataFrame:
    """Merge each bucket's partial means, weighted by reading count."""
    return means_df.groupBy("series_id", "ts").agg(
        F.expr("sum(temperature * n_on_time) / sum(n_on_time) AS temperature"),
        F.sum("n_on_time").alias("n_on_time"),
    )


def start_closing_buckets(
    store: Store,
    readings: DataFrame,
    grace: timedelta = GRACE_PERIOD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Average the `recent` feed by time bucket, closing each after `grace`. Expects readings in `received_at` order.

    A bucket moves from `open_means` to `closed_means` once a batch's latest `received_at` passes the bucket end
    plus `grace`. Readings received after that cutoff go to `late_readings`. Lateness depends only on a reading's
    `ts` and `received_at`, not on micro-batch boundaries. On-time readings from delayed files are never dropped:
    they append a correction to their closed bucket. Readings are deduplicated against the IDs in `seen_readings`
    with no time limit, and each batch scans only the monthly partitions it needs.
    """
    cutoff_interval = F.lit(STEP + grace)

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        new_df = store.seen_readings.unseen(materialize(batch_df.distinct()))
        flagged_df = materialize(
            new_df.withColumn(
                "late",
                F.col("received_at") > bucket_start("ts", STEP) + cutoff_interval,
            )
        )
        (max_received_at,) = flagged_df.agg(F.max("received_at")).first()
        if max_received_at is None:
            return
        on_time_means_df = resample(
            flagged_df.filter("NOT late"), ["series_id"]
        ).withColumnRenamed("n_readings", "n_on_time")
        means_df = _merge_partial_means(
            store.open_means.read().unionByName(on_time_means_df)
        )
        is_closed = F.col("ts") + cutoff_interval < timestamp_literal(max_received_at)
        run_concurrently(
            store.spark,
            [
                lambda: store.late_readings.append(
                    flagged_df.filter("late"), commit_name
                ),
                lambda: store.closed_means.append(
                    means_df.filter(is_closed), commit_name
                ),
            ],
        )
        # Commit the open buckets and seen IDs last so a replayed batch sees the pre-batch state.
        store.open_means.replace(means_df.filter(~is_closed), commit_name)
        store.seen_readings.append(flagged_df, commit_name)

    return start_stream(
        store,
        "close-buckets",
        filter_valid_readings(readings).filter("feed = 'recent'"),
        process_batch,
        every,
    )


def bucket_report(store: Store) -> DataFrame:
    """Return all open and closed buckets from `start_closing_buckets`, with their late reading counts."""
    means_df = _merge_partial_means(
        store.closed_means.read().unionByName(store.open_means.read())
    )
    late_counts_df = resample(store.late_readings.read(), ["series_id"]).selectExpr(
        "series_id", "ts", "n_readings AS n_late"
    )
    return means_df.join(late_counts_df, ["series_id", "ts"], "full").fillna(
        0, ["n_on_time", "n_late"]
    )
