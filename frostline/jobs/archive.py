"""Incremental ingestion of provider files.

Each job is a file stream that stops after processing all available files. Spark checkpoints its progress, so a
later run reads only new files, and an interrupted run retries the same files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.readings import resample
from frostline.operators.sequences import top_n_per_key
from frostline.session import materialize, run_concurrently
from frostline.sources.archive_csv import (
    line_totals,
    parse_lines,
    split_lines,
    with_ids_from_name,
)
from frostline.sources.landing import stream_text_files
from frostline.sources.provider_files import match_files_to_sites
from frostline.sources.store import Store
from frostline.sources.table import make_commit_name
from frostline.streaming.runner import Sink, start_stream, unless_set

_BUCKET_KEYS = ["series_id", "ts"]
# By default Spark launches one listing task per file in a batch, and reads at most 32 files per task.
_SMALL_FILES_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.files.openCostInBytes": "64k",
}


def _process_new_files(
    store: Store, job_name: str, source_dir: str, sink: Sink
) -> None:
    query_name = f"{job_name}-{make_commit_name(source_dir.rstrip('/'))}"
    # A file source reads config from the original session, not the stream's clone, so keep it set until termination.
    with unless_set(store.spark, _SMALL_FILES_CONF):
        start_stream(
            store, query_name, stream_text_files(store.spark, source_dir), sink
        ).awaitTermination()


def _merge_exports(store: Store, files: DataFrame, commit_name: str) -> None:
    """Quarantine malformed lines from new exports and merge the valid readings into the affected bucket means."""
    totals = materialize(line_totals(parse_lines(split_lines(files))))
    new_totals = totals.filter("n_values > 0").select(
        *_BUCKET_KEYS, "total", "n_values"
    )
    existing_means = store.archive_history.read().join(
        new_totals, _BUCKET_KEYS, "left_semi"
    )
    merged_means = (
        new_totals.union(
            existing_means.selectExpr(
                *_BUCKET_KEYS, "temperature * n_values", "n_values"
            )
        )
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.expr("sum(total) / sum(n_values) AS temperature"),
            F.sum("n_values").alias("n_values"),
        )
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.rejected_lines.append(
                totals.filter("line IS NOT NULL"), commit_name
            ),
            lambda: store.archive_history.upsert(merged_means, commit_name),
        ],
    )


def load_exports(store: Store, source_dir: str) -> DataFrame:
    """Merge new `<series_id>_<file_id>.csv` files from `source_dir` into the 3-hour archive history and return it."""
    _process_new_files(
        store,
        "exports",
        source_dir,
        lambda files, commit_name: _merge_exports(
            store, with_ids_from_name(files), commit_name
        ),
    )
    return store.archive_history.read()


def load_provider_files(store: Store, source_dir: str, sites: DataFrame) -> DataFrame:
    """Load new exports and responses, match them to sites by coordinates, and return all bucket means.

    Exports are merged into the archive history. Responses are inserted into the observation store, where the first
    write wins and ties within a run go to the lowest `fetch_id`. `provider_files` records every file, with a
    reason if the whole file was rejected, and joins to `rejected_lines` on `file_id`.
    """

    def process_batch(batch: DataFrame, commit_name: str) -> None:
        files = materialize(
            match_files_to_sites(batch, sites).withColumn("file_id", F.xxhash64("path"))
        )
        valid_files = files.filter("reason IS NULL")
        means = resample(
            valid_files.select("series_id", "fetch_id", F.inline("hours")),
            ["series_id", "fetch_id"],
        )
        deduped_means = top_n_per_key(
            means, _BUCKET_KEYS, ["fetch_id"], 1
        ).withColumnRenamed("n_readings", "n_values")

        def insert_responses() -> None:
            commit = store.response_means.append(
                store.observations.unseen(deduped_means), commit_name
            )
            store.observations.insert_new(
                store.response_means.read_commits([commit]), commit_name
            )

        run_concurrently(
            store.spark,
            [
                insert_responses,
                lambda: _merge_exports(
                    store, valid_files.filter("kind = 'csv'"), commit_name
                ),
                lambda: store.provider_files.append(files, commit_name),
            ],
        )

    _process_new_files(store, "provider", source_dir, process_batch)
    archive_means, response_means = (
        table.read().selectExpr(
            "series_id", f"'{source}' AS source", "ts", "temperature", "n_values"
        )
        for source, table in (
            ("archive", store.archive_history),
            ("store", store.response_means),
        )
    )
    return archive_means.union(response_means)
