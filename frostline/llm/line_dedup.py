"""Cross-document line deduplication, backed by an LSM tree of line hashes (O'Neil et al., 1996).

Each sorted run is a Parquet table that is bucketed and sorted by `line_hash`. For each hash it stores how many of
the run's documents contain the line, and which of them owns it. Only the incoming batch is shuffled; bucketing
lets existing runs be joined and compacted without a shuffle.
"""

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.frames import (
    join_document_attributes,
    broadcast_if_small,
    select_id_and_text,
    get_unused_column_name,
    compute_num_partitions,
    text_or_empty,
)
from frostline.llm.scratch import save_table, scratch_tables
from frostline.llm.text import WHITESPACE, map_texts
from frostline.session import from_records, new_folder
from frostline.sources.files import HadoopPath

RUN_SCHEMA = "line_hash binary, n_docs long, owner long"
LINES_PER_BUCKET = 4_000_000


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for duplicate lines, which are kept only in their owner document.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. A normalized line is a duplicate if it
    has at least `min_chars` code points and appears in at least `min_docs` documents. Its owner is the one with the
    largest `doc_id`, or the smallest if `first_wins` is set.
    """

    min_chars: int = 20
    min_docs: int = 3
    first_wins: bool = False

    def owner_of(self, id_col: str) -> Column:
        """Return the aggregate expression that selects the owner from `id_col`."""
        return (F.min(id_col) if self.first_wins else F.max(id_col)).alias("owner")


class Run(NamedTuple):
    """Metadata for the sorted run covering batches `first` to `last`, encoded in its directory name."""

    first: int
    last: int
    level: int
    buckets: int
    attempt: str

    @property
    def name(self) -> str:
        """The run's directory name."""
        return "run_" + "_".join(map(str, self))


def hash_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Return `doc_id`, `row_hash`, `line_no` and a 128-bit `line_hash` per normalized line that meets `min_chars`."""

    def hash_line(line: bytes) -> bytes | None:
        key = line.strip(WHITESPACE)
        return (
            xxhash.xxh3_128_digest(key)
            if len(key.decode(errors="replace")) >= rule.min_chars
            else None
        )

    def hash_batch(texts: pa.Array) -> pa.Array:
        lowercased = (text.lower() for text in texts.cast(pa.binary()).to_pylist())
        return pa.array(
            [list(map(hash_line, text.split(b"\n"))) for text in lowercased],
            pa.list_(pa.binary()),
        )

    hashed = select_id_and_text(docs).select(
        "doc_id",
        F.xxhash64("text").alias("row_hash"),
        map_texts(hash_batch, "array<binary>").alias("hashes"),
    )
    lines = hashed.select(
        "doc_id", "row_hash", F.posexplode("hashes").alias("line_no", "line_hash")
    )
    return lines.filter("line_hash IS NOT NULL")


class LineHashIndex:
    """Index of the line hashes of all batches added so far, stored under `path`. Supports one writer at a time.

    Whenever a level has `fanout` runs, they are compacted into one run of the next level. Superseded runs stay
    on disk for a retention policy to delete. `buckets` applies only to a new index; an existing one keeps its
    bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LineDedupRule = LineDedupRule(),
        fanout: int = 3,
        buckets: int = 64,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._path = str(path)
        self._rule = rule
        self._fanout = fanout
        self._buckets = buckets

    def runs(self) -> list[Run]:
        """List the committed runs that have not been superseded by compaction, oldest first."""
        root = HadoopPath(self._spark, self._path)
        active_runs = []
        matches = filter(
            None,
            (
                re.fullmatch(r"run_(\d+)_(\d+)_(\d+)_(\d+)_(\w+)", name)
                for name in root.names()
            ),
        )
        runs = [Run(*map(int, match.groups()[:4]), match[5]) for match in matches]
        for run in sorted(runs, key=lambda run: (run.first, -run.level)):
            if (not active_runs or run.first > active_runs[-1].last) and root.exists(
                f"{run.name}/_SUCCESS"
            ):
                active_runs.append(run)
        return active_runs

    def process(self, docs: DataFrame, batch: int) -> DataFrame:
        """Index a batch and deduplicate its lines against all batches so far. Earlier batches are not reprocessed."""
        with scratch_tables(self._spark) as save:
            lines = save(hash_lines(docs, self._rule))
            self.add(lines, batch)
            return self.strip(docs, lines)

    def add(self, lines: DataFrame, batch: int) -> None:
        """Write the hashed `lines` of new documents as a run, after a sort-merge anti join with the existing runs.

        A hash is skipped if a run already marks it as a duplicate and this batch would not change its owner.
        Batch numbers must increase: one at or below the latest indexed batch is a replay and adds nothing.
        """
        runs = self.runs()
        if not runs or batch > runs[-1].last:
            buckets = runs[0].buckets if runs else self._buckets
            line_docs = lines.select("line_hash", "doc_id").distinct()
            doc_counts = line_docs.groupBy("line_hash").agg(
                F.count("*").alias("n_docs"), self._rule.owner_of("doc_id")
            )
            duplicates = (
                self._read(runs)
                .filter(F.col("n_docs") >= self._rule.min_docs)
                .hint("merge")
                .alias("old")
            )
            comparison_op = "<=" if self._rule.first_wins else ">="
            join_condition = F.expr(
                f"old.line_hash = new.line_hash AND old.owner {comparison_op} new.owner"
            )
            new_entries = (
                doc_counts.repartition(buckets, "line_hash")
                .alias("new")
                .join(duplicates, join_condition, "left_anti")
            )
            runs.append(
                self._write(
                    new_entries, Run(batch, batch, 0, buckets, uuid.uuid4().hex)
                )
            )
        self._compact(runs)

    def strip(
        self, docs: DataFrame, lines: DataFrame, with_counts: bool = True
    ) -> DataFrame:
        """Remove duplicate lines from `docs`, except in their owners. `lines` holds the line hashes of `docs`."""
        lookup_hashes = lines.select("line_hash").distinct().hint("merge")
        matched_entries = self._merge(
            self._read(self.runs()).join(lookup_hashes, "line_hash", "left_semi")
        )
        with scratch_tables(self._spark) as save:
            duplicates = save(
                matched_entries.filter(F.col("n_docs") >= self._rule.min_docs).drop(
                    "n_docs"
                )
            )
            lines_to_drop = save_table(
                lines.join(
                    broadcast_if_small(duplicates, duplicates.count()), "line_hash"
                )
                .filter("NOT doc_id <=> owner")
                .groupBy("doc_id", "row_hash")
                .agg(F.collect_set("line_no").alias("line_nos"))
            )
        return _remove_lines(docs, lines_to_drop, with_counts)

    def _compact(self, runs: list[Run]) -> None:
        while (
            len(level_runs := [run for run in runs if run.level == runs[-1].level])
            >= self._fanout
        ):
            merged = Run(
                level_runs[0].first,
                level_runs[-1].last,
                level_runs[0].level + 1,
                level_runs[0].buckets,
                uuid.uuid4().hex,
            )
            runs = [
                *runs[: -len(level_runs)],
                self._write(self._merge(self._read(level_runs)), merged),
            ]

    def _merge(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("line_hash").agg(
            F.sum("n_docs").alias("n_docs"), self._rule.owner_of("owner")
        )

    def _write(self, entries: DataFrame, run: Run) -> Run:
        # Spark keeps bucketing metadata only in the catalog, so runs are external tables while being written or opened.
        table = f"frostline_run_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(table, format="parquet", path=self._address(run))
        self._spark.sql(f"DROP TABLE {table}")
        return run

    def _open(self, run: Run) -> DataFrame:
        table = f"frostline_run_{uuid.uuid4().hex}"
        bucket_spec = (
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION {{at}}",
            at=self._address(run),
        )
        entries = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        # Without a filter, Spark 4.1 plans a union of bucketed scans as co-partitioned but concatenates them at runtime.
        return entries.filter("n_docs > 0")

    def _address(self, run: Run) -> str:
        return f"{HadoopPath(self._spark, self._path).absolute()}/{run.name}"

    def _read(self, runs: list[Run]) -> DataFrame:
        return (
            reduce(DataFrame.union, map(self._open, runs))
            if runs
            else from_records(self._spark, [], RUN_SCHEMA)
        )


def _remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, with_counts: bool
) -> DataFrame:
    dropped_col = get_unused_column_name(docs, "loss")
    lines_col = get_unused_column_name(docs, "parts")
    n_dropped = lines_to_drop.agg(F.sum(F.size("line_nos"))).first()[0] or 0
    dropped_line_nos = F.coalesce(F.col(dropped_col)["line_nos"], F.array())
    remaining_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_line_nos),
        lambda i: F.col(lines_col)[i],
    )
    output_columns = {
        "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            F.array_join(remaining_lines, "\n")
        )
    }
    if with_counts:
        output_columns |= {
            "n_lines": F.size(lines_col).cast("long"),
            "n_dropped": F.size(dropped_line_nos).cast("long"),
        }
    joined = join_document_attributes(
        docs, lines_to_drop, dropped_col, F.xxhash64(text_or_empty()), n_dropped
    )
    return (
        joined.withColumn(lines_col, F.split(text_or_empty(), "\n"))
        .withColumns(output_columns)
        .drop(dropped_col, lines_col)
    )


def drop_repeated_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    batches: int = 4,
    with_counts: bool = True,
) -> DataFrame:
    """Deduplicate lines across a corpus: rewrite `text`, and optionally add `n_lines` (before removal) and `n_dropped`.

    The corpus is loaded into a new index in `batches` batches and deduplicated after the last, so the batch count
    does not affect the result. Every row is returned, with empty text if all its lines are removed. Null or empty
    text counts as one empty line and is unchanged. The owner keeps all its copies of a line. Rows with the same
    `doc_id` count as one document, as do all rows with a null `doc_id`, which never own a shared line. Empty input
    produces empty output.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as save:
        lines = save(hash_lines(docs, rule))
        buckets = compute_num_partitions(spark, lines.count(), LINES_PER_BUCKET)
        buckets = min(
            buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        index = LineHashIndex(
            spark, new_folder(spark, "line-ledger"), rule, buckets=buckets
        )
        for batch in range(batches):
            index.add(
                lines.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch),
                batch,
            )
        return index.strip(docs, lines, with_counts)
