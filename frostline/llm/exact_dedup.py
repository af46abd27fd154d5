"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Texts are duplicates if their bytes match after removing ASCII whitespace. The index has one entry per distinct
text, in the bucket selected by the leading bits of its hash key. Each bucket is an immutable Parquet folder:
a batch rewrites the affected buckets (copy-on-write), then commits by writing a manifest of all active buckets.
"""

import hashlib
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.frames import (
    select_id_and_text,
    get_unused_column_name,
    compute_num_partitions,
    count_text_bytes,
)
from frostline.llm.scratch import save_table
from frostline.llm.text import WHITESPACE, iter_bounded_slices, map_texts
from frostline.session import from_records, new_folder
from frostline.sources.files import HadoopPath

KEY_BITS = 63
# The directory has one byte per slot, so it never exceeds 16 MB. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 24
ENTRIES = "key long, text binary, keep_id long, keep_chars long, group_size long"

_ENTRY_OVERHEAD = 256
_COMBINE_BYTES = 16 << 20


def text_key(text: bytes) -> int:
    """Return the hash key of a normalised text. Collisions are possible."""
    return xxhash.xxh3_64_intdigest(text) >> (64 - KEY_BITS)


def depth_of(bucket: int) -> int:
    """Return a bucket's local depth: the length of the key prefix that follows the leading 1 bit of its id."""
    return bucket.bit_length() - 1


class HashDirectory:
    """Extendible hash directory with one slot per `depth`-bit key prefix, holding its bucket's local depth."""

    def __init__(self, slots: np.ndarray | None = None) -> None:
        self.slots = np.zeros(1, np.uint8) if slots is None else slots.copy()

    @property
    def depth(self) -> int:
        """The global depth, which is the maximum local depth of any bucket."""
        return depth_of(len(self.slots))

    def bucket_of(self, key: int) -> int:
        """Return the bucket id for `key`."""
        return (1 << KEY_BITS | key) >> (
            KEY_BITS - int(self.slots[key >> (KEY_BITS - self.depth)])
        )

    def split(self, bucket: int) -> None:
        """Split `bucket` in two, doubling the directory if the bucket had only one slot."""
        depth = depth_of(bucket)
        if depth == self.depth:
            self.slots = self.slots.repeat(2)
        self.slots.reshape(1 << depth, -1)[bucket - (1 << depth)] = depth + 1

    def split_down_to(self, bucket: int) -> None:
        """Split the ancestors of `bucket` until none remain in the directory."""
        first_key = (bucket << (KEY_BITS - depth_of(bucket))) - (1 << KEY_BITS)
        while (ancestor := self.bucket_of(first_key)) < bucket:
            self.split(ancestor)


@dataclass(slots=True)
class IndexEntry:
    """A distinct normalised text, the row to keep for it, and the size of its duplicate group."""

    key: int
    text: bytes
    keep_id: int | None
    keep_chars: int
    group_size: int

    def precedence(self) -> tuple[int, float]:
        """Return a sort key that ranks the row to keep first: most code points, then smallest id, nulls last."""
        return -self.keep_chars, math.inf if self.keep_id is None else self.keep_id


@dataclass
class HashBucket:
    """Index entries by hash key. Collisions are resolved by chaining and comparing text bytes."""

    chains: dict[int, list[IndexEntry]] = field(default_factory=dict)
    size: int = 0

    def __iter__(self) -> Iterator[IndexEntry]:
        return (entry for chain in self.chains.values() for entry in chain)

    def insert(self, new_entry: IndexEntry) -> None:
        """Upsert `new_entry`: merge it into the entry with the same text, or append it to the chain."""
        chain = self.chains.setdefault(new_entry.key, [])
        for entry in chain:
            if entry.text == new_entry.text:
                entry.group_size += new_entry.group_size
                if new_entry.precedence() < entry.precedence():
                    entry.keep_id, entry.keep_chars = (
                        new_entry.keep_id,
                        new_entry.keep_chars,
                    )
                return
        chain.append(new_entry)
        self.size += len(new_entry.text) + _ENTRY_OVERHEAD


def fill_buckets(
    directory: HashDirectory, entries: Iterable[IndexEntry], bucket_bytes: int
) -> dict[int, HashBucket]:
    """Insert `entries`, splitting any bucket that exceeds `bucket_bytes` and has more than one distinct key."""
    buckets: dict[int, HashBucket] = {}
    for new_entry in entries:
        pending = [new_entry]
        while pending:
            entry = pending.pop()
            bucket_id = directory.bucket_of(entry.key)
            bucket = buckets.setdefault(bucket_id, HashBucket())
            bucket.insert(entry)
            if (
                bucket.size > bucket_bytes
                and len(bucket.chains) > 1
                and depth_of(bucket_id) < MAX_DEPTH
            ):
                directory.split(bucket_id)
                pending.extend(buckets.pop(bucket_id))
    return buckets


def _iter_records(
    batches: Iterable[pa.RecordBatch], columns: list[str]
) -> Iterator[tuple]:
    for batch in batches:
        for rows in iter_bounded_slices(batch["text"]):
            yield from zip(
                *(batch[name][rows].to_pylist() for name in columns), strict=True
            )


def _bucket_to_record_batch(
    bucket: HashBucket, directory: HashDirectory
) -> pa.RecordBatch:
    columns = {
        name: pa.array(
            [getattr(entry, name) for entry in bucket],
            pa.binary() if name == "text" else pa.int64(),
        )
        for name in IndexEntry.__slots__
    }
    return pa.record_batch(
        {
            **columns,
            "bucket": pa.array(
                [directory.bucket_of(e.key) for e in bucket], pa.int32()
            ),
        }
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    normalised = (
        text.translate(None, WHITESPACE) for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(
        [hashlib.sha256(text).hexdigest() for text in normalised], pa.string()
    )


class TextDedupIndex:
    """Incremental index of distinct texts, stored under `path`. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = 16 << 20,
        key: Callable[[bytes], int] = text_key,
    ) -> None:
        self._spark = spark
        self._path = str(path)
        self._bucket_bytes = bucket_bytes
        self._key = key

    def buckets(self) -> dict[int, str]:
        """Return each active bucket's folder, relative to the index. There is at most one per directory slot."""
        commits = self._commits()
        return (
            dict(
                self._spark.read.parquet(
                    f"{self._path}/{commits[max(commits)]}"
                ).collect()
            )
            if commits
            else {}
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text."""
        return self._read(self.buckets().values())

    def add(self, docs: DataFrame, batch: int) -> None:
        """Index `docs` as batch number `batch`. Numbers must increase; already committed batches are skipped."""
        commits = self._commits()
        if batch in commits:
            return
        if batch < max(commits, default=0):
            raise ValueError(
                f"batch {batch} comes too late: batch numbers start at 0 and must rise"
            )
        incoming_df = select_id_and_text(docs).selectExpr(
            "binary(text) AS text",
            "doc_id AS keep_id",
            "bigint(length(text)) AS keep_chars",
            "1L AS group_size",
        )
        manifest = self.buckets()
        directory = self._directory(
            manifest,
            compute_num_partitions(
                self._spark, count_text_bytes(docs), 2 * self._bucket_bytes
            ),
        )
        affected_buckets = self._touched(incoming_df, manifest, directory)
        existing_df = self._read(
            manifest.pop(bucket) for bucket in affected_buckets
        ).select(incoming_df.columns)

        commit_id = f"{batch}-{uuid.uuid4().hex}"
        n_partitions = max(1 << int(directory.slots.min()), len(affected_buckets))
        merged_df = self._fill(
            self._route(incoming_df.union(existing_df), directory),
            directory,
            n_partitions,
        )
        merged_df.write.partitionBy("bucket").parquet(
            f"{self._path}/buckets-{commit_id}", compression="zstd"
        )
        for folder in HadoopPath(
            self._spark, f"{self._path}/buckets-{commit_id}"
        ).names():
            if folder.startswith("bucket="):
                manifest[int(folder.removeprefix("bucket="))] = (
                    f"buckets-{commit_id}/{folder}"
                )
        manifest_rows = [
            {"bucket": bucket, "folder": folder} for bucket, folder in manifest.items()
        ]
        manifest_df = from_records(
            self._spark, manifest_rows, "bucket int, folder string"
        ).coalesce(1)
        save_table(manifest_df, f"{self._path}/commit-{commit_id}")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add `text_sha256`, `keep_id`, `group_size` and `kept` to `docs`. Texts not in the index have no group."""
        entry_col = get_unused_column_name(docs, "entry")
        entries_df = self.entries().select(
            F.struct("text_sha256", "keep_id", "group_size").alias(entry_col)
        )
        dedup_window = Window.partitionBy("text_sha256", "doc_id").orderBy(
            F.length("text").desc()
        )
        return (
            docs.withColumn("text_sha256", map_texts(_compute_digests, "string"))
            .withColumn("kept", F.row_number().over(dedup_window) == 1)
            .join(
                entries_df,
                F.col("text_sha256") == F.col(entry_col)["text_sha256"],
                "left",
            )
            .withColumns(
                {name: F.col(entry_col)[name] for name in ("keep_id", "group_size")}
            )
            .withColumn(
                "kept",
                F.col("kept")
                & (F.col(entry_col).isNull() | F.equal_null("doc_id", "keep_id")),
            )
            .drop(entry_col)
        )

    def _commits(self) -> dict[int, str]:
        root = HadoopPath(self._spark, self._path)
        matches = filter(
            None, (re.fullmatch(r"commit-(\d+)-\w+", name) for name in root.names())
        )
        return {
            int(match[1]): match[0]
            for match in matches
            if root.exists(f"{match[0]}/_SUCCESS")
        }

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        return self._spark.read.schema(f"{ENTRIES}, text_sha256 string").parquet(*paths)

    @staticmethod
    def _directory(active_buckets: Iterable[int], n_ranges: int) -> HashDirectory:
        """Build the directory of the active buckets, pre-split into `n_ranges` key ranges for parallel tasks."""
        depth = min(MAX_DEPTH, (n_ranges - 1).bit_length())
        directory = HashDirectory(np.full(1 << depth, depth, np.uint8))
        for bucket in active_buckets:
            directory.split_down_to(bucket)
        return directory

    def _touched(
        self, incoming_df: DataFrame, manifest: dict[int, str], directory: HashDirectory
    ) -> list[int]:
        """Return the active buckets that receive incoming rows or were pre-split into key ranges."""
        if not manifest:
            return []
        targets = {
            row.bucket
            for row in self._route(incoming_df, directory)
            .select("bucket")
            .distinct()
            .collect()
        }
        min_depth = directory.slots.min()
        return [
            bucket
            for bucket in manifest
            if bucket in targets or depth_of(bucket) < min_depth
        ]

    def _route(self, df: DataFrame, directory: HashDirectory) -> DataFrame:
        """Normalise texts and assign them to buckets, combining duplicates map-side before the shuffle."""
        key_fn, columns = self._key, df.columns

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = HashBucket()
            for raw_text, *entry_fields in _iter_records(batches, columns):
                text = raw_text.translate(None, WHITESPACE)
                buffer.insert(IndexEntry(key_fn(text), text, *entry_fields))
                if buffer.size > _COMBINE_BYTES:
                    yield _bucket_to_record_batch(buffer, directory)
                    buffer = HashBucket()
            yield _bucket_to_record_batch(buffer, directory)

        return df.mapInArrow(assign_buckets, f"{ENTRIES}, bucket int")

    def _fill(
        self, bucketed_df: DataFrame, directory: HashDirectory, n_partitions: int
    ) -> DataFrame:
        """Repartition by key range, merge each range's entries, and return them with their final bucket ids."""
        bucket_bytes = self._bucket_bytes

        def merge_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_directory = HashDirectory(directory.slots)
            entries = (
                IndexEntry(*record)
                for record in _iter_records(batches, list(IndexEntry.__slots__))
            )
            for bucket in fill_buckets(local_directory, entries, bucket_bytes).values():
                batch = _bucket_to_record_batch(bucket, local_directory)
                yield batch.append_column(
                    "text_sha256", _compute_digests(batch["text"])
                )

        by_bucket = bucketed_df.repartitionById(n_partitions, "bucket").groupBy(
            "bucket"
        )
        return by_bucket.applyInArrow(
            merge_entries, f"{ENTRIES}, bucket int, text_sha256 string"
        )


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Index `docs` in the shared folder and annotate each row with its exact-duplicate group.

    Adds `text_sha256` (of the normalised text), `keep_id`, `group_size` and `kept`. Exactly one row per group is
    kept: the one with the most code points, then the smallest `doc_id`, nulls last. Duplicate rows all count
    towards the group size. Null, empty and blank texts form one group. Empty input gives an empty result.
    """
    index = TextDedupIndex(
        docs.sparkSession, new_folder(docs.sparkSession, "text-index")
    )
    index.add(docs, batch=0)
    return index.mark(docs)
