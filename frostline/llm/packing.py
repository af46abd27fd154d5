"""Best-fit packing of tokenized documents into training sequences (Ding et al., 2024).

`tokenize_pieces` splits only the documents that exceed the sequence length, `pack_pieces` assigns the pieces to
sequences by best-fit decreasing, and `assemble_sequences` concatenates them. Token ids are stored as little-endian
uint32 values in a binary column, which a trainer can memory-map without parsing.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.llm.frames import (
    select_id_and_text,
    cache_per_worker,
    get_unused_column_name,
)
from frostline.llm.scratch import save_table
from frostline.llm.text import (
    to_binary_array,
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from frostline.llm.tokenizing import TextEncoder

SEQUENCE_LENGTH = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_SLICE_BYTES = 4 << 20


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split it into pieces of `capacity` tokens plus any remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`. Other input
    columns are ignored. Null or empty text produces one piece containing `eos_token_id`. Each row is tokenized
    independently, even if its id is null or duplicated. `tokenizer_path` is read on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[rows]
            for batch in batches
            for rows in iter_bounded_slices(batch["text"], _SLICE_BYTES)
        ):
            token_ids, offsets = get_encoder().encode(batch_slice["text"])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch_slice)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch_slice["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(token_ids, offsets[1:], eos_token_id),
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


class OpenBins:
    """Open bins indexed by free space, using a segment tree whose nodes store the maximum in their subtree."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        """Register bin `bin_id` with `free_space` remaining."""
        self._with_room[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and free space, or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._first_leaf
        bin_id = self._with_room[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        value = free_space if self._with_room[free_space] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def pack_best_fit(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length in order to the best-fit bin, opening a new one if none fits. Yields the bin id and offset."""
    bins, n_bins = OpenBins(capacity), 0
    for length in lengths:
        if not length or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into sequences of {capacity}"
            )
        bin_id, free_space = bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins.add(bin_id, free_space - length)
        yield bin_id, capacity - free_space


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pieces_per_pool: int = 16_384
) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence, which is filled from 0 without gaps.

    Pieces are hash-partitioned by `doc_id`, `piece` and `length` into pools of about `pieces_per_pool`. Each pool
    is packed by one task, longest piece first. Pools follow the corpus's length distribution, so this needs barely
    more sequences than packing globally. Ties are broken by `doc_id` (nulls last) and `piece`, so the result does
    not depend on input partitioning. Duplicate pieces are all packed. Empty input produces empty output.
    """
    pieces = save_table(pieces.drop("sequence_id", "offset"))
    n_pools = max(1, math.ceil(pieces.count() / pieces_per_pool))
    pool_col = get_unused_column_name(pieces, "pool")

    def pack_pool(pool: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            pool,
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")],
        )
        assignments = np.empty((len(pool), 2), np.int64)
        assignments[order.to_numpy()] = list(
            pack_best_fit(pool["length"].take(order).to_pylist(), capacity)
        )
        packed = pool.append_column(
            "sequence_id",
            pa.array(assignments[:, 0] * n_pools + pool[pool_col][0].as_py()),
        )
        return packed.append_column("offset", pa.array(assignments[:, 1])).drop_columns(
            pool_col
        )

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    pooled = pieces.withColumn(
        pool_col,
        F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(n_pools)).cast("int"),
    )
    return (
        pooled.repartitionById(n_pools, pool_col)
        .groupBy(pool_col)
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
