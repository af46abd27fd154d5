"""Shared utilities for the small NumPy models: bounded training samples, corpus-wide counters, softmax and Adam."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from frostline.llm.frames import text_or_empty
from frostline.llm.text import iter_bounded_slices

_COUNTERS_PER_CHUNK = 1 << 16


def count_over_corpus(
    docs: DataFrame,
    shape: tuple[int, ...],
    count_fn: Callable[[pa.Array, np.ndarray], None],
) -> np.ndarray:
    """Return corpus-wide counters of the given `shape`, accumulated in place by `count_fn(texts, counters)`.

    Each task computes partial counts, which are then summed chunk by chunk on the executors.
    """
    size, codec = math.prod(shape), "zstd"
    n_chunks = math.ceil(size / _COUNTERS_PER_CHUNK)

    def serialize(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        blobs = [
            pa.compress(counters, codec, asbytes=True) for counters in chunks.values()
        ]
        return pa.record_batch(
            {
                "slab": pa.array(list(chunks), pa.int32()),
                "counters": pa.array(blobs, pa.binary()),
            }
        )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        chunks: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            counters = np.frombuffer(
                pa.decompress(row["counters"], 8 * _COUNTERS_PER_CHUNK, codec), np.int64
            )
            chunks[row["slab"]] = chunks.get(row["slab"], 0) + counters
        return chunks

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = np.zeros((n_chunks, _COUNTERS_PER_CHUNK), np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_bounded_slices(batch["text"])
        ):
            count_fn(texts, chunks.ravel()[:size].reshape(shape))
        yield serialize(
            {
                chunk_id: counters
                for chunk_id, counters in enumerate(chunks)
                if counters.any()
            }
        )

    schema = "slab int, counters binary"
    partial_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, schema
    )
    totals_df = partial_df.repartition("slab").mapInArrow(
        lambda batches: iter([serialize(sum_chunks(batches))]), schema
    )
    totals = np.zeros((n_chunks, _COUNTERS_PER_CHUNK), np.int64)
    for chunk_id, counters in sum_chunks(totals_df.toArrow().to_batches()).items():
        totals[chunk_id] = counters
    return totals.ravel()[:size].reshape(shape)


def take_bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with `draw` below 1, in ascending `draw` order, regardless of partitioning."""
    return df.filter("draw < 1").orderBy("draw").limit(max_rows)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update `parameters` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            parameters, grad_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
