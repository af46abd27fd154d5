"""Vectorised utilities for Arrow text arrays within a task: size-bounded slicing, word splitting, hashing, caching."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.llm.frames import text_or_empty

WHITESPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word `k` is `data[starts[k]:ends[k]]`, and text `i` has the words from `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: each start offset, followed by the total length."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range `i` has `lengths[i]` values from `starts[i]` in increments of `step`."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose value `i` holds the bytes of `items[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_bounded_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with at most `max_bytes` of text each. An oversized text gets its own slice."""
    offsets = get_bytes_and_offsets(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF. It receives size-bounded slices without nulls."""

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_bounded_slices(texts)]
        )

    # Mark the UDF as nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return apply_to_slices.asNondeterministic()(text_or_empty())


def split_words(texts: pa.Array, fold_case: bool) -> WordSpans:
    """Split texts into word spans on ASCII whitespace. `fold_case` lowercases ASCII letters only."""
    data, offsets = get_bytes_and_offsets(texts)
    if fold_case:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_chunks(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split between adjacent bytes `a`, `b` where `boundary_table[a, b]`. Return the chunks and per-text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: WordSpans) -> np.ndarray:
    """Hash each word to 64 bits by summing hashes of its 8-byte blocks, each mixed with the remaining length."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    n_blocks = (words.ends - words.starts + 7) >> 3
    block_starts = concat_ranges(words.starts, n_blocks, step=8)
    bytes_left = np.repeat(words.ends, n_blocks) - block_starts
    block_hashes = mix64(
        (uint64_view[block_starts] & _LOW_BYTES.take(bytes_left, mode="clip"))
        + mix64(bytes_left.view(np.uint64))
    )
    return np.diff(
        np.cumulative_sum(block_hashes, include_initial=True)[
            lengths_to_offsets(n_blocks)
        ]
    )


class CachedMap:
    """Applies an expensive function once per distinct string, caching about `capacity` results across calls."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[Any]],
        result_type: pa.DataType,
        capacity: int = 500_000,
    ) -> None:
        self._compute = compute
        self._result_type = result_type
        self._capacity = capacity
        self._known: dict[str, Any] = {}

    def __call__(self, strings: pa.Array) -> pa.Array:
        if len(self._known) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), self._capacity * 3 // 4))
        cache = self._known
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(cache.get, distinct))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices,
            self._compute([distinct[i] for i in miss_indices]),
            strict=True,
        ):
            results[i] = cache[distinct[i]] = result
        return pa.array(results, self._result_type).take(encoded.indices)
