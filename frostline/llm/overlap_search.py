"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over an inverted index of one task's sets."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np

from frostline.llm.text import lengths_to_offsets, concat_ranges

# Cost of a binary search relative to a heap operation. Determines how many posting lists are treated as long.
_PROBE_COST = 0.0085


def compute_min_overlap(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return `ceil(ratio * size)` for each size, using integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def merge_skip(
    postings: Sequence[int],
    list_ranges: list[tuple[int, int]],
    threshold: int,
    candidates: list[int],
) -> Iterator[tuple[int, int]]:
    """Heap-merge sorted posting lists, given as ranges of `postings`, skipping ids that cannot reach `threshold`.

    Yields the index in `candidates` and the occurrence count of each candidate found in at least `threshold` lists.
    `candidates` must be sorted.
    """
    heap: list[tuple[int, int, int]] = []
    pending_cursors, target = list(list_ranges), 0
    while (candidate_idx := bisect_left(candidates, target)) < len(candidates):
        target = candidates[candidate_idx]
        while heap and heap[0][0] < target:
            pending_cursors.append(heappop(heap)[1:])
        for pos, end in pending_cursors:
            if (pos := bisect_left(postings, target, pos, end)) < end:
                heappush(heap, (postings[pos], pos, end))
        if len(heap) < threshold:
            return
        pending_cursors = []
        while heap and heap[0][0] == target:
            pending_cursors.append(heappop(heap)[1:])
        if len(pending_cursors) >= threshold:
            yield candidate_idx, len(pending_cursors)
            target += 1
        else:
            pending_cursors += [
                heappop(heap)[1:] for _ in range(threshold - 1 - len(pending_cursors))
            ]
            target = heap[0][0]


class InvertedIndex:
    """Maps each element to the sorted ids of the sets that contain it. Posting lists are concatenated in one array."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets = offsets
        self._n_sets = len(offsets) - 1
        order = np.argsort(elements, stable=True)
        is_list_start = np.concatenate([[True], np.diff(elements[order]) != 0, [True]])
        self._members = np.repeat(np.arange(self._n_sets), np.diff(offsets))[order]
        self._list_starts = np.maximum.accumulate(
            np.arange(len(order)) * is_list_start[:-1]
        )
        self._postings = self._list_starts * self._n_sets + self._members
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        self.n_shared = np.bincount(
            self._members[~(is_list_start[:-1] & is_list_start[1:])],
            minlength=self._n_sets,
        )

    def divide_skip(
        self, query: int, candidates: np.ndarray, min_overlaps: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the id and overlap of each candidate that meets its minimum overlap with set `query`.

        `candidates` must be sorted and less than `query`. Only the short posting lists are merged. The long ones
        are binary-searched for the candidates that pass the merge.
        """
        ends = self._places[self._offsets[query] : self._offsets[query + 1]]
        starts = self._list_starts[ends]
        lengths = ends - starts
        length_order = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
        threshold = int(min_overlaps.min())
        if len(length_order) < threshold:
            return
        n_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(lengths[length_order[-1]]) + 1)),
        )
        short_idx = length_order[: len(length_order) - n_long]
        long_idx = length_order[len(length_order) - n_long :]
        short_lists = list(
            zip(starts[short_idx].tolist(), ends[short_idx].tolist(), strict=True)
        )
        long_lists = np.sort(starts[long_idx]) * self._n_sets
        for candidate_idx, count in merge_skip(
            self._members.data, short_lists, threshold - n_long, candidates.tolist()
        ):
            if count + n_long >= min_overlaps[candidate_idx]:
                probes = long_lists + candidates[candidate_idx]
                count += np.count_nonzero(
                    self._postings[self._postings.searchsorted(probes)] == probes
                )
                if count >= min_overlaps[candidate_idx]:
                    yield int(candidates[candidate_idx]), int(count)


def _build_size_ordered_index(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[InvertedIndex, np.ndarray, np.ndarray]:
    """Return an index of the sets renumbered by ascending size, with their sizes and original ids in that order."""
    size_order = np.argsort(np.diff(offsets), stable=True)
    sizes = np.diff(offsets)[size_order]
    return (
        InvertedIndex(
            elements[concat_ranges(offsets[size_order], sizes)],
            lengths_to_offsets(sizes),
        ),
        sizes,
        size_order,
    )


def _generate_candidates(
    index: InvertedIndex, sizes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each set that could match an earlier one, with its candidates and their minimum overlaps."""
    candidate_starts = np.searchsorted(sizes, compute_min_overlap(threshold, sizes))
    overlap_ratio = threshold / (1 + threshold)
    for query in np.flatnonzero(
        index.n_shared >= compute_min_overlap(threshold, sizes)
    ).tolist():
        candidates = np.arange(candidate_starts[query], query)
        min_overlaps = compute_min_overlap(
            overlap_ratio, sizes[candidates] + sizes[query]
        )
        is_feasible = min_overlaps <= np.minimum(
            index.n_shared[candidates], index.n_shared[query]
        )
        if is_feasible.any():
            yield query, candidates[is_feasible], min_overlaps[is_feasible]


def find_similar_sets(
    elements: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield the ids and Jaccard similarity of each pair of non-empty sets with a similarity of at least `threshold`."""
    index, sizes, size_order = _build_size_ordered_index(elements, offsets)
    for query, candidates, min_overlaps in _generate_candidates(
        index, sizes, threshold
    ):
        for match, overlap in index.divide_skip(query, candidates, min_overlaps):
            yield size_order[match], size_order[query], overlap / (
                sizes[match] + sizes[query] - overlap
            )


def cluster_similar_sets(
    elements: np.ndarray, offsets: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Transitively cluster non-empty sets with a Jaccard similarity of at least `threshold`, keeping the minimum label.

    Sets that already share a label are never compared, so a cluster of near-duplicates takes one search per member.
    """
    index, sizes, size_order = _build_size_ordered_index(elements, offsets)
    labels = labels[size_order]
    for query, candidates, min_overlaps in _generate_candidates(
        index, sizes, threshold
    ):
        match = -1
        while (
            is_pending := (candidates > match) & (labels[candidates] != labels[query])
        ).any():
            match, _ = next(
                index.divide_skip(
                    query, candidates[is_pending], min_overlaps[is_pending]
                ),
                (None, 0),
            )
            if match is None:
                break
            min_label, max_label = sorted((labels[query], labels[match]))
            labels[labels == max_label] = min_label
    return labels[np.argsort(size_order)]
