"""Regression trees and vectorised batch inference.

Traversing 150 trees node by node is slow in NumPy. Following QuickScorer (Lucchese et al., 2015), each leaf is
assigned a bit instead. One lookup per feature returns a bitmask of reachable leaves, and ANDing the masks leaves
one set bit per tree. The cost grows with the number of leaves, so large trees are traversed level by level.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from frostline.config import FEATURES

_WORD_BITS = 32
# These limits bound the size of each group's bitmasks and keep the working set in the CPU cache.
_LEAVES_PER_GROUP = 256 * _WORD_BITS
_TREES_PER_WALK = 16
_ROWS_AT_ONCE = 512
# Above this node count, bitmask evaluation costs more than traversing the tree.
_MAX_MASKED_NODES = 768


class Node(NamedTuple):
    """A `leaf` value, or a split that routes to node `low` if `row[feature] <= threshold` and to `high` otherwise."""

    feature: int | None = None
    threshold: float | None = None
    low: int | None = None
    high: int | None = None
    leaf: float | None = None


Tree = Sequence[Node]


class _Leaf(NamedTuple):
    """A leaf value and its bounds. A row reaches it if `above[i] < row[i] <= up_to[i]` for every feature `i`."""

    above: list[float]
    up_to: list[float]
    value: float


_UNREACHABLE = _Leaf([np.inf] * len(FEATURES), [np.inf] * len(FEATURES), 0.0)


def _leaves(tree: Tree) -> Iterator[_Leaf]:
    stack = [(tree[0], [-np.inf] * len(FEATURES), [np.inf] * len(FEATURES))]
    while stack:
        (feature, threshold, left, right, leaf), lower_bounds, upper_bounds = (
            stack.pop()
        )
        if leaf is not None:
            yield _Leaf(lower_bounds, upper_bounds, leaf)
            continue
        right_lower_bounds = lower_bounds.copy()
        left_upper_bounds = upper_bounds.copy()
        right_lower_bounds[feature] = max(lower_bounds[feature], threshold)
        left_upper_bounds[feature] = min(upper_bounds[feature], threshold)
        stack += [
            (tree[left], lower_bounds, left_upper_bounds),
            (tree[right], right_lower_bounds, upper_bounds),
        ]


class _LeafGroup:
    def __init__(self, leaves: Sequence[_Leaf]) -> None:
        lower_bounds, upper_bounds, values = map(np.array, zip(*leaves, strict=True))
        self._cuts = [
            np.unique(np.concatenate([low, high, [np.inf]]))
            for low, high in zip(lower_bounds.T, upper_bounds.T)
        ]
        self._masks = [
            np.packbits(
                (edges[:, None] > low) & (edges[:, None] <= high),
                axis=1,
                bitorder="little",
            ).view("<u4")
            for edges, low, high in zip(
                self._cuts, lower_bounds.T.copy(), upper_bounds.T.copy()
            )
        ]
        # Pad each word's leaf values with a 0, which is selected when the word has no set bits.
        self._values = np.pad(values.reshape(-1, _WORD_BITS), [(0, 0), (0, 1)]).ravel()
        self._word_starts = np.arange(0, len(self._values), _WORD_BITS + 1)

    def add_to(self, totals: np.ndarray, inputs: np.ndarray) -> None:
        feature_bins = [
            np.searchsorted(edges[:-1], column)
            for edges, column in zip(self._cuts, inputs.T, strict=True)
        ]
        for start in range(0, len(inputs), _ROWS_AT_ONCE):
            row_slice = slice(start, start + _ROWS_AT_ONCE)
            words = self._masks[0].take(feature_bins[0][row_slice], axis=0)
            for masks, bins in zip(self._masks[1:], feature_bins[1:], strict=True):
                words &= masks.take(bins[row_slice], axis=0)
            words -= 1
            totals[row_slice] += self._values.take(
                np.bitwise_count(words) + self._word_starts
            ).sum(axis=1)


class _TraversalGroup:
    def __init__(self, trees: Sequence[Tree]) -> None:
        sizes = [len(tree) for tree in trees]
        feature, threshold, left, right, leaf = zip(
            *(node for tree in trees for node in tree), strict=True
        )
        self._roots = np.cumsum([0, *sizes[:-1]])
        self._thresholds, self._values = np.array([threshold, leaf], float)
        is_leaf = np.array([value is not None for value in leaf])
        self._features = np.where(is_leaf, 0, feature).astype(np.intp)
        # Leaves point to themselves, so rows that reach one before the maximum depth stay there.
        children = np.array([right, left], float) + np.repeat(self._roots, sizes)
        self._children = np.where(is_leaf, np.arange(len(is_leaf)), children).T.astype(
            np.intp, order="C"
        )
        self._depth, level = 0, self._roots
        while len(level := level[~is_leaf[level]]):
            self._depth, level = self._depth + 1, self._children[level].ravel()

    def add_to(self, totals: np.ndarray, inputs: np.ndarray) -> None:
        for start in range(0, len(inputs), _ROWS_AT_ONCE):
            row_slice = slice(start, start + _ROWS_AT_ONCE)
            values = inputs[row_slice].ravel()
            row_offsets = np.arange(0, len(values), len(FEATURES))
            nodes = self._roots[:, None]
            for _ in range(self._depth):
                goes_left = values.take(
                    self._features.take(nodes) + row_offsets
                ) <= self._thresholds.take(nodes)
                nodes = self._children.take(2 * nodes + goes_left)
            totals[row_slice] += self._values.take(nodes).sum(axis=0)


class LeafIndex:
    """Evaluates a tree ensemble by summing one leaf value per tree for each input row."""

    def __init__(self, trees: Sequence[Tree]) -> None:
        leaves: list[_Leaf] = []
        for tree in (tree for tree in trees if len(tree) <= _MAX_MASKED_NODES):
            leaves += _leaves(tree)
            leaves += [_UNREACHABLE] * (-len(leaves) % _WORD_BITS)
        starts = range(0, len(leaves), _LEAVES_PER_GROUP)
        self._groups = [
            _LeafGroup(leaves[start : start + _LEAVES_PER_GROUP]) for start in starts
        ]
        large_trees = (tree for tree in trees if len(tree) > _MAX_MASKED_NODES)
        self._groups += map(_TraversalGroup, batched(large_trees, _TREES_PER_WALK))

    def sum(self, inputs: np.ndarray) -> np.ndarray:
        """Return the sum of all tree predictions for each row."""
        totals = np.zeros(len(inputs))
        for group in self._groups:
            group.add_to(totals, inputs)
        return totals
