"""Tests for tree models with many leaves, using synthetic trees and inputs."""

from unittest.mock import patch

import numpy as np

from frostline.config import FEATURES
from frostline.models import trees
from frostline.models.trees import LeafIndex, Node


def build_random_tree(n_splits, rng, max_depth=10):
    nodes = [Node(leaf=rng.normal())]
    splittable_leaves = [(0, 0)]
    for _ in range(n_splits):
        node_index, depth = splittable_leaves.pop(rng.integers(len(splittable_leaves)))
        low, high = len(nodes), len(nodes) + 1
        nodes[node_index] = Node(
            int(rng.integers(len(FEATURES))), round(rng.normal(), 1), low, high
        )
        nodes += [Node(leaf=rng.normal()), Node(leaf=rng.normal())]
        splittable_leaves += [
            (child, depth + 1) for child in (low, high) if depth + 1 < max_depth
        ]
    return nodes


def get_leaf_value(tree, row):
    node = tree[0]
    while node.leaf is None:
        node = tree[node.low if row[node.feature] <= node.threshold else node.high]
    return node.leaf


def test_leaf_index_skips_masks_for_large_trees_and_matches_traversal():
    rng = np.random.default_rng(0)
    forest = [
        build_random_tree(n_splits, rng) for n_splits in (0, 1023, 20, *[400] * 17)
    ]
    inputs = rng.normal(size=(600, len(FEATURES))).round(1)
    inputs[::7, 4] = np.nan
    with patch.object(trees, "_leaves", side_effect=trees._leaves) as mock_leaves:
        index = LeafIndex(forest)
    assert [len(call.args[0]) for call in mock_leaves.call_args_list] == [1, 41]

    expected = [sum(get_leaf_value(tree, row) for tree in forest) for row in inputs]
    for layout in (inputs, np.asfortranarray(inputs)):
        np.testing.assert_allclose(index.sum(layout), expected, rtol=0, atol=1e-12)
    assert index.sum(inputs[:0]).shape == (0,)
