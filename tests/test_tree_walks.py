"""Tests that batched traversal of a tree's top levels matches row-by-row traversal."""

from __future__ import annotations

import numpy as np
import pytest

from shelfscore.models import split_sums
from shelfscore.operators.kernels import find_leaf_nodes, extract_top_levels


@pytest.mark.parametrize("n_rows", [1, 64, 131])
@pytest.mark.parametrize("depth", [1, 5, 8, 10])
def test_leaf_nodes_match_row_by_row_traversal(n_rows, depth):
    rng = np.random.default_rng(depth)
    node_ids = np.arange(2047)[:, None]
    is_split = (node_ids < 1023) & (rng.random(node_ids.shape) < 0.95)
    nodes = {
        "roots": np.array([0, 1, 2046]),
        "children": np.where(is_split, 2 * node_ids + [1, 2], node_ids).ravel(),
        "feature": rng.integers(6, size=len(node_ids)),
        "threshold": rng.integers(9, size=len(node_ids)) / 2,
    }
    rows = rng.choice([np.nan, np.inf, *np.arange(10) / 2], size=(n_rows, 6))

    def traverse_tree(node, row):
        for _ in range(depth):
            node = nodes["children"][
                2 * node + (row[nodes["feature"][node]] > nodes["threshold"][node])
            ]
        return node

    actual = [
        leaves.tolist()
        for leaves in find_leaf_nodes(
            nodes | extract_top_levels(nodes, 10), depth, rows
        )
    ]
    assert actual == [
        [traverse_tree(root, row) for row in rows] for root in nodes["roots"]
    ]


@pytest.mark.parametrize("most_copies", [3, 300])
@pytest.mark.parametrize("level", [0, 3, 8, 9])
def test_level_histograms_match_row_by_row_aggregation(level, most_copies):
    rng = np.random.default_rng(level)
    n_rows = 203
    n_features = 5
    seed = (1, 2)
    bins = rng.integers(32, size=(n_rows, n_features), dtype=np.uint8)
    labels = rng.random(n_rows)
    arrays = {
        "bins": bins,
        "label": labels,
        "copies": rng.integers(1, most_copies, size=n_rows),
    }
    block = split_sums.Block(
        {"shard": 0, "block": 0}
        | {name: values.tobytes() for name, values in arrays.items()}
    )
    split_features, split_bins = (
        rng.integers(count, size=2**level - 1, dtype=np.int16)
        for count in (n_features, 32)
    )
    quantiles = split_sums.poisson_quantiles()
    candidates = split_sums.sample_candidate_features(seed, level, n_features)

    expected = np.zeros((3, *candidates.shape, 32))
    for row, label, weight in zip(bins, labels, block.bootstrap(seed, quantiles)):
        node = 0
        for _ in range(level):
            node = 2 * node + 1 + int(row[split_features[node]] > split_bins[node])
        node -= 2**level - 1
        for candidate_idx, feature in enumerate(candidates[:, node]):
            expected[:, candidate_idx, node, row[feature]] += [
                weight,
                weight * label,
                weight * label * label,
            ]
    tree = {
        "seed": seed,
        "depth": level + 1,
        "feature": split_features,
        "cut": split_bins,
    }
    actual = split_sums._compute_tree_histograms(
        [block], tree, level, n_features, quantiles
    )
    assert np.array_equal(actual, expected.reshape(3, len(candidates), -1))
