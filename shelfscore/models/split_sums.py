"""Executor-side functions for ``binned_forest``: build label histograms by node and bin, and find the best splits.

Trees are stored as complete binary trees: node ``i`` has children ``2i + 1`` and ``2i + 2``, and a row goes left if
its bin is at most the node's ``cut``. A node that does not split has the cut ``NO_SPLIT``, which sends every row left.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from shelfscore.operators.kernels import (
    TOP_LEVELS,
    compute_split_bitmasks,
    compute_top_level_paths,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BINS = 32
NO_SPLIT = NUM_BINS - 1

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_ROWS = 32_768

# Rows with fewer than POISSON_TABLE_MEANS copies draw their Poisson weight from a table of NUM_QUANTILES quantiles.
POISSON_TABLE_MEANS = 128
NUM_QUANTILES = 1 << 16


def bin_features(feature_lists: pa.Array, thresholds: Sequence[np.ndarray]) -> pa.Array:
    """Encode each row as one byte per feature. The bin index is the number of thresholds below the value."""
    values = (
        feature_lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(feature_lists), len(thresholds))
    )
    if not np.isfinite(values).all():
        raise ValueError("features must not be null, NaN or infinite")
    bins = np.column_stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, values.T)
        ]
    )
    buffers = [None, pa.py_buffer(bins.astype(np.uint8).tobytes())]
    return pa.Array.from_buffers(
        pa.binary(len(thresholds)), len(feature_lists), buffers
    ).cast(pa.binary())


def packed_blocks(shard_table: pa.Table) -> pa.Table:
    """Sort one shard's (bins, label, copies) deterministically and serialize them as one binary row per block."""
    if not np.isfinite(shard_table["label"].to_numpy()).all():
        raise ValueError("labels must not be NaN or infinite")
    sorted_table = shard_table.sort_by([("bins", "ascending"), ("label", "ascending")])
    blocks = (
        sorted_table.slice(start, BLOCK_ROWS)
        for start in range(0, len(shard_table), BLOCK_ROWS)
    )
    return pa.Table.from_pylist(
        [
            {
                "shard": block["shard"][0].as_py(),
                "block": block_id,
                "bins": b"".join(block["bins"].to_numpy()),
                "label": block["label"].to_numpy().tobytes(),
                "copies": block["copies"].to_numpy().tobytes(),
            }
            for block_id, block in enumerate(blocks)
        ]
    )


def poisson_quantiles() -> np.ndarray:
    """Build a flat table of ``NUM_QUANTILES`` Poisson quantiles for each integer mean below ``POISSON_TABLE_MEANS``."""
    means = np.arange(POISSON_TABLE_MEANS)[:, None]
    outcomes = np.arange(256, dtype=np.uint8)
    pmf = np.hstack([np.exp(-means), means / outcomes[1:]]).cumprod(axis=1)
    outcome_counts = np.diff(
        np.rint(pmf.cumsum(axis=1) * NUM_QUANTILES).astype(int), prepend=0
    )
    return np.tile(outcomes, len(means)).repeat(outcome_counts.ravel())


class Block:
    """One row of ``packed_blocks``, deserialized into NumPy arrays."""

    def __init__(self, packed_row: dict):
        self.key = packed_row["shard"], packed_row["block"]
        self.bins = np.frombuffer(packed_row["bins"], np.uint8)
        self.labels = np.frombuffer(packed_row["label"], np.float64)
        copies = np.frombuffer(packed_row["copies"], np.int64)
        self.frequent = np.flatnonzero(copies >= POISSON_TABLE_MEANS)
        self.frequent_copies = copies[self.frequent]
        self.first_quantile = (
            np.minimum(copies, POISSON_TABLE_MEANS - 1) * NUM_QUANTILES
        )
        bin_matrix = self.bins.reshape(len(self.labels), -1)
        features, split_bins = np.divmod(
            np.arange(bin_matrix.shape[1] * NUM_BINS), NUM_BINS
        )
        self.above = compute_split_bitmasks(
            bin_matrix, features, split_bins.astype(np.uint8)
        )

    def bootstrap(self, seed: Sequence[int], quantiles: np.ndarray) -> np.ndarray:
        """Sample one tree's bootstrap weights: Poisson(1) per copy, which adds up to Poisson(``copies``) per row."""
        rng = np.random.default_rng([*seed, 1, *self.key])
        quantile_indices = rng.bit_generator.random_raw(
            math.ceil(len(self.labels) / 4)
        ).view(np.uint16)
        weights = quantiles.take(
            self.first_quantile + quantile_indices[: len(self.labels)], mode="wrap"
        )
        if len(self.frequent):
            weights = weights.astype(np.int64)
            weights[self.frequent] = rng.poisson(self.frequent_copies)
        return weights


def sample_candidate_features(
    seed: Sequence[int], level: int, n_features: int
) -> np.ndarray:
    """Sample a third of the features as split candidates for each node in a level, with shape (candidate, node)."""
    sort_keys = np.random.default_rng([*seed, 2, level]).random((n_features, 2**level))
    return sort_keys.argsort(axis=0)[: math.ceil(n_features / 3)]


def level_sums(
    batches: Iterator[pa.RecordBatch],
    trees: dict[int, dict],
    teams: int,
    level: int,
    n_features: int,
) -> Iterator[pa.RecordBatch]:
    """Yield histograms for each shard and each tree in its assigned tree group (``team``).

    Histograms hold weighted sums of label ** power, indexed by (power, candidate, node, bin).
    Squares are summed only on a tree's last level, since split selection does not need them.
    """
    quantiles = poisson_quantiles()
    task_key = itemgetter("shard", "team")
    for (shard, tree_group), packed_rows in itertools.groupby(
        (row for batch in batches for row in batch.to_pylist()), task_key
    ):
        blocks = [Block(row) for row in packed_rows]
        for tree_id, tree in list(trees.items())[tree_group::teams]:
            histograms = _compute_tree_histograms(
                blocks, tree, level, n_features, quantiles
            )
            yield pa.record_batch(
                {"tree": [tree_id], "shard": [shard], "sums": [histograms.tobytes()]}
            )


def _compute_tree_histograms(
    blocks: list[Block], tree: dict, level: int, n_features: int, quantiles: np.ndarray
) -> np.ndarray:
    # Nodes are stored as offsets (node id * NUM_BINS), so adding a bin gives an index into these tables.
    level_offset = (2**level - 1) * NUM_BINS
    histogram_size = 2**level * NUM_BINS
    split_features = tree["feature"].astype(np.int64).repeat(NUM_BINS)
    left_children = 2 * np.arange(len(tree["cut"])) + 1
    child_offsets = (
        NUM_BINS
        * (
            left_children[:, None] + (np.arange(NUM_BINS) > tree["cut"][:, None])
        ).ravel()
    )
    candidates = sample_candidate_features(tree["seed"], level, n_features).repeat(
        NUM_BINS, axis=1
    )
    top_levels = min(level, TOP_LEVELS)
    is_last_level = level + 1 == tree["depth"]
    split_tests, path_to_offset = _build_top_level_tests(tree, top_levels)
    # Store weights in the real part and weighted labels in the imaginary part to accumulate both in one pass.
    sums = np.zeros((len(candidates), histogram_size), complex)
    square_sums = np.zeros((len(candidates), histogram_size))
    for block in blocks:
        weights = block.bootstrap(tree["seed"], quantiles)
        sampled_rows = np.flatnonzero(weights > 0)
        labels = block.labels.take(sampled_rows, mode="wrap")
        terms = weights.take(sampled_rows, mode="wrap").astype(complex)
        terms.imag = weighted_labels = terms.real * labels
        weighted_squares = weighted_labels * labels if is_last_level else None
        row_offsets = sampled_rows * n_features
        node_offsets = path_to_offset.take(
            compute_top_level_paths(block.above, split_tests, top_levels).take(
                sampled_rows, mode="wrap"
            ),
            mode="wrap",
        )
        for _ in range(top_levels, level):
            node_offsets = child_offsets.take(
                _histogram_indices(
                    block.bins, row_offsets, node_offsets, split_features
                ),
                mode="wrap",
            )
        node_offsets -= level_offset
        for candidate, features in enumerate(candidates):
            indices = _histogram_indices(
                block.bins, row_offsets, node_offsets, features
            )
            np.add.at(sums[candidate], indices, terms)
            if is_last_level:
                np.add.at(square_sums[candidate], indices, weighted_squares)
    return np.stack(
        [sums.real, sums.imag, square_sums] if is_last_level else [sums.real, sums.imag]
    )


def _build_top_level_tests(tree: dict, n_levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top levels' split tests for ``compute_top_level_paths``, and the node offset each path leads to."""
    nodes_by_level = [np.zeros(1, np.int64)]
    for _ in range(n_levels):
        nodes_by_level.append(
            np.append(2 * nodes_by_level[-1] + 1, 2 * nodes_by_level[-1] + 2)
        )
    internal_nodes = np.concatenate(nodes_by_level)[: 2**n_levels - 1]
    return (
        NUM_BINS * tree["feature"][internal_nodes].astype(np.int64)
        + tree["cut"][internal_nodes],
        NUM_BINS * nodes_by_level[-1],
    )


def _histogram_indices(
    bins: np.ndarray,
    row_offsets: np.ndarray,
    node_offsets: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Return each row's histogram index: its node offset plus its bin for that node's feature."""
    indices = features.take(node_offsets, mode="wrap")
    indices += row_offsets
    return np.add(node_offsets, bins.take(indices, mode="wrap"), out=indices)


def find_best_splits(
    partial_sums: pa.Table, seeds: dict[int, Sequence[int]], level: int, n_features: int
) -> pa.Table:
    """Merge one tree's ``level_sums`` and return the splits that minimize squared error, with their left/right sums."""
    tree_id = partial_sums["tree"][0].as_py()
    nodes = np.arange(2**level)
    candidates = sample_candidate_features(seeds[tree_id], level, n_features)
    histograms = sum(
        np.frombuffer(shard_sums.as_py())
        for shard_sums in partial_sums.sort_by("shard")["sums"]
    ).reshape(-1, *candidates.shape, NUM_BINS)
    left = histograms.cumsum(axis=-1)
    right = np.zeros_like(histograms)
    right[..., :-1] = histograms[..., :0:-1].cumsum(axis=-1)[..., ::-1]
    left_mean, right_mean = (side[1] / np.maximum(side[0], 1) for side in (left, right))
    mean_diff = np.abs(left_mean - right_mean)
    # Do not split when the means differ only by floating-point error.
    gains = np.where(
        mean_diff > 1e-10 * np.abs(left_mean),
        left[0] * right[0] * mean_diff * mean_diff,
        0,
    )
    best_candidate, split_bin = np.divmod(
        gains.transpose(1, 0, 2).reshape(len(nodes), -1).argmax(axis=1), NUM_BINS
    )
    split_bin[gains[best_candidate, nodes, split_bin] == 0] = NO_SPLIT
    child_sums = np.stack(
        [side[:, best_candidate, nodes, split_bin] for side in (left, right)], axis=-1
    )
    return pa.table(
        {
            "tree": [tree_id],
            "feature": [candidates[best_candidate, nodes]],
            "cut": [split_bin],
            "sides": [child_sums.ravel()],
        }
    )
