"""Vectorized kernels that run on executors, one Arrow batch or bounded block at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per matrix multiplication, to bound task memory usage.
CHUNK_ROWS = 256

# A tree's top levels have so few nodes that it is faster to test all rows at each one. A path through them fits a byte.
TOP_LEVELS = 8


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. Requires at least one list, all of equal length."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def tokenize_distinct_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each distinct text on ASCII whitespace.

    Return the token lists (null for blank or null text) and each input text's index into them.
    """
    encoded = texts.fill_null("").dictionary_encode()
    trimmed = pc.ascii_trim_whitespace(encoded.dictionary)
    return (
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed)),
        encoded.indices.to_numpy(),
    )


def mean_vectors(
    texts: pa.Array, row_of: dict[str, int], table: np.ndarray, by_inverse: bool = False
) -> pa.Array:
    """Average the embeddings in ``table`` for each token list. Out-of-vocabulary words use the last row.

    ``by_inverse`` multiplies by the reciprocal of the count instead of dividing, to match Spark ML's rounding.
    """
    encoded = texts.flatten().dictionary_encode()
    embeddings = table[
        [
            row_of.get(word, -1)
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
    ]
    token_ids = encoded.indices.to_numpy().astype(np.intp)
    lengths = texts.value_lengths().fill_null(0).to_numpy()
    text_idx = np.repeat(np.arange(len(texts)), lengths)
    sums = np.column_stack(
        [
            np.bincount(text_idx, component.take(token_ids), len(texts))
            for component in embeddings.T
        ]
    )
    counts = np.maximum(lengths, 1)[:, None]
    return to_lists(sums * (1 / counts) if by_inverse else sums / counts)


def distance_and_cosine(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute row-wise Euclidean distance and cosine similarity. Cosine is 0 for a zero vector.

    Terms are summed from left to right so the results match ``functions.vectors`` exactly.
    """

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return reduce(np.add, (a * b).T)

    diffs = left - right
    norms = np.sqrt(dot(left, left) * dot(right, right))
    cosines = np.divide(
        dot(left, right), norms, out=np.zeros(len(norms)), where=norms != 0
    )
    return np.sqrt(dot(diffs, diffs)), cosines.clip(-1, 1)


def vector_features(
    query: pa.Array, title: pa.Array, brand: pa.Array
) -> dict[str, np.ndarray]:
    """Compute the distance and cosine similarity between each query vector and its title and brand vectors."""
    return {
        f"{field}_{metric}": values
        for field, vectors in (("title", title), ("brand", brand))
        for metric, values in zip(
            ("distance", "cosine"),
            distance_and_cosine(to_matrix(query), to_matrix(vectors)),
        )
    }


def first_of_each(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on ``keys``, keeping the first occurrence."""
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        yield batch.take(
            indexed.group_by(keys, use_threads=False)
            .aggregate([("_row", "min")])["_row_min"]
            .to_numpy()
        )


def as_stars(
    batches: Iterator[pa.RecordBatch], most_edges: int
) -> Iterator[pa.RecordBatch]:
    """Convert (high, low) edges to star graphs, buffering about ``most_edges`` edges at a time.

    Each node is linked to the minimum node of its connected component within the buffer.
    """
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= most_edges:
            yield _build_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})


def compute_split_bitmasks(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a bitmask per (feature, threshold) split, with a bit set for each row that exceeds the threshold."""
    columns = np.pad(np.ascontiguousarray(rows.T), [(0, 0), (0, -len(rows) % 64)])
    bitmasks = np.empty((len(features), columns.shape[1] // 8), np.uint8)
    for split_id, (feature, threshold) in enumerate(zip(features, thresholds)):
        bitmasks[split_id] = np.packbits(columns[feature] > threshold)
    return bitmasks.view(np.uint64)


def compute_top_level_paths(
    bitmasks: np.ndarray, split_ids: np.ndarray, levels: int
) -> np.ndarray:
    """Encode each row's path through a tree's top levels as a byte, with bit ``i`` set if it goes right at level ``i``.

    ``bitmasks`` comes from ``compute_split_bitmasks``, and the result includes its padding rows. ``split_ids`` lists
    each node's split level by level; within a level, the node reached by path ``p`` is at offset ``p``.
    The rows at each node are stored as a bitset, so one machine instruction advances 64 rows by a level.
    """
    node_masks = np.empty((2**levels, bitmasks.shape[1]), np.uint64)
    node_masks[0] = ~np.uint64(0)
    paths = np.zeros(64 * bitmasks.shape[1], np.uint8)
    for level in range(levels):
        width = 2**level
        left = node_masks[:width]
        right = node_masks[width : 2 * width]
        bitmasks.take(
            split_ids[width - 1 : 2 * width - 1], axis=0, out=right, mode="wrap"
        )
        right &= left
        if level + 1 < levels:
            left ^= right
        paths += np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8)) * np.uint8(
            width
        )
    return paths


def extract_top_levels(
    nodes: dict[str, np.ndarray], depth: int
) -> dict[str, np.ndarray]:
    """Return each tree's ``top`` nodes and split IDs (``tests``), plus each distinct split's feature and threshold.

    Nodes and split IDs are in the order expected by ``compute_top_level_paths``.
    """
    children = nodes["children"].reshape(-1, 2)
    levels = [nodes["roots"][:, None]]
    for _ in range(min(depth, TOP_LEVELS)):
        levels.append(np.hstack([children[levels[-1], side] for side in (0, 1)]))
    top_nodes = np.hstack(levels)
    internal_nodes = top_nodes[:, : top_nodes.shape[1] // 2].ravel()
    thresholds, threshold_idx = np.unique(
        nodes["threshold"][internal_nodes], return_inverse=True
    )
    split_keys, split_ids = np.unique(
        nodes["feature"][internal_nodes] * len(thresholds) + threshold_idx,
        return_inverse=True,
    )
    return {
        "top": top_nodes,
        "tests": split_ids.reshape(len(top_nodes), -1),
        "test_feature": split_keys // len(thresholds),
        "test_threshold": thresholds[split_keys % len(thresholds)],
    }


def find_leaf_nodes(
    nodes: dict[str, np.ndarray], depths: int | np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Traverse each tree to its given depth and yield the node each row reaches. Leaves point to themselves."""
    values = rows.ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    bitmasks = compute_split_bitmasks(
        rows, nodes["test_feature"], nodes["test_threshold"]
    )
    for top_nodes, split_ids, depth in zip(
        nodes["top"],
        nodes["tests"],
        np.broadcast_to(depths, len(nodes["top"])).tolist(),
    ):
        levels = min(depth, TOP_LEVELS)
        # All indices are in bounds; "wrap" is used only because it is NumPy's fastest take mode.
        node_idx = top_nodes[2**levels - 1 :].take(
            compute_top_level_paths(bitmasks, split_ids, levels)[: len(rows)],
            mode="wrap",
        )
        for _ in range(levels, depth):
            feature_values = values.take(
                row_offsets + nodes["feature"].take(node_idx, mode="wrap"), mode="wrap"
            )
            goes_right = feature_values > nodes["threshold"].take(node_idx, mode="wrap")
            node_idx = nodes["children"].take(
                node_idx + node_idx + goes_right, mode="wrap"
            )
        yield node_idx


def predict_forest_means(
    nodes: dict[str, np.ndarray], shapes: list[tuple[int, int]], rows: np.ndarray
) -> np.ndarray:
    """Return each row's mean prediction for every consecutive (tree count, depth) group in ``shapes``.

    NaN values take the right branch, as in Spark ML.
    """
    tree_counts, depths = zip(*shapes)
    leaves = find_leaf_nodes(
        nodes, np.repeat(depths, tree_counts), np.where(np.isnan(rows), np.inf, rows)
    )
    return np.column_stack(
        [
            sum(map(nodes["value"].take, islice(leaves, count))) / count
            for count in tree_counts
        ]
    )


def forest_moments(
    nodes: dict[str, np.ndarray], depth: int, rows: np.ndarray
) -> np.ndarray:
    """Return the per-row mean and population standard deviation of the tree predictions (Welford, 1962)."""
    mean, sum_sq_dev = np.zeros((2, len(rows)))
    for count, leaves in enumerate(find_leaf_nodes(nodes, depth, rows), start=1):
        delta = nodes["value"].take(leaves) - mean
        mean += delta / count
        sum_sq_dev += delta * delta * (1 - 1 / count)
    return np.column_stack([mean, np.sqrt(sum_sq_dev / len(nodes["roots"]))])


def forest_contributions(
    nodes: dict[str, np.ndarray], depth: int, rows: np.ndarray
) -> np.ndarray:
    """Compute each row's feature contributions by averaging its leaves' ``credit`` vectors across trees."""
    contributions = (
        nodes["credit"].take(leaves, axis=0)
        for leaves in find_leaf_nodes(nodes, depth, rows)
    )
    return sum(contributions) / len(nodes["roots"])


def allocate_bootstrap_draws(buckets: pa.Table, num_resamples: int) -> pa.Table:
    """Randomly allocate each resample's draws across buckets, weighted by ``size``. Draws sum to the total size."""
    buckets = buckets.sort_by("bucket")
    sizes = buckets["size"].to_numpy()
    rng = np.random.default_rng(
        buckets["bucket"].to_numpy().view(np.uint64)[:1].tolist() + [1]
    )
    draws = rng.multinomial(sizes.sum(), sizes / sizes.sum(), num_resamples)
    return pa.table({"bucket": buckets["bucket"], "draws": to_lists(draws.T)})


def resampled_sums(rows: pa.Table, shares: pa.Table) -> pa.Table:
    """For each resample, sample ``draws`` rows with replacement from one bucket and sum their ``gain``."""
    gains = np.sort(rows["gain"].to_numpy())
    rng = np.random.default_rng(
        shares["bucket"].to_numpy().view(np.uint64).tolist() + [2]
    )
    sums = [
        gains[rng.integers(len(gains), size=count)].sum()
        for count in shares["draws"][0].as_py()
    ]
    return pa.table({"ranker": rows["ranker"][:1], "sums": [sums]})


def _chunks(length: int) -> Iterator[slice]:
    return (slice(start, start + CHUNK_ROWS) for start in range(0, length, CHUNK_ROWS))


def nearest_centroid(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (unit_vectors[chunk] @ centroids.T).argmax(axis=1)
            for chunk in _chunks(len(unit_vectors))
        ]
    )


def train_centroids(
    unit_vectors: np.ndarray, k: int, iterations: int = 8
) -> np.ndarray:
    """Fit up to ``k`` unit centroids with spherical k-means, initialized from the first ``k`` of the distinct inputs."""
    centroids = unit_vectors[:k]
    for _ in range(iterations):
        assignments = nearest_centroid(unit_vectors, centroids)
        sums = np.column_stack(
            [
                np.bincount(assignments, component, len(centroids))
                for component in unit_vectors.T
            ]
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    return centroids[np.unique(nearest_centroid(unit_vectors, centroids))]


def _probe_mask(
    unit_vectors: np.ndarray, radii: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """For each vector, flag the centroids whose boundary with its nearest centroid is within its search radius."""
    similarities = unit_vectors @ centroids.T
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[similarities.argmax(axis=1)] @ centroids.T, 0)
    )
    return (
        similarities.max(axis=1, keepdims=True) - similarities
        <= radii[:, None] * centroid_distances + 1e-7
    )


def assign_cells(
    unit_vectors: np.ndarray, regions: np.ndarray, cells: list[np.ndarray]
) -> np.ndarray:
    """Assign each vector to the nearest cell in its nearest region. Cell IDs are sequential across all regions."""
    region_offsets = np.cumsum([0, *map(len, cells)])
    cell_ids = np.empty(len(unit_vectors), np.int32)
    nearest = nearest_centroid(unit_vectors, regions)
    for region in np.unique(nearest):
        cell_ids[nearest == region] = region_offsets[region] + nearest_centroid(
            unit_vectors[nearest == region], cells[region]
        )
    return cell_ids


def find_probe_cells(
    unit_vectors: np.ndarray,
    radii: np.ndarray,
    regions: np.ndarray,
    cells: list[np.ndarray],
) -> pa.Array:
    """Return the cells to probe per vector, pruning any whose region or cell boundary is beyond its search radius."""
    region_offsets = np.cumsum([0, *map(len, cells)])
    region_mask = np.vstack(
        [
            _probe_mask(unit_vectors[chunk], radii[chunk], regions)
            for chunk in _chunks(len(unit_vectors))
        ]
    )
    probes = []
    for region in np.flatnonzero(region_mask.any(axis=0)):
        rows = np.flatnonzero(region_mask[:, region])
        row_idx, cell_idx = np.nonzero(
            _probe_mask(unit_vectors[rows], radii[rows], cells[region])
        )
        probes.append((rows[row_idx], region_offsets[region] + cell_idx))
    row_idx, cell_idx = map(np.concatenate, zip(*probes))
    offsets = np.append(0, np.bincount(row_idx, minlength=len(unit_vectors)).cumsum())
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        cell_idx[np.argsort(row_idx, kind="stable")].astype(np.int32),
    )


def top_k_in_block(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest items, including ties, with cosine similarity of at least its ``floor``."""
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(items):
        query_vectors = to_matrix(queries["unit"])
        item_vectors = to_matrix(items["unit"]).T
        min_cosines = queries["floor"].to_numpy()
        kth = -min(k, len(items))
        for chunk in _chunks(len(query_vectors)):
            cosines = query_vectors[chunk] @ item_vectors
            eligible_rows = np.flatnonzero(
                cosines.max(axis=1) >= min_cosines[chunk] - 1e-12
            )
            cosines = cosines[eligible_rows]
            cutoffs = np.maximum(
                min_cosines[chunk][eligible_rows],
                np.partition(cosines, kth, axis=1)[:, kth],
            )
            row_idx, item_idx = np.nonzero(cosines >= cutoffs[:, None] - 1e-12)
            matches.append(
                (
                    eligible_rows[row_idx] + chunk.start,
                    item_idx,
                    cosines[row_idx, item_idx],
                )
            )
    query_idx, item_idx, cosine = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "seeker": queries["seeker"].take(query_idx),
            "item": items["item"].take(item_idx),
            "cosine": cosine.round(12).clip(-1, 1),
        }
    )
