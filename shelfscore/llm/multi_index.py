"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, and the pair of centroids identifies the vector's cell.
A query uses a heap to probe cells in order of summed distance until it has enough candidates, which are then
reranked by exact cosine similarity. The number of candidates needed depends on the data, so it is calibrated
against brute-force results for a bounded sample of the queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batch,
    is_run_start,
    to_list_array,
)
from shelfscore.llm.steps import store
from shelfscore.runtime.scratch import delete_materialized
from shelfscore.runtime.sizing import spread

ENTRIES_PER_CELL = 16
# Limit per codebook. Bounds per-task memory to two codebooks and the sizes of about a million cells.
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 10

# Approximate number of entries (from one first-half centroid) and queries per reranking task.
TILE_ENTRIES = 8192
TILE_QUERIES = 4096
SLICE_ROWS = 1024


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    training_rows: int = 32_768,
    calibration_queries: int = 256,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each (vec_id, embedding) query, excluding its own id.

    Returns (query_id, rank, vec_id, score), where score is the exact cosine similarity in double precision. The
    codebooks are fitted on at most ``training_rows`` vectors, and every vector is indexed. The probe budget is
    calibrated to reach the target ``recall`` on a sample of ``calibration_queries`` queries.

    Ties are broken by ascending vec_id. Rows with a null id are dropped, as are vectors that are null, empty, all
    zero or contain a null or non-finite value. Shorter vectors are zero-padded. Duplicate ids keep their highest
    score. Other columns are ignored, and the result is empty if there are no vectors or no queries.
    """
    spark = vectors.sparkSession
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    (n_vectors, max_vector_dim), (n_queries, max_query_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (vectors, queries)
    )
    if not n_vectors or not n_queries:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    dim = max(max_vector_dim, max_query_dim, 2)
    n_centroids = min(math.ceil(math.sqrt(n_vectors / ENTRIES_PER_CELL)), MAX_CENTROIDS)
    codebooks = Codebooks.fit(
        _to_matrix(_sample(vectors, training_rows)["embedding"], dim), n_centroids
    )
    entries = store(_assign_cells(spread(vectors), codebooks), "multi-index")
    cell_sizes = np.zeros((n_centroids, n_centroids), np.int64)
    cell_counts = (
        entries.groupBy("first", "second")
        .agg(F.count_distinct("vec_id").alias("size"))
        .toArrow()
    )
    cell_sizes[cell_counts["first"].to_numpy(), cell_counts["second"].to_numpy()] = (
        cell_counts["size"].to_numpy()
    )

    budget = _calibrate_probe_budget(
        entries, _sample(queries, calibration_queries), codebooks, cell_sizes, k, recall
    )
    probes = store(
        _select_probe_cells(spread(queries), codebooks, cell_sizes, budget), "probes"
    )
    scored = (
        _rerank(entries, probes, cell_sizes, dim, k)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    neighbours = store(
        _select_top_k(scored, k).select("query_id", "rank", "vec_id", "score"),
        "neighbours",
    )
    delete_materialized(entries, probes)
    return neighbours


class Codebooks(NamedTuple):
    """Centroids for the first and second halves of L2-normalized vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(_l2_normalize(sample), 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _centroid_distances(half, codebook)
            for half, codebook in zip(
                np.array_split(_l2_normalize(vectors), 2, axis=1), self
            )
        ]


def cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield all centroid pairs by ascending summed distance. Each pair is pushed by exactly one predecessor."""
    rows = np.argsort(first_dists, kind="stable").tolist()
    columns = np.argsort(second_dists, kind="stable").tolist()
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield rows[row], columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return valid_rows.select(F.col("vec_id").cast("long"), "embedding")


def _sample(rows: DataFrame, size: int) -> pa.Table:
    """Sample up to ``size`` rows by id hash. The threshold is computed from ids alone, so few vectors are shuffled."""
    id_hash = F.xxhash64("vec_id")
    threshold = (
        rows.select(id_hash.alias("draw"))
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return rows.filter(id_hash <= threshold).orderBy(id_hash).limit(size).toArrow()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, lengths = flatten_list_array(embeddings)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[np.arange(n_centroids) % len(points)]
    chunks = np.array_split(points, math.ceil(len(points) / SLICE_ROWS))
    for _ in range(KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        counts = np.bincount(labels, minlength=n_centroids)[:, None]
        sums = np.stack(
            [np.bincount(labels, values, n_centroids) for values in points.T], axis=1
        )
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _split_batches_by_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(batch, np.ones(len(batch), np.int64), SLICE_ROWS)


def _assign_cells(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_rows(batches):
            subspace_dists = codebooks.distances(
                _to_matrix(batch["embedding"], codebooks.width)
            )
            centroid_ids = [dists.argmin(axis=1) for dists in subspace_dists]
            yield pa.record_batch(
                [*batch.columns, *centroid_ids],
                [*batch.column_names, "first", "second"],
            )

    return vectors.mapInArrow(
        assign, f"{vectors.schema.toDDL()}, first long, second long"
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _calibrate_probe_budget(
    entries: DataFrame,
    sample: pa.Table,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the number of entries each query must scan to reach the target ``recall`` on the sampled queries."""
    query_ids = sample["vec_id"].to_numpy()
    queries = _l2_normalize(_to_matrix(sample["embedding"], codebooks.width))

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_rows(batches):
            scores = (
                queries
                @ _l2_normalize(_to_matrix(batch["embedding"], codebooks.width)).T
            )
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -math.inf
            top_k = np.argsort(-scores, axis=1)[:, :k]
            query_idx = np.repeat(np.arange(len(queries)), top_k.shape[1])
            entry_idx = top_k.ravel()
            cells = batch.select(["vec_id", "first", "second"]).take(entry_idx)
            yield cells.append_column("query_id", query_idx).append_column(
                "score", scores[query_idx, entry_idx]
            )

    scored = entries.mapInArrow(
        brute_force_search,
        "vec_id long, first long, second long, query_id long, score double",
    )
    ground_truth = (
        _select_top_k(scored.filter("score >= -2"), k)
        .groupBy("query_id")
        .agg(F.collect_list(F.array("first", "second")))
    )
    first_dists, second_dists = codebooks.distances(queries)
    scan_depths = [0]
    for query_idx, cells in ground_truth.collect():
        cell_dists = first_dists[query_idx][:, None] + second_dists[query_idx]
        scan_depths += [
            cell_sizes[cell_dists < cell_dists[row, column]].sum()
            for row, column in cells
        ]
    return max(int(np.quantile(scan_depths, recall, method="higher")), k) + 1


def _select_probe_cells(
    queries: DataFrame, codebooks: Codebooks, cell_sizes: np.ndarray, budget: int
) -> DataFrame:
    """Select each query's nearest cells until they cover ``budget`` entries, as (vec_id, embedding, first, seconds)."""
    n_centroids = len(cell_sizes)

    def find_nearest_cells(
        first_dists: np.ndarray, second_dists: np.ndarray, size_grid: list[list[int]]
    ) -> list[int]:
        cell_ids, n_candidates = [], 0
        for row, column in cells_by_distance(first_dists, second_dists):
            if size := size_grid[row][column]:
                cell_ids.append(row * n_centroids + column)
                if (n_candidates := n_candidates + size) >= budget:
                    break
        return cell_ids

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_grid = cell_sizes.tolist()
        for batch in _split_batches_by_rows(batches):
            for query_idx, dists in enumerate(
                zip(
                    *codebooks.distances(
                        _to_matrix(batch["embedding"], codebooks.width)
                    )
                )
            ):
                rows, columns = np.divmod(
                    np.sort(find_nearest_cells(*dists, size_grid)), n_centroids
                )
                starts = np.flatnonzero(is_run_start(rows))
                cells = [
                    rows[starts],
                    to_list_array(columns, np.append(starts, len(rows))),
                ]
                query_copies = batch.take(np.full(len(starts), query_idx))
                yield pa.record_batch(
                    [*query_copies.columns, *cells],
                    [*batch.column_names, "first", "seconds"],
                )

    return queries.mapInArrow(
        build_probes, f"{queries.schema.toDDL()}, first long, seconds array<long>"
    )


def _rerank(
    entries: DataFrame, probes: DataFrame, cell_sizes: np.ndarray, dim: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` per tile. Skewed centroids are salted into a tile grid sized to their load."""
    n_probes = np.zeros(len(cell_sizes))
    for centroid_id, count in probes.groupBy("first").count().collect():
        n_probes[centroid_id] = count

    def count_partitions(counts: np.ndarray, per_tile: int) -> Column:
        return F.lit(np.maximum(np.ceil(counts / per_tile), 1).astype(np.int64))[
            F.col("first").cast("int")
        ]

    def group_by_tile(rows: DataFrame, salt_col: str, replica_col: str):
        salted = rows.withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), grid[salt_col]))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), grid[replica_col] - 1))
        ).groupBy("first", *grid)

    def rerank(tile_entries: pa.Table, tile_probes: pa.Table) -> pa.Table:
        return _rerank_tile(tile_entries, tile_probes, len(cell_sizes), dim, k)

    grid = {
        "entry_part": count_partitions(cell_sizes.sum(axis=1), TILE_ENTRIES),
        "query_part": count_partitions(n_probes, TILE_QUERIES),
    }
    tiles = group_by_tile(entries, "entry_part", "query_part").cogroup(
        group_by_tile(probes, "query_part", "entry_part")
    )
    return tiles.applyInArrow(
        rerank, "query_id long, vec_id long, score double"
    ).repartition("query_id")


def _rerank_tile(
    entries: pa.Table, probes: pa.Table, n_centroids: int, dim: int, k: int
) -> pa.Table:
    entries = entries.sort_by("second")
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"], dim)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    cell_sizes = np.bincount(entries["second"].to_numpy(), minlength=n_centroids)
    cell_starts = lengths_to_offsets(cell_sizes)
    probe_cells, cells_per_query = flatten_list_array(probes["seconds"])
    queries = _to_matrix(probes["embedding"], dim)
    query_probes = zip(
        probes["vec_id"].to_pylist(),
        queries,
        np.split(probe_cells, cells_per_query.cumsum()),
    )

    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query, cells in query_probes:
        candidates = concat_ranges(cell_starts[cells], cell_sizes[cells])
        # Row-wise sums give identical vectors identical scores, which matrix multiplication does not guarantee.
        scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * math.sqrt((query * query).sum())
        )
        seen = {query_id}
        for i in np.lexsort([ids[candidates], -scores]):
            if (vec_id := int(ids[candidates[i]])) not in seen:
                seen.add(vec_id)
                for column, value in zip(
                    results.values(), (query_id, vec_id, scores[i])
                ):
                    column.append(value)
            if len(seen) > k:
                break
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )
