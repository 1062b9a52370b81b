from __future__ import annotations

import math

import numpy as np
import pytest

from shelfscore.llm import multi_index, queries
from shelfscore.runtime.session import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import as_tuples, assert_rows_equal, cosine_similarity, read_rows


def table(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<double>").coalesce(
            2
        )
    )


def brute_force(vectors: dict, query_ids, k=5):
    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vector), id_)
            for id_, vector in vectors.items()
            if id_ != query_id
        )
        neighbours += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(ranked[:k], start=1)
        ]
    return neighbours


def compute_recall(actual, vectors: dict, query_ids) -> float:
    actual, exact = sorted(as_tuples(actual)), brute_force(vectors, sorted(query_ids))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    similarities = [
        cosine_similarity(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(similarities, 1e-12)
    return len({row[::2] for row in actual} & {row[::2] for row in exact}) / len(exact)


def test_heap_yields_each_cell_once_ordered_by_summed_distance():
    first, second = np.random.default_rng(0).integers(0, 9, (2, 12)).astype(float)
    cells = list(multi_index.cells_by_distance(first, second))
    distances = [first[row] + second[column] for row, column in cells]
    assert len(set(cells)) == len(cells) == 144 and distances == sorted(distances)


def test_job_meets_recall_target(spark, shop):
    vectors = {id_: vector for id_, vector, _ in read_rows(shop, "embeddings")}
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, shop),
            vectors,
            [id_ for id_ in vectors if id_ % 50 == 0],
        )
        >= 0.9
    )


def test_recall_holds_beyond_calibration_sample_with_skewed_cell(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "TILE_ENTRIES", 200)
    monkeypatch.setattr(multi_index, "TILE_QUERIES", 80)
    rng = np.random.default_rng(0)
    vectors = {
        id_: np.ones(15) if id_ % 3 == 0 else rng.normal(size=15) for id_ in range(2000)
    }
    vectors_df = table(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    neighbours = multi_index.find_nearest_neighbours(
        vectors_df, queries_df, training_rows=500, calibration_queries=60
    )
    assert compute_recall(neighbours, vectors, range(0, 2000, 10)) >= 0.9
    assert [
        row.vec_id
        for row in neighbours.filter("query_id = 30").orderBy("rank").collect()
    ] == [0, 3, 6, 9, 12]


def test_handles_edge_case_rows(spark):
    valid = {1: [1.0, 0.0, 0.0], 2: [2.0], 3: [1.0, 1.0, 0.0], 4: [-1.0, 0.0, 0.0]}
    invalid = enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]], start=10
    )
    vectors_df = table(spark, [*valid.items(), (3, valid[3]), (None, [1.0]), *invalid])
    padded = {
        id_: np.pad(vector, (0, 3 - len(vector))) for id_, vector in valid.items()
    }
    assert_rows_equal(
        multi_index.find_nearest_neighbours(vectors_df, vectors_df),
        brute_force(padded, padded),
    )


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates_or_queries(spark, n_vectors, n_queries):
    vectors_df, queries_df = (
        table(spark, [(0, [1.0])] * n) for n in (n_vectors, n_queries)
    )
    assert multi_index.find_nearest_neighbours(vectors_df, queries_df).count() == 0
