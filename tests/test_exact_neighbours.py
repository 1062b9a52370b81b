"""Tests for the shuffle volume of exact nearest-neighbour search."""

from __future__ import annotations

from unittest import mock

import numpy as np

from shelfscore.operators import neighbours
from shelfscore.runtime.session import create_small_df
from tests.support import assert_rows_equal


def test_search_probes_few_cells_and_returns_exact_neighbours(spark):
    vectors = np.random.default_rng(0).normal(size=(20_040, 10))
    query_vectors, item_vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [40]
    )
    queries_df = create_small_df(
        spark, enumerate(query_vectors.tolist()), "seeker long, vector array<double>"
    )
    items_df = create_small_df(
        spark, enumerate(item_vectors.tolist()), "item long, vector array<double>"
    )
    with mock.patch.object(
        neighbours, "_search", wraps=neighbours._search
    ) as search_spy:
        result_df = neighbours.nearest_neighbours(queries_df, items_df, 5)
    top_k = np.argsort(-query_vectors @ item_vectors.T)[:, :5]
    expected = [
        (query_id, rank + 1, int(item))
        for (query_id, rank), item in np.ndenumerate(top_k)
    ]
    assert_rows_equal(result_df.select("seeker", "place", "item"), expected, 0)
    assert search_spy.call_args.args[0].count() < 40 * len(query_vectors)
