"""Tests for computing pair distances and cosine similarities in the Python workers that hold the vectors."""

from __future__ import annotations

from unittest import mock

from shelfscore.operators.features import catalog_texts, pair_features
from shelfscore.operators.lexicon import Lexicon, VectorSpace
from shelfscore.runtime.scratch import materialize
from shelfscore.sources.tables import Tables
from tests.support import as_tuples, assert_rows_equal


def test_pair_features_compare_vectors_in_workers_and_match_column_expressions(
    spark, odd_shop, capsys
):
    tables = Tables(spark, odd_shop)
    space = VectorSpace.shared(Lexicon(tables.word_vectors))
    catalog = materialize(
        catalog_texts(tables.descriptions, tables.attributes, tables.stop_words, space)
    )
    actual = pair_features(tables.pairs, catalog, space)
    actual.explain()
    plan = capsys.readouterr().out
    assert "SQRT" not in plan and plan.count("measure(") == 1
    with mock.patch.object(VectorSpace, "is_comparable_in_workers", False):
        assert_rows_equal(
            actual, as_tuples(pair_features(tables.pairs, catalog, space)), 0
        )
