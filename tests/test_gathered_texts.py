"""Tests for pair features on large inputs, where each product's texts are aggregated into one row before the join."""

from __future__ import annotations

import pytest

from shelfscore.operators import features
from shelfscore.operators.lexicon import Lexicon, VectorSpace
from shelfscore.runtime.scratch import materialize
from shelfscore.sources.tables import Tables
from tests.support import as_tuples, assert_rows_equal


@pytest.fixture(scope="module")
def features_with(spark, odd_shop):
    tables = Tables(spark, odd_shop)
    vector_space = VectorSpace.shared(Lexicon(tables.word_vectors))
    catalog_df = materialize(
        features.catalog_texts(
            tables.descriptions, tables.attributes, tables.stop_words, vector_space
        )
    )

    def compute_features(**limits):
        return features.pair_features(
            tables.pairs,
            catalog_df,
            VectorSpace.shared(Lexicon(tables.word_vectors, **limits)),
        )

    return compute_features


@pytest.fixture(scope="module")
def text_by_text(features_with):
    return as_tuples(features_with())


@pytest.fixture
def as_if_many(monkeypatch, text_by_text):
    monkeypatch.setattr(features, "LEAST_PAIR_BYTES", 0)


def test_large_pair_table_is_shuffled_only_for_join(
    features_with, text_by_text, as_if_many, as_if_huge, capsys
):
    result_df = features_with()
    result_df.explain()
    plan = capsys.readouterr().out
    assert "max_by" not in plan and "hashpartitioning(source" not in plan
    assert_rows_equal(result_df, text_by_text, 0)


def test_oversized_product_texts_are_not_preaggregated(
    features_with, text_by_text, as_if_many, monkeypatch, capsys
):
    monkeypatch.setattr(features, "MOST_GATHERED_BYTES", 10)
    result_df = features_with()
    result_df.explain()
    assert "max_by" in capsys.readouterr().out
    assert_rows_equal(result_df, text_by_text, 0)


def test_preaggregated_texts_support_lexicon_too_large_to_broadcast(
    features_with, text_by_text, as_if_many
):
    assert_rows_equal(features_with(max_broadcast_bytes=0), text_by_text)
