"""Tests for the eight pair features, computed from untokenized text after the join."""

from __future__ import annotations

import pytest

from shelfscore.functions.text import words
from shelfscore.models.word2vec import fit_lexicon
from shelfscore.operators.features import catalog_texts, pair_features
from shelfscore.operators.lexicon import Lexicon, VectorSpace
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.session import create_small_df
from shelfscore.sources.tables import Tables
from tests.support import as_tuples, assert_rows_equal


def test_embedding_text_matches_embedding_its_tokens(spark):
    texts = [
        None,
        "",
        " ",
        "red bolt nut",
        "red bolt nut",
        " nut\tunknown  red bolt red ",
        "unknown",
    ]
    df = create_small_df(spark, enumerate(texts), "id int, text string").coalesce(1)
    trained_lexicon = fit_lexicon(
        create_small_df(spark, [(["red", "bolt", "nut"],)] * 9, "words array<string>")
    )
    for lexicon in (trained_lexicon, Lexicon(trained_lexicon.vectors)):
        space = VectorSpace.shared(lexicon)
        expected = space.embed(df.withColumn("text", words("text")), query="text").drop(
            "text"
        )
        assert_rows_equal(space.embed_texts(df, query="text"), as_tuples(expected), 0)


@pytest.fixture(scope="module")
def features_with(spark, odd_shop):
    tables = Tables(spark, odd_shop)
    pretrained_space = VectorSpace.shared(Lexicon(tables.word_vectors))
    catalog = materialize(
        catalog_texts(
            tables.descriptions, tables.attributes, tables.stop_words, pretrained_space
        )
    )

    def build_features(**lexicon_options):
        return pair_features(
            tables.pairs,
            catalog,
            VectorSpace.shared(Lexicon(tables.word_vectors, **lexicon_options)),
        )

    return build_features


def test_pair_features_use_one_arrow_eval_and_no_token_arrays(features_with, capsys):
    features_with().explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert [
        expr for expr in ("lambdafunction", "posexplode", "split(") if expr in plan
    ] == []


def test_features_match_when_lexicon_is_too_large_to_broadcast(features_with):
    assert_rows_equal(features_with(max_broadcast_bytes=0), as_tuples(features_with()))
