"""Tests for match scores computed in Arrow batches."""

from __future__ import annotations

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfscore.functions.text import match_score, remove_stop_words, words
from shelfscore.operators import classic
from shelfscore.operators.matching import text_match_score, token_match_score
from shelfscore.plans.classic import relevance_features
from shelfscore.runtime.session import create_small_df, with_settings


@pytest.fixture(params=[1, 1000])
def any_batch_size(spark, request):
    with with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(request.param)}
    ):
        yield


@pytest.mark.usefixtures("any_batch_size")
def test_token_match_score_equals_column_expression(spark):
    rng = random.Random(0)
    tokens = [
        None,
        "",
        "a",
        "b",
        "é",
        "ab",
        "ba",
        "aba",
        "bab",
        "abab",
        "a b",
        "aé",
        "c" * 300,
    ]
    token_lists = [
        None,
        [],
        *[rng.choices(tokens, k=rng.randrange(7)) for _ in range(12)],
    ]
    df = create_small_df(
        spark,
        [(a, b) for a in token_lists for b in token_lists],
        "a array<string>, b array<string>",
    )
    actual, expected = zip(
        *df.coalesce(1)
        .select(token_match_score("a", "b"), match_score("a", "b"))
        .collect()
    )
    assert actual == expected


@pytest.mark.usefixtures("any_batch_size")
def test_text_match_score_equals_score_of_tokenized_text(spark):
    texts = [
        None,
        "",
        " \t",
        " Red  bolts\n",
        "the red\x0bBOLT\fand\rthe nut",
        "red\xa0bolt\x1cnut",
        "the",
        "Décor é",
    ]
    df = create_small_df(
        spark, [(a, b) for a in texts for b in texts], "a string, b string"
    )
    batched_score = text_match_score(F.lower("a"), F.lower("b"), ["the", "é"])
    reference_score = match_score(
        words("a"), remove_stop_words(words("b"), ["the", "é"])
    )
    actual, expected = zip(
        *df.coalesce(1).select(batched_score, reference_score).collect()
    )
    assert actual == expected


def test_classic_model_features_use_batched_matching(spark, odd_shop):
    with mock.patch.object(
        classic, "match_score", side_effect=AssertionError("interprets every pairing")
    ):
        assert (
            relevance_features(spark, odd_shop)
            .agg(F.sum("description_match"))
            .first()[0]
            > 0
        )
