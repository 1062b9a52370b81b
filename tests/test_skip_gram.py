"""Tests for training word vectors on a corpus too large for Spark ML's Word2Vec. All sentences are synthetic."""

from __future__ import annotations

import itertools
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec

from shelfscore.models import word2vec
from shelfscore.operators.lexicon import LearnedLexicon, Lexicon
from shelfscore.runtime.session import create_small_df, with_settings
from tests.support import as_tuples, assert_rows_equal


def test_large_corpus_trains_from_counts_and_keeps_full_vocabulary(spark):
    topic_words_expr = "transform(sequence(1, 10), at -> concat(id % 4, '-', pmod(xxhash64(id, at), 12))) AS words"
    edge_cases_df = create_small_df(
        spark,
        zip([["alone"], ["0-rare", "0-1", "0-2", "0-3"], [], None]),
        "words array<string>",
    )
    sentences_df = (
        spark.range(0, 201_000, 1, 2)
        .selectExpr(topic_words_expr)
        .union(edge_cases_df.coalesce(1))
    )
    with mock.patch.object(
        Word2Vec, "fit", side_effect=AssertionError("takes a step for every meeting")
    ):
        vectors = word2vec.fit_word_vectors(sentences_df).collect()
    assert (len(vectors), sum(row.occurrences for row in vectors)) == (50, 2_010_005)
    assert all(
        len(row.embedding) == 10
        and np.isfinite(row.embedding).all()
        and any(row.embedding)
        for row in vectors
    )
    unit_vectors = {
        row.word: row.embedding / np.linalg.norm(row.embedding)
        for row in vectors
        if row.word != "alone"
    }
    cosines = {True: [], False: []}
    for word_a, word_b in itertools.combinations(unit_vectors, 2):
        cosines[word_a[0] == word_b[0]].append(
            unit_vectors[word_a] @ unit_vectors[word_b]
        )
    assert min(cosines[True]) > max(cosines[False])


def test_words_without_cooccurrences_are_counted_once_and_embedded(spark):
    sentences_df = create_small_df(
        spark, zip([["red"], ["bolt"], ["red"]]), "words array<string>"
    ).coalesce(1)
    with (
        with_settings(spark, {word2vec.MAX_ESTIMATOR_WORDS_SETTING: "0"}),
        mock.patch.object(
            word2vec, "_word_counts", wraps=word2vec._word_counts
        ) as word_counts_spy,
    ):
        vectors = word2vec.fit_word_vectors(sentences_df).collect()
    assert word_counts_spy.call_count == 1
    assert_rows_equal(
        [(*row[:2], any(row.embedding)) for row in vectors],
        [("red", 2, True), ("bolt", 1, True)],
    )


def test_converts_lexicon_to_spark_ml_model(spark):
    vectors_df = create_small_df(
        spark,
        [("red", [1.0, 0.5]), ("", [0.25, -2.0])],
        "word string, embedding array<double>",
    )
    lexicon = Lexicon(vectors_df, 2)
    texts_df = create_small_df(
        spark, zip([["red", ""], ["red", "unknown"], []]), "words array<string>"
    ).coalesce(1)
    spark_ml_df = LearnedLexicon(word2vec.to_ml_model(lexicon)).embed(
        texts_df, "words", "vector"
    )
    assert_rows_equal(
        spark_ml_df, as_tuples(lexicon.embed(texts_df, "words", "vector")), 0
    )
    with pytest.raises(ValueError, match="no word"):
        word2vec.to_ml_model(Lexicon(vectors_df.limit(0), 2))
