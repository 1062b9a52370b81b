"""Tests for scoring a subset of pairs with IDF computed over a larger title corpus."""

from __future__ import annotations

from shelfscore.operators.text_scores import tfidf_similarity
from shelfscore.runtime.session import create_small_df
from tests.support import as_tuples, assert_rows_equal


def test_unscored_pairs_contribute_to_idf(spark):
    rows = [
        (1, "red bolt", "Red nut"),
        (2, None, None),
        (3, "saw", "red saw"),
        (4, "nut", "bolt"),
        (5, "", "tape"),
    ]
    pairs_df = create_small_df(
        spark, rows, "id int, search_term string, product_title string"
    )
    actual_df = tfidf_similarity(pairs_df.filter("id < 3"), ["id"], titled=pairs_df)
    assert_rows_equal(
        actual_df, as_tuples(tfidf_similarity(pairs_df, ["id"]).filter("id < 3"))
    )
