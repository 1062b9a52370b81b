from __future__ import annotations

import math
from collections import Counter, defaultdict
from unittest import mock

import pytest

from shelfscore.operators import text_scores
from shelfscore.runtime.session import create_small_df
from tests.support import assert_rows_equal, tokenize

STOP_WORDS = ["the"]
DESCRIPTIONS = [
    (1, "The red bolt\tbolt  bolts"),
    (1, "The red bolt\tbolt  bolts"),
    (2, "garden hose"),
    (2, "Garden  HOSE"),
    (3, "red saw"),
    (3, "the"),
    (4, None),
    (5, ""),
    (None, "red"),
]
PAIRS = [
    ("rated", 1, 1, "Bolt red bolt the"),
    ("unrated", 1, 2, "red hose"),
    ("rated", 2, 3, "saw"),
    ("rated", 2, 3, "saw"),
    ("rated", 2, 2, "garden"),
    ("rated", None, 1, "bolts"),
    ("rated", 3, None, "red"),
    ("rated", 4, 1, None),
    ("rated", 5, 2, " "),
    *[("unrated", uid, uid, "red") for uid in (4, 5, 99)],
]


def compute_bm25_scores(spark, descriptions, pairs=PAIRS):
    pairs_df = create_small_df(
        spark, pairs, "source string, id long, product_uid long, search_term string"
    )
    descriptions_df = create_small_df(
        spark, descriptions, "product_uid long, product_description string"
    )
    return text_scores.bm25_scores(pairs_df, descriptions_df, STOP_WORDS)


def compute_reference_bm25(descriptions):
    documents = defaultdict(Counter)
    weights = {pair[:2]: [] for pair in PAIRS}
    for uid, text in set(descriptions):
        if uid is not None and (
            tokens := [word for word in tokenize(text) if word not in STOP_WORDS]
        ):
            documents[uid].update(tokens)
    n_docs = len(documents)
    n_words = sum(document.total() for document in documents.values())
    for source, pair_id, uid, query in PAIRS:
        term_freqs = documents.get(uid, Counter())
        for word in term_freqs.keys() & tokenize(query):
            doc_freq = sum(word in document for document in documents.values())
            saturation = (
                2.2
                * term_freqs[word]
                / (
                    term_freqs[word]
                    + 1.2 * (0.25 + 0.75 * term_freqs.total() * n_docs / n_words)
                )
            )
            weights[source, pair_id].append(
                math.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
            )
    return [
        (*key, len(term_weights), sum(term_weights))
        for key, term_weights in weights.items()
    ]


@pytest.mark.parametrize("most_scanned", [text_scores.MOST_SCANNED_WORDS, 2])
def test_scanned_and_indexed_texts_match_reference_bm25(
    spark, as_if_huge, monkeypatch, most_scanned
):
    monkeypatch.setattr(text_scores, "MOST_SCANNED_WORDS", most_scanned)
    assert_rows_equal(
        compute_bm25_scores(spark, DESCRIPTIONS), compute_reference_bm25(DESCRIPTIONS)
    )


def test_all_pairs_score_zero_without_descriptions(spark):
    assert_rows_equal(compute_bm25_scores(spark, []), compute_reference_bm25([]))


def test_postings_are_never_broadcast(spark, capsys):
    compute_bm25_scores(spark, DESCRIPTIONS).explain()
    assert "SortMergeJoin [indexed_uid" in capsys.readouterr().out


def test_query_words_missing_from_short_text_are_excluded_from_joins(
    spark, monkeypatch
):
    join_spy = mock.Mock(wraps=text_scores.skew_join)
    monkeypatch.setattr(text_scores, "skew_join", join_spy)
    scores_df = compute_bm25_scores(
        spark,
        [(1, "red steel bolt")],
        [("rated", 1, 1, "long red hose for a small garden")],
    )
    assert_rows_equal(scores_df, [("rated", 1, 1, math.log(4 / 3))])
    assert max(call.args[0].count() for call in join_spy.call_args_list) == 1
