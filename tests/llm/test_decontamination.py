from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscore.llm import decontamination, queries, queries_sql
from shelfscore.llm.suffix_array import SuffixArray
from shelfscore.runtime.session import create_small_df
from tests.llm.corpus import ascii_lower, make_corpus
from tests.support import as_tuples, assert_matches_sql, assert_rows_equal


def make_benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_all_matches(texts, items):
    """Yield (item ID, item length, item offset, doc ID, doc offset, match length) for each pair of equal words."""
    for item_id, item_words in enumerate(map(words_of, items)):
        for doc_id, doc_words in enumerate(map(words_of, texts)):
            for i in range(len(item_words)):
                for j in range(len(doc_words)):
                    if length := [
                        *(a == b for a, b in zip(item_words[i:], doc_words[j:])),
                        False,
                    ].index(False):
                        yield item_id, len(item_words), i, doc_id, j, length


@pytest.fixture
def repetitive(monkeypatch):
    """Generate synthetic documents and benchmark items from a three-word vocabulary, and force many shards."""
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 300)
    rng = random.Random(0)
    texts, items = (
        [
            " ".join(rng.choices(["a", "B,", "b", "é"], k=rng.randrange(word_limit)))
            for _ in range(count)
        ]
        for count, word_limit in [(40, 30), (12, 16)]
    )
    return texts, [*items, "é é a", "unheard of"]


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1))
def test_suffixes_are_sorted(documents):
    words = np.array([word for document in documents for word in document], np.uint64)
    index = SuffixArray(words, np.array(list(map(len, documents))), depth=16)
    prefixes = [index.text[start : start + 16].tolist() for start in index.order]
    assert prefixes == sorted(prefixes) and sorted(index.order) == list(
        range(len(index.text))
    )


def test_contamination_matches_brute_force_across_benchmark_blocks(spark, repetitive):
    texts, items = repetitive
    actual = decontamination.find_contamination(
        make_corpus(spark, texts), make_benchmark(spark, enumerate(items)), 6, 150
    )
    matches = [
        match
        for match in find_all_matches(texts, items)
        if match[5] >= min(match[1], 6)
    ]
    assert actual.count() == len(texts)
    for doc_id, n_words, spans, n_contaminated, longest_match in actual.collect():
        doc_matches = [match for match in matches if match[3] == doc_id]
        hits = {
            (str(item), start + offset)
            for item, _, _, _, start, length in doc_matches
            for offset in range(length)
        }
        assert {
            (span.item_id, pos) for span in spans for pos in range(span.start, span.end)
        } == hits
        assert (n_words, n_contaminated) == (
            len(words_of(texts[doc_id])),
            len({pos for _, pos in hits}),
        )
        assert longest_match == max((match[5] for match in doc_matches), default=0)


def test_longest_match_lengths_and_positions_match_brute_force(spark, repetitive):
    texts, items = repetitive
    expected = {}
    for item, _, item_start, doc, start, length in sorted(
        find_all_matches(texts, items), key=lambda m: (-m[5], m[3:5])
    ):
        expected.setdefault((str(item), item_start), (length, doc, start))
    actual = decontamination.find_longest_matches(
        make_corpus(spark, texts), make_benchmark(spark, enumerate(items))
    )
    assert_rows_equal(actual, [(*suffix, *match) for suffix, match in expected.items()])


def test_handles_edge_case_rows(spark):
    long_text = "x " * 300_000 + "One-TWO"
    docs = make_corpus(
        spark,
        [
            None,
            "",
            "one",
            "two",
            long_text,
            (5, "three"),
            (5, "three"),
            (None, "one two"),
        ],
    )
    benchmark = make_benchmark(
        spark, [(1, "one two"), (1, "one two"), (None, "three"), (2, None), (3, "?!")]
    )
    actual = decontamination.find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "spans"
    )
    contaminated = [
        (4, 300_002, [(300_000, 300_002, "1")]),
        (5, 1, [(0, 1, None)]),
        (None, 2, [(0, 2, "1")]),
    ]
    assert_rows_equal(
        actual.collect(),
        [(0, 0, []), (1, 0, []), (2, 1, []), (3, 1, []), *contaminated],
    )
    assert_rows_equal(
        decontamination.remove_contaminated(docs, benchmark),
        as_tuples(docs.filter("doc_id < 4")),
    )
    assert (
        decontamination.remove_contaminated(docs, make_benchmark(spark, [])).count()
        == 8
    )
    assert (
        decontamination.find_contamination(make_corpus(spark, []), benchmark).count()
        == 0
    )


def test_job_matches_reference_sql(spark, shop):
    assert_matches_sql(
        queries.benchmark_overlap(spark, shop), shop, queries_sql.BENCHMARK_OVERLAP
    )
