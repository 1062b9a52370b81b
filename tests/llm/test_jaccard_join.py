"""Tests for the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shelfscore.llm import jaccard_join, queries, queries_sql
from shelfscore.llm.pigeonhole import find_candidates
from shelfscore.llm.shingles import build_shingle_sets
from shelfscore.runtime.session import create_small_df
from tests.llm.corpus import make_corpus, reference_words, with_clashing_columns
from tests.support import as_tuples, assert_matches_sql, assert_rows_equal


def make_shingles(text, width):
    words = reference_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def links_of(shingle_sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


def brute_force(texts, width, threshold):
    shingle_sets = [make_shingles(text, width) for text in texts]
    roots = list(range(len(texts)))
    for i, j in links_of(shingle_sets, threshold):
        min_root, max_root = sorted([roots[i], roots[j]])
        roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles), root)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def make_near_duplicates(seed):
    """Generate edited copies of texts of varying length, with similarities above and below any threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 6, 9, 12, 19, 20, 36, 66, 70, 130, 270):
        variants = [[f"w{rng.randrange(400)}" for _ in range(length)]]
        for _ in range(14):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 2 + length // 25)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(2)] = [
                    f"w{rng.randrange(400)}"
                ] * rng.randrange(2)
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (1, "0.4")])
def test_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", 150)
    monkeypatch.setattr(jaccard_join, "GUESTS_PER_TASK", 2)
    texts = make_near_duplicates(width)
    actual = jaccard_join.find_near_duplicate_groups(
        make_corpus(spark, texts), width, float(threshold)
    )
    assert_rows_equal(actual, brute_force(texts, width, Fraction(threshold)))


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(9, 10)])
def test_candidates_have_full_recall_and_few_boilerplate_false_positives(
    spark, threshold
):
    boilerplate = " ".join(f"notice{n}" for n in range(40))
    unrelated = [
        f"{boilerplate} " + " ".join(f"u{doc}x{n}" for n in range(40))
        for doc in range(100)
    ]
    texts = [*unrelated, *filter(None, make_near_duplicates(7))]
    shingle_sets = build_shingle_sets(make_corpus(spark, texts), 1).withColumnRenamed(
        "doc_id", "set_id"
    )
    index, probes = find_candidates(shingle_sets, threshold)
    joined_rows = as_tuples(
        probes.select("list", "set_id").join(index.toDF("list", "other"), "list")
    )
    candidates = {(a, b) for _, a, b in joined_rows if a != b}
    similar_pairs = links_of([make_shingles(text, 1) for text in texts], threshold)
    assert similar_pairs and all(
        {(a, b), (b, a)} <= candidates for a, b in similar_pairs
    )
    assert sum(max(pair) < len(unrelated) for pair in candidates) < len(unrelated)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(60_000)))
    texts = [None, None, "", " \t\n", "A b", "a\x0bB ", "É", "é"]
    texts += ["a b c d e f g h", "a b c d e f g h i", long_text, long_text + " x"]
    rows = [*enumerate(texts), (4, "A b"), (9, "short"), (None, "A b")]
    expected = brute_force(texts, 5, Fraction(4, 5))
    assert [row[2] for row in expected] == [0, 1, 2, 3, 4, 4, 6, 7, 8, 8, 10, 10]
    assert_rows_equal(
        jaccard_join.find_near_duplicate_groups(make_corpus(spark, rows)), expected
    )


def test_large_near_duplicate_group_keeps_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", 10_000)
    words = [f"w{n}" for n in range(150)]
    texts = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(1500)
    ]
    docs = make_corpus(spark, [*texts, "something else"])
    assert_rows_equal(
        jaccard_join.deduplicate_documents(docs),
        as_tuples(docs.filter("doc_id IN (0, 1500)")),
    )


def test_deduplicates_rows_with_the_same_non_null_id(spark):
    rows = [
        (1, "a b", "web"),
        (1, "a b", "books"),
        (1, "a b", "web"),
        *[(2, "A b", None)] * 2,
    ]
    rows += [*[(3, None, None)] * 2, *[(None, "a b", "web")] * 2, (4, "c d", "web")]
    docs = with_clashing_columns(
        create_small_df(
            spark, rows, "doc_id bigint, text string, source string"
        ).coalesce(2)
    )
    deduplicated = jaccard_join.deduplicate_documents(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (1, "a b", "books"),
        (3, None, None),
        *[(None, "a b", "web")] * 2,
        (4, "c d", "web"),
    ]
    assert_rows_equal(deduplicated.select("doc_id", "text", "source"), expected)


def test_empty_corpus_returns_no_groups(spark):
    assert jaccard_join.find_near_duplicate_groups(make_corpus(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, shop):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, shop),
        shop,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    )
