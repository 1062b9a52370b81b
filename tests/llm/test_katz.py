from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfscore.llm import katz, queries, steps
from shelfscore.llm.ngram_tables import count_by_key, sum_arrays_by_key
from tests.llm.corpus import make_corpus, reference_words
from tests.support import assert_rows_equal, read_rows, frame_to_rows

START, END = " start", " end"


def make_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [*[START] * (order - 1), *reference_words(text), END]
    return list(zip(*(tokens[offset:] for offset in range(order))))


class ReferenceKatz:
    """Reference Katz backoff model that implements the textbook recursion with dictionaries."""

    def __init__(self, texts, order: int):
        self.order, self.seen = order, defaultdict(dict)
        for n in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in make_ngrams(text, n))
            discounts = katz.good_turing_discounts(
                np.bincount(np.minimum(list(counts.values()), 7), minlength=8)
            )
            totals, discount_totals = Counter(), Counter()
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                discount_totals[ngram[:-1]] += discounts[min(count, 7)]
            for ngram, count in counts.items():
                total = totals[ngram[:-1]] + (discount_totals[ngram[:-1]] == 0)
                self.seen[ngram[:-1]][ngram[-1]] = (
                    count - discounts[min(count, 7)]
                ) / total

    def probability(self, context: tuple, word: str) -> float:
        next_word_probs = self.seen[context]
        if word in next_word_probs:
            return next_word_probs[word]
        backoff_mass = 1 - sum(next_word_probs.values())
        if not context:
            return backoff_mass
        lower_order_mass = sum(
            self.probability(context[1:], seen_word) for seen_word in next_word_probs
        )
        return (
            backoff_mass / (1 - lower_order_mass) * self.probability(context[1:], word)
        )

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in make_ngrams(text, self.order)
        )


def zipf_texts(count: int, seed: int) -> list[str]:
    """Generate synthetic texts with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(30)))
        for _ in range(count)
    ]


def test_good_turing_discounts_match_katz_formula():
    count_of_counts = [0, 1000, 400, 200, 120, 80, 55, 900]
    discounts = katz.good_turing_discounts(count_of_counts)
    assert 1 - discounts[1] == pytest.approx((0.8 - 0.33) / (1 - 0.33))
    assert (
        discounts @ count_of_counts == pytest.approx(1000) and not discounts[6:].any()
    )
    assert katz.good_turing_discounts([0, 3, 0, 0, 9, 0, 0, 1]).tolist() == [
        0,
        0.5,
        0.5,
        0.5,
        0.5,
        0.5,
        0,
        0,
    ]


def test_trigram_scores_match_reference_and_probabilities_sum_to_one(
    spark, monkeypatch
):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 2000)
    train_texts = [*zipf_texts(200, 0), *["always the same"] * 9, None]
    model = katz.fit_katz(make_corpus(spark, train_texts), order=3)
    reference = ReferenceKatz(train_texts, 3)
    texts = [*train_texts[-30:], *zipf_texts(40, 1), "always the other", "never heard"]
    assert_rows_equal(
        model.score(make_corpus(spark, texts)).select("doc_id", "score"),
        enumerate(map(reference.score, texts)),
    )
    assert model.grams[3].entries().count() == len(
        {ngram for text in train_texts for ngram in make_ngrams(text, 3)}
    )
    for context in [
        (START, START),
        ("w1", "w1"),
        ("always", "the"),
        ("never", "w2"),
        ("never", "heard"),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.seen[()], "unknown"]
        ) == pytest.approx(1, 1e-12)


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "A\tb"),
        (2, "A\tb"),
        (3, "a b c " * 100_000),
        (None, "a"),
    ]
    reference = ReferenceKatz([text for _, text in rows], 2)
    model = katz.fit_katz(make_corpus(spark, rows), order=2)
    expected = [
        (doc_id, len(reference_words(text)) + 1, reference.score(text))
        for doc_id, text in rows[:-1]
    ]
    assert_rows_equal(
        model.score(make_corpus(spark, rows)).select("doc_id", "n_tokens", "score"),
        expected,
    )
    assert model.score(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("order", "highest_int_id", "id_type"), [(1, 1000, "int"), (2, 3, "bigint")]
)
def test_id_type_depends_on_vocabulary_size(
    spark, monkeypatch, order, highest_int_id, id_type
):
    monkeypatch.setattr(katz, "HIGHEST_INT_ID", highest_int_id)
    rows = [(0, None), (1, ""), (2, "a b a"), (2, "a b a"), (3, "b c"), (None, "c")]
    model = katz.fit_katz(make_corpus(spark, rows), order)
    reference = ReferenceKatz([text for _, text in rows], order)
    assert {table.key_type for table in model.grams.values()} == {id_type}
    rows.append((4, "c unheard a"))
    expected = [
        (doc_id, reference.score(text)) for doc_id, text in rows if doc_id is not None
    ]
    assert_rows_equal(
        model.score(make_corpus(spark, rows)).select("doc_id", "score"), expected
    )


def test_lookups_do_not_shuffle_blocks_or_tables(spark, monkeypatch, capsys):
    plans = []

    def with_plan_capture(write):
        def explain_and_write(df, *args, **kwargs):
            df.explain()
            plans.append(capsys.readouterr().out)
            return write(df, *args, **kwargs)

        return explain_and_write

    for name in ("materialize", "materialize_in_buckets"):
        monkeypatch.setattr(steps, name, with_plan_capture(getattr(steps, name)))
    docs = make_corpus(spark, ["a b", "b c"])
    tables_before = spark.catalog.listTables()
    katz.fit_katz(docs).score(docs)
    assert (
        max(plan.count("Exchange") for plan in plans if "FlatMapCoGroups" in plan) == 1
    )
    assert spark.catalog.listTables() == tables_before


def test_model_fit_on_blank_texts_contains_only_end_token(spark):
    # An RDD provides no size statistics to the query planner.
    blank_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(None,), (" ",)], 1), "text string"
    )
    scores = katz.fit_katz(blank_df).score(make_corpus(spark, ["a", None]))
    reference = ReferenceKatz([None, " "], 2)
    assert_rows_equal(
        scores.select("doc_id", "n_known", "score"),
        [(0, 1, reference.score("a")), (1, 1, reference.score(None))],
    )


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    scores = katz.fit_katz(make_corpus(spark, [])).score(
        make_corpus(spark, ["a b", None])
    )
    assert_rows_equal(scores, [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)])


def test_composite_keys_with_large_ids_do_not_collide():
    first = np.array([2**40, 2**40 + 2**24, 2**40, 1])
    second = np.array([2**40 - 1] * 4)
    assert sum_arrays_by_key([first, second], {"count": np.ones(4, int)})[
        "count"
    ].tolist() == [1, 2, 1]


@pytest.mark.parametrize(
    "columns",
    [
        [[], []],
        [[-5, 2**63 - 2, -5]],
        [[7, 2, 7, 7], [1, 9, 1, 0]],
        [[2**40, 1, 2**40], [2**40, 5, 2**40]],
    ],
)
def test_distinct_keys_are_sorted_and_counted(columns):
    keys, counts = count_by_key([np.array(column, np.int64) for column in columns])
    assert list(zip(zip(*keys), counts)) == sorted(Counter(zip(*columns)).items())


def test_job_outperforms_baseline_on_held_out_documents(spark, shop):
    tokens = {
        doc_id: [*reference_words(text), END]
        for doc_id, text, *_ in read_rows(shop, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    n = counts.total()
    expected = [
        (
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            n,
            sum(
                math.log10((counts[token] + 0.1) / (n + 0.1 * (len(counts) + 1)))
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    ]
    actual = queries.language_model_scores(spark, shop).toPandas()
    assert_rows_equal(frame_to_rows(actual, *actual.columns[:-1]), expected)
    assert actual.query("held_out").eval("score - base_score").sum() > 0
