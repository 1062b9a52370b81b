"""Tests for the toxicity classifier. All sentences and insults are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfscore.llm import queries, toxicity
from shelfscore.llm.subsequences import DECAY, SubsequenceKernel
from shelfscore.runtime.session import create_small_df
from tests.llm.corpus import make_corpus
from tests.support import as_tuples, assert_rows_equal

HARMLESS = "you are a the this is my such kind student idea morning story idiom motor weather studio what very".split()
INSULTS = ["idiot", "stupid", "moron"]


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sentences = [
        " ".join(rng.sample(HARMLESS, 5) + [rng.choice(INSULTS)] * (n % 2))
        for n in range(120)
    ]
    labels = [*((n, n % 2) for n in range(122)), (1, 1), (None, 1), (122, None)]
    docs = make_corpus(spark, [*sentences, None, "", "unlabelled"])
    return toxicity.fit_toxicity(docs, make_labels(spark, labels), n_landmarks=64)


def score_texts(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in model.score(make_corpus(spark, texts)).orderBy("doc_id").collect()
    ]


def test_kernel_matches_reference_implementation():
    def compute_features(word: str) -> dict:
        weights, padded = Counter(), f"^{word}$"
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    words = ["a", "idiot", "idxiot", "banana", "añejo", "x" * 24]
    expected = [
        [
            sum(
                w * compute_features(b).get(key, 0)
                for key, w in compute_features(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    kernel = SubsequenceKernel()
    word_array = pa.array(words)
    coefficients = np.arange(6.0)
    assert kernel.gram(word_array, word_array) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    projected = kernel.project(word_array, kernel.combine(word_array, coefficients))
    assert projected == pytest.approx(expected @ coefficients, abs=1e-5)


def test_flags_obfuscated_insults_but_not_similar_harmless_words(spark, model):
    obfuscated = [
        "you IDIOT!",
        "i.d.i.o.t",
        "such an i d i o t",
        "stuupid",
        "stu-pid",
        "stupxid",
        "morron",
        "mor0on",
    ]
    assert min(score_texts(spark, model, obfuscated)) >= 0.5
    assert (
        max(
            score_texts(
                spark,
                model,
                ["what a kind student", "my idiom", "unheard of vocabulary"],
            )
        )
        < 0.5
    )


def test_flags_insults_joined_to_other_words_by_punctuation(spark, model):
    toxic_texts = [
        "morning,idiot,what",
        "the weather...stupid...weather",
        "student/moron/student",
        "very_stuupid_story",
    ]
    harmless_texts = [
        "morning,student,what",
        "the weather...kind...weather",
        "story/idiom/motor",
        "it's",
    ]
    scores = score_texts(
        spark,
        model,
        [text for pair in zip(toxic_texts, harmless_texts) for text in pair],
    )
    assert [score >= 0.5 for score in scores] == [True, False] * len(toxic_texts)


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 !",
        "z" * 100_000,
        "the weather " * 100_000 + "idiot",
        (5, "moron"),
        (5, "moron"),
    ]
    scores = score_texts(spark, model, texts)
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] < 0.5 <= scores[4]
        and scores[5] == scores[6]
    )
    docs = make_corpus(spark, texts)
    assert_rows_equal(model.keep_clean(docs), as_tuples(docs.where("doc_id < 4")))
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    degenerate_model = toxicity.fit_toxicity(
        make_corpus(spark, ["idiot"]), make_labels(spark, labels)
    )
    assert score_texts(spark, degenerate_model, ["idiot"])[0] < 0.5


def test_held_out_accuracy_meets_target_without_label_leakage(spark, shop, tmp_path):
    labels = pd.read_parquet(f"{shop}/labels.parquet")
    is_held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(
        toxic=labels["toxic"].mask(is_held_out, 1 - labels["toxic"])
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{shop}/documents.parquet")

    scored = labels.merge(
        queries.toxicity_scores(spark, str(tmp_path)).toPandas(), "left"
    )
    assert (
        scored["held_out"].equals(is_held_out) and scored["score"].between(0, 1).all()
    )
    accuracy = (
        scored[is_held_out].eval("predicted == toxic").groupby(scored["toxic"]).mean()
    )
    assert accuracy[0] >= 0.95 and accuracy[1] >= 0.7
