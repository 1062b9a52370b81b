"""Check column expressions against worked examples and reference implementations."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from shelfscore.functions import text
from shelfscore.functions.measures import extract_sizes
from shelfscore.functions.numbers import parse_as
from shelfscore.functions.sampling import uniform_draw
from shelfscore.functions.vectors import cosine_similarity, euclidean_distance
from shelfscore.runtime.session import create_small_df
from tests.support import assert_rows_equal, count_substring_matches, tokenize

few_examples = settings(max_examples=5, deadline=None, database=None)
edge_case_texts = st.lists(
    st.text("abAÉ. \t\n\r\x0b\f\x1c\x85\u00a0\u2003", max_size=8),
    min_size=50,
    max_size=200,
)


def assert_expression_results(spark, cases, schema, *expressions):
    """Check the expressions against cases that list the inputs followed by the expected outputs."""
    input_df = create_small_df(
        spark, [case[: -len(expressions)] for case in cases], schema
    )
    assert_rows_equal(input_df.select("*", *expressions), cases, 1e-6)


def test_tokens_words_and_counts(spark):
    cases = [
        ("Red Bolt", ["red", "bolt"], ["red", "bolt"], 2),
        ("a  b", ["a", "", "b"], ["a", "b"], 2),
        (" a", ["", "a"], ["a"], 1),
        ("a  ", ["a"], ["a"], 1),
        ("", [""], [], 0),
        (" ", [], [], 0),
        ("a\tb\nc", ["a", "b", "c"], ["a", "b", "c"], 3),
        ("1/2 in.", ["1/2", "in."], ["1/2", "in."], 2),
        ("a\u00a0b", ["a\u00a0b"], ["a\u00a0b"], 2),
        (None, [], [], 0),
    ]
    assert_expression_results(
        spark,
        cases,
        "t string",
        text.tokenize("t"),
        text.words("t"),
        text.word_count("t"),
    )


@few_examples
@given(texts=edge_case_texts)
def test_tokenization_matches_spark_ml_and_python(spark, texts):
    df = Tokenizer(inputCol="t", outputCol="by_spark_ml").transform(
        create_small_df(spark, zip(texts), "t string")
    )
    tokenized_df = df.select(
        "*",
        text.tokenize("t"),
        text.words("t"),
        text.normalize("t"),
        text.word_count("t"),
    )
    for (
        raw,
        spark_ml_tokens,
        tokens,
        words,
        normalized,
        count,
    ) in tokenized_df.collect():
        assert (tokens, words, normalized, count) == (
            spark_ml_tokens,
            tokenize(raw),
            " ".join(words),
            len(raw.split()),
        )


def test_stop_word_removal_matches_spark_ml(spark):
    remover = StopWordsRemover(inputCol="t", outputCol="by_spark_ml")
    df = remover.transform(
        create_small_df(
            spark,
            [(["the", "bolt", "", "in", "in.", "it's", "bolt"],)],
            "t array<string>",
        )
    )
    result = df.select(
        "by_spark_ml", text.remove_stop_words("t", remover.getStopWords())
    ).first()
    assert result[0] == result[1] == ["bolt", "", "in.", "bolt"]
    assert len(df.select(text.remove_stop_words("t", [])).first()[0]) == 7


def test_match_score_cases(spark):
    cases = [
        (["red", "bolts"], ["red", "bolt", "nut"], 3),
        (["bolt", "bolt"], ["bolt"], 4),
        (["a", "", "b"], ["red", "bolt", "nut"], 4),
        ([""], [""], 2),
        ([], ["x"], 0),
        (["pt"], ["empty"], 1),
        ([], None, None),
        (None, [], None),
    ]
    assert_expression_results(
        spark, cases, "a array<string>, b array<string>", text.match_score("a", "b")
    )


@few_examples
@given(
    couples=st.lists(
        st.tuples(*[st.lists(st.text("abé", max_size=4), max_size=6)] * 2),
        min_size=50,
        max_size=200,
    )
)
def test_match_score_is_symmetric_and_matches_reference(spark, couples):
    cases = [
        (a, b, count_substring_matches(a, b), count_substring_matches(a, b))
        for a, b in couples
    ]
    assert_expression_results(
        spark,
        cases,
        "a array<string>, b array<string>",
        text.match_score("a", "b"),
        text.match_score("b", "a"),
    )


@pytest.mark.parametrize("size", [None, 3])
def test_euclidean_distance_and_cosine_similarity(spark, size):
    cases = [
        ([1.0, 0.0], [0.0, 1.0], math.sqrt(2), 0.0),
        ([1.0, 2.0], [2.0, 4.0], math.sqrt(5), 1.0),
        ([1.0, None], [-1.0, 0.0], 2.0, -1.0),
        ([0.0, 0.0], [3.0, 4.0], 5.0, None),
        ([4.0, 4.0, 4.0], [1.0, 4.0], 5.0, None),
        ([1.0, 4.0], [4.0, 4.0, 4.0], 5.0, None),
        ([], [], 0.0, None),
        (None, [1.0], None, None),
    ]
    metrics = euclidean_distance("a", "b", size), cosine_similarity("a", "b", size)
    assert_expression_results(spark, cases, "a array<float>, b array<double>", *metrics)


def test_numeric_parsing_is_strict(spark):
    cases = [
        ("7", 7, 7.0),
        ("7.0", 7, 7.0),
        ("+07.", 7, 7.0),
        ("-.0", 0, 0.0),
        ("12.5", None, 12.5),
        ("9007199254740993.00", 9007199254740993, 9007199254740993.0),
        ("-9223372036854775808", -(2**63), -(2.0**63)),
        ("9223372036854775808", None, 2.0**63),
        *[
            (invalid, None, None)
            for invalid in (
                "",
                ".",
                "-",
                " 7",
                "7\n",
                "1e3",
                "7d",
                "Infinity",
                "٧",
                "9" * 400,
                None,
            )
        ],
    ]
    assert_expression_results(
        spark,
        cases,
        "t string",
        parse_as(F.col("t"), LongType()),
        parse_as(F.col("t"), DoubleType()),
    )


def test_extracts_sizes_across_formats(spark):
    cases = {
        '1/2 in. or 0.5 inch or .5" or ½in': [("in", 0.5)],
        "1-1/2 IN pipe, 1 1/2in, 1½ inches": [("in", 1.5)],
        "12in by 1\u00a0ft.": [("in", 12)],
        "25.4  mm": [("in", 1)],
        "12 x 24 in. tile": [("in", 12), ("in", 24)],
        "2x4 stud": [("in", 2), ("in", 4)],
        "4ftx8ft": [("in", 48), ("in", 96)],
        "5 gal. 2 qt 1 pt": [("gal", 5), ("gal", 0.5), ("gal", 0.125)],
        "3 sq. ft. 3sqft 4 cu ft": [("sq ft", 3), ("cu ft", 4)],
        "12,000 BTU 18-Volt (6-Pack)": [("btu", 12000), ("volt", 18), ("pack", 6)],
        'Acme30 in 2"molding': [("in", 30), ("in", 2)],
        "#8 1/2 in. screw": [("in", 0.5)],
        "3 m, 5 l, 20a, 15 amp": [
            ("in", 118.110236),
            ("gal", 1.32086),
            ("amp", 20),
            ("amp", 15),
        ],
        "pack of 4 in white, model 200 w/ stand, 2 a day, 10 m2": [],
        "TH80581 in blue": [],
        "3-in-1 oil, 2 inserts, 5 wall plates, 1/0 in": [],
        None: [],
    }
    result = (
        create_small_df(spark, zip(cases), "t string")
        .select("t", extract_sizes("t"))
        .collect()
    )
    assert {raw: [size[:2] for size in sizes] for raw, sizes in result} == cases


def test_draws_are_uniform_and_independent(spark):
    draws_df = spark.range(100_000).select(
        uniform_draw("a", "id").alias("a"), uniform_draw("b", "id").alias("b")
    )
    moments = draws_df.agg(F.avg("a"), F.var_pop("a"), F.corr("a", "b")).first()
    assert tuple(moments) == pytest.approx((1 / 2, 1 / 12, 0), abs=0.02)
