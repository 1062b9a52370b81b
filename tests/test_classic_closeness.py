"""Tests for computing the classic vector features inside the UDF that builds the vectors."""

from __future__ import annotations

import itertools

from shelfscore.operators import classic
from shelfscore.operators.features import vector_similarity_columns
from shelfscore.operators.lexicon import Lexicon, VectorSpace
from shelfscore.runtime.session import create_small_df
from tests.support import as_tuples, assert_rows_equal


def test_vector_features_use_one_udf_and_match_column_expressions(spark, capsys):
    embeddings = [
        ("a", [0.1, 0.7, -0.3]),
        ("b", [-0.1, -0.7, 0.3]),
        ("", [1e-3, 5.0, 1 / 3]),
    ]
    space = VectorSpace.shared(
        Lexicon(
            create_small_df(spark, embeddings, "word string, embedding array<double>"),
            3,
        )
    )
    texts = itertools.product(
        [None, [], ["a"], ["b"], ["a", "b"], ["", "a", "unknown"]], repeat=3
    )
    schema = "id int, query_tokens array<string>, title_tokens array<string>, brand_tokens array<string>"
    df = create_small_df(
        spark,
        [(row_id, *token_lists) for row_id, token_lists in enumerate(texts)],
        schema,
    ).coalesce(1)
    result_df = classic.with_vector_features(df, space)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "SQRT" not in plan and plan.count("measure(") == 1
    columns = vector_similarity_columns("title", 3) | vector_similarity_columns(
        "brand", 3
    )
    assert result_df.columns == ["id", *columns]
    assert_rows_equal(
        result_df,
        as_tuples(
            classic.with_text_vectors(df, space)
            .withColumns(columns)
            .select("id", *columns)
        ),
        0,
    )
