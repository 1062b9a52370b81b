"""Tests for batch scoring of large tables."""

from __future__ import annotations

from unittest import mock

from pyspark.sql import functions as F

from shelfscore.models import forest as forests
from shelfscore.runtime.scratch import materialize
from tests.support import as_tuples, assert_rows_equal


def test_batch_scoring_uses_one_arrow_udf_and_matches_transform(spark, capsys):
    train_df = materialize(
        spark.range(600).selectExpr(
            "id", "id % 7 AS a", "rand(1) AS b", "id % 7 + rand(9) AS label"
        )
    )
    forest = forests.fit_forest(train_df, ["a", "b"], forests.ForestSettings(23, 4))
    # Half-integer values fall exactly on the split thresholds.
    input_df = train_df.withColumns(
        {"a": F.expr("id % 14 / 2"), "b": F.expr("if(id % 9 = 0, double('NaN'), b)")}
    )
    with mock.patch.object(forests, "MOST_TRANSFORM_BYTES", 0):
        batched_df = forest.predict(input_df)
    batched_df.groupBy("a").agg(F.max("prediction")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert_rows_equal(
        batched_df.drop("b"), as_tuples(forest.predict(input_df).drop("b")), 0
    )
    assert batched_df.filter("id < 0").collect() == []
