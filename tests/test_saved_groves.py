"""Tests for scoring a large table with a saved forest."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from shelfscore.models import forest as forests
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.session import with_settings
from tests.support import as_tuples, assert_rows_equal


@pytest.mark.parametrize("most_estimator_rows", ["0", "300"])
def test_predict_reads_saved_nodes_without_loading_spark_ml_model(
    spark, tmp_path, most_estimator_rows
):
    df = materialize(
        spark.range(0, 300, 1, 1).selectExpr(
            "id", "id % 7 AS a", "id % 7 + rand(9) AS label"
        )
    )
    with with_settings(
        spark, {forests.MAX_ESTIMATOR_ROWS_SETTING: most_estimator_rows}
    ):
        forest = forests.fit_forest(df, ["a"], forests.ForestSettings(23, 3))
    forest.save(tmp_path / "forest")
    with (
        mock.patch.object(forests, "MOST_TRANSFORM_BYTES", 0),
        mock.patch.object(
            RandomForestRegressionModel,
            "load",
            side_effect=AssertionError("rebuilds every tree"),
        ),
    ):
        scored_df = forests.Forest.load(spark, tmp_path / "forest").predict(df)
    assert_rows_equal(scored_df, as_tuples(forest.predict(df)), 0)
    assert_rows_equal(
        scored_df,
        as_tuples(forests.Forest.load(spark, tmp_path / "forest").predict(df)),
        0,
    )
