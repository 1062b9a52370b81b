"""Tests for training random forests on tables too large for Spark ML's estimator."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from shelfscore.models.forest import (
    MAX_ESTIMATOR_ROWS_SETTING,
    Forest,
    ForestSettings,
    fit_forest,
    fit_subforests,
)
from shelfscore.models.split_sums import (
    NUM_QUANTILES,
    POISSON_TABLE_MEANS,
    poisson_quantiles,
)
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.session import with_settings
from shelfscore.runtime.sizing import TRAINING_PARTITIONS_SETTING
from tests.support import as_tuples, assert_rows_equal

FEATURES = ["smooth", "steps", "noise", "constant"]
SETTINGS = ForestSettings(num_trees=20, max_depth=5)
N_ROWS = 110_000


@pytest.fixture(scope="module")
def examples(spark):
    columns = (
        "rand(1) AS smooth",
        "id % 4 AS steps",
        "rand(9) AS noise",
        "3 AS constant",
    )
    df = spark.range(0, N_ROWS, 1, 2).selectExpr("id", *columns)
    return materialize(
        df.withColumn("label", F.expr("round(1 + smooth + steps / 6 + rand(99), 1)"))
    )


@pytest.fixture(scope="module")
def forest(examples):
    with mock.patch.object(
        RandomForestRegressor,
        "fit",
        side_effect=AssertionError("caches every row per tree"),
    ):
        return fit_forest(examples, FEATURES, SETTINGS)


def test_trees_load_in_spark_ml_and_bootstrap_from_all_rows(
    spark, examples, forest, tmp_path
):
    forest.save(tmp_path / "forest")
    sample_df = examples.where("id < 300")
    assert_rows_equal(
        Forest.load(spark, tmp_path / "forest").predict(sample_df),
        as_tuples(forest.predict(sample_df)),
        0,
    )
    roots = (
        spark.read.parquet(f"{tmp_path}/forest/grove-*/data")
        .select("nodeData.*")
        .where("id = 0")
        .toPandas()
    )
    assert roots["prediction"].nunique() == SETTINGS.num_trees
    assert list(roots["rawCount"]) == pytest.approx(
        [N_ROWS] * SETTINGS.num_trees, abs=5 * N_ROWS**0.5
    )


def test_subforest_is_independent_of_partitioning_and_other_subforests(spark, examples):
    shallow = ForestSettings(2, 2)
    deep = ForestSettings(5, 3)
    with with_settings(spark, {TRAINING_PARTITIONS_SETTING: "3"}):
        standalone = fit_subforests(examples, FEATURES, shallow.groves).nodes.table
        combined = fit_subforests(
            examples.repartition(5), FEATURES, shallow.groves + deep.groves
        ).nodes.table
    assert combined.slice(0, len(standalone)).to_pandas().to_numpy() == pytest.approx(
        standalone.to_pandas().to_numpy(), 1e-12
    )


def test_duplicate_rows_are_counted_and_pure_nodes_do_not_split(spark):
    df = spark.range(N_ROWS).selectExpr(
        "id % 3 AS x", "if(id % 3 < 2, 1.1d, if(id % 4 = 0, 2d, 3d)) AS label"
    )
    nodes = fit_forest(df, ["x"], ForestSettings(1, 2)).nodes.table.to_pydict()
    assert (nodes["feature"], nodes["threshold"][0]) == ([0, -1, -1], 1.5)
    assert nodes["value"] == pytest.approx([1.65, 1.1, 2.75], abs=0.02)


def test_poisson_quantile_table_has_expected_mean_and_variance():
    quantiles = poisson_quantiles().reshape(POISSON_TABLE_MEANS, NUM_QUANTILES)
    for moment in (quantiles.mean(axis=1), quantiles.var(axis=1)):
        assert moment == pytest.approx(np.arange(POISSON_TABLE_MEANS), rel=1e-3)
