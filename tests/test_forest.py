"""Tests for random forests built from subforests, their tuning, and node-table explanations."""

from __future__ import annotations

import time
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from shelfscore.models.forest import Forest, ForestSettings, fit_forest
from shelfscore.models.training import (
    CONCURRENT_FITS_SETTING,
    fit_with_concurrency_limit,
)
from shelfscore.operators.features import FEATURES
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.session import map_in_parallel, with_settings
from shelfscore.runtime.sizing import TRAINING_PARTITIONS_SETTING
from tests.support import as_tuples, assert_rows_equal

SMALL_FOREST = ForestSettings(num_trees=30, max_depth=4)


@pytest.fixture(scope="module")
def examples(spark):
    """Training data whose label depends on title_match and, more weakly, title_cosine; query_length is constant."""
    df = spark.range(0, 1500, 1, 2).withColumns(
        {name: F.round(F.rand(100 * n), 2) for n, name in enumerate(FEATURES)}
    )
    label = 1 + F.col("title_match") + F.col("title_cosine") / 2 + F.rand(1000) / 4
    return materialize(df.withColumns({"label": label, "query_length": F.lit(3)}))


@pytest.fixture(scope="module")
def forest(examples):
    return fit_forest(examples, settings=SMALL_FOREST)


def test_prediction_spread_and_importances_aggregate_individual_trees(examples, forest):
    trees = [tree for subforest in forest.groves.values() for tree in subforest.trees]
    for row in forest.predict_with_spread(
        forest.predict(examples.where("id < 5"), "plain")
    ).collect():
        tree_preds = [
            tree.predict(Vectors.dense([row[name] for name in FEATURES]))
            for tree in trees
        ]
        assert (row.plain, row.prediction, row.spread) == pytest.approx(
            [*[np.mean(tree_preds)] * 2, np.std(tree_preds)], 1e-12
        )
    mean_importances = np.mean(
        [tree.featureImportances.toArray() for tree in trees], axis=0
    )
    assert list(forest.importances().values()) == pytest.approx(mean_importances)


def test_predict_does_not_use_python_udfs(examples, forest, capsys):
    forest.predict(examples).explain()
    assert "Python" not in capsys.readouterr().out


def test_subforests_combine_into_one_forest_of_distinct_trees(forest):
    roots = forest.nodes.table.to_pandas().query("node == 0")
    assert list(roots["tree"]) == list(range(30))
    assert roots["value"].nunique() == 30


def test_forest_is_independent_of_input_partitioning(spark, examples):
    with with_settings(spark, {TRAINING_PARTITIONS_SETTING: "3"}):
        baseline, repartitioned = (
            fit_forest(df, settings=ForestSettings(3, 3))
            for df in (examples, examples.repartition(5))
        )
    assert_rows_equal(
        baseline.predict(examples), as_tuples(repartitioned.predict(examples))
    )


def test_concurrent_fits_respect_configured_limit(spark, examples):
    active_fits = []

    def fake_fit(_) -> int:
        active_fits.append(None)
        time.sleep(0.05)
        concurrency = len(active_fits)
        active_fits.pop()
        return concurrency

    with with_settings(spark, {CONCURRENT_FITS_SETTING: "2"}):
        assert (
            max(
                map_in_parallel(
                    spark,
                    lambda _: fit_with_concurrency_limit(
                        SimpleNamespace(fit=fake_fit), examples
                    ),
                    range(8),
                )
            )
            <= 2
        )


def test_feature_contributions_match_decision_paths(examples, forest):
    nodes = {
        (node["tree"], node["node"]): node for node in forest.nodes.table.to_pylist()
    }
    sample_df = examples.where("id < 20")
    for row in forest.explain(forest.predict(sample_df, "plain")).collect():
        expected = np.zeros(len(FEATURES))
        for tree in range(SMALL_FOREST.num_trees):
            node = nodes[tree, 0]
            while node["feature"] >= 0:
                child = nodes[
                    tree,
                    node[
                        (
                            "left"
                            if row[FEATURES[node["feature"]]] <= node["threshold"]
                            else "right"
                        )
                    ],
                ]
                expected[node["feature"]] += (
                    child["value"] - node["value"]
                ) / SMALL_FOREST.num_trees
                node = child
        assert row.contributions == pytest.approx(expected)
        assert row.prediction == pytest.approx(row.plain, abs=1e-12)
        assert row.contributions[FEATURES.index("query_length")] == 0


def test_refit_and_reload_reproduce_predictions(spark, examples, forest, tmp_path):
    forest.save(tmp_path / "forest")
    expected = as_tuples(forest.predict(examples))
    assert_rows_equal(
        Forest.load(spark, tmp_path / "forest").predict(examples), expected, 0
    )
    assert_rows_equal(
        fit_forest(examples, settings=SMALL_FOREST).predict(examples), expected
    )


def test_constant_label_gives_zero_feature_importances(examples):
    constant_forest = fit_forest(
        examples.withColumn("label", F.lit(2.0)), settings=ForestSettings(3, 3)
    )
    assert set(constant_forest.importances().values()) == {0}
    assert as_tuples(
        constant_forest.explain(examples).select("prediction").distinct()
    ) == [(2.0,)]


def test_invalid_input_raises_value_error(examples):
    with pytest.raises(ValueError, match="no row with a label"):
        fit_forest(examples.withColumn("label", F.lit(None).cast("double")))
    with pytest.raises(ValueError, match="could grow beyond"):
        ForestSettings(max_depth=30)
