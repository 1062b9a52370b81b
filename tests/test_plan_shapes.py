"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from shelfscore.operators.frames import top_k
from shelfscore.plans import (
    catalog,
    classic,
    features,
    profiling,
    rankers,
    ratings,
    search,
)
from tests.support import session_settings


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a job's physical plan, with auto-broadcast disabled to simulate large tables."""

    def explain(job, data_dir) -> str:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_classic_features_shuffle_pairs_once(plan_of, odd_shop):
    assert extract_shuffle_keys(plan_of(classic.lexical_features, odd_shop)) == [
        "product_uid",
        "product_uid",
    ]


def test_clean_features_avoid_collect_aggregations(plan_of, odd_shop):
    plan = plan_of(features.clean_pair_features, odd_shop)
    assert len(extract_shuffle_keys(plan)) == 3 and "collect_" not in plan


@pytest.mark.parametrize(
    "job",
    [
        classic.lexical_features,
        classic.relevance_features,
        features.clean_pair_features,
        features.measure_match_features,
        features.closest_word_similarity,
        catalog.attribute_name_profile,
        profiling.preview_pairs,
        ratings.baseline_rmse,
        rankers.ranker_ndcg,
        search.approx_frequent_queries,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, odd_shop, job):
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoop", plan_of(job, odd_shop)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of, odd_shop):
    plan = plan_of(catalog.catalog_gaps, odd_shop)
    assert "EqualTo(name,MFG Brand Name)" in plan and extract_shuffle_keys(plan) == [
        "product_uid"
    ]
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "product_uid:bigint",
        "product_uid:bigint,name:string",
    }


def test_top_k_applies_partial_group_limit_before_shuffle(plan_of):
    plan = plan_of(
        lambda spark, _: top_k(
            spark.range(99).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 10
        ),
        None,
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
