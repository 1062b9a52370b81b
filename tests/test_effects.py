"""Tests for the data shuffled while iteratively fitting rating effects."""

from __future__ import annotations

from unittest import mock

import pytest

from shelfscore.models import effects
from shelfscore.runtime.scratch import materialize_with_totals


def test_iterations_read_cached_cells_and_converge_with_hot_keys(spark, capsys):
    query_expr = "string(if(id < 12, 0, id % 5)) AS query"
    product_expr = "if(id < 12, id, 0) AS product_uid"
    ratings_df = spark.range(24).selectExpr(
        query_expr, product_expr, "1 + id * id % 7 / 3 AS relevance"
    )
    plans = []

    def capture_plan_and_materialize(df, label, **totals):
        if label == "effects":
            df.explain()
            plans.append(capsys.readouterr().out)
        return materialize_with_totals(df, label, **totals)

    with mock.patch.multiple(
        effects, materialize_with_totals=capture_plan_and_materialize, CELLS_PER_PART=3
    ):
        result = effects.fit_effects(ratings_df).toPandas()
    assert plans and all(
        "InMemoryTableScan" in plan and "query#" not in plan for plan in plans
    )
    assert len(result) == 24
    # At the optimum, the residuals of each query or product sum to the L2 penalty times its effect.
    for key, level_col in (("query", "query_level"), ("product_uid", "product_level")):
        residual_sums = (
            (result["relevance"] - result["fitted"])
            .groupby(result[key])
            .transform("sum")
        )
        assert list(residual_sums) == pytest.approx(
            list(5 * (result[level_col] - result["relevance"].mean())), abs=1e-7
        )
