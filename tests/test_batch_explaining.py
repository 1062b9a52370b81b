"""Tests for summing feature contributions."""

from __future__ import annotations

from functools import reduce
from operator import add

import pytest

from shelfscore.models.forest import ForestSettings, fit_forest


def test_contributions_are_summed_in_order_without_interpreted_lambda(spark, capsys):
    df = spark.range(60).selectExpr(
        "id % 5 AS x", "id % 7 AS y", "id % 5 / 3 + id % 7 / 11 AS label"
    )
    forest = fit_forest(df, ["x", "y"], ForestSettings(3, 3))
    explained_df = forest.explain(forest.predict(df, "plain"))
    explained_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    for row in explained_df.collect():
        assert (
            row.prediction
            == reduce(add, row.contributions, row.base_value)
            == pytest.approx(row.plain, abs=1e-12)
        )
