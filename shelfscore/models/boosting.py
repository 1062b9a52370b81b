"""Gradient-boosted regression trees, used as a baseline for the random forest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from shelfscore.models.training import fit_with_concurrency_limit, training_set
from shelfscore.operators.features import FEATURES


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> GBTRegressionModel:
    """Fit a GBT model to ``label`` with squared-error loss. It reads the column added by ``with_ml_vector``."""
    with training_set(df, features) as examples:
        return fit_with_concurrency_limit(
            GBTRegressor(
                lossType="squared", maxIter=trees, maxDepth=max_depth, seed=seed
            ),
            examples,
        )
