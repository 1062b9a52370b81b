"""Closed-form ridge regression for a small number of features, computed in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.models.training import filter_labelled
from shelfscore.operators.features import FEATURES


@dataclass(frozen=True)
class LinearFormula:
    intercept: float
    weights: dict[str, float]
    n_rows: int
    train_rmse: float

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_linear(
    df: DataFrame, features: Sequence[str] = FEATURES, penalty: float = 0.0
) -> LinearFormula:
    """Minimize the squared errors plus ``penalty`` times the squared weights; the intercept is not regularized.

    Spark aggregates the means and covariances, leaving one normal equation per feature to solve on the driver.
    Constant features get a weight of 0.
    """
    columns = [*features, "label"]
    exploded = filter_labelled(df).select(
        *columns, F.posexplode(F.array(*columns)).alias("index", "value")
    )
    covariances = F.array(*[F.covar_pop("value", name) for name in columns])
    has_variance = F.min("value") < F.max("value")
    moments = sorted(
        exploded.groupBy("index")
        .agg(F.count("*"), F.avg("value"), covariances, has_variance)
        .collect()
    )
    if not moments:
        raise ValueError("there is no row with a label to learn from")
    _, (n_rows, *_), means, covariance, is_nonconstant = zip(*moments)
    scatter = n_rows * np.array(covariance)

    nonconstant = np.flatnonzero(is_nonconstant[:-1])
    normal_matrix = scatter[np.ix_(nonconstant, nonconstant)] + penalty * np.eye(
        len(nonconstant)
    )
    weights = np.zeros(len(features))
    weights[nonconstant] = np.linalg.lstsq(
        normal_matrix, scatter[nonconstant, -1], rcond=None
    )[0]
    residual_coefs = np.append(-weights, 1.0)
    return LinearFormula(
        intercept=float(residual_coefs @ means),
        weights=dict(zip(features, weights.tolist())),
        n_rows=n_rows,
        train_rmse=float(
            np.sqrt(max(residual_coefs @ scatter @ residual_coefs, 0.0) / n_rows)
        ),
    )
