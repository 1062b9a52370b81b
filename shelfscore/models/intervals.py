"""Prediction intervals calibrated on out-of-fold residuals (cross-conformal; Vovk, 2015)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Residuals are pooled within quantile bands of the prediction, using as many bands as the row count supports.
MAX_BANDS = 20
MIN_ROWS_PER_BAND = 400


@dataclass(frozen=True)
class IntervalRule:
    """Offsets from the prediction to the lower and upper interval bounds, for each prediction band."""

    cuts: list[float]
    below: list[float]
    above: list[float]
    lowest: float
    highest: float

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``lower_bound`` and ``upper_bound``, clipped to the label range but always enclosing the prediction."""
        prediction = F.col("prediction")
        band = _assign_band(self.cuts)
        lower = F.greatest(
            prediction + F.get(F.lit(self.below), band), F.lit(self.lowest)
        )
        upper = F.least(
            prediction + F.get(F.lit(self.above), band), F.lit(self.highest)
        )
        return df.withColumns(
            {
                "lower_bound": F.least(lower, prediction),
                "upper_bound": F.greatest(upper, prediction),
            }
        )


def calibrate_intervals(out_of_fold: DataFrame, coverage: float = 0.9) -> IntervalRule:
    """Calibrate an ``IntervalRule`` on (label, prediction) rows that were held out from their model's training."""
    n_rows, min_label, max_label = out_of_fold.agg(
        F.count("label"), F.min("label"), F.max("label")
    ).first()
    n_bands = min(max(n_rows // MIN_ROWS_PER_BAND, 1), MAX_BANDS)
    upper_edges = out_of_fold.approxQuantile(
        "prediction", [(band + 1) / n_bands for band in range(n_bands)], 0.001
    )
    # Every cut point is an observed prediction below the maximum, so no band is empty.
    cuts = sorted(set(upper_edges))[:-1]
    tail = (1 - coverage) / 2
    error_quantiles = F.percentile_approx(
        F.col("label") - F.col("prediction"), [tail, 1 - tail]
    ).alias("errors")
    by_band = sorted(
        out_of_fold.groupBy(_assign_band(cuts).alias("band"))
        .agg(error_quantiles)
        .collect()
    )
    return IntervalRule(
        cuts,
        [r.errors[0] for r in by_band],
        [r.errors[1] for r in by_band],
        min_label,
        max_label,
    )


def _assign_band(cuts: list[float]) -> Column:
    return sum(((F.col("prediction") > cut).cast("int") for cut in cuts), F.lit(0))
