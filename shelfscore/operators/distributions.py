"""Summary statistics and drift metrics for feature distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.operators.frames import reindex_by_key


def describe_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's summary statistics and its correlation with ``label`` (null if either is constant)."""
    both_vary = (F.min("value") < F.max("value")) & (F.min("label") < F.max("label"))
    correlation = F.try_divide(
        F.covar_pop("value", "label"), F.stddev_pop("value") * F.stddev_pop("label")
    )
    unpivoted_df = df.unpivot("label", list(features), "feature", "value")
    stats_df = unpivoted_df.groupBy("feature").agg(
        F.count("*").alias("n_pairs"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_dev"),
        F.when(both_vary, correlation).alias("correlation"),
    )
    return reindex_by_key(stats_df, "feature", features).fillna({"n_pairs": 0})


def compare_sources(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return per-feature drift metrics between rows whose ``source`` is 'unrated' and those where it is 'rated'.

    ``max_gap`` is the Kolmogorov-Smirnov statistic. Features must be small integers, because it is
    computed exactly from their histograms without sorting the individual pairs.
    """
    sources = ("rated", "unrated")
    value = F.col("value")
    histogram_df = (
        df.unpivot("source", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *[F.count_if(F.col("source") == source).alias(source) for source in sources]
        )
    )
    feature_window = Window.partitionBy("feature")
    rated_cdf, unrated_cdf = (
        F.try_divide(
            F.sum(source).over(feature_window.orderBy(value)),
            F.sum(source).over(feature_window),
        )
        for source in sources
    )
    rated_value = F.when(F.col("rated") > 0, value)
    is_out_of_range = (value < F.min(rated_value).over(feature_window)) | (
        value > F.max(rated_value).over(feature_window)
    )
    comparison_df = histogram_df.withColumns(
        {"gap": F.abs(rated_cdf - unrated_cdf), "outside": is_out_of_range.cast("int")}
    )
    drift_df = comparison_df.groupBy("feature").agg(
        *[
            F.try_divide(F.sum(value * F.col(source)), F.sum(source)).alias(
                f"{source}_mean"
            )
            for source in sources
        ],
        F.max("gap").alias("max_gap"),
        F.when(F.sum("unrated") > 0, F.sum(F.col("outside") * F.col("unrated"))).alias(
            "n_out_of_range"
        ),
    )
    return reindex_by_key(drift_df, "feature", features)
