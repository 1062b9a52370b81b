"""Cluster text vectors into topics with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.frames import with_columns_computed_once
from shelfscore.operators.lexicon import VECTOR_SIZE
from shelfscore.runtime.session import create_small_df

MAX_ITERATIONS = 100
ATTEMPTS = 5

# k-means stops once no centroid moves more than this fraction of the vectors' overall standard deviation.
CONVERGENCE_TOLERANCE = 0.015

# Minimum fraction of rows that must be closest to their own topic's centroid for the fit to count as converged.
LEAST_SHARE_AT_HOME = 0.98


def assign_topics(
    rows: DataFrame, n_topics: int, size: int = VECTOR_SIZE, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``topic`` and the ``distance`` from ``vector`` to that topic's centroid.

    All rows have equal weight. ``rows`` is scanned several times and should be materialized. Returns fewer than
    ``n_topics`` topics only if there are fewer distinct vectors. Raises ``RuntimeError`` if no attempt converges.
    """
    spark = rows.sparkSession
    vector_counts_df = rows.groupBy("vector").agg(F.count("*").alias("weight"))
    sample_vectors = sorted(row.vector for row in vector_counts_df.take(n_topics + 1))
    if len(sample_vectors) <= n_topics:
        topic_lookup_df = create_small_df(
            spark, enumerate(sample_vectors), "topic int, vector array<double>"
        )
        return rows.join(F.broadcast(topic_lookup_df), "vector").select(
            *rows.columns, "topic", F.lit(0.0).alias("distance")
        )

    components = [F.col("vector")[i] for i in range(size)]
    total_stddev = rows.agg(
        F.sqrt(sum(F.var_pop(component) for component in components))
    ).first()[0]
    feature_cols = {"features": array_to_vector("vector")}
    # If a cluster is empty or the fit has not converged, retry with a new seed, more iterations and a lower tolerance.
    for attempt in range(ATTEMPTS):
        kmeans = KMeans(
            k=n_topics,
            maxIter=MAX_ITERATIONS << attempt,
            tol=CONVERGENCE_TOLERANCE * total_stddev / 4**attempt,
        )
        kmeans.setParams(seed=seed + attempt, weightCol="weight", predictionCol="topic")
        clustered_df = kmeans.fit(vector_counts_df.withColumns(feature_cols)).transform(
            rows.withColumns(feature_cols)
        )
        centroids = dict(
            clustered_df.groupBy("topic")
            .agg(F.array(*map(F.avg, components)))
            .collect()
        )
        if len(centroids) < n_topics:
            continue
        centroid_array = F.array(
            *[F.lit(centroids[topic]) for topic in range(n_topics)]
        )
        distances_df = with_columns_computed_once(
            clustered_df,
            distances=F.transform(
                centroid_array, lambda mean: _distance(components, mean)
            ),
        )
        assigned_distance = F.col("distances")[F.col("topic")]
        if (
            distances_df.agg(
                F.avg((assigned_distance <= F.array_min("distances")).cast("int"))
            ).first()[0]
            >= LEAST_SHARE_AT_HOME
        ):
            return distances_df.select(
                *rows.columns, "topic", assigned_distance.alias("distance")
            )
    raise RuntimeError(
        f"k-means did not settle on {n_topics} topics in {ATTEMPTS} attempts"
    )


def _distance(components: list[Column], mean: Column) -> Column:
    return F.sqrt(
        sum(F.pow(component - mean[i], 2) for i, component in enumerate(components))
    )
