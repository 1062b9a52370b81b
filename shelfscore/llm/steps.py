"""Running one step of a corpus job to its end, in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscore.runtime.scratch import materialize, materialize_in_buckets
from shelfscore.runtime.session import with_settings

STEP_SETTINGS = {
    # AQE splits a skewed join key across tasks only if there is no aggregate between the join and its
    # shuffles. The operators therefore materialize their counts before joining them back.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # In selective joins on a large table, a fixed-size Bloom filter drops unmatched rows before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    # A step's shuffle files are no longer needed once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(rows: DataFrame, label: str, **write_options) -> DataFrame:
    """Materialize ``rows`` with ``STEP_SETTINGS`` and return the stored table, which survives executor loss."""
    with with_settings(rows.sparkSession, STEP_SETTINGS):
        return materialize(rows, label, **write_options)


def store_bucketed(
    rows: DataFrame, label: str, key: str, n_buckets: int, **write_options
) -> DataFrame:
    """Like ``store``, but bucket by ``key`` so that later steps can group by it without a shuffle."""
    with with_settings(rows.sparkSession, STEP_SETTINGS):
        return materialize_in_buckets(rows, label, key, n_buckets, **write_options)
