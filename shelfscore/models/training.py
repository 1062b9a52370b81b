"""Prepare training data for Spark ML estimators and limit the number of concurrent fits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Semaphore

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.features import assemble_features
from shelfscore.runtime.sizing import training_partitions

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 2_000_000

# Each running fit caches its own binned copy of the data, so this setting caps total memory use across jobs.
CONCURRENT_FITS_SETTING = "spark.shelfscore.concurrentFits"
CONCURRENT_FITS = 10

_semaphores_by_limit: dict[int, Semaphore] = {}


def filter_labelled(rows: DataFrame) -> DataFrame:
    return rows.filter(F.isnotnull("label"))


def with_ml_vector(
    rows: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble the ``features`` columns into a Spark ML vector column."""
    return rows.withColumn(output_col, array_to_vector(assemble_features(features)))


@contextmanager
def training_set(rows: DataFrame, features: Sequence[str]) -> Iterator[DataFrame]:
    """Yield the labelled rows as a cached (label, features) DataFrame, and unpersist it on exit.

    Rows are hash-partitioned and sorted by value, so a partition recomputed after executor loss, or on another
    machine, produces the same bootstrap sample. ``rows`` is scanned twice and should be materialized.
    """
    labelled_df = filter_labelled(rows)
    n_rows = labelled_df.count()
    if n_rows == 0:
        raise ValueError("there is no row with a label to learn from")
    n_partitions = training_partitions(
        rows.sparkSession, n_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    # Include id in the partition key, if present, so that a hot pair's identical rows do not cause skew.
    partitioned_df = labelled_df.repartition(
        n_partitions, *{"id"}.intersection(rows.columns), *features, "label"
    )
    training_df = with_ml_vector(
        partitioned_df.sortWithinPartitions(*features, "label"), features
    )
    training_df = training_df.select("label", "features").persist()
    try:
        training_df.count()
        yield training_df
    finally:
        training_df.unpersist()


def fit_with_concurrency_limit(estimator: Estimator, training_df: DataFrame) -> Model:
    """Fit the estimator, blocking while this process is at the ``CONCURRENT_FITS_SETTING`` limit."""
    limit = int(
        training_df.sparkSession.conf.get(CONCURRENT_FITS_SETTING, str(CONCURRENT_FITS))
    )
    with _semaphores_by_limit.setdefault(limit, Semaphore(max(limit, 1))):
        return estimator.fit(training_df)
