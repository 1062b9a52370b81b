"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor, can be read column by column and tells the
planner its true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfscore.runtime import files

_current_folder = ContextVar("scratch_folder", default=f"shelfscore-{uuid.uuid4().hex}")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback for local sessions with no checkpoint directory. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="shelfscore-", ignore_cleanup_errors=True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder().name


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return files.join(
        _shared_folder(spark), _current_folder.get(), f"{label}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new directory, and delete it on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    dir_name = f"shelfscore-{uuid.uuid4().hex}"
    fs, path = files.resolve_path(spark, files.join(_shared_folder(spark), dir_name))
    token = _current_folder.set(dir_name)
    try:
        yield
    finally:
        _current_folder.reset(token)
        fs.delete(path, True)


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the job's output directory: ``output_dir`` if given, otherwise a new scratch path."""
    return scratch_path(spark, "output") if output_dir is None else str(output_dir)


def materialize(rows: DataFrame, label: str = "table", **write_options) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back, so they are computed only once."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.options(**write_options).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_in_buckets(
    rows: DataFrame, label: str, key: str, n_buckets: int, **write_options
) -> DataFrame:
    """Like ``materialize``, but bucket by ``key`` so that grouping or joining on it avoids a shuffle.

    Spark only supports bucketing for catalog tables. The catalog entry is dropped immediately; the files remain.
    """
    spark = rows.sparkSession
    table_name = f"shelfscore_{uuid.uuid4().hex}"
    path = scratch_path(spark, label)
    try:
        rows.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=path, **write_options
        )
        bucketed_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    _materialized_paths[bucketed_df] = path
    return bucketed_df


def materialize_with_totals(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, label), observation.get


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if location := _materialized_paths.pop(df, None):
            fs, path = files.resolve_path(df.sparkSession, location)
            fs.delete(path, True)
