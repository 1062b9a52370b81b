"""SparkSession creation and session-level helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "shelfscore", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the Spark UI disabled. ``settings`` and cluster config override ``SESSION_DEFAULTS``."""
    conf = SparkConf().setAppName(app_name).set("spark.ui.enabled", "false")
    conf.set("spark.python.sql.dataFrameDebugging.enabled", "false")
    conf.setAll(list((settings or {}).items()))
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    effective_conf = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not effective_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples, with size statistics available to the planner."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to independent items, submitting their Spark jobs concurrently. Results are in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *funcs: Callable) -> list:
    """Run zero-argument callables concurrently using ``map_in_parallel``."""
    return map_in_parallel(spark, lambda func: func(), funcs)
