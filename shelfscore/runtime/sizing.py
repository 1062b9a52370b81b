"""Size-based planning and partitioning heuristics. None of them triggers a Spark job."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

# Minimum on-disk input size that justifies a separate task.
LEAST_BYTES_PER_TASK = 16 << 10

TRAINING_PARTITIONS_SETTING = "spark.shelfscore.trainingPartitions"


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size, in bytes, of all sources that ``rows`` reads."""
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the total input size is within the broadcast threshold."""
    return input_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``rows`` qualifies it for a broadcast join."""
    estimated_bytes = _plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())
    return estimated_bytes <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a direct Parquet scan, where column pruning makes narrow reads cheap."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def is_expensive(rows: DataFrame) -> bool:
    """Return whether ``rows`` needs a join, aggregate, window or Python UDF, and so should not be recomputed."""
    plan = rows._jdf.queryExecution().optimizedPlan().treeString()
    return bool(
        re.search(
            r"^[ :+-]*(Join|Aggregate|Window|\w*(Arrow|Python)\w*) ", plan, re.MULTILINE
        )
    )


def shuffle_partitions(rows: DataFrame) -> int:
    return _get_sql_conf(rows).numShufflePartitions()


def known_input_bytes(rows: DataFrame) -> int:
    """Return ``input_bytes``, or 0 if a source such as an RDD has no size statistics."""
    size_bytes = input_bytes(rows)
    return size_bytes if size_bytes < _get_sql_conf(rows).defaultSizeInBytes() else 0


def bucket_count(rows: DataFrame, n_buckets: int) -> int:
    """Clamp ``n_buckets`` between the shuffle partition count and Spark's maximum buckets per table."""
    return min(
        max(n_buckets, shuffle_partitions(rows)),
        _get_sql_conf(rows).bucketingMaxBuckets(),
    )


def coalesce_small_buckets(rows: DataFrame) -> DataFrame:
    """Coalesce a bucketed table so that one task reads several small buckets, as it would small files."""
    n_splits = math.ceil(
        input_bytes(rows) / _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    return rows.coalesce(
        max(n_splits, rows.sparkSession.sparkContext.defaultParallelism)
    )


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input or micro-batch evenly across cores before expensive per-row work.

    An input with at least one full split per core is returned unchanged, so large tables are never shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming:
        return rows.repartition(n_cores, *partition_cols)
    size_bytes = input_bytes(rows)
    n_splits = size_bytes // _get_sql_conf(rows).filesMaxPartitionBytes()
    n_partitions = min(n_cores, size_bytes // LEAST_BYTES_PER_TASK)
    return (
        rows.repartition(n_partitions, *partition_cols)
        if n_partitions > max(n_splits, 1)
        else rows
    )


def training_partitions(spark: SparkSession, amount: int, least: int, most: int) -> int:
    """Return the partition count for training. It affects the fitted model, so it never depends on the hardware.

    Unless ``TRAINING_PARTITIONS_SETTING`` overrides it, the count scales with ``sqrt(amount / least)``, because
    each task sends model-sized statistics. It is raised further if a task would otherwise get more than ``most``.
    """
    if override := spark.conf.get(TRAINING_PARTITIONS_SETTING, None):
        return int(override)
    return max(1, math.ceil(math.sqrt(amount / least)), math.ceil(amount / most))
