"""An equi-join that handles data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.session import create_small_df
from shelfscore.runtime.sizing import (
    input_bytes,
    is_expensive,
    is_parquet_scan,
    has_small_inputs,
    shuffle_partitions,
    will_broadcast,
)

# A key is hot if its estimated join output exceeds the target size of one grid cell. This also bounds the
# broadcast list of hot keys to fewer than this many per shuffle partition.
CELLS_PER_PARTITION = 8
LEAST_ROWS_PER_CELL = 1_000

# Estimated size of a joined row excluding the right side's strings and arrays, and of each array element.
ROW_BYTES = 64
ELEMENT_BYTES = 16

# Below this left input size, joining directly is faster than counting keys to detect skew.
TINY_BYTES = 1 << 20

_FILTERING_JOINS = ("semi", "anti")
_JOINS = ("inner", "left", "full", *_FILTERING_JOINS)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)``, distributing hot keys across tasks.

    ``right`` should be the smaller side. If its stored size is under the broadcast threshold, Spark
    broadcasts it and ``left`` is not shuffled. Otherwise rows are counted per key on both sides,
    and each hot key, including null, is salted over a 2D grid. Each left row is assigned to one grid row
    and each right row to one grid column, so every matching pair joins in exactly one cell.

    ``left_keys`` is an optional, cheaper DataFrame with the same join keys as ``left``, used instead of
    ``left`` to count keys. If it is omitted and ``left`` is expensive to compute, ``left`` is materialized first.
    """
    if how not in _JOINS:
        raise ValueError(f"how must be one of {_JOINS}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)

    def can_broadcast(df: DataFrame) -> bool:
        return how != "full" and will_broadcast(df)

    if (input_bytes(left) < TINY_BYTES and has_small_inputs(right)) or can_broadcast(
        right
    ):
        return left.join(right, keys, how)

    should_materialize_left = left_keys is None and is_expensive(left)
    left_keys = (left if left_keys is None else left_keys).select(*keys)
    right = _materialize_right_side(
        right, left_keys, how, may_probe=not should_materialize_left
    )
    if can_broadcast(right):
        return left.join(right, keys, how)
    if should_materialize_left:
        left = materialize(left, "join-side")
        left_keys = left.select(*keys)

    key_hash = F.xxhash64(
        *[F.col(key).try_cast(data_type) for key, data_type in left_keys.dtypes]
    )
    grid_shapes = _plan_hot_key_grids(left_keys, right, key_hash)
    if not grid_shapes:
        return left.join(right, keys, how)

    grids = F.broadcast(
        create_small_df(
            left.sparkSession, grid_shapes, "_key bigint, _height int, _width int"
        )
    )
    left, right = (
        df.join(grids, key_hash == F.col("_key"), "left").drop("_key")
        for df in (left, right)
    )
    salted_left = _salt_rows(left, keys, "_height", "_width", "_left_copies")
    salted_right = _salt_rows(right, keys, "_width", "_height", "_right_copies")
    joined = salted_left.join(salted_right, [*keys, "_height_at", "_width_at"], how)
    if how in ("left", "full"):
        # Rows are replicated only if their key exists on the other side, so unmatched replicas are spurious.
        is_matched = F.isnotnull("_left_copies") & F.isnotnull("_right_copies")
        joined = joined.filter(
            is_matched | (F.coalesce("_left_copies", "_right_copies") == 1)
        )
    return joined.drop("_height_at", "_width_at", "_left_copies", "_right_copies")


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, map(F.isnotnull, keys))


def _materialize_right_side(
    right: DataFrame, left_keys: DataFrame, how: str, may_probe: bool
) -> DataFrame:
    """Prune right rows that cannot affect the join, then materialize the result unless it is a Parquet scan."""
    keys = left_keys.columns
    if how != "full":
        # For a small left side, such as a micro-batch, a broadcast semi join filters the scan without a shuffle.
        distinct_keys = left_keys.distinct()
        is_selective = (
            may_probe
            and 10 * input_bytes(distinct_keys) < input_bytes(right)
            and will_broadcast(distinct_keys)
        )
        right = (
            right.join(distinct_keys, keys, "semi")
            if is_selective
            else right.filter(_keys_not_null(keys))
        )
    if how in _FILTERING_JOINS:
        right = right.select(*keys).distinct()
    return right if is_parquet_scan(right) else materialize(right, "join-side")


def _plan_hot_key_grids(
    left: DataFrame, right: DataFrame, key_hash: Column
) -> list[tuple[int, int, int]]:
    """Return (key hash, left salt bucket count, right salt bucket count) for each hot key."""
    combined = left.select(
        key_hash.alias("key"), F.lit(None).cast("long").alias("bytes")
    ).union(right.select(key_hash, _estimate_row_bytes(right)))
    key_stats = combined.groupBy("key").agg(
        F.greatest(F.count_if(F.isnull("bytes")), F.lit(1)).alias("n_left"),
        F.greatest(F.count("bytes"), F.lit(1)).alias("n_right"),
        F.greatest(F.sum("bytes"), F.lit(ROW_BYTES)).alias("bytes"),
    )
    output_bytes = F.col("n_left").cast("double") * F.col("bytes")
    cell_bytes = key_stats.agg(F.sum(output_bytes)).scalar() / (
        CELLS_PER_PARTITION * shuffle_partitions(left)
    )
    cells = F.ceil(
        output_bytes / F.greatest(cell_bytes, F.lit(LEAST_ROWS_PER_CELL * ROW_BYTES))
    )
    hot_keys = (
        key_stats.select("key", "n_left", "n_right", cells.alias("cells"))
        .filter("cells > 1")
        .collect()
    )
    return [(key, *_grid_shape(*sizes)) for key, *sizes in hot_keys]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    string_sizes = [
        F.octet_length(field.name)
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    ]
    array_sizes = [
        F.size(field.name) * ELEMENT_BYTES
        for field in rows.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return sum(
        (F.greatest(size, F.lit(0)) for size in string_sizes + array_sizes),
        F.lit(ROW_BYTES).cast("long"),
    )


def _grid_shape(n_left: int, n_right: int, cells: int) -> tuple[int, int]:
    """Return the (height, width) that best balances left and right rows per cell, minimizing replication."""
    height = min(max(1, int(math.sqrt(cells * n_left / n_right))), cells, n_left)
    return height, min(math.ceil(cells / height), n_right)


def _salt_rows(
    rows: DataFrame, keys: Sequence[str], salt_dim: str, replica_dim: str, copies: str
) -> DataFrame:
    """Assign each row a salt bucket along grid dimension ``salt_dim`` and replicate it across ``replica_dim``."""
    # Hashing the partition ID spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
    hashable_cols = [
        field.name for field in rows.schema if not isinstance(field.dataType, MapType)
    ]
    salt = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    return (
        rows.withColumn(
            f"{salt_dim}_at",
            F.when(F.col(salt_dim) > 1, F.pmod(salt, salt_dim).cast("int")).otherwise(
                0
            ),
        )
        .withColumn(
            copies,
            F.when(
                _keys_not_null(keys) & (F.col(replica_dim) > 1), F.col(replica_dim)
            ).otherwise(1),
        )
        .withColumn(
            f"{replica_dim}_at", F.explode(F.sequence(F.lit(0), F.col(copies) - 1))
        )
        .drop(salt_dim, replica_dim)
    )
