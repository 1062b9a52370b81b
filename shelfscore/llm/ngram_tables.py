"""Tables keyed by n-grams of word ids and hash-partitioned on the full key.

A corpus has about as many distinct n-grams as words, so per-row overhead would dominate with one row per n-gram.
Instead, each row holds an input *block* or a table *shard* as parallel arrays. Keys are deduplicated within each
block before the shuffle, which limits skew: a hot key contributes at most one entry per block to a single shard.

Blocks and shards are bucketed and read without a shuffle. A lookup shuffles only the requested keys and their values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.llm.arrays import splitmix64, is_run_start, to_list_array
from shelfscore.llm.steps import store, store_bucketed
from shelfscore.runtime.scratch import delete_materialized
from shelfscore.runtime.sizing import (
    bucket_count,
    coalesce_small_buckets,
    known_input_bytes,
)

# Keys holds one array per n-gram position; Arrays maps column names to equal-length arrays.
Keys = Sequence[np.ndarray]
Arrays = dict[str, np.ndarray]

# Spark reads files in batches of thousands of rows, so rows this large must be limited to a few per file.
LARGE_ROWS_PER_FILE = 4
_LARGE_ROW_OPTIONS = {
    "maxRecordsPerFile": LARGE_ROWS_PER_FILE,
    "parquet.enable.dictionary": False,
}

# Each bucket is read by one task. This much compressed input produces about one block.
INPUT_BYTES_PER_BUCKET = 4 << 20


class ShardedTable(NamedTuple):
    """A table with one row per shard: the shard id, sorted key arrays w0, w1, ..., and value arrays."""

    shards: DataFrame
    width: int
    n_shards: int

    @property
    def key_type(self) -> str:
        return self.shards.schema["w0"].dataType.elementType.simpleString()

    @property
    def value_types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.elementType.simpleString()
            for field in self.shards.schema[1 + self.width :]
        }

    def entries(self) -> DataFrame:
        """Explode the shards into one row per key."""
        return self.shards.select(F.inline(F.arrays_zip(*self.shards.columns[1:])))

    def with_values(
        self, values_fn: Callable[[Arrays], Arrays], value_types: Mapping[str, str]
    ) -> ShardedTable:
        """Return a table with the same keys and new values computed by applying ``values_fn`` to each shard."""
        key_cols = ["shard", *key_names(self.width)]

        def map_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in iter_rows(batches):
                yield to_single_row_batch(
                    **{name: shard[name] for name in key_cols}, **values_fn(shard)
                )

        schema = (
            f"shard long, {build_array_schema(self.width, self.key_type, value_types)}"
        )
        return self._replace(shards=self.shards.mapInArrow(map_values, schema))

    def merged(self, other: ShardedTable) -> ShardedTable:
        """Full outer join two identically sharded tables on their keys, filling missing values with 0."""
        key_cols = key_names(self.width)

        def merge_shard(
            shard: tuple[pa.Scalar], left_table: pa.Table, right_table: pa.Table
        ) -> pa.Table:
            left = _concat_list_columns(left_table)
            right = _concat_list_columns(right_table)
            keys = [
                np.concatenate([left.pop(name), right.pop(name)]) for name in key_cols
            ]
            values = {
                name: np.pad(column, (0, len(keys[0]) - len(column)))
                for name, column in left.items()
            }
            values |= {
                name: np.pad(column, (len(keys[0]) - len(column), 0))
                for name, column in right.items()
            }
            return pa.table(
                to_single_row_batch(
                    shard=shard[0].as_py(), **sum_arrays_by_key(keys, values)
                )
            )

        schema = f"shard long, {build_array_schema(self.width, self.key_type, self.value_types | other.value_types)}"
        cogrouped = self.shards.groupBy("shard").cogroup(other.shards.groupBy("shard"))
        return self._replace(shards=cogrouped.applyInArrow(merge_shard, schema))

    def stored(self, label: str) -> ShardedTable:
        n_buckets = bucket_count(self.shards, self.n_shards)
        return self._replace(
            shards=store_bucketed(
                self.shards, label, "shard", n_buckets, **_LARGE_ROW_OPTIONS
            )
        )


class Lookup(NamedTuple):
    """A lookup against ``table``, where ``keys`` extracts each block's keys from the columns listed in ``reads``."""

    table: ShardedTable
    keys: Callable[[Arrays], Keys]
    reads: Sequence[str]


def key_names(width: int) -> list[str]:
    return [f"w{i}" for i in range(width)]


def build_array_schema(
    width: int, key_type: str, value_types: Mapping[str, str]
) -> str:
    columns = dict.fromkeys(key_names(width), key_type) | dict(value_types)
    return ", ".join(
        f"{name} array<{element_type}>" for name, element_type in columns.items()
    )


def store_blocks(blocks: DataFrame, label: str) -> DataFrame:
    """Materialize blocks, bucketing by the ``block`` column if present so that lookups do not shuffle them."""
    if "block" not in blocks.columns:
        return store(blocks, label, **_LARGE_ROW_OPTIONS)
    n_buckets = bucket_count(
        blocks, known_input_bytes(blocks) // INPUT_BYTES_PER_BUCKET
    )
    return store_bucketed(blocks, label, "block", n_buckets, **_LARGE_ROW_OPTIONS)


def to_single_row_batch(**columns: np.ndarray | bytes | int) -> pa.RecordBatch:
    """Build a single-row record batch from scalars and arrays."""
    return pa.record_batch(
        {
            name: (
                to_list_array(value, [0, len(value)])
                if isinstance(value, np.ndarray)
                else [value]
            )
            for name, value in columns.items()
        }
    )


def sum_by_key(
    blocks: DataFrame,
    entries_fn: Callable[[Arrays], tuple[Keys, Arrays]],
    width: int,
    key_type: str,
    value_types: Mapping[str, str],
    n_shards: int,
) -> ShardedTable:
    """Sum the values from ``entries_fn`` by key, pre-aggregating within each block. The result is not materialized."""
    key_cols = key_names(width)
    schema = f"shard long, {build_array_schema(width, key_type, value_types)}"

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            yield _partition_by_shard(
                sum_arrays_by_key(*entries_fn(block)), key_cols, n_shards
            )

    def sum_shard(partial_sums: pa.Table) -> pa.Table:
        arrays = _concat_list_columns(partial_sums)
        keys = [arrays.pop(name) for name in key_cols]
        return pa.table(
            to_single_row_batch(
                shard=partial_sums["shard"][0].as_py(),
                **sum_arrays_by_key(keys, arrays),
            )
        )

    partial_sums = (
        coalesce_small_buckets(blocks)
        .mapInArrow(sum_blocks, schema)
        .repartition(bucket_count(blocks, n_shards), "shard")
    )
    return ShardedTable(
        partial_sums.groupBy("shard").applyInArrow(sum_shard, schema), width, n_shards
    )


def map_with_lookups(
    blocks: DataFrame,
    lookups: Mapping[str, Lookup],
    map_fn: Callable[[Arrays, dict[str, Arrays]], pa.RecordBatch],
    schema: str,
    store_fn: Callable[[DataFrame, str], DataFrame] = store_blocks,
) -> DataFrame:
    """Materialize ``map_fn(block, results)`` for each of the stored ``blocks``, which must have unique ``block`` ids.

    ``results[name]`` holds the values from that lookup's table for each of the block's keys, or 0 for a missing key.
    """
    responses = [_run_lookup(blocks, lookup) for lookup in lookups.values()]
    all_responses = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            response.withColumn("lookup", F.lit(name))
            for name, response in zip(lookups, responses)
        ],
    )
    lookup_specs = {
        name: (keys_fn, table.n_shards) for name, (table, keys_fn, _) in lookups.items()
    }

    def map_block(block_row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = next(iter_rows(block_row.to_batches()))
        results = {
            name: _restore_request_order(
                block_responses.filter(pc.equal(block_responses["lookup"], name)),
                keys_fn(block),
                n_shards,
            )
            for name, (keys_fn, n_shards) in lookup_specs.items()
        }
        return pa.table(map_fn(block, results))

    mapped = store_fn(
        blocks.groupBy("block")
        .cogroup(all_responses.groupBy("block"))
        .applyInArrow(map_block, schema),
        "blocks",
    )
    delete_materialized(*responses)
    return mapped


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in batches:
        for cells in zip(*batch.columns):
            values = [
                (
                    cell.values.to_numpy()
                    if isinstance(cell, pa.ListScalar)
                    else cell.as_py()
                )
                for cell in cells
            ]
            yield dict(zip(batch.column_names, values))


def _run_lookup(blocks: DataFrame, lookup: Lookup) -> DataFrame:
    """Look up each block's distinct keys, returning (block, shard, values) with the values in sorted key order."""
    (shards, width, n_shards), keys_fn, input_cols = lookup
    key_cols = key_names(width)
    value_types = shards.dtypes[1 + width :]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            requests = _partition_by_shard(
                dict(zip(key_cols, count_by_key(keys_fn(block))[0])), key_cols, n_shards
            )
            yield requests.append_column(
                "block", pa.array(np.full(len(requests), block["block"]))
            )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        request_arrays = _concat_list_columns(requests)
        shard_arrays = _concat_list_columns(shard)
        shard_size = len(shard_arrays[key_cols[0]])
        codes = _encode_sort_keys(
            [
                np.concatenate([shard_arrays[name], request_arrays[name]])
                for name in key_cols
            ]
        )
        indices = np.searchsorted(codes[:shard_size], codes[shard_size:])
        indices[codes[indices] != codes[shard_size:]] = shard_size
        offsets = np.append(
            0, pc.list_value_length(requests[key_cols[0]]).to_numpy().cumsum()
        )
        values = {
            name: to_list_array(np.pad(shard_arrays[name], (0, 1))[indices], offsets)
            for name, _ in value_types
        }
        return pa.table(
            {"block": requests["block"], "shard": requests["shard"], **values}
        )

    request_schema = f"shard long, {build_array_schema(width, lookup.table.key_type, {})}, block long"
    requests = coalesce_small_buckets(blocks.select("block", *input_cols)).mapInArrow(
        build_requests, request_schema
    )
    schema = ", ".join(["block long", "shard long", *map(" ".join, value_types)])
    # The blocks may derive from this table, so re-alias its columns to avoid ambiguous self-join references.
    table = shards.toDF(*shards.columns)
    return store(
        requests.groupBy("shard")
        .cogroup(table.groupBy("shard"))
        .applyInArrow(probe_shard, schema),
        "replies",
    )


def _restore_request_order(responses: pa.Table, keys: Keys, n_shards: int) -> Arrays:
    """Align response values with ``keys``. Responses omit the keys, so the shard assignment is recomputed."""
    order, is_first = _sort_into_runs(keys)
    request_order = np.argsort(
        _assign_shards([column[order[is_first]] for column in keys], n_shards),
        kind="stable",
    )
    distinct_to_response = np.empty_like(request_order)
    key_to_response = np.empty_like(order)
    distinct_to_response[request_order] = np.arange(len(request_order))
    key_to_response[order] = distinct_to_response[np.cumsum(is_first) - 1]
    values = _concat_list_columns(responses.sort_by("shard"))
    return {
        name: column[key_to_response]
        for name, column in values.items()
        if len(column) == len(request_order)
    }


def _concat_list_columns(table: pa.Table) -> Arrays:
    list_fields = [field for field in table.schema if pa.types.is_list(field.type)]
    return {
        field.name: table[field.name].combine_chunks().flatten().to_numpy()
        for field in list_fields
    }


def _encode_sort_keys(keys: Keys) -> np.ndarray:
    """Encode each key as one order-preserving integer, using dense ranks where the ids would overflow int64."""
    codes = keys[0].astype(np.int64, copy=False)
    for column in keys[1:]:
        if (int(codes.max(initial=0)) + 1) * (
            int(column.max(initial=0)) + 1
        ) >= 1 << 63:
            codes, column = (
                np.unique(values, return_inverse=True)[1] for values in (codes, column)
            )
        codes = codes * (column.max(initial=0) + 1) + column
    return codes


def _sort_into_runs(keys: Keys) -> tuple[np.ndarray, np.ndarray]:
    codes = _encode_sort_keys(keys)
    order = (
        np.arange(len(codes)) if (codes[:-1] <= codes[1:]).all() else np.argsort(codes)
    )
    return order, is_run_start(codes[order])


def count_by_key(keys: Keys) -> tuple[Keys, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorting is faster with no value arrays to reorder."""
    shape = [int(column.max(initial=0)) + 1 for column in keys]
    if math.prod(shape) >= 1 << 63:
        *columns, counts = sum_arrays_by_key(
            keys, {"count": np.ones(len(keys[0]), np.int64)}
        ).values()
        return columns, counts
    codes, counts = np.unique(_encode_sort_keys(keys), return_counts=True)
    columns = np.unravel_index(codes, shape) if len(keys) > 1 else [codes]
    return [column.astype(keys[0].dtype) for column in columns], counts


def sum_arrays_by_key(keys: Keys, values: Arrays) -> Arrays:
    """Return the sorted distinct keys with the sums of their values."""
    order, is_first = _sort_into_runs(keys)
    starts = np.flatnonzero(is_first)
    distinct_keys = {
        name: column[order[starts]] for name, column in zip(key_names(len(keys)), keys)
    }
    return distinct_keys | {
        name: np.add.reduceat(column[order], starts) for name, column in values.items()
    }


def _assign_shards(keys: Keys, n_shards: int) -> np.ndarray:
    hashes = reduce(
        lambda acc, column: splitmix64(acc + column.astype(np.uint64)),
        keys,
        np.uint64(1),
    )
    return (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def _partition_by_shard(
    arrays: Arrays, key_cols: Sequence[str], n_shards: int
) -> pa.RecordBatch:
    """Hash-partition the entries by key, returning one row per non-empty shard."""
    shard_ids = _assign_shards([arrays[name] for name in key_cols], n_shards)
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(shard_ids[order]))
    list_arrays = {
        name: to_list_array(column[order], np.append(starts, len(order)))
        for name, column in arrays.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int64), **list_arrays}
    )
