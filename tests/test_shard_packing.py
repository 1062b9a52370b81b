"""Tests for packing a large forest's binned training rows into blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from shelfscore.models import binned_forest
from shelfscore.models.split_sums import packed_blocks
from shelfscore.runtime.session import with_settings
from shelfscore.runtime.sizing import TRAINING_PARTITIONS_SETTING


def test_each_shard_is_packed_in_separate_task(spark, monkeypatch):
    def pack_with_partition_id(shard_rows):
        blocks = packed_blocks(shard_rows)
        return blocks.set_column(
            1, "block", pa.array([TaskContext.get().partitionId()] * len(blocks))
        )

    monkeypatch.setattr(binned_forest, "packed_blocks", pack_with_partition_id)
    df = spark.range(200).selectExpr("id % 2 AS x", "id AS label")
    with (
        with_settings(spark, {TRAINING_PARTITIONS_SETTING: "2"}),
        binned_forest._cache_binned_blocks(df, ["x"], [np.array([0.5])], n_trees=1) as (
            blocks,
            _,
        ),
    ):
        block_rows = blocks.collect()
    assert (
        len({row.block for row in block_rows})
        == len({row.shard for row in block_rows})
        == 2
    )
    assert sum(np.frombuffer(row.copies, np.int64).sum() for row in block_rows) == 200
