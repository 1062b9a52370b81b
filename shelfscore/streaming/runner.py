"""Shared streaming helpers for deduplication and exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.kernels import first_of_each
from shelfscore.runtime import files
from shelfscore.runtime.scratch import materialize, temporary_scratch
from shelfscore.runtime.session import with_settings
from shelfscore.sources.stored import AppendTable

# State keys are never evicted, so keep state on disk in RocksDB unless the session configures its own state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = Lock()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys``, or by all columns if none are given, emitting each row on first arrival.

    The state stores only the keys, or a 256-bit digest of the row. There is no watermark, so duplicates are
    dropped however late they arrive. Spark does not deduplicate map-side before a streaming shuffle, so that is
    done here to prevent a heavily duplicated row from skewing a single task.
    """
    if not keys:
        digest = F.unhex(F.sha2(F.to_json(F.struct(*stream.columns)), 256))
        return deduplicate_stream(stream.withColumn("_digest", digest), "_digest").drop(
            "_digest"
        )
    return stream.mapInArrow(
        partial(first_of_each, keys=list(keys)), stream.schema
    ).dropDuplicates(list(keys))


def commit_micro_batches(
    stream: DataFrame,
    table: AppendTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    every: str | None = None,
) -> None:
    """Commit each micro-batch to ``table`` under its batch ID, applying ``transform`` first if given.

    The checkpoint is stored in the table's directory. A batch replayed after a restart writes nothing
    if it was already committed. With a trigger interval ``every``, such as '1 minute', this blocks until
    the stream is stopped. Otherwise it returns once all available data has been processed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits streaming state as the batch is computed, so evaluate every batch exactly once, even on replay.
        if table.has_commit(batch_id):
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_scratch(batch_df.sparkSession):
            table.commit(
                transform(materialize(batch_df, "batch")) if transform else batch_df,
                batch_id,
            )

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", files.join(table.path, "_progress")
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    # A streaming query copies the session configuration when it starts.
    with _start_lock, with_settings(
        spark,
        {key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()},
    ):
        query = triggered_writer.foreachBatch(write_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
