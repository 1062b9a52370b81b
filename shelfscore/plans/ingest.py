"""Ingestion jobs that load raw CSV feed files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.operators.frames import union_all
from shelfscore.runtime import files
from shelfscore.runtime.scratch import delete_materialized, materialize, output_folder
from shelfscore.runtime.session import map_in_parallel
from shelfscore.sources.deliveries import PAIR_FEEDS, Deliveries
from shelfscore.sources.outputs import write_table
from shelfscore.sources.records import ACCEPTED, BAD_NUMBER, STATUSES, WRONG_WIDTH
from shelfscore.sources.schemas import FEEDS, TABLES
from shelfscore.sources.tables import Tables


def load_feeds(deliveries: Deliveries, folder: str, *feeds: str) -> list[DataFrame]:
    """Write each feed's accepted records under its table name, so ``folder`` can be used as a data directory."""

    def load_feed(feed: str) -> DataFrame:
        return write_table(
            deliveries.accepted(feed), files.join(folder, f"{FEEDS[feed]}.parquet")
        )

    return map_in_parallel(deliveries.files.sparkSession, load_feed, feeds)


def ingest_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load rated and unrated pair files into separate typed tables, dropping malformed records."""
    return union_all(
        load_feeds(
            Tables(spark, data_dir).deliveries,
            output_folder(spark, output_dir),
            *PAIR_FEEDS,
        )
    )


def ingest_description_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load multi-line product description files into a typed table, dropping malformed records."""
    (descriptions,) = load_feeds(
        Tables(spark, data_dir).deliveries,
        output_folder(spark, output_dir),
        "descriptions",
    )
    return descriptions.drop("feed")


def ingest_attribute_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load product attribute files into a typed table, dropping blank and malformed records."""
    (attributes,) = load_feeds(
        Tables(spark, data_dir).deliveries,
        output_folder(spark, output_dir),
        "attributes",
    )
    return attributes.drop("feed")


def ingest_file_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each file's record counts by status, and write malformed records to ``quarantine`` for repair."""
    deliveries = Tables(spark, data_dir).deliveries
    status = F.col("status")
    is_malformed = status.isin(WRONG_WIDTH, BAD_NUMBER)
    malformed_record = F.when(is_malformed, F.struct("record_no", "record")).alias(
        "fault"
    )
    records = deliveries.parse(*FEEDS).select("file_id", "status", malformed_record)
    # Materialize so that files are parsed once. Malformed records keep their raw text; the rest are only counted.
    outcomes = materialize(
        records.groupBy("file_id", "status", "fault").count(), "record-outcomes"
    )

    feed_files = deliveries.files.filter(F.col("feed").isin(*FEEDS))
    quarantined = outcomes.filter(is_malformed).select(
        "file_id", status.alias("reason"), "fault.*"
    )
    write_table(quarantined, files.join(output_folder(spark, output_dir), "quarantine"))

    counts = outcomes.groupBy("file_id").agg(
        F.sum("count").alias("n_records"),
        *[
            F.sum(F.when(status == name, F.col("count"))).alias(f"n_{name}")
            for name in STATUSES
        ],
    )
    return feed_files.join(counts, "file_id", "left").fillna(0)


def load_ragged_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four feeds into typed tables, padding short records with nulls instead of dropping them.

    ``n_padded`` is the number of padded fields. Records with too many fields or an unparseable number are written
    to ``quarantine`` with their file ID and rejection reason.
    """
    folder = output_folder(spark, output_dir)
    status = F.col("status")
    is_malformed = status.isin(WRONG_WIDTH, BAD_NUMBER)
    parsed = Tables(spark, data_dir).deliveries.parse(*FEEDS, pad=True)
    records = materialize(
        parsed.withColumn("record", F.when(is_malformed, F.col("record"))), "records"
    )
    quarantined = records.filter(is_malformed).select(
        "file_id", "feed", status.alias("reason"), "record_no", "record"
    )
    write_table(quarantined, files.join(folder, "quarantine"))

    def load_feed(feed: str) -> DataFrame:
        accepted = records.filter((F.col("feed") == feed) & (status == ACCEPTED))
        columns = ["file_id", "feed", *TABLES[FEEDS[feed]].names, "n_padded"]
        return write_table(
            accepted.select(*columns), files.join(folder, f"{FEEDS[feed]}.parquet")
        )

    loaded = union_all(map_in_parallel(spark, load_feed, FEEDS))
    delete_materialized(records)
    return loaded.select(*parsed.drop("record_no", "record", "status").columns)
