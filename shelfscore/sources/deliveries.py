"""Raw CSV deliveries: ISO-8859-1 files with a header row, each following one feed's schema.

Records are extracted with built-in expressions, so the same code supports batch and streaming.
Malformed records retain their raw text so that the sender can fix them.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.operators.frames import stack
from shelfscore.runtime.sizing import spread
from shelfscore.sources.csv_records import parse_fields, read_records
from shelfscore.sources.records import ACCEPTED, type_records
from shelfscore.sources.schemas import FEEDS, TABLES

PAIR_FEEDS = ("rated", "unrated")

# Possessive quantifiers keep matching linear and avoid stack overflows.
_RECORD = r'((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))*+)(?:\r?\n|\z)'


class Deliveries(NamedTuple):
    """Delivered ``files`` (file_id, feed) and ``records`` (file_id, feed, record_no, record); headers are record 0."""

    files: DataFrame
    records: DataFrame

    @classmethod
    def from_table(cls, df: DataFrame) -> Deliveries:
        """Load deliveries from a table or stream with one (file_id, feed, content) row per file."""
        records = F.regexp_extract_all(
            F.decode("content", "ISO-8859-1"), F.lit(_RECORD), 1
        )
        records_df = df.select(
            "file_id",
            "feed",
            F.posexplode(F.array_remove(records, "")).alias("record_no", "record"),
        )
        return cls(df.select("file_id", "feed"), records_df)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Mapping[str, str]) -> Deliveries:
        """Load each feed from a file, directory or glob. Files of any size are split; file ids are path hashes."""
        file_id = F.xxhash64("_metadata.file_path").alias("file_id")
        file_dfs = {
            feed: spark.read.format("binaryFile").load(path).select(file_id)
            for feed, path in paths.items()
        }
        record_dfs = {feed: read_records(spark, path) for feed, path in paths.items()}
        return cls(
            stack("feed", file_dfs).select("file_id", "feed"),
            stack("feed", record_dfs).select("file_id", "feed", "record_no", "record"),
        )

    def parse(self, *feeds: str, pad: bool = False) -> DataFrame:
        """Parse all records of ``feeds`` into typed columns and a status in a single scan; see ``type_records``."""
        records_df = self.records.filter(
            F.col("feed").isin(*feeds) & (F.col("record_no") > 0)
        )
        # Repartition by record rather than by file to avoid skew from one large file.
        parsed_df = spread(records_df, "file_id", "record_no").withColumn(
            "fields", parse_fields("record")
        )
        return type_records(
            parsed_df,
            {feed: TABLES[FEEDS[feed]] for feed in feeds},
            needs_key=True,
            pad=pad,
        )

    def accepted(self, *feeds: str) -> DataFrame:
        """Return the valid records of ``feeds`` with their file_id and feed; columns absent from a feed are null."""
        return (
            self.parse(*feeds)
            .filter(F.col("status") == ACCEPTED)
            .drop("record_no", "record", "status")
        )
