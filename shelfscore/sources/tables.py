"""Locate and load the input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from shelfscore.operators.frames import stack
from shelfscore.runtime import files
from shelfscore.runtime.scratch import materialize
from shelfscore.sources.csv_files import read_input_csv
from shelfscore.sources.deliveries import Deliveries
from shelfscore.sources.schemas import FEEDS, TABLES, check_schema

# Candidate CSV names for each table. Each may be a file or a directory of files.
CSV_NAMES = {
    "rated_pairs": ("rated_pairs.csv", "train.csv"),
    "unrated_pairs": ("unrated_pairs.csv", "test.csv"),
    "product_descriptions": ("product_descriptions.csv",),
    "product_attributes": ("product_attributes.csv", "attributes.csv"),
}

# Stop words are embedded in the query plan as a literal set, so their count is capped.
MAX_STOP_WORDS = 10_000


class Tables:
    """Loads each table from ``<name>.parquet`` or, for the pair and catalog tables, from ISO-8859-1 CSV.

    The directories are searched in order. Tables are loaded lazily, and their schemas are validated
    on first use. CSV input is parsed once and materialized.
    """

    def __init__(self, spark: SparkSession, *data_dirs: str):
        self.spark = spark
        self.data_dirs = [str(data_dir) for data_dir in data_dirs]

    def read(self, table: str) -> DataFrame:
        path = self._find(f"{table}.parquet", *CSV_NAMES.get(table, ()))
        if path is None:
            raise FileNotFoundError(
                f"there is no table {table} in {', '.join(self.data_dirs)}"
            )
        if path.endswith(".csv"):
            return materialize(read_input_csv(self.spark, path, TABLES[table]), table)
        return check_schema(self.spark.read.parquet(path), table)

    def stream(self, table: str, batch_bytes: int = 64 << 30) -> DataFrame:
        """Stream the table's existing and newly added Parquet files from the first data directory."""
        reader = self.spark.readStream.schema(TABLES[table]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # A glob pattern allows the source to be either a single file or a directory.
        return reader.parquet(files.join(self.data_dirs[0], f"{table}.{{parquet}}"))

    @cached_property
    def rated(self) -> DataFrame:
        return self.read("rated_pairs")

    @cached_property
    def judged(self) -> DataFrame:
        """The rated pairs whose rating is not null."""
        return self.rated.filter("relevance IS NOT NULL")

    @cached_property
    def unrated(self) -> DataFrame:
        return self.read("unrated_pairs")

    @cached_property
    def pairs(self) -> DataFrame:
        """The union of both pair tables, tagged by ``source``. Unrated pairs have a null relevance."""
        return stack("source", {"rated": self.rated, "unrated": self.unrated})

    @cached_property
    def descriptions(self) -> DataFrame:
        return self.read("product_descriptions")

    @cached_property
    def attributes(self) -> DataFrame:
        return self.read("product_attributes")

    @cached_property
    def deliveries(self) -> Deliveries:
        """Deliveries from the ``input_files`` table, else ``input_files/<feed>/*.csv``, else each table's CSV."""
        if not self._find("input_files.parquet"):
            feed_dirs = {feed: self._find(f"input_files/{feed}") for feed in FEEDS}
            feed_globs = {
                feed: files.join(path, "*.csv")
                for feed, path in feed_dirs.items()
                if self._has_csv(path)
            }
            csv_paths = {
                feed: csv_path
                for feed, table in FEEDS.items()
                if (csv_path := self._find(*CSV_NAMES[table]))
            }
            if feed_globs or csv_paths:
                return Deliveries.from_paths(self.spark, feed_globs or csv_paths)
        return Deliveries.from_table(self.read("input_files"))

    @cached_property
    def search_results(self) -> DataFrame:
        return self.read("search_results")

    @cached_property
    def attribute_changes(self) -> DataFrame:
        return self.read("attribute_changes")

    @cached_property
    def word_vectors(self) -> DataFrame:
        return self.read("word_vectors")

    @cached_property
    def stop_words(self) -> list[str]:
        """The words in the ``stop_words`` table, or Spark's default English list if the table is missing."""
        if not self._find("stop_words.parquet"):
            return sorted(StopWordsRemover.loadDefaultStopWords("english"))
        rows = self.read("stop_words").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"stop_words lists more than {MAX_STOP_WORDS} words")
        return sorted(row.word for row in rows)

    def _find(self, *names: str) -> str | None:
        paths = (
            files.join(data_dir, name) for data_dir in self.data_dirs for name in names
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def _has_csv(self, directory: str | None) -> bool:
        return bool(directory) and any(
            name.endswith(".csv") for name in files.list_names(self.spark, directory)
        )
