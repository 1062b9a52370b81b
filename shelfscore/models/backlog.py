"""Resumable batch scoring of a large backlog, one partition at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.models.relevance import RelevanceModel
from shelfscore.runtime import files
from shelfscore.runtime.scratch import temporary_scratch
from shelfscore.sources.stored import AppendTable


class ScoringRun:
    """A scoring run that persists all its state in ``run_dir``, so any later process can resume it.

    Planning snapshots the inputs: the prepared catalog and the raw pairs, the latter partitioned by ``portion``.
    All expensive work, from the join to forest inference, runs one partition at a time. Each partition's
    results are a single commit to ``scores``, and those commits track progress.
    """

    def __init__(self, model: RelevanceModel, run_dir: str):
        def open_table(name: str, schema: str, *partition_by: str) -> AppendTable:
            return AppendTable(
                model.forest.spark, files.join(run_dir, name), schema, partition_by
            )

        self.model = model
        self.catalog = open_table(
            "catalog",
            "field string, product_uid bigint, words array<string>, brand_vec array<double>",
        )
        self.backlog = open_table(
            "backlog",
            "id bigint, product_uid bigint, product_title string, search_term string, portion int",
            "portion",
        )
        self.scores = open_table(
            "scores", "id bigint, title_match int, prediction double, attempt int"
        )

    def is_planned(self) -> bool:
        return self.backlog.has_commit(0)

    def plan(
        self,
        pairs: DataFrame,
        descriptions: DataFrame,
        attributes: DataFrame,
        num_partitions: int,
    ) -> None:
        self.catalog.commit(self.model.prepare_catalog(descriptions, attributes), 0)
        self.backlog.commit(
            pairs.withColumn(
                "portion", F.pmod(F.xxhash64("id"), F.lit(num_partitions))
            ),
            0,
        )

    def unfinished(self) -> list[int]:
        partitions = [
            row.portion
            for row in self.backlog.read().select("portion").distinct().collect()
        ]
        return sorted(
            partition
            for partition in partitions
            if not self.scores.has_commit(partition)
        )

    def advance(self, stop_after: int | None = None) -> None:
        """Score the pending partitions, or only the first ``stop_after`` of them, under the next attempt number."""
        attempt = (self.scores.read().agg(F.max("attempt")).first()[0] or 0) + 1
        pairs = self.backlog.read()
        catalog = self.catalog.read()
        for partition in self.unfinished()[:stop_after]:
            with temporary_scratch(pairs.sparkSession):
                scored = self.model.score(
                    pairs.filter(F.col("portion") == partition), catalog
                )
                self.scores.commit(
                    scored.withColumn("attempt", F.lit(attempt)), partition
                )
