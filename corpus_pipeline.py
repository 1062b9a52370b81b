"""Build a training mix from raw documents in five stages, each consuming the full output of the previous one.

Every stage takes a session, the documents and the data directory with the ``labels`` and ``benchmark`` tables.
All but the last preserve the input columns. See each operator's docstring for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.llm import decontamination, jaccard_join, line_dedup, mixing
from shelfscore.llm.queries import SOURCE_WEIGHTS, read_table, toxicity_model
from shelfscore.llm.steps import store
from shelfscore.runtime.scratch import delete_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data. Null and empty texts are kept."""
    return toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each shared line only in its first document.

    No rows are dropped, and rows with no lines removed are unchanged. If present, ``n_chars`` is recomputed
    for the shortened texts.
    """
    updated_document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_document = updated_document.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("n_dropped") > 0, updated_document).otherwise(
        F.col("document")
    )
    return line_dedup.drop_repeated_lines(docs).select(F.inline(F.array(document)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest doc_id per near-duplicate cluster. Texts without words are not clustered."""
    return jaccard_join.deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample by source weight and return one row per copy, numbered in ``copy``. Texts without words are excluded."""
    return mixing.repeat_documents(
        docs, mixing.mix_sources(docs, mixing.repeating_weights(SOURCE_WEIGHTS))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = store(stage(spark, docs, sf_dir), name)
        delete_materialized(docs)
        docs = stage_output
    return docs
