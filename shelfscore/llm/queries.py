"""Jobs that run each corpus operator on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.llm import (
    chat,
    decontamination,
    html_text,
    jaccard_join,
    katz,
    line_dedup,
    mixing,
    multi_index,
    personal_data,
    toxicity,
)
from shelfscore.llm.columns import is_held_out
from shelfscore.runtime import files

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 50

# One in N documents is held out so that each model is evaluated on unseen text.
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of every 50th embedding among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return multi_index.find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document. The digest covers only the well-formed seed spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_seeds(kind: str) -> Column:
        return (
            F.size(F.filter(seed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span["is_seed"])
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).spans.select(
        "doc_id",
        *map(count_seeds, personal_data.PII_KINDS),
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return each document's line counts and remaining-text digest."""
    deduplicated = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count in a corpus-sized mix, with sources weighted 5, 2, 1."""
    mix = mixing.mix_sources(
        read_table(spark, data_dir, "documents"),
        mixing.repeating_weights(SOURCE_WEIGHTS),
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"), TOXICITY_FOLDS)
    )
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    held_out = is_held_out(F.col("doc_id"), TOXICITY_FOLDS).alias("held_out")
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item IDs."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("spans.item_id")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz model trained on the documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"), LANGUAGE_MODEL_FOLDS)
    model = katz.fit_katz(docs.filter(~held_out))
    train_tokens = (
        F.lit(model.discounts.train_tokens).cast("long").alias("train_tokens")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
