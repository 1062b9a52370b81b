"""Query and catalog vocabulary analysis: word counts, typos, unmatched words and synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.text import remove_stop_words, words
from shelfscore.models.word2vec import fit_word_vectors
from shelfscore.operators.catalog import select_attribute
from shelfscore.operators.features import catalog_texts
from shelfscore.operators.frames import reindex_by_key, stack, top_k, with_pair_words
from shelfscore.operators.joins import skew_join
from shelfscore.operators.neighbours import nearest_neighbours
from shelfscore.operators.query_analysis import suggest_spelling_corrections
from shelfscore.operators.sketches import vocabulary_sizes
from shelfscore.runtime import files
from shelfscore.runtime.scratch import materialize, output_folder
from shelfscore.runtime.sizing import spread
from shelfscore.sources.outputs import write_table
from shelfscore.sources.tables import Tables

TEXT_FIELDS = ("query", "title", "description", "brand")


def _field_texts(tables: Tables) -> DataFrame:
    """Return (field, text) for each non-null value of the four text fields, including duplicates."""
    texts_by_field = {
        "query": tables.pairs.selectExpr("search_term AS text"),
        "title": tables.pairs.selectExpr("product_title AS text"),
        "description": tables.descriptions.selectExpr("product_description AS text"),
        "brand": select_attribute(tables.attributes).selectExpr("value AS text"),
    }
    return spread(stack("field", texts_by_field).dropna())


def vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per text field, flagging stop words and words with a supplied vector."""
    tables = Tables(spark, data_dir)
    # Compute term and document frequency in one pass: each row emits all its words, then its distinct words.
    exploded_words = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "at", "word"
    )
    is_occurrence = F.col("at") < F.size("words")
    counts_df = (
        _field_texts(tables)
        .withColumn("words", words("text"))
        .select("*", exploded_words)
        .groupBy("field", "word")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("n_rows"),
        )
    )
    return counts_df.join(
        tables.word_vectors.selectExpr("word", "true AS listed"), "word", "left"
    ).select(
        *counts_df.columns,
        F.col("word").isin(tables.stop_words).alias("is_stop_word"),
        F.isnotnull("listed").alias("has_vector"),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and text counts per field, to size a word-vector model before fitting it."""
    sizes_df = vocabulary_sizes(_field_texts(Tables(spark, data_dir)))
    return reindex_by_key(sizes_df, "field", [*TEXT_FIELDS, "all"]).fillna(0)


def query_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections from the catalog for query words not found in any title or description."""
    tables = Tables(spark, data_dir)
    return suggest_spelling_corrections(tables.pairs, tables.descriptions)


def unmatched_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query words missing from the paired product's text; high relevance without a match suggests a synonym."""
    tables = Tables(spark, data_dir)
    rated_df = spread(tables.judged, "id").withColumn(
        "title_words", words("product_title")
    )
    word = F.col("word")
    query_words = remove_stop_words(
        F.array_distinct(words("search_term")), tables.stop_words
    )
    # Pre-aggregate so a product's texts are searched at most twice per word, regardless of its pair count.
    product_words_df = (
        rated_df.withColumn("word", F.explode(query_words))
        .groupBy(
            "product_uid",
            "word",
            F.array_contains("title_words", word).alias("in_title"),
        )
        .agg(F.count("*").alias("n"), F.sum("relevance").alias("total"))
    )
    product_words_df = materialize(product_words_df, "asked-words")
    texts_df = catalog_texts(tables.descriptions, tables.attributes, tables.stop_words)
    match_results_df = (
        skew_join(product_words_df, texts_df, "product_uid")
        .groupBy(*product_words_df.columns)
        .agg(
            (F.count_if(F.col("in_title") | F.array_contains("words", word)) > 0).alias(
                "matched"
            )
        )
    )
    conditions = {"unmatched": ~F.col("matched"), "matched": F.col("matched")}
    counts = {
        kind: F.sum(F.when(cond, F.col("n")).otherwise(0))
        for kind, cond in conditions.items()
    }
    means = {
        kind: F.try_divide(F.sum(F.when(cond, F.col("total"))), counts[kind])
        for kind, cond in conditions.items()
    }
    word_stats_df = match_results_df.groupBy("word").agg(
        *[count.alias(f"n_{kind}") for kind, count in counts.items()],
        *[mean.alias(f"{kind}_relevance") for kind, mean in means.items()],
    )
    return word_stats_df.filter("n_unmatched > 0")


def learned_related_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    min_uses: int = 5,
) -> DataFrame:
    """Train and save ``word_vectors`` from queries and titles, and return each query word's nearest title words."""
    pairs_df = with_pair_words(spread(Tables(spark, data_dir).pairs, "source", "id"))
    tokenized_df = materialize(
        pairs_df.select("id", "query_words", "title_words"), "sentences"
    )
    vectors_df = write_table(
        fit_word_vectors(
            tokenized_df.select(
                "id", F.concat("query_words", "title_words").alias("words")
            )
        ),
        files.join(output_folder(spark, output_dir), "word_vectors"),
    )

    def get_frequent_words(field: str, alias: str) -> DataFrame:
        counts_df = (
            tokenized_df.select(F.explode(field).alias("word")).groupBy("word").count()
        )
        frequent_df = vectors_df.join(
            counts_df.filter(F.col("count") >= min_uses), "word", "semi"
        )
        return frequent_df.selectExpr(f"word AS {alias}", "embedding AS vector")

    # Fetch k + 1 neighbours, because a word that also appears in titles is its own nearest neighbour.
    knn_df = nearest_neighbours(
        get_frequent_words("query_words", "seeker"),
        get_frequent_words("title_words", "item"),
        k + 1,
    )
    related_df = top_k(knn_df.filter("seeker <> item"), ["seeker"], ["place"], k)
    return related_df.selectExpr(
        "seeker AS word", "place", "item AS related_word", "cosine"
    )
