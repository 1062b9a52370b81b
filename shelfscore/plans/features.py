"""Feature tables with exactly one row per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscore.operators import query_analysis, text_scores
from shelfscore.operators.features import (
    FEATURES,
    assemble_features,
    catalog_texts,
    embed_pairs,
    match_features,
    pair_features,
)
from shelfscore.operators.lexicon import Lexicon, VectorSpace
from shelfscore.runtime import files
from shelfscore.runtime.scratch import output_folder
from shelfscore.sources.outputs import write_table
from shelfscore.sources.tables import Tables


def model_features(
    tables: Tables, pairs: DataFrame, space: VectorSpace | None = None
) -> DataFrame:
    """Compute the eight features for ``pairs`` and rename ``relevance`` to ``label``.

    Uses the supplied word vectors unless ``space`` is given.
    """
    space = space or VectorSpace.shared(Lexicon(tables.word_vectors))
    catalog = catalog_texts(
        tables.descriptions, tables.attributes, tables.stop_words, space
    )
    return pair_features(pairs, catalog, space).withColumnRenamed("relevance", "label")


def clean_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four word-match features with one row per pair and no empty or placeholder tokens."""
    tables = Tables(spark, data_dir)
    return match_features(
        tables.pairs,
        catalog_texts(tables.descriptions, tables.attributes, tables.stop_words),
    )


def embed_pair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each pair's query, title and brand by averaging the supplied word vectors."""
    tables = Tables(spark, data_dir)
    embedded = embed_pairs(
        tables.pairs,
        tables.attributes,
        VectorSpace.shared(Lexicon(tables.word_vectors)),
    )
    return embedded.drop("relevance")


def pair_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each pair's label and eight-dimensional feature vector to ``pair_features`` for downstream models."""
    tables = Tables(spark, data_dir)
    vectors = model_features(tables, tables.pairs).select(
        "source", "id", "label", *FEATURES, assemble_features()
    )
    return write_table(
        vectors, files.join(output_folder(spark, output_dir), "pair_features")
    )


def closest_word_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect near-synonyms by max cosine similarity and min distance between differing query and title words."""
    tables = Tables(spark, data_dir)
    return text_scores.closest_words(tables.pairs, tables.word_vectors)


def attribute_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each query against its product's color, material and other attributes."""
    tables = Tables(spark, data_dir)
    return text_scores.attribute_matches(tables.pairs, tables.attributes)


def tfidf_title_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute query-title TF-IDF cosine similarity, which upweights rare words and normalizes for title length."""
    return text_scores.tfidf_similarity(Tables(spark, data_dir).pairs)


def bm25_description_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's query-description BM25 score, which normalizes for description length."""
    tables = Tables(spark, data_dir)
    return text_scores.bm25_scores(tables.pairs, tables.descriptions, tables.stop_words)


def query_brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog brand mentioned in each query, and whether it matches the paired product's brand."""
    tables = Tables(spark, data_dir)
    return query_analysis.find_brand_mentions(tables.pairs, tables.attributes)


def measure_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the sizes in each pair's query match those in the product's title and attributes."""
    tables = Tables(spark, data_dir)
    return query_analysis.size_matches(tables.pairs, tables.attributes)
