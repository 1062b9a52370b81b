"""Individual steps of the relevance job, each run standalone on the full tables.

They expose intermediate results, which helps when debugging an unexpected feature value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions import text, vectors
from shelfscore.models.word2vec import fit_per_field_space
from shelfscore.operators import catalog, classic, features, frames
from shelfscore.operators.lexicon import VECTOR_SIZE
from shelfscore.plans.classic import (
    field_sentences,
    lexical_features,
    tokenize_with_catalog,
)
from shelfscore.plans.features import embed_pair_text
from shelfscore.runtime import files
from shelfscore.runtime.scratch import materialize, output_folder
from shelfscore.runtime.sizing import spread
from shelfscore.sources.csv_files import read_csv, write_csv
from shelfscore.sources.schemas import FEEDS
from shelfscore.sources.tables import Tables


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the unrated pairs for raters to ``unrated_pairs`` as CSV with a header, and read them back."""
    unrated_df = Tables(spark, data_dir).unrated
    path = files.join(output_folder(spark, output_dir), "unrated_pairs")
    write_csv(unrated_df, path, single_file)
    return read_csv(spark, path, unrated_df.schema)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four input tables."""
    tables = Tables(spark, data_dir)
    counts = {
        table: tables.read(table).agg(F.count("*").alias("n_rows"))
        for table in FEEDS.values()
    }
    return frames.stack("table_name", counts)


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop attribute rows in which every column is null."""
    return frames.drop_blank_rows(Tables(spark, data_dir).attributes)


def select_attribute(
    spark: SparkSession, data_dir: str, name: str = catalog.BRAND_ATTRIBUTE
) -> DataFrame:
    """Return the product and value of each row for the given attribute (brand by default)."""
    return catalog.select_attribute(Tables(spark, data_dir).attributes, name)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, search term, product and rating of each rated pair."""
    return Tables(spark, data_dir).rated.select(
        "id", "search_term", "product_uid", F.col("relevance").alias("rating")
    )


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the training label to the rated pairs."""
    return frames.derive_label(Tables(spark, data_dir).rated)


def join_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join pairs to product descriptions, producing one row per pair and description."""
    tables = Tables(spark, data_dir)
    return classic.join_descriptions(
        tables.pairs.select("source", "id", "product_uid"), tables.descriptions
    )


def join_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join pairs to product brands, producing one row per pair and brand row."""
    tables = Tables(spark, data_dir)
    return classic.join_brand(
        tables.pairs.select("source", "id", "product_uid"), tables.attributes
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pairs to product brands and fill missing brands with a placeholder."""
    return join_brand(spark, data_dir).fillna({"brand": classic.MISSING_BRAND})


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each search term into both tokens (which may be empty) and words."""
    pairs_df = spread(Tables(spark, data_dir).pairs, "id")
    return pairs_df.select(
        "source",
        "id",
        text.tokenize("search_term").alias("tokens"),
        text.words("search_term").alias("words"),
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each search term."""
    return Tables(spark, data_dir).pairs.select(
        "source", "id", text.word_count("search_term").alias("query_length")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description and remove stop words."""
    tables = Tables(spark, data_dir)
    filtered_tokens = text.remove_stop_words(
        text.tokenize("product_description"), tables.stop_words
    )
    return spread(tables.descriptions).select(
        "product_uid", filtered_tokens.alias("tokens")
    )


def match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair's query tokens against its title tokens."""
    score = text.match_score(
        text.tokenize("search_term"), text.tokenize("product_title")
    )
    return spread(Tables(spark, data_dir).pairs, "id").select(
        "source", "id", score.alias("title_match")
    )


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each pair's query and title vectors; null if either is a zero vector."""
    cosine = vectors.cosine_similarity("query_vec", "title_vec", VECTOR_SIZE)
    return embed_pair_text(spark, data_dir).select(
        "source", "id", cosine.alias("cosine")
    )


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance between each pair's query and title vectors."""
    distance = vectors.euclidean_distance("query_vec", "title_vec", VECTOR_SIZE)
    return embed_pair_text(spark, data_dir).select(
        "source", "id", distance.alias("distance")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the four classic lexical features of each enriched pair into a feature vector."""
    return lexical_features(spark, data_dir).select(
        "source", "id", features.assemble_features(features.MATCH_FEATURES)
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each enriched pair's query, title and brand using word vectors trained on the rated pairs."""
    tables = Tables(spark, data_dir)
    tokens_df = materialize(
        tokenize_with_catalog(tables, tables.pairs).drop("description_tokens"), "tokens"
    )
    space = fit_per_field_space(
        field_sentences(tokens_df.filter(F.col("source") == "rated"))
    )
    return classic.with_text_vectors(tokens_df, space).select(
        "source", "id", "query_vec", "title_vec", "brand_vec"
    )
