"""The classic features, computed from raw text and catalog rows without cleaning or deduplication.

Joins fan out each pair across its product's description and brand rows, extra whitespace produces
empty tokens, and missing text is filled with a placeholder that is matched like any other token.
``features`` computes the same eight features without those quirks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.text import (
    match_score,
    remove_stop_words,
    tokenize,
    word_count,
)
from shelfscore.operators.catalog import drop_null_product_uids, select_attribute
from shelfscore.operators.features import vector_similarity_columns
from shelfscore.operators.frames import with_columns_computed_once
from shelfscore.operators.joins import skew_join
from shelfscore.operators.kernels import vector_features
from shelfscore.operators.lexicon import LearnedLexicon, VectorSpace
from shelfscore.operators.matching import token_match_score
from shelfscore.runtime.sizing import spread, will_broadcast

# Placeholder tokens for null or missing text, and for products with no brand row.
MISSING_TEXT = "nan"
MISSING_BRAND = "empty"

EMBEDDED_FIELDS = ("query", "title", "brand")


def join_descriptions(pairs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Left-join descriptions, giving one row per pair and matching description row; null if there is no match."""
    return skew_join(pairs, descriptions, "product_uid").select(
        *pairs.columns, "product_description"
    )


def join_brand(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join brands, giving one row per pair and matching brand row; null if there is no match."""
    return skew_join(pairs, _select_brand_rows(attributes), "product_uid").select(
        *pairs.columns, "brand"
    )


def enrich_pairs(
    pairs: DataFrame, descriptions: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Add product_description, brand and query_length."""
    return _join_catalog(pairs, descriptions, _select_brand_rows(attributes)).select(
        *pairs.columns,
        F.coalesce("product_description", F.lit(MISSING_TEXT)).alias(
            "product_description"
        ),
        F.coalesce("brand", F.lit(MISSING_BRAND)).alias("brand"),
        word_count("search_term").alias("query_length"),
    )


def tokenize_pairs(
    pairs: DataFrame,
    descriptions: DataFrame,
    attributes: DataFrame,
    stop_words: Sequence[str],
) -> DataFrame:
    """Return the same rows as ``enrich_pairs``, with the four text columns replaced by token arrays.

    Catalog text is tokenized before the join: once per product, not once per pair.
    """
    description_text = F.coalesce("product_description", F.lit(MISSING_TEXT))
    description_tokens_df = spread(descriptions).select(
        "product_uid",
        remove_stop_words(tokenize(description_text), stop_words).alias(
            "description_tokens"
        ),
    )
    brand_tokens_df = _select_brand_rows(attributes).select(
        "product_uid", tokenize("brand").alias("brand_tokens")
    )
    default_description_tokens = [] if MISSING_TEXT in stop_words else [MISSING_TEXT]
    return _join_catalog(pairs, description_tokens_df, brand_tokens_df).select(
        *[
            name
            for name in pairs.columns
            if name not in ("search_term", "product_title")
        ],
        word_count("search_term").alias("query_length"),
        tokenize("search_term").alias("query_tokens"),
        tokenize("product_title").alias("title_tokens"),
        F.coalesce("brand_tokens", F.lit([MISSING_BRAND])).alias("brand_tokens"),
        F.coalesce("description_tokens", F.lit(default_description_tokens)).alias(
            "description_tokens"
        ),
    )


def with_match_scores(tokenized_df: DataFrame, in_batches: bool = False) -> DataFrame:
    """Add the three match scores and drop the description tokens, which are not needed downstream.

    ``in_batches`` computes the same scores faster on large inputs, but starts Python workers.
    """
    score_fn = token_match_score if in_batches else match_score
    score_cols = {
        f"{field}_match": score_fn("query_tokens", f"{field}_tokens")
        for field in ("title", "brand", "description")
    }
    return with_columns_computed_once(tokenized_df, **score_cols).drop(
        "description_tokens"
    )


def with_text_vectors(tokenized_df: DataFrame, space: VectorSpace) -> DataFrame:
    """Add query_vec, title_vec and brand_vec."""
    return space.embed(
        tokenized_df, **{field: f"{field}_tokens" for field in EMBEDDED_FIELDS}
    )


def with_vector_features(tokenized_df: DataFrame, space: VectorSpace) -> DataFrame:
    """Replace the query, title and brand tokens with query-title and query-brand distances and cosine similarities."""
    if (
        not all(isinstance(lexicon, LearnedLexicon) for lexicon in space.lexicons)
        and space.is_comparable_in_workers
    ):
        features_df = tokenized_df.withColumn(
            "_closeness", _vector_features_struct(space)
        )
        features_df = features_df.select(*tokenized_df.columns, "_closeness.*")
    else:
        features_df = with_text_vectors(tokenized_df, space).withColumns(
            vector_similarity_columns("title", space.size)
            | vector_similarity_columns("brand", space.size)
        )
    return features_df.drop(
        *[
            f"{field}_{suffix}"
            for field in EMBEDDED_FIELDS
            for suffix in ("tokens", "vec")
        ]
    )


def _vector_features_struct(space: VectorSpace) -> Column:
    """Build the vector feature struct in one UDF, so that embeddings averaged in Python never leave the worker."""
    embed_fns = [lexicon.averager() for lexicon in space.lexicons]

    def compute_features(query: pa.Array, title: pa.Array, brand: pa.Array) -> pa.Array:
        vectors = [
            embed_fn(tokens)
            for embed_fn, tokens in zip(embed_fns, (query, title, brand))
        ]
        return pa.record_batch(vector_features(*vectors)).to_struct_array()

    schema = "title_distance double, title_cosine double, brand_distance double, brand_cosine double"
    return F.arrow_udf(compute_features, schema)(
        *[f"{field}_tokens" for field in EMBEDDED_FIELDS]
    )


def _select_brand_rows(attributes: DataFrame) -> DataFrame:
    brands_df = drop_null_product_uids(select_attribute(attributes))
    return brands_df.select(
        "product_uid", F.coalesce("value", F.lit(MISSING_TEXT)).alias("brand")
    )


def _join_catalog(
    pairs: DataFrame, descriptions: DataFrame, brands: DataFrame
) -> DataFrame:
    """Left-join descriptions and brands, shuffling the much larger ``pairs`` at most once."""
    if will_broadcast(brands):
        joined_df = skew_join(
            spread(pairs), descriptions, "product_uid", left_keys=pairs
        )
        return joined_df.join(brands, "product_uid", "left")
    catalog_df = skew_join(descriptions, brands, "product_uid", "full")
    return skew_join(spread(pairs), catalog_df, "product_uid", left_keys=pairs)
