"""Compute the eight model features, with exactly one row per query-product pair.

Duplicate catalog rows do not affect the result. Whitespace-only and null text produce no tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.text import match_score, overlap_score, overlaps, word_count
from shelfscore.functions.vectors import (
    cosine_similarity,
    euclidean_distance,
    fill_null_vector,
)
from shelfscore.operators.catalog import brand_words, description_words
from shelfscore.operators.frames import (
    stack,
    with_columns_computed_once,
    with_pair_words,
)
from shelfscore.operators.joins import skew_join
from shelfscore.operators.kernels import tokenize_distinct_texts, vector_features
from shelfscore.operators.lexicon import VectorSpace
from shelfscore.operators.matching import score_distinct_texts, text_match_score
from shelfscore.runtime.scratch import delete_materialized, materialize
from shelfscore.runtime.sizing import input_bytes, spread, will_broadcast

MATCH_FEATURES = ("title_match", "brand_match", "description_match", "query_length")
VECTOR_FEATURES = ("title_distance", "brand_distance", "title_cosine", "brand_cosine")
FEATURES = MATCH_FEATURES + VECTOR_FEATURES
FEATURE_SETS = {
    "lexical": MATCH_FEATURES,
    "semantic": ("title_match", *VECTOR_FEATURES),
    "all": FEATURES,
}

MATCH_FEATURES_DDL = ", ".join(f"{name} int" for name in MATCH_FEATURES)
FEATURES_DDL = ", ".join(
    [MATCH_FEATURES_DDL, *[f"{name} double" for name in VECTOR_FEATURES]]
)

# Pre-aggregating texts by product is not worth it if the pairs input is below this size or 10% of the catalog size.
LEAST_PAIR_BYTES = 4 << 20

# Skip pre-aggregation if any product's combined text would exceed this size.
MOST_GATHERED_BYTES = 64 << 10

_CATALOG_FIELDS = ("brand", "description")
_PAIR_COLUMNS = ("product_uid", "product_title", "search_term")


def assemble_features(names: Sequence[str] = FEATURES) -> Column:
    """Combine the named columns, in order, into an ``array<double>`` column called ``features``."""
    return F.array(*names).cast("array<double>").alias("features")


def vector_similarity_columns(field: str, size: int | None = None) -> dict[str, Column]:
    """Return the distance and cosine between ``query_vec`` and a field's vector. Cosine is 0 for a zero vector."""
    vector_col = f"{field}_vec"
    return {
        f"{field}_distance": euclidean_distance("query_vec", vector_col, size),
        f"{field}_cosine": F.coalesce(
            cosine_similarity("query_vec", vector_col, size), F.lit(0.0)
        ),
    }


def catalog_texts(
    descriptions: DataFrame,
    attributes: DataFrame,
    stop_words: Sequence[str],
    space: VectorSpace | None = None,
) -> DataFrame:
    """Tokenize the catalog into one (field, product_uid, words) row per distinct text.

    If ``space`` is given, brand rows also include the product's ``brand_vec``. Tokenizing here
    runs once per product instead of once per pair.
    """
    brands = brand_words(attributes)
    if space is not None:
        brands = skew_join(
            brands,
            space.brand.mean_by(brands, "product_uid", "words", "brand_vec"),
            "product_uid",
        )
    return stack(
        "field",
        {"brand": brands, "description": description_words(descriptions, stop_words)},
    )


def match_features(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the four lexical match features.

    ``pairs`` must contain product_uid, product_title and search_term. Its other columns are passed through
    and must uniquely identify each row. ``catalog`` is the output of ``catalog_texts``.
    """
    scored_pairs = _with_title_match(pairs).drop("title_words")
    joined = skew_join(
        scored_pairs,
        catalog.select("product_uid", "field", "words"),
        "product_uid",
        left_keys=pairs,
    )
    extra_aggs = {name: F.max(name) for name in ("title_match", "query_length")}
    return _sum_catalog_matches(joined, _passthrough_columns(pairs), extra_aggs).select(
        *_passthrough_columns(pairs), *MATCH_FEATURES
    )


def pair_features(
    pairs: DataFrame, catalog: DataFrame, space: VectorSpace
) -> DataFrame:
    """Compute all eight features. Inputs are as for ``match_features``; ``catalog`` must use the same ``space``.

    The join carries plain strings, which are much cheaper to shuffle than token arrays and vectors. It also
    co-locates each product's pairs, so the product's texts are tokenized once per batch instead of once per pair.
    """
    key_cols = _passthrough_columns(pairs)
    text = F.array_join("words", " ")
    field_cols = [
        F.when(F.col("field") == field, text).alias(f"_{field}")
        for field in _CATALOG_FIELDS
    ]
    texts = catalog.select("product_uid", "brand_vec", *field_cols)
    is_aggregated = False
    if is_large_input := input_bytes(pairs) >= max(
        LEAST_PAIR_BYTES, input_bytes(catalog) // 10
    ):
        texts, is_aggregated = _aggregate_texts_by_product(texts)
    # A shuffle join already redistributes the pairs, so no extra repartition is needed.
    partitioned_pairs = (
        pairs
        if is_large_input and not will_broadcast(texts)
        else spread(pairs, *key_cols)
    )
    joined = skew_join(partitioned_pairs, texts, "product_uid", left_keys=pairs).select(
        *key_cols,
        *texts.columns,
        F.lower("search_term").alias("_query"),
        F.lower("product_title").alias("_title"),
        word_count("search_term").alias("query_length"),
        F.isnotnull("brand_vec").alias("has_brand"),
    )
    features_df = (
        _compute_features_with_udf
        if space.is_comparable_in_workers
        else _compute_features_with_columns
    )(joined, space)
    return (
        features_df
        if is_aggregated
        else _aggregate_features_by_pair(features_df, key_cols)
    ).select(*key_cols, *FEATURES)


def _aggregate_texts_by_product(texts: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized ``texts`` and whether they were small enough to aggregate to one row per product.

    Match scores are sums over words, so concatenating texts in any order gives the same total. After aggregation,
    each pair joins to a single row, is scored once, and needs no shuffle after the join.
    """
    text_cols = [f"_{field}" for field in _CATALOG_FIELDS]
    unaggregated = materialize(
        texts.withColumn("_bytes", F.octet_length(F.coalesce(*text_cols)) + 1),
        "catalog-texts",
    )
    sizes = unaggregated.groupBy("product_uid").agg(F.sum("_bytes").alias("bytes"))
    if sizes.filter(F.col("bytes") > MOST_GATHERED_BYTES).count():
        return unaggregated.drop("_bytes"), False
    text_aggs = [
        F.concat_ws(" ", F.collect_list(name)).alias(name) for name in text_cols
    ]
    products = unaggregated.groupBy("product_uid").agg(
        F.first("brand_vec", ignorenulls=True).alias("brand_vec"), *text_aggs
    )
    aggregated = materialize(products, "catalog-texts")
    delete_materialized(unaggregated)
    return aggregated, True


def _aggregate_features_by_pair(
    features_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate (pair, catalog text) feature rows to one row per pair."""
    match_sums = [
        F.sum(f"{field}_match").cast("int").alias(f"{field}_match")
        for field in _CATALOG_FIELDS
    ]
    # Prefer a brand row, where all six values are correct. If the product has no brand, any row will do.
    extra_aggs = [
        F.max_by(name, "has_brand").alias(name)
        for name in ("title_match", "query_length", *VECTOR_FEATURES)
    ]
    return features_df.groupBy(*keys).agg(*match_sums, *extra_aggs)


def _compute_features_with_columns(joined: DataFrame, space: VectorSpace) -> DataFrame:
    """Add the three match scores and the vector features. Supports lexicons of any size."""
    scores = {
        f"{field}_match": text_match_score("_query", f"_{field}")
        for field in ("title", *_CATALOG_FIELDS)
    }
    return (
        space.embed_texts(
            joined.withColumns(scores).drop("_brand", "_description"),
            query="_query",
            title="_title",
        )
        .withColumn("brand_vec", fill_null_vector("brand_vec", space.size))
        .withColumns(
            vector_similarity_columns("title", space.size)
            | vector_similarity_columns("brand", space.size)
        )
    )


def _compute_features_with_udf(joined: DataFrame, space: VectorSpace) -> DataFrame:
    """Compute the same features as ``_compute_features_with_columns`` in a single Arrow UDF.

    Each text is tokenized only once, and no vectors are sent back from the Python worker.
    """
    embed_query = space.query.averager()
    embed_title = space.title.averager()
    zero_vector = [0.0] * space.size
    output_types = dict.fromkeys(MATCH_FEATURES[:3], "int") | dict.fromkeys(
        VECTOR_FEATURES, "double"
    )

    def compute_features(
        query: pa.Array,
        title: pa.Array,
        brand: pa.Array,
        description: pa.Array,
        brand_vec: pa.Array,
    ) -> pa.Array:
        (queries, query_idx), (titles, title_idx) = tokenize_distinct_texts(
            query
        ), tokenize_distinct_texts(title)
        has_brand = brand_vec.is_valid().to_numpy(zero_copy_only=False)
        brands = pa.concat_arrays([brand_vec, pa.array([zero_vector], brand_vec.type)])
        brand_idx = np.where(has_brand, np.arange(len(brand_vec)), len(brand_vec))
        vectors = (
            embed_query(queries).take(query_idx),
            embed_title(titles).take(title_idx),
            brands.take(brand_idx),
        )
        features = vector_features(*vectors) | {
            "title_match": score_distinct_texts(queries, query_idx, titles, title_idx),
            "brand_match": score_distinct_texts(
                queries, query_idx, *tokenize_distinct_texts(brand)
            ),
            "description_match": score_distinct_texts(
                queries, query_idx, *tokenize_distinct_texts(description)
            ),
        }
        return pa.record_batch(features).select(list(output_types)).to_struct_array()

    input_cols = "_query", "_title", "_brand", "_description", "brand_vec"
    features_struct = F.arrow_udf(
        compute_features, ", ".join(map(" ".join, output_types.items()))
    )(*input_cols)
    return joined.withColumn("_measured", features_struct).select("*", "_measured.*")


def embed_pairs(
    pairs: DataFrame, attributes: DataFrame, space: VectorSpace
) -> DataFrame:
    """Return the query, title and brand embeddings for each pair."""
    brands = space.brand.mean_by(
        brand_words(attributes), "product_uid", "words", "brand_vec"
    )
    joined = skew_join(spread(pairs), brands, "product_uid", left_keys=pairs)
    return _embed_query_and_title(with_pair_words(joined), space).select(
        *_passthrough_columns(pairs),
        "query_vec",
        "title_vec",
        fill_null_vector("brand_vec", space.size).alias("brand_vec"),
    )


def _passthrough_columns(pairs: DataFrame) -> list[str]:
    return [name for name in pairs.columns if name not in _PAIR_COLUMNS]


def _with_title_match(pairs: DataFrame) -> DataFrame:
    scores = {
        "title_match": match_score("query_words", "title_words"),
        "query_length": word_count("search_term"),
    }
    return with_columns_computed_once(
        with_pair_words(spread(pairs, *_passthrough_columns(pairs))), **scores
    ).drop("search_term", "product_title")


def _embed_query_and_title(rows: DataFrame, space: VectorSpace) -> DataFrame:
    return space.embed(rows, query="query_words", title="title_words")


def _sum_catalog_matches(
    joined: DataFrame, keys: Sequence[str], extra_aggs: dict[str, Column]
) -> DataFrame:
    """Aggregate (pair, catalog text) rows into brand_match, description_match and ``extra_aggs`` per pair.

    Match scores are additive, so a product's texts never need to be collected into one value. Exploded word
    pairs stream through generated code and are partially aggregated within each task, which is over twice as
    fast as higher-order array functions on long texts. Only one narrow row per pair is shuffled.
    """
    word_pairs = joined.select(
        "*", F.posexplode_outer("words").alias("word_no", "word")
    ).select(
        "*", F.posexplode_outer("query_words").alias("query_word_no", "query_word")
    )
    word = F.col("word")
    query_word = F.col("query_word")
    # Always keep the first word pair so that query-product pairs with no matches are not dropped.
    is_first = (
        F.coalesce("word_no", F.lit(0)) + F.coalesce("query_word_no", F.lit(0)) == 0
    )
    score = F.when(
        overlaps(word, query_word), overlap_score(word, query_word)
    ).otherwise(0)
    scored = word_pairs.filter(is_first | overlaps(word, query_word)).withColumn(
        "_points", score
    )
    return _sum_match_scores(scored, keys, extra_aggs)


def _sum_match_scores(
    scored: DataFrame, keys: Sequence[str], extra_aggs: dict[str, Column]
) -> DataFrame:
    """Group by pair, summing ``_points`` for each catalog field and applying ``extra_aggs``."""
    match_sums = [
        F.sum(F.when(F.col("field") == field, F.col("_points")).otherwise(0))
        .cast("int")
        .alias(f"{field}_match")
        for field in ("brand", "description")
    ]
    extra_cols = [expr.alias(name) for name, expr in extra_aggs.items()]
    return scored.groupBy(*keys).agg(*match_sums, *extra_cols)
