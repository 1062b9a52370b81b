"""Query analysis: spelling correction, brand detection and size matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.measures import is_same_size, extract_sizes
from shelfscore.functions.text import words
from shelfscore.operators.catalog import normalized_brands
from shelfscore.operators.frames import top_k, union_all
from shelfscore.operators.joins import skew_join
from shelfscore.operators.text_scores import PAIR_KEY
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.sizing import spread


def _generate_edits(max_pos: str, n_chars: int, replacement: str) -> Column:
    """Return variants of ``word`` with ``n_chars`` characters replaced at each position from 1 to ``max_pos``."""
    return F.expr(
        f"transform(sequence(1, {max_pos}), i -> overlay(word PLACING {replacement} FROM i FOR {n_chars}))"
    )


def suggest_spelling_corrections(
    pairs: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return (word, n_pairs, suggestion, n_titles) for query words of four or more letters absent from the catalog.

    The suggestion is the most frequent title word at edit distance 1. The join key is an edit pattern that uses
    a space as a single-character wildcard. Words never contain spaces, so the join has no false positives.
    """
    texts = union_all(
        [
            pairs.groupBy(F.col("search_term").alias("text")).agg(
                F.count("*").alias("n_pairs")
            ),
            pairs.selectExpr("product_title AS text", "1L AS n_titles").distinct(),
            spread(descriptions).selectExpr(
                "product_description AS text", "1L AS n_descriptions"
            ),
        ]
    )
    occurrences = texts.withColumn("word", F.explode(F.array_distinct(words("text"))))
    count_exprs = [
        F.sum(name).alias(name) for name in ("n_pairs", "n_titles", "n_descriptions")
    ]
    vocabulary = materialize(
        occurrences.groupBy("word").agg(*count_exprs), "vocabulary"
    )

    typos = vocabulary.filter(
        F.coalesce("n_titles", "n_descriptions").isNull()
        & F.col("word").rlike(r"\A[a-z]{4,}\z")
    )
    substitutions = _generate_edits("length(word)", 1, "' '")
    insertions = _generate_edits("length(word) + 1", 0, "' '")
    deletions = _generate_edits("length(word)", 1, "''")
    transpositions = _generate_edits(
        "length(word) - 1", 2, "reverse(substr(word, i, 2))"
    )
    typo_patterns = typos.select(
        "word",
        "n_pairs",
        F.explode(F.concat(substitutions, insertions, deletions, transpositions)).alias(
            "pattern"
        ),
    )
    title_patterns = vocabulary.filter(F.isnotnull("n_titles")).select(
        F.col("word").alias("suggestion"),
        "n_titles",
        F.explode(F.array_append(substitutions, F.col("word"))).alias("pattern"),
    )
    suggestions = top_k(
        skew_join(typo_patterns, title_patterns, "pattern"),
        ["word"],
        [F.desc_nulls_last("n_titles"), "suggestion"],
        1,
    )
    return suggestions.select(
        "word",
        "n_pairs",
        "suggestion",
        F.coalesce("n_titles", F.lit(0)).alias("n_titles"),
    )


def find_brand_mentions(
    pairs: DataFrame, attributes: DataFrame, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return asked_brand and is_same_brand for each pair whose query mentions a catalog brand.

    If several brands match, the one with the most words is used. is_same_brand is null for unbranded products.
    """
    brands = materialize(normalized_brands(attributes), "brands")
    brand_names = brands.select("brand").distinct()
    brand_prefixes = brand_names.selectExpr(
        "substring_index(brand, ' ', 1) AS word", "size(split(brand, ' ')) AS n_words"
    ).distinct()

    # Only generate n-grams whose first word and word count match those of a brand.
    terms = (
        pairs.select("search_term").distinct().withColumn("words", words("search_term"))
    )
    prefix_matches = skew_join(
        terms.select("*", F.posexplode_outer("words").alias("at", "word")),
        brand_prefixes,
        "word",
        "inner",
    )
    ngrams = prefix_matches.filter("at + n_words <= size(words)").selectExpr(
        "search_term",
        "n_words",
        "array_join(slice(words, at + 1, n_words), ' ') AS brand",
    )
    query_brands = top_k(
        skew_join(ngrams, brand_names, "brand", "semi"),
        ["search_term"],
        [F.desc("n_words"), "brand"],
        1,
    )

    mentions = skew_join(pairs, query_brands, "search_term", "inner")
    mentions = materialize(
        mentions.select(*keys, "product_uid", "brand"), "brand-mentions"
    )
    branded_products = brands.selectExpr("product_uid", "true AS has_brand").distinct()
    joined = skew_join(
        skew_join(
            mentions, brands.withColumn("is_own", F.lit(True)), ["product_uid", "brand"]
        ),
        branded_products,
        "product_uid",
        left_keys=mentions,
    )
    return joined.selectExpr(
        *keys,
        "brand AS asked_brand",
        "coalesce(is_own, NOT has_brand) AS is_same_brand",
    )


def _extract_attribute_sizes(attributes: DataFrame) -> DataFrame:
    """Return distinct (product_uid, unit, stated). Unitless values use the attribute name's unit: 'Width (in.)'."""
    text = F.concat_ws(" ", "value", F.regexp_extract("name", r"\(([^()]*)\)\s*$", 1))
    valid_attributes = spread(attributes.dropna(subset=["product_uid", "value"]))
    sizes = valid_attributes.select(
        "product_uid", F.explode(extract_sizes(text)).alias("stated")
    )
    return sizes.select("product_uid", "stated.unit", "stated").distinct()


def size_matches(
    pairs: DataFrame, attributes: DataFrame, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Compare query sizes with the sizes in the product's title and attributes, returning one row per pair.

    n_query_sizes counts the distinct sizes in the query. n_in_title and n_in_attributes count those
    found in each source after unit conversion, and n_agreeing those found in either. n_conflicting counts
    those found in neither when the product lists another size with the same base unit. verdict is
    'no_size', 'agrees' (all sizes match), 'conflicts' (any size conflicts) or 'unknown'.
    """
    query_sizes = spread(pairs, *keys).select(
        *keys,
        "product_uid",
        "product_title",
        F.explode_outer(extract_sizes("search_term")).alias("asked"),
    )
    query_sizes = query_sizes.withColumn("unit", F.col("asked.unit"))
    same_unit_sizes = F.filter(
        extract_sizes("product_title"), lambda size: size["unit"] == F.col("unit")
    )
    title_matches = query_sizes.withColumn(
        "title_sizes", F.when(F.isnotnull("unit"), same_unit_sizes)
    ).select(
        *keys,
        "product_uid",
        "unit",
        "asked",
        (F.size("title_sizes") > 0).alias("kind_in_title"),
        F.exists(
            "title_sizes", lambda title_size: is_same_size(F.col("asked"), title_size)
        ).alias("in_title"),
    )
    matches_by_size = (
        skew_join(
            title_matches, _extract_attribute_sizes(attributes), ["product_uid", "unit"]
        )
        .groupBy(*keys, "unit", "asked", "in_title", "kind_in_title")
        .agg(
            (F.count_if(is_same_size(F.col("asked"), F.col("stated"))) > 0).alias(
                "in_attributes"
            ),
            (F.count("stated") > 0).alias("kind_in_attributes"),
        )
    )
    count_conditions = {
        "n_query_sizes": "unit IS NOT NULL",
        "n_in_title": "in_title",
        "n_in_attributes": "in_attributes",
        "n_agreeing": "in_title OR in_attributes",
        "n_conflicting": "NOT (in_title OR in_attributes) AND (kind_in_title OR kind_in_attributes)",
    }
    verdict = (
        F.when(F.col("n_query_sizes") == 0, "no_size")
        .when(F.col("n_conflicting") > 0, "conflicts")
        .when(F.col("n_agreeing") == F.col("n_query_sizes"), "agrees")
        .otherwise("unknown")
    )
    count_exprs = [
        F.expr(f"int(count_if({condition}))").alias(name)
        for name, condition in count_conditions.items()
    ]
    return (
        matches_by_size.groupBy(*keys).agg(*count_exprs).withColumn("verdict", verdict)
    )
