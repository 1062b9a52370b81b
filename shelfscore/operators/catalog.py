"""Views of the product catalog: attributes, brands, titles and searchable words."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.text import (
    has_words,
    contains_ignore_case,
    normalize,
    remove_stop_words,
    words,
)
from shelfscore.operators.frames import top_k, union_all
from shelfscore.runtime.sizing import spread

BRAND_ATTRIBUTE = "MFG Brand Name"


def select_attribute(attributes: DataFrame, name: str = BRAND_ATTRIBUTE) -> DataFrame:
    """Return (product_uid, value) for the attribute ``name``. Matching is case- and whitespace-sensitive."""
    return attributes.filter(F.col("name") == name).select("product_uid", "value")


def drop_null_product_uids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``product_uid``."""
    return df.filter(F.isnotnull("product_uid"))


def concat_distinct(text_col: Column | str) -> Column:
    """Aggregate distinct non-null strings, sorted by code point and joined by spaces; '' if there are none.

    Values are deduplicated map-side before the shuffle, so a group is never larger than its result.
    """
    return F.array_join(F.sort_array(F.collect_set(text_col)), " ")


def build_brand_lookup(attributes: DataFrame) -> DataFrame:
    """Return one (product_uid, brand) row per product that has a brand attribute."""
    return (
        drop_null_product_uids(select_attribute(attributes))
        .groupBy("product_uid")
        .agg(concat_distinct("value").alias("brand"))
    )


def normalized_brands(attributes: DataFrame) -> DataFrame:
    """Return distinct (product_uid, brand) rows, with case and whitespace normalized."""
    brands_df = drop_null_product_uids(select_attribute(attributes)).filter(
        has_words("value")
    )
    return brands_df.select("product_uid", normalize("value").alias("brand")).distinct()


def brand_words(attributes: DataFrame) -> DataFrame:
    """Return one (product_uid, words) row per distinct brand value of a product."""
    return (
        select_attribute(attributes)
        .dropna()
        .distinct()
        .select("product_uid", words("value").alias("words"))
    )


def description_words(descriptions: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return one (product_uid, words) row per distinct description of a product, with stop words removed."""
    deduplicated_df = spread(descriptions.dropna().distinct())
    return deduplicated_df.select(
        "product_uid",
        remove_stop_words(words("product_description"), stop_words).alias("words"),
    )


def most_frequent_titles(pairs: DataFrame) -> DataFrame:
    """Return each product's most frequent title as (product_uid, title), breaking ties in code point order."""
    titles_df = pairs.select(
        "product_uid", F.col("product_title").alias("title")
    ).dropna()
    counts_df = titles_df.groupBy("product_uid", "title").count()
    return top_k(counts_df, ["product_uid"], [F.desc("count"), "title"], 1).select(
        "product_uid", "title"
    )


def merge_attributes(
    attributes: DataFrame, keywords: Sequence[str] = ("brand",)
) -> DataFrame:
    """Sort and concatenate the values of attributes whose name contains a keyword, as (product_uid, text, n_values).

    Duplicate values are kept in the text, but are shuffled as a single row with a count.
    """
    matched_df = drop_null_product_uids(attributes).filter(
        reduce(or_, [contains_ignore_case("name", keyword) for keyword in keywords])
    )
    counts_df = matched_df.groupBy("product_uid", "value").agg(
        F.count("value").alias("copies")
    )
    value_counts = F.sort_array(F.collect_list(F.struct("value", "copies")))
    values = F.flatten(
        F.transform(
            value_counts,
            lambda entry: F.array_repeat(entry["value"], entry["copies"].cast("int")),
        )
    )
    return counts_df.groupBy("product_uid").agg(
        F.array_join(values, " ").alias("text"), F.sum("copies").alias("n_values")
    )


def product_profiles(
    pairs: DataFrame, descriptions: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Build one denormalized row per product that appears in any of the input tables."""
    name = F.col("name")
    value = F.col("value")
    combined_df = union_all(
        [
            pairs.select("product_uid").distinct(),
            most_frequent_titles(pairs),
            descriptions.select(
                "product_uid", F.col("product_description").alias("description")
            ),
            attributes.groupBy("product_uid").agg(
                F.count_distinct(name).alias("n_attributes")
            ),
            attributes.select(
                "product_uid",
                F.when(name == BRAND_ATTRIBUTE, value).alias("brand"),
                F.when(contains_ignore_case(name, "color"), value).alias("color"),
                F.when(contains_ignore_case(name, "material"), value).alias("material"),
            ).dropna(how="all", subset=["brand", "color", "material"]),
        ]
    )
    text_aggs = [
        concat_distinct(col_name).alias(col_name)
        for col_name in ("title", "description", "brand", "color", "material")
    ]
    n_attributes = F.coalesce(F.sum("n_attributes"), F.lit(0)).alias("n_attributes")
    return (
        drop_null_product_uids(combined_df)
        .groupBy("product_uid")
        .agg(*text_aggs, n_attributes)
    )
