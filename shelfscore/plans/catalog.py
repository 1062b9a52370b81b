"""Product catalog maintenance jobs: profiles, completeness checks and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.text import match_score, words
from shelfscore.operators import catalog
from shelfscore.operators.changes import (
    ATTRIBUTE_KEY,
    add_empty_edit_columns,
    find_brand_changes,
    filter_unapplied_edits,
)
from shelfscore.operators.features import (
    MATCH_FEATURES_DDL,
    catalog_texts,
    match_features,
)
from shelfscore.operators.frames import drop_blank_rows, union_all
from shelfscore.operators.joins import skew_join
from shelfscore.runtime import files
from shelfscore.runtime.scratch import (
    materialize,
    materialize_with_totals,
    output_folder,
)
from shelfscore.sources.outputs import write_table
from shelfscore.sources.stored import KeyedTable
from shelfscore.sources.tables import Tables


def merge_brand_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each product's brand-related attribute values into one string."""
    merged = catalog.merge_attributes(Tables(spark, data_dir).attributes, ["brand"])
    return merged.withColumnRenamed("text", "brand_text")


def product_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalize titles, descriptions and attributes into ``product_profiles``, with one wide row per product."""
    tables = Tables(spark, data_dir)
    profiles = catalog.product_profiles(
        tables.pairs, tables.descriptions, tables.attributes
    )
    return write_table(
        profiles, files.join(output_folder(spark, output_dir), "product_profiles")
    )


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products whose missing or duplicate description or brand rows cause nulls or fan-out in pair joins."""
    tables = Tables(spark, data_dir)
    count_sources = {
        "n_rated": tables.rated,
        "n_unrated": tables.unrated,
        "n_descriptions": tables.descriptions,
        "n_brands": catalog.select_attribute(tables.attributes),
    }
    occurrences = union_all(
        df.select("product_uid", F.lit(True).alias(name))
        for name, df in count_sources.items()
    )
    rows_per_pair = F.expr("greatest(n_descriptions, 1) * greatest(n_brands, 1)")
    return (
        catalog.drop_null_product_uids(occurrences)
        .groupBy("product_uid")
        .agg(*[F.count(name).alias(name) for name in count_sources])
        .filter("n_rated + n_unrated > 0 AND (n_descriptions <> 1 OR n_brands <> 1)")
        .withColumn("extra_rows", F.expr("n_rated + n_unrated") * (rows_per_pair - 1))
    )


def attribute_name_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attribute's coverage and cardinality to help select useful attributes."""
    attributes = Tables(spark, data_dir).attributes.dropna(
        subset=["product_uid", "name"]
    )
    value_counts = attributes.groupBy("name", "value").agg(
        F.count_distinct("product_uid").alias("n")
    )
    has_value = F.isnotnull("value")
    n = F.col("n")
    value_stats = value_counts.groupBy("name").agg(
        F.sum(F.when(has_value, 0).otherwise(n)).alias("n_null_values"),
        F.count("value").alias("n_distinct_values"),
        F.min(F.when(has_value, F.struct(-n, "value")))["value"].alias("top_value"),
        F.max(F.when(has_value, n).otherwise(0)).alias("top_value_products"),
    )
    product_counts = attributes.groupBy("name").agg(
        F.count_distinct("product_uid").alias("n_products")
    )
    coverage = (
        F.col("n_products") / attributes.agg(F.count_distinct("product_uid")).scalar()
    )
    return product_counts.withColumn("coverage", coverage).join(value_stats, "name")


def attribute_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the attribute store. Deletes are kept as tombstones so that an older edit cannot restore the row."""
    return KeyedTable(
        spark,
        files.join(folder, "product_attributes"),
        "product_uid bigint, name string, value string, change_id bigint, changed_at timestamp, removed boolean",
        ATTRIBUTE_KEY,
    )


def merge_attribute_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the attribute store so that scoring uses the current catalog.

    The first run initializes the store from the source attributes. Each run writes only edits newer than
    the stored rows.
    """
    tables = Tables(spark, data_dir)
    store = attribute_store(spark, output_folder(spark, output_dir))
    store.start_with(add_empty_edit_columns(drop_blank_rows(tables.attributes)))
    unapplied = filter_unapplied_edits(tables.attribute_changes, store.read())
    new_edits, totals = materialize_with_totals(unapplied, "edits", rows=F.count("*"))
    if totals["rows"]:
        store.commit(new_edits)
    return store.read().filter(~F.col("removed")).drop("changed_at", "removed")


def feature_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the word-match feature store, which has one row per pair."""
    schema = f"source string, id bigint, relevance double, {MATCH_FEATURES_DDL}"
    return KeyedTable(
        spark, files.join(folder, "match_features"), schema, keys=["source", "id"]
    )


def refresh_changed_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert stored features for only the pairs whose product brand was changed by catalog edits.

    The first run initializes the store with the pre-edit features. Each run returns the updated pairs
    and saves their products' new brands as the baseline for the next run.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    store = feature_store(spark, folder)
    brand_store = KeyedTable(
        spark,
        files.join(folder, "brands"),
        "product_uid bigint, brand string",
        ["product_uid"],
    )
    if store.is_new():
        texts = catalog_texts(tables.descriptions, tables.attributes, tables.stop_words)
        store.start_with(match_features(tables.pairs, texts))

    brands = materialize(
        find_brand_changes(
            tables.attributes, brand_store.read(), tables.attribute_changes
        ),
        "brands",
    )
    affected_pairs = skew_join(tables.pairs, brands, "product_uid", "inner").withColumn(
        "query", words("search_term")
    )
    scores = [
        match_score("query", words(brand)).alias(f"{brand}_match")
        for brand in ("old_brand", "new_brand")
    ]
    changed_pairs = materialize(
        affected_pairs.select(*store.keys, *brands.columns, *scores), "changed-pairs"
    )

    rescored = changed_pairs.selectExpr(*store.keys, "new_brand_match AS brand_match")
    store.commit(store.read().drop("brand_match").join(rescored, store.keys))
    brand_store.commit(brands.withColumnRenamed("new_brand", "brand"))
    return changed_pairs
