"""Structured Streaming jobs.

Each job streams one table from ``data_dir`` and maintains an output table in ``output_dir``. When rerun
with the same directories, it resumes from its checkpoint. Without ``every``, it processes all available
data and returns the output table. With a trigger interval such as '1 minute', it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.ratings import is_poor
from shelfscore.functions.text import match_score, normalize, words
from shelfscore.models.forest import DEFAULT_FOREST_SETTINGS, ForestSettings
from shelfscore.operators.catalog import BRAND_ATTRIBUTE, build_brand_lookup
from shelfscore.operators.changes import add_empty_edit_columns, get_latest_edits
from shelfscore.operators.features import FEATURES_DDL
from shelfscore.operators.frames import with_query
from shelfscore.operators.joins import skew_join
from shelfscore.operators.rankers import mean_ratings
from shelfscore.plans.scoring import load_or_train_model
from shelfscore.runtime import files
from shelfscore.runtime.scratch import materialize, output_folder
from shelfscore.runtime.sizing import spread
from shelfscore.sources.deliveries import PAIR_FEEDS, Deliveries
from shelfscore.sources.stored import AppendTable, KeyedTable
from shelfscore.sources.tables import Tables
from shelfscore.streaming.runner import deduplicate_stream, commit_micro_batches


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest pair files as they arrive, deduplicating records across all deliveries."""
    table = AppendTable(
        spark,
        files.join(output_folder(spark, output_dir), "pair_records"),
        "feed string, id bigint, product_uid bigint, product_title string, search_term string, relevance double",
    )
    records = Deliveries.from_table(
        Tables(spark, data_dir).stream("input_files")
    ).accepted(*PAIR_FEEDS)
    commit_micro_batches(
        deduplicate_stream(records.drop("file_id")), table, every=every
    )
    return table.read()


def stream_score_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Score unrated pairs as they arrive, using a model trained and saved before the stream first starts."""
    tables = Tables(spark, data_dir)
    base_dir = output_folder(spark, output_dir)
    model = load_or_train_model(tables, files.join(base_dir, "model"), settings)
    catalog = materialize(
        model.prepare_catalog(tables.descriptions, tables.attributes), "catalog"
    )
    table = AppendTable(
        spark,
        files.join(base_dir, "pair_scores"),
        f"id bigint, {FEATURES_DDL}, prediction double",
    )
    commit_micro_batches(
        tables.stream("unrated_pairs"),
        table,
        lambda batch_df: model.score(batch_df, catalog),
        every,
    )
    return table.read()


def stream_query_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain human rating statistics per query. Each micro-batch upserts only the queries it changes."""
    table = KeyedTable(
        spark,
        files.join(output_folder(spark, output_dir), "query_ratings"),
        "query string, n_pairs bigint, n_ratings bigint, "
        "mean_relevance double, min_relevance double, max_relevance double, n_poor bigint",
        keys=["query"],
    )
    rated_pairs = with_query(Tables(spark, data_dir).stream("rated_pairs"))
    rating_stats = rated_pairs.groupBy("query").agg(
        F.count("*").alias("n_pairs"),
        F.count("relevance").alias("n_ratings"),
        F.avg("relevance").alias("mean_relevance"),
        F.min("relevance").alias("min_relevance"),
        F.max("relevance").alias("max_relevance"),
        F.count_if(is_poor("relevance")).alias("n_poor"),
    )
    commit_micro_batches(rating_stats, table, every=every)
    return table.read()


def stream_ranker_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track result quality per ranker and UTC day. Late-arriving log rows update their event date's metrics.

    The table stores running totals, which each micro-batch increments with the totals of its new rows.
    """
    tables = Tables(spark, data_dir)
    keys = ["ranker", "search_day"]
    table = KeyedTable(
        spark,
        files.join(output_folder(spark, output_dir), "ranker_daily_quality"),
        "ranker string, search_day date, n_results bigint, n_no_match bigint, n_judged bigint, rating_sum double",
        keys,
    )
    ratings = materialize(mean_ratings(tables.rated), "ratings")

    def merge_daily_totals(batch_df: DataFrame) -> DataFrame:
        results_with_ratings = skew_join(batch_df, ratings, ["query", "product_uid"])
        batch_totals = results_with_ratings.groupBy(*keys).agg(
            F.count("*").alias("n_results"),
            F.count_if("no_match").alias("n_no_match"),
            F.count("rating").alias("n_judged"),
            F.sum("rating").alias("rating_sum"),
        )
        existing_totals = table.read().join(
            batch_df.select(*keys).distinct(), keys, "semi"
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in batch_totals.columns if name not in keys
        ]
        return batch_totals.unionByName(existing_totals).groupBy(*keys).agg(*sum_exprs)

    search_log = spread(tables.stream("search_results")).select(
        "search_id",
        "slot",
        "ranker",
        F.date_from_unix_date(
            F.floor(F.unix_seconds("searched_at") / 86_400).cast("int")
        ).alias("search_day"),
        normalize("search_term").alias("query"),
        "product_uid",
        (match_score(words("search_term"), words("product_title")) == 0).alias(
            "no_match"
        ),
    )
    commit_micro_batches(
        deduplicate_stream(search_log, "search_id", "slot"),
        table,
        merge_daily_totals,
        every,
    )
    return (
        table.read()
        .withColumn("mean_relevance", F.try_divide("rating_sum", "n_judged"))
        .drop("rating_sum")
    )


def stream_brand_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert edits into the product-to-brand lookup, tolerating late, duplicate and out-of-order events.

    The streaming state holds each product's latest edit, so an older edit never overwrites a newer one
    or restores a deleted brand. Deletes are stored as ``removed`` tombstones and filtered out of the result.
    """
    tables = Tables(spark, data_dir)
    table = KeyedTable(
        spark,
        files.join(output_folder(spark, output_dir), "brand_lookup"),
        "product_uid bigint, brand string, change_id bigint, changed_at timestamp, removed boolean",
        keys=["product_uid"],
    )
    table.start_with(add_empty_edit_columns(build_brand_lookup(tables.attributes)))
    edits = tables.stream("attribute_changes").filter(F.col("name") == BRAND_ATTRIBUTE)
    latest_edits = get_latest_edits(edits, ["product_uid"]).withColumn(
        "brand", F.coalesce("value", F.lit(""))
    )
    commit_micro_batches(latest_edits, table, every=every)
    return table.read().filter(~F.col("removed")).drop("removed")
