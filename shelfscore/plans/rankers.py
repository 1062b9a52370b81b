"""Offline evaluation of search rankers using logged search results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.ratings import is_poor
from shelfscore.functions.text import normalize
from shelfscore.models.forest import DEFAULT_FOREST_SETTINGS, ForestSettings, fit_forest
from shelfscore.models.tuning import out_of_fold_predictions
from shelfscore.operators.catalog import drop_null_product_uids
from shelfscore.operators.frames import union_all, with_query
from shelfscore.operators.history import match_as_of
from shelfscore.operators.joins import skew_join
from shelfscore.operators.rankers import (
    LIVE_RANKER,
    bootstrap_mean_gain,
    compare_with_live,
    query_ndcg,
)
from shelfscore.plans.features import model_features
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.sizing import spread
from shelfscore.sources.tables import Tables

# NDCG values within this tolerance are treated as equal.
NDCG_TOLERANCE = 1e-6


def ranker_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's mean NDCG@10 across its result lists, using human ratings."""
    tables = Tables(spark, data_dir)
    n_scored = F.sum(F.when(F.isnull("ndcg"), 0).otherwise(F.col("n_lists")))
    return (
        query_ndcg(tables.search_results, tables.rated)
        .groupBy("ranker")
        .agg(
            F.sum("n_lists").alias("n_lists"),
            n_scored.alias("n_scored"),
            F.try_divide(F.sum(F.col("ndcg") * F.col("n_lists")), n_scored).alias(
                "mean_ndcg"
            ),
        )
    )


def ranker_query_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trial ranker with the live ranker per query to find improvements and regressions."""
    tables = Tables(spark, data_dir)
    return compare_with_live(tables.search_results, tables.rated)


def ranker_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each trial ranker against the live one using a 95% bootstrap confidence interval for mean NDCG gain."""
    gains = ranker_query_changes(spark, data_dir).selectExpr(
        "ranker", "query", "trial_ndcg - live_ndcg AS gain"
    )
    verdict = (
        F.when(F.col("lower_bound") > 0, "better")
        .when(F.col("upper_bound") < 0, "worse")
        .otherwise("unclear")
    )
    return bootstrap_mean_gain(gains.dropna()).withColumn("verdict", verdict)


def ranker_predicted_relevance(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Aggregate predicted relevance by ranker and result position to evaluate rankers without new ratings."""
    tables = Tables(spark, data_dir)
    impressions = materialize(
        tables.search_results.drop("searched_at", "received_at").distinct(), "shown"
    )
    features = materialize(
        model_features(tables, union_all([tables.rated, impressions])), "features"
    )
    scored = fit_forest(features, settings=settings).predict(
        features.filter(F.isnotnull("search_id"))
    )
    return scored.groupBy("ranker", "slot").agg(
        F.count("*").alias("n_results"),
        F.avg("title_match").alias("mean_title_match"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(is_poor("prediction").cast("double")).alias("poor_share"),
    )


def unrated_result_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrated query-product pairs in the search log as the next batch to score."""
    tables = Tables(spark, data_dir)
    keys = ["query", "product_uid"]
    search_log = with_query(spread(drop_null_product_uids(tables.search_results)))
    ranker_stats = (
        search_log.select("search_id", "slot", "ranker", "searched_at", *keys)
        .distinct()
        .groupBy(*keys, "ranker")
        .agg(
            F.count("*").alias("n"),
            F.min("slot").alias("slot"),
            F.min("searched_at").alias("searched_at"),
        )
    )
    impression_stats = ranker_stats.groupBy(*keys).agg(
        F.sum("n").alias("n_shown"),
        F.count("*").alias("n_rankers"),
        F.min("slot").alias("best_slot"),
        F.min("searched_at").alias("first_shown_at"),
    )
    rating_status = (
        with_query(spread(drop_null_product_uids(tables.pairs)))
        .groupBy(*keys)
        .agg(
            F.some(F.isnotnull("relevance")).alias("is_rated"),
            F.some(F.col("source") == "unrated").alias("is_queued"),
        )
    )
    return (
        impression_stats.join(rating_status, keys, "left")
        .fillna(False)
        .filter(~F.col("is_rated"))
        .drop("is_rated")
    )


def model_rater_agreement(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Evaluate the model as a proxy for human raters by how often both prefer the same ranker for a query.

    Model NDCG uses out-of-fold predictions grouped by query, so no query is scored by a forest trained on it.
    ``agreement`` is the fraction of matching verdicts, excluding queries where the trial and live rankers are
    tied on human ratings.
    """

    def compare_ndcg(trial_col: str, live_col: str) -> Column:
        gain = F.col(trial_col) - F.col(live_col)
        return (
            F.when(gain > NDCG_TOLERANCE, "better")
            .when(gain < -NDCG_TOLERANCE, "worse")
            .otherwise("same")
        )

    tables = Tables(spark, data_dir)
    keys = ["ranker", "query"]
    pairs = tables.judged.withColumns(
        {"query": normalize("search_term"), "product": F.col("product_uid")}
    )
    predicted = out_of_fold_predictions(
        materialize(model_features(tables, pairs), "features"), settings, key="query"
    )
    model_ratings = predicted.selectExpr(
        "query AS search_term", "product AS product_uid", "prediction AS relevance"
    )
    model_ndcg = query_ndcg(
        tables.search_results, materialize(model_ratings, "predicted")
    )
    model_ndcg = materialize(
        model_ndcg.selectExpr(*keys, "least(greatest(ndcg, 0d), 1d) AS ndcg"), "ndcg"
    )
    model_live_ndcg = model_ndcg.filter(F.col("ranker") == LIVE_RANKER).selectExpr(
        "query", "ndcg AS model_live_ndcg"
    )

    human_ndcg = compare_with_live(tables.search_results, tables.rated).filter(
        "trial_ndcg IS NOT NULL"
    )
    joined = human_ndcg.join(
        model_ndcg.withColumnRenamed("ndcg", "model_trial_ndcg"), keys
    ).join(model_live_ndcg, "query")
    verdicts = joined.select(
        *keys,
        "trial_ndcg",
        "live_ndcg",
        "model_trial_ndcg",
        "model_live_ndcg",
        compare_ndcg("trial_ndcg", "live_ndcg").alias("human_verdict"),
        compare_ndcg("model_trial_ndcg", "model_live_ndcg").alias("model_verdict"),
    )
    verdicts = materialize(verdicts, "verdicts")
    non_ties_by_ranker = verdicts.filter("human_verdict <> 'same'").groupBy("ranker")
    agreement = non_ties_by_ranker.agg(
        F.expr("avg(double(human_verdict = model_verdict))").alias("agreement")
    )
    return skew_join(verdicts, agreement, "ranker")


def features_at_search_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time match features for each logged result from product attributes as of the search."""
    tables = Tables(spark, data_dir)
    return match_as_of(
        tables.search_results, tables.attributes, tables.attribute_changes
    )
