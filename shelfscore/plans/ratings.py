"""Analyses of the human ratings that do not depend on model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.ratings import round_to_grade, is_fully_relevant, is_poor
from shelfscore.models.effects import fit_effects
from shelfscore.operators.catalog import normalized_brands, drop_null_product_uids
from shelfscore.operators.classic import MISSING_BRAND
from shelfscore.operators.components import group_linked_queries
from shelfscore.operators.frames import split_rows, union_all, with_query
from shelfscore.operators.joins import skew_join
from shelfscore.runtime.sizing import spread
from shelfscore.sources.tables import Tables


def _ratings(tables: Tables) -> DataFrame:
    """Return (id, query, product_uid, relevance) for rated pairs with none of these values missing."""
    return with_query(drop_null_product_uids(tables.judged)).select(
        "id", "query", "product_uid", "relevance"
    )


def split_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random split of rated pairs: a 70% training set with two folds and a 30% holdout."""
    return split_rows(Tables(spark, data_dir).rated.select("id"))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of three baselines: the overall mean and the leave-one-out query and product means.

    In a group of n rows, a row's leave-one-out residual is n / (n - 1) times its deviation from the group
    mean. The errors can therefore be derived from each group's moments without a join.
    """
    ratings = Tables(spark, data_dir).judged
    overall_mean = ratings.agg(F.avg("relevance")).scalar()
    n = F.col("n")

    def evaluate_baseline(predictor: str, key: str) -> DataFrame:
        group_stats = ratings.groupBy(key).agg(
            F.count("*").alias("n"),
            F.avg("relevance").alias("mean"),
            F.var_pop("relevance").alias("variance"),
        )
        use_fallback = F.isnull(key) | (n == 1)
        fallback_mse = F.col("variance") + F.pow(F.col("mean") - overall_mean, 2)
        mse = F.when(use_fallback, fallback_mse).otherwise(
            F.col("variance") * F.pow(F.try_divide(n, n - 1), 2)
        )
        return group_stats.withColumn("mean_error", mse).agg(
            F.lit(predictor).alias("predictor"),
            F.sum(n).alias("n_pairs"),
            F.sum(F.when(use_fallback, n)).alias("n_fallback"),
            F.sqrt(F.sum(n * F.col("mean_error")) / F.sum(n)).alias("rmse"),
        )

    overall = ratings.selectExpr(
        "'overall_mean' AS predictor",
        "count(*) AS n_pairs",
        "0L AS n_fallback",
        "stddev_pop(relevance) AS rmse",
    )
    baselines = [
        overall,
        evaluate_baseline("query_mean", "search_term"),
        evaluate_baseline("product_mean", "product_uid"),
    ]
    return union_all(baselines).fillna(0, ["n_pairs", "n_fallback"])


def rating_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate label noise (the irreducible error) from repeated ratings of the same query and product.

    ``noise_rmse`` is the pooled standard deviation within the ``n_repeated`` pairs that were rated more than
    once. The result has one row per grade of the mean rating, plus a rollup row with a null grade. Use the
    rollup row for comparison with a model's holdout error.
    """
    n = F.col("n")
    ratings_by_pair = _ratings(Tables(spark, data_dir)).groupBy("query", "product_uid")
    pair_stats = ratings_by_pair.agg(
        F.count("*").alias("n"),
        F.round(F.avg("relevance"), 9).alias("mean"),
        F.var_pop("relevance").alias("variance"),
    )
    stats_by_grade = (
        pair_stats.filter(n > 1)
        .withColumn("grade", round_to_grade("mean"))
        .rollup("grade")
    )
    return stats_by_grade.agg(
        F.count("*").alias("n_repeated"),
        F.sum(n).alias("n_ratings"),
        F.sqrt(F.sum(n * F.col("variance")) / F.sum(n - 1)).alias("noise_rmse"),
    )


def poorly_served_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queries whose highest rating is poor, with the number of unrated candidates for each."""
    pairs = Tables(spark, data_dir).pairs.filter(
        "source = 'unrated' OR relevance IS NOT NULL"
    )
    candidates = (
        with_query(spread(drop_null_product_uids(pairs)))
        .groupBy("query", "product_uid")
        .agg(
            F.count("relevance").alias("n"),
            F.sum("relevance").alias("total"),
            F.max("relevance").alias("best"),
        )
    )
    is_rated = F.col("n") > 0
    query_stats = candidates.groupBy("query").agg(
        F.sum("n").alias("n_ratings"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_relevance"),
        F.max("best").alias("best_relevance"),
        F.min(F.when(is_rated, F.struct(-F.col("best"), "product_uid")))[
            "product_uid"
        ].alias("best_product_uid"),
        F.count_if(~is_rated).alias("n_untried"),
    )
    return query_stats.filter(is_poor("best_relevance"))


def brand_relevance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate human ratings by brand to compare search relevance across brands."""
    tables = Tables(spark, data_dir)
    products = tables.judged.groupBy("product_uid").agg(
        F.count("*").alias("n"),
        F.sum("relevance").alias("total"),
        F.count_if(is_poor("relevance")).alias("n_poor"),
    )
    joined = skew_join(
        products, normalized_brands(tables.attributes), "product_uid"
    ).fillna({"brand": MISSING_BRAND})
    return joined.groupBy("brand").agg(
        F.sum("n").alias("n_ratings"),
        F.count("product_uid").alias("n_products"),
        (F.sum("total") / F.sum("n")).alias("mean_relevance"),
        (F.sum("n_poor") / F.sum("n")).alias("poor_share"),
    )


def query_product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate query and product effects on ratings, each controlling for the other."""
    return fit_effects(_ratings(Tables(spark, data_dir))).drop("relevance")


def query_intent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queries by intent, using connected components over shared products rated fully relevant."""
    return group_linked_queries(
        _ratings(Tables(spark, data_dir)).filter(is_fully_relevant("relevance"))
    )
