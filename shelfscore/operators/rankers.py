"""Evaluate search rankers using logged result lists and human relevance ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.frames import top_k, with_query
from shelfscore.operators.joins import skew_join
from shelfscore.operators.kernels import resampled_sums, allocate_bootstrap_draws
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.sizing import spread

LIVE_RANKER = "live"
TOP_SLOTS = 10

# Approximate number of queries resampled per task.
QUERIES_PER_BUCKET = 100_000


def mean_ratings(rated: DataFrame) -> DataFrame:
    """Return (query, product_uid, rating) with the mean relevance of each rated query-product pair."""
    valid_ratings = with_query(rated.dropna(subset=["product_uid", "relevance"]))
    return valid_ratings.groupBy("query", "product_uid").agg(
        F.avg("relevance").alias("rating")
    )


def _top_results(results: DataFrame) -> DataFrame:
    """Deduplicate each list's top products, keeping the best slot. Other rows are grouped under a null product."""
    top_product = F.when(F.col("slot") <= TOP_SLOTS, F.col("product_uid")).alias(
        "product_uid"
    )
    return (
        with_query(spread(results))
        .groupBy("search_id", "ranker", "query", top_product)
        .agg(F.min("slot").alias("slot"))
    )


def _ndcg_by_query(top: DataFrame, rated: DataFrame) -> DataFrame:
    gains = mean_ratings(rated).selectExpr("query", "product_uid", "rating - 1 AS gain")
    ideal_dcg = (
        top_k(gains, ["query"], [F.desc("gain")], TOP_SLOTS)
        .groupBy("query")
        .agg(F.expr("sum(gain / log2(place + 1))").alias("ideal"))
        .filter("ideal > 0")
    )
    # All result lists for a query share the same ideal DCG, so sum their DCGs first and normalize once.
    dcg_totals = (
        skew_join(top, gains, ["query", "product_uid"])
        .groupBy("ranker", "query")
        .agg(
            F.count_distinct("search_id").alias("n_lists"),
            F.expr("sum(gain / log2(slot + 1d))").alias("dcg"),
        )
    )
    return dcg_totals.join(ideal_dcg, "query", "left").selectExpr(
        "ranker", "query", "n_lists", "coalesce(dcg, 0d) / n_lists / ideal AS ndcg"
    )


def query_ndcg(results: DataFrame, rated: DataFrame) -> DataFrame:
    """Return (ranker, query, n_lists, ndcg) with the mean NDCG of the result lists for each ranker and query.

    A product's gain is its mean rating minus 1, counted once per list. ``ndcg`` is null for queries
    with no positive gain.
    """
    return _ndcg_by_query(_top_results(results), rated)


def compare_with_live(
    results: DataFrame, rated: DataFrame, live_ranker: str = LIVE_RANKER
) -> DataFrame:
    """Compare the NDCG and top products of each trial ranker with ``live_ranker``, for each query both served."""
    top = materialize(_top_results(results), "top-results")
    is_live = F.col("ranker") == live_ranker
    top_products = top.select("ranker", "query", "product_uid").distinct()
    live_products = top_products.filter(is_live).selectExpr(
        "query", "product_uid", "true AS in_live"
    )
    overlap_counts = (
        top_products.join(live_products, ["query", "product_uid"], "left")
        .groupBy("ranker", "query")
        .agg(F.count("product_uid").alias("n_top"), F.count("in_live").alias("n_kept"))
    )
    metrics = materialize(
        _ndcg_by_query(top, rated).join(overlap_counts, ["ranker", "query"]), "served"
    )
    baseline = metrics.filter(is_live).selectExpr(
        "query", "n_lists AS live_lists", "ndcg AS live_ndcg", "n_top AS live_top"
    )
    return (
        metrics.filter(~is_live)
        .join(baseline, "query")
        .selectExpr(
            "ranker",
            "query",
            "n_lists AS trial_lists",
            "live_lists",
            "ndcg AS trial_ndcg",
            "live_ndcg",
            "n_kept",
            "n_top - n_kept AS n_added",
            "live_top - n_kept AS n_dropped",
        )
    )


def bootstrap_mean_gain(
    gains: DataFrame, n_resamples: int = 1000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute each ranker's n_queries, mean_gain and bootstrap confidence interval from (ranker, query, gain).

    Each resample has exactly ``n_queries`` draws with replacement, allocated multinomially across hash buckets
    of the queries. Each bucket is sampled locally, so a task emits only one sum per resample.
    """
    gains = materialize(gains, "gains")
    ranker_stats = materialize(
        gains.groupBy("ranker").agg(
            F.count("*").alias("n_queries"),
            F.avg("gain").alias("mean_gain"),
            F.min("gain").alias("lowest"),
            F.max("gain").alias("highest"),
        ),
        "rankers",
    )
    bucket_idx = F.pmod(
        F.xxhash64("query"), F.ceil(F.col("n_queries") / QUERIES_PER_BUCKET)
    )
    bucket = F.xxhash64(F.lit(seed), "ranker", bucket_idx).alias("bucket")
    bucketed = materialize(
        skew_join(gains, ranker_stats, "ranker").select("ranker", bucket, "gain"),
        "gains",
    )
    bucket_sizes = (
        bucketed.groupBy("ranker", "bucket")
        .agg(F.count("*").alias("size"))
        .groupBy("ranker")
    )
    draw_counts = bucket_sizes.applyInArrow(
        lambda buckets: allocate_bootstrap_draws(buckets, n_resamples),
        "bucket long, draws array<long>",
    )
    resample_totals = (
        bucketed.groupBy("bucket")
        .cogroup(draw_counts.groupBy("bucket"))
        .applyInArrow(resampled_sums, "ranker string, sums array<double>")
        .select("ranker", F.posexplode("sums").alias("resample", "sum"))
        .groupBy("ranker", "resample")
        .agg(F.sum("sum").alias("sum"))
    )
    tail_prob = (1 - confidence) / 2
    bounds = resample_totals.groupBy("ranker").agg(
        F.percentile("sum", [tail_prob, 1 - tail_prob]).alias("sums")
    )
    return ranker_stats.join(bounds, "ranker").selectExpr(
        "ranker",
        "n_queries",
        "mean_gain",
        "least(greatest(sums[0] / n_queries, lowest), highest) AS lower_bound",
        "greatest(least(sums[1] / n_queries, highest), lowest) AS upper_bound",
    )
