"""Single-pass approximate aggregations. Each task builds a small sketch, so input rows are never shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfscore.functions.text import words

# Per-task sketches are first merged into this many groups, so no single task has to read them all.
MERGE_GROUPS = 512

# HyperLogLog with 2^14 buckets has a standard error of 0.8%.
DISTINCT_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "merge_group", *keys
    )


def frequent_items(df: DataFrame, item_col: str, min_support: float) -> DataFrame:
    """Return (item, estimate, total) for values that occur in at least a ``min_support`` fraction of the rows.

    ``item_col`` must be non-null. The frequency error is below ``min_support / 4``, so no frequent value is
    missed and no value with a frequency below ``min_support / 2`` is returned.
    """
    max_tracked = math.ceil(16 / min_support)
    partial_sketches = _group_for_partial_merge(df).agg(
        F.expr(f"approx_top_k_accumulate(`{item_col}`, {max_tracked})").alias("sketch"),
        F.count("*").alias("n"),
    )
    # A global sketch merge fails on empty input; grouping by a constant returns no rows instead.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n").alias("total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_tracked})) AS (item, estimate)",
        "total",
    )
    return estimates.filter(F.col("estimate") >= 0.75 * min_support * F.col("total"))


def vocabulary_sizes(texts: DataFrame) -> DataFrame:
    """Compute exact n_words and approximate distinct_words and distinct_texts from non-null (field, text) rows.

    Returns one row per field, plus an 'all' row that merges the per-field sketches.
    """
    tokenized = texts.select(
        "field", F.xxhash64("text").alias("text_hash"), words("text").alias("words")
    )
    occurrences = tokenized.select("*", F.posexplode_outer("words").alias("at", "word"))
    sketch_inputs = {
        "words": F.when(F.isnotnull("word"), F.xxhash64("word")),
        "texts": F.when(F.coalesce("at", F.lit(0)) == 0, F.col("text_hash")),
    }
    partial_sketches = _group_for_partial_merge(occurrences, "field").agg(
        F.count("word").alias("n_words"),
        *[
            F.hll_sketch_agg(hash_col, DISTINCT_BITS).alias(name)
            for name, hash_col in sketch_inputs.items()
        ],
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}")
        for name in sketch_inputs
    ]
    with_rollup = partial_sketches.withColumn(
        "field", F.explode(F.array("field", F.lit("all")))
    )
    return with_rollup.groupBy("field").agg(
        F.sum("n_words").alias("n_words"), *estimates
    )


def quantile_cuts(
    df: DataFrame, key: str, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Return (key, feature, cut_no, n_rows, cut_value) with each feature's approximate equal-frequency bin edges."""
    probabilities = F.lit([i / n_bins for i in range(1, n_bins)])
    quantile_exprs = [
        F.percentile_approx(
            F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias(name)
        for name in features
    ]
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("n_rows"), *quantile_exprs)
        .unpivot([key, "n_rows"], list(features), "feature", "cuts")
        .select("*", F.posexplode("cuts").alias("index", "cut_value"))
        .selectExpr(key, "feature", "index + 1 AS cut_no", "n_rows", "cut_value")
    )
