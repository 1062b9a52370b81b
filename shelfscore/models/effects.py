"""Decomposition of ratings into additive query and product effects.

The effects minimize  sum((relevance - mean - query effect - product effect)^2) + penalty * sum(effect^2).
Given the product effects, the query effects have a closed-form solution. This leaves a linear system
with one unknown per product, solved with the preconditioned conjugate gradient variant of
Chronopoulos and Gear (1989): one job per iteration, with all vectors stored as DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.joins import skew_join
from shelfscore.runtime.scratch import (
    delete_materialized,
    materialize,
    materialize_with_totals,
)

CELLS_PER_TASK = 2_000_000

# A query or product with more (query, product) cells than this is a hot key and is salted across several tasks.
CELLS_PER_PART = 50_000

Step = Callable[[DataFrame], DataFrame]


def fit_effects(
    ratings: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-8,
    max_iterations: int = 1000,
) -> DataFrame:
    """Add query_level, product_level and fitted to rows of non-null (query, product_uid, relevance).

    Every effect is within ``tolerance`` of the exact solution: the system is diagonally dominant by
    ``penalty``, so each error is bounded by the largest residual divided by ``penalty``.
    """
    cells, totals = materialize_with_totals(
        ratings.groupBy("query", "product_uid").agg(
            F.count("*").alias("n"), F.sum("relevance").alias("total")
        ),
        "rating-cells",
        mean=F.try_divide(F.sum("total"), F.sum("n")),
        cells=F.count("*"),
    )
    mean = totals["mean"] or 0.0
    n = F.col("n")
    centered = F.col("total") - n * mean
    queries = cells.groupBy("query").agg(
        (F.sum(n) + penalty).alias("mass"), F.sum(centered).alias("query_excess")
    )
    # Iterations shuffle a surrogate key instead of the query text. Materialize it so it is stable across reads.
    queries = materialize(
        queries.withColumn("query_no", F.monotonically_increasing_id()), "queries"
    )
    cells = materialize(skew_join(cells, queries, "query", "inner"), "rating-cells")

    initial_state = cells.groupBy("product_uid").agg(
        (F.sum(n) + penalty).alias("weight"),
        (F.sum(n * (1 - n / F.col("mass"))) + penalty).alias("diagonal"),
        F.sum(centered - n * F.col("query_excess") / F.col("mass")).alias("residual"),
    )
    tasks = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(totals["cells"] / CELLS_PER_TASK),
    )
    with (
        _weighted_sums(
            cells, "product_uid", "query_no", n / F.col("mass"), tasks
        ) as aggregate_by_query,
        _weighted_sums(
            cells, "query_no", "product_uid", n, tasks
        ) as aggregate_by_product,
    ):

        def matvec(state: DataFrame) -> DataFrame:
            """Add ``image``, the system matrix times ``scaled``, by aggregating by query and then by product."""
            product_sums = aggregate_by_product(
                aggregate_by_query(state.selectExpr("product_uid", "scaled AS value"))
            )
            joined = state.join(product_sums.hint("shuffle_hash"), "product_uid")
            return joined.selectExpr(*state.columns, "weight * scaled - value AS image")

        products = _solve(
            matvec,
            materialize(initial_state, "effects"),
            tolerance * penalty,
            max_iterations,
        )
    query_effects = _sum_by_query(
        cells,
        products,
        (centered - n * F.col("effect")) / F.col("mass"),
        "query_effect",
    )
    joined = skew_join(
        skew_join(ratings, products, "product_uid"),
        query_effects,
        "query",
        left_keys=ratings,
    )
    return joined.select(
        *ratings.columns,
        (mean + F.col("query_effect")).alias("query_level"),
        (mean + F.col("effect")).alias("product_level"),
        (mean + F.col("query_effect") + F.col("effect")).alias("fitted"),
    )


def _sum_by_query(
    cells: DataFrame, products: DataFrame, term: Column, name: str
) -> DataFrame:
    return (
        skew_join(cells, products, "product_uid", "inner")
        .groupBy("query")
        .agg(F.sum(term).alias(name))
    )


@contextmanager
def _weighted_sums(
    cells: DataFrame, source: str, target: str, weight: Column, tasks: int
) -> Iterator[Step]:
    """Yield a function mapping (``source``, value) to (``target``, value) by summing ``weight`` * value over cells.

    The cells are partitioned once and cached until the context exits, so each call shuffles only values and sums.
    """
    salt_counts = cells.groupBy(source).agg(
        F.ceil(F.count("*") / CELLS_PER_PART).alias("parts")
    )
    hot_keys, totals = materialize_with_totals(
        salt_counts.filter("parts > 1"), "hot-keys", keys=F.count("*")
    )
    join_keys = [source, "part"] if totals["keys"] else [source]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        if totals["keys"]:
            df = df.join(F.broadcast(hot_keys), source, "left").fillna({"parts": 1})
            df = df.withColumn("part", salt).drop("parts")
        return df.repartition(tasks, *join_keys)

    edges = salt_and_repartition(
        cells.select(source, target, weight.alias("weight")),
        F.pmod(F.xxhash64(target), "parts"),
    ).persist()

    def aggregate(values: DataFrame) -> DataFrame:
        replicated = salt_and_repartition(
            values, F.expr("explode(sequence(0L, parts - 1))")
        )
        terms = edges.join(replicated.hint("shuffle_hash"), join_keys)
        return terms.groupBy(target).agg(F.expr("sum(weight * value) AS value"))

    try:
        edges.count()
        yield aggregate
    finally:
        edges.unpersist()
        delete_materialized(hot_keys)


def _solve(
    matvec: Step, start: DataFrame, residual_tolerance: float, max_iterations: int
) -> DataFrame:
    """Run conjugate gradient until no residual exceeds ``residual_tolerance``, then return (product_uid, effect)."""
    state = start.selectExpr(
        "*", "0d AS effect", "0d AS direction", "0d AS direction_image"
    )
    checkpoint, alpha, prev_rho = start, None, None
    for _ in range(max_iterations):
        state, totals = materialize_with_totals(
            matvec(state.withColumn("scaled", F.expr("residual / diagonal"))),
            "effects",
            energy=F.expr("sum(residual * scaled)"),
            curvature=F.expr("sum(image * scaled)"),
            worst=F.expr("coalesce(max(abs(residual)), 0d)"),
        )
        delete_materialized(checkpoint)
        checkpoint = state
        if totals["worst"] <= residual_tolerance:
            return state.select("product_uid", "effect")
        rho = totals["energy"]
        beta = rho / prev_rho if alpha else 0.0
        alpha = rho / (totals["curvature"] - (beta * rho / alpha if alpha else 0.0))
        prev_rho = rho
        direction = F.col("scaled") + beta * F.col("direction")
        direction_image = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_image,
                "direction": direction,
                "direction_image": direction_image,
            }
        ).drop("image")
    raise RuntimeError(f"the effects did not settle within {max_iterations} iterations")
