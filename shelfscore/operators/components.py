"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation per node and a join, so adjacency lists are never collected. The edge
count never grows, and the number of steps grows only logarithmically with the longest path length.
Before the first step, each task applies local path compression to a bounded subset of the edges.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.joins import skew_join
from shelfscore.operators.kernels import as_stars
from shelfscore.runtime.scratch import (
    delete_materialized,
    materialize,
    materialize_with_totals,
)

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of the integer edges (a, b); root is the component's minimum ID."""
    oriented_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    input_edges, totals = materialize_with_totals(
        oriented_edges, "edges", edges=F.count("*")
    )
    coalesced_edges = input_edges.coalesce(
        math.ceil(totals["edges"] / EDGES_PER_TASK) or 1
    )
    current_edges = materialize(
        coalesced_edges.mapInArrow(
            partial(as_stars, most_edges=EDGES_PER_TASK), input_edges.schema
        ),
        "edges",
    )
    delete_materialized(input_edges)
    while not _is_star_forest(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges.selectExpr("high AS node", "low AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_stats = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("has_lower"), F.count("*").alias("degree")
    )
    return node_stats.filter("has_lower AND degree > 1").count() == 0


def _rewire(edges: DataFrame, end: str, *endpoint_exprs: str) -> DataFrame:
    """Materialize the distinct edges selected by ``endpoint_exprs`` and delete the materialized ``edges``.

    The expressions can reference ``lowest``, the minimum lower-ID neighbour of the node in column ``end``.
    """
    min_neighbours = materialize(
        edges.groupBy(F.col("high").alias(end)).agg(F.min("low").alias("lowest")),
        "lowest",
    )
    rewired_edges = materialize(
        skew_join(edges, min_neighbours, end).selectExpr(*endpoint_exprs).distinct(),
        "edges",
    )
    delete_materialized(edges, min_neighbours)
    return rewired_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-ID neighbours to the minimum of the node and its neighbours."""
    return _rewire(edges, "low", "high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the minimum of those neighbours."""
    return _rewire(
        edges, "high", "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def group_linked_queries(links: DataFrame) -> DataFrame:
    """Return (query, group_id, n_queries, n_products) for the connected components of (query, product_uid) links.

    Each query is represented by its minimum product_uid, reducing the bipartite graph to a product-only graph.
    """
    links = materialize(links.select("query", "product_uid").distinct(), "links")
    query_nodes = links.groupBy("query").agg(F.min("product_uid").alias("node"))
    roots = connected_components(
        skew_join(links, query_nodes, "query").selectExpr(
            "product_uid AS a", "node AS b"
        )
    )
    query_groups = skew_join(query_nodes, roots, "node").selectExpr(
        "query", "coalesce(root, node) AS group_id"
    )
    group_sizes = (
        query_groups.selectExpr("group_id", "true AS is_query")
        .union(roots.selectExpr("root", "false"))
        .groupBy("group_id")
        .agg(
            F.count_if("is_query").alias("n_queries"),
            (F.count_if(~F.col("is_query")) + 1).alias("n_products"),
        )
    )
    return skew_join(query_groups, group_sizes, "group_id").select(
        "query", "group_id", "n_queries", "n_products"
    )
