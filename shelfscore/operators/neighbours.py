"""Nearest-neighbour search by cosine similarity, without a cross join.

Items are partitioned into cells of similar size using two levels of centroids: regions, then cells within each
region. Each query vector (seeker) first searches its own cell to get a lower bound on its k-th best similarity,
then probes only the cells whose boundaries are close enough to improve on that bound.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.sampling import uniform_draw
from shelfscore.functions.vectors import dot
from shelfscore.operators.frames import top_k, with_columns_computed_once
from shelfscore.operators.kernels import (
    top_k_in_block,
    find_probe_cells,
    assign_cells,
    nearest_centroid,
    to_matrix,
    train_centroids,
)
from shelfscore.operators.lexicon import VECTOR_SIZE
from shelfscore.runtime.scratch import (
    delete_materialized,
    materialize,
    materialize_with_totals,
)
from shelfscore.runtime.session import map_in_parallel, create_small_df
from shelfscore.runtime.sizing import shuffle_partitions

ITEMS_PER_CELL = 128

# Exact search replicates each seeker to a large fraction of the cells, and each shuffled row costs as much as
# thousands of cosine computations. At this cell count, let cells grow to this size before adding more.
EXACT_CELLS = 32
ITEMS_PER_EXACT_CELL = 4_096

# Cap the centroids, cell counts and training sample collected to the driver. Past the cap, cells grow instead.
MAX_CELLS = 1 << 18
SAMPLE_PER_CELL = 32
MAX_SAMPLE = 1 << 20

# Larger cells are split into blocks, so a task compares at most roughly this many seekers and items.
BLOCK_ROWS = 8_192


def nearest_neighbours(
    seekers: DataFrame,
    items: DataFrame,
    k: int,
    radius_factor: float = 1.0,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return (seeker, item, cosine, place) for each seeker's ``k`` nearest items, breaking ties by lowest item ID.

    ``seekers`` has columns (seeker, vector) and ``items`` has (item, vector). Zero vectors are dropped.
    The result is exact when ``radius_factor`` is 1. Lower values probe fewer cells, but can only miss
    items that are at least ``radius_factor`` times as far away as the k-th result.
    """
    # Among items with identical vectors, only the k lowest IDs can be returned.
    items = top_k(_normalize_vectors(items, size), ["unit"], ["item"], k).drop("place")
    items, totals = materialize_with_totals(items, "items", rows=F.count("*"))
    centroids = _train_cells(items, totals["rows"], size, is_exact=radius_factor >= 1)
    assign_cell_udf = F.arrow_udf(
        lambda vectors: pa.array(assign_cells(to_matrix(vectors), *centroids.value)),
        "int",
    )
    assigned = [
        df.withColumn("cell", assign_cell_udf("unit"))
        for df in (items, _normalize_vectors(seekers, size))
    ]
    items, seekers = map_in_parallel(items.sparkSession, materialize, assigned)

    own_cell_matches = materialize(
        _search(seekers.withColumn("floor", F.lit(-1.0)), items, k), "neighbours"
    )
    lower_bounds = own_cell_matches.filter(F.col("place") == k).selectExpr(
        "seeker", "cosine AS floor"
    )
    with_bounds = seekers.join(lower_bounds, "seeker", "left").fillna({"floor": -1.0})
    # Boundaries pass through the origin, so the search radius is the sine of the lower bound's angle.
    radius = F.when(
        F.col("floor") > 0, radius_factor * F.expr("sqrt(1 - floor * floor)")
    ).otherwise(1.0)
    probe_cells_udf = F.arrow_udf(
        lambda vectors, radii: find_probe_cells(
            to_matrix(vectors), radii.to_numpy(), *centroids.value
        ),
        "array<int>",
    )
    probes = materialize(
        with_bounds.withColumn(
            "cell", F.array_remove(probe_cells_udf("unit", radius), F.col("cell"))
        ),
        "routes",
    )
    centroids.destroy()
    other_cell_matches = _search(probes.withColumn("cell", F.explode("cell")), items, k)
    delete_materialized(seekers)
    return _top_k_neighbours(own_cell_matches.unionByName(other_cell_matches), k)


def _normalize_vectors(rows: DataFrame, size: int) -> DataFrame:
    components = ", ".join(f"vector[{i}] / norm" for i in range(size))
    with_norm = with_columns_computed_once(
        rows, norm=F.sqrt(dot("vector", "vector", size))
    ).filter("norm > 0")
    return with_norm.withColumn("unit", F.expr(f"array({components})")).drop(
        "vector", "norm"
    )


def _train_cells(
    items: DataFrame, n_items: int, size: int, is_exact: bool = False
) -> Broadcast:
    """Train and broadcast the region centroids and each region's cell centroids. Denser regions get more cells."""
    n_cells = min(math.ceil(n_items / ITEMS_PER_CELL), MAX_CELLS) or 1
    if is_exact:
        n_cells = min(
            n_cells, max(EXACT_CELLS, math.ceil(n_items / ITEMS_PER_EXACT_CELL))
        )
    sample_size = min(n_cells * SAMPLE_PER_CELL, MAX_SAMPLE)
    draw = uniform_draw("centres", "unit")
    sample_table = (
        items.filter(draw * n_items < 2 * sample_size)
        .select("unit")
        .distinct()
        .orderBy(draw)
        .limit(sample_size)
        .toArrow()
    )
    sample = to_matrix(sample_table["unit"]) if len(sample_table) else np.eye(1, size)
    region_centroids = train_centroids(sample, math.ceil(math.sqrt(n_cells)))
    region_ids = nearest_centroid(sample, region_centroids)
    region_samples = [
        sample[region_ids == region] for region in range(len(region_centroids))
    ]
    cell_centroids = [
        train_centroids(points, math.ceil(n_cells * len(points) / len(sample)))
        for points in region_samples
    ]
    return items.sparkSession.sparkContext.broadcast((region_centroids, cell_centroids))


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates.drop("place"), ["seeker"], [F.desc("cosine"), "item"], k)


def _search(seekers: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Find each seeker's top ``k`` items by comparing every seeker block with every item block in the same cell."""
    assignments = seekers.selectExpr("cell", "true AS seeks").union(
        items.selectExpr("cell", "false")
    )
    block_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count_if("seeks") / BLOCK_ROWS).alias("seeker_blocks"),
        F.ceil(F.count_if(~F.col("seeks")) / BLOCK_ROWS).alias("item_blocks"),
    )
    active_cells = block_counts.filter("seeker_blocks > 0 AND item_blocks > 0")
    block_lookup = F.broadcast(
        create_small_df(items.sparkSession, active_cells.collect(), active_cells.schema)
    )
    block_keys = ["cell", "seeker_block", "item_block"]

    def group_by_block(rows: DataFrame, side: str, other_side: str):
        replicated = rows.join(block_lookup, "cell").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({side}), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        return replicated.repartition(shuffle_partitions(rows), *block_keys).groupBy(
            *block_keys
        )

    dtypes = dict(seekers.dtypes + items.dtypes)
    cogrouped = group_by_block(seekers, "seeker", "item").cogroup(
        group_by_block(items, "item", "seeker")
    )
    schema = f"seeker {dtypes['seeker']}, item {dtypes['item']}, cosine double"
    return _top_k_neighbours(
        cogrouped.applyInArrow(
            lambda left, right: top_k_in_block(left, right, k), schema
        ),
        k,
    )
