"""Histogram-based random forest training for large tables, with one Spark job per level across all trees.

The algorithm follows ``RandomForestRegressor``: 32 bins per feature, a Poisson bootstrap of all rows per tree, a
third of the features per node, and splits that minimize squared error. However, rows are binned once for all trees,
identical binned rows are deduplicated into counts, and no state is stored per (row, tree) pair.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.sampling import uniform_draw
from shelfscore.models.split_sums import (
    NUM_BINS,
    NO_SPLIT,
    find_best_splits,
    bin_features,
    level_sums,
    packed_blocks,
)
from shelfscore.operators.features import assemble_features
from shelfscore.operators.kernels import to_lists, to_matrix
from shelfscore.runtime import files
from shelfscore.runtime.scratch import delete_materialized, materialize_with_totals
from shelfscore.runtime.session import create_small_df
from shelfscore.runtime.sizing import training_partitions

# As in Spark ML, bin edges are estimated from a sample. The trees are still trained on every row.
EDGE_SAMPLE_ROWS = 20_000

MIN_ROWS_PER_SHARD = 500_000
MAX_ROWS_PER_SHARD = 2_000_000

# Fetching and unpacking a shard costs a task about as much as aggregating it for this many trees.
UNPACK_COST_IN_TREES = 3

_BLOCK_SCHEMA = "shard long, block long, bins binary, label binary, copies binary"

TreeSeed = tuple[int, int]


class BinnedTrees:
    """Trains one tree per seed in ``depths``. A tree's top levels are independent of its maximum depth."""

    def __init__(self, features: Sequence[str], depths: Mapping[TreeSeed, int]):
        self.features = features
        self.depths = depths

    def fit(self, examples: DataFrame) -> dict[TreeSeed, dict]:
        """Fit the trees to ``label``, which must not be null. ``examples`` is read twice and should be materialized."""
        thresholds = _compute_bin_edges(examples, self.features)
        empty = np.empty(0, np.int16)
        trees = [
            {"seed": seed, "depth": depth, "feature": empty, "cut": empty}
            for seed, depth in self.depths.items()
        ]
        with _cache_binned_blocks(examples, self.features, thresholds, len(trees)) as (
            blocks,
            n_groups,
        ):
            for level in range(max(self.depths.values())):
                active_trees = {
                    tree_id: tree
                    for tree_id, tree in enumerate(trees)
                    if level < tree["depth"]
                }
                _add_level(blocks, n_groups, active_trees, level, len(self.features))
        edges = np.array(
            [np.pad(cuts, (0, NUM_BINS - len(cuts))) for cuts in thresholds]
        )
        return {
            tree["seed"]: tree | {"threshold": edges[tree["feature"], tree["cut"]]}
            for tree in trees
        }


def _compute_bin_edges(
    examples: DataFrame, features: Sequence[str]
) -> list[np.ndarray]:
    """Return up to ``NUM_BINS - 1`` thresholds per feature that define approximately equal-frequency bins."""
    df = examples.select(
        *{"id"}.intersection(examples.columns), assemble_features(features), "label"
    )
    keyed = df.select(uniform_draw("bin-edges", *df.columns).alias("draw"), "features")
    # Without an id, duplicate rows share a sampling key. Aggregate them so one repeated row cannot fill the sample.
    counted = (
        keyed.withColumn("count", F.lit(1))
        if "id" in df.columns
        else keyed.groupBy(*keyed.columns).count()
    )
    sample = counted.orderBy("draw").limit(EDGE_SAMPLE_ROWS).toArrow()
    thresholds = []
    for column in to_matrix(sample["features"]).T:
        values, inverse = np.unique(column, return_inverse=True)
        cum_counts = np.bincount(inverse, sample["count"].to_numpy()).cumsum()
        indices = np.arange(len(values) - 1)
        if len(values) > NUM_BINS:
            indices = np.unique(
                [
                    np.abs(cum_counts[:-1] - cum_counts[-1] * i / NUM_BINS).argmin()
                    for i in range(1, NUM_BINS)
                ]
            )
        thresholds.append((values[indices] + values[indices + 1]) / 2)
    return thresholds


@contextmanager
def _cache_binned_blocks(
    examples: DataFrame,
    features: Sequence[str],
    thresholds: list[np.ndarray],
    n_trees: int,
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the cached blocks, partitioned by row shard and tree group (``team``), and the number of tree groups.

    Sharding affects the bootstrap, so it depends only on the data. Tree groups only increase parallelism.
    """
    spark = examples.sparkSession
    bins = F.arrow_udf(lambda rows: bin_features(rows, thresholds), "binary")(
        assemble_features(features)
    )
    binned = examples.select(bins.alias("bins"), F.col("label").cast("double"))
    deduplicated, totals = materialize_with_totals(
        binned.groupBy("bins", "label").agg(F.count("*").alias("copies")),
        "binned",
        rows=F.count("*"),
    )
    shards = training_partitions(
        spark, totals["rows"], MIN_ROWS_PER_SHARD, MAX_ROWS_PER_SHARD
    )
    n_groups = _choose_num_tree_groups(
        shards, spark.sparkContext.defaultParallelism, n_trees
    )
    blocks = (
        deduplicated.withColumn(
            "shard", F.pmod(F.xxhash64("bins", "label"), F.lit(shards)).cast("int")
        )
        .repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda rows: packed_blocks(rows), _BLOCK_SCHEMA)
        .withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
        .repartitionById(
            shards * n_groups, (F.col("shard") * n_groups + F.col("team")).cast("int")
        )
        .sortWithinPartitions("shard", "team", "block")
        .persist()
    )
    try:
        yield blocks, n_groups
    finally:
        blocks.unpersist()
        delete_materialized(deduplicated)


def _choose_num_tree_groups(shards: int, cores: int, n_trees: int) -> int:
    """Return the number of tree groups that minimizes the estimated time per level.

    Each group unpacks every shard, and a partial wave of tasks leaves cores idle.
    """

    def estimate_duration(teams: int) -> int:
        return math.ceil(shards * teams / cores) * (
            math.ceil(n_trees / teams) + UNPACK_COST_IN_TREES
        )

    return min(range(1, min(cores, n_trees) + 1), key=estimate_duration)


def _add_level(
    blocks: DataFrame, teams: int, trees: dict[int, dict], level: int, n_features: int
) -> None:
    seeds = {tree_id: tree["seed"] for tree_id, tree in trees.items()}
    compute_sums = partial(
        level_sums, trees=trees, teams=teams, level=level, n_features=n_features
    )
    splits = (
        blocks.mapInArrow(compute_sums, "tree long, shard long, sums binary")
        .repartition(blocks.sparkSession.sparkContext.defaultParallelism, "tree")
        .groupBy("tree")
        .applyInArrow(
            lambda partial_sums: find_best_splits(
                partial_sums, seeds, level, n_features
            ),
            "tree long, feature array<long>, cut array<long>, sides array<double>",
        )
        .toArrow()
    )
    for tree_id, feature, split_bin, child_stats in zip(
        *(column.to_numpy() for column in splits.columns)
    ):
        tree = trees[tree_id]
        tree["feature"] = np.append(tree["feature"], feature).astype(np.int16)
        tree["cut"] = np.append(tree["cut"], split_bin).astype(np.int16)
        if level + 1 == tree["depth"]:
            tree["bottom"] = child_stats.reshape(3, -1)


def save_trees(
    spark: SparkSession,
    trees: Sequence[dict],
    depth: int,
    n_features: int,
    path: str,
    **params,
) -> None:
    """Save ``trees``, truncated to ``depth``, to a new directory readable by ``RandomForestRegressionModel.load``."""

    def build_metadata(class_name: str, model_params: dict, **sizes: int) -> str:
        header = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
        }
        settings = {
            "paramMap": {"impurity": "variance", "maxDepth": depth, **model_params},
            "defaultParamMap": {},
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                **header,
                **settings,
                **sizes,
            }
        )

    count = {"numTrees": len(trees)}
    forest_metadata = [
        [
            build_metadata(
                "RandomForestRegressionModel",
                count | params,
                numFeatures=n_features,
                **count,
            )
        ]
    ]
    tree_metadata = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), 1.0)
        for tree_id in range(len(trees))
    ]
    nodes = pa.concat_tables(
        _serialize_nodes(tree_id, tree, depth) for tree_id, tree in enumerate(trees)
    )
    create_small_df(spark, forest_metadata, "value string").coalesce(1).write.text(
        files.join(path, "metadata")
    )
    tree_metadata_df = create_small_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(files.join(path, "treesMetadata"))
    spark.createDataFrame(nodes.combine_chunks()).coalesce(1).write.parquet(
        files.join(path, "data")
    )


def build_node_table(tree_id: int, tree: dict, depth: int) -> pa.Table:
    """Convert a tree, truncated to ``depth``, to the table format that ``TreeNodes`` expects."""
    nodes = _serialize_nodes(tree_id, tree, depth).flatten().flatten()
    return pa.table(
        {
            "tree": nodes["treeID"],
            "node": nodes["nodeData.id"],
            "value": nodes["nodeData.prediction"],
            "feature": nodes["nodeData.split.featureIndex"],
            "threshold": nodes["nodeData.split.leftCategoriesOrThreshold"]
            .combine_chunks()
            .flatten(),
            "left": nodes["nodeData.leftChild"],
            "right": nodes["nodeData.rightChild"],
        }
    )


def _serialize_nodes(tree_id: int, tree: dict, depth: int) -> pa.Table:
    """Return the reachable nodes down to ``depth`` in Spark ML's format, numbered in breadth-first order."""
    sums = np.hstack(
        [
            tree["bottom"].reshape(3, 2**level, -1).sum(axis=2)
            for level in range(depth + 1)
        ]
    )
    has_split = np.append(
        tree["cut"][: 2**depth - 1] != NO_SPLIT, np.zeros(2**depth, bool)
    )
    levels = [np.zeros(1, np.int64)]
    for _ in range(depth):
        levels.append((2 * levels[-1][has_split[levels[-1]], None] + [1, 2]).ravel())
    nodes = np.concatenate(levels)
    is_internal = has_split[nodes]
    parent = np.where(is_internal, nodes, 0)
    left, right = 2 * parent + 1, 2 * parent + 2
    weight = np.maximum(sums[0], 1)
    mean = sums[1] / weight

    def mask_leaves(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.where(is_internal, values, -1).astype(dtype)

    def make_struct(**fields) -> pa.StructArray:
        return pa.record_batch(fields).to_struct_array()

    node_data = make_struct(
        id=np.arange(len(nodes), dtype=np.int32),
        prediction=mean[nodes],
        impurity=np.maximum(sums[2] / weight - mean * mean, 0)[nodes],
        impurityStats=to_lists(sums.T[nodes]),
        rawCount=sums[0, nodes].astype(np.int64),
        gain=mask_leaves(
            weight[left]
            * weight[right]
            * ((mean[left] - mean[right]) / weight[parent]) ** 2,
            np.float64,
        ),
        leftChild=mask_leaves(np.searchsorted(nodes, left), np.int32),
        rightChild=mask_leaves(np.searchsorted(nodes, right), np.int32),
        split=make_struct(
            featureIndex=mask_leaves(tree["feature"][parent], np.int32),
            leftCategoriesOrThreshold=to_lists(tree["threshold"][parent, None]),
            numCategories=np.full(len(nodes), -1, np.int32),
        ),
    )
    return pa.table(
        {"treeID": np.full(len(nodes), tree_id, np.int32), "nodeData": node_data}
    )
