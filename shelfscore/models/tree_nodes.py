"""Node-level access to fitted trees for batch scoring, feature contributions and prediction uncertainty."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.operators.features import assemble_features
from shelfscore.operators.frames import with_columns_computed_once
from shelfscore.operators.kernels import (
    forest_contributions,
    forest_moments,
    predict_forest_means,
    to_lists,
    to_matrix,
    extract_top_levels,
)
from shelfscore.runtime import files
from shelfscore.runtime.scratch import scratch_path, temporary_scratch
from shelfscore.runtime.session import map_in_parallel


class TreeNodes:
    """Forest nodes as a ``table`` of (tree, node, value, feature, threshold, left, right). Leaves have feature -1."""

    def __init__(self, table: pa.Table, features: Sequence[str], depth: int):
        self.table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        self.features = features
        self.depth = depth

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        models: Sequence[RandomForestRegressionModel],
        features: Sequence[str],
    ) -> TreeNodes:
        """Save each model to scratch and read its nodes back, since Spark ML only exposes them in saved models."""
        with temporary_scratch(spark):
            paths = [scratch_path(spark, "grove") for _ in models]
            map_in_parallel(
                spark, lambda i: models[i].save(paths[i]), range(len(models))
            )
            tree_counts = {
                path: model.getNumTrees for path, model in zip(paths, models)
            }
            return cls.read(
                spark,
                tree_counts,
                features,
                max(model.getMaxDepth() for model in models),
            )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        tree_counts: Mapping[str, int],
        features: Sequence[str],
        depth: int,
    ) -> TreeNodes:
        """Load the nodes of saved Spark ML forests. ``tree_counts`` maps each model path to its number of trees."""
        paths = list(tree_counts)
        tree_offsets = np.cumsum([0, *tree_counts.values()])

        def read_forest(forest_index: int) -> pa.Table:
            nodes_df = spark.read.parquet(files.join(paths[forest_index], "data"))
            return nodes_df.selectExpr(
                f"treeID + {tree_offsets[forest_index]} AS tree",
                "nodeData.id AS node",
                "nodeData.prediction AS value",
                "nodeData.split.featureIndex AS feature",
                "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0d) AS threshold",
                "nodeData.leftChild AS `left`",
                "nodeData.rightChild AS `right`",
            ).toArrow()

        return cls(
            pa.concat_tables(map_in_parallel(spark, read_forest, range(len(paths)))),
            features,
            depth,
        )

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add ``base_value`` (the mean root value) and per-feature ``contributions`` along the decision paths."""
        nodes, depth = self._arrays(), self.depth
        nodes["credit"] = self._credits(nodes)
        contributions_df = self._apply(
            df,
            "contributions",
            lambda matrix: forest_contributions(nodes, depth, matrix),
        )
        return contributions_df.withColumn(
            "base_value", F.lit(float(nodes["value"][nodes["roots"]].mean()))
        )

    def with_moments(self, df: DataFrame) -> DataFrame:
        """Add the mean (``prediction``) and population standard deviation (``spread``) of the per-tree predictions."""
        nodes, depth = self._arrays(), self.depth
        moments_df = self._apply(
            df, "_moments", lambda matrix: forest_moments(nodes, depth, matrix)
        )
        return moments_df.selectExpr(
            "* EXCEPT (_moments)", "_moments[0] AS prediction", "_moments[1] AS spread"
        )

    def with_means(
        self, df: DataFrame, subforests: Mapping[str, tuple[int, int]]
    ) -> DataFrame:
        """Add a mean prediction column for each group of consecutive trees, given as {name: (n_trees, depth)}."""
        nodes = self._arrays()
        shapes = list(subforests.values())
        scored_df = self._apply(
            df, "_means", lambda matrix: predict_forest_means(nodes, shapes, matrix)
        )
        return scored_df.withColumns(
            {name: F.col("_means")[i] for i, name in enumerate(subforests)}
        ).drop("_means")

    def _apply(
        self, df: DataFrame, output_col: str, kernel: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Add the array column ``output_col`` by applying ``kernel`` to each batch of feature rows."""
        kernel_udf = F.arrow_udf(
            lambda batch: to_lists(kernel(to_matrix(batch))), "array<double>"
        )
        assembled_df = with_columns_computed_once(
            df, _inputs=assemble_features(self.features)
        )
        return assembled_df.withColumn(output_col, kernel_udf("_inputs")).drop(
            "_inputs"
        )

    def _arrays(self) -> dict[str, np.ndarray]:
        """Flatten all trees into arrays indexed by global node id. A leaf's child pointers refer to the leaf itself."""
        columns = {
            name: self.table[name].to_numpy() for name in self.table.column_names
        }
        node_ids = np.arange(len(self.table))
        root_ids = node_ids - columns["node"]
        is_leaf = columns["feature"] < 0
        children = [
            np.where(is_leaf, node_ids, root_ids + columns[side])
            for side in ("left", "right")
        ]
        nodes = {
            "roots": np.unique(root_ids),
            "children": np.column_stack(children).ravel(),
            "feature": np.maximum(columns["feature"], 0).astype(np.int64),
            "threshold": columns["threshold"],
            "value": columns["value"],
        }
        return nodes | extract_top_levels(nodes, self.depth)

    def _credits(self, nodes: dict[str, np.ndarray]) -> np.ndarray:
        """Compute each feature's cumulative contribution along the path from the root to every node."""
        value = nodes["value"]
        feature = nodes["feature"]
        level_nodes = nodes["roots"]
        children = nodes["children"].reshape(-1, 2)
        contributions = np.zeros((len(value), len(self.features)))
        while len(parents := level_nodes[children[level_nodes, 0] != level_nodes]):
            for child in children[parents].T:
                contributions[child] = contributions[parents]
                contributions[child, feature[parents]] += value[child] - value[parents]
            level_nodes = children[parents].ravel()
        return contributions
