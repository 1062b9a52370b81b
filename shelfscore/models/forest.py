"""Random forest regression (Breiman, 2001), backed by Spark ML models.

Trees are independent, so a forest is split into *subforests* (``groves``): small, separately seeded Spark ML forests.
Each task then holds far fewer split statistics, the serial steps of one subforest overlap with the tasks of others,
and forests of different sizes share their first subforests. For large tables, ``binned_forest`` trains the trees.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.models.binned_forest import BinnedTrees, build_node_table, save_trees
from shelfscore.models.training import (
    fit_with_concurrency_limit,
    filter_labelled,
    training_set,
    with_ml_vector,
)
from shelfscore.models.tree_nodes import TreeNodes
from shelfscore.operators.features import FEATURES
from shelfscore.runtime import files
from shelfscore.runtime.scratch import scratch_path, temporary_scratch
from shelfscore.runtime.session import map_in_parallel, create_small_df
from shelfscore.runtime.sizing import input_bytes

TREES_PER_SUBFOREST = 20

# Spark ML's estimator caches a weight and a node ID per (row, tree) pair, so cap the number of rows it is used for.
MAX_ESTIMATOR_ROWS_SETTING = "spark.shelfscore.mostEstimatorRows"
MAX_ESTIMATOR_ROWS = 100_000

# Above this input size, vectorized scoring is worth the cost of extracting the nodes from the Spark ML models.
MOST_TRANSFORM_BYTES = 16 << 20

# Limits the data collected and broadcast; 200 trees of depth 10 have at most 409,400 nodes.
MAX_NODES = 10_000_000

_SETTINGS_SCHEMA = "num_trees int, max_depth int, seed bigint, features array<string>"


class Subforest(NamedTuple):
    num_trees: int
    max_depth: int
    seed: int

    @property
    def column(self) -> str:
        """The name of this subforest's prediction column."""
        return f"_grove_{self.num_trees}_{self.max_depth}_{self.seed:x}"


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 200
    max_depth: int = 10
    seed: int = 0

    def __post_init__(self):
        if min(self.num_trees, self.max_depth) < 1:
            raise ValueError("a forest needs at least one tree and one level")
        if self.num_trees * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(f"{self} could grow beyond {MAX_NODES} nodes")

    @property
    def groves(self) -> list[Subforest]:
        return [
            Subforest(
                min(TREES_PER_SUBFOREST, self.num_trees - first_tree),
                self.max_depth,
                random.Random(f"{self.seed}:{first_tree}").getrandbits(62),
            )
            for first_tree in range(0, self.num_trees, TREES_PER_SUBFOREST)
        ]

    @property
    def mean_of_trees(self) -> str:
        """The SQL expression that averages the subforest prediction columns, weighted by tree count."""
        weighted_sum = " + ".join(
            f"{subforest.num_trees} * {subforest.column}" for subforest in self.groves
        )
        return f"({weighted_sum}) / {self.num_trees}"


DEFAULT_FOREST_SETTINGS = ForestSettings()


class FittedSubforests(Mapping[Subforest, RandomForestRegressionModel]):
    """A mapping from each subforest to its fitted Spark ML model."""

    def __init__(
        self,
        spark: SparkSession,
        features: Sequence[str],
        models: Mapping[Subforest, RandomForestRegressionModel | None],
    ):
        self.spark = spark
        self.features = tuple(features)
        self._models = models

    def __getitem__(self, subforest: Subforest) -> RandomForestRegressionModel:
        return self._models[subforest]

    def __iter__(self) -> Iterator[Subforest]:
        return iter(self._models)

    def __len__(self) -> int:
        return len(self._models)

    @cached_property
    def nodes(self) -> TreeNodes:
        return TreeNodes.of(self.spark, list(self.values()), self.features)

    def save(self, path: str) -> None:
        map_in_parallel(
            self.spark,
            lambda subforest: self[subforest].save(_subforest_path(subforest, path)),
            self,
        )

    @staticmethod
    def load(
        spark: SparkSession,
        features: Sequence[str],
        groves: Sequence[Subforest],
        path: str,
    ) -> FittedSubforests:
        models = map_in_parallel(
            spark,
            RandomForestRegressionModel.load,
            [_subforest_path(s, path) for s in groves],
        )
        return FittedSubforests(spark, features, dict(zip(groves, models)))


class SavedSubforests(FittedSubforests):
    """Subforests loaded lazily from ``path``. Vectorized scoring needs only their nodes, not the Spark ML models."""

    def __init__(
        self,
        spark: SparkSession,
        features: Sequence[str],
        groves: Sequence[Subforest],
        path: str,
    ):
        super().__init__(spark, features, dict.fromkeys(groves))
        self.path = path

    def __getitem__(self, subforest: Subforest) -> RandomForestRegressionModel:
        return self._loaded[subforest]

    @cached_property
    def _loaded(self) -> FittedSubforests:
        return self.load(self.spark, self.features, list(self), self.path)

    @cached_property
    def nodes(self) -> TreeNodes:
        num_trees_by_path = {
            _subforest_path(subforest, self.path): subforest.num_trees
            for subforest in self
        }
        return TreeNodes.read(
            self.spark, num_trees_by_path, self.features, max(s.max_depth for s in self)
        )


class BinnedSubforests(FittedSubforests):
    """Subforests trained by ``binned_forest``. Their Spark ML models are built lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        features: Sequence[str],
        trees: Mapping[Subforest, Sequence[dict]],
    ):
        super().__init__(spark, features, dict.fromkeys(trees))
        self.trees = trees

    def __getitem__(self, subforest: Subforest) -> RandomForestRegressionModel:
        return self._loaded[subforest]

    @cached_property
    def _loaded(self) -> FittedSubforests:
        with temporary_scratch(self.spark):
            path = scratch_path(self.spark, "groves")
            self.save(path)
            return self.load(self.spark, self.features, list(self), path)

    @cached_property
    def nodes(self) -> TreeNodes:
        trees = [
            (tree, s.max_depth)
            for s, subforest_trees in self.trees.items()
            for tree in subforest_trees
        ]
        table = pa.concat_tables(
            build_node_table(tree_id, *tree) for tree_id, tree in enumerate(trees)
        )
        return TreeNodes(table, self.features, max(s.max_depth for s in self))

    def save(self, path: str) -> None:
        def save_subforest(subforest: Subforest) -> None:
            model_dir = _subforest_path(subforest, path)
            params = {"featuresCol": "_features", "predictionCol": subforest.column}
            save_trees(
                self.spark,
                self.trees[subforest],
                subforest.max_depth,
                len(self.features),
                model_dir,
                **params,
            )

        map_in_parallel(self.spark, save_subforest, self)


class Forest:
    """A fitted random forest that takes the ``features`` columns as input."""

    def __init__(
        self,
        spark: SparkSession,
        groves: FittedSubforests,
        features: Sequence[str],
        settings: ForestSettings,
    ):
        self.spark = spark
        self.groves = groves
        self.features = tuple(features)
        self.settings = settings

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the mean prediction across trees as column ``name``, without rounding or clipping."""
        scored = with_subforest_predictions(rows, self.features, self.groves)
        return scored.withColumn(name, F.expr(self.settings.mean_of_trees)).drop(
            *[s.column for s in self.groves]
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add ``base_value``, ``contributions`` in feature order, and their sum as ``prediction``.

        At each split on the decision path, the change in the node's mean label is attributed to the split feature.
        """
        terms = (F.col("contributions")[i] for i in range(len(self.features)))
        return self.nodes.with_contributions(rows).withColumn(
            "prediction", sum(terms, F.col("base_value"))
        )

    def predict_with_spread(self, rows: DataFrame) -> DataFrame:
        """Add the mean ``prediction`` across trees and the standard deviation ``spread``, an uncertainty estimate."""
        return self.nodes.with_moments(rows)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared-error reduction, averaged over trees; 0 if no tree splits."""
        totals = sum(
            s.num_trees * model.featureImportances.toArray()
            for s, model in self.groves.items()
        )
        return dict(zip(self.features, (totals / (totals.sum() or 1)).tolist()))

    @property
    def nodes(self) -> TreeNodes:
        return self.groves.nodes

    def save(self, path: str) -> None:
        """Save the subforests, settings and feature order to a new directory."""
        self.groves.save(path)
        row = (
            self.settings.num_trees,
            self.settings.max_depth,
            self.settings.seed,
            list(self.features),
        )
        create_small_df(self.spark, [row], _SETTINGS_SCHEMA).write.json(
            files.join(path, "settings")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a forest written by ``save``. Loading is lazy, so ``path`` must exist while the forest is in use."""
        *values, features = spark.read.json(
            files.join(path, "settings"), _SETTINGS_SCHEMA
        ).first()
        settings = ForestSettings(*values)
        return cls(
            spark,
            SavedSubforests(spark, features, settings.groves, path),
            features,
            settings,
        )


def fit_forest(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> Forest:
    """Fit a forest that predicts ``label`` from the ``features`` columns, using all labelled rows."""
    return Forest(
        rows.sparkSession,
        fit_subforests(rows, features, settings.groves),
        features,
        settings,
    )


def fit_subforests(
    rows: DataFrame, features: Sequence[str], groves: Sequence[Subforest]
) -> FittedSubforests:
    """Fit each subforest on all labelled rows. ``rows`` is read several times and should be materialized."""
    max_estimator_rows = int(
        rows.sparkSession.conf.get(MAX_ESTIMATOR_ROWS_SETTING, str(MAX_ESTIMATOR_ROWS))
    )
    fit_fn = (
        _fit_binned_subforests
        if filter_labelled(rows).count() > max_estimator_rows
        else _fit_with_estimator
    )
    return fit_fn(rows, features, groves)


def _fit_binned_subforests(
    rows: DataFrame, features: Sequence[str], groves: Sequence[Subforest]
) -> FittedSubforests:
    """Fit all trees in shared passes. Subforests with the same seed are truncations of the deepest one."""
    by_depth = sorted(groves, key=lambda subforest: subforest.max_depth)
    depths = {
        (subforest.seed, i): subforest.max_depth
        for subforest in by_depth
        for i in range(subforest.num_trees)
    }
    trees = fit_with_concurrency_limit(
        BinnedTrees(features, depths), filter_labelled(rows)
    )
    by_subforest = {
        subforest: [trees[subforest.seed, i] for i in range(subforest.num_trees)]
        for subforest in groves
    }
    return BinnedSubforests(rows.sparkSession, features, by_subforest)


def _fit_with_estimator(
    rows: DataFrame, features: Sequence[str], groves: Sequence[Subforest]
) -> FittedSubforests:
    """Fit the subforests in parallel, with only enough concurrency to keep the cores busy."""
    spark = rows.sparkSession
    with training_set(rows, features) as examples:

        def fit_subforest(subforest: Subforest) -> RandomForestRegressionModel:
            estimator = RandomForestRegressor(
                numTrees=subforest.num_trees,
                maxDepth=subforest.max_depth,
                seed=subforest.seed,
                predictionCol=subforest.column,
                featureSubsetStrategy="onethird",
                cacheNodeIds=True,
                checkpointInterval=-1,
            )
            return fit_with_concurrency_limit(estimator, examples).setFeaturesCol(
                "_features"
            )

        concurrency = math.ceil(
            2 * spark.sparkContext.defaultParallelism / examples.rdd.getNumPartitions()
        )
        return FittedSubforests(
            spark,
            features,
            dict(
                zip(groves, map_in_parallel(spark, fit_subforest, groves, concurrency))
            ),
        )


def with_subforest_predictions(
    rows: DataFrame, features: Sequence[str], groves: FittedSubforests
) -> DataFrame:
    """Add a prediction column for each subforest.

    ``transform`` evaluates all trees one row at a time, and the trees do not fit in the CPU cache. Large jobs
    instead evaluate one tree at a time on a batch of rows, which gives identical results.
    """
    if not rows.isStreaming and (
        isinstance(groves, BinnedSubforests) or input_bytes(rows) > MOST_TRANSFORM_BYTES
    ):
        return groves.nodes.with_means(
            rows, {s.column: (s.num_trees, s.max_depth) for s in groves}
        )
    assembled = with_ml_vector(rows, features, "_features")
    return PipelineModel(list(groves.values())).transform(assembled).drop("_features")


def _subforest_path(subforest: Subforest, path: str) -> str:
    return files.join(path, f"grove-{subforest.seed:x}")
