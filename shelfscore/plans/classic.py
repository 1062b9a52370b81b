"""The classic relevance pipeline and its stages, from pairs and catalog data to prediction files.

Pairs are enriched and tokenized as described in ``operators.classic``, word vectors are trained
per text field, and a random forest is fitted on the eight features to predict ratings.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.sampling import assign_split
from shelfscore.models import tuning, word2vec
from shelfscore.models.forest import DEFAULT_FOREST_SETTINGS, ForestSettings, fit_forest
from shelfscore.models.metrics import rmse
from shelfscore.models.training import filter_labelled
from shelfscore.models.tuning import STANDARD_GRID, Candidate
from shelfscore.operators import classic
from shelfscore.operators.features import FEATURES, MATCH_FEATURES, assemble_features
from shelfscore.operators.frames import derive_label, stack, union_all
from shelfscore.operators.lexicon import VectorSpace
from shelfscore.plans.ingest import load_feeds
from shelfscore.runtime import files
from shelfscore.runtime.scratch import (
    materialize,
    materialize_with_totals,
    output_folder,
    scratch_path,
)
from shelfscore.runtime.session import run_in_parallel, create_small_df
from shelfscore.sources.csv_files import read_csv, write_csv
from shelfscore.sources.schemas import FEEDS
from shelfscore.sources.tables import Tables

log = logging.getLogger(__name__)


def enrich_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product's description, its brand and the query's word count to every pair."""
    tables = Tables(spark, data_dir)
    return classic.enrich_pairs(tables.pairs, tables.descriptions, tables.attributes)


def export_enriched_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the enriched rated pairs as CSV to ``enriched_pairs`` for external tools, and read them back."""
    tables = Tables(spark, data_dir)
    path = files.join(output_folder(spark, output_dir), "enriched_pairs")
    enriched = classic.enrich_pairs(
        tables.rated, tables.descriptions, tables.attributes
    ).drop("query_length")
    n_written = write_csv(enriched, path, single_file)
    log.info("wrote %d enriched pairs to %s", n_written, path)
    return read_csv(spark, path, enriched.schema)


def tokenize_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the four text fields of each enriched pair, removing stop words from the description only."""
    tables = Tables(spark, data_dir)
    token_cols = [
        f"{field}_tokens" for field in ("query", "title", "brand", "description")
    ]
    return tokenize_with_catalog(tables, tables.pairs).select(
        "source", "id", *token_cols
    )


def lexical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each query's tokens match the product's title, brand and description."""
    tables = Tables(spark, data_dir)
    scored = classic.with_match_scores(tokenize_with_catalog(tables, tables.pairs))
    return scored.select("source", "id", "product_uid", "relevance", *MATCH_FEATURES)


def fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train separate word vectors on the queries, titles and brands of the rated pairs."""
    tables = Tables(spark, data_dir)
    tokenized = materialize(
        tokenize_with_catalog(tables, tables.rated).drop("description_tokens"), "tokens"
    )
    return stack(
        "field", word2vec.fit_field_vectors(field_sentences(tokenized))
    ).withColumnRenamed("word", "token")


def relevance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight classic features for the rated pairs, using word vectors trained per field."""
    rated, _ = _rated_features(Tables(spark, data_dir))
    return rated.select("id", "relevance", *FEATURES, assemble_features())


def cross_validate_grid(
    spark: SparkSession, data_dir: str, grid: Sequence[Candidate] = STANDARD_GRID
) -> DataFrame:
    """Report the two-fold cross-validation RMSE of each random forest candidate and flag the best one."""
    rated, _ = _rated_features(Tables(spark, data_dir))
    labelled, totals = materialize_with_totals(
        filter_labelled(rated), "features", rows=F.count("*")
    )
    errors = tuning.cross_validate(labelled, grid)
    best = tuning.best_candidate(errors)
    return create_small_df(
        spark,
        [
            (*candidate.summary.values(), totals["rows"], error, candidate == best)
            for candidate, error in errors.items()
        ],
        "max_depth int, num_trees int, feature_set string, n_rows bigint, mean_rmse double, is_best boolean",
    )


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train on all rated pairs and write each unrated pair's predicted relevance as CSV to ``predictions``."""
    tables = Tables(spark, data_dir)
    rated, space = _rated_features(tables)
    folder = output_folder(spark, output_dir)
    return _score_unrated(
        tables, materialize(rated, "features"), space, settings, folder, single_file
    )


def tune_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    grid: Sequence[Candidate] = STANDARD_GRID,
) -> DataFrame:
    """Tune the forest on 70% of rated pairs and write predictions for the rest as CSV to ``holdout_predictions``."""
    rated, _ = _rated_features(Tables(spark, data_dir))
    return _tune_and_test(
        materialize(rated, "features"),
        grid,
        output_folder(spark, output_dir),
        single_file,
    )


def run_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    grid: Sequence[Candidate] = STANDARD_GRID,
) -> DataFrame:
    """Run the full pipeline from raw feed files to both CSV outputs, ``predictions`` and ``holdout_predictions``."""
    staging_dir = scratch_path(spark, "loaded")
    folder = output_folder(spark, output_dir)
    load_feeds(Tables(spark, data_dir).deliveries, staging_dir, *FEEDS)
    tables = Tables(spark, staging_dir, data_dir)

    features, space = _rated_features(tables)
    rated = materialize(features, "features")
    evaluated, scored = run_in_parallel(
        spark,
        lambda: _tune_and_test(rated, grid, folder, single_file),
        lambda: _score_unrated(tables, rated, space, settings, folder, single_file),
    )
    combined = stack(
        "source",
        {"rated": evaluated, "unrated": scored.withColumn("side", F.lit("scored"))},
    )
    holdout_rmse = evaluated.agg(rmse(label="relevance")).scalar().alias("holdout_rmse")
    return combined.select(
        "source", "id", "relevance", "side", "prediction", holdout_rmse
    )


def tokenize_with_catalog(tables: Tables, pairs: DataFrame) -> DataFrame:
    return classic.tokenize_pairs(
        pairs, tables.descriptions, tables.attributes, tables.stop_words
    )


def field_sentences(tokenized: DataFrame) -> dict[str, DataFrame]:
    return {
        field: tokenized.selectExpr("id", f"{field}_tokens AS words")
        for field in classic.EMBEDDED_FIELDS
    }


def _rated_features(tables: Tables) -> tuple[DataFrame, VectorSpace]:
    """Return the rated pairs with features and labels, and the word vectors trained on them."""
    matched = materialize(
        classic.with_match_scores(
            tokenize_with_catalog(tables, tables.rated), in_batches=True
        ),
        "tokens",
    )
    space = word2vec.fit_per_field_space(field_sentences(matched))
    return derive_label(classic.with_vector_features(matched, space)), space


def _score_unrated(
    tables: Tables,
    rated: DataFrame,
    space: VectorSpace,
    settings: ForestSettings,
    folder: str,
    single_file: bool,
) -> DataFrame:
    """Fit a forest and score unrated pairs, reusing the rated pairs' word vectors so that features match training."""
    forest = fit_forest(rated, settings=settings)
    path = files.join(folder, "predictions")
    matched = classic.with_match_scores(
        tokenize_with_catalog(tables, tables.unrated), in_batches=True
    )
    unrated = classic.with_vector_features(matched, space)
    predictions = forest.predict(unrated).select("id", "prediction")
    n_written = write_csv(predictions, path, single_file)
    log.info("wrote %d predictions to %s", n_written, path)
    return read_csv(tables.spark, path, predictions.schema, multi_line=False)


def _tune_and_test(
    rated: DataFrame, grid: Sequence[Candidate], folder: str, single_file: bool
) -> DataFrame:
    split_pairs = filter_labelled(rated).withColumn("side", assign_split("id"))
    is_holdout = F.col("side") == "holdout"
    tuned = tuning.tune_forest(split_pairs.filter(~is_holdout), grid)
    combined = union_all(
        [
            tuned.forest.predict(split_pairs.filter(is_holdout)),
            split_pairs.filter(~is_holdout),
        ]
    )
    evaluated, metrics = materialize_with_totals(
        combined.select("id", "relevance", "side", "prediction"),
        "tested",
        rmse=rmse(label="relevance"),
    )

    path = files.join(folder, "holdout_predictions")
    n_written = write_csv(
        evaluated.filter(is_holdout).select("id", "prediction"), path, single_file
    )
    log.info("wrote %d holdout predictions to %s", n_written, path)
    log.info("holdout RMSE %s with %s", metrics["rmse"], tuned.winner)
    best_param_cols = {
        name: F.lit(value) for name, value in tuned.winner.summary.items()
    }
    return evaluated.withColumns(
        {**best_param_cols, "holdout_rmse": F.lit(metrics["rmse"]).cast("double")}
    )
