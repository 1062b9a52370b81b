"""Jobs that train relevance models and score unrated pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.sampling import assign_split
from shelfscore.functions.text import normalize
from shelfscore.models.backlog import ScoringRun
from shelfscore.models.forest import DEFAULT_FOREST_SETTINGS, ForestSettings, fit_forest
from shelfscore.models.intervals import calibrate_intervals
from shelfscore.models.relevance import RelevanceModel, list_saved_versions
from shelfscore.models.tuning import (
    WIDE_GRID,
    Candidate,
    out_of_fold_predictions,
    tune_forest,
)
from shelfscore.operators.catalog import drop_null_product_uids
from shelfscore.operators.features import assemble_features
from shelfscore.operators.frames import top_k, union_all, with_query
from shelfscore.operators.lexicon import Lexicon
from shelfscore.plans.features import model_features
from shelfscore.runtime import files
from shelfscore.runtime.scratch import materialize, output_folder
from shelfscore.runtime.session import run_in_parallel
from shelfscore.sources.csv_files import write_csv
from shelfscore.sources.tables import Tables


def _all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialize features for both pair tables. Only rated pairs have a label."""
    tables = Tables(spark, data_dir)
    return materialize(model_features(tables, tables.pairs), "features")


def _unrated(features: DataFrame) -> DataFrame:
    return features.filter(F.col("source") == "unrated")


def _fit_model(
    tables: Tables, lexicon: Lexicon | None, settings: ForestSettings
) -> RelevanceModel:
    catalog = tables.descriptions, tables.attributes, tables.stop_words
    return RelevanceModel.fit(tables.rated, *catalog, lexicon, settings)


def load_or_train_model(
    tables: Tables, model_dir: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> RelevanceModel:
    """Load the model from ``model_dir``. If none exists, first train and save one using the supplied word vectors."""
    if not list_saved_versions(tables.spark, model_dir):
        _fit_model(tables, Lexicon(tables.word_vectors), settings).save(model_dir)
    return RelevanceModel.load(tables.spark, model_dir)


def train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> None:
    """Train shared word vectors and a random forest on the rated pairs, and save them as one model."""
    _fit_model(Tables(spark, data_dir), None, settings).save(model_dir)


def score_pairs(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score the unrated pairs with a saved model, without reading ratings or retraining."""
    tables = Tables(spark, data_dir)
    model = RelevanceModel.load(spark, model_dir)
    scored = model.score(
        tables.unrated, model.prepare_catalog(tables.descriptions, tables.attributes)
    )
    return scored.select("id", "title_match", "title_cosine", "prediction")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train word vectors and a forest, save them as ``model``, then reload the model to score the unrated pairs."""
    model_dir = files.join(output_folder(spark, output_dir), "model")
    train_model(spark, data_dir, model_dir, settings)
    return score_pairs(spark, data_dir, model_dir)


def score_with_tuned_model(
    spark: SparkSession, data_dir: str, grid: Sequence[Candidate] = WIDE_GRID
) -> DataFrame:
    """Run a grid search on all rated pairs and score the unrated pairs with the best forest.

    The default grid includes candidates that use all eight features.
    """
    features = _all_features(spark, data_dir)
    tuned = tune_forest(features, grid)
    tuning_summary = {**tuned.winner.summary, "cv_rmse": tuned.cv_rmse}
    scored = tuned.forest.predict(_unrated(features))
    return scored.select(
        "id",
        "prediction",
        *[F.lit(value).alias(name) for name, value in tuning_summary.items()],
    )


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    coverage: float = 0.9,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Compute a prediction interval for each pair's rating at the target ``coverage`` (90% by default).

    Training and calibration use only the training split, so the holdout gives an unbiased estimate of coverage.
    """
    features = _all_features(spark, data_dir).withColumn(
        "side", F.when(F.col("source") == "rated", assign_split("id"))
    )
    train = features.filter(F.col("side") == "train")
    forest, oof_predictions = run_in_parallel(
        spark,
        lambda: fit_forest(train, settings=settings),
        lambda: materialize(
            out_of_fold_predictions(train, settings).select("label", "prediction"),
            "out-of-fold",
        ),
    )
    intervals = calibrate_intervals(oof_predictions, coverage).apply(
        forest.predict(features)
    )
    return intervals.select(
        "source", "id", "label", "side", "prediction", "lower_bound", "upper_bound"
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Decompose each unrated pair's predicted relevance into a base value and per-feature contributions."""
    features = _all_features(spark, data_dir)
    explanations = fit_forest(features, settings=settings).explain(_unrated(features))
    return explanations.select(
        "id", assemble_features(), "prediction", "base_value", "contributions"
    )


def rerank_candidates(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Rank each query's unrated candidate products by predicted relevance and return the top ``k``."""
    tables = Tables(spark, data_dir)
    pairs = tables.pairs.withColumns(
        {"term": F.col("search_term"), "candidate": F.col("product_uid")}
    )
    features = materialize(
        model_features(tables, pairs).withColumn("query", normalize("term")), "features"
    )
    valid_pairs = _unrated(features).filter("query <> '' AND candidate IS NOT NULL")
    scored = fit_forest(features, settings=settings).predict(valid_pairs)
    candidates = materialize(
        scored.groupBy("query", F.col("candidate").alias("product_uid")).agg(
            F.max("prediction").alias("prediction")
        ),
        "candidates",
    )
    top_candidates = top_k(
        candidates, ["query"], [F.desc("prediction"), "product_uid"], k
    )
    counts = candidates.groupBy("query").agg(F.count("*").alias("n_candidates"))
    return top_candidates.join(counts, "query").select(
        "query", "place", "n_candidates", "product_uid", "prediction"
    )


def pick_pairs_to_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: int = 1000,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Select up to ``budget`` pairs to rate by uncertainty sampling and write them as CSV to ``pairs_to_rate``.

    Unrated pairs are deduplicated by query and product, keeping the lowest id, and ranked by disagreement
    among the forest's trees. Only the most uncertain pair per query is eligible, so the new training labels
    cover many queries. Ties go to the lower id.
    """
    tables = Tables(spark, data_dir)
    # Put the numeric product_uid first so that sorting rarely needs string comparisons.
    keys = ["product_uid", "query"]
    sort_cols = [F.desc("spread"), "id"]
    rated_keys = (
        with_query(drop_null_product_uids(tables.judged)).select(*keys).distinct()
    )
    deduplicated = top_k(
        with_query(drop_null_product_uids(tables.unrated)), keys, ["id"], 1
    ).drop("place")
    candidates = materialize(deduplicated.join(rated_keys, keys, "anti"), "open-pairs")

    pairs = union_all(
        [tables.judged, candidates.withColumn("candidate", F.col("product_uid"))]
    )
    features = materialize(model_features(tables, pairs), "features")
    predictions = fit_forest(features, settings=settings).predict_with_spread(
        features.filter("query IS NOT NULL")
    )
    scored = predictions.selectExpr(
        "query", "candidate AS product_uid", "id", "prediction", "spread"
    )
    scored = materialize(scored, "doubt")

    selected = materialize(
        top_k(scored, ["query"], sort_cols, 1)
        .orderBy(*sort_cols)
        .limit(budget)
        .select("id"),
        "chosen",
    )
    path = files.join(output_folder(spark, output_dir), "pairs_to_rate")
    write_csv(
        candidates.join(selected, "id", "semi").select(*tables.unrated.columns), path
    )
    flagged = scored.join(
        selected.withColumn("is_chosen", F.lit(True)), "id", "left"
    ).fillna(False, ["is_chosen"])
    return flagged.select(*scored.columns, "is_chosen")


def score_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    portions: int = 4,
    stop_after: int | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Score the unrated pairs in separately committed batches, resuming any previous run.

    ``stop_after`` limits the number of batches processed by this call. Returns all scores committed so far.
    """
    tables = Tables(spark, data_dir)
    run = ScoringRun(
        load_or_train_model(tables, files.join(output_dir, "model"), settings),
        output_dir,
    )
    if not run.is_planned():
        run.plan(tables.unrated, tables.descriptions, tables.attributes, portions)
    run.advance(stop_after)
    return run.scores.read()


def resume_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Score part of the backlog, then resume the run with no retraining and no lost or duplicate scores."""
    run_dir = output_folder(spark, output_dir)
    score_backlog(spark, data_dir, run_dir, portions=4, stop_after=2, settings=settings)
    return score_backlog(spark, data_dir, run_dir, settings=settings)
