"""Tests for the holdout accuracy and invariants of the forest training jobs, using their default settings."""

from __future__ import annotations

import csv
import logging
import math

import numpy as np
import pandas as pd
import pytest

from shelfscore.models.forest import ForestSettings
from shelfscore.models.relevance import RelevanceModel, list_saved_versions
from shelfscore.operators.features import FEATURE_SETS, FEATURES, MATCH_FEATURES
from shelfscore.plans import (
    classic,
    classic_sql,
    features_sql,
    rankers,
    rankers_sql,
    ratings,
    scoring,
)
from shelfscore.sources.schemas import FEEDS
from shelfscore.sources.tables import Tables
from tests.odd_shop import EDGE_CASE_TABLES
from tests.plain_csv import read_files
from tests.support import (
    as_tuples,
    assert_rows_equal,
    count_substring_matches,
    normalize_query,
    read_rows,
    frame_to_rows,
    run_sql,
    tokenize,
    write_tables,
)

TINY_FOREST = ForestSettings(num_trees=5, max_depth=3)


@pytest.fixture(scope="module")
def vectors(shop) -> pd.DataFrame:
    return run_sql(shop, features_sql.FEATURE_VECTORS).to_pandas()


@pytest.fixture(scope="module")
def examples(spark, shop, vectors) -> pd.DataFrame:
    return vectors.dropna(subset="label").merge(
        ratings.split_rated_pairs(spark, shop).toPandas(), on="id"
    )


@pytest.fixture(scope="module")
def lexical(shop) -> pd.DataFrame:
    return run_sql(shop, classic_sql.LEXICAL_FEATURES).to_pandas()


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def read_predictions(output_dir) -> list[tuple]:
    frames = [pd.read_csv(path) for path in output_dir.glob("*.csv")]
    assert all(list(frame.columns) == ["id", "prediction"] for frame in frames)
    return [row for frame in frames for row in frame_to_rows(frame, "id", "prediction")]


def assert_valid_predictions(
    scores: pd.DataFrame, vectors: pd.DataFrame, used=FEATURES
) -> pd.DataFrame:
    """Assert one in-range prediction per unrated pair, determined by its features and correlated with title match."""
    joined = vectors.query("source == 'unrated'").merge(
        scores, "outer", on="id", suffixes=("", "_found"), validate="1:1"
    )
    assert joined["prediction"].between(1, 3).all() and joined["source"].notna().all()
    assert joined["prediction"].corr(joined["title_match"]) > 0.2
    assert used is None or joined.groupby(list(used))["prediction"].nunique().max() == 1
    assert "title_match" not in scores or joined["title_match"].equals(
        joined["title_match_found"]
    )
    return joined


def test_classic_features_are_complete(spark, shop, lexical):
    actual = classic.relevance_features(spark, shop).toPandas()
    exact_cols = ("id", "relevance", *MATCH_FEATURES)
    assert_rows_equal(
        frame_to_rows(actual, *exact_cols),
        frame_to_rows(lexical.query("source == 'rated'"), *exact_cols),
    )
    assert np.array_equal(np.stack(actual["features"]), actual[list(FEATURES)])
    assert (actual[["title_distance", "brand_distance"]] >= 0).all(axis=None)
    assert (actual[["title_cosine", "brand_cosine"]].abs() <= 1).all(axis=None)


@pytest.mark.slow
def test_train_and_score(spark, shop, lexical, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "shelfscore"):
        scores = classic.train_and_score(spark, shop, tmp_path).toPandas()
    unrated = lexical.query("source == 'unrated'")
    assert (
        sorted(scores["id"]) == sorted(unrated["id"])
        and scores["prediction"].between(1, 3).all()
    )
    assert (
        scores.merge(unrated, on="id")[["prediction", "title_match"]].corr().iloc[0, 1]
        > 0.2
    )
    assert_rows_equal(
        read_predictions(tmp_path / "predictions"),
        frame_to_rows(scores, "id", "prediction"),
    )
    assert f"wrote {len(unrated)} predictions" in caplog.text


@pytest.mark.slow
def test_tune_and_evaluate(spark, shop, lexical, tmp_path):
    actual = classic.tune_and_evaluate(spark, shop, tmp_path).toPandas()
    assert_rows_equal(
        frame_to_rows(actual, "id", "relevance"),
        frame_to_rows(lexical.dropna(subset="relevance"), "id", "relevance"),
    )
    train = actual.query("side == 'train'")
    holdout = actual.query("side == 'holdout'")
    assert (
        abs(len(train) - 0.7 * len(actual)) <= 2 * math.sqrt(len(actual))
        and train["prediction"].isna().all()
    )
    ((max_depth, num_trees, feature_set, rmse),) = set(
        frame_to_rows(actual, "max_depth", "num_trees", "feature_set", "holdout_rmse")
    )
    assert (
        max_depth in (5, 10)
        and num_trees in (40, 100, 200)
        and feature_set in ("lexical", "semantic")
    )
    assert rmse == pytest.approx(
        root_mean_square(holdout["prediction"] - holdout["relevance"])
    )
    assert rmse < root_mean_square(holdout["relevance"] - train["relevance"].mean())
    assert_rows_equal(
        read_predictions(tmp_path / "holdout_predictions"),
        frame_to_rows(holdout, "id", "prediction"),
    )


@pytest.mark.slow
def test_cross_validate_grid(spark, shop, lexical):
    actual = classic.cross_validate_grid(spark, shop).toPandas()
    assert (
        len(set(frame_to_rows(actual, "max_depth", "num_trees", "feature_set")))
        == len(actual)
        == 12
    )
    assert set(actual["n_rows"]) == {lexical["relevance"].count()}
    assert list(actual.query("is_best")["mean_rmse"]) == [actual["mean_rmse"].min()]
    assert actual["mean_rmse"].max() < lexical["relevance"].std(ddof=0)


@pytest.mark.slow
def test_run_from_files(spark, shop, tmp_path):
    records = read_files(read_rows(shop, "input_files"))
    typed_tables = {
        table: [values for _, name, _, values in records if name == feed and values]
        for feed, table in FEEDS.items()
    }
    enriched = run_sql(
        write_tables(tmp_path / "typed", **typed_tables, stop_words=[]),
        classic_sql.ENRICHED_PAIRS,
    ).to_pandas()

    actual = classic.run_from_files(spark, shop, tmp_path).toPandas()
    expected = enriched.query("source == 'unrated' or relevance.notna()")
    assert_rows_equal(
        frame_to_rows(actual, "source", "id", "relevance"),
        frame_to_rows(expected, "source", "id", "relevance"),
    )
    scored = actual.query("side == 'scored'")
    holdout = actual.query("side == 'holdout'")
    assert_rows_equal(
        read_predictions(tmp_path / "predictions"),
        frame_to_rows(scored, "id", "prediction"),
    )
    assert_rows_equal(
        read_predictions(tmp_path / "holdout_predictions"),
        frame_to_rows(holdout, "id", "prediction"),
    )
    assert actual["holdout_rmse"].to_numpy() == pytest.approx(
        root_mean_square(holdout["prediction"] - holdout["relevance"])
    )


@pytest.mark.slow
def test_score_with_saved_model(spark, shop, vectors):
    joined = assert_valid_predictions(
        scoring.score_with_saved_model(spark, shop).toPandas(), vectors, used=None
    )
    assert joined["title_cosine_found"].between(-1, 1).all()


def test_loaded_model_reproduces_scores_without_training_data(
    spark, odd_shop, tmp_path
):
    tables = Tables(spark, odd_shop)
    model_dir = tmp_path / "model"
    catalog = tables.descriptions, tables.attributes
    scoring.train_model(spark, odd_shop, model_dir, ForestSettings(1, 1))
    model = RelevanceModel.fit(
        tables.rated, *catalog, tables.stop_words, settings=TINY_FOREST
    )
    model.save(model_dir)
    (model_dir / "version-999999-interrupted").mkdir()

    catalog_tables = {
        name: EDGE_CASE_TABLES[name]
        for name in ("product_descriptions", "product_attributes")
    }
    pairs = [
        *EDGE_CASE_TABLES["unrated_pairs"],
        (999, None, "Red  BOLT unheard", "red bolt unheard"),
    ]
    scores_df = scoring.score_pairs(
        spark,
        write_tables(tmp_path / "data", **catalog_tables, unrated_pairs=pairs),
        model_dir,
    )
    expected_df = model.score(tables.unrated, model.prepare_catalog(*catalog)).select(
        *scores_df.columns
    )
    assert_rows_equal(scores_df.where("id <> 999"), as_tuples(expected_df), 0)
    assert scores_df.where("id = 999").first().title_cosine == 1


@pytest.mark.slow
def test_score_with_tuned_model(spark, shop, vectors):
    actual = scoring.score_with_tuned_model(spark, shop).toPandas()
    ((feature_set, cv_rmse),) = set(frame_to_rows(actual, "feature_set", "cv_rmse"))
    assert_valid_predictions(actual, vectors, FEATURE_SETS[feature_set])
    assert cv_rmse < vectors["label"].std(ddof=0)


@pytest.mark.slow
def test_explain_predictions(spark, shop, vectors):
    joined = assert_valid_predictions(
        scoring.explain_predictions(spark, shop).toPandas(), vectors
    )
    assert np.allclose(np.stack(joined["features"]), np.stack(joined["features_found"]))
    assert np.allclose(
        joined["base_value"] + joined["contributions"].map(sum), joined["prediction"]
    )
    assert list(joined["base_value"].unique()) == [
        pytest.approx(vectors["label"].mean(), abs=0.05)
    ]


@pytest.mark.slow
def test_prediction_intervals(spark, shop, vectors, examples):
    actual = scoring.prediction_intervals(spark, shop).toPandas()
    assert (
        len(actual) == len(vectors)
        and actual.eval("1 <= lower_bound <= prediction <= upper_bound <= 3").all()
    )
    holdout = actual.query("side == 'holdout' and label.notna()")
    assert set(holdout["id"]) == set(examples.query("side == 'holdout'")["id"])
    assert 0.85 <= holdout.eval("lower_bound <= label <= upper_bound").mean() <= 0.97
    assert (
        max(
            frame.eval("upper_bound - lower_bound").mean()
            for frame in (actual, holdout)
        )
        < 1.5
    )


@pytest.mark.slow
def test_interrupted_run_resumes_with_saved_model(spark, shop, vectors, tmp_path):
    resumed_df = scoring.resume_scoring_run(spark, shop, tmp_path)
    assert set(assert_valid_predictions(resumed_df.toPandas(), vectors)["attempt"]) == {
        1,
        2,
    }
    tables = Tables(spark, shop)
    model = RelevanceModel.load(spark, tmp_path / "model")
    expected_df = model.score(
        tables.unrated, model.prepare_catalog(tables.descriptions, tables.attributes)
    )
    assert_rows_equal(
        resumed_df.select("id", "prediction"),
        as_tuples(expected_df.select("id", "prediction")),
        0,
    )

    files_before = sorted(tmp_path.rglob("*"))
    assert_rows_equal(
        scoring.score_backlog(spark, shop, tmp_path), as_tuples(resumed_df)
    )
    assert (
        sorted(tmp_path.rglob("*")) == files_before
        and len(list_saved_versions(spark, tmp_path / "model")) == 1
    )


def test_interrupted_feature_build_preserves_completed_batches(
    spark, odd_shop, tmp_path, monkeypatch
):
    original_features = RelevanceModel.features
    batch_sizes = []

    def fail_on_second_call(model, pairs_df, catalog):
        batch_sizes.append(pairs_df.count())
        if len(batch_sizes) == 2:
            raise InterruptedError
        return original_features(model, pairs_df, catalog)

    monkeypatch.setattr(RelevanceModel, "features", fail_on_second_call)
    with pytest.raises(InterruptedError):
        scoring.score_backlog(
            spark, odd_shop, tmp_path, portions=2, settings=TINY_FOREST
        )
    scores_df = scoring.score_backlog(spark, odd_shop, tmp_path)
    assert_rows_equal(
        scores_df.groupBy("attempt").count(), [(1, batch_sizes[0]), (2, batch_sizes[1])]
    )
    assert len(batch_sizes) == 3 and scores_df.count() == len(
        EDGE_CASE_TABLES["unrated_pairs"]
    )


@pytest.mark.slow
def test_selects_most_uncertain_pair_per_query_within_budget(
    spark, small_shop, tmp_path
):
    actual = scoring.pick_pairs_to_rate(
        spark, small_shop, tmp_path, budget=40
    ).toPandas()
    rated_keys = {
        (normalize_query(row[3]), row[1])
        for row in read_rows(small_shop, "rated_pairs")
        if row[4] is not None
    }
    unrated = sorted(read_rows(small_shop, "unrated_pairs"), reverse=True)
    min_ids = {
        (normalize_query(term), uid): id_
        for id_, uid, _, term in unrated
        if normalize_query(term) and uid is not None
    }
    assert_rows_equal(
        frame_to_rows(actual, "query", "product_uid", "id"),
        [(*key, min_ids[key]) for key in min_ids.keys() - rated_keys],
    )
    assert actual.eval("0 < spread ** 2 <= (3 - prediction) * (prediction - 1)").all()

    candidates = actual.sort_values(
        ["spread", "id"], ascending=[False, True]
    ).drop_duplicates("query")
    exported = pd.concat(map(pd.read_csv, (tmp_path / "pairs_to_rate").glob("*.csv")))
    assert (
        sorted(actual.query("is_chosen")["id"])
        == sorted(candidates["id"][:40])
        == sorted(exported["id"])
    )
    assert list(exported.columns) == [
        "id",
        "product_uid",
        "product_title",
        "search_term",
    ]


@pytest.mark.slow
def test_model_agrees_with_raters_on_most_ranker_comparisons(spark, shop):
    actual = rankers.model_rater_agreement(spark, shop).toPandas()
    human_cols = ("ranker", "query", "trial_ndcg", "live_ndcg")
    expected = run_sql(shop, rankers_sql.CHANGES_FROM_LIVE).to_pandas().dropna()
    assert_rows_equal(
        frame_to_rows(actual, *human_cols), frame_to_rows(expected, *human_cols)
    )
    for evaluator, delta_expr in [
        ("human", "trial_ndcg - live_ndcg"),
        ("model", "model_trial_ndcg - model_live_ndcg"),
    ]:
        verdicts = np.select(
            [actual.eval(delta_expr) > 1e-6, actual.eval(delta_expr) < -1e-6],
            ["better", "worse"],
            "same",
        )
        assert list(actual[f"{evaluator}_verdict"]) == list(verdicts)
    assert (
        actual[["model_trial_ndcg", "model_live_ndcg"]]
        .stack(future_stack=True)
        .between(0, 1)
        .all()
    )
    for _, non_ties in actual.query("human_verdict != 'same'").groupby("ranker"):
        agreement_rate = non_ties.eval("human_verdict == model_verdict").mean()
        assert (
            list(non_ties["agreement"].unique()) == [pytest.approx(agreement_rate)]
            and agreement_rate > 0.5
        )


def test_candidates_are_ranked_by_max_prediction(spark, small_shop, monkeypatch):
    class StubTitleMatchModel:
        def predict(self, df):
            return df.selectExpr("*", "double(title_match) AS prediction")

    monkeypatch.setattr(scoring, "fit_forest", lambda *_, **__: StubTitleMatchModel())
    max_scores_by_query = {}
    for _, product_uid, title, term in read_rows(small_shop, "unrated_pairs"):
        if product_uid is not None and normalize_query(term):
            scores = max_scores_by_query.setdefault(normalize_query(term), {})
            scores[product_uid] = max(
                scores.get(product_uid, 0),
                count_substring_matches(tokenize(term), tokenize(title)),
            )
    expected = [
        (query, rank, len(scores), product_uid, scores[product_uid])
        for query, scores in max_scores_by_query.items()
        for rank, (_, product_uid) in enumerate(
            sorted((-score, product_uid) for product_uid, score in scores.items())[:10],
            start=1,
        )
    ]
    assert_rows_equal(scoring.rerank_candidates(spark, small_shop), expected)


def test_ranker_evaluation_uses_deduplicated_log_rows(spark, odd_shop):
    actual = rankers.ranker_predicted_relevance(spark, odd_shop, TINY_FOREST).collect()
    matches = {}
    for _, slot, ranker, term, _, title, *_ in set(EDGE_CASE_TABLES["search_results"]):
        matches.setdefault((ranker, slot), []).append(
            count_substring_matches(tokenize(term), tokenize(title))
        )
    assert_rows_equal(
        [row[:4] for row in actual],
        [(*key, len(scores), np.mean(scores)) for key, scores in matches.items()],
    )
    assert all(1 <= row.mean_prediction <= 3.5 for row in actual)
    assert all(
        row.poor_share == (row.mean_prediction < 2)
        for row in actual
        if row.n_results == 1
    )
