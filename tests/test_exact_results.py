"""Check that every job expressible in SQL matches its reference query."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shelfscore.plans import (
    catalog,
    catalog_sql,
    classic,
    classic_sql,
    features,
    features_sql,
    profiling,
    profiling_sql,
    rankers,
    rankers_sql,
    ratings,
    ratings_sql,
    search,
    search_sql,
    steps,
    steps_sql,
    vocabulary,
    vocabulary_sql,
)
from shelfscore.streaming import jobs as streams
from shelfscore.streaming import jobs_sql as streams_sql
from tests.odd_shop import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, planned_as_huge, write_tables

REFERENCE_SQL_BY_JOB = {
    classic.enrich_pairs: classic_sql.ENRICHED_PAIRS,
    classic.export_enriched_csv: classic_sql.EXPORTED_PAIRS,
    classic.tokenize_pairs: classic_sql.PAIR_TOKENS,
    classic.lexical_features: classic_sql.LEXICAL_FEATURES,
    features.clean_pair_features: features_sql.MATCH_FEATURES,
    features.embed_pair_text: features_sql.TEXT_VECTORS,
    features.pair_feature_vectors: features_sql.FEATURE_VECTORS,
    features.closest_word_similarity: features_sql.CLOSEST_WORDS,
    features.attribute_match_features: features_sql.ATTRIBUTE_MATCHES,
    features.tfidf_title_similarity: features_sql.TFIDF_SIMILARITY,
    features.bm25_description_scores: features_sql.BM25_SCORES,
    features.query_brand_mentions: features_sql.BRAND_MENTIONS,
    catalog.merge_brand_attributes: catalog_sql.BRAND_TEXTS,
    catalog.product_profiles: catalog_sql.PRODUCT_PROFILES,
    catalog.catalog_gaps: catalog_sql.CATALOG_GAPS,
    catalog.attribute_name_profile: catalog_sql.ATTRIBUTE_NAME_PROFILE,
    catalog.merge_attribute_changes: catalog_sql.MERGED_ATTRIBUTES,
    catalog.refresh_changed_features: catalog_sql.PAIRS_WITH_CHANGED_BRAND,
    profiling.preview_pairs: profiling_sql.FIRST_PAIRS,
    profiling.validate_inputs: profiling_sql.INPUT_FAULTS,
    profiling.feature_statistics: profiling_sql.FEATURE_STATISTICS,
    profiling.feature_drift: profiling_sql.FEATURE_DRIFT,
    profiling.cold_start_coverage: profiling_sql.COLD_START_COVERAGE,
    vocabulary.vocabulary_counts: vocabulary_sql.WORD_COUNTS,
    vocabulary.query_spelling_fixes: vocabulary_sql.SPELLING_FIXES,
    vocabulary.unmatched_query_words: vocabulary_sql.UNMATCHED_WORDS,
    ratings.baseline_rmse: ratings_sql.BASELINE_ERRORS,
    ratings.rating_noise: ratings_sql.RATING_NOISE,
    ratings.poorly_served_queries: ratings_sql.POORLY_SERVED_QUERIES,
    ratings.brand_relevance_summary: ratings_sql.BRAND_RATINGS,
    search.catalog_search: search_sql.BEST_WORD_MATCHES,
    rankers.ranker_ndcg: rankers_sql.RANKER_NDCG,
    rankers.ranker_query_changes: rankers_sql.CHANGES_FROM_LIVE,
    rankers.unrated_result_backlog: rankers_sql.UNRATED_RESULTS,
    rankers.features_at_search_time: rankers_sql.MATCHES_AT_SEARCH_TIME,
    streams.stream_query_ratings: streams_sql.QUERY_SCOREBOARD,
    streams.stream_ranker_daily_quality: streams_sql.DAILY_RANKER_QUALITY,
    streams.stream_brand_upserts: streams_sql.CURRENT_BRANDS,
    steps.csv_sink: steps_sql.UNRATED_PAIRS_AS_CSV,
    steps.row_count: steps_sql.ROW_COUNTS,
    steps.drop_blank_rows: steps_sql.NON_BLANK_ATTRIBUTES,
    steps.select_attribute: steps_sql.BRAND_ROWS,
    steps.project_columns: steps_sql.JUDGMENTS,
    steps.derive_label: steps_sql.LABELLED_PAIRS,
    steps.join_descriptions: steps_sql.PAIR_DESCRIPTIONS,
    steps.join_brand: steps_sql.PAIR_BRANDS,
    steps.fill_missing: steps_sql.FILLED_PAIR_BRANDS,
    steps.tokenize: steps_sql.QUERY_TOKENS,
    steps.word_count: steps_sql.QUERY_LENGTHS,
    steps.remove_stop_words: steps_sql.DESCRIPTION_TOKENS,
    steps.match_score: steps_sql.TITLE_MATCHES,
    steps.cosine_similarity: steps_sql.TITLE_COSINES,
    steps.euclidean_distance: steps_sql.TITLE_DISTANCES,
    steps.assemble_features: steps_sql.LEXICAL_VECTORS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def check_selected_jobs(request, spark, data_dir: str) -> dict[Callable, Future]:
    """Check the selected tests' jobs against their SQL concurrently, since a single job leaves most cores idle."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def check_job(job: Callable) -> None:
        assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(check_job, job) for job in jobs}


@pytest.fixture(scope="module")
def sample_checks(request, spark, shop):
    return check_selected_jobs(request, spark, shop)


@pytest.fixture(scope="module")
def odd_checks(request, spark, odd_shop):
    with planned_as_huge(spark):
        return check_selected_jobs(request, spark, odd_shop)


@parametrize_jobs
def test_matches_sql_on_sample_data(sample_checks, job):
    sample_checks[job].result()


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_salted_joins(odd_checks, job):
    odd_checks[job].result()


@pytest.mark.parametrize(
    ("job", "n_rows", "figures"),
    [
        (ratings.baseline_rmse, 3, (0, 0, None)),
        (profiling.validate_inputs, 14, (0, 0)),
        (profiling.feature_statistics, 8, (0, None, None, None, None, None)),
        (profiling.feature_drift, 4, (None, None, None, None)),
        (vocabulary.approx_vocabulary_size, 5, (0, 0, 0)),
        (search.approx_frequent_queries, 0, ()),
        (search.approx_nearest_products, 0, ()),
    ],
)
def test_empty_tables_produce_empty_metrics(spark, tmp_path, job, n_rows, figures):
    rows = job(
        spark, write_tables(tmp_path, **dict.fromkeys(EDGE_CASE_TABLES, []))
    ).collect()
    assert [row[-len(figures) :] for row in rows] == [figures] * n_rows
