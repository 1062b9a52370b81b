"""Tests that feed streaming jobs in batches, stopping after each and replaying the last micro-batch on restart."""

from __future__ import annotations

import pytest

from shelfscore.models.forest import ForestSettings
from shelfscore.models.relevance import RelevanceModel, list_saved_versions
from shelfscore.plans import features_sql
from shelfscore.sources.tables import Tables
from shelfscore.streaming import jobs, jobs_sql
from tests.odd_shop import CHANGES, FILES, EDGE_CASE_TABLES, RATED, RESULTS, UNRATED
from tests.plain_csv import accepted_pairs
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    write_rows,
    write_tables,
)


def run_in_micro_batches(spark, job, base_dir, table, batches, **options):
    data_dir = write_tables(
        base_dir / "data",
        **{name: rows for name, rows in EDGE_CASE_TABLES.items() if name != table},
    )
    for batch_id, rows in enumerate(batches):
        write_rows(
            base_dir / "data" / f"{table}.parquet" / f"{batch_id}.parquet", table, rows
        )
        result_df = job(spark, data_dir, base_dir / "out", **options)
        # Simulate a crash between writing the batch and committing it to the checkpoint.
        commit_files = list(
            (base_dir / "out").glob(f"*/_progress/commits/*{batch_id}*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
    return result_df


def test_file_ingest_deduplicates_resent_records(spark, tmp_path):
    resent_files = [(file_id + 10, feed, content) for file_id, feed, content in FILES]
    result_df = run_in_micro_batches(
        spark,
        jobs.stream_file_ingest,
        tmp_path,
        "input_files",
        [FILES[:1], resent_files, FILES[1:]],
    )
    assert_rows_equal(result_df, {row[1:] for row in accepted_pairs(FILES)})


def test_file_ingest_processes_all_sample_files(spark, shop):
    assert_rows_equal(
        jobs.stream_file_ingest(spark, shop),
        {row[1:] for row in accepted_pairs(read_rows(shop, "input_files"))},
    )


def test_ratings_are_counted_exactly_once(spark, odd_shop, tmp_path):
    result_df = run_in_micro_batches(
        spark,
        jobs.stream_query_ratings,
        tmp_path,
        "rated_pairs",
        [RATED[n::3] for n in range(3)],
    )
    assert_matches_sql(result_df, odd_shop, jobs_sql.QUERY_SCOREBOARD)


def test_daily_quality_handles_late_and_duplicate_log_rows(spark, odd_shop, tmp_path):
    batches = [RESULTS[8:], RESULTS[2:10], RESULTS]
    result_df = run_in_micro_batches(
        spark, jobs.stream_ranker_daily_quality, tmp_path, "search_results", batches
    )
    assert_matches_sql(result_df, odd_shop, jobs_sql.DAILY_RANKER_QUALITY)

    checkpoint_dir = tmp_path / "out" / "ranker_daily_quality" / "_progress"
    assert "RocksDB" in (checkpoint_dir / "offsets" / "0").read_text()
    state_df = spark.read.format("statestore").load(str(checkpoint_dir))
    assert (
        state_df.schema["key"].dataType.names == ["search_id", "slot"]
        and len(state_df.schema["value"].dataType) <= 1
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_brand_upserts_keep_latest_change_regardless_of_arrival_order(
    spark, odd_shop, tmp_path, newest_first
):
    changes = sorted(CHANGES, key=lambda change: (change[5], change[0]))
    batches = [changes[:1], changes[1:3], changes[3:]][:: -1 if newest_first else 1]
    result_df = run_in_micro_batches(
        spark, jobs.stream_brand_upserts, tmp_path, "attribute_changes", batches
    )
    assert_matches_sql(result_df, odd_shop, jobs_sql.CURRENT_BRANDS)


def test_stream_scoring_reuses_saved_model_and_matches_batch_scoring(
    spark, odd_shop, tmp_path
):
    batches = [UNRATED[::2], UNRATED[1::2]]
    forest_settings = ForestSettings(num_trees=5, max_depth=3)
    result_df = run_in_micro_batches(
        spark,
        jobs.stream_score_pairs,
        tmp_path,
        "unrated_pairs",
        batches,
        settings=forest_settings,
    )
    assert len(list_saved_versions(spark, tmp_path / "out" / "model")) == 1

    tables = Tables(spark, odd_shop)
    model = RelevanceModel.load(spark, tmp_path / "out" / "model")
    assert_rows_equal(
        result_df,
        as_tuples(
            model.score(
                tables.unrated,
                model.prepare_catalog(tables.descriptions, tables.attributes),
            )
        ),
    )
    unrated_sql = f"FROM ({features_sql.FEATURE_VECTORS}) WHERE source = 'unrated'"
    assert_matches_sql(
        result_df.drop("prediction"),
        odd_shop,
        f"SELECT * EXCLUDE (source, label, features) {unrated_sql}",
    )
