"""Tests for stored tables and the batch jobs that update them."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from shelfscore.plans import catalog, catalog_sql, features_sql, profiling
from shelfscore.runtime.session import create_small_df
from shelfscore.sources.stored import AppendTable, KeyedTable
from tests.odd_shop import BRAND, CHANGES, EDGE_CASE_TABLES, timestamp_at
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    write_tables,
)

SCHEMA = "key int, value string"


def test_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", SCHEMA)
    assert table.read().count() == 0
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "id AS key", "if(id = 3, raise_error('lost'), 'half') AS value"
    )
    with pytest.raises(PySparkException):
        table.commit(failing_df, 0)
    assert not table.has_commit(0)

    table.commit(create_small_df(spark, [(1, "first")], SCHEMA), 0)
    table.commit(create_small_df(spark, [(1, "replayed")], SCHEMA), 0)
    table.commit(create_small_df(spark, [(1, "second")], SCHEMA), 1)
    assert_rows_equal(
        AppendTable(spark, tmp_path / "table", SCHEMA).read(),
        [(1, "first"), (1, "second")],
    )


def test_appends_remain_idempotent_after_compaction(spark, tmp_path):
    def open_table() -> AppendTable:
        return AppendTable(spark, tmp_path / "table", SCHEMA, compact_every=2)

    for commit_ids in ([0, 1, 2], [1, 2, 3, 4, 0]):
        table = open_table()
        for commit_id in commit_ids:
            table.commit(create_small_df(spark, [(commit_id, "x")], SCHEMA), commit_id)
    for df in (table.read(), open_table().read()):
        assert_rows_equal(df, [(commit_id, "x") for commit_id in range(5)])
        assert {path.split("/")[-2].split("-")[0] for path in df.inputFiles()} == {
            "merged4",
            "changes",
        }


def test_upserts_survive_compaction_and_replay(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "table", SCHEMA, ["key"], compact_every=3)
    unchanged_rows = [(9, "x"), (9, "x"), (None, "y")]
    table.start_with(
        create_small_df(spark, [(0, "a"), (0, "b"), *unchanged_rows], SCHEMA)
    )
    latest_by_key = {}
    for commit_id in range(5):
        changes = {0: f"v{commit_id}", commit_id % 3 + 1: f"w{commit_id}"}
        table.commit(create_small_df(spark, changes.items(), SCHEMA), commit_id)
        table.commit(create_small_df(spark, [(0, "replayed")], SCHEMA), commit_id)
        latest_by_key |= changes
        assert_rows_equal(table.read(), [*latest_by_key.items(), *unchanged_rows])
    assert len(list((tmp_path / "table").glob("snapshot-*"))) == 2


def test_attribute_merge_handles_out_of_order_batches_and_is_idempotent(
    spark, odd_shop, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    newest_first = sorted(
        CHANGES, key=lambda change: (change[5], change[0]), reverse=True
    )
    for batch in (newest_first[:-3], newest_first[-3:]):
        merged_df = catalog.merge_attribute_changes(
            spark,
            write_tables(data_dir, **EDGE_CASE_TABLES | {"attribute_changes": batch}),
            output_dir,
        )
    assert_matches_sql(merged_df, odd_shop, catalog_sql.MERGED_ATTRIBUTES)

    files_before = sorted(output_dir.rglob("*"))
    assert_matches_sql(
        catalog.merge_attribute_changes(spark, odd_shop, output_dir),
        odd_shop,
        catalog_sql.MERGED_ATTRIBUTES,
    )
    assert sorted(output_dir.rglob("*")) == files_before


def test_incremental_feature_refresh_matches_full_rebuild(spark, odd_shop, tmp_path):
    merged_rows = [
        row[:3] for row in as_tuples(run_sql(odd_shop, catalog_sql.MERGED_ATTRIBUTES))
    ]
    rebuilt_dir = write_tables(
        tmp_path / "rebuilt", **EDGE_CASE_TABLES | {"product_attributes": merged_rows}
    )
    changed_df = catalog.refresh_changed_features(spark, odd_shop, tmp_path / "out")
    assert_matches_sql(
        catalog.feature_store(spark, tmp_path / "out").read(),
        rebuilt_dir,
        features_sql.MATCH_FEATURES,
    )

    (upsert_path,) = (tmp_path / "out" / "match_features").glob("changes-*")
    assert_rows_equal(
        spark.read.parquet(str(upsert_path)).select("source", "id"),
        as_tuples(changed_df.select("source", "id")),
    )


def test_refresh_restores_features_when_change_is_reverted(spark, tmp_path):
    changes = [
        (1, 6, BRAND, "Nut Co", False, timestamp_at(1), timestamp_at(1)),
        (2, 6, BRAND, "Empty", False, timestamp_at(2), timestamp_at(2)),
    ]
    for received_changes in (changes[:1], changes):
        data_dir = write_tables(
            tmp_path / "data",
            **EDGE_CASE_TABLES | {"attribute_changes": received_changes},
        )
        changed_df = catalog.refresh_changed_features(spark, data_dir, tmp_path / "out")
    assert set(as_tuples(changed_df.select("old_brand", "new_brand"))) == {
        ("Nut Co", "Empty")
    }
    assert_matches_sql(
        catalog.feature_store(spark, tmp_path / "out").read(),
        data_dir,
        features_sql.MATCH_FEATURES,
    )


def test_product_profiles_overwrites_previous_table(
    spark, odd_shop, small_shop, tmp_path
):
    catalog.product_profiles(spark, small_shop, tmp_path)
    catalog.product_profiles(spark, odd_shop, tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "product_profiles")),
        odd_shop,
        catalog_sql.PRODUCT_PROFILES,
    )


def test_validation_writes_invalid_rows_with_all_columns(spark, odd_shop, tmp_path):
    profiling.validate_inputs(spark, odd_shop, tmp_path)
    invalid_df = spark.read.parquet(str(tmp_path / "offending_rows")).filter(
        "table_name = 'rated_pairs' AND rule = 'bad_rating'"
    )
    expected = [
        row for row in EDGE_CASE_TABLES["rated_pairs"] if row[0] in (12, 16, 17)
    ]
    assert_rows_equal(
        [tuple(json.loads(row.row).values()) for row in invalid_df.collect()], expected
    )
