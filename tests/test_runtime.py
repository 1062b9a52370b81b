"""Tests for scratch storage and the CLI."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfscore import cli
from shelfscore.models.forest import ForestSettings
from shelfscore.models.relevance import RelevanceModel
from shelfscore.plans import catalog_sql
from shelfscore.runtime import files
from shelfscore.runtime.scratch import (
    delete_materialized,
    materialize,
    materialize_in_buckets,
    scratch_path,
    temporary_scratch,
)
from shelfscore.runtime.session import map_in_parallel
from shelfscore.runtime.sizing import coalesce_small_buckets
from tests.odd_shop import UNRATED
from tests.support import assert_matches_sql


def make_fake_cluster_session(settings: dict[str, str]):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_checkpoint_dir_on_cluster():
    assert scratch_path(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_cluster_session({}), "x")


def test_temporary_scratch_deletes_only_files_created_in_context(spark):
    existing_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        temp_paths = [
            df.inputFiles()[0]
            for df in map_in_parallel(spark, materialize, [existing_df, existing_df])
        ]
        assert all(files.exists(spark, path) for path in temp_paths)
    assert not any(files.exists(spark, path) for path in temp_paths)
    assert existing_df.count() == 3


def test_delete_materialized_ignores_derived_and_source_dataframes(spark, odd_shop):
    materialized_df = materialize(spark.range(3))
    source_df = spark.read.parquet(f"{odd_shop}/rated_pairs.parquet")
    delete_materialized(materialized_df.select("id"), source_df)
    assert materialized_df.count() == 3 and source_df.count()
    delete_materialized(materialized_df)
    assert not files.exists(spark, materialized_df.inputFiles()[0])


def test_small_buckets_are_coalesced_and_deleted_with_table(spark):
    cores = spark.sparkContext.defaultParallelism
    bucketed_df = materialize_in_buckets(
        spark.range(0, 100 * cores, 1, 1), "numbers", "id", 4 * cores
    )
    coalesced_df = coalesce_small_buckets(bucketed_df).mapInArrow(
        lambda batches: batches, "id long"
    )
    partition_counts = (
        coalesced_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) <= cores
        and sum(n_rows for _, n_rows in partition_counts) == 100 * cores
    )
    delete_materialized(bucketed_df)
    assert not files.exists(spark, bucketed_df.inputFiles()[0])


def test_cli_runs_job(spark, odd_shop, tmp_path, capsys):
    cli.main(
        [
            "product_profiles",
            odd_shop,
            "--output-dir",
            str(tmp_path),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    for subdir in ("product_profiles", "result"):
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / subdir)),
            odd_shop,
            catalog_sql.PRODUCT_PROFILES,
        )

    cli.main(["preview_pairs", odd_shop, "--n", "1"])
    assert capsys.readouterr().out.count("rated|") == 2


def test_saved_model_is_usable_after_scratch_cleanup(spark, odd_shop, tmp_path):
    model_dir = str(tmp_path / "model")
    result_path = str(tmp_path / "scores")
    cli.main(
        [
            "train_model",
            odd_shop,
            "--model-dir",
            model_dir,
            "--num-trees",
            "3",
            "--max-depth",
            "2",
        ]
    )
    cli.main(
        ["score_pairs", odd_shop, "--model-dir", model_dir, "--result", result_path]
    )
    assert RelevanceModel.load(spark, model_dir).forest.settings == ForestSettings(3, 2)
    assert spark.read.parquet(result_path).count() == len(UNRATED)


def test_cli_requires_output_dir_for_job_that_writes_output(capsys):
    with pytest.raises(SystemExit):
        cli.main(["train_and_score", "data"])
    assert "--output-dir" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
