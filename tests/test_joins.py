from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscore.operators.joins import skew_join
from shelfscore.runtime.session import create_small_df
from tests.support import as_tuples, assert_rows_equal, session_settings

# Covers hot keys on the left, right and both sides, plus unmatched keys, duplicate rows and null keys.
LEFT_ROWS = [
    (key, n % 7)
    for key, n_rows in {1: 40, 2: 1, 3: 9, 4: 20, 6: 1, 8: 1, None: 15}.items()
    for n in range(n_rows)
]
RIGHT_ROWS = [
    (key, f"v{n % 5}")
    for key, n_rows in {1: 1, 2: 30, 3: 8, 5: 20, 6: 1, 9: 1, None: 15}.items()
    for n in range(n_rows)
]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "full", "semi", "anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = create_small_df(spark, LEFT_ROWS, "key bigint, a int")
    right_df = create_small_df(spark, RIGHT_ROWS, "key int, b string")
    expected_df = left_df.join(right_df, "key", how)
    salted_df = skew_join(left_df, right_df, "key", how)
    assert salted_df.dtypes == expected_df.dtypes
    assert_rows_equal(salted_df, as_tuples(expected_df))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_key_skewed_by_row_count_is_split_across_partitions(spark, hot_key, hot_side):
    skewed_df = spark.range(150_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS key", "id"
    )
    uniform_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        joined_df = skew_join(
            *(
                (skewed_df, uniform_df)
                if hot_side == "left"
                else (uniform_df, skewed_df)
            ),
            "key",
            "full",
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 150_000
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


def test_key_skewed_by_byte_size_is_split_across_partitions(spark):
    left_df = spark.range(50_000).selectExpr("id % 100 AS key", "id")
    right_df = spark.range(100).selectExpr(
        "id AS key", "repeat('x', if(id = 0, 30000, 10)) AS text"
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        sizes_df = (
            skew_join(left_df, right_df, "key")
            .groupBy(F.spark_partition_id())
            .agg(F.sum(F.length("text")))
        )
        partition_sizes = [size for _, size in sizes_df.collect()]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_small_left_side_avoids_shuffling_large_right_side(spark, how, capsys):
    left_df = create_small_df(spark, LEFT_ROWS, "key bigint, a int")
    right_df = spark.range(3, 3_000_000).selectExpr("id AS key", "id")
    joined_df = skew_join(left_df, right_df, "key", how)
    joined_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(joined_df, as_tuples(left_df.join(right_df, "key", how)))


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="how must be"):
        skew_join(spark.range(1), spark.range(1), "id", "cross")
