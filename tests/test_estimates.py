"""Check jobs with no reference SQL against brute-force results or their documented error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscore.operators import components
from shelfscore.operators import rankers as ranker_operators
from shelfscore.operators.frames import split_rows
from shelfscore.operators.rankers import bootstrap_mean_gain
from shelfscore.plans import (
    features,
    features_sql,
    profiling,
    rankers,
    rankers_sql,
    ratings,
    search,
    vocabulary,
)
from shelfscore.runtime.session import create_small_df
from tests.odd_shop import BRAND
from tests.support import (
    as_tuples,
    assert_rows_equal,
    normalize_query,
    read_rows,
    run_sql,
    tokenize,
    write_tables,
)


@pytest.fixture(params=["shop", "odd_shop"])
def data_dir(request) -> str:
    if request.param == "odd_shop":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


def read_valid_ratings(data_dir: str) -> list[tuple]:
    rows = [
        (id_, normalize_query(term), product, rating)
        for id_, product, _, term, rating in read_rows(data_dir, "rated_pairs")
    ]
    return [row for row in rows if row[1] and None not in row]


def find_connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component = {}
    for a, b in edges:
        smaller, larger = sorted(
            [component.setdefault(a, {a}), component.setdefault(b, {b})], key=len
        )
        larger |= smaller
        component.update(dict.fromkeys(smaller, larger))
    return component


def test_split_has_expected_proportions_and_depends_only_on_id(spark, shop):
    split = sorted(as_tuples(ratings.split_rated_pairs(spark, shop)))
    assert [row[0] for row in split] == sorted(
        row[0] for row in read_rows(shop, "rated_pairs")
    )
    for rows in (split, split[: len(split) // 2]):
        split_counts = Counter(row[1:] for row in rows)
        tolerance = math.sqrt(len(rows))
        assert set(split_counts) == {("train", 0), ("train", 1), ("holdout", None)}
        assert abs(split_counts["holdout", None] - 0.3 * len(rows)) <= 2 * tolerance
        assert abs(split_counts["train", 0] - split_counts["train", 1]) <= 4 * tolerance
    sample = split[::-7]
    assert_rows_equal(
        split_rows(
            create_small_df(
                spark, [row[:1] for row in sample], "id bigint"
            ).repartition(3)
        ),
        sample,
    )


def test_effects_match_closed_form_ridge_solution(spark, data_dir):
    valid_ratings = read_valid_ratings(data_dir)
    index = {
        node: i
        for i, node in enumerate({node for row in valid_ratings for node in row[1:3]})
    }
    design = np.zeros((len(valid_ratings), len(index)))
    mean = np.mean([row[3] for row in valid_ratings])
    for i, (_, query, product, _) in enumerate(valid_ratings):
        design[i, [index[query], index[product]]] = 1
    solution = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(index)),
        design.T @ [row[3] - mean for row in valid_ratings],
    )
    level = {node: mean + solution[i] for node, i in index.items()}
    expected = [
        (id_, q, p, level[q], level[p], level[q] + level[p] - mean)
        for id_, q, p, _ in valid_ratings
    ]
    assert_rows_equal(ratings.query_product_effects(spark, data_dir), expected, 2e-7)


def test_intent_groups_match_connected_components(spark, data_dir):
    expected = []
    for node, group in find_connected_components(
        row[1:3] for row in read_valid_ratings(data_dir) if row[3] >= 2.5
    ).items():
        if isinstance(node, str):
            products = [member for member in group if isinstance(member, int)]
            expected.append(
                (node, min(products), len(group) - len(products), len(products))
            )
    assert_rows_equal(ratings.query_intent_groups(spark, data_dir), expected)


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_connected_components_on_long_paths_and_star_graph(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    shuffled_ids = random.Random(0).sample(range(-300, 0), 300)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        *[(2**63 - 1, n) for n in range(500, 900)],
    ]
    edges_df = create_small_df(
        spark, [*edges, *edges[:9], (1000, 1000)], "a bigint, b bigint"
    )
    result_df = components.connected_components(edges_df.repartition(4))
    assert_rows_equal(
        result_df,
        [
            (node, min(group))
            for node, group in find_connected_components(edges).items()
            if node != min(group)
        ],
    )


def test_feature_bin_edges_approximate_exact_quantiles(spark, data_dir):
    exact = run_sql(data_dir, features_sql.FEATURE_VECTORS).to_pandas()
    bin_edges = (
        profiling.approx_feature_bins(spark, data_dir).toPandas().sort_values("cut_no")
    )
    assert len(bin_edges) == 2 * 8 * 31
    for (source, feature), rows in bin_edges.groupby(["source", "feature"]):
        values = exact.loc[exact["source"] == source, feature].to_numpy()
        assert (
            list(rows["cut_no"]) == list(range(1, 32))
            and rows["cut_value"].is_monotonic_increasing
        )
        assert set(rows["n_pairs"]) == {len(values)}
        tolerance = 0.005 + 1 / len(values)
        for quantile, edge in zip(rows["cut_no"] / 32, rows["cut_value"]):
            assert np.isclose(values, edge, atol=1e-9).any()
            assert (
                np.mean(values < edge - 1e-9) <= quantile + tolerance
                and np.mean(values <= edge + 1e-9) >= quantile - tolerance
            )


def test_vocabulary_estimates_are_within_five_percent(spark, data_dir):
    pairs = read_rows(data_dir, "rated_pairs") + read_rows(data_dir, "unrated_pairs")
    texts = {
        "query": [row[3] for row in pairs],
        "title": [row[2] for row in pairs],
        "description": [row[1] for row in read_rows(data_dir, "product_descriptions")],
        "brand": [
            row[2]
            for row in read_rows(data_dir, "product_attributes")
            if row[1] == BRAND
        ],
    }
    texts["all"] = [text for field_texts in texts.values() for text in field_texts]
    estimates = {
        row[0]: row[1:]
        for row in vocabulary.approx_vocabulary_size(spark, data_dir).collect()
    }
    assert set(estimates) == set(texts)
    for field, field_texts in texts.items():
        tokens = [word for text in field_texts for word in tokenize(text)]
        assert estimates[field][0] == len(tokens)
        assert estimates[field][1:] == pytest.approx(
            (len(set(tokens)), len(set(field_texts) - {None})), rel=0.05, abs=2
        )


def test_finds_frequent_queries_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = {
        "hot": 100_000,
        **{f"query {n}": n for n in range(100, 400, 5)},
        **{f"rare {n}": 1 for n in range(185_000)},
    }
    terms = [*Counter(counts).elements(), None, " "]
    random.Random(0).shuffle(terms)
    data_dir = write_tables(
        tmp_path,
        unrated_pairs=[
            (n, None, None, term and f" {term.upper()}") for n, term in enumerate(terms)
        ],
    )
    result = search.approx_frequent_queries(spark, data_dir).collect()
    total = sum(counts.values())
    assert {query for query, n in counts.items() if n >= 0.001 * total} <= {
        row.query for row in result
    }
    for query, estimate, total_pairs in result:
        assert total_pairs == total and counts[query] >= 0.0005 * total >= abs(
            estimate - counts[query]
        )


@pytest.mark.parametrize("queries_per_bucket", [1, 100])
def test_bootstrap_resample_size_equals_query_count(
    spark, monkeypatch, queries_per_bucket
):
    """The lower bound is 0.05: in four draws, -0.1 appears three times with probability 5% and four times with 0.4%."""
    monkeypatch.setattr(ranker_operators, "QUERIES_PER_BUCKET", queries_per_bucket)
    rows = [
        (ranker, str(query), gain)
        for ranker in "abcdef"
        for query, gain in enumerate([0.5, 0.5, 0.5, -0.1])
    ]
    result_df = bootstrap_mean_gain(
        create_small_df(spark, rows, "ranker string, query string, gain double")
    )
    assert_rows_equal(result_df, [(ranker, 4, 0.35, 0.05, 0.5) for ranker in "abcdef"])


def test_rating_noise_matches_hand_computed_values(spark, tmp_path):
    grades = {1: [1.0, 1.5], 2: [2.0, 3.0, 3.0, 3.0], 3: [2.0]}
    rated = [
        (10 * uid + n, uid, None, "q", grade)
        for uid in grades
        for n, grade in enumerate(grades[uid])
    ]
    expected = [
        (1, 1, 2, math.sqrt(0.125)),
        (3, 1, 4, 0.5),
        (None, 2, 6, math.sqrt((0.125 + 0.75) / 4)),
    ]
    assert_rows_equal(
        ratings.rating_noise(spark, write_tables(tmp_path, rated_pairs=rated)), expected
    )


def test_bootstrap_interval_matches_normal_approximation(spark, monkeypatch):
    monkeypatch.setattr(ranker_operators, "QUERIES_PER_BUCKET", 100)
    gains_df = spark.range(900).selectExpr(
        "string(id % 2) AS ranker", "string(id) AS query", "rand(1) - id % 2 AS gain"
    )
    std_errors = dict(
        gains_df.groupBy("ranker").agg(F.stddev_pop("gain") / math.sqrt(450)).collect()
    )
    for ranker, n_queries, mean, lower, upper in bootstrap_mean_gain(
        gains_df
    ).collect():
        std_error = std_errors.pop(ranker)
        assert (n_queries, lower, upper) == pytest.approx(
            (450, mean - 1.96 * std_error, mean + 1.96 * std_error), abs=std_error / 2
        )
    assert not std_errors


def test_gain_intervals_are_consistent_with_per_query_ndcg_changes(spark, data_dir):
    changes = run_sql(data_dir, rankers_sql.CHANGES_FROM_LIVE).to_pandas().dropna()
    gains = (changes["trial_ndcg"] - changes["live_ndcg"]).groupby(changes["ranker"])
    result = rankers.ranker_gain_interval(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(ranker, len(values), values.mean()) for ranker, values in gains],
    )
    for ranker, _, _, lower, upper, verdict in result:
        assert (
            gains.min()[ranker] - 1e-12 <= lower <= upper <= gains.max()[ranker] + 1e-12
        )
        assert verdict == (
            "better" if lower > 0 else "worse" if upper < 0 else "unclear"
        )


@pytest.mark.usefixtures("as_if_huge")
def test_query_sizes_are_compared_with_title_and_attributes(spark, tmp_path):
    cases = [
        ((1, "1/2 in. Bolt", "0.5 inch bolt"), (1, 1, 1, 1, 0, "agrees")),
        ((1, "Bolt", '½" bolt 2 lbs'), (2, 0, 2, 2, 0, "agrees")),
        ((1, "Bolt", "3/4in bolt"), (1, 0, 0, 0, 1, "conflicts")),
        ((2, "1 ft. Ruler", "12in ruler"), (1, 1, 0, 1, 0, "agrees")),
        ((2, "12 Volt 19 mm Drill", "18v 3/4 in drill"), (2, 1, 0, 1, 1, "conflicts")),
        (
            (None, "2 in. x 4 in. x 8 ft. Stud", "2 x 4 x 8 ft"),
            (3, 3, 0, 3, 0, "agrees"),
        ),
        ((None, "4 ft. x 8 ft. Plywood", "4 x 8 ft"), (2, 2, 0, 2, 0, "agrees")),
        (
            (None, "2 in. x 6 in. x 8 ft. Stud", "2 x 4 x 8 ft"),
            (3, 2, 0, 2, 1, "conflicts"),
        ),
        ((None, "12 in. Drill", "12 volt drill"), (1, 0, 0, 0, 0, "unknown")),
        ((None, None, "12 volt drill"), (1, 0, 0, 0, 0, "unknown")),
        ((1, "1/2 in. Bolt", "bolt"), (0, 0, 0, 0, 0, "no_size")),
        ((None, None, None), (0, 0, 0, 0, 0, "no_size")),
    ]
    data_dir = write_tables(
        tmp_path,
        rated_pairs=[],
        unrated_pairs=[(n, *pair) for n, (pair, _) in enumerate(cases)],
        product_attributes=[
            (1, "Width (in.)", "0.5"),
            (1, "Width (in.)", "0.5"),
            (1, None, "32 oz."),
            (None, "Size", "12 V"),
        ],
    )
    expected = [("unrated", n, *outcome) for n, (_, outcome) in enumerate(cases)]
    assert_rows_equal(features.measure_match_features(spark, data_dir), expected)


def test_matching_sizes_have_higher_mean_rating_than_conflicting_sizes(spark, shop):
    verdicts_df = features.measure_match_features(spark, shop).where("source = 'rated'")
    rated_df = verdicts_df.join(spark.read.parquet(f"{shop}/rated_pairs.parquet"), "id")
    means = dict(rated_df.groupBy("verdict").avg("relevance").collect())
    assert means["agrees"] > means["conflicts"] + 0.2
