"""Tests for word vector training, mean pooling, nearest-neighbour search and topic clustering."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscore.models import topics, word2vec
from shelfscore.models.topics import assign_topics
from shelfscore.models.word2vec import fit_word_vectors
from shelfscore.operators import neighbours
from shelfscore.operators.features import VECTOR_FEATURES
from shelfscore.operators.lexicon import Lexicon, VectorSpace
from shelfscore.plans import classic, classic_sql, search, shared_sql, steps, vocabulary
from shelfscore.runtime.session import create_small_df
from tests.support import (
    as_tuples,
    assert_rows_equal,
    cosine_similarity,
    normalize_query,
    read_rows,
    run_sql,
    mean_word_vector,
    tokenize,
)


def read_all_pairs(data_dir: str) -> list[tuple]:
    return [
        row[:4]
        for table in ("rated_pairs", "unrated_pairs")
        for row in read_rows(data_dir, table)
    ]


def normalize_vectors(vectors: dict) -> tuple[list, np.ndarray]:
    unit_vectors = {
        key: vector / np.linalg.norm(vector)
        for key, vector in sorted(vectors.items())
        if np.any(vector)
    }
    return list(unit_vectors), np.array(list(unit_vectors.values()))


def brute_force_neighbours(queries: dict, items: dict, k: int) -> list[tuple]:
    """Return (query, rank, item, cosine) for each query's top k neighbours, using exhaustive search."""
    query_keys, query_matrix = normalize_vectors(queries)
    item_keys, item_matrix = normalize_vectors(items)
    results = []
    for query_key, cosines in zip(query_keys, (query_matrix @ item_matrix.T).round(12)):
        top_k = [
            idx
            for idx in np.argsort(-cosines, kind="stable")[: k + 1]
            if item_keys[idx] != query_key
        ][:k]
        results += [
            (query_key, rank, item_keys[idx], float(cosines[idx]))
            for rank, idx in enumerate(top_k, start=1)
        ]
    return results


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_broadcast_and_join_produce_same_mean_vectors(spark, max_broadcast_bytes):
    vectors_df = create_small_df(
        spark,
        [("a", [2.0, 0.0]), ("b", [None, 4.0]), ("c", [3.0])],
        "word string, embedding array<float>",
    )
    cases = [
        (["a", "b"], [1.0, 2.0]),
        (["a", "b"], [1.0, 2.0]),
        (["a", "zz"], [1.0, 0.0]),
        (["c", "c", "zz"], [2.0, 0.0]),
        (["zz"], [0.0, 0.0]),
        ([], [0.0, 0.0]),
        (None, [0.0, 0.0]),
    ]
    texts_df = create_small_df(
        spark, [case[:1] for case in cases], "words array<string>"
    )
    assert_rows_equal(
        Lexicon(vectors_df, 2, max_broadcast_bytes).embed(texts_df, "words", "vector"),
        cases,
    )
    empty_lexicon = Lexicon(vectors_df.limit(0), 2, max_broadcast_bytes)
    assert_rows_equal(
        empty_lexicon.embed(texts_df, "words", "vector"),
        [(words, [0.0, 0.0]) for words, _ in cases],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_input_is_computed_once_when_joining_three_large_lexicons(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def generate_words(_):
        udf_calls.add(1)
        return ["a"]

    schema = "word string, embedding array<float>"
    space = VectorSpace(
        *[
            Lexicon(create_small_df(spark, [("a", [n])], schema), 1, 0)
            for n in (1.0, 2.0, 3.0)
        ]
    )
    df = spark.range(50).select(generate_words("id").alias("words"))
    assert_rows_equal(
        space.embed(df, query="words", title="words", brand="words"),
        [(["a"], [1.0], [2.0], [3.0])] * 50,
    )
    assert udf_calls.value == 50


def test_word_vectors_are_independent_of_partitioning(spark):
    sentences_df = spark.range(600).selectExpr(
        "id", "array(string(id % 7), string(id % 11), string(id % 200)) AS words"
    )
    assert_rows_equal(
        fit_word_vectors(sentences_df),
        as_tuples(fit_word_vectors(sentences_df.repartition(5))),
        0,
    )


def test_raises_when_vocabulary_exceeds_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(word2vec, "BYTES_PER_WORD", 1 << 40)
    with pytest.raises(word2vec.VocabularyTooLarge, match="2 words need"):
        fit_word_vectors(
            create_small_df(spark, [(["red", "bolt"],)], "words array<string>")
        )


def test_vocabulary_includes_rare_words(spark):
    sentences = [["red", "bolt"]] * 20 + [
        ["red", "", "bolt"],
        ["", "rare"],
        ["alone"],
        [],
        None,
    ]
    df = create_small_df(spark, zip(sentences), "words array<string>")
    vector_rows = fit_word_vectors(df).collect()
    assert_rows_equal(
        [row[:2] for row in vector_rows],
        Counter(word for words in sentences for word in words or []).items(),
    )
    assert all(
        len(row.embedding) == 10
        and np.isfinite(row.embedding).all()
        and any(row.embedding)
        for row in vector_rows
    )


def test_empty_corpus_produces_no_vectors(spark):
    assert (
        fit_word_vectors(create_small_df(spark, [([],)], "words array<string>")).count()
        == 0
    )


def test_field_vectors_cover_all_tokens_and_capture_cooccurrence(spark, shop):
    rated_rows = [
        row
        for row in run_sql(shop, classic_sql.PAIR_TOKENS).to_pylist()
        if row["source"] == "rated"
    ]
    vector_rows = as_tuples(classic.fit_word_vectors(spark, shop))
    counts = Counter(
        (field, token)
        for row in rated_rows
        for field in ("query", "title", "brand")
        for token in row[f"{field}_tokens"]
    )
    assert_rows_equal(
        [row[:3] for row in vector_rows],
        [(*key, count) for key, count in counts.items()],
    )

    vectors = {
        token: embedding
        for field, token, _, embedding in vector_rows
        if field == "title"
    }
    tokens, next_tokens = zip(
        *[
            bigram
            for row in rated_rows
            for bigram in zip(row["title_tokens"], row["title_tokens"][1:])
        ]
    )
    shuffled = np.random.default_rng(0).permutation(next_tokens)
    adjacent_similarity, shuffled_similarity = (
        np.mean(
            [cosine_similarity(vectors[a], vectors[b]) for a, b in zip(tokens, others)]
        )
        for others in (next_tokens, shuffled)
    )
    assert adjacent_similarity > shuffled_similarity


def test_text_vectors_and_features_use_per_field_word_vectors(spark, small_shop):
    lexicons = {field: {} for field in ("query", "title", "brand")}
    for field, token, _, embedding in as_tuples(
        classic.fit_word_vectors(spark, small_shop)
    ):
        lexicons[field][token] = embedding
    expected_vectors = [
        (
            row["source"],
            row["id"],
            *[
                mean_word_vector(row[f"{field}_tokens"], lexicons[field]).tolist()
                for field in lexicons
            ],
        )
        for row in run_sql(small_shop, classic_sql.PAIR_TOKENS).to_pylist()
    ]
    assert_rows_equal(steps.embed_text(spark, small_shop), expected_vectors)

    expected_features = [
        (
            id_,
            *[math.dist(query, other) for other in others],
            *[cosine_similarity(query, other) for other in others],
        )
        for source, id_, query, *others in expected_vectors
        if source == "rated"
    ]
    assert_rows_equal(
        classic.relevance_features(spark, small_shop).select("id", *VECTOR_FEATURES),
        expected_features,
    )


def test_neighbours_are_exact_with_duplicate_vectors_and_split_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    monkeypatch.setattr(neighbours, "ITEMS_PER_CELL", 30)
    rng = np.random.default_rng(0)
    items = dict(
        enumerate([*rng.normal(size=(900, 10)), *[np.ones(10)] * 450, np.zeros(10)])
    )
    queries = {
        f"s{n}": vector
        for n, vector in enumerate(
            [*rng.normal(size=(200, 10)), *[np.ones(10)] * 100, np.zeros(10)]
        )
    }
    actual_df = neighbours.nearest_neighbours(
        create_small_df(spark, queries.items(), "seeker string, vector array<double>"),
        create_small_df(spark, items.items(), "item bigint, vector array<double>"),
        k=7,
    )
    assert_rows_equal(
        actual_df.select("seeker", "place", "item", "cosine"),
        brute_force_neighbours(queries, items, 7),
    )


@pytest.mark.parametrize("data", ["shop", "odd_shop"])
def test_related_words_match_brute_force_over_stored_vectors(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    related_df = vocabulary.learned_related_words(spark, data_dir, tmp_path)
    vectors = {
        row.word: np.array(row.embedding)
        for row in spark.read.parquet(str(tmp_path / "word_vectors")).collect()
    }
    title_counts, query_counts = (
        Counter(
            word for row in read_all_pairs(data_dir) for word in tokenize(row[col_idx])
        )
        for col_idx in (2, 3)
    )
    assert set(vectors) == set(title_counts | query_counts)
    frequent_vectors = [
        {word: vectors[word] for word, count in counts.items() if count >= 5}
        for counts in (query_counts, title_counts)
    ]
    assert_rows_equal(related_df, brute_force_neighbours(*frequent_vectors, 5))


@pytest.mark.parametrize("data", ["shop", "odd_shop"])
def test_approx_nearest_products_has_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lexicon = dict(read_rows(data_dir, "word_vectors"))
    titles = run_sql(
        data_dir, f"WITH {shared_sql.INPUTS}, {shared_sql.MAIN_TITLES} FROM main_titles"
    )
    products = {
        product: mean_word_vector(tokenize(title), lexicon)
        for product, title in as_tuples(titles)
    }
    queries = {
        normalize_query(row[3]): mean_word_vector(tokenize(row[3]), lexicon)
        for row in read_all_pairs(data_dir)
    }
    exact = brute_force_neighbours(queries, products, 10)
    tenth_best_cosine = {query: cosine for query, _, _, cosine in exact}

    actual = sorted(as_tuples(search.approx_nearest_products(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [cosine_similarity(queries[row[0]], products[row[2]]) for row in actual],
        abs=1e-9,
    )
    assert (
        np.mean(
            [
                cosine >= tenth_best_cosine[query] - 1e-6
                for query, _, _, cosine in actual
            ]
        )
        >= 0.95
    )


def test_topics_are_converged_k_means_clusters(spark, shop):
    lexicon = dict(read_rows(shop, "word_vectors"))
    clusters_pdf = search.query_topic_clusters(spark, shop).toPandas()
    assert dict(zip(clusters_pdf["query"], clusters_pdf["n_pairs"])) == Counter(
        filter(None, (normalize_query(row[3]) for row in read_all_pairs(shop)))
    )
    vectors = np.array(
        [mean_word_vector(query.split(" "), lexicon) for query in clusters_pdf["query"]]
    )
    assert (clusters_pdf["topic"].notna() == vectors.any(axis=1)).all()

    vectors = vectors[vectors.any(axis=1)]
    clusters_pdf = clusters_pdf.dropna()
    topic_ids = clusters_pdf["topic"].astype(int).to_numpy()
    assert set(topic_ids) == set(range(20))
    centroids = np.array(
        [vectors[topic_ids == topic_id].mean(axis=0) for topic_id in range(20)]
    )
    assert clusters_pdf["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(vectors - centroids[topic_ids], axis=1)
    )
    assert (
        np.mean(
            np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1)
            == topic_ids
        )
        >= 0.98
    )
    assert (clusters_pdf["distance"] ** 2).sum() <= 0.6 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def test_assigns_one_topic_per_distinct_vector_when_fewer_than_k(spark):
    df = create_small_df(
        spark, [([1.0, 0.0],), ([1.0, 0.0],), ([0.0, 2.0],)], "vector array<double>"
    )
    assert_rows_equal(
        assign_topics(df, 20, size=2),
        [([0.0, 2.0], 0, 0.0), ([1.0, 0.0], 1, 0.0), ([1.0, 0.0], 1, 0.0)],
    )


def test_raises_when_topics_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(topics, "LEAST_SHARE_AT_HOME", 1.1)
    monkeypatch.setattr(topics, "ATTEMPTS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        assign_topics(
            spark.range(9).selectExpr("array(double(id)) AS vector"), 2, size=1
        )


def test_finds_two_well_separated_topics(spark):
    df = create_small_df(
        spark, [([x],) for x in (0.0, 1.0, 2.0, 100.0, 104.0)], "vector array<double>"
    )
    actual = assign_topics(df, 2, size=1).orderBy("vector").collect()
    assert [row.distance for row in actual] == [1, 0, 1, 2, 2] and {
        row.topic for row in actual
    } == {0, 1}
