"""Jobs for search query analysis and candidate product retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.text import words
from shelfscore.functions.vectors import is_nonzero
from shelfscore.models.topics import assign_topics
from shelfscore.operators.catalog import most_frequent_titles
from shelfscore.operators.frames import union_all, with_query
from shelfscore.operators.lexicon import Lexicon
from shelfscore.operators.neighbours import nearest_neighbours
from shelfscore.operators.search import search_titles
from shelfscore.operators.sketches import frequent_items
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.sizing import spread
from shelfscore.sources.tables import Tables


def _queries(pairs: DataFrame) -> DataFrame:
    """Return (query, n_pairs), pre-aggregating by search term so each distinct term is normalized only once."""
    term_counts = pairs.groupBy("search_term").count()
    return with_query(term_counts).groupBy("query").agg(F.sum("count").alias("n_pairs"))


def _embed_text(rows: DataFrame, text: str, lexicon: Lexicon) -> DataFrame:
    return lexicon.embed(rows.withColumn("words", words(text)), "words", "vector").drop(
        "words"
    )


def catalog_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Retrieve the top ``k`` candidates from the full catalog for each query, ranked by title word-match score."""
    tables = Tables(spark, data_dir)
    return search_titles(
        _queries(tables.pairs), most_frequent_titles(tables.pairs), tables.stop_words, k
    )


def approx_nearest_products(
    spark: SparkSession, data_dir: str, k: int = 10, reach: float = 0.5
) -> DataFrame:
    """Find each query's approximate nearest neighbours among product title embeddings; ``reach=1`` is exact."""
    tables = Tables(spark, data_dir)
    lexicon = Lexicon(tables.word_vectors)
    queries = _embed_text(_queries(tables.pairs), "query", lexicon).selectExpr(
        "query AS seeker", "vector"
    )
    products = _embed_text(
        most_frequent_titles(tables.pairs), "title", lexicon
    ).selectExpr("product_uid AS item", "vector")
    neighbours = nearest_neighbours(queries, products, k, reach)
    return neighbours.selectExpr(
        "seeker AS query", "place", "item AS product_uid", "cosine"
    )


def query_topic_clusters(
    spark: SparkSession, data_dir: str, n_topics: int = 20
) -> DataFrame:
    """Cluster queries into topics by embedding. Queries with only out-of-vocabulary words get no topic."""
    tables = Tables(spark, data_dir)
    queries = materialize(
        _embed_text(_queries(tables.pairs), "query", Lexicon(tables.word_vectors)),
        "queries",
    )
    has_embedding = is_nonzero("vector")
    return union_all(
        [
            assign_topics(queries.filter(has_embedding), n_topics),
            queries.filter(~has_embedding),
        ]
    ).drop("vector")


def approx_frequent_queries(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find head queries covering at least ``share`` of the unrated pairs, where relevance has the most impact."""
    queries = with_query(spread(Tables(spark, data_dir).unrated.select("search_term")))
    return frequent_items(queries, "query", share).toDF(
        "query", "estimated_pairs", "total_pairs"
    )
