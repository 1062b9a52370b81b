"""Batch keyword search over product titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.functions.text import match_score, remove_stop_words, words
from shelfscore.operators.frames import top_k, union_all
from shelfscore.operators.joins import skew_join
from shelfscore.runtime.scratch import delete_materialized, materialize
from shelfscore.runtime.session import map_in_parallel
from shelfscore.runtime.sizing import spread

# Number of a query's rarest words that form its join key (anchor). The rest are checked after the join.
ANCHOR_WORDS = 3


def search_titles(
    queries: DataFrame, titles: DataFrame, stop_words: Sequence[str], k: int = 10
) -> DataFrame:
    """Return (query, place, product_uid, title_match, n_hits) for the top ``k`` hits of each query.

    ``queries`` contains distinct normalized queries and ``titles`` has one (product_uid, title) row per product.
    A hit is a product whose title contains every query word not in ``stop_words``. Hits are ordered by
    match score, then by product ID. ``n_hits`` is the total hit count before the limit.
    """
    required_words = F.array_distinct(
        remove_stop_words(F.split("query", " "), stop_words)
    )
    grouped_titles = _group_equivalent_titles(titles, k).withColumn(
        "title_id", F.monotonically_increasing_id()
    )
    tokenized_queries = queries.select("query", required_words.alias("needed"))
    title_groups, queries = map_in_parallel(
        queries.sparkSession, materialize, [grouped_titles, tokenized_queries]
    )
    anchored_queries = materialize(_with_anchors(queries, title_groups), "anchors")
    query_anchors = anchored_queries.select(
        "query", "needed", F.element_at("prefixes", -1).alias("anchor")
    )
    title_anchors = _titles_by_anchor(title_groups, anchored_queries)
    anchored_titles = skew_join(
        title_anchors, title_groups, "title_id", "inner", left_keys=title_anchors
    )
    candidates = skew_join(
        anchored_titles, query_anchors, "anchor", "inner", left_keys=title_anchors
    )

    # The full set of hits is never materialized or shuffled: each task emits only its top k and partial counts.
    hits = candidates.filter(
        F.forall("needed", lambda word: F.array_contains("title_words", word))
    )
    scored = hits.select(
        "query",
        "products",
        match_score(F.split("query", " "), "title_words").alias("title_match"),
    )
    # With ties broken by each group's lowest product ID, the top k groups contain the top k products.
    top_groups = top_k(
        scored, ["query"], [F.desc("title_match"), F.col("products")[0]], k
    )
    products = top_groups.select(
        "query", "title_match", F.explode("products").alias("product_uid")
    )
    top_products = top_k(products, ["query"], [F.desc("title_match"), "product_uid"], k)
    hit_counts = hits.groupBy("query").agg(F.sum("n_products").alias("n_hits"))
    return top_products.join(hit_counts, "query").select(
        "query", "place", "product_uid", "title_match", "n_hits"
    )


def _group_equivalent_titles(titles: DataFrame, k: int) -> DataFrame:
    """Deduplicate titles by their sorted words, keeping each group's product count and ``k`` lowest product IDs."""
    tokenized = titles.select(
        "product_uid", F.sort_array(words("title")).alias("title_words")
    )
    lowest_ids = top_k(tokenized, ["title_words"], ["product_uid"], k)
    products = lowest_ids.groupBy("title_words").agg(
        F.sort_array(F.collect_list("product_uid")).alias("products")
    )
    return products.join(
        tokenized.groupBy("title_words").agg(F.count("*").alias("n_products")),
        "title_words",
    )


def _hash_words(tokens: Column | str) -> Column:
    """Return sorted, distinct word hashes. Collisions only add false positives, which the exact check removes."""
    return F.sort_array(
        F.array_distinct(F.transform(tokens, lambda word: F.xxhash64(word)))
    )


def _with_anchors(queries: DataFrame, title_groups: DataFrame) -> DataFrame:
    """Add ``prefixes``, the cumulative XOR of the hashes of each query's rarest words. The last one is the anchor.

    Queries containing a word that appears in no title are dropped.
    """
    doc_freqs = (
        title_groups.select(F.explode(F.array_distinct("title_words")).alias("word"))
        .groupBy("word")
        .count()
    )
    query_word_freqs = skew_join(
        queries.select("query", F.explode("needed").alias("word")), doc_freqs, "word"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    empty_anchor = F.lit(0).cast("long")
    prefixes = F.transform(
        "ids",
        lambda _, i: F.aggregate(
            F.slice("ids", 1, i + 1), empty_anchor, lambda acc, x: acc.bitwiseXOR(x)
        ),
    )
    return (
        query_word_freqs.groupBy("query")
        .agg(
            rarest_first.alias("needed"),
            F.every(F.isnotnull("count")).alias("all_in_stock"),
        )
        .filter("all_in_stock")
        .withColumn("ids", _hash_words(F.slice("needed", 1, ANCHOR_WORDS)))
        .select("query", "needed", prefixes.alias("prefixes"))
    )


def _titles_by_anchor(
    title_groups: DataFrame, anchored_queries: DataFrame
) -> DataFrame:
    """Return (title_id, anchor) for every query anchor that a title contains.

    Anchors are extended one word at a time, in hash order. Each level is pruned to the prefixes of
    query anchors and materialized once.
    """
    prefixes = anchored_queries.select(
        F.size("prefixes").alias("length"),
        F.posexplode("prefixes").alias("level", "anchor"),
    )
    is_complete = F.col("level") + 1 == F.col("length")
    query_prefixes = prefixes.groupBy("level", "anchor").agg(
        F.some(is_complete).alias("is_whole"), F.some(~is_complete).alias("goes_on")
    )
    query_prefixes = materialize(query_prefixes, "prefixes")

    empty_anchor = F.lit(0).cast("long").alias("anchor")
    frontier = spread(title_groups).select(
        "title_id", empty_anchor, _hash_words("title_words").alias("rest")
    )
    levels = []
    for level in range(ANCHOR_WORDS):
        extended = frontier.select("*", F.posexplode("rest").alias("at", "word"))
        extended = extended.selectExpr(
            "title_id",
            "anchor ^ word AS anchor",
            "slice(rest, at + 2, size(rest)) AS rest",
        )
        candidates = extended.drop("rest") if level + 1 == ANCHOR_WORDS else extended
        matched = skew_join(
            candidates,
            query_prefixes.filter(F.col("level") == level),
            "anchor",
            "inner",
        )
        levels.append(materialize(matched, "level"))
        frontier = levels[-1].filter("goes_on")
    delete_materialized(query_prefixes)
    return union_all(
        level.filter("is_whole").select("title_id", "anchor") for level in levels
    )
