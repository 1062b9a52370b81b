"""Query-to-product text relevance scores: TF-IDF, BM25, word embedding similarity and attribute matches.

Each scorer takes pairs identified by the ``keys`` columns and returns one row per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfscore.functions.text import (
    contains_ignore_case,
    overlap_score,
    overlaps,
    words,
)
from shelfscore.functions.vectors import dot, euclidean_distance
from shelfscore.operators.catalog import description_words
from shelfscore.operators.frames import union_all
from shelfscore.operators.joins import skew_join
from shelfscore.operators.lexicon import VECTOR_SIZE
from shelfscore.runtime.scratch import materialize, materialize_with_totals
from shelfscore.runtime.sizing import spread, will_broadcast

PAIR_KEY = ("source", "id")

# Maximum description length, in words, to scan per pair. Longer descriptions use an inverted index.
MOST_SCANNED_WORDS = 1_000


def _count_occurrences(word: Column, array_col: str) -> Column:
    return F.size(array_col) - F.size(F.array_remove(array_col, word))


def _sum_or_zero(term: Column) -> Column:
    return F.coalesce(F.sum(term), F.lit(0))


def tfidf_similarity(
    pairs: DataFrame, keys: Sequence[str] = PAIR_KEY, titled: DataFrame | None = None
) -> DataFrame:
    """Compute ``shared_words`` and the TF-IDF cosine ``similarity`` between each query and title.

    The corpus is the set of distinct titles, and a term's weight is tf * ln((N + 1) / (df + 1)).
    Document frequencies are joined once per distinct text, and pairs then join to the results on the full text.

    ``titled`` provides the corpus titles. It must include ``pairs``, which is the default.
    """
    titled = pairs if titled is None else titled
    titles, corpus_stats = materialize_with_totals(
        spread(titled.select("product_title").dropna().distinct()),
        "titles",
        size=F.count("*"),
    )
    title_words = titles.select(
        F.explode(F.array_distinct(words("product_title"))).alias("word")
    )
    doc_freqs = materialize(
        title_words.groupBy("word").agg(F.count("*").alias("df")), "title-frequencies"
    )
    idf = F.log((corpus_stats["size"] + 1) / (F.coalesce("df", F.lit(0)) + 1))
    weight = F.col("uses") * idf
    norm = F.sqrt(F.sum(weight * weight))

    def group_terms_by(text_col: str, texts: DataFrame) -> GroupedData:
        exploded = texts.withColumn("words", words(text_col)).withColumn(
            "word", F.explode(F.array_distinct("words"))
        )
        terms = exploded.select(
            text_col, "word", _count_occurrences(F.col("word"), "words").alias("uses")
        )
        return skew_join(terms, doc_freqs, "word").groupBy(text_col)

    title_norms = group_terms_by("product_title", titles).agg(norm.alias("title_norm"))
    queries = group_terms_by(
        "search_term", spread(pairs.select("search_term").distinct(), "search_term")
    ).agg(
        norm.alias("query_norm"),
        F.collect_list(F.struct("word", (weight * idf).alias("per_use"))).alias(
            "terms"
        ),
    )
    joined = skew_join(
        spread(pairs, *keys), title_norms, "product_title", left_keys=pairs
    )
    joined = skew_join(joined, queries, "search_term", left_keys=pairs).withColumn(
        "title", words("product_title")
    )

    terms = F.coalesce("terms", F.array())
    dot_product = F.aggregate(
        terms,
        F.lit(0.0),
        lambda acc, term: acc + term.per_use * _count_occurrences(term.word, "title"),
    )
    cosine = F.try_divide(dot_product, F.col("query_norm") * F.col("title_norm"))
    return joined.select(
        *keys,
        F.size(
            F.filter(terms, lambda term: F.array_contains("title", term.word))
        ).alias("shared_words"),
        F.least(F.coalesce(cosine, F.lit(0.0)), F.lit(1.0)).alias("similarity"),
    )


def bm25_scores(
    pairs: DataFrame,
    descriptions: DataFrame,
    stop_words: Sequence[str],
    keys: Sequence[str] = PAIR_KEY,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Compute ``matched_words`` and the query-description ``bm25`` score (Robertson and Zaragoza, 2009).

    A product's document consists of all words in its distinct descriptions, excluding stop words.
    """
    # Store words as a space-delimited string, which has less than half the shuffle size of an array.
    tokenized = description_words(descriptions, stop_words).select(
        "product_uid",
        F.array_join("words", " ").alias("text"),
        F.size("words").alias("length"),
    )
    texts = materialize(tokenized, "description-words").filter("length > 0")
    lengths, corpus_stats = materialize_with_totals(
        texts.groupBy("product_uid").agg(
            F.count("*").alias("n_texts"), F.sum("length").alias("length")
        ),
        "lengths",
        documents=F.count("*"),
        mean_length=F.coalesce(F.avg("length"), F.lit(1.0)),
    )
    documents, postings = _documents_and_postings(texts, lengths)
    doc_freqs = _document_frequencies(pairs, documents, postings)

    tf = F.col("tf")
    doc_freq = F.col("df")
    idf = F.log1p((corpus_stats["documents"] - doc_freq + 0.5) / (doc_freq + 0.5))
    saturation = (
        (k1 + 1)
        * tf
        / (tf + k1 * (1 - b + b * F.col("length") / corpus_stats["mean_length"]))
    )
    return (
        skew_join(
            _term_frequencies(pairs, documents, postings, keys), doc_freqs, "word"
        )
        .groupBy(*keys)
        .agg(
            F.count("tf").cast("int").alias("matched_words"),
            _sum_or_zero(idf * saturation).alias("bm25"),
        )
    )


def _documents_and_postings(
    texts: DataFrame, lengths: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one (product_uid, text, length) per product, and (indexed_uid, word, tf) postings where text is null.

    Only products with a single short description keep their text. The rest use an inverted index, which avoids
    collecting a product's descriptions into one row and rescanning a long description for every pair.
    """
    indexed = lengths.filter(
        (F.col("n_texts") > 1) | (F.col("length") > MOST_SCANNED_WORDS)
    )
    indexed = materialize(indexed.select("product_uid", "length"), "indexed-products")
    documents = union_all([skew_join(texts, indexed, "product_uid", "anti"), indexed])
    occurrences = skew_join(texts, indexed, "product_uid", "semi").select(
        F.col("product_uid").alias("indexed_uid"),
        F.explode(F.split("text", " ")).alias("word"),
    )
    postings = occurrences.groupBy("indexed_uid", "word").agg(F.count("*").alias("tf"))
    return materialize(documents, "documents"), materialize(postings, "postings")


def _document_frequencies(
    pairs: DataFrame, documents: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return (word, df) for words that appear in at least one document and at least one query."""
    scanned_words = documents.select(
        F.explode(F.array_distinct(F.split("text", " "))).alias("word")
    )
    query_words = pairs.select(
        F.explode(words("search_term")).alias("word"), F.lit(True).alias("is_sought")
    )
    counts = (
        union_all([scanned_words, postings.select("word"), query_words])
        .groupBy("word")
        .agg(
            F.count_if(F.isnull("is_sought")).alias("df"),
            F.some("is_sought").alias("is_sought"),
        )
    )
    return materialize(
        counts.filter("is_sought AND df > 0").select("word", "df"),
        "description-frequencies",
    )


def _term_frequencies(
    pairs: DataFrame, documents: DataFrame, postings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return (keys, word, tf, length) for each distinct query word in the pair's document.

    Every pair has at least one row; ``tf`` is null in unmatched rows.
    """
    pair_queries = pairs.select(*dict.fromkeys([*keys, "product_uid", "search_term"]))
    if will_broadcast(documents):
        # Repartition only for a broadcast join; a shuffle join already redistributes the pairs.
        pair_queries = spread(pair_queries, *keys)
    joined = skew_join(pair_queries, documents, "product_uid").withColumn(
        "words", F.split("text", " ")
    )
    is_indexed = F.isnull("text") & F.isnotnull("length")
    query_words = words("search_term")
    lookup_words = F.when(is_indexed, F.array_distinct(query_words)).otherwise(
        F.array_intersect("words", query_words)
    )
    terms = joined.withColumn("word", F.explode_outer(lookup_words)).select(
        *keys,
        "word",
        F.when(
            F.isnotnull("word") & ~is_indexed,
            _count_occurrences(F.col("word"), "words"),
        ).alias("tf"),
        "length",
        F.when(is_indexed, F.col("product_uid")).alias("indexed_uid"),
    )
    terms = materialize(terms, "terms")
    # Avoid broadcasting the postings: they grow with the catalog and are far larger in memory than on disk.
    indexed_terms = terms.filter("indexed_uid IS NOT NULL").drop("tf")
    indexed_freqs = skew_join(
        indexed_terms, postings.hint("merge"), ["indexed_uid", "word"]
    )
    return union_all([terms.filter("indexed_uid IS NULL"), indexed_freqs]).drop(
        "indexed_uid"
    )


def closest_words(
    pairs: DataFrame,
    word_vectors: DataFrame,
    keys: Sequence[str] = PAIR_KEY,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Compute ``n_couples``, ``min_distance`` and ``max_cosine`` over each pair's query-title word combinations.

    A combination counts only if the words differ and both have embeddings. A pair's combinations are streamed
    through its task and never materialized.
    """
    joined = tokenized = spread(pairs, *keys).select(
        *keys,
        F.array_distinct(words("search_term")).alias("query"),
        F.array_distinct(words("product_title")).alias("title"),
    )
    embeddings = word_vectors.select(
        "word", "embedding", F.sqrt(dot("embedding", "embedding", size))
    )
    for field in ("query", "title"):
        exploded, left_keys = (
            df.withColumn(field, F.explode_outer(field)) for df in (joined, tokenized)
        )
        joined = skew_join(
            exploded,
            embeddings.toDF(field, f"{field}_vec", f"{field}_norm"),
            field,
            left_keys=left_keys,
        )

    is_comparable = F.expr(
        "query <> title AND query_vec IS NOT NULL AND title_vec IS NOT NULL"
    )
    scored = joined.withColumns(
        {
            "distance": euclidean_distance("query_vec", "title_vec", size),
            "cosine": F.try_divide(
                dot("query_vec", "title_vec", size), F.expr("query_norm * title_norm")
            ),
        }
    )
    return scored.groupBy(*keys).agg(
        F.count_if(is_comparable).cast("int").alias("n_couples"),
        F.min(F.when(is_comparable, F.col("distance"))).alias("min_distance"),
        F.max(
            F.when(
                is_comparable & (F.size("query_vec") == F.size("title_vec")),
                F.col("cosine"),
            )
        ).alias("max_cosine"),
    )


def attribute_matches(
    pairs: DataFrame, attributes: DataFrame, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return each pair's overall, color and material attribute match scores, and its best-matching attribute name."""
    values = spread(attributes.dropna()).distinct()
    pair_queries = spread(pairs, *keys).select(
        *keys, "product_uid", words("search_term").alias("query")
    )
    word = F.col("word")
    query_word = F.col("query_word")
    score = F.col("score")
    scored = (
        skew_join(
            pair_queries,
            values.withColumn("words", words("value")),
            "product_uid",
            "inner",
            left_keys=pairs,
        )
        .withColumn("word", F.explode_outer("words"))
        .withColumn("query_word", F.explode_outer("query"))
        .filter(overlaps(word, query_word))
        .groupBy(*keys, "name", "value")
        .agg(F.sum(overlap_score(word, query_word)).alias("score"))
    )
    all_pairs = union_all([scored, pairs.select(*keys)])
    return all_pairs.groupBy(*keys).agg(
        _sum_or_zero(score).alias("attribute_match"),
        _sum_or_zero(F.when(contains_ignore_case("name", "color"), score)).alias(
            "color_match"
        ),
        _sum_or_zero(F.when(contains_ignore_case("name", "material"), score)).alias(
            "material_match"
        ),
        F.min(F.when(score > 0, F.struct(-score, "name")))["name"].alias(
            "best_attribute"
        ),
    )
