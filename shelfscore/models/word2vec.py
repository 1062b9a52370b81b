"""Train skip-gram word vectors (Mikolov et al., 2013) with no minimum word frequency.

Small corpora use Spark ML's Word2Vec; large corpora use ``skip_gram``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.models.skip_gram import fit_from_counts
from shelfscore.operators.catalog import brand_words
from shelfscore.operators.frames import union_all, with_pair_words
from shelfscore.operators.joins import skew_join
from shelfscore.operators.lexicon import (
    VECTOR_SIZE,
    LearnedLexicon,
    Lexicon,
    VectorSpace,
)
from shelfscore.runtime import files
from shelfscore.runtime.scratch import (
    delete_materialized,
    materialize,
    scratch_path,
    temporary_scratch,
)
from shelfscore.runtime.session import map_in_parallel, create_small_df
from shelfscore.runtime.sizing import spread, training_partitions

WINDOW_SIZE = 5

# Spark ML's per-word memory overhead, excluding the two vectors: the text, index and Huffman tree path.
BYTES_PER_WORD = 600

MIN_WORDS_PER_TASK = 250_000
MAX_WORDS_PER_TASK = 200_000_000

# Spark ML's estimator takes a gradient step per word co-occurrence, so it is only used up to this many tokens.
MAX_ESTIMATOR_WORDS_SETTING = "spark.shelfscore.mostEstimatorWords"
MAX_ESTIMATOR_WORDS = 2_000_000


class VocabularyTooLarge(MemoryError):
    """Raised when the model would not fit in memory. The vocabulary is never truncated to make it fit."""


def fit_lexicon(
    sentences: DataFrame, size: int = VECTOR_SIZE, seed: int = 0
) -> Lexicon:
    """Train a vector for every word in the array column ``words``, using all sentences regardless of partitioning."""
    counts_df = materialize(_word_counts(sentences), "word-counts")
    lexicon = _fit_from_counts(sentences, counts_df, size, seed)
    delete_materialized(counts_df)
    return lexicon


def _fit_from_counts(
    sentences: DataFrame, counts_df: DataFrame, size: int, seed: int
) -> Lexicon:
    spark = sentences.sparkSession
    n_words, n_tokens = counts_df.agg(F.count("*"), F.sum("occurrences")).first()
    if not n_words:
        return Lexicon(
            create_small_df(spark, [], "word string, embedding array<double>"), size
        )
    _check_model_fits_memory(spark, n_words, size)
    if n_tokens > int(
        spark.conf.get(MAX_ESTIMATOR_WORDS_SETTING, str(MAX_ESTIMATOR_WORDS))
    ):
        return Lexicon(
            fit_from_counts(sentences, counts_df, size, WINDOW_SIZE, seed), size
        )
    return _fit_with_estimator(sentences, n_tokens, size, seed)


def _fit_with_estimator(
    sentences: DataFrame, n_tokens: int, size: int, seed: int
) -> LearnedLexicon:
    """Train Spark ML's Word2Vec for one epoch, with sentences ordered by a hash of all their columns.

    An extra column, such as an id, keeps duplicate sentences from being adjacent. Training is deterministic
    with one partition; with more, Spark ML lets tasks on the same executor update shared arrays.
    """
    spark = sentences.sparkSession
    n_partitions = training_partitions(
        spark, n_tokens, MIN_WORDS_PER_TASK, MAX_WORDS_PER_TASK
    )
    hashed_df = sentences.filter("size(words) > 0").select(
        "words", F.xxhash64(*sentences.columns).alias("draw")
    )
    estimator = Word2Vec(
        inputCol="words",
        vectorSize=size,
        windowSize=WINDOW_SIZE,
        minCount=0,
        numPartitions=n_partitions,
        seed=seed,
    )
    return LearnedLexicon(
        estimator.fit(
            hashed_df.repartition(n_partitions, "draw").sortWithinPartitions("draw")
        )
    )


def fit_word_vectors(
    sentences: DataFrame, size: int = VECTOR_SIZE, seed: int = 0
) -> DataFrame:
    """Train word vectors as in ``fit_lexicon`` and return a DataFrame of (word, occurrences, embedding)."""
    counts_df = materialize(_word_counts(sentences), "word-counts")
    vectors_df = materialize(
        counts_df.join(
            _fit_from_counts(sentences, counts_df, size, seed).vectors, "word"
        ),
        "word-vectors",
    )
    delete_materialized(counts_df)
    return vectors_df


def to_ml_model(lexicon: Lexicon) -> Word2VecModel:
    """Convert the result of ``fit_lexicon`` to a Spark ML pipeline stage."""
    if isinstance(lexicon, LearnedLexicon):
        return lexicon.model
    if lexicon.vectors.isEmpty():
        raise ValueError("there is no word to learn a vector for")
    spark = lexicon.vectors.sparkSession
    base_metadata = {
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": f"Word2Vec_{uuid.uuid4().hex[:12]}",
    }
    params = {
        "paramMap": {
            "vectorSize": lexicon.size,
            "windowSize": WINDOW_SIZE,
            "minCount": 0,
        },
        "defaultParamMap": {},
    }
    metadata = json.dumps(
        {
            "class": "org.apache.spark.ml.feature.Word2VecModel",
            **base_metadata,
            **params,
        }
    )
    vectors_df = lexicon.vectors.select(
        "word", F.col("embedding").cast("array<float>").alias("vector")
    )
    with temporary_scratch(spark):
        path = scratch_path(spark, "word-model")
        create_small_df(spark, [[metadata]], "value string").coalesce(1).write.text(
            files.join(path, "metadata")
        )
        vectors_df.write.parquet(files.join(path, "data"))
        return Word2VecModel.load(path)


def fit_field_vectors(
    sentences: Mapping[str, DataFrame], seed: int = 0
) -> dict[str, DataFrame]:
    """Train a separate table of word vectors on each field's sentences."""
    spark = next(iter(sentences.values())).sparkSession
    return dict(
        zip(
            sentences,
            map_in_parallel(
                spark, lambda df: fit_word_vectors(df, seed=seed), sentences.values()
            ),
        )
    )


def fit_per_field_space(
    sentences: Mapping[str, DataFrame], seed: int = 0
) -> VectorSpace:
    """Train separate vectors for query, title and brand. Their dimensions are not aligned across fields."""
    spark = next(iter(sentences.values())).sparkSession
    lexicons = map_in_parallel(
        spark, lambda df: fit_lexicon(df, seed=seed), sentences.values()
    )
    return VectorSpace(**dict(zip(sentences, lexicons)))


def fit_shared_lexicon(sentences: Mapping[str, DataFrame], seed: int = 0) -> Lexicon:
    """Train one set of vectors on all fields, so that cross-field similarity is meaningful."""
    return fit_lexicon(union_all(sentences.values()), seed=seed)


def build_pair_sentences(
    pairs: DataFrame, attributes: DataFrame
) -> dict[str, DataFrame]:
    """Return (id, words) DataFrames for the query, title and brands of every pair, keyed by field."""
    tokenized_df = with_pair_words(spread(pairs)).select(
        "id", "product_uid", "query_words", "title_words"
    )
    sentences_df = materialize(tokenized_df, "sentences")
    brands_df = skew_join(
        sentences_df.select("id", "product_uid"),
        brand_words(attributes),
        "product_uid",
        "inner",
    )
    return {
        "query": sentences_df.selectExpr("id", "query_words AS words"),
        "title": sentences_df.selectExpr("id", "title_words AS words"),
        "brand": materialize(brands_df.select("id", "words"), "sentences"),
    }


def _word_counts(sentences: DataFrame) -> DataFrame:
    return (
        sentences.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def _check_model_fits_memory(spark: SparkSession, n_words: int, size: int) -> None:
    """Raise if the model is too large. Spark ML keeps all of it in the driver JVM, with the vectors in one array."""
    required_bytes = n_words * (BYTES_PER_WORD + 8 * size)
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if n_words * size >= 2**31:
        raise VocabularyTooLarge(
            f"{n_words} words of {size} numbers are more than Spark ML can hold in one array"
        )
    if required_bytes > max_heap_bytes:
        raise VocabularyTooLarge(
            f"{n_words} words need about {required_bytes >> 20} MB in the session's JVM and in every executor, "
            f"but the session's JVM has {max_heap_bytes >> 20} MB"
        )
