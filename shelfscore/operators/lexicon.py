"""Embed token arrays by averaging their word vectors."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.text import words as words_of
from shelfscore.functions.vectors import fill_null_vector
from shelfscore.operators.joins import skew_join
from shelfscore.operators.kernels import (
    tokenize_distinct_texts,
    mean_vectors,
    to_matrix,
)
from shelfscore.runtime import files
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.sizing import is_parquet_scan

VECTOR_SIZE = 10

# About 700,000 words with 10-dimensional vectors. Larger lexicons are joined instead of collected to the driver.
MAX_BROADCAST_BYTES = 64 << 20


class Lexicon:
    """A (word, embedding) lookup table with one row per word.

    A text's embedding is the sum of its word vectors divided by its total word count. Out-of-vocabulary
    words and missing vector components contribute 0, and a text with no words gets a zero vector.
    """

    by_inverse = False

    def __init__(
        self,
        vectors: DataFrame,
        size: int = VECTOR_SIZE,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        components = ", ".join(
            f"coalesce(double(get(embedding, {i})), 0d)" for i in range(size)
        )
        self.vectors = vectors.selectExpr("word", f"array({components}) AS embedding")
        self.size = size
        self.max_broadcast_bytes = max_broadcast_bytes

    @property
    def fits_in_tasks(self) -> bool:
        return self.fits_in_workers

    @cached_property
    def fits_in_workers(self) -> bool:
        """Whether the lexicon is small enough to broadcast to every Python worker."""
        n_bytes = (
            self.vectors.agg(F.sum(F.octet_length("word") + 8 * self.size)).first()[0]
            or 0
        )
        return n_bytes <= self.max_broadcast_bytes

    def embed(self, rows: DataFrame, words: str, name: str) -> DataFrame:
        """Add the embedding of the array column ``words`` as ``name``; see ``embed_columns``."""
        return embed_columns(rows, {name: (self, words)})

    def embed_in_place(self, rows: DataFrame, words: str, name: str) -> DataFrame:
        """Add the embedding column without a shuffle. Requires ``fits_in_tasks``."""
        average_vectors = self.averager()
        return rows.withColumn(
            name,
            F.arrow_udf(lambda batch: average_vectors(batch), "array<double>")(words),
        )

    def embed_text(self, rows: DataFrame, text_col: str, name: str) -> DataFrame:
        """Tokenize and embed a lowercase text column without a shuffle. Requires ``fits_in_workers``."""
        average_vectors = self.averager()

        def embed_batch(texts: pa.Array) -> pa.Array:
            token_lists, text_indices = tokenize_distinct_texts(texts)
            return average_vectors(token_lists).take(text_indices)

        return rows.withColumn(
            name, F.arrow_udf(embed_batch, "array<double>")(text_col)
        )

    def averager(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that embeds an Arrow batch of token arrays. Requires ``fits_in_workers``."""
        # Spark broadcasts large closures automatically and releases them along with the plan.
        word_to_index, matrix = self._local
        return partial(
            mean_vectors, row_of=word_to_index, table=matrix, by_inverse=self.by_inverse
        )

    def mean_by(self, rows: DataFrame, key: str, words: str, name: str) -> DataFrame:
        """Return the mean word vector across all rows of each ``key``, omitting keys with no words."""
        word_vectors = skew_join(
            rows.select(key, F.explode(words).alias("word")), self.vectors, "word"
        )
        mean_exprs = ", ".join(
            f"coalesce(sum(embedding[{i}]), 0d) / count(1)" for i in range(self.size)
        )
        return word_vectors.groupBy(key).agg(F.expr(f"array({mean_exprs})").alias(name))

    def save(self, path: str) -> None:
        self.vectors.write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, size: int = VECTOR_SIZE) -> Lexicon:
        if files.exists(spark, files.join(path, "metadata")):
            return LearnedLexicon(Word2VecModel.load(path))
        return Lexicon(spark.read.parquet(path), size)

    @cached_property
    def _local(self) -> tuple[dict[str, int], np.ndarray]:
        arrow_table = self.vectors.toArrow()
        matrix = np.zeros((len(arrow_table) + 1, self.size))
        if len(arrow_table):
            matrix[:-1] = to_matrix(arrow_table["embedding"])
        return {
            word: index for index, word in enumerate(arrow_table["word"].to_pylist())
        }, matrix


class LearnedLexicon(Lexicon):
    """A lexicon that delegates averaging to a Spark ML model. Successful training implies it fits in task memory."""

    fits_in_tasks = True
    by_inverse = True

    def __init__(self, model: Word2VecModel):
        vectors = model.getVectors().select(
            "word", vector_to_array("vector").alias("embedding")
        )
        super().__init__(vectors, model.getVectorSize())
        self.model = model

    def embed_in_place(self, rows: DataFrame, words: str, name: str) -> DataFrame:
        model_input = rows.withColumn("_words", F.coalesce(words, F.array()))
        averaged = self.model.transform(
            model_input, {self.model.inputCol: "_words", self.model.outputCol: "_mean"}
        )
        return averaged.withColumn(name, vector_to_array("_mean")).drop(
            "_words", "_mean"
        )

    def save(self, path: str) -> None:
        self.model.save(path)


def embed_columns(
    rows: DataFrame, column_specs: Mapping[str, tuple[Lexicon, str]]
) -> DataFrame:
    """Add one embedding column per entry in ``column_specs``, evaluating ``rows`` only once.

    ``column_specs`` maps each output column name to (lexicon, token column). Lexicons that fit in task memory
    are broadcast to avoid a shuffle. If any is too large, ``rows`` is materialized and that lexicon is joined
    to the distinct token arrays of its input column.
    """
    if not (
        all(lexicon.fits_in_tasks for lexicon, _ in column_specs.values())
        or is_parquet_scan(rows)
    ):
        rows = materialize(rows, "texts")
    embedded = rows
    for name, (lexicon, words) in column_specs.items():
        if lexicon.fits_in_tasks:
            embedded = lexicon.embed_in_place(embedded, words, name)
        else:
            means = lexicon.mean_by(
                materialize(rows.select(words).distinct(), "texts"), words, words, name
            )
            joined = skew_join(embedded, means, words, left_keys=rows)
            embedded = joined.select(
                *embedded.columns, fill_null_vector(name, lexicon.size).alias(name)
            )
    return embedded


@dataclass(frozen=True)
class VectorSpace:
    """The lexicons used to embed the query, title and brand fields."""

    query: Lexicon
    title: Lexicon
    brand: Lexicon

    @classmethod
    def shared(cls, lexicon: Lexicon) -> VectorSpace:
        return cls(lexicon, lexicon, lexicon)

    @property
    def size(self) -> int:
        return self.query.size

    @property
    def lexicons(self) -> tuple[Lexicon, Lexicon, Lexicon]:
        return self.query, self.title, self.brand

    @property
    def is_comparable_in_workers(self) -> bool:
        """Whether all three lexicons have the same vector size and can be broadcast to the Python workers."""
        return all(
            lexicon.size == self.size and lexicon.fits_in_workers
            for lexicon in self.lexicons
        )

    def embed(self, rows: DataFrame, **words: str) -> DataFrame:
        """Add a ``<field>_vec`` embedding for each field from the given token column."""
        return embed_columns(
            rows,
            {
                f"{field}_vec": (getattr(self, field), column)
                for field, column in words.items()
            },
        )

    def embed_texts(self, rows: DataFrame, **text_cols: str) -> DataFrame:
        """Replace each field's lowercase text column with its ``<field>_vec`` embedding."""
        if all(getattr(self, field).fits_in_workers for field in text_cols):
            for field, text_col in text_cols.items():
                rows = getattr(self, field).embed_text(rows, text_col, f"{field}_vec")
        else:
            rows = self.embed(
                rows.withColumns(
                    {text_col: words_of(text_col) for text_col in text_cols.values()}
                ),
                **text_cols,
            )
        return rows.drop(*text_cols.values())
