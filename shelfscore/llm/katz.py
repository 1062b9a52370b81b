"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

The probability of an observed n-gram is its discounted count divided by its context total. Unseen n-grams back
off to the next lower order, scaled by a weight that makes each context's probabilities sum to exactly 1. The
discounted unigram mass is assigned to a single out-of-vocabulary class. N-grams are never pruned and are stored
in tables sharded by ``ngram_tables``; no table is broadcast or collected.

Text is split on ASCII whitespace, with A-Z lowercased, and words are identified by 64-bit hash. An end token is
appended to every text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.llm.arrays import lengths_to_offsets
from shelfscore.llm.ngram_tables import (
    Arrays,
    Keys,
    Lookup,
    ShardedTable,
    build_array_schema,
    count_by_key,
    key_names,
    map_with_lookups,
    to_single_row_batch,
    store_blocks,
    sum_by_key,
    sum_arrays_by_key,
)
from shelfscore.llm.steps import store
from shelfscore.llm.words import hash_words, split_text_batches
from shelfscore.runtime.scratch import delete_materialized
from shelfscore.runtime.session import create_small_df
from shelfscore.runtime.sizing import shuffle_partitions, spread

UNKNOWN, START, END, FIRST_WORD = range(4)

# Counts above this threshold are considered reliable and are not discounted.
DISCOUNT_THRESHOLD = 5

BLOCK_BYTES = 8 << 20
TOKENS_PER_SHARD = 1_000_000

# Word ids dominate shuffle volume, so 64-bit ids are used only when the vocabulary exceeds this id.
HIGHEST_INT_ID = np.iinfo(np.int32).max

# Codes are 32-bit integers packed as binary, so the JVM copies them in bulk instead of word by word.
_ENCODED_TEXTS_SCHEMA = "doc_ids array<long>, lengths array<long>, codes binary"


class Discounts(NamedTuple):
    """Model parameters stored outside the sharded tables."""

    # Per order, the amount subtracted from counts 0, 1, 2, ...; the last entry applies to all higher counts.
    taken: list[np.ndarray]
    train_tokens: int
    distinct_tokens: int
    unigram_total: float
    unknown_probability: float

    def probability(
        self, order: int, lookup_results: Mapping[str, Arrays]
    ) -> np.ndarray:
        """Return P(word | previous ``order - 1`` words) for each n-gram in ``lookup_results``."""
        counts = lookup_results[f"grams{order}"]["count"]
        discounted_counts = counts - self.taken[order - 1].take(counts, mode="clip")
        if order == 1:
            return np.where(
                counts > 0,
                discounted_counts / self.unigram_total,
                self.unknown_probability,
            )
        context = lookup_results[f"contexts{order}"]
        backoff_probs = np.where(
            context["total"] > 0, context["backoff"], 1
        ) * self.probability(order - 1, lookup_results)
        return np.where(
            counts > 0,
            discounted_counts / np.maximum(context["total"], 1),
            backoff_probs,
        )


@dataclass
class KatzModel:
    """Katz model with n-gram counts in ``grams[n]``, and context totals and backoff weights in ``contexts[n]``."""

    vocabulary: ShardedTable
    grams: dict[int, ShardedTable]
    contexts: dict[int, ShardedTable]
    discounts: Discounts

    def score(self, docs: DataFrame, pseudo_count: float = 0.1) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score) per row; ``score`` is the text's log10 probability.

        ``base_score`` is the log10 probability under a unigram baseline with additive smoothing (``pseudo_count``).
        Null or empty text is scored as a single end token, and long texts are not truncated. Duplicate rows are
        scored independently, rows with a null doc_id are dropped, and other columns are ignored. Empty input
        produces empty output.
        """
        discounts, order = self.discounts, len(self.grams)
        base_total = discounts.train_tokens + pseudo_count * (
            discounts.distinct_tokens + 1
        )
        lookups = self._lookups(
            order,
            lambda block: _extract_ngram_ids(block, order),
            ["lengths", "codes", "ids"],
        )
        # Tables keyed by a single word (the current or previous token) are queried once per distinct word in a block.
        word_tables = {
            name: lookups.pop(name).table for name in ["grams1", "contexts2"][:order]
        }
        word_columns = {
            name: list(table.value_types) for name, table in word_tables.items()
        }
        words = reduce(ShardedTable.merged, word_tables.values()).stored("word-values")
        lookups["words"] = Lookup(words, lambda block: [block["ids"]], ["ids"])

        def sum_by_document(
            block: Arrays, lookup_results: dict[str, Arrays]
        ) -> pa.RecordBatch:
            for name, codes in zip(word_columns, _extract_ngram_codes(block, 2)[::-1]):
                lookup_results[name] = {
                    column: lookup_results["words"][column][codes]
                    for column in word_columns[name]
                }
            offsets = lengths_to_offsets(block["lengths"])[:-1]
            counts = lookup_results["grams1"]["count"]
            per_token = {
                "n_known": np.sign(counts),
                "base_score": np.log10((counts + pseudo_count) / base_total),
                "score": np.log10(discounts.probability(order, lookup_results)),
            }
            sums = {
                name: np.add.reduceat(values, offsets)
                for name, values in per_token.items()
            }
            return pa.record_batch(
                {"doc_id": block["doc_ids"], "n_tokens": block["lengths"], **sums}
            )

        blocks = _with_word_ids(
            _tokenize(docs.filter("doc_id IS NOT NULL")), self.vocabulary
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scores = map_with_lookups(blocks, lookups, sum_by_document, schema, store)
        delete_materialized(blocks, words.shards)
        return scores

    def _lookups(
        self,
        order: int,
        get_ngrams: Callable[[Arrays], Keys],
        input_columns: Sequence[str],
    ) -> dict[str, Lookup]:
        """Build the lookups ``Discounts.probability`` needs for the last ``order`` words of each n-gram in a block."""

        def make_key_fn(start: int, end: int | None) -> Callable[[Arrays], Keys]:
            return lambda block: get_ngrams(block)[start:end]

        ngram_lookups = {
            f"grams{n}": Lookup(self.grams[n], make_key_fn(-n, None), input_columns)
            for n in range(order, 0, -1)
        }
        return ngram_lookups | {
            f"contexts{n}": Lookup(self.contexts[n], make_key_fn(-n, -1), input_columns)
            for n in range(order, 1, -1)
        }

    def add_order(self, ngrams: ShardedTable) -> None:
        """Add the next n-gram order, computing its discounts and the backoff weight of each context."""
        order = ngrams.width
        key_columns = key_names(ngrams.width)
        lower_discounts = self.discounts
        discount_amounts = good_turing_discounts(_compute_counts_of_counts(ngrams)[0])

        def sum_by_context(
            shard: Arrays, lookup_results: dict[str, Arrays]
        ) -> pa.RecordBatch:
            values = {
                "count": shard["count"],
                "freed": discount_amounts.take(shard["count"], mode="clip"),
                "covered": lower_discounts.probability(order - 1, lookup_results),
            }
            return to_single_row_batch(
                **sum_arrays_by_key([shard[name] for name in key_columns[:-1]], values)
            )

        def compute_backoff_weights(shard: Arrays) -> Arrays:
            total, unseen_mass = _reserve_unseen_mass(shard["count"], shard["freed"])
            return {"total": total, "backoff": unseen_mass / (1 - shard["covered"])}

        sum_types = {"count": "long", "freed": "double", "covered": "double"}
        partial_sums = map_with_lookups(
            ngrams.shards.withColumnRenamed("shard", "block"),
            self._lookups(
                order - 1,
                lambda shard: [shard[name] for name in key_columns],
                key_columns,
            ),
            sum_by_context,
            build_array_schema(order - 1, ngrams.key_type, sum_types),
        )
        context_sums = sum_by_key(
            partial_sums,
            lambda part: ([part.pop(name) for name in key_columns[:-1]], part),
            order - 1,
            ngrams.key_type,
            sum_types,
            ngrams.n_shards,
        )
        self.grams[order] = ngrams
        self.contexts[order] = context_sums.with_values(
            compute_backoff_weights, {"total": "long", "backoff": "double"}
        ).stored("contexts")
        self.discounts = lower_discounts._replace(
            taken=[*lower_discounts.taken, discount_amounts]
        )
        delete_materialized(partial_sums)


def fit_katz(docs: DataFrame, order: int = 2) -> KatzModel:
    """Fit a model of n-grams up to ``order`` on the full ``text`` of every row, including duplicates.

    Null text is treated as empty. If the input is empty, every token is out of vocabulary and has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    tokenized = _tokenize(docs.select(F.lit(0).alias("doc_id"), "text"))
    n_words, n_texts = (
        total or 0
        for total in tokenized.agg(F.sum("n_words"), F.sum(F.size("lengths"))).first()
    )
    n_shards = max(math.ceil(n_words / TOKENS_PER_SHARD), shuffle_partitions(docs))
    words = _build_vocabulary(tokenized, n_shards)
    unigrams = _count_unigrams(words, n_texts)
    vocabulary = words._replace(shards=words.shards.drop("count"))
    blocks = _with_word_ids(tokenized, vocabulary)
    higher_order_tables = [
        _count_ngrams(blocks, n, unigrams.key_type, n_shards)
        for n in range(2, order + 1)
    ]
    delete_materialized(blocks)

    counts_of_counts, n_tokens = _compute_counts_of_counts(unigrams)
    discount_amounts = good_turing_discounts(counts_of_counts)
    total, unknown_probability = _reserve_unseen_mass(
        n_tokens, discount_amounts @ counts_of_counts
    )
    discounts = Discounts(
        [discount_amounts], n_tokens, sum(counts_of_counts), total, unknown_probability
    )
    model = KatzModel(vocabulary, {1: unigrams}, {}, discounts)
    for ngrams in higher_order_tables:
        model.add_order(ngrams)
    return model


def good_turing_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Return the amount to subtract from each count, given the number of n-grams with count 0, 1, 2, ...

    The last entry covers all higher counts. These are Katz's discounts, whose total equals the mass of the
    singleton n-grams. If irregular counts push a discount ratio outside (0, 1), the cutoff is lowered. If no
    cutoff works, an absolute discount of 0.5 is applied to all unreliable counts.
    """
    frequencies = np.array(counts_of_counts, float)
    counts = np.arange(len(counts_of_counts))
    discount_amounts = np.zeros(len(frequencies))
    for cutoff in range(len(frequencies) - 3, 1, -1):
        low_counts = counts[1 : cutoff + 1]
        if (
            frequencies[low_counts].all()
            and (correction := (cutoff + 1) * frequencies[cutoff + 1] / frequencies[1])
            < 1
        ):
            ratios = (
                (low_counts + 1)
                * frequencies[low_counts + 1]
                / (low_counts * frequencies[low_counts])
                - correction
            ) / (1 - correction)
            if ((ratios > 0) & (ratios < 1)).all():
                discount_amounts[low_counts] = low_counts * (1 - ratios)
                return discount_amounts
    discount_amounts[1:-2] = 0.5
    return discount_amounts


def _reserve_unseen_mass(count, freed):
    """Return the context total and the probability mass reserved for unseen words.

    A context whose counts are all reliable has no discounted mass, so it gets a pseudo-count of 1 for unseen words.
    """
    pseudo_count = freed == 0
    return count + pseudo_count, (freed + pseudo_count) / (count + pseudo_count)


def _tokenize(docs: DataFrame) -> DataFrame:
    """Tokenize documents into materialized blocks, dictionary-encoding words as ``codes`` into per-block ``hashes``."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BLOCK_BYTES):
            word_hashes, lengths = hash_words(batch["text"])
            encoded = pc.dictionary_encode(pa.array(word_hashes.view(np.int64)))
            codes = encoded.indices.to_numpy()
            yield to_single_row_batch(
                n_words=len(word_hashes),
                doc_ids=batch["doc_id"].to_numpy(),
                lengths=lengths,
                codes=codes.tobytes(),
                hashes=encoded.dictionary.to_numpy(),
                uses=np.bincount(codes),
            )

    schema = (
        f"n_words long, {_ENCODED_TEXTS_SCHEMA}, hashes array<long>, uses array<long>"
    )
    blocks = spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        tokenize_batches, schema
    )
    return store_blocks(
        blocks.withColumn("block", F.monotonically_increasing_id()), "words"
    )


def _build_vocabulary(tokenized: DataFrame, n_shards: int) -> ShardedTable:
    """Assign word ids by frequency within each shard, so frequent words get small ids that compress well."""

    def assign_ids(shard: Arrays) -> Arrays:
        rank = np.argsort(np.argsort(-shard["uses"], kind="stable"))
        return {
            "id": FIRST_WORD + rank * n_shards + shard["shard"],
            "count": shard["uses"],
        }

    words = tokenized.select("hashes", "uses")
    word_counts = sum_by_key(
        words,
        lambda block: ([block.pop("hashes")], block),
        1,
        "long",
        {"uses": "long"},
        n_shards,
    )
    vocabulary = word_counts.with_values(
        assign_ids, {"id": "long", "count": "long"}
    ).stored("vocabulary")
    if (
        vocabulary.shards.agg(F.max(F.array_max("id"))).first()[0] or 0
    ) > HIGHEST_INT_ID:
        return vocabulary
    return vocabulary._replace(
        shards=vocabulary.shards.withColumn("id", F.col("id").cast("array<int>"))
    )


def _with_word_ids(tokenized: DataFrame, vocabulary: ShardedTable) -> DataFrame:
    """Replace the materialized blocks with ones whose ``codes`` index ``ids``, appending an end token to each text."""

    def encode(block: Arrays, lookup_results: dict[str, Arrays]) -> pa.RecordBatch:
        ids = lookup_results["words"]["id"]
        return to_single_row_batch(
            block=block["block"],
            doc_ids=block["doc_ids"],
            lengths=block["lengths"] + 1,
            codes=np.insert(
                _read_codes(block), np.cumsum(block["lengths"]), len(block["hashes"])
            ).tobytes(),
            ids=np.concatenate([ids, [END, START]], dtype=ids.dtype),
        )

    schema = f"block long, {_ENCODED_TEXTS_SCHEMA}, ids array<{vocabulary.value_types['id']}>"
    lookups = {"words": Lookup(vocabulary, lambda block: [block["hashes"]], ["hashes"])}
    blocks = map_with_lookups(tokenized.drop("uses"), lookups, encode, schema)
    delete_materialized(tokenized)
    return blocks


def _read_codes(block: Arrays) -> np.ndarray:
    return np.frombuffer(block["codes"], np.int32)


def _extract_ngram_codes(block: Arrays, order: int) -> Keys:
    """Return the codes of the n-gram ending at each token in a block, left-padding each text with ``START``."""
    columns = [_read_codes(block)]
    offsets = lengths_to_offsets(block["lengths"])[:-1]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][offsets] = len(block["ids"]) - 1
    return columns


def _extract_ngram_ids(block: Arrays, order: int) -> Keys:
    return [block["ids"][codes] for codes in _extract_ngram_codes(block, order)]


def _count_unigrams(words: ShardedTable, n_texts: int) -> ShardedTable:
    """Build the unigram table from the vocabulary's word counts plus one end token per text."""
    word_counts = words.shards.select("id", "count")
    id_type = words.value_types["id"]
    end_counts = create_small_df(
        word_counts.sparkSession,
        [([END], [n_texts])] if n_texts else [],
        word_counts.schema,
    )
    return sum_by_key(
        word_counts.union(end_counts),
        lambda part: ([part.pop("id")], part),
        1,
        id_type,
        {"count": "long"},
        words.n_shards,
    ).stored("ngrams")


def _count_ngrams(
    blocks: DataFrame, order: int, id_type: str, n_shards: int
) -> ShardedTable:
    def count_block_ngrams(block: Arrays) -> tuple[Keys, Arrays]:
        ngrams, counts = count_by_key(_extract_ngram_ids(block, order))
        return ngrams, {"count": counts}

    return sum_by_key(
        blocks, count_block_ngrams, order, id_type, {"count": "long"}, n_shards
    ).stored("ngrams")


def _compute_counts_of_counts(ngrams: ShardedTable) -> tuple[list[int], int]:
    """Return the histogram of n-gram counts used by ``good_turing_discounts``, and the sum of all counts."""
    counts = ngrams.shards.select(F.explode("count").alias("count"))
    buckets = (
        counts.groupBy(F.least("count", F.lit(DISCOUNT_THRESHOLD + 2)))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    histogram = {count: size for count, size, _ in buckets}
    return [histogram.get(count, 0) for count in range(DISCOUNT_THRESHOLD + 3)], sum(
        total for *_, total in buckets
    )
