"""Detect benchmark contamination in a training corpus using suffix arrays (based on Lee et al., 2022).

Each corpus partition is split locally into shards of whole documents, and a word-level suffix array is built
per shard. Every suffix of every benchmark item is then looked up in every shard by binary search. The search
shuffles no documents. The benchmark is broadcast in blocks of bounded size, with one corpus pass per block.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and is compared by its
64-bit hash. Positions are zero-based word offsets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    is_run_start,
    to_list_array,
)
from shelfscore.llm.steps import store
from shelfscore.llm.suffix_array import SuffixArray
from shelfscore.llm.words import NOT_ALPHANUMERIC, hash_words, split_text_batches
from shelfscore.runtime.sizing import spread

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find spans matching ``ngram_size`` consecutive words of a benchmark (item_id, text), or all of a shorter item.

    Returns one row per doc_id with ``n_words``, ``spans`` of (start, end, item_id as string), ``n_hit`` (the
    number of words covered by any span) and ``longest_match`` (the length of the longest qualifying exact
    match, or 0 if there is none). Matches never cross document or item boundaries.

    Null and empty texts in either input have no words, and long texts are not truncated. Duplicate rows count
    once. Rows that share an id, including null, are treated as one document or item with their spans combined.
    Other columns are ignored. An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    schema = "n_words long, longest_match long, spans array<struct<start: long, end: long, item_id: string>>"
    matches = _search_shards(
        docs,
        benchmark,
        block_bytes,
        lambda *args: _match_documents(*args, ngram_size),
        schema,
    )
    merged = matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("spans")))).alias(
            "spans"
        ),
        F.max("longest_match").alias("longest_match"),
    )
    return merged.select(
        "doc_id",
        "n_words",
        "spans",
        _count_covered_positions(F.col("spans")).alias("n_hit"),
        "longest_match",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop rows of ``docs`` whose doc_id is flagged by ``find_contamination``, preserving all columns."""
    contaminated_ids = store(
        find_contamination(docs, benchmark, ngram_size)
        .filter("longest_match > 0")
        .select("doc_id"),
        "leaks",
    )
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BENCHMARK_BLOCK_BYTES
) -> DataFrame:
    """Locate the longest exact prefix match in the corpus for every suffix of every benchmark item.

    Returns (item_id as string, item_start, length, doc_id, start). Ties are broken by lowest doc_id, then
    lowest start. Suffixes whose first word is not in the corpus are omitted.
    """
    schema = "start long, item_id string, item_start long, length long"
    matches = _search_shards(docs, benchmark, block_bytes, _match_suffixes, schema)
    best_match = F.min(F.struct(-F.col("length"), "length", "doc_id", "start")).alias(
        "best"
    )
    return (
        matches.groupBy("item_id", "item_start")
        .agg(best_match)
        .select("item_id", "item_start", "best.length", "best.doc_id", "best.start")
    )


class _BenchmarkBlock:
    """Hashed words for a block of benchmark items. Each position starts a suffix that runs to the end of its item."""

    def __init__(self, block: pa.Table):
        self.ids = block["item_id"].combine_chunks()
        self.words, self.counts = hash_words(
            block["text"].combine_chunks(), NOT_ALPHANUMERIC
        )
        self.item = lengths_to_run_ids(self.counts)
        self.start = (
            np.arange(len(self.words)) - lengths_to_offsets(self.counts)[self.item]
        )
        self.remaining = self.counts[self.item] - self.start


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    match_fn: Callable,
    schema: str,
) -> DataFrame:
    """Run ``match_fn(doc_ids, index, items)`` on every shard and benchmark block, and materialize the results."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text <> ''"
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    texts = spread(docs.select("doc_id", "text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {schema}"

    def search_block(block_id: int) -> DataFrame:
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        broadcast_block = docs.sparkSession.sparkContext.broadcast(
            items.filter(in_block).distinct().toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_items = _BenchmarkBlock(broadcast_block.value)
            for shard in split_text_batches(batches, SHARD_BYTES):
                shard = shard.sort_by("doc_id")
                index = SuffixArray(
                    *hash_words(shard["text"], NOT_ALPHANUMERIC),
                    block_items.counts.max(initial=0),
                )
                yield match_fn(shard["doc_id"], index, block_items)

        try:
            return store(texts.mapInArrow(search_partition, schema), "matches")
        finally:
            broadcast_block.destroy()

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _match_documents(
    doc_ids: pa.Array, index: SuffixArray, items: _BenchmarkBlock, ngram_size: int
) -> pa.RecordBatch:
    required_lengths = np.minimum(items.counts, ngram_size)
    match_lengths = np.zeros(len(index.text), np.int64)
    windows = [np.empty((3, 0), np.int64)]
    for length, suffixes, low, high in index.search(items.words, items.remaining):
        item = items.item[suffixes]
        windows.append(np.stack([item, low, high])[:, required_lengths[item] == length])
        is_long_enough = required_lengths[item] <= length
        # Ranges for the same match length are identical or disjoint, so each position is visited at most once.
        range_starts, first_indices = np.unique(low[is_long_enough], return_index=True)
        match_lengths[
            index.order[
                concat_ranges(
                    range_starts, high[is_long_enough][first_indices] - range_starts
                )
            ]
        ] = length

    item, low, high = np.unique(np.hstack(windows), axis=1)
    item = np.repeat(item, high - low)
    start = index.order[concat_ranges(low, high - low)]
    item, start, end = _merge_windows(item, start, start + required_lengths[item])
    doc_offsets = index.document_starts[index.document_at(start)]
    fields = {
        "start": start - doc_offsets,
        "end": end - doc_offsets,
        "item_id": items.ids.take(item),
    }
    spans = pa.record_batch(fields).to_struct_array()
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": np.diff(index.document_starts) - 1,
            "longest_match": np.maximum.reduceat(
                match_lengths, index.document_starts[:-1]
            ),
            "spans": to_list_array(
                spans, np.searchsorted(start, index.document_starts)
            ),
        }
    )


def _merge_windows(item: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent windows per item. Returns stacked item, start and end arrays, sorted by start."""
    item, start, end = np.stack([item, start, end])[:, np.lexsort([start, item])]
    is_span_start = is_run_start(item)
    is_span_start[1:] |= start[1:] > end[:-1]
    spans = np.stack(
        [item[is_span_start], start[is_span_start], end[np.roll(is_span_start, -1)]]
    )
    return spans[:, np.argsort(spans[1], kind="stable")]


def _match_suffixes(
    doc_ids: pa.Array, index: SuffixArray, items: _BenchmarkBlock
) -> pa.RecordBatch:
    match_lengths, match_positions = np.zeros((2, len(items.words)), np.int64)
    for length, suffixes, low, high in index.search(items.words, items.remaining):
        range_starts, first_indices, inverse = np.unique(
            low, return_index=True, return_inverse=True
        )
        sizes = high[first_indices] - range_starts
        match_lengths[suffixes] = length
        match_positions[suffixes] = np.minimum.reduceat(
            index.order[concat_ranges(range_starts, sizes)],
            lengths_to_offsets(sizes)[:-1],
        )[inverse]
    matched_suffixes = np.flatnonzero(match_lengths)
    doc_indices = index.document_at(match_positions[matched_suffixes])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": match_positions[matched_suffixes]
            - index.document_starts[doc_indices],
            "item_id": items.ids.take(items.item[matched_suffixes]),
            "item_start": items.start[matched_suffixes],
            "length": match_lengths[matched_suffixes],
        }
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(total.alias("total"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("total"), zero.alias("reach")), add_span
    )["total"]
