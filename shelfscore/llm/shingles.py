"""Convert documents to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shelfscore.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    to_list_array,
)
from shelfscore.llm.words import hash_words, split_text_batches

SLICE_BYTES = 1 << 20


def build_shingle_sets(
    docs: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return (doc_id, size, fingerprint, shingles) for the distinct ``width``-word shingles of each text.

    A shorter text yields one shingle, or none if it has no words. ``shingles`` contains only the hashes in the
    lowest ``sample_fraction`` of the hash range; the size and the 128-bit fingerprint always cover the full set.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            shingles, offsets = _distinct_shingles(batch["text"], width)
            fingerprints = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            sampled = np.flatnonzero(shingles <= max_hash)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.diff(offsets),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "shingles": to_list_array(
                        shingles[sampled].view(np.int64),
                        np.searchsorted(sampled, offsets),
                    ),
                }
            )

    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return texts.mapInArrow(
        shingle_partition,
        "doc_id long, size long, fingerprint binary, shingles array<long>",
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    word_hashes, n_words = hash_words(texts)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(n_words), width), 0)
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for i in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[i : i + len(window_hashes)]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = splitmix64(
        window_hashes[concat_ranges(lengths_to_offsets(n_words + width)[:-1], counts)]
    )
    offsets = lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
