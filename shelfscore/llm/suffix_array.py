"""A word-level suffix array over one shard of documents, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscore.llm.arrays import lengths_to_offsets, is_run_start

# Word IDs start at 1. These sentinels mark the end of a document and a word outside the shard's vocabulary.
END, ABSENT = 0, -1


class Matches(NamedTuple):
    """The ``patterns`` whose first ``length`` words match, each with its suffix range ``order[low:high]``."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The suffixes of a shard, sorted by prefix doubling up to ``depth``, the maximum pattern length."""

    def __init__(self, words: np.ndarray, doc_lengths: np.ndarray, depth: int):
        encoded = pc.dictionary_encode(pa.array(words))
        self.vocabulary = encoded.dictionary
        self.text = np.insert(
            encoded.indices.to_numpy().astype(np.int64) + 1, np.cumsum(doc_lengths), END
        )
        self.document_starts = lengths_to_offsets(doc_lengths + 1)
        self.order = _sort_suffixes(self.text, depth)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_starts, positions, "right") - 1

    def search(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[Matches]:
        """Binary search for every pattern ``words[i : i + lengths[i]]``, yielding matches for each prefix length."""
        word_ids = (
            pc.index_in(pa.array(words), self.vocabulary)
            .fill_null(ABSENT - 1)
            .to_numpy()
            + 1
        )
        patterns = np.flatnonzero(word_ids != ABSENT)
        low = np.zeros_like(patterns)
        high = np.full_like(patterns, len(self.order))
        prefix_length = 0
        while len(patterns):
            targets = word_ids[patterns + prefix_length]
            low = self._first_at_least(targets, prefix_length, low, high)
            high = self._first_at_least(targets + 1, prefix_length, low, high)
            prefix_length += 1
            found = low < high
            yield Matches(prefix_length, patterns[found], low[found], high[found])
            is_active = found & (lengths[patterns] > prefix_length)
            patterns = patterns[is_active]
            low = low[is_active]
            high = high[is_active]

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self.text[self.order[middle] + offset] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling (Larsson and Sadakane), re-sorting only ties by their second half's rank."""
    size = len(text)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.append(text + 1, 0)
    prefix_length = 1
    while len(tied) and prefix_length < max(depth, 2):
        suffixes = order[tied]
        keys = (
            rank[suffixes] * (size + 2)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_first = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_first) + 1
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        prefix_length *= 2
    return order
