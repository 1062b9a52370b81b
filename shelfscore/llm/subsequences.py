"""The gap-weighted subsequence kernel of Lodhi et al. (2002), applied to words.

A word's features are its three-symbol subsequences, including the start and end markers, each weighted by
``DECAY`` raised to the number of skipped symbols. A word with one letter inserted, deleted or substituted still
shares most of its features with the original. The kernel is the cosine similarity of these feature vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscore.llm.arrays import lengths_to_offsets

DECAY = 0.5

# The letters a-z and the two boundary markers each have their own symbol. Other letters map to the remaining
# symbols by code point modulo, which avoids collisions within any one small alphabet.
ALPHABET_SIZE = 64
WORD_START, WORD_END, FIRST_SHARED = 26, 27, 28
N_FEATURES = ALPHABET_SIZE**3

_WORDS_PER_BATCH = 1 << 16
_FEATURES_PER_CHUNK = 1 << 17


class SubsequenceKernel:
    """Subsequence kernel over arrays of non-empty words, vectorized across words of equal length."""

    def __init__(self) -> None:
        self._triples: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def gram(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        features, landmark_ids, values = self._sparse(landmarks)
        active_features, rows = np.unique(features, return_inverse=True)
        dense = np.zeros((len(active_features), len(landmarks)), np.float32)
        np.add.at(dense, (rows, landmark_ids), values)
        feature_to_row = np.full(N_FEATURES, -1)
        feature_to_row[active_features] = np.arange(len(active_features))

        gram = np.empty((len(words), len(landmarks)))
        for chunk, feature_ids, weights, norms in self._chunks(words):
            for word_id, rows, norm in zip(chunk, feature_to_row[feature_ids.T], norms):
                gram[word_id] = weights[rows >= 0] @ dense[rows[rows >= 0]] / norm
        return gram

    def combine(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the landmarks' feature vectors."""
        features, landmark_ids, values = self._sparse(landmarks)
        return np.bincount(
            features, values * coefficients[landmark_ids], N_FEATURES
        ).astype(np.float32)

    def project(self, words: pa.Array, direction: np.ndarray) -> np.ndarray:
        """Project words onto a ``direction`` from ``combine``: ``gram @ coefficients`` at the cost of one landmark."""
        projections = np.empty(len(words))
        for start in range(0, len(words), _WORDS_PER_BATCH):
            for chunk, feature_ids, weights, norms in self._chunks(
                words.slice(start, _WORDS_PER_BATCH)
            ):
                projections[start + chunk] = (
                    np.einsum(
                        "t,tw->w", weights, direction.take(feature_ids), dtype=float
                    )
                    / norms
                )
        return projections

    def _sparse(self, words: pa.Array) -> list[np.ndarray]:
        """Return (feature, word, value) arrays in COO format, with one entry per subsequence of each word."""
        parts = [
            [
                array.ravel()
                for array in np.broadcast_arrays(
                    feature_ids, chunk, weights[:, None] / norms
                )
            ]
            for chunk, feature_ids, weights, norms in self._chunks(words)
        ]
        return [np.concatenate(arrays) for arrays in zip(*parts)]

    def _chunks(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (word indices, feature IDs by triple and word, triple weights, norms) for equal-length words."""
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.int32
        )
        is_a_to_z = (code_points >= ord("a")) & (code_points <= ord("z"))
        symbols = np.where(
            is_a_to_z,
            code_points - ord("a"),
            FIRST_SHARED + code_points % (ALPHABET_SIZE - FIRST_SHARED),
        )
        lengths = pc.utf8_length(words).to_numpy()
        starts = lengths_to_offsets(lengths)
        for length in np.flatnonzero(np.bincount(lengths)):
            (first, second, third), weights = self._triples_of(length + 2)
            word_ids = np.flatnonzero(lengths == length)
            for chunk in np.array_split(
                word_ids, -(-len(word_ids) * len(weights) // _FEATURES_PER_CHUNK)
            ):
                padded = np.empty((length + 2, len(chunk)), np.int32)
                padded[0], padded[-1] = WORD_START, WORD_END
                padded[1:-1] = symbols[starts[chunk] + np.arange(length)[:, None]]
                feature_ids = (
                    (padded * ALPHABET_SIZE**2)[first]
                    + (padded * ALPHABET_SIZE)[second]
                    + padded[third]
                )
                yield chunk, feature_ids, weights, _compute_kernel_norms(padded)

    def _triples_of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if length not in self._triples:
            triples = np.array(list(combinations(range(length), 3))).T
            self._triples[length] = triples, (
                DECAY ** (triples[2] - triples[0] - 2)
            ).astype(np.float32)
        return self._triples[length]


def _compute_kernel_norms(padded: np.ndarray) -> np.ndarray:
    """Compute sqrt(K(w, w)) for each word w by dynamic programming over pairs of positions."""
    positions = np.arange(len(padded))
    gap_weights = np.tril(DECAY ** (positions[:, None] - positions - 1.0), -1)
    partial_kernel = matches = (padded[:, None] == padded).astype(float)
    for _ in range(2):
        partial_kernel = matches * (
            gap_weights @ np.tensordot(gap_weights, partial_kernel, 1)
        )
    return np.sqrt(partial_kernel.sum(axis=(0, 1)))
