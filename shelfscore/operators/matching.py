"""Vectorized implementation of ``functions.text.match_score`` over Arrow batches.

Spark interprets array lambdas once per token pair. Here, each distinct token in a batch gets a bit signature
of its bytes (Harrison, 1971). The signatures prune most pairs, and only the rest need a full substring check.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscore.operators.kernels import tokenize_distinct_texts

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of bits in a 64-bit signature that encode single bytes. The remaining bits encode byte bigrams.
BYTE_BITS = 37

# Small enough for a chunk's signatures to fit in the CPU cache.
MAX_PAIRS_PER_CHUNK = 12_000


def token_match_score(query: Column | str, field: Column | str) -> Column:
    """Compute ``match_score(query, field)`` with an Arrow UDF."""

    def score(queries: pa.Array, fields: pa.Array) -> pa.Array:
        is_null = pc.or_(queries.is_null(), fields.is_null())
        return pc.if_else(
            is_null,
            None,
            _compute_match_scores(queries, fields, np.arange(len(fields)), []),
        )

    return F.arrow_udf(score, "int")(query, field)


def text_match_score(
    query: Column | str, text: Column | str, stop_words: Sequence[str] = ()
) -> Column:
    """Tokenize two lowercase text columns and compute their ``match_score``, ignoring ``stop_words`` in ``text``.

    Nulls are treated as empty. Within a batch, each distinct text is tokenized once and each distinct pair
    is scored once.
    """
    stop_word_list = list(stop_words)

    def score(queries: pa.Array, texts: pa.Array) -> pa.Array:
        return score_distinct_texts(
            *tokenize_distinct_texts(queries),
            *tokenize_distinct_texts(texts),
            stop_word_list,
        )

    return F.arrow_udf(score, "int")(query, text)


def score_distinct_texts(
    queries: pa.Array,
    query_idx: np.ndarray,
    fields: pa.Array,
    field_idx: np.ndarray,
    stop_words: Sequence[str] = (),
) -> pa.Array:
    """Score each row of a batch, given the ``tokenize_distinct_texts`` output for its queries and fields."""
    pairs, pair_idx = _factorize(query_idx.astype(np.int64) * len(fields) + field_idx)
    return _compute_match_scores(
        queries.take(pairs // len(fields)), fields, pairs % len(fields), stop_words
    ).take(pair_idx)


def _compute_match_scores(
    queries: pa.Array,
    fields: pa.Array,
    field_idx: np.ndarray,
    stop_words: Sequence[str],
) -> pa.Array:
    """Score each ``queries[i]`` against ``fields[field_idx[i]]``, ignoring ``stop_words`` in the field."""
    tokens = pa.concat_arrays(
        [lists.flatten().cast(pa.large_binary()) for lists in (queries, fields)]
    )
    tokens = tokens.dictionary_encode(null_encoding="encode")
    token_ids = tokens.indices.to_numpy()
    vocab = tokens.dictionary.fill_null(b"").to_numpy(zero_copy_only=False)
    is_valid = tokens.dictionary.is_valid().to_numpy(zero_copy_only=False)
    is_stop_word = pc.is_in(
        tokens.dictionary, pa.array(stop_words, pa.large_binary())
    ).to_numpy(zero_copy_only=False)
    is_matchable = is_valid & ~is_stop_word
    signatures = _compute_bit_signatures(vocab)
    lengths = np.concatenate(
        [lists.value_lengths().fill_null(0).to_numpy() for lists in (queries, fields)]
    )
    starts = lengths.cumsum() - lengths

    # Queries for the same product share many tokens, so deduplicate the (field, query token) probes.
    query_idx = np.repeat(np.arange(len(queries)), lengths[: len(queries)])
    probes, probe_idx = _factorize(
        field_idx[query_idx] * len(vocab) + token_ids[: len(query_idx)]
    )
    probe_fields, probe_tokens = np.divmod(probes, len(vocab))
    field_lengths = lengths[len(queries) + probe_fields]
    field_starts = starts[len(queries) + probe_fields]
    candidate_probes, positions = _find_candidate_pairs(
        signatures[probe_tokens],
        signatures.take(token_ids),
        field_starts,
        field_lengths,
    )

    pairs, pair_idx = _factorize(
        probe_tokens[candidate_probes] * len(vocab) + token_ids[positions]
    )
    query_tokens, field_tokens = np.divmod(pairs, len(vocab))
    # Substring search is several times faster on str than on bytes, and Latin-1 maps each byte to one character.
    decoded = np.array([token.decode("latin-1") for token in vocab], object)
    pair_scores = np.array(
        [
            (a in b) + (b in a)
            for a, b in zip(
                decoded[query_tokens].tolist(), decoded[field_tokens].tolist()
            )
        ]
    )
    probe_scores = np.bincount(
        candidate_probes,
        (pair_scores * (is_valid[query_tokens] & is_matchable[field_tokens]))[pair_idx],
        len(probes),
    )
    return pa.array(np.bincount(query_idx, probe_scores[probe_idx], len(queries))).cast(
        pa.int32()
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _find_candidate_pairs(
    probe_sigs: np.ndarray,
    token_sigs: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the (probe, token) index pairs where one signature's bits are a subset of the other's.

    Each ``probe_sigs[i]`` is compared with ``lengths[i]`` entries of ``token_sigs``, starting at ``offsets[i]``.
    """
    candidates = [np.empty((2, 0), np.int64)]
    chunk_starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // MAX_PAIRS_PER_CHUNK, prepend=-1)
    )
    for start, stop in itertools.pairwise([*chunk_starts, len(probe_sigs)]):
        counts = lengths[start:stop]
        ends = counts.cumsum()
        positions = np.repeat(
            offsets[start:stop] - (ends - counts), counts
        ) + np.arange(ends[-1])
        left = np.repeat(probe_sigs[start:stop], counts)
        right = token_sigs.take(positions)
        common_bits = left & right
        match_idx = np.flatnonzero((common_bits == left) | (common_bits == right))
        candidates.append(
            np.stack(
                [
                    start + np.searchsorted(ends, match_idx, "right"),
                    positions[match_idx],
                ]
            )
        )
    return np.hstack(candidates)


def _compute_bit_signatures(tokens: np.ndarray) -> np.ndarray:
    """Hash each token's bytes and byte bigrams into a bitmask, which is a superset of any substring's bitmask."""
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts = (lengths.cumsum() - lengths)[lengths > 0]
    byte_values = np.frombuffer(b"".join(tokens), np.uint8).astype(np.int64)
    bigram_bits = 1 << (
        BYTE_BITS + (5 * byte_values + np.roll(byte_values, 1)) % (64 - BYTE_BITS)
    )
    bigram_bits[starts] = 0
    signatures = np.zeros(len(tokens), np.int64)
    signatures[lengths > 0] = np.bitwise_or.reduceat(
        1 << (byte_values % BYTE_BITS) | bigram_bits, starts
    )
    return signatures
