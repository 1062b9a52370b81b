"""Vectorized tokenization of text batches, with each word represented by a 64-bit hash."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfscore.llm.arrays import splitmix64, split_batch

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Words up to this many bytes use vectorized hashing in 8-byte chunks; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        )


def hash_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all ``texts`` in order, and the word count of each text.

    A word is a run of characters other than the ASCII ``separators``, with A-Z lowercased. Nulls count as empty text.
    """
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    padded = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_string()).fill_null(""), space
    )
    text_offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    data = (
        padded.buffers()[2][: text_offsets[-1]]
        .to_pybytes()
        .translate(translation_table)
        + b" " * 8
    )
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    return _hash_spans(data, starts, boundaries[1::2] - starts), np.diff(
        np.searchsorted(starts, text_offsets)
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    seeds = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = splitmix64(
        seeds ^ (uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            uint64_windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
