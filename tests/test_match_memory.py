"""Tests for the memory usage of batch text matching."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from shelfscore.operators import matching
from shelfscore.operators.kernels import tokenize_distinct_texts


def test_long_text_is_not_copied_per_query():
    queries, _ = tokenize_distinct_texts(pa.array([f"bolt {i}" for i in range(1000)]))
    texts, text_indices = tokenize_distinct_texts(
        pa.array(["bolts " + "washer " * 4000 + "bolt"] * 1000)
    )
    tracemalloc.start()
    try:
        scores = matching._compute_match_scores(
            queries, texts, text_indices.astype("int64"), []
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scores.to_pylist() == [3] * 1000
    assert peak_bytes < 10 << 20
