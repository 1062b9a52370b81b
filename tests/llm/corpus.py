"""Helpers for building small test corpora, plus a pure-Python reference tokenizer."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfscore.runtime.session import create_small_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "size row key lines dropped document score shingles fingerprint block copies speaker first spans".split()


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_corpus(spark, texts):
    """Build a corpus from texts (IDs from 0) or (doc_id, text) rows, adding columns that must not affect results."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_words(text: str | None) -> list[str]:
    return [word.decode() for word in ascii_lower(text).encode().split()]
