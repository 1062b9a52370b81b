"""Text tokenization and token match scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"


def words(text: Column | str) -> Column:
    """Lowercase the text and split on ASCII whitespace, dropping empty tokens. Null gives an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s"), "")


def tokenize(text: Column | str) -> Column:
    """Tokenize text like Spark ML's ``Tokenizer``, returning an empty array for null.

    Unlike ``words``, this produces empty tokens for leading or repeated whitespace and for the empty string.
    """
    tokens = F.split(F.rtrim(F.lower(text), F.lit(ASCII_SPACE)), r"\s")
    return F.when(has_words(text) | (F.octet_length(text) == 0), tokens).otherwise(
        F.array()
    )


def has_words(text: Column | str) -> Column:
    """Return true unless the text is null, empty or whitespace-only."""
    return F.coalesce(F.rlike(text, F.lit(r"\S")), F.lit(False))


def normalize(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse whitespace to single spaces."""
    return F.array_join(words(text), " ")


def word_count(text: Column | str) -> Column:
    """Count words separated by Unicode whitespace, matching Python's ``str.split``. Returns 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"(?U)[^\s\x1c-\x1f]+"))


def remove_stop_words(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove ``stop_words`` from the tokens, preserving order and duplicates."""
    # One SQL string is much faster to pass to Spark than a literal per word, and hex needs no escaping.
    sql_literals = ", ".join(f"string(X'{word.encode().hex()}')" for word in stop_words)
    is_not_stop_word = F.expr(
        f"token -> token NOT IN ({sql_literals})" if stop_words else "token -> true"
    )
    return F.call_function("filter", tokens, is_not_stop_word)


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case."""
    return F.lower(text).contains(substring.lower())


def overlaps(word: Column, other: Column) -> Column:
    """Check whether either word contains the other."""
    return word.contains(other) | other.contains(word)


def overlap_score(word: Column, other: Column) -> Column:
    """Score a pair of overlapping words: 2 for an exact match, otherwise 1."""
    return F.when(word == other, 2).otherwise(1)


def match_score(query: Column | str, field: Column | str) -> Column:
    """Sum scores over all pairs of lowercase query and field tokens: 2 if equal, 1 for a substring match.

    Returns null if either array is null.
    """

    def score_tokens(tokens: Column) -> Column:
        def add_word_score(total: Column, word: Column) -> Column:
            matches = F.filter(tokens, lambda token: overlaps(word, token))
            return F.aggregate(
                matches, total, lambda acc, token: acc + overlap_score(word, token)
            )

        return F.when(tokens.isNotNull(), F.aggregate(query, F.lit(0), add_word_score))

    # Bind the field to a lambda variable so it is evaluated once per row, not once per query word.
    return F.transform(F.array(field), score_tokens)[0]
