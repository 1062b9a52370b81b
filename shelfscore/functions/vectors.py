"""Cosine similarity and Euclidean distance between array columns, referenced by name.

Missing and null elements are treated as 0. If ``max_dim``, the maximum vector length, is given, the
sums are unrolled so that they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum_over_positions(
    term_template: str, a: str, b: str, max_dim: int | None
) -> Column:
    def format_term(x: str, y: str) -> str:
        return term_template.format(
            x=f"coalesce(double({x}), 0d)", y=f"coalesce(double({y}), 0d)"
        )

    if max_dim is None:
        return F.expr(
            f"aggregate(zip_with(`{a}`, `{b}`, (x, y) -> {format_term('x', 'y')}), 0d, (s, t) -> s + t)"
        )
    return F.expr(
        " + ".join(
            format_term(f"get(`{a}`, {i})", f"get(`{b}`, {i})") for i in range(max_dim)
        )
    )


def dot(a: str, b: str, max_dim: int | None = None) -> Column:
    return _sum_over_positions("{x} * {y}", a, b, max_dim)


def cosine_similarity(a: str, b: str, max_dim: int | None = None) -> Column:
    """Return the cosine similarity in [-1, 1], or null if either vector is null or all zeros, or lengths differ."""
    cosine = F.try_divide(
        dot(a, b, max_dim), F.sqrt(dot(a, a, max_dim) * dot(b, b, max_dim))
    )
    clamped = F.signum(cosine) * F.least(F.abs(cosine), F.lit(1.0))
    return clamped * F.when(F.size(a) == F.size(b), 1.0)


def euclidean_distance(a: str, b: str, max_dim: int | None = None) -> Column:
    """Return the Euclidean distance, or null if either vector is null. The shorter vector is zero-padded."""
    distance = F.sqrt(_sum_over_positions("({x} - {y}) * ({x} - {y})", a, b, max_dim))
    return distance * F.when(F.isnotnull(a) & F.isnotnull(b), 1.0)


def is_nonzero(vector: Column | str) -> Column:
    return F.exists(vector, lambda x: x != 0)


def fill_null_vector(vector: Column | str, dim: int) -> Column:
    """Replace a null vector with a zero vector of length ``dim``."""
    return F.coalesce(vector, F.array_repeat(F.lit(0.0), dim))
