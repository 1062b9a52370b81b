"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def is_held_out(doc_id: Column, num_folds: int) -> Column:
    """Check whether a document is in the holdout fold, the one of ``num_folds`` excluded from all training."""
    return F.crc32(doc_id.cast("string")) % num_folds == 0


def running_totals(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of a non-negative array, by default its cumulative sum.

    Doubling the stride takes O(n log n) steps, whereas appending one total at a time would take O(n^2).
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda x, i: combine(x, F.coalesce(F.get(totals, i - stride), F.lit(0))),
        )

    n_steps = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")
    strides = F.transform(
        F.sequence(F.lit(0), n_steps - 1),
        lambda exponent: F.pow(F.lit(2), exponent).cast("int"),
    )
    return F.aggregate(strides, values, scan_step)
