"""Column expressions for the relevance rating scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST_GRADE, MIDDLE_GRADE, TOP_GRADE = 1, 2, 3


def is_poor(rating_col: str) -> Column:
    """Check whether the rating is below the midpoint of the scale."""
    return F.col(rating_col) < MIDDLE_GRADE


def is_fully_relevant(rating_col: str) -> Column:
    """Check whether the rating reaches the top grade when rounded half up."""
    return F.col(rating_col) >= TOP_GRADE - 0.5


def round_to_grade(rating_col: str) -> Column:
    """Round the rating half up to an integer grade."""
    return F.floor(F.col(rating_col) + 0.5).cast("int")
