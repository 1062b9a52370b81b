"""Deterministic sampling based on a hash of the key.

A row gets the same value regardless of partitioning, the other rows in the dataset
or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_FRACTION = 0.7
NUM_FOLDS = 2


def uniform_draw(salt: str, *keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys to a uniform value in [0, 1). Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 11) / float(
        2**53
    )


def assign_split(
    key: Column | str, train_fraction: float = TRAIN_FRACTION, seed: int = 0
) -> Column:
    """Assign the key to 'train' with probability ``train_fraction``, otherwise to 'holdout'."""
    return F.when(
        uniform_draw("side", key, seed=seed) < train_fraction, "train"
    ).otherwise("holdout")


def assign_fold(key: Column | str, num_folds: int = NUM_FOLDS, seed: int = 0) -> Column:
    """Assign the key to a fold from 0 to ``num_folds - 1`` with uniform probability."""
    return F.floor(uniform_draw("fold", key, seed=seed) * num_folds).cast("int")
