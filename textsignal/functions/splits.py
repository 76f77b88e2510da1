"""Deterministic train/test splits and cross-validation fold assignments.

Each assignment depends only on the row itself, so it is unaffected by row order or partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, unix_date, when, xxhash64

TRAIN = "train"
TEST = "test"

CUTOFF_DATE = date(2015, 9, 17)
CYCLE_DAYS = 10
CYCLE_TRAINING_DAYS = 7
TRAIN_FRACTION = 0.7
NUM_FOLDS = 3
TEST_FOLD = -1

_HASH_BUCKETS = 1 << 30


def is_train() -> Column:
    """Return whether the ``split`` column assigns a row to the training set."""
    return col("split") == TRAIN


def is_test() -> Column:
    """Return whether the ``split`` column assigns a row to the test set."""
    return col("split") == TEST


def split_by_date(day: Column, cutoff: date = CUTOFF_DATE) -> Column:
    """Assign dates before ``cutoff`` to the training set and the rest to the test set."""
    return _split_label(day < lit(cutoff))


def split_by_cycle(day: Column | str) -> Column:
    """Assign seven of every ten days to the training set, so both sets span the whole period."""
    return _split_label(pmod(unix_date(day), CYCLE_DAYS) < CYCLE_TRAINING_DAYS)


def split_by_hash(
    key: Column | str, train_fraction: float = TRAIN_FRACTION, seed: int = 0
) -> Column:
    """Assign each key to training with probability ``train_fraction``, using a seeded hash."""
    return _split_label(
        pmod(xxhash64(lit(seed), key), _HASH_BUCKETS) < train_fraction * _HASH_BUCKETS
    )


def assign_fold_by_date(day: Column | str) -> Column:
    """Assign a 0-based cross-validation fold to training days and ``TEST_FOLD`` to test days."""
    return when(is_train(), pmod(unix_date(day), NUM_FOLDS)).otherwise(TEST_FOLD)


def assign_fold_by_hash(key: Column | str, seed: int = 0) -> Column:
    """Like ``assign_fold_by_date``, but using a seeded hash independent of ``split_by_hash``."""
    fold = pmod(xxhash64(lit(seed), key, lit("fold")), NUM_FOLDS).cast("int")
    return when(is_train(), fold).otherwise(TEST_FOLD)


def _split_label(train_condition: Column) -> Column:
    return when(train_condition, TRAIN).otherwise(TEST)
