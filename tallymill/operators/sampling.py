"""Deterministic sampling and cross-validation folds.

A row's assignment depends only on a hash of its key. It does not change with partitioning, row order or
task retries, and rows that share a key get the same assignment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.functions.hashing import DEFAULT_SEED, HASH_RANGE, key_hash


def sample_rows(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample approximately ``fraction`` of the rows, without replacement."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}.")
    return df.filter(key_hash("sample", seed, keys) < fraction * HASH_RANGE)


def assign_folds(
    df: DataFrame, keys: Sequence[str], k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 0 to k - 1, which splits the rows into k disjoint folds of about equal size."""
    if k < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {k}.")
    return df.withColumn("fold", (key_hash("fold", seed, keys) % k).cast("int"))


def exclude_fold(df: DataFrame, held_out_fold: int) -> DataFrame:
    """Return the rows of all folds except the held-out one, in a single scan."""
    return df.filter(col("fold") != held_out_fold)
