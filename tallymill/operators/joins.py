"""Skew-aware joins between a large fact table and a lookup table with few rows per key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallymill.functions.numbers import sum_or_zero
from tallymill.operators.aggregates import count_by
from tallymill.operators.execution import materialise

# Broadcast threshold for lookup tables, in uncompressed bytes.
MAX_BROADCAST_BYTES = 64 * 2**20
# Keys with more rows than this are considered hot and are salted.
MAX_ROWS_PER_KEY = 1_000_000
# Only the most frequent keys are salted. Any other key has under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Salt buckets are hash-partitioned, so each task needs several of them for the load to be balanced.
_SALT_BUCKETS_PER_TASK = 8

SALT = "_salt"


class HotKeys:
    """Detects keys with too many rows for one task and splits them into salt buckets."""

    def __init__(self, counts: DataFrame, rows_per_task: float = math.inf):
        """``counts`` has the key columns followed by each key's row count. ``rows_per_task`` optionally
        lowers the hot key threshold to the target task size."""
        *keys, count_col = counts.columns
        threshold = max(1, min(rows_per_task, MAX_ROWS_PER_KEY))
        hot_key_counts = (
            counts.filter(col(count_col) > threshold)
            .orderBy(desc(count_col))
            .limit(MAX_HOT_KEYS)
        )
        n_buckets = ceil(col(count_col) / threshold * _SALT_BUCKETS_PER_TASK).alias(
            "_pieces"
        )
        self._keys = keys
        self._pieces = materialise(
            hot_key_counts.select(struct(*keys).alias("_key"), n_buckets)
        )
        self.found = not self._pieces.isEmpty()
        self.salted_keys = [*keys, SALT] if self.found else keys

    def salt(self, rows: DataFrame) -> DataFrame:
        """Distribute the rows of each hot key across its salt buckets.

        The hash includes the input partition ID, which spreads even exact duplicates from different
        partitions while keeping the salt deterministic across task retries.
        """
        bucket = pmod(
            xxhash64(spark_partition_id(), *_get_hashable_columns(rows)), col("_pieces")
        )
        return self._with_salt(rows, bucket)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of each hot key once per salt bucket."""
        return self._with_salt(
            lookup, explode(sequence(lit(0).cast("bigint"), col("_pieces") - 1))
        )

    def cluster(self, rows: DataFrame, n_partitions: int) -> DataFrame:
        """Repartition and sort by salted key, so that each key or salt bucket is contiguous in one partition."""
        return (
            self.salt(rows)
            .repartition(n_partitions, *self.salted_keys)
            .sortWithinPartitions(*self.salted_keys)
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self.found:
            return df
        # Joining on a struct is null-safe, so a hot null key also matches.
        joined_df = df.withColumn("_key", struct(*self._keys)).join(
            broadcast(self._pieces), "_key", "left"
        )
        return joined_df.fillna(1, subset=["_pieces"]).select(
            *df.columns, salt.alias(SALT)
        )


def _get_hashable_columns(df: DataFrame) -> list[str]:
    nested_types = (ArrayType, MapType, StructType)
    return [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, nested_types)
    ]


def can_broadcast(n_bytes: float) -> bool:
    """Return whether the size is within the broadcast threshold."""
    return n_bytes <= MAX_BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> float:
    """Estimate the DataFrame's uncompressed size from its values. Deeply nested rows count as infinitely large."""
    row_bytes = sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in df.schema),
        lit(8.0),
    )
    return df.agg(sum_or_zero(row_bytes)).first()[0]


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    variable_width_types = (ArrayType, BinaryType, MapType, StringType, StructType)
    if not isinstance(data_type, variable_width_types):
        return lit(8)
    if isinstance(data_type, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, variable_width_types
    ):
        return 24 + 8 * coalesce(size(value), lit(0))
    return lit(math.inf)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: float | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table, handling skew in the fact table's join keys.

    The lookup is checkpointed and its size estimated, unless the caller passes an upper bound as
    ``lookup_bytes``. A small lookup is broadcast to avoid shuffling the fact table. Otherwise both sides
    are shuffled, with the hot keys salted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join is inner, left, left_semi or left_anti, not {how}."
        )
    if lookup_bytes is None:
        lookup = materialise(lookup)
        lookup_bytes = estimate_size_bytes(lookup)
    if can_broadcast(lookup_bytes):
        return facts.join(broadcast(lookup), list(keys), how)
    hot_keys = HotKeys(count_by(facts, keys))
    return (
        hot_keys.salt(facts)
        .join(hot_keys.replicate(lookup), hot_keys.salted_keys, how)
        .drop(SALT)
    )


def semi_join_cohort(df: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in the cohort. Duplicate cohort keys do not duplicate rows."""
    return join_lookup(df, cohort.select(key).distinct(), [key], "left_semi").select(
        *df.columns
    )
