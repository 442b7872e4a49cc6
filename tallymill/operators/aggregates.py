"""Grouped count and min/max aggregations.

All of these use map-side partial aggregation, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct

_NUM_MERGE_GROUPS = 256


def merge_group_key() -> Column:
    """Return a grouping key for merging sketches in stages. Each task builds one, too many to merge in one task."""
    return (spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def count_by(
    df: DataFrame, keys: Sequence[str], output_col: str = "n_rows"
) -> DataFrame:
    """Count rows per key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def count_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a single row with the distinct key count as ``n_keys``. Null counts as one value."""
    return df.select(key).distinct().agg(count("*").alias("n_keys"))


def group_extremes(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the column's maximum and minimum per key, as max_<column> and min_<column>."""
    return df.groupBy(*keys).agg(
        F.max(column).alias(f"max_{column}"), F.min(column).alias(f"min_{column}")
    )


def count_extremes(
    counts: DataFrame, group_cols: Sequence[str], item_col: str, count_col: str
) -> DataFrame:
    """Find the items with the highest and lowest count in each group, given one count per group and item.

    Returns the group columns, n_items, top_item, top_count, bottom_item and bottom_count. For both top and
    bottom, ties go to the smallest item.
    """
    top = F.min(struct((-col(count_col)).alias("negated"), col(item_col).alias("item")))
    bottom = F.min(struct(col(count_col).alias("count"), col(item_col).alias("item")))
    return counts.groupBy(*group_cols).agg(
        count("*").alias("n_items"),
        top["item"].alias("top_item"),
        (-top["negated"]).alias("top_count"),
        bottom["item"].alias("bottom_item"),
        bottom["count"].alias("bottom_count"),
    )


def most_least_frequent(
    df: DataFrame, group_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return each group's most and least frequent non-null item, with the same schema as ``count_extremes``."""
    counts = count_by(df.filter(col(item_col).isNotNull()), [*group_cols, item_col])
    return count_extremes(counts, group_cols, item_col, "n_rows")
