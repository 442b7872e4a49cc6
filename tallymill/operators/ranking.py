"""Top-k lists, exact ranks and running totals. None of them sorts a whole table or group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallymill.operators.execution import materialise

Order = Sequence[Column | str]

_RANGE_ID = "_range"
_DISTANCE = "_distance"


def top_k(df: DataFrame, column: str, key: str, k: int) -> DataFrame:
    """Return the k rows with the largest values and their ``rank``. Ties go to the smaller key."""
    return _take_ranked(df, [desc(column), key], k)


def bottom_k(df: DataFrame, column: str, key: str, k: int) -> DataFrame:
    """Return the k rows with the smallest values and their ``rank``. Ties go to the smaller key."""
    return _take_ranked(df, [asc_nulls_last(column), key], k)


def _take_ranked(df: DataFrame, order: Order, k: int) -> DataFrame:
    # Each task keeps a heap of k rows, so the unpartitioned window ranks only k rows.
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first k rows of each group and their ``rank``.

    For k below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit before
    the shuffle too, so a skewed group shuffles at most k rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", row_number).filter(col("rank") <= k)


def top_and_bottom(df: DataFrame, column: str, key: str, k: int) -> DataFrame:
    """Return the top and bottom k rows in one pass, labelled by ``side``. With fewer than 2k rows, they overlap."""
    ranked = top_k_per_group(
        _explode_sort_directions(df, column, "side", "top", "bottom"),
        ["side"],
        [_DISTANCE, key],
        k,
    )
    return ranked.select("side", "rank", *df.columns)


def _explode_sort_directions(
    df: DataFrame, column: str, direction_col: str, desc_label: str, asc_label: str
) -> DataFrame:
    """Emit every row once per sort direction, with a sort key that is negated for the descending copy."""
    sort_key = when(col(direction_col) == desc_label, -col(column)).otherwise(
        col(column)
    )
    return df.withColumn(
        direction_col, explode(lit([desc_label, asc_label]))
    ).withColumn(_DISTANCE, sort_key)


def with_rank(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's 64-bit ``rank`` in its group, from 1 without gaps, and the group's size ``n_ranked``.

    The rows are range-partitioned and sorted, and each partition's ranks are offset by the number of rows
    before it. They are returned in rank order. The order must end in a unique key, which also spreads ties
    across partitions. ``by`` is meant for a few large groups, such as cross-validation splits.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    partitioned = _materialise_range_partitions(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    range_stats = partitioned.groupBy(_RANGE_ID, *by).agg(
        count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offsets = {
        "_shift": _sum_preceding_ranges("_rows", by) - col("_first") + 1,
        "n_ranked": _sum_over_group("_rows", by),
    }
    rank = (col("_position") + col("_shift")).alias("rank")
    return _join_range_summary(partitioned, range_stats, by, offsets).select(
        *df.columns, rank, "n_ranked"
    )


def with_running_totals(
    df: DataFrame, order: Order, value_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add running_<col>, the inclusive cumulative sum, and total_<col>, the group total, for each value column.

    It is distributed like ``with_rank`` and has the same requirements for ``order`` and ``by``.
    """
    partitioned = _materialise_range_partitions(df.repartitionByRange(*by, *order))
    range_stats = partitioned.groupBy(_RANGE_ID, *by).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = {
        f"_before_{name}": _sum_preceding_ranges(name, by) for name in value_cols
    }
    totals = {f"total_{name}": _sum_over_group(name, by) for name in value_cols}
    running_window = (
        Window.partitionBy(_RANGE_ID, *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        _join_range_summary(partitioned, range_stats, by, offsets | totals)
        .withColumns(running_totals)
        .drop(_RANGE_ID, *offsets)
    )


def _materialise_range_partitions(partitioned: DataFrame) -> DataFrame:
    # Range boundaries come from a sample, so materialise the partitions before anything relies on their sizes.
    return materialise(partitioned.withColumn(_RANGE_ID, spark_partition_id()))


def _sum_preceding_ranges(value_col: str, by: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def _sum_over_group(value_col: str, by: Sequence[str]) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*by))


def _join_range_summary(
    partitioned: DataFrame,
    range_stats: DataFrame,
    by: Sequence[str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    # Groups are contiguous, so the broadcast has at most one row per partition plus one per group.
    # A struct join key makes the join null-safe.
    join_key = struct(_RANGE_ID, *by).alias("_key")
    summary = range_stats.select(
        join_key, *[expr.alias(name) for name, expr in exprs.items()]
    )
    return (
        partitioned.select("*", join_key).join(broadcast(summary), "_key").drop("_key")
    )


def take_fraction(
    df: DataFrame,
    column: str,
    key: str,
    ascending: bool,
    fraction: float = 0.1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return exactly the first floor(fraction * n) of each group's n sorted rows. Ties go to the smaller key."""
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    ranked = with_rank(
        df, [asc_nulls_last(column) if ascending else desc(column), key], by
    )
    is_within_fraction = (
        col("rank") * ratio.denominator <= col("n_ranked") * ratio.numerator
    )
    return ranked.filter(is_within_fraction).select(*df.columns)


def assign_activity_cohorts(
    counts: DataFrame,
    count_col: str,
    key: str,
    fraction: float = 0.1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the fraction of keys with the highest counts as ``cohort`` 'hot', and with the lowest as 'cool'.

    Ties go to the smaller key in both cohorts, so a key can be in both. Both are computed with a single sort.
    """
    exploded = _explode_sort_directions(counts, count_col, "cohort", "hot", "cool")
    members = take_fraction(
        exploded, _DISTANCE, key, ascending=True, fraction=fraction, by=[*by, "cohort"]
    )
    return members.select("cohort", *counts.columns)
