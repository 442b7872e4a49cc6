"""Test ranking, sampling, join and aggregate operators against plain Python reference results."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallymill.operators import joins, ranking, sampling
from tallymill.operators.aggregates import (
    count_by,
    count_distinct_keys,
    most_least_frequent,
)
from tallymill.operators.columns import cast_columns, remap_values, filter_not_null
from tallymill.operators.reports import create_literal_table, reindex_by_keys
from tests.helpers import assert_same_rows, rows


@pytest.fixture(scope="module")
def counts():
    """Return (group, id, count) rows with about half of the counts tied and one null group."""
    rng = random.Random(1)
    return [
        (rng.choice(["a", "a", "b", None]), i, rng.choice([1, rng.randrange(30)]))
        for i in range(-50, 450)
    ]


@pytest.fixture
def count_table(spark, counts):
    return create_literal_table(spark, counts, "g string, id bigint, n bigint")


def sort_within_groups(counts, sort_key):
    return [
        sorted((row for row in counts if row[0] == group), key=sort_key)
        for group in ("a", "b", None)
    ]


def test_ranks_across_partitions(as_if_large, counts, count_table):
    groups = sort_within_groups(counts, lambda row: (-row[2], row[1]))
    expected = [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        ranking.with_rank(count_table, [desc("n"), "id"], ["g"]).collect(), expected
    )


def test_ranked_rows_are_sorted_and_ties_do_not_skew_partitions(
    as_if_large, counts, count_table
):
    ranked_rows = (
        ranking.with_rank(count_table, ["n", "id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.rank for row in ranked_rows] == list(range(1, len(counts) + 1))
    assert max(Counter(row.task for row in ranked_rows).values()) < len(counts) / 4


def test_running_totals_across_partitions(as_if_large, counts, count_table):
    expected = [
        (*row, running_total, sum(n for _, _, n in group))
        for group in sort_within_groups(counts, lambda row: -row[1])
        for row, running_total in zip(
            group, accumulate(n for _, _, n in group), strict=True
        )
    ]
    totals_df = ranking.with_running_totals(count_table, [desc("id")], ["n"], ["g"])
    assert_same_rows(
        totals_df.select("g", "id", "n", "running_n", "total_n").collect(), expected
    )


def test_cohorts_are_exact_under_ties(as_if_large, counts, count_table):
    expected = [
        (cohort, *row)
        for cohort, sign in (("hot", -1), ("cool", 1))
        for group in sort_within_groups(
            counts, lambda row, sign=sign: (sign * row[2], row[1])
        )
        for row in group[: len(group) // 10]
    ]
    assert_same_rows(
        ranking.assign_activity_cohorts(count_table, "n", "id", by=["g"]).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("n_rows", "fraction", "n_taken"),
    [(9, 0.1, 0), (10, 0.1, 1), (29, 0.1, 2), (100, 0.29, 29)],
)
def test_take_fraction_floors_row_count_exactly(spark, n_rows, fraction, n_taken):
    tied_df = spark.range(n_rows).withColumn("n", lit(1))
    assert rows(ranking.take_fraction(tied_df, "n", "id", False, fraction)) == rows(
        tied_df.filter(col("id") < n_taken)
    )


def test_top_and_bottom_break_ties_by_key_and_may_overlap(spark):
    df = create_literal_table(
        spark, [("b", 2), ("c", 2), ("a", 1)], "name string, n bigint"
    )
    expected = [
        ("bottom", 1, "a", 1),
        ("bottom", 2, "b", 2),
        ("top", 1, "b", 2),
        ("top", 2, "c", 2),
    ]
    assert rows(ranking.top_and_bottom(df, "n", "name", 2)) == expected


def test_samples_and_folds_are_independent_of_partitioning(spark):
    def sample_and_assign_folds(df):
        return rows(sampling.assign_folds(sampling.sample_rows(df, ["id"]), ["id"]))

    sampled_rows = sample_and_assign_folds(spark.range(20_000, numPartitions=1))
    assert sampled_rows == sample_and_assign_folds(spark.range(20_000).repartition(7))
    fold_sizes = Counter(fold for _, fold in sampled_rows)
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4] and all(
        320 < size < 480 for size in fold_sizes.values()
    )


def test_different_seeds_produce_different_samples(spark):
    ids_df = spark.range(500)
    assert rows(sampling.sample_rows(ids_df, ["id"], seed=1)) != rows(
        sampling.sample_rows(ids_df, ["id"], seed=2)
    )


def test_rejects_invalid_sample_fraction_and_fold_count(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_rows(spark.range(1), ["id"], fraction=10)
    with pytest.raises(ValueError, match="at least 2"):
        sampling.assign_folds(spark.range(1), ["id"], k=1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, count_table, how):
    lookup_df = create_literal_table(
        spark, [("a", 1), ("a", 2), ("z", 3), (None, 4)], "g string, value int"
    )
    assert rows(joins.join_lookup(count_table, lookup_df, ["g"], how)) == rows(
        count_table.join(lookup_df, "g", how)
    )


def test_duplicate_rows_are_spread_across_salt_buckets(spark, as_if_large):
    duplicates_df = spark.range(2_000, numPartitions=16).select(lit(7).alias("key"))
    salt_counts_df = count_by(
        joins.HotKeys(count_by(duplicates_df, ["key"])).salt(duplicates_df),
        [joins.SALT],
    )
    assert max(row.n_rows for row in salt_counts_df.collect()) <= 500


def test_lookup_is_broadcast_only_within_size_limit(
    spark, set_conf, monkeypatch, count_table
):
    def get_join_plan(text):
        lookup_df = create_literal_table(spark, [(1, text)], "id bigint, text string")
        return (
            joins.join_lookup(count_table, lookup_df, ["id"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    assert "BroadcastHashJoin" in get_join_plan("short")
    assert "BroadcastHashJoin" not in get_join_plan("long" * 300)


def test_semi_join_does_not_duplicate_rows(spark):
    cohort_df = create_literal_table(spark, [(1,), (1,), (None,)], "id bigint")
    assert rows(
        joins.semi_join_cohort(spark.range(3).union(spark.range(2)), cohort_df, "id")
    ) == [(1,), (1,)]


def test_frequent_items_skip_nulls_and_break_ties_by_code_point(spark):
    tags = [
        (1, tag)
        for tag in (
            "noir",
            "noir",
            "Noir",
            "Noir",
            "\U0001f3ac",
            "～",
            None,
            None,
            None,
        )
    ]
    df = create_literal_table(spark, tags, "movie int, tag string")
    assert rows(most_least_frequent(df, ["movie"], "tag")) == [
        (1, 4, "Noir", 2, "～", 1)
    ]
    assert rows(count_distinct_keys(df, "tag")) == [(5,)]


def test_cast_remap_and_filter_nulls(spark):
    df = create_literal_table(
        spark, [("-1",), ("0",), ("9",), ("-",), (None,)], "label string"
    )
    remapped_df = remap_values(cast_columns(df, {"label": "int"}), "label", {-1: 0})
    assert [row.label for row in remapped_df.collect()] == [0, 0, 9, None, None]
    assert rows(filter_not_null(remapped_df, "label")) == [(0,), (0,), (9,)]


def test_reindex_adds_missing_report_rows(spark):
    report_df = create_literal_table(
        spark, [("a", 2, 0.5)], "key string, n bigint, mean double"
    )
    assert rows(reindex_by_keys(report_df, ["key"], [("a",), ("b",)], zeros=["n"])) == [
        ("a", 2, 0.5),
        ("b", 0, None),
    ]
