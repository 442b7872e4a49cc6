"""Check physical plans for performance regressions that run times on small tables would not reveal."""

import gzip
import re

import pytest

from tallymill.jobs.incremental import RatingStore
from tallymill.plans import classifiers, ingest, ratings, weblog
from tallymill.recommend.ratings import filter_valid_ratings
from tallymill.recommend.splits import RatingSplits
from tallymill.sources.tables import read_table


@pytest.fixture
def plan_of(set_conf, capsys):
    set_conf("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        weblog.parse_access_log,
        weblog.media_requests,
        ratings.split_folds,
        classifiers.assemble_features,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, query
):
    assert not re.search("Exchange|Python|Arrow", plan_of(query(spark, small_dir)))


def test_media_counts_push_down_filter_and_parse_only_name(spark, small_dir, plan_of):
    plan = plan_of(weblog.media_request_counts(spark, small_dir))
    assert (
        "StringContains(line,.mpg)" in plan
        and "ReadSchema: struct<line:string>" in plan
    )
    assert plan.count("regexp_extract_all") == 1 and "gettimestamp" not in plan


def test_date_filter_does_not_reparse_timestamp(spark, small_dir, plan_of):
    assert (
        plan_of(weblog.daily_status_traffic(spark, small_dir)).count("gettimestamp")
        == 1
    )


def test_daily_counts_parse_dates_only_after_aggregation(spark, small_dir, plan_of):
    plan = plan_of(weblog.daily_request_counts(spark, small_dir))
    assert "gettimestamp" not in plan[plan.rindex("Exchange") :]


def test_top_n_uses_take_ordered_and_project(spark, small_dir, plan_of):
    plan = plan_of(weblog.most_requested_media(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("query", [weblog.media_top_bottom, ratings.cohort_top_tags])
def test_top_n_per_group_applies_limit_before_shuffle(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert (
        re.search("WindowGroupLimit.*Partial", plan) and "SinglePartition" not in plan
    )
    assert plan.count("FileScan") == 1


def test_training_sets_share_one_scan_and_one_shuffle(spark, small_dir, plan_of):
    splits = RatingSplits.of(
        filter_valid_ratings(read_table(spark, small_dir, "movie_ratings"))
    )
    plan = plan_of(splits.per_training_set("user_id"))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("md5")) == (
        1,
        1,
        1,
    )
    assert "LessThan(rating,Infinity)" in plan and "rated_at" not in plan


def test_saved_test_set_prunes_partitions_by_fold(spark, small_dir, plan_of, tmp_path):
    row_counts = {
        row[:2]: row.n_ratings
        for row in ratings.union_folds(spark, small_dir, str(tmp_path)).collect()
    }
    splits = RatingSplits.load(spark, str(tmp_path / "folded_ratings"))
    assert re.search(r"PartitionFilters: \[.*fold#\d+ = 4", plan_of(splits.test(1)))
    assert (splits.train(1).count(), splits.test(1).count()) == (
        row_counts[1, "train"],
        row_counts[1, "test"],
    )


def test_unchanged_ratings_are_read_without_shuffle(
    spark, small_dir, plan_of, tmp_path
):
    store = RatingStore(spark, str(tmp_path))
    store.start_from(read_table(spark, small_dir, "movie_ratings"))
    store.upsert(read_table(spark, small_dir, "rating_lines"))
    plan = plan_of(store.ratings())
    assert "LeftAnti" in plan and "Exchange" not in plan[: plan.index("FileScan")]


def test_large_upsert_merges_with_one_scan_and_one_shuffle(
    spark, small_dir, plan_of, tmp_path, as_if_large
):
    plan = plan_of(ingest.upsert_ratings(spark, small_dir, str(tmp_path)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_sorted_results_are_globally_ordered(spark, data_dir, tmp_path, as_if_large):
    request_counts = [
        row.n_requests for row in weblog.days_by_load(spark, data_dir).collect()
    ]
    assert request_counts == sorted(request_counts, reverse=True)
    weblog.host_traffic_ranking(spark, data_dir, str(tmp_path))
    part_files = sorted((tmp_path / "host_ranking").glob("part-*"))
    ranks = [
        row.rank
        for file in part_files
        for row in spark.read.parquet(str(file)).collect()
    ]
    assert len(part_files) > 1 and ranks == list(range(1, len(ranks) + 1))
