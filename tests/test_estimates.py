"""Test sketch estimates against exact results. The log lines built here are synthetic."""

import pytest
from pyspark.sql.functions import current_date, expr, lit

from tallymill.plans import (
    classifiers,
    classifiers_sql,
    ratings,
    ratings_sql,
    weblog,
    weblog_sql,
)
from tallymill.weblog import hosts, media
from tests.helpers import fetch_sql_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_hosts(spark, folder):
    exact = {
        row[:3]: row[3]
        for row in fetch_sql_rows(folder, weblog_sql.EXACT_DISTINCT_HOSTS)
    }
    estimated = {
        row[:3]: row[3] for row in weblog.approx_distinct_hosts(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_hosts_are_deduplicated_across_days(spark):
    log_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS host", "date'1995-07-01' + int(id % 3) AS date"
    )
    overall = hosts.approx_distinct_hosts(log_df).filter("level = 'all'").first()
    assert (overall.n_requests, overall.n_hosts) == (
        600_000,
        pytest.approx(200_000, rel=0.03),
    )


def test_top_media_are_exact_within_sketch_capacity(spark, folder):
    exact = dict(fetch_sql_rows(folder, weblog_sql.MEDIA_REQUEST_COUNTS))
    top_media = sorted(weblog.approx_top_media(spark, folder).collect())
    assert [row.n_requests for row in top_media] == sorted(
        exact.values(), reverse=True
    )[:12]
    assert all(
        (row.n_requests, row.n_total) == (exact[row.name], sum(exact.values()))
        for row in top_media
    )


def generate_video_requests(spark, name_expr):
    return spark.range(120_000).select(
        lit("h").alias("host"),
        current_date().alias("date"),
        expr(f"concat('/', {name_expr}, '.mpg') AS request"),
    )


def test_top_media_finds_heavy_hitters_beyond_sketch_capacity(spark):
    top_media = media.approx_top_media(
        generate_video_requests(spark, "if(id % 2 = 0, id % 24, id)")
    ).collect()
    assert {row.name for row in top_media} == {
        f"{number}.mpg" for number in range(0, 24, 2)
    }
    assert all(abs(row.n_requests - 5_000) <= 0.001 * row.n_total for row in top_media)


@pytest.mark.parametrize(
    "name", ["id", "if(id % 2 = 0, id % 10, id % 40000)"], ids=["no hit", "five hits"]
)
def test_top_media_with_long_tail_meets_error_bounds_in_one_scan(spark, name):
    log_df = generate_video_requests(spark, name)
    exact = dict(media.media_request_counts(log_df).collect())
    result = media.approx_top_media(log_df)
    estimated = {row.name: row.n_requests for row in result.collect()}
    assert len(estimated) == 12 and all(
        abs(estimate - exact[name]) <= 120 for name, estimate in estimated.items()
    )
    assert (
        max(n for name, n in exact.items() if name not in estimated)
        <= min(map(exact.get, estimated)) + 240
    )
    assert "120000, step" not in result._jdf.queryExecution().analyzed().toString()


def test_cohort_cutoffs(spark, folder):
    counts = dict(
        fetch_sql_rows(
            folder,
            ratings_sql.SPLITS
            + "SELECT split, list(n_ratings) FROM training_users GROUP BY 1",
        )
    )
    cutoffs = ratings.approx_cohort_cutoffs(spark, folder).collect()
    assert len(cutoffs) == 2 * len(counts)
    for split, cohort, n_users, cutoff in cutoffs:
        target_rank = {"hot": 0.9, "cool": 0.1}[cohort] * n_users
        assert n_users == len(counts[split]) and cutoff in counts[split]
        assert (
            sum(n < cutoff for n in counts[split]) - 1
            <= target_rank
            <= sum(n <= cutoff for n in counts[split]) + 1
        )


def test_area_under_roc(spark, folder):
    exact = {
        row[:3]: row[4]
        for row in fetch_sql_rows(folder, classifiers_sql.AREA_UNDER_ROC)
    }
    estimated = {
        row[:3]: row[3]
        for row in classifiers.approx_area_under_roc(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.002)
