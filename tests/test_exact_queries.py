"""Test every exact query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.plans import (
    classifiers,
    classifiers_sql,
    ingest,
    ingest_sql,
    ratings,
    ratings_sql,
    streams,
    streams_sql,
    weblog,
    weblog_sql,
)
from tests.helpers import assert_matches_sql

EXACT_QUERIES = {
    weblog.log_mining_job: weblog_sql.LOG_REPORTS,
    weblog.parse_access_log: weblog_sql.PARSED_LOG,
    weblog.log_quality_report: weblog_sql.LOG_QUALITY,
    weblog.daily_request_counts: weblog_sql.DAILY_REQUEST_COUNTS,
    weblog.weekday_request_extremes: weblog_sql.WEEKDAY_REQUEST_EXTREMES,
    weblog.weekday_extreme_dates: weblog_sql.WEEKDAY_EXTREME_DATES,
    weblog.fixed_month_dates: weblog_sql.FIXED_MONTH_DATES,
    weblog.daily_status_traffic: weblog_sql.DAILY_STATUS_TRAFFIC,
    weblog.host_traffic_ranking: weblog_sql.HOST_TRAFFIC_RANKING,
    weblog.host_cohort_media: weblog_sql.HOST_COHORT_MEDIA,
    weblog.media_requests: weblog_sql.MEDIA_REQUESTS,
    weblog.media_request_counts: weblog_sql.MEDIA_REQUEST_COUNTS,
    weblog.media_top_bottom: weblog_sql.MEDIA_TOP_BOTTOM,
    weblog.daily_media_extremes: weblog_sql.DAILY_MEDIA_EXTREMES,
    weblog.request_methods: weblog_sql.REQUEST_METHODS,
    weblog.reply_tokens: weblog_sql.REPLY_TOKENS,
    weblog.written_day_numbers: weblog_sql.WRITTEN_DAY_NUMBERS,
    weblog.dates_in_month: weblog_sql.DATES_IN_MONTH,
    weblog.request_weekdays: weblog_sql.REQUEST_WEEKDAYS,
    weblog.dated_requests: weblog_sql.DATED_REQUESTS,
    weblog.video_lines: weblog_sql.VIDEO_LINES,
    weblog.daily_load_in_weekday_range: weblog_sql.DAILY_LOAD_IN_WEEKDAY_RANGE,
    weblog.days_by_load: weblog_sql.DAYS_BY_LOAD,
    weblog.most_requested_media: weblog_sql.MOST_REQUESTED_MEDIA,
    weblog.least_requested_media: weblog_sql.LEAST_REQUESTED_MEDIA,
    ratings.rating_matrix_profile: ratings_sql.RATING_MATRIX_PROFILE,
    ratings.split_folds: ratings_sql.FOLDED_RATINGS,
    ratings.union_folds: ratings_sql.SPLIT_SUMMARY,
    ratings.cold_start_report: ratings_sql.COLD_START_REPORT,
    ratings.user_activity_cohorts: ratings_sql.USER_ACTIVITY_COHORTS,
    ratings.cohort_test_ratings: ratings_sql.COHORT_TEST_RATINGS,
    ratings.cohort_movie_mix: ratings_sql.COHORT_MOVIE_MIX,
    ratings.rmse_report: ratings_sql.RMSE_REPORT,
    ratings.bias_baseline: ratings_sql.BIAS_BASELINE,
    ratings.join_item_tags: ratings_sql.TAGS_OF_RATED_MOVIES,
    ratings.tag_usage_ranking: ratings_sql.TAG_USAGE_RANKING,
    ratings.movie_tag_extremes: ratings_sql.MOVIE_TAG_EXTREMES,
    ratings.cohort_top_tags: ratings_sql.COHORT_TOP_TAGS,
    ratings.largest_clusters: ratings_sql.LARGEST_CLUSTERS,
    ratings.cluster_tag_extremes: ratings_sql.CLUSTER_TAG_EXTREMES,
    ratings.dated_ratings: ratings_sql.DATED_RATINGS,
    ratings.rating_band_members: ratings_sql.RATING_BAND_MEMBERS,
    ratings.active_user_ratings: ratings_sql.ACTIVE_USER_RATINGS,
    ratings.rows_per_user: ratings_sql.ROWS_PER_USER,
    ratings.user_count: ratings_sql.USER_COUNT,
    ratings.movie_rating_range: ratings_sql.MOVIE_RATING_RANGE,
    ratings.most_rated_movies: ratings_sql.MOST_RATED_MOVIES,
    ratings.user_tag_extremes: ratings_sql.USER_TAG_EXTREMES,
    ratings.rating_history: ratings_sql.RATING_HISTORY,
    ratings.baseline_errors: ratings_sql.BASELINE_ERRORS,
    classifiers.challenge_quality_report: classifiers_sql.CHALLENGE_QUALITY,
    classifiers.assemble_features: classifiers_sql.ASSEMBLED_FEATURES,
    classifiers.sample_rows: classifiers_sql.SAMPLED_ROWS,
    classifiers.feature_rule_metrics: classifiers_sql.FEATURE_RULE_METRICS,
    classifiers.baseline_classifier_metrics: classifiers_sql.BASELINE_CLASSIFIER_METRICS,
    classifiers.area_under_roc: classifiers_sql.AREA_UNDER_ROC,
    classifiers.roc_curve: classifiers_sql.ROC_CURVE,
    classifiers.labelled_challenges: classifiers_sql.LABELLED_CHALLENGES,
    classifiers.recoded_labels: classifiers_sql.RECODED_LABELS,
    classifiers.baseline_accuracy: classifiers_sql.BASELINE_ACCURACY,
    classifiers.baseline_weighted_f1: classifiers_sql.BASELINE_WEIGHTED_F1,
    ingest.ingest_access_log: ingest_sql.LOG_DESTINATIONS,
    ingest.ingest_ratings_csv: ingest_sql.RATING_RECORDS,
    ingest.ingest_tags_csv: ingest_sql.TAG_RECORDS,
    ingest.ingest_challenges_csv: ingest_sql.CHALLENGE_RECORDS,
    ingest.infer_csv_schema: ingest_sql.CHALLENGE_COLUMN_TYPES,
    ingest.upsert_ratings: ingest_sql.UPSERTED_RATINGS,
    ingest.merge_daily_media_counts: weblog_sql.DAILY_MEDIA_COUNTS,
    ingest.log_through_gzip: ingest_sql.LOG_LINES,
    ingest.challenges_through_csv: ingest_sql.POSITIONAL_CHALLENGES,
    ingest.tags_through_csv: ingest_sql.TAGS_AS_TEXT,
    ingest.loosely_cast_ratings: ingest_sql.LOOSELY_CAST_RATINGS,
    streams.stream_parse_access_log: weblog_sql.DATED_REQUESTS,
    streams.stream_daily_request_counts: weblog_sql.DAILY_TRAFFIC,
    streams.stream_weekday_extremes: weblog_sql.WEEKDAY_REQUEST_EXTREMES,
    streams.stream_media_top_bottom: weblog_sql.MEDIA_TOP_BOTTOM,
    streams.stream_user_activity: streams_sql.USER_ACTIVITY,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_movie_top_tags: streams_sql.MOVIE_TOP_TAGS,
    streams.stream_rating_error: streams_sql.RATING_DRIFT,
}

# Queries whose execution plan depends on the input size.
SIZE_DEPENDENT = [
    weblog.host_traffic_ranking,
    weblog.host_cohort_media,
    ratings.cold_start_report,
    ratings.cohort_test_ratings,
    ratings.cohort_movie_mix,
    ratings.rmse_report,
    ratings.bias_baseline,
    ratings.join_item_tags,
    ratings.tag_usage_ranking,
    ratings.cohort_top_tags,
    ratings.cluster_tag_extremes,
    ratings.active_user_ratings,
    classifiers.area_under_roc,
    classifiers.roc_curve,
    ingest.merge_daily_media_counts,
    streams.stream_rating_error,
]

CASES = [
    (query, folder)
    for folder in ("data_dir", "odd_dir", "empty_dir")
    for query in EXACT_QUERIES
]
# A schema cannot be inferred from empty files.
CASES.remove((ingest.challenges_through_csv, "empty_dir"))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, EXACT_QUERIES[query])

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["query"], params["folder"]) for params in selected]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (query, folder): pool.submit(
                compare, query, request.getfixturevalue(folder)
            )
            for query, folder in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "folder"), CASES)
def test_matches_sql_on_sample_edge_case_and_empty_tables(comparisons, query, folder):
    comparisons[query, folder].result()


@pytest.mark.parametrize("query", SIZE_DEPENDENT)
def test_matches_sql_with_large_table_plan(spark, odd_dir, as_if_large, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, EXACT_QUERIES[query])
