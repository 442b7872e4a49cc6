"""Streaming queries that process all available data in a table and return the stored results.

Reruns with the same ``output`` are incremental: only files added since the previous run are processed.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.execution import new_checkpoint_path
from tallymill.sources.tables import read_table, stream_table
from tallymill.streaming.ingest import AccessLogTable
from tallymill.streaming.ratings import (
    LatestRatings,
    MovieTopTags,
    RatingDrift,
    UserActivity,
)
from tallymill.streaming.scoring import ClassifierScores
from tallymill.streaming.weblog import DailyTraffic, MediaTopBottom, WeekdayExtremes


def stream_parse_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming log lines and append them to a date-partitioned table, quarantining lines without a date."""
    table = AccessLogTable(spark, output or new_checkpoint_path(spark, "parsed_log"))
    return table.catch_up(stream_table(spark, data_dir, "access_log"))


def stream_daily_request_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily request counts and bytes served."""
    table = DailyTraffic(spark, output or new_checkpoint_path(spark, "daily_traffic"))
    return table.catch_up(stream_table(spark, data_dir, "access_log"))


def stream_weekday_extremes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the maximum and minimum daily request count per weekday."""
    table = WeekdayExtremes(
        spark, output or new_checkpoint_path(spark, "weekday_extremes")
    )
    return table.catch_up(stream_table(spark, data_dir, "access_log"))


def stream_media_top_bottom(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the 12 most and 12 least requested videos."""
    table = MediaTopBottom(
        spark, output or new_checkpoint_path(spark, "media_top_bottom")
    )
    return table.catch_up(stream_table(spark, data_dir, "access_log"))


def stream_user_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update rating counts per user and flag the top and bottom deciles."""
    table = UserActivity(spark, output or new_checkpoint_path(spark, "user_activity"))
    table.start(stream_table(spark, data_dir, "movie_ratings")).awaitTermination()
    return table.with_cohorts()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming ratings, keeping the latest for each user-movie pair."""
    table = LatestRatings(spark, output or new_checkpoint_path(spark, "latest_ratings"))
    return table.catch_up(stream_table(spark, data_dir, "movie_ratings"))


def stream_movie_top_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the most frequent tag per movie."""
    table = MovieTopTags(spark, output or new_checkpoint_path(spark, "movie_top_tags"))
    return table.catch_up(stream_table(spark, data_dir, "movie_tags"))


def stream_rating_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor incoming rating files for drift from the per-movie means of the stored ratings."""
    stored_ratings = read_table(spark, data_dir, "movie_ratings")
    table = RatingDrift(
        spark, output or new_checkpoint_path(spark, "rating_drift"), stored_ratings
    )
    return table.catch_up(stream_table(spark, data_dir, "rating_lines"))


def stream_classifier_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming test challenges with a logistic regression model that is fitted and saved once."""
    train = read_table(spark, data_dir, "challenge_train")
    table = ClassifierScores(
        spark, output or new_checkpoint_path(spark, "classifier_scores"), train
    )
    return table.catch_up(stream_table(spark, data_dir, "challenge_test"))
