"""Queries over ``movie_ratings`` and ``movie_tags`` that do not train a recommender.

Unless noted otherwise, queries use only valid ratings: rows with non-null user and movie IDs and a finite rating.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.dates import utc_date
from tallymill.operators.aggregates import count_by, count_distinct_keys, group_extremes
from tallymill.operators.execution import new_checkpoint_path, materialise
from tallymill.operators.joins import semi_join_cohort
from tallymill.operators.metrics import rmse
from tallymill.operators.ranking import take_fraction
from tallymill.recommend import baselines, clusters, cohorts, evaluation, tags
from tallymill.recommend.ratings import (
    parse_valid_ratings,
    profile_rating_matrix,
    count_ratings,
    filter_valid_ratings,
)
from tallymill.recommend.splits import RatingSplits
from tallymill.sources.deliveries import TAG_FILES
from tallymill.sources.tables import read_table


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(read_table(spark, data_dir, "movie_ratings"))


def _load_splits(spark: SparkSession, data_dir: str) -> RatingSplits:
    return RatingSplits.of(_read_ratings(spark, data_dir))


def _read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_tags")


def _load_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.assign_rating_bands(_read_ratings(spark, data_dir))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality and skew of users, movies and user-movie pairs, including invalid rows."""
    return profile_rating_matrix(read_table(spark, data_dir, "movie_ratings"))


def rows_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per user, including invalid rows. Null user IDs form one group."""
    return count_by(read_table(spark, data_dir, "movie_ratings"), ["user_id"])


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, including those in invalid rows. Null counts as one user."""
    return count_distinct_keys(read_table(spark, data_dir, "movie_ratings"), "user_id")


def movie_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum rating per movie."""
    return group_extremes(_read_ratings(spark, data_dir), ["movie_id"], "rating")


def dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings with the Unix timestamp replaced by its UTC date."""
    return (
        _read_ratings(spark, data_dir)
        .withColumn("rated_on", utc_date(col("rated_at")))
        .drop("rated_at")
    )


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and incoming ratings; ``file_name`` is null for stored rows."""
    incoming = parse_valid_ratings(read_table(spark, data_dir, "rating_lines"))
    return _read_ratings(spark, data_dir).unionByName(
        incoming, allowMissingColumns=True
    )


def split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a cross-validation fold from 0 to 4."""
    return _load_splits(spark, data_dir).folded


def union_folds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ratings partitioned by fold and summarise each split's training and test sets."""
    return (
        _load_splits(spark, data_dir)
        .saved(f"{output or new_checkpoint_path(spark, 'splits')}/folded_ratings")
        .summary()
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's test ratings that cannot be scored because the user or movie is unseen in training."""
    return _load_splits(spark, data_dir).materialised().cold_start_report()


def user_activity_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top and bottom deciles of users by rating count."""
    return cohorts.assign_user_cohorts(_read_ratings(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top decile of movies by rating count."""
    counts = count_ratings(_read_ratings(spark, data_dir), "movie_id")
    return take_fraction(counts, "n_ratings", "movie_id", ascending=False)


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings from the top decile of users by rating count."""
    ratings = _read_ratings(spark, data_dir)
    most_active = take_fraction(
        count_ratings(ratings, "user_id"), "n_ratings", "user_id", ascending=False
    )
    return semi_join_cohort(ratings, most_active, "user_id")


def approx_cohort_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating count thresholds for the top and bottom user deciles in each split."""
    return _load_splits(spark, data_dir).approx_cohort_cutoffs()


def cohort_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's held-out ratings for its most and least active training users."""
    return _load_splits(spark, data_dir).materialised().cohort_test_ratings()


def cohort_movie_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating by user activity cohort and movie popularity cohort."""
    return cohorts.cohort_movie_mix(_read_ratings(spark, data_dir))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the global-mean and movie-mean baselines per split, across all users."""
    splits = _load_splits(spark, data_dir).materialised()
    return rmse(
        baselines.predict_mean_baselines(splits, splits.all_tests()),
        ["split", "config"],
    )


def rmse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the RMSE of both mean baselines by user cohort, with one column per split."""
    splits = _load_splits(spark, data_dir).materialised()
    return evaluation.rmse_report(
        baselines.cohort_baseline_errors(splits), splits.numbers
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's and movie's baseline rating as the global mean plus a jointly fitted bias."""
    return baselines.bias_baseline(_read_ratings(spark, data_dir))


def join_item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming tags, whose movie IDs are still strings, to rated movies."""
    incoming_tags = TAG_FILES.records(read_table(spark, data_dir, "tag_lines"))
    return tags.tags_of_rated_movies(_read_ratings(spark, data_dir), incoming_tags)


def tag_usage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags by frequency, with distinct movie and user counts for each."""
    return tags.tag_usage_ranking(_read_tags(spark, data_dir))


def movie_tag_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least frequent tag per movie."""
    return tags.tag_extremes(_read_tags(spark, data_dir), "movie_id")


def user_tag_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least frequent tag per user."""
    return tags.tag_extremes(_read_tags(spark, data_dir), "user_id")


def cohort_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most frequent tags for each of the most and least active user cohorts."""
    return cohorts.cohort_top_tags(
        _read_ratings(spark, data_dir), _read_tags(spark, data_dir)
    )


def rating_band_members(
    spark: SparkSession, data_dir: str, cluster: int = 7
) -> DataFrame:
    """Return the movies whose mean rating falls in the given half-star band; band 7 covers [3.5, 4.0)."""
    return _load_rating_bands(spark, data_dir).filter(col("cluster") == cluster)


def largest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies by mean rating and return the members of the two largest clusters."""
    return clusters.largest_clusters(materialise(_load_rating_bands(spark, data_dir)))


def cluster_tag_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least frequent tag for each of the two largest mean-rating clusters."""
    assignments = materialise(_load_rating_bands(spark, data_dir))
    return clusters.cluster_tag_extremes(
        assignments, tags.count_tag_uses(_read_tags(spark, data_dir))
    ).drop("n_movies")
