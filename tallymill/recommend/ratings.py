"""Validation, deduplication and profiling of the ratings table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    grouping,
    isnotnull,
    struct,
    when,
)

from tallymill.functions.numbers import is_finite
from tallymill.operators.aggregates import count_by
from tallymill.operators.columns import filter_without_pushdown
from tallymill.operators.reports import reindex_by_keys
from tallymill.sources.deliveries import RATING_FILES

ENTITY_TYPES = ("user", "movie")
RATING_KEY = ("user_id", "movie_id")


def is_valid_rating() -> Column:
    """Check that a row has both ids and a finite rating. Duplicates and out-of-range ratings are valid."""
    return (
        isnotnull("user_id")
        & isnotnull("movie_id")
        & isnotnull("rating")
        & is_finite(col("rating"))
    )


def filter_valid_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Keep only valid ratings, the input that the rest of this package expects."""
    return raw_ratings.filter(is_valid_rating())


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Parse a batch or stream of CSV lines and return the valid ratings with their source file names."""
    return filter_without_pushdown(RATING_FILES.parse(lines), is_valid_rating()).select(
        "file_name", *RATING_FILES.fields
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, keeping the latest rated_at (null is oldest), then the highest rating."""
    latest = F.max(struct("rated_at", "rating"))
    return ratings.groupBy(*RATING_KEY).agg(
        latest["rating"].alias("rating"), latest["rated_at"].alias("rated_at")
    )


def count_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Return n_ratings per user_id or movie_id."""
    return count_by(ratings, [key], "n_ratings")


def compute_movie_means(ratings: DataFrame) -> DataFrame:
    """Return mean_rating per movie_id."""
    return ratings.groupBy("movie_id").agg(avg("rating").alias("mean_rating"))


def explode_entity_ids() -> Column:
    """Unpivot each rating into two (``kind``, ``id``) rows: one for its user and one for its movie."""
    return expr("stack(2, 'user', user_id, 'movie', movie_id) AS (kind, id)")


def profile_rating_matrix(raw_ratings: DataFrame) -> DataFrame:
    """Report key cardinality and skew for users, movies and user-movie pairs.

    No rows are filtered out, and a null id is treated as a regular key.
    """
    dimension = when(grouping("movie_id") == 1, "user").when(
        grouping("user_id") == 1, "movie"
    )
    key_counts = raw_ratings.groupingSets(
        [["user_id"], ["movie_id"], RATING_KEY], *RATING_KEY
    ).agg(dimension.otherwise("pair").alias("dimension"), count("*").alias("n_rows"))
    profile = key_counts.groupBy("dimension").agg(
        count("*").alias("n_keys"),
        F.min("n_rows").alias("min_count"),
        F.max("n_rows").alias("max_count"),
        count_if(col("n_rows") == 1).alias("n_single"),
    )
    return reindex_by_keys(
        profile,
        ["dimension"],
        [("user",), ("movie",), ("pair",)],
        ["n_keys", "n_single"],
    )
