"""Free-text tag statistics. Each row counts as one use, tags are matched exactly, and null is not a tag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, desc, isnotnull

from tallymill.operators.aggregates import count_by, most_least_frequent
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import with_rank
from tallymill.recommend.ratings import count_ratings


def count_tag_uses(tags: DataFrame) -> DataFrame:
    """Return n_uses per movie_id and tag."""
    return count_by(
        tags.filter(isnotnull("movie_id") & isnotnull("tag")),
        ["movie_id", "tag"],
        "n_uses",
    )


def tag_extremes(tags: DataFrame, key: str) -> DataFrame:
    """Return the distinct tag count and the most and least frequent tag per movie_id or user_id."""
    extremes = most_least_frequent(tags.filter(isnotnull(key)), [key], "tag")
    return extremes.toDF(
        key, "n_tags", "top_tag", "top_uses", "bottom_tag", "bottom_uses"
    )


def tag_usage_ranking(tags: DataFrame) -> DataFrame:
    """Rank all tags by usage, with each tag's number of uses, distinct movies and distinct users."""
    usage = (
        tags.filter(isnotnull("tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("n_uses"),
            count_distinct("movie_id").alias("n_movies"),
            count_distinct("user_id").alias("n_users"),
        )
    )
    return with_rank(usage, [desc("n_uses"), "tag"]).select(
        "tag", "rank", *usage.columns[1:]
    )


def tags_of_rated_movies(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return movie_id, n_ratings and tag for every tag row whose movie has ratings, including null tags."""
    rated_movie_tags = join_lookup(
        tags.select("movie_id", "tag"), count_ratings(ratings, "movie_id"), ["movie_id"]
    )
    return rated_movie_tags.select("movie_id", "n_ratings", "tag")
