"""Cohort analysis of the most and least active users and the most and least popular movies."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, isnotnull

from tallymill.operators.aggregates import count_by
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import assign_activity_cohorts, top_k_per_group
from tallymill.operators.reports import reindex_by_keys
from tallymill.recommend.ratings import ENTITY_TYPES, explode_entity_ids, count_ratings
from tallymill.recommend.splits import COHORT_FRACTION, COHORTS


def assign_user_cohorts(
    ratings: DataFrame, fraction: float = COHORT_FRACTION
) -> DataFrame:
    """Return cohort, user_id and n_ratings for the top ('hot') and bottom ('cool') fraction of users by rating count."""
    return assign_activity_cohorts(
        count_ratings(ratings, "user_id"), "n_ratings", "user_id", fraction
    )


def cohort_movie_mix(
    ratings: DataFrame, fraction: float = COHORT_FRACTION
) -> DataFrame:
    """Return n_ratings and mean_rating for all four combinations of user_cohort and movie_cohort."""
    counts = count_by(ratings.select(explode_entity_ids()), ["kind", "id"])
    cohorts = assign_activity_cohorts(counts, "n_rows", "id", fraction, by=["kind"])
    cohort_ratings = ratings
    for kind in ENTITY_TYPES:
        members = cohorts.filter(col("kind") == kind).selectExpr(
            f"id AS {kind}_id", f"cohort AS {kind}_cohort"
        )
        cohort_ratings = join_lookup(cohort_ratings, members, [f"{kind}_id"])
    keys = ["user_cohort", "movie_cohort"]
    stats = cohort_ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )
    return reindex_by_keys(stats, keys, product(COHORTS, COHORTS), zeros=["n_ratings"])


def cohort_top_tags(
    ratings: DataFrame, tags: DataFrame, fraction: float = COHORT_FRACTION, k: int = 12
) -> DataFrame:
    """Return the k most used tags per user cohort, as cohort, rank, tag and n_uses."""
    members = assign_user_cohorts(ratings, fraction).select("user_id", "cohort")
    cohort_tags = join_lookup(
        tags.select("user_id", "tag").filter(isnotnull("tag")), members, ["user_id"]
    )
    tag_counts = count_by(cohort_tags, ["cohort", "tag"], "n_uses")
    return top_k_per_group(tag_counts, ["cohort"], [desc("n_uses"), "tag"], k).select(
        "cohort", "rank", "tag", "n_uses"
    )
