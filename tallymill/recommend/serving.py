"""Serving a fitted recommender: top-k recommendations, similar movies and fold-in of new users."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from tallymill.operators.execution import materialise, choose_task_count
from tallymill.operators.joins import HotKeys, join_lookup
from tallymill.operators.least_squares import fit_ridge_per_key
from tallymill.operators.neighbours import (
    NegativeSquaredDistance,
    DotProduct,
    find_top_k_matches,
)
from tallymill.operators.ranking import top_k_per_group
from tallymill.recommend.als import FactorModel
from tallymill.recommend.matrix import MAX_RATINGS_PER_TASK, MIN_RATINGS_PER_TASK
from tallymill.recommend.ratings import RATING_KEY, count_ratings
from tallymill.sources.outputs import publish


def recommend_top_movies(
    model: FactorModel, rated_pairs: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's exact top k unrated movies as user_id, rank, movie_id and prediction."""
    matches = find_top_k_matches(
        model.users,
        model.movies,
        model.settings.rank,
        k,
        DotProduct(),
        rated_pairs.select(*RATING_KEY),
    )
    return matches.selectExpr(
        "query_id AS user_id", "rank", "item_id AS movie_id", "score AS prediction"
    )


def find_similar_movies(model: FactorModel, k: int = 10) -> DataFrame:
    """Return movie_id, factors and ``neighbours``: the exact k nearest other movies, nearest first."""
    # Ties go to the smaller id, so among movies with identical vectors only the first k + 1 can be
    # neighbours. Pruning the rest avoids a quadratic comparison within a large group of duplicates.
    candidates = materialise(
        top_k_per_group(model.movies, ["factors"], ["movie_id"], k + 1).drop("rank")
    )
    matches = find_top_k_matches(
        model.movies, candidates, model.settings.rank, k + 1, NegativeSquaredDistance()
    )
    non_self_matches = collect_list(
        when(col("item_id") != col("query_id"), struct("rank", "item_id"))
    )
    neighbours = F.slice(sort_array(non_self_matches)["item_id"], 1, k).alias(
        "neighbours"
    )
    return model.movies.join(
        matches.groupBy(col("query_id").alias("movie_id")).agg(neighbours), "movie_id"
    )


def fit_new_user_factors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Fit factors for users not in the model, holding the movie factors fixed.

    Returns user_id, n_ratings and factors. Ratings of movies without factors are ignored.
    """
    new_user_ratings = join_lookup(
        ratings.select(*RATING_KEY, "rating"),
        model.users.select("user_id"),
        ["user_id"],
        "left_anti",
    )
    training_df = materialise(model.with_vectors(new_user_ratings, "movie"))
    hot_keys = HotKeys(count_ratings(training_df, "user_id"))
    n_tasks = choose_task_count(
        training_df.sparkSession,
        training_df.count(),
        MIN_RATINGS_PER_TASK,
        MAX_RATINGS_PER_TASK,
    )
    equations = hot_keys.cluster(training_df, n_tasks).select(
        "user_id", "movie_factors", "rating"
    )
    user_factors = fit_ridge_per_key(
        equations, model.settings.rank, model.settings.regularisation, hot_keys.found
    )
    return user_factors.select("user_id", col("n_rows").alias("n_ratings"), "factors")


def add_new_users(
    spark: SparkSession, model_path: str, ratings: DataFrame
) -> DataFrame:
    """Append factors for new users to a saved model and return them. Existing factors are unchanged.

    The call is idempotent: users added earlier are already part of the model and are skipped.
    """
    new_user_factors = fit_new_user_factors(
        FactorModel.load(spark, model_path), ratings
    )
    return publish(
        new_user_factors, f"{model_path}/user_factors_added_{uuid.uuid4().hex}"
    )
