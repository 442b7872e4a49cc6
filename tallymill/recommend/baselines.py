"""Baseline predictors to benchmark recommenders against."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit

from tallymill.operators.execution import materialise
from tallymill.operators.joins import join_lookup
from tallymill.operators.metrics import rmse
from tallymill.operators.reports import union_all, reindex_by_keys
from tallymill.recommend.matrix import Side, rating_matrix
from tallymill.recommend.splits import COHORTS, RatingSplits

MEAN_PREDICTORS = ("global_mean", "movie_mean")
_OFFSET_ROW_BYTES = 24


def predict_mean_baselines(splits: RatingSplits, test_ratings: DataFrame) -> DataFrame:
    """Return two rows per test rating, with a ``prediction`` for each ``config``: 'global_mean' and 'movie_mean'.

    Means are computed on the training set of the rating's ``split``. Movies unseen in training are dropped.
    """
    movie_totals = materialise(splits.per_training_set("movie_id", total=F.sum))
    movie_means = movie_totals.select(
        "split", "movie_id", (col("total") / col("n_ratings")).alias("movie_mean")
    )
    global_means = movie_totals.groupBy("split").agg(
        (F.sum("total") / F.sum("n_ratings")).alias("global_mean")
    )
    # There is only one global mean per split, so they are always safe to broadcast.
    joined = join_lookup(test_ratings, movie_means, ["split", "movie_id"]).join(
        broadcast(global_means), "split"
    )
    return joined.unpivot(
        test_ratings.columns, list(MEAN_PREDICTORS), "config", "prediction"
    )


def cohort_baseline_errors(splits: RatingSplits) -> DataFrame:
    """Return n_scored and rmse for both mean baselines, per split and user cohort."""
    keys = ["split", "config", "cohort"]
    errors = rmse(predict_mean_baselines(splits, splits.cohort_test_ratings()), keys)
    return reindex_by_keys(
        errors,
        keys,
        product(splits.numbers, MEAN_PREDICTORS, COHORTS),
        zeros=["n_scored"],
    )


def bias_baseline(
    ratings: DataFrame, iterations: int = 10, regularisation: float = 0.1
) -> DataFrame:
    """Fit rating = global mean + user bias + movie bias by alternating least squares, updating movies first.

    Returns kind, id, n_ratings and ``level``, the global mean plus the bias: a user's or movie's typical
    rating, adjusted for the biases on the other side.
    """
    with rating_matrix(ratings) as (user_side, movie_side):
        global_mean = lit(user_side.ratings.agg(avg("rating")).first()[0]).cast(
            "double"
        )
        bias = avg(col("rating") - global_mean - col("offset")) / (1 + regularisation)

        def update_biases(
            side: Side, other_side: Side, other_biases: DataFrame
        ) -> DataFrame:
            joined = side.with_values(
                other_side,
                other_biases.select(other_side.key, "offset"),
                _OFFSET_ROW_BYTES,
            )
            return joined.groupBy(side.key).agg(
                count("*").alias("n_ratings"), bias.alias("offset")
            )

        user_biases, movie_biases = (
            side.counts.withColumn("offset", lit(0.0))
            for side in (user_side, movie_side)
        )
        for _ in range(iterations):
            movie_biases = update_biases(movie_side, user_side, user_biases)
            user_biases = materialise(
                update_biases(user_side, movie_side, movie_biases)
            )
        movie_biases = materialise(movie_biases)
    level = (global_mean + col("offset")).alias("level")
    return union_all(
        biases.select(
            lit(kind).alias("kind"), col(f"{kind}_id").alias("id"), "n_ratings", level
        )
        for kind, biases in (("user", user_biases), ("movie", movie_biases))
    )
