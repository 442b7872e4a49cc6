"""Cross-validation splits of the ratings, and the user cohorts used for evaluation."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from tallymill.functions.hashing import DEFAULT_SEED
from tallymill.operators.execution import materialise
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import assign_activity_cohorts
from tallymill.operators.reports import reindex_by_keys
from tallymill.operators.sampling import assign_folds, exclude_fold
from tallymill.recommend.ratings import RATING_KEY, explode_entity_ids
from tallymill.sources import tables
from tallymill.sources.outputs import publish

N_FOLDS = 5
COHORT_FRACTION = 0.1
COHORTS = ("hot", "cool")


@dataclass(frozen=True)
class RatingSplits:
    """Ratings with a ``fold`` column. Split s, from 1 to k, tests on fold k - s and trains on the others.

    The k training sets overlap, so they are never materialised separately: statistics for all of them come
    from a single aggregation over ``folded``.
    """

    folded: DataFrame
    k: int

    @classmethod
    def of(
        cls, ratings: DataFrame, k: int = N_FOLDS, seed: int = DEFAULT_SEED
    ) -> "RatingSplits":
        """Assign folds by user and movie, so that duplicate ratings cannot leak between training and test sets."""
        return cls(assign_folds(ratings, RATING_KEY, k, seed), k)

    @classmethod
    def load(cls, spark: SparkSession, path: str, k: int = N_FOLDS) -> "RatingSplits":
        """Load splits written by ``saved``."""
        return cls(
            spark.read.schema(f"{tables.RATINGS_SCHEMA}, fold int").parquet(path), k
        )

    def materialised(self) -> "RatingSplits":
        """Return a copy with the ids, rating and fold materialised for repeated reads."""
        return replace(
            self, folded=materialise(self.folded.select(*RATING_KEY, "rating", "fold"))
        )

    def saved(self, path: str) -> "RatingSplits":
        """Write the ratings partitioned by fold, to allow partition pruning, and return the stored splits."""
        return replace(self, folded=publish(self.folded, path, partition_by=["fold"]))

    @property
    def numbers(self) -> range:
        return range(1, self.k + 1)

    def held_out_fold(self, split: int) -> int:
        return self.k - split

    def train(self, split: int) -> DataFrame:
        return exclude_fold(self.folded, self.held_out_fold(split))

    def test(self, split: int) -> DataFrame:
        return self.folded.filter(col("fold") == self.held_out_fold(split))

    def all_tests(self) -> DataFrame:
        """Label each rating with the ``split`` whose test set contains it."""
        return self.folded.withColumn("split", self.k - col("fold"))

    def per_training_set(
        self, key: str, **aggregates: Callable[[Column], Column]
    ) -> DataFrame:
        """Aggregate each training set's ratings by key, returning key, split, n_ratings and any ``aggregates``."""
        aggregates = {"n_ratings": count, **aggregates}
        split_structs = []
        for split in self.numbers:
            train_rating = when(col("fold") != self.held_out_fold(split), col("rating"))
            agg_exprs = [
                aggregate(train_rating).alias(name)
                for name, aggregate in aggregates.items()
            ]
            split_structs.append(struct(lit(split).alias("split"), *agg_exprs))
        key_stats = self.folded.groupBy(key).agg(array(*split_structs).alias("splits"))
        return key_stats.select(key, inline_outer("splits")).filter(
            col("n_ratings") > 0
        )

    def cohort_test_ratings(self, fraction: float = COHORT_FRACTION) -> DataFrame:
        """Return the test ratings of each split's most ('hot') and least ('cool') active training users."""
        cohorts = assign_activity_cohorts(
            self.per_training_set("user_id"),
            "n_ratings",
            "user_id",
            fraction,
            ["split"],
        )
        cohort_ratings = join_lookup(
            self.all_tests(), cohorts.drop("n_ratings"), ["split", "user_id"]
        )
        return cohort_ratings.select("split", "cohort", *RATING_KEY, "rating")

    def approx_cohort_cutoffs(self, fraction: float = COHORT_FRACTION) -> DataFrame:
        """Return n_users and the cutoff on training rating count per split and cohort, using a quantile sketch.

        The ``cutoff`` is an actual user's count, with a rank error of at most 0.01% of the users.
        """
        cutoffs = percentile_approx(
            "n_ratings", [1 - fraction, fraction], 10_000
        ).alias("cutoffs")
        split_stats = (
            self.per_training_set("user_id")
            .groupBy("split")
            .agg(count("*").alias("n_users"), cutoffs)
        )
        cohort_cutoffs = expr(
            "stack(2, 'hot', cutoffs[0], 'cool', cutoffs[1]) AS (cohort, cutoff)"
        )
        return split_stats.select("*", cohort_cutoffs).select(
            "split", "cohort", "n_users", "cutoff"
        )

    def cold_start_report(self) -> DataFrame:
        """Count each split's test ratings by whether their user and movie appear in the training set."""
        test_ratings = self.all_tests()
        for key, flag_col in (("user_id", "is_new_user"), ("movie_id", "is_new_movie")):
            # An id is missing from a training set if and only if all its ratings are in the held-out fold.
            id_flags = self.folded.groupBy(key).agg(
                (F.min("fold") == F.max("fold")).alias(flag_col)
            )
            test_ratings = join_lookup(
                test_ratings, id_flags.filter(flag_col), [key], "left"
            )
        is_new_user = isnotnull("is_new_user")
        is_new_movie = isnotnull("is_new_movie")
        report = test_ratings.groupBy("split").agg(
            count("*").alias("n_test"),
            count_if(~is_new_user & ~is_new_movie).alias("n_scored"),
            count_if(is_new_user & ~is_new_movie).alias("n_new_user"),
            count_if(~is_new_user & is_new_movie).alias("n_new_movie"),
            count_if(is_new_user & is_new_movie).alias("n_new_both"),
        )
        return reindex_by_keys(
            report, ["split"], product(self.numbers), zeros=report.columns[1:]
        )

    def summary(self) -> DataFrame:
        """Return n_ratings, n_users, n_movies and mean_rating per split and role ('train', 'test')."""
        split_structs = []
        for split in self.numbers:
            is_test = col("fold") == self.held_out_fold(split)
            for role, role_filter in (("train", ~is_test), ("test", is_test)):
                rating = when(role_filter, col("rating"))
                labels = lit(split).alias("split"), lit(role).alias("role")
                split_structs.append(
                    struct(
                        *labels, count(rating).alias("n"), F.sum(rating).alias("total")
                    )
                )
        by_entity = self.folded.select(explode_entity_ids(), "fold", "rating").groupBy(
            "kind", "id"
        )
        entity_stats = (
            by_entity.agg(array(*split_structs).alias("sets"))
            .select("kind", inline_outer("sets"))
            .filter("n > 0")
        )
        is_user = col("kind") == "user"
        report = entity_stats.groupBy("split", "role").agg(
            F.sum(when(is_user, col("n"))).alias("n_ratings"),
            count_if(is_user).alias("n_users"),
            count_if(~is_user).alias("n_movies"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
        expected_keys = product(self.numbers, ("train", "test"))
        return reindex_by_keys(
            report,
            ["split", "role"],
            expected_keys,
            zeros=["n_ratings", "n_users", "n_movies"],
        )
