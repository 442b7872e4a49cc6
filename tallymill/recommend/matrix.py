"""Rating matrix partitioning for algorithms that alternate between users and movies."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from tallymill.functions.numbers import sum_or_zero
from tallymill.operators.execution import (
    cached,
    materialise,
    run_concurrently,
    choose_task_count,
)
from tallymill.operators.joins import SALT, HotKeys, can_broadcast
from tallymill.recommend.ratings import RATING_KEY, count_ratings

MIN_RATINGS_PER_TASK = 50_000
MAX_RATINGS_PER_TASK = 2_000_000


class Side:
    """The user or movie side of a rating matrix, with a copy of the ratings partitioned by its key."""

    def __init__(self, ratings: DataFrame, key: str):
        self.key = key
        self.counts = materialise(count_ratings(ratings, key))
        self.size, n_ratings = self.counts.agg(
            count("*"), sum_or_zero("n_ratings")
        ).first()
        n_tasks = choose_task_count(
            ratings.sparkSession, n_ratings, MIN_RATINGS_PER_TASK, MAX_RATINGS_PER_TASK
        )
        self.hot = HotKeys(self.counts, n_ratings / n_tasks)
        self.ratings = self.hot.cluster(ratings, n_tasks)

    def with_values(
        self, other: "Side", lookup: DataFrame, row_bytes: int
    ) -> DataFrame:
        """Join the ratings to ``lookup`` on the other side's key.

        A small lookup table is broadcast to this side's copy of the ratings. A large one is shuffled to the other
        side's copy, so the join itself never shuffles the ratings.
        """
        if can_broadcast(other.size * row_bytes):
            return self.ratings.join(broadcast(lookup), other.key)
        return other.ratings.join(
            other.hot.replicate(lookup), other.hot.salted_keys
        ).drop(SALT)


@contextmanager
def rating_matrix(ratings: DataFrame) -> Iterator[tuple[Side, Side]]:
    """Yield the user and movie sides of the rating matrix, cached for the duration of the ``with`` block."""
    entries = ratings.select(*RATING_KEY, "rating")
    users, movies = run_concurrently(
        ratings.sparkSession, lambda key: Side(entries, key), RATING_KEY
    )
    with cached(users.ratings), cached(movies.ratings):
        yield users, movies
