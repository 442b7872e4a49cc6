"""Upsert tables maintained from rating and tag streams.

Key cardinality is unbounded, so each micro-batch writes only the changed keys and never reads the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallymill.functions.numbers import sum_or_zero
from tallymill.operators.aggregates import count_by
from tallymill.operators.joins import join_lookup, estimate_size_bytes
from tallymill.operators.ranking import assign_activity_cohorts
from tallymill.recommend.ratings import (
    RATING_KEY,
    parse_valid_ratings,
    latest_ratings,
    compute_movie_means,
    filter_valid_ratings,
)
from tallymill.recommend.splits import COHORTS
from tallymill.sources import tables
from tallymill.sources.outputs import publish_if_absent
from tallymill.streaming.live_tables import UpsertTable


class LatestRatings(UpsertTable):
    """The current rating matrix. A late-arriving older rating never overwrites a newer one."""

    schema = tables.RATINGS_SCHEMA
    keys = RATING_KEY

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream)

    def merge(self, df: DataFrame) -> DataFrame:
        return latest_ratings(df)


class UserActivity(UpsertTable):
    """Running rating count per user."""

    schema = "user_id bigint, n_ratings bigint"
    keys = ("user_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream).select(
            "user_id", lit(1).cast("bigint").alias("n_ratings")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(F.sum("n_ratings").alias("n_ratings"))

    def with_cohorts(self) -> DataFrame:
        """Return the rating counts with is_hot and is_cool cohort flags.

        The flags are computed at read time because one new rating can shift the threshold for all users.
        """
        counts = self.read()
        flags = [
            bool_or(col("cohort") == cohort).alias(f"is_{cohort}") for cohort in COHORTS
        ]
        user_cohorts = (
            assign_activity_cohorts(counts, "n_ratings", "user_id")
            .groupBy("user_id")
            .agg(*flags)
        )
        return counts.join(user_cohorts, "user_id", "left").fillna(False)


class MovieTopTags(UpsertTable):
    """Total tag count and most frequent tag per movie.

    The state store holds a running count per (movie, tag), plus the movie total under a null tag.
    Counts never decrease, so the new top tag is either the previous one or a tag updated in the micro-batch.
    """

    schema = "movie_id bigint, n_uses bigint, top_tag string, top_uses bigint"
    keys = ("movie_id",)
    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_tags = stream.filter(isnotnull("movie_id") & isnotnull("tag"))
        rollup_tag = explode(array("tag", lit(None))).alias("tag")
        return count_by(valid_tags.select("movie_id", rollup_tag), ["movie_id", "tag"])

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        top_uses = when(isnotnull("tag"), col("n_rows")).otherwise(0)
        return batch_df.select("movie_id", "n_rows", "tag", top_uses).toDF(
            "movie_id", "n_uses", "top_tag", "top_uses"
        )

    def merge(self, df: DataFrame) -> DataFrame:
        top_tag = F.min(struct(-col("top_uses"), "top_tag"))["top_tag"]
        return df.groupBy("movie_id").agg(
            F.max("n_uses").alias("n_uses"),
            top_tag.alias("top_tag"),
            F.max("top_uses").alias("top_uses"),
        )


class RatingDrift(UpsertTable):
    """RMSE per ingested CSV file, using the baseline movie means as predictions.

    The means are persisted on the first run, so every file is evaluated against the same baseline.
    """

    schema = "file_name string, n_ratings bigint, n_scored bigint, squared_error double"
    keys = ("file_name",)

    def __init__(self, spark: SparkSession, folder: str, baseline_ratings: DataFrame):
        super().__init__(spark, folder)
        self._means = publish_if_absent(
            spark,
            f"{folder}/movie_means",
            lambda: compute_movie_means(filter_valid_ratings(baseline_ratings)),
        )
        self._means_bytes = estimate_size_bytes(self._means)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_valid_ratings(stream).select("file_name", "movie_id", "rating")

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return join_lookup(
            batch_df, self._means, ["movie_id"], "left", self._means_bytes
        ).select(
            "file_name",
            lit(1).cast("bigint").alias("n_ratings"),
            isnotnull("mean_rating").cast("bigint").alias("n_scored"),
            ((col("rating") - col("mean_rating")) ** 2).alias("squared_error"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        sums = [
            sum_or_zero(name).alias(name)
            for name in ("n_ratings", "n_scored", "squared_error")
        ]
        return df.groupBy("file_name").agg(*sums)

    def read(self) -> DataFrame:
        rmse = sqrt(try_divide("squared_error", "n_scored"))
        return (
            super()
            .read()
            .select("file_name", "n_ratings", "n_scored", rmse.alias("rmse"))
        )
