"""Summarise and compare movie clusterings, represented as tables of movie_id and cluster.

``by`` lists the grouping columns, such as ``split``, that identify each clustering when a table holds several.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    try_divide,
)

from tallymill.operators.aggregates import count_by, count_extremes
from tallymill.operators.execution import materialise, run_concurrently
from tallymill.operators.joins import join_lookup
from tallymill.operators.kmeans import N_CLUSTERS, kmeans_assign
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.reports import pivot_splits, union_all
from tallymill.recommend.als import AlsSettings, AlsTrainer, FactorModel
from tallymill.recommend.ratings import compute_movie_means
from tallymill.recommend.splits import RatingSplits

N_LARGEST = 2
SIDES = ("top", "bottom")
SPLIT_CLUSTERS_SCHEMA = "split int, movie_id bigint, cluster int"


def assign_rating_bands(ratings: DataFrame) -> DataFrame:
    """Cluster movies without a model by bucketing their mean rating into half-star bands, numbered 1 to 10."""
    half_stars = least(greatest(2 * col("mean_rating"), lit(1.0)), lit(10.0))
    return compute_movie_means(ratings).select(
        "movie_id", floor(half_stars).cast("int").alias("cluster")
    )


def cluster_movie_factors(model: FactorModel, k: int = N_CLUSTERS) -> DataFrame:
    """Run k-means on the model's movie factors, returning movie_id, factors, cluster and centre."""
    return kmeans_assign(model.movies, "factors", k, seed=model.settings.seed)


def split_clusters(model: FactorModel, split: int, k: int = N_CLUSTERS) -> DataFrame:
    """Return the cluster assignments for one split's model, with schema ``SPLIT_CLUSTERS_SCHEMA``."""
    return cluster_movie_factors(model, k).select(
        lit(split).alias("split"), "movie_id", "cluster"
    )


def cluster_movies_per_split(
    splits: RatingSplits, settings: AlsSettings = AlsSettings(), k: int = N_CLUSTERS
) -> DataFrame:
    """Fit a recommender to each training set and cluster its movies, returning split, movie_id and cluster."""
    trainer = AlsTrainer(splits.folded)
    models = trainer.fit_all([(settings, fold) for fold in range(splits.k)])

    def assign_clusters(split: int) -> DataFrame:
        return materialise(
            split_clusters(models[settings, splits.held_out_fold(split)], split, k)
        )

    return union_all(
        run_concurrently(
            splits.folded.sparkSession, assign_clusters, splits.numbers, trainer.n_tasks
        )
    )


def _rank_largest_clusters(
    assignments: DataFrame, n: int, by: Sequence[str]
) -> DataFrame:
    """Return cluster, n_movies and cluster_rank for each clustering's n largest clusters. Ties go to the lower id."""
    sizes = count_by(assignments, [*by, "cluster"], "n_movies")
    return top_k_per_group(
        sizes, by, [desc("n_movies"), "cluster"], n
    ).withColumnRenamed("rank", "cluster_rank")


def largest_clusters(
    assignments: DataFrame, n: int = N_LARGEST, by: Sequence[str] = ()
) -> DataFrame:
    """Return the movies in the n largest clusters, with cluster_rank and n_movies."""
    members = assignments.join(
        broadcast(_rank_largest_clusters(assignments, n, by)), [*by, "cluster"]
    )
    return members.select(*by, "movie_id", "cluster", "cluster_rank", "n_movies")


def cluster_tag_extremes(
    assignments: DataFrame,
    tag_counts: DataFrame,
    n: int = N_LARGEST,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the most ('top') and least ('bottom') used tag in each of the n largest clusters, from ``count_tag_uses``.

    Returns cluster_rank, side, cluster, n_movies, tag and n_uses. Untagged movies count towards a cluster's
    size, and a cluster with no tags has a null tag and 0 uses.
    """
    keys = [*by, "cluster"]
    top_clusters = materialise(_rank_largest_clusters(assignments, n, by))
    members = assignments.join(broadcast(top_clusters), keys).select(*keys, "movie_id")
    tag_totals = (
        join_lookup(tag_counts, members, ["movie_id"])
        .groupBy(*keys, "tag")
        .agg(F.sum("n_uses").alias("n_uses"))
    )
    unpivot_expr = expr(
        "stack(2, 'top', top_item, top_count, 'bottom', bottom_item, bottom_count) AS (side, tag, n_uses)"
    )
    return (
        top_clusters.join(
            count_extremes(tag_totals, keys, "tag", "n_uses"), keys, "left"
        )
        .select(*top_clusters.columns, unpivot_expr)
        .select(*by, "cluster_rank", "side", "cluster", "n_movies", "tag", "n_uses")
        .fillna(0, subset=["n_uses"])
    )


def tag_report(extremes: DataFrame, splits: range) -> DataFrame:
    """Pivot cluster tags to one row per cluster rank and side, and one column per split."""
    return pivot_splits(extremes, ["cluster_rank", "side"], "tag", splits)


def cluster_stability(assignments: DataFrame, splits: range) -> DataFrame:
    """Match clusters between each pair of splits and measure the agreement between the two clusterings.

    Cluster ids are not comparable across splits, so clusters are matched by membership, using only movies
    present in both splits. Each row gives, for a cluster_a of split_a and a later split_b, the cluster_b
    with the highest Jaccard index. ``is_mutual`` is true if cluster_a is also that cluster's best match.
    ``adjusted_rand`` is constant per pair of splits: 1 for identical clusterings, about 0 for independent ones.
    """
    per_movie = pivot_splits(assignments, ["movie_id"], "cluster", splits)
    pair_structs = [
        expr(
            f"struct({a} AS split_a, {b} AS split_b, split_{a} AS cluster_a, split_{b} AS cluster_b)"
        )
        for a, b in combinations(splits, 2)
    ]
    split_cols = ["split_a", "split_b"]
    col_a = "cluster_a"
    col_b = "cluster_b"
    # The contingency table has one row per pair of clusters, regardless of the number of movies.
    overlaps = count_by(
        per_movie.select(inline(array(*pair_structs))).dropna(),
        [*split_cols, col_a, col_b],
        "n_shared",
    )
    window_a = Window.partitionBy(*split_cols, col_a)
    window_b = Window.partitionBy(*split_cols, col_b)
    jaccard = col("n_shared") / (
        col("n_movies_a") + col("n_movies_b") - col("n_shared")
    )
    return (
        overlaps.withColumns(
            {
                "n_movies_a": F.sum("n_shared").over(window_a),
                "n_movies_b": F.sum("n_shared").over(window_b),
            }
        )
        .withColumns(
            {"jaccard": jaccard, "adjusted_rand": _adjusted_rand_index(split_cols)}
        )
        .withColumn(
            "is_mutual",
            row_number().over(window_b.orderBy(desc("jaccard"), col_a)) == 1,
        )
        .withColumn(
            "preference", row_number().over(window_a.orderBy(desc("jaccard"), col_b))
        )
        .filter(col("preference") == 1)
        .select(
            *split_cols,
            col_a,
            col_b,
            "n_movies_a",
            "n_movies_b",
            "n_shared",
            "jaccard",
            "is_mutual",
            "adjusted_rand",
        )
    )


def _adjusted_rand_index(split_cols: Sequence[str]) -> Column:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) from counts of ordered pairs in the same cluster."""
    window = Window.partitionBy(*split_cols)
    n_shared = col("n_shared").cast("double")
    n_movies = F.sum(n_shared).over(window)
    pairs_both, pairs_a, pairs_b = (
        F.sum(n_shared * (col(n) - 1)).over(window)
        for n in ("n_shared", "n_movies_a", "n_movies_b")
    )
    expected_pairs = try_divide(pairs_a * pairs_b, n_movies * (n_movies - 1))
    return coalesce(
        try_divide(
            pairs_both - expected_pairs, (pairs_a + pairs_b) / 2 - expected_pairs
        ),
        lit(1.0),
    )
