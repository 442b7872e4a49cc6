"""K-means with Euclidean distance on a column of unscaled vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from tallymill.functions.hashing import DEFAULT_SEED
from tallymill.functions.numbers import array_literal
from tallymill.operators.arrays import as_matrix
from tallymill.operators.execution import materialise
from tallymill.operators.neighbours import NegativeSquaredDistance, find_top_k_matches

N_CLUSTERS = 10
ITERATIONS = 20
# Maximum number of centres sent in the task closure. Larger sets stay in a DataFrame and are searched in blocks.
MAX_SHIPPED_CENTRES = 256


def kmeans_assign(
    df: DataFrame,
    vector_col: str,
    k: int = N_CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means and add each row's ``cluster`` and that cluster's ``centre``.

    Produces fewer than k clusters if there are fewer than k distinct vectors.
    """
    if df.isEmpty():
        return df.withColumns(
            {"cluster": lit(0), "centre": array().cast("array<double>")}
        )
    points = df.withColumn("_point", array_to_vector(vector_col))
    model = KMeans(
        featuresCol="_point",
        predictionCol="cluster",
        k=k,
        maxIter=iterations,
        seed=seed,
    ).fit(points)
    centres = array_literal(
        [centre.tolist() for centre in model.clusterCenters()], "array<double>"
    )
    return (
        model.transform(points)
        .drop("_point")
        .withColumn("centre", centres[col("cluster")])
    )


def kmeans_refine(df: DataFrame, size: int, iterations: int = ITERATIONS) -> DataFrame:
    """Refine existing cluster assignments with k-means, initialised from the current cluster centres.

    ``df`` has three columns: a unique 64-bit ID, a vector of ``size`` finite values, and a nullable integer
    cluster ID. Cluster IDs are preserved, an empty cluster keeps its previous centre, and ties go to the
    lowest cluster ID. Returns the ID, ``cluster`` and ``sq_distance``, or no rows if there are no initial clusters.
    """
    points = materialise(df.toDF("id", "vector", "cluster"))
    means = _compute_coordinate_means(points.filter(isnotnull("cluster")))
    collected_means = means.limit(MAX_SHIPPED_CENTRES * size + 1).collect()
    if 0 < len(collected_means) <= MAX_SHIPPED_CENTRES * size:
        assignments = _refine_with_broadcast(
            points.drop("cluster"), collected_means, size, iterations
        )
    else:
        assignments = _refine_distributed(
            points.drop("cluster"), means, size, iterations
        )
    return assignments.withColumnRenamed("id", df.columns[0])


def _compute_coordinate_means(assigned_points: DataFrame) -> DataFrame:
    coordinates = assigned_points.select(
        "cluster", posexplode("vector").alias("axis", "value")
    )
    return coordinates.groupBy("cluster", "axis").agg(avg("value").alias("mean"))


def _refine_with_broadcast(
    points: DataFrame, means: list, size: int, iterations: int
) -> DataFrame:
    cluster_ids = np.unique([cluster for cluster, _, _ in means]).astype(np.int32)
    centres = np.array([mean for _, _, mean in sorted(means)]).reshape(-1, size)
    for _ in range(iterations):
        new_centres = _update_centres(points, centres)
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres

    def assign_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            distances = _squared_distances(as_matrix(batch["vector"]), centres)
            nearest = {
                "cluster": cluster_ids[distances.argmin(axis=0)],
                "sq_distance": distances.min(axis=0),
            }
            yield pa.record_batch({"id": batch["id"], **nearest})

    return points.mapInArrow(
        assign_clusters, "id bigint, cluster int, sq_distance double"
    )


def _update_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run one iteration. Each task sums its vectors by nearest centre, so only partial sums are shuffled."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(centres)
        counts = np.zeros_like(centres)
        for batch in filter(len, batches):
            vectors = as_matrix(batch["vector"])
            is_member = (
                _squared_distances(vectors, centres).argmin(axis=0)
                == np.arange(len(centres))[:, None]
            )
            totals += is_member @ vectors
            counts += is_member.sum(axis=1, keepdims=True)
        yield pa.record_batch(
            {
                "cell": np.arange(centres.size),
                "total": totals.ravel(),
                "n": counts.ravel(),
            }
        )

    partial_sums = points.select("vector").mapInArrow(
        compute_partial_sums, "cell bigint, total double, n double"
    )
    new_centres = centres.copy()
    for flat_index, mean in (
        partial_sums.filter("n > 0")
        .groupBy("cell")
        .agg(F.sum("total") / F.sum("n"))
        .collect()
    ):
        new_centres.flat[flat_index] = mean
    return new_centres


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    differences = (vectors - centre for centre in centres)
    return np.array(
        [np.einsum("ij,ij->i", difference, difference) for difference in differences]
    )


def _refine_distributed(
    points: DataFrame, means: DataFrame, size: int, iterations: int
) -> DataFrame:
    def assign_clusters(centres: DataFrame) -> DataFrame:
        candidates = centres.select(col("cluster").cast("bigint"), "centre")
        nearest = find_top_k_matches(
            points, candidates, size, 1, NegativeSquaredDistance()
        )
        return nearest.selectExpr(
            "query_id AS id", "int(item_id) AS cluster", "abs(score) AS sq_distance"
        )

    centres = materialise(
        means.groupBy("cluster").agg(_collect_centre_vector().alias("centre"))
    )
    for _ in range(iterations):
        assigned_points = points.join(assign_clusters(centres), "id")
        new_centres = (
            _compute_coordinate_means(assigned_points)
            .groupBy("cluster")
            .agg(_collect_centre_vector().alias("moved"))
        )
        joined_centres = materialise(centres.join(new_centres, "cluster", "left"))
        centres = joined_centres.select(
            "cluster", coalesce("moved", "centre").alias("centre")
        )
        if joined_centres.filter(col("moved") != col("centre")).isEmpty():
            break
    return assign_clusters(centres)


def _collect_centre_vector() -> Column:
    return array_sort(collect_list(struct("axis", "mean")))["mean"]
