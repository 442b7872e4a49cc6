"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tallymill.llm.corpus import prepare_for_skew_join, checkpoint_to_parquet


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given pairs of connected ids, return (``node``, ``root``) for every node but the smallest in its component.

    A node's neighbours are only aggregated to their minimum, never collected, and the number of edges does
    not grow. The number of iterations is polylogarithmic in the size of the largest component.
    """
    directed_edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    edges = checkpoint_to_parquet(
        directed_edges.filter("node != root").distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(
            _large_star(_small_star(edges)).distinct(), "links"
        )
    return edges


def _min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges.join(_min_neighbour(edges, "node"), "node").select(
        source.alias("node"), col("lowest").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        prepare_for_skew_join(_min_neighbour(edges, "via")),
        col("root") == col("via"),
        "left",
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and that no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, 0, root, 0, 1) as (id, up, down)")
    return (
        endpoints.groupBy("id")
        .agg((F.sum("up") + F.max("down")).alias("n_roles"))
        .filter("n_roles > 1")
        .isEmpty()
    )
