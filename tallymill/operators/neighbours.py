"""Exact top-k search between two tables of vectors, by dot product or by Euclidean distance.

The items are partitioned into equal-sized blocks of similar vectors. Each query first searches the block
with the highest upper bound, which sets a score threshold, and then prunes the blocks that cannot reach it.
A task multiplies a bounded subset of the queries with one block and emits k rows per query, so the cross
join is never materialised. If the blocks together fit within the broadcast limit, every task gets a copy,
so probing a block needs no shuffle. Beyond that limit, the queries are shuffled by block.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from tallymill.functions.numbers import dot_product
from tallymill.operators.arrays import as_matrix
from tallymill.operators.execution import materialise
from tallymill.operators.joins import can_broadcast, join_lookup
from tallymill.operators.ranking import top_k_per_group, with_rank
from tallymill.operators.reports import create_literal_table

ITEMS_PER_BLOCK = 4_096
QUERIES_PER_TASK = 4_096
# With fewer blocks than this, a brute-force search is cheaper than pruning.
MIN_BLOCKS = 4
# Approximate cap on the block count. Beyond it blocks grow, so the bounds sent to every task stay at a few MB.
MAX_BLOCKS = 32_768

_MATCH_SCHEMA = "query_id bigint, item_id bigint, score double, rank int"
_MAX_SCORES_PER_BATCH = 2**18
_FLOAT_TOLERANCE = 1e-9


class BlockBounds(NamedTuple):
    """One row per block: its id, the bounding box of its vectors, and their maximum norm."""

    block: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    length: np.ndarray


class Similarity(Protocol):
    """A similarity score between vectors, where higher is better."""

    def axes(self, size: int) -> list[Column]:
        """Return the sort expressions used to partition the ``vector`` column into blocks."""

    def score_all(
        self, queries: np.ndarray, items: np.ndarray, squared_norms: np.ndarray
    ) -> np.ndarray:
        """Return a matrix of fast proxy scores whose rows rank items as the score does, up to floating-point error."""

    def score_pairs(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Score each query against the item in the same row."""

    def best_possible(
        self, queries: np.ndarray, block_bounds: BlockBounds
    ) -> np.ndarray:
        """Return an upper bound on the item scores for each query and block."""


class DotProduct:
    """Dot product similarity. Items are partitioned by norm, since a small norm limits the score for any query."""

    def axes(self, size: int) -> list[Column]:
        return [-dot_product("vector", "vector", size)]

    def score_all(
        self, queries: np.ndarray, items: np.ndarray, squared_norms: np.ndarray
    ) -> np.ndarray:
        return queries @ items.T

    def score_pairs(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        return (queries * items).sum(axis=1)

    def best_possible(
        self, queries: np.ndarray, block_bounds: BlockBounds
    ) -> np.ndarray:
        box_bound = (
            queries.clip(min=0) @ block_bounds.upper.T
            + queries.clip(max=0) @ block_bounds.lower.T
        )
        norm_bound = np.outer(np.linalg.norm(queries, axis=1), block_bounds.length)
        return np.minimum(box_bound, norm_bound) + _FLOAT_TOLERANCE * norm_bound


class NegativeSquaredDistance:
    """The negated squared Euclidean distance. Blocks are axis-aligned boxes, split on each coordinate in turn."""

    def axes(self, size: int) -> list[Column]:
        return [col("vector")[i] for i in range(size)]

    def score_all(
        self, queries: np.ndarray, items: np.ndarray, squared_norms: np.ndarray
    ) -> np.ndarray:
        return queries @ items.T - squared_norms / 2

    def score_pairs(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        return -np.square(queries - items).sum(axis=1)

    def best_possible(
        self, queries: np.ndarray, block_bounds: BlockBounds
    ) -> np.ndarray:
        points = queries[:, None, :]
        deltas = points - points.clip(block_bounds.lower, block_bounds.upper)
        return -np.square(deltas).sum(axis=2) * (1 - _FLOAT_TOLERANCE)


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    size: int,
    k: int,
    similarity: Similarity,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top k items as query_id, item_id, score and rank. Ties go to the smaller item id.

    ``queries`` and ``items`` have two columns, a unique 64-bit id and a vector of ``size`` finite values,
    and should be cheap to read twice. ``excluded`` holds the (query id, item id) pairs that must not match.
    """
    queries = queries.toDF("query_id", "vector")
    items = items.toDF("item_id", "vector")
    n_items = items.count()
    n_blocks = min(math.ceil(n_items / ITEMS_PER_BLOCK), MAX_BLOCKS)
    if n_blocks == 0:
        return create_literal_table(items.sparkSession, [], _MATCH_SCHEMA)
    if n_blocks < MIN_BLOCKS:
        n_blocks = 1
    blocks = _partition_into_blocks(items, n_blocks, similarity.axes(size))
    if n_blocks > 1 and can_broadcast(n_items * 8 * (size + 1)):
        return _search_with_broadcast(
            _with_excluded(queries, excluded, blocks), blocks, size, k, similarity
        )
    search = _BlockSearch(
        blocks,
        k,
        similarity,
        None if excluded is None else _group_exclusions_by_block(excluded, blocks),
    )
    if n_blocks == 1:
        return search.run(materialise(_assign_single_block(queries)))

    block_bounds = _compute_block_bounds(blocks, size)
    initial_probes = materialise(
        _select_candidate_blocks(queries, block_bounds, similarity)
    )
    initial_matches = materialise(search.run(initial_probes))
    thresholds = initial_matches.filter(col("rank") == k).select(
        "query_id", col("score").alias("to_beat")
    )
    extra_probes = materialise(
        _select_candidate_blocks(
            initial_probes.join(thresholds, "query_id", "left"),
            block_bounds,
            similarity,
        )
    )
    candidates = initial_matches.unionByName(search.run(extra_probes)).drop("rank")
    return top_k_per_group(candidates, ["query_id"], [desc("score"), "item_id"], k)


def _assign_single_block(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("block", lit(0).cast("bigint"))


def _partition_into_blocks(
    items: DataFrame, n_blocks: int, axes: list[Column]
) -> DataFrame:
    """Add ``block`` by splitting on each axis in turn. Splits are by rank, so duplicate vectors cause no skew."""
    blocks = _assign_single_block(items)
    for axis_idx, axis in enumerate(axes):
        if n_blocks <= 1:
            break
        n_splits = math.ceil(n_blocks ** (1 / (len(axes) - axis_idx)))
        sub_block = expr(f"block * {n_splits} + (rank - 1) * {n_splits} div n_ranked")
        blocks = with_rank(blocks, [axis, "item_id"], by=["block"]).select(
            "item_id", "vector", sub_block.alias("block")
        )
        n_blocks = math.ceil(n_blocks / n_splits)
    return materialise(blocks)


def _compute_block_bounds(blocks: DataFrame, size: int) -> BlockBounds:
    coordinates = [col("vector")[i] for i in range(size)]
    bounds_df = blocks.groupBy("block").agg(
        array(*map(F.min, coordinates)),
        array(*map(F.max, coordinates)),
        sqrt(F.max(dot_product("vector", "vector", size))),
    )
    return BlockBounds(*map(np.array, zip(*sorted(bounds_df.collect()), strict=True)))


def _group_exclusions_by_block(excluded: DataFrame, blocks: DataFrame) -> DataFrame:
    """Collect the excluded items into one set per query and block. The block size bounds each set."""
    excluded_with_block = join_lookup(
        excluded.toDF("query_id", "item_id"),
        blocks.select("item_id", "block"),
        ["item_id"],
    )
    return excluded_with_block.groupBy("query_id", "block").agg(
        collect_set("item_id").alias("excluded")
    )


def _with_excluded(
    queries: DataFrame, excluded: DataFrame | None, blocks: DataFrame
) -> DataFrame:
    """Add each query's excluded items as one set. The items must fit in a broadcast, which bounds the set's size."""
    if excluded is None:
        return queries
    valid_exclusions = excluded.toDF("query_id", "item_id").join(
        broadcast(blocks.select("item_id")), "item_id", "left_semi"
    )
    return queries.join(
        valid_exclusions.groupBy("query_id").agg(
            collect_set("item_id").alias("excluded")
        ),
        "query_id",
        "left",
    )


def _search_with_broadcast(
    queries: DataFrame, blocks: DataFrame, size: int, k: int, similarity: Similarity
) -> DataFrame:
    """Run each query's whole search map-side, with all blocks sent to every task."""
    block_bounds = _compute_block_bounds(blocks, size)
    items = blocks.toArrow().combine_chunks()
    item_blocks = [
        items.drop_columns("block").filter(pc.equal(items["block"], block))
        for block in block_bounds.block
    ]

    def probe_blocks(
        query_table: pa.Table, probe_mask: np.ndarray
    ) -> Iterator[pa.Table]:
        for block in np.flatnonzero(probe_mask.any(axis=0)):
            yield _search_tile(
                query_table.filter(probe_mask[:, block]),
                item_blocks[block],
                k,
                similarity,
            )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches, _MAX_SCORES_PER_BATCH // len(item_blocks)):
            query_table = pa.table(chunk).sort_by("query_id")
            upper_bounds = similarity.best_possible(
                as_matrix(query_table["vector"]), block_bounds
            )
            is_initial_block = upper_bounds.argmax(axis=1)[:, None] == np.arange(
                len(item_blocks)
            )
            initial_matches = pa.concat_tables(
                probe_blocks(query_table, is_initial_block)
            )
            kth_matches = initial_matches.filter(pc.equal(initial_matches["rank"], k))
            thresholds = np.full(len(query_table), -np.inf)
            thresholds[
                np.searchsorted(query_table["query_id"], kth_matches["query_id"])
            ] = kth_matches["score"]
            extra_matches = probe_blocks(
                query_table, ~is_initial_block & (upper_bounds >= thresholds[:, None])
            )
            yield from _top_k_per_query(
                pa.concat_tables([initial_matches, *extra_matches]), k
            ).to_batches()

    return queries.mapInArrow(search_partition, _MATCH_SCHEMA)


def _top_k_per_query(candidates: pa.Table, k: int) -> pa.Table:
    order = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("item_id", "ascending"),
    ]
    ranked = candidates.drop_columns("rank").combine_chunks().sort_by(order)
    query_ids = ranked["query_id"].to_numpy()
    ranks = np.arange(1, len(ranked) + 1) - np.searchsorted(query_ids, query_ids)
    return ranked.append_column("rank", pa.array(ranks, pa.int32())).filter(ranks <= k)


def _select_candidate_blocks(
    queries: DataFrame, block_bounds: BlockBounds, similarity: Similarity
) -> DataFrame:
    """Return query_id, vector and block for each probe: the block with the highest upper bound or, for queries
    with an already searched ``block`` and a ``to_beat`` threshold, all other blocks whose bound reaches it.
    """
    is_first_pass = "to_beat" not in queries.columns

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(
            batches, _MAX_SCORES_PER_BATCH // len(block_bounds.block)
        ):
            upper_bounds = similarity.best_possible(
                as_matrix(chunk["vector"]), block_bounds
            )
            if is_first_pass:
                query_idx = np.arange(len(chunk))
                block_idx = upper_bounds.argmax(axis=1)
            else:
                thresholds = chunk["to_beat"].fill_null(-np.inf).to_numpy()[:, None]
                is_unsearched = block_bounds.block != chunk["block"].to_numpy()[:, None]
                query_idx, block_idx = np.nonzero(
                    is_unsearched & (upper_bounds >= thresholds)
                )
            probes = chunk.select(["query_id", "vector"]).take(query_idx)
            yield probes.append_column("block", pa.array(block_bounds.block[block_idx]))

    return queries.mapInArrow(
        generate_probes,
        _assign_single_block(queries.select("query_id", "vector")).schema,
    )


class _BlockSearch(NamedTuple):
    blocks: DataFrame
    k: int
    similarity: Similarity
    excluded: DataFrame | None

    def run(self, probes: DataFrame) -> DataFrame:
        """Return the top k items per query and probed block. Hot blocks are replicated across tasks by salting."""
        k, similarity = self.k, self.similarity
        n_copies = ceil(count("*") / QUERIES_PER_TASK).alias("n_copies")
        # One row per block, so MAX_BLOCKS bounds this broadcast.
        copy_counts = broadcast(probes.groupBy("block").agg(n_copies))
        if self.excluded is not None:
            probes = probes.join(self.excluded, ["query_id", "block"], "left")
        salted_queries = probes.join(copy_counts, "block").withColumn(
            "copy", pmod(xxhash64("query_id"), "n_copies")
        )
        replicated_blocks = self.blocks.join(copy_counts, "block").withColumn(
            "copy", expr("explode(sequence(0L, n_copies - 1))")
        )
        tile_keys = ["block", "copy"]
        tiles = (
            salted_queries.drop("n_copies")
            .groupBy(*tile_keys)
            .cogroup(replicated_blocks.drop("n_copies").groupBy(*tile_keys))
        )
        return tiles.applyInArrow(
            lambda queries, items: _search_tile(queries, items, k, similarity),
            _MATCH_SCHEMA,
        )


def _search_tile(
    queries: pa.Table, items: pa.Table, k: int, similarity: Similarity
) -> pa.Table:
    items = items.sort_by("item_id")
    item_ids = items["item_id"].to_numpy()
    item_vectors = as_matrix(items["vector"])
    squared_norms = np.square(item_vectors).sum(axis=1)
    max_norm = np.sqrt(squared_norms.max())
    kth = max(len(item_ids) - k, 0)
    results = []
    for chunk in _split_batches(
        queries.to_batches(), _MAX_SCORES_PER_BATCH // len(item_ids)
    ):
        query_vectors = as_matrix(chunk["vector"])
        proxy_scores = similarity.score_all(query_vectors, item_vectors, squared_norms)
        if "excluded" in chunk.column_names:
            excluded_ids = pc.list_flatten(chunk["excluded"]).to_numpy()
            n_excluded = pc.list_value_length(chunk["excluded"]).fill_null(0).to_numpy()
            excluded_idx = np.searchsorted(item_ids, excluded_ids)
            is_in_block = item_ids.take(excluded_idx, mode="clip") == excluded_ids
            proxy_scores[
                np.repeat(np.arange(len(chunk)), n_excluded)[is_in_block],
                excluded_idx[is_in_block],
            ] = -np.inf
        # Rounding in a matrix product can give identical vectors slightly different scores. Use it only to
        # select candidates, then rescore them pair by pair so that ties are exact.
        tolerance = (
            _FLOAT_TOLERANCE
            * max_norm
            * (max_norm + np.linalg.norm(query_vectors, axis=1))
        )
        cutoff = np.nan_to_num(
            np.partition(proxy_scores, kth, axis=1)[:, kth] - tolerance
        )
        query_idx, item_idx = np.divmod(
            np.flatnonzero(proxy_scores >= cutoff[:, None]), len(item_ids)
        )
        scores = similarity.score_pairs(
            query_vectors[query_idx], item_vectors[item_idx]
        )
        ranks = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
        top_k_idx = np.lexsort((item_idx, -scores, query_idx))[ranks <= k]
        matches = {
            "query_id": chunk["query_id"].to_numpy()[query_idx[top_k_idx]],
            "item_id": item_ids[item_idx[top_k_idx]],
            "score": scores[top_k_idx],
            "rank": ranks[ranks <= k].astype(np.int32),
        }
        results.append(pa.table(matches))
    return pa.concat_tables(results).combine_chunks()


def _split_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    step = max(n_rows, 1)
    for batch in batches:
        for start in range(0, len(batch), step):
            yield batch.slice(start, step)
