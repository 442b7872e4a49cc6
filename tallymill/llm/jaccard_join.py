"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A whole corpus does not fit in one tree, so sets are assigned to *cells* such that any two similar sets share a cell:

1. Prefix filtering: shingles are ordered by hash, with the corpus's frequent ones last. A set's *signature* is its
   prefix in that order, and the signatures of two similar sets must overlap.
2. Each shingle that occurs in multiple signatures is assigned to the cell of the smallest set id containing it.
   Near-duplicates therefore share only a few cells, even when they share hundreds of shingles.
3. Each cell is indexed in an R-tree and searched for candidate pairs, which are then verified.

A cell too large for one tree is split into *tiles*, which are first searched independently. Only the sets left
outside the cell's largest connected component are then compared with the other tiles.

Signatures and texts are shuffled in sequential passes (*waves*), and each wave's shuffle files are deleted before the
next begins. This limits disk usage to a fraction of the corpus, regardless of how many tiles a text belongs to.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.numbers import sum_or_zero
from tallymill.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    combine_hashes,
    slice_batches,
    build_translation_table,
    hash_words,
)
from tallymill.llm.components import connected_components
from tallymill.llm.corpus import (
    in_small_batches,
    join_with_prefilter,
    or_empty,
    row_key,
    prepare_for_skew_join,
    without_rows,
)
from tallymill.llm.count_tree import all_links, spanning_links
from tallymill.operators.arrays import run_starts, mix64
from tallymill.operators.execution import materialise, materialise_and_clean_shuffle
from tallymill.operators.reports import union_all

# Maximum number of frequent shingles to broadcast. The list only affects shingle order, not the result.
MAX_FREQUENT = 250_000
# Target tile size in shingles, or in sets when the sets are small.
TILE_SHINGLES = 2**20
TILE_SETS = 256
# Wave size as a fraction of the corpus's shingles, and its lower bound in shingles.
WAVE_SHARE = 0.5
MIN_WAVE_SHINGLES = 2**25

_MIN_SLICE_FREQUENCY = 3
# Extend the signature by one shingle per this many in the set, so a single chance match is not enough.
_SPARE_INTERVAL = 32
_WHITESPACE_TABLE = build_translation_table(b" \t\n\v\f\r")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``n_words``-word shingle sets is at least ``threshold``."""

    n_words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold is above 0 and at most 1."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        The hashes are mixed because their sum is used as the set id. Combined hashes are linear in the word hashes,
        so without mixing, texts that differ only in the order of their inner words would collide.
        """
        word_hashes, offsets = hash_words(texts, _WHITESPACE_TABLE)
        shingles = mix64(combine_hashes(word_hashes, range(self.n_words)))
        sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.n_words:
                doc_shingles = np.sort(
                    shingles[start : end - self.n_words + 1].view(np.int64)
                )
                sets.append(doc_shingles[run_starts(doc_shingles)])
            else:
                sets.append(
                    mix64(
                        combine_hashes(
                            word_hashes[start:end], range(max(end - start, 1))
                        )
                    ).view(np.int64)
                )
        return sets

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap needed to match a set of this size, which is also the minimum size of a match."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def signature_size(self, size: int) -> int:
        return size - self.least_overlap(size) + 1 + size // _SPARE_INTERVAL

    def least_signature_overlap(self, size: int) -> int:
        overlap = self.least_overlap(size)
        return min(1 + overlap // _SPARE_INTERVAL, overlap)


@in_small_batches
def similar_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster (``doc_id``, ``text``) rows into connected components of similar documents.

    Returns doc_id, n_shingles, component_id (the smallest id in the component) and row_key for each input row.

    Texts are lower-cased (A-Z only) and split on ASCII whitespace. A text with too few words becomes a single
    shingle. A text that is null or has no words matches nothing. Rows with the same id are treated as one document
    with the matches of all its texts. Rows with a null id are excluded from matching and get a null component.
    """
    texts, profiles, doc_nodes, members, wave_size = _assign_cells(docs, similarity)

    def merge_components(
        tile_assignments: DataFrame, known_edges: DataFrame
    ) -> DataFrame:
        edges = _search_tiles(
            texts,
            tile_assignments,
            wave_size,
            similarity,
            spanning_links,
            ["node", "root"],
        )
        return connected_components(known_edges.union(edges))

    components = merge_components(_assign_primary_tiles(members), doc_nodes)
    cross_tiles = materialise_and_clean_shuffle(
        _assign_cross_tiles(members, components)
    )
    if not cross_tiles.isEmpty():
        components = merge_components(cross_tiles, components)
    labelled = profiles.join(components, col("doc_id") == col("node"), "left")
    return labelled.select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus rows with a null id. Preserves all columns."""
    return without_rows(
        docs, similar_components(docs, similarity).where("doc_id != component_id")
    )


@in_small_batches
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs as (node, other, n_shared, n_union) with node < other, and a (doc_id, node) mapping.

    A node is the smallest id among documents with the same shingle set. Rows with a null id or no words are
    excluded from both DataFrames. Prefer ``similar_components`` where possible: n distinct near-duplicates produce
    n * n / 2 pairs but only one component.
    """
    texts, _, doc_nodes, members, wave_size = _assign_cells(docs, similarity)
    assignments = _assign_block_pairs(members, _hash_to_tile("n_tiles"), col("n_tiles"))
    edges = _search_tiles(
        texts,
        assignments,
        wave_size,
        similarity,
        all_links,
        ["node", "other", "n_shared", "n_union"],
    )
    return edges.distinct(), doc_nodes


def _assign_cells(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, int]:
    """Return the texts, their profiles, the doc-to-node mapping, the cell members and the wave size in shingles."""
    texts = docs.select(col("doc_id").cast("long"), row_key(), or_empty())
    profiles = _build_profiles(texts, similarity)
    valid = profiles.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    unique_sets = materialise_and_clean_shuffle(_deduplicate_sets(valid))
    n_shingles = unique_sets.agg(
        sum_or_zero(col("n_shingles") * col("n_copies"))
    ).first()[0]
    wave_size = max(math.ceil(n_shingles * WAVE_SHARE), MIN_WAVE_SHINGLES)
    doc_nodes = valid.join(
        unique_sets.select("set_id", "checksum", "node"), ["set_id", "checksum"]
    ).select("doc_id", "node")
    return (
        texts,
        profiles,
        doc_nodes,
        _cell_members(
            valid, unique_sets, _wave_filters("shingle", n_shingles, wave_size)
        ),
        wave_size,
    )


def _wave_filters(key: str, n_shingles: int, wave_size: int) -> list[Column]:
    """Return one predicate per wave. Rows are hash-partitioned by ``key``, so each satisfies exactly one."""
    n_waves = max(math.ceil(n_shingles / wave_size), 1)
    return [pmod(xxhash64(key), lit(n_waves)) == wave for wave in range(n_waves)]


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([shingles.sum() for shingles in sets], np.int64)


def _find_frequent_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, based on per-slice counts, and the cell assigned to each.

    These shingles are excluded from the signature shuffle to avoid hot keys.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = similarity.shingle_sets(batch["text"])
            shingles = np.concatenate(sets)
            set_ids = np.repeat(_hash_sets(sets), list(map(len, sets)))
            distinct, counts = np.unique(shingles, return_counts=True)
            frequent = distinct[counts >= _MIN_SLICE_FREQUENCY]
            counts = counts[counts >= _MIN_SLICE_FREQUENCY]
            frequent_idx = pd.Index(frequent).get_indexer(shingles)
            cells = np.full(len(frequent), np.iinfo(np.int64).max)
            np.minimum.at(
                cells, frequent_idx[frequent_idx >= 0], set_ids[frequent_idx >= 0]
            )
            yield pa.record_batch({"shingle": frequent, "n": counts, "cell": cells})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, n long, cell long"
    )
    totals = partial_counts.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.min("cell").alias("cell")
    )
    top_shingles = totals.orderBy(desc("n"), "shingle").limit(MAX_FREQUENT).toArrow()
    return top_shingles["shingle"].to_numpy(), top_shingles["cell"].to_numpy()


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's 128-bit set digest, its ``rare`` signature shingles, the ``cells`` of its frequent
    signature shingles, and ``n_needed``, the minimum signature overlap with any matching set.
    """
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, similarity)
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = pd.Index(frequent_bc.value[0])
        frequent_cells = frequent_bc.value[1]
        for batch in slice_batches(batches, "text"):
            sets = similarity.shingle_sets(batch["text"])
            all_shingles = np.concatenate(sets)
            offsets = sizes_to_offsets(list(map(len, sets)))
            checksums = np.diff(
                sizes_to_offsets(mix64(all_shingles).view(np.int64))[offsets]
            )
            rare, cells = [], []
            for shingles, frequent_idx in zip(
                sets,
                np.split(lookup.get_indexer(all_shingles), offsets[1:-1]),
                strict=True,
            ):
                size = similarity.signature_size(len(shingles))
                rare.append(shingles[frequent_idx < 0][:size])
                cells.append(
                    frequent_cells[
                        frequent_idx[frequent_idx >= 0][: size - len(rare[-1])]
                    ]
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": np.diff(offsets),
                    "set_id": _hash_sets(sets),
                    "checksum": checksums,
                    "rare": to_list_array(
                        np.concatenate(rare), sizes_to_offsets(list(map(len, rare)))
                    ),
                    "cells": to_list_array(
                        np.concatenate(cells), sizes_to_offsets(list(map(len, cells)))
                    ),
                    "n_needed": [
                        similarity.least_signature_overlap(len(shingles))
                        for shingles in sets
                    ],
                }
            )

    columns = "n_shingles long, set_id long, checksum long, rare array<long>, cells array<long>, n_needed long"
    return materialise(
        texts.mapInArrow(profile_batches, f"doc_id long, row_key binary, {columns}")
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest document id as ``node``."""
    representative = F.min(
        struct(col("doc_id").alias("node"), "row_key", "n_shingles", "n_needed")
    ).alias("first")
    unique_sets = profiles.groupBy("set_id", "checksum").agg(
        count("*").alias("n_copies"), representative
    )
    return unique_sets.select("set_id", "checksum", "n_copies", "first.*")


def _cell_members(
    profiles: DataFrame, unique_sets: DataFrame, wave_filters: list[Column]
) -> DataFrame:
    """Return cell, node, row_key, n_shingles, weight (for tile sizing) and n_tiles for each set in a multi-set cell.

    A set is pruned from its lowest-overlap cells as long as they total less than half of its required overlap.
    Two matching sets therefore always retain a shared shingle, while chance matches cause no text to be shuffled.
    """
    shingle_window = Window.partitionBy("shingle")
    min_id = F.min("set_id").over(shingle_window).alias("cell")
    max_id = F.max("set_id").over(shingle_window).alias("last")
    rare = profiles.select("set_id", explode("rare").alias("shingle"))
    counts = [
        profiles.select("set_id", explode("cells").alias("cell"), lit(1).alias("count"))
    ]
    for in_wave in wave_filters:
        shared = (
            rare.where(in_wave).select("set_id", min_id, max_id).where("cell != last")
        )
        counts.append(
            materialise_and_clean_shuffle(shared.groupBy("set_id", "cell").count())
        )
    set_window = Window.partitionBy("set_id")
    totals = {
        "n_shared": F.sum("count").over(set_window),
        "up_to_here": F.sum("count").over(set_window.orderBy("count", "cell")),
    }
    cell_counts = (
        union_all(counts).groupBy("set_id", "cell").agg(F.sum("count").alias("count"))
    )
    candidates = cell_counts.withColumns(totals).join(unique_sets, "set_id")
    filtered = candidates.where(
        "n_shared >= n_needed * n_copies and 2 * up_to_here >= n_needed * n_copies"
    )

    weight = greatest("n_shingles", lit(TILE_SHINGLES // TILE_SETS)).alias("weight")
    members = materialise_and_clean_shuffle(
        filtered.select("cell", "node", "row_key", "n_shingles", weight)
    )
    sizes = members.groupBy("cell").agg(
        count("*").alias("n_sets"), _n_tiles(F.sum("weight")).alias("n_tiles")
    )
    return materialise_and_clean_shuffle(
        members.join(
            prepare_for_skew_join(sizes.where("n_sets > 1").drop("n_sets")), "cell"
        )
    )


def _n_tiles(weight: Column) -> Column:
    return ceil(weight / TILE_SHINGLES)


def _hash_to_tile(n_tiles: Column | str, salt: int = 0) -> Column:
    return pmod(xxhash64("cell", "row_key", lit(salt)), n_tiles)


def _assign_primary_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to one tile of its cell. One in eight is replicated to a second to connect the tiles' results."""
    replica_tile = when(
        _hash_to_tile(lit(8), salt=1) == 0, _hash_to_tile("n_tiles", salt=2)
    ).otherwise(_hash_to_tile("n_tiles"))
    tiles = array_distinct(
        array(
            xxhash64("cell", _hash_to_tile("n_tiles")), xxhash64("cell", replica_tile)
        )
    )
    return members.select("node", "row_key", "n_shingles", explode(tiles).alias("tile"))


def _assign_cross_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign tiles that cover every pair of sets in a multi-tile cell, except pairs within its largest component.

    Here ``node`` is the set's current component id. Sets inside and outside the largest component are split into
    separate blocks. Each tile is a pair of blocks, at least one of which is outside the largest component.
    """
    labelled = members.where("n_tiles > 1").join(components, "node", "left")
    labelled = labelled.select(
        "cell",
        "row_key",
        "n_shingles",
        "weight",
        coalesce("root", "node").alias("node"),
    )
    component_weights = labelled.groupBy("cell", "node").agg(
        F.sum("weight").alias("weight")
    )
    cell_stats = component_weights.groupBy("cell").agg(
        F.max(struct("weight", "node")).node.alias("largest"),
        _n_tiles(F.max("weight")).alias("n_settled"),
        _n_tiles(F.sum("weight") - F.max("weight")).alias("n_stray"),
    )
    is_outside_largest = col("node") != col("largest")
    block = when(is_outside_largest, _hash_to_tile("n_stray")).otherwise(
        col("n_stray") + _hash_to_tile("n_settled")
    )
    n_pairs = col("n_stray") + when(is_outside_largest, col("n_settled")).otherwise(0)
    return _assign_block_pairs(
        labelled.join(prepare_for_skew_join(cell_stats.where("n_stray > 0")), "cell"),
        block,
        n_pairs,
    )


def _assign_block_pairs(
    members: DataFrame, block: Column, n_pairs: Column
) -> DataFrame:
    """Assign each set to the tiles that pair its block with each of the cell's first ``n_pairs`` blocks."""
    paired = members.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_pairs - 1)).alias("partner"),
    )
    tile = xxhash64("cell", least("block", "partner"), greatest("block", "partner"))
    return paired.select("node", "row_key", "n_shingles", tile.alias("tile"))


def _search_tiles(
    texts: DataFrame,
    assignments: DataFrame,
    wave_size: int,
    similarity: SimilarityConfig,
    find_edges: Callable,
    names: list[str],
) -> DataFrame:
    """Shuffle texts to their assigned tiles and return the edges that ``find_edges`` finds in each tile's R-tree."""

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            keys = [batch[name].to_pylist() for name in ("tile", "row_key", "node")]
            yield from zip(*keys, similarity.shingle_sets(batch["text"]), strict=True)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_shingled_rows(batches), itemgetter(0)):
            nodes, sets = zip(
                *{key: (node, shingles) for _, key, node, shingles in rows}.values(),
                strict=True,
            )
            if len(edges := find_edges(sets, np.array(nodes), similarity.threshold)):
                yield pa.record_batch(list(edges.T), names=names)

    def search_wave(wave: DataFrame) -> DataFrame:
        tiles_by_row = materialise_and_clean_shuffle(
            wave.groupBy("row_key", "node").agg(collect_list("tile").alias("tiles"))
        )
        rows = join_with_prefilter(texts, tiles_by_row, "row_key").select(
            explode("tiles").alias("tile"), "row_key", "node", "text"
        )
        partitioned = rows.repartition("tile").sortWithinPartitions("tile")
        return materialise_and_clean_shuffle(
            partitioned.mapInArrow(
                search_partition, ", ".join(f"{name} long" for name in names)
            )
        )

    n_shingles = assignments.agg(sum_or_zero("n_shingles")).first()[0]
    return union_all(
        search_wave(assignments.where(in_wave))
        for in_wave in _wave_filters("tile", n_shingles, wave_size)
    )
