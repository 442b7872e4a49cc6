"""Packing tokenised documents into as few training sequences as possible, without needless cuts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from tallymill.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    slice_batches,
    expand_segments,
)
from tallymill.llm.bin_genetics import Island
from tallymill.llm.corpus import (
    materialize_lookup,
    in_small_batches,
    or_empty,
    checkpoint_to_parquet,
)
from tallymill.llm.tokens import BatchEncoder, default_vocabulary
from tallymill.operators.ranking import with_rank

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PACKINGS_SCHEMA = (
    "shard long, island long, sizes array<long>, bins array<long>, cost array<long>"
)
_ISLANDS_PER_TASK = 64


@dataclass(frozen=True)
class EvolutionConfig:
    """The search. Each shard of pieces is evolved on a ring of islands, whose best packings migrate between epochs."""

    shard_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 123


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Tokenise (``doc_id``, ``text``) and pack it: the columns of ``cut_pieces``, then sequence_id and offset.

    A null or empty text is its end id alone. Every row is packed, also if its id is null or repeated, and an
    empty table gives no pieces. A sequence is its pieces' token ids in the order of their offsets.
    """
    return pack_pieces(
        chunk_documents(docs, vocabulary or default_vocabulary(), capacity, end_id),
        capacity,
        evolution,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """From packed pieces to what a trainer reads: sequence_id, token_ids, and the pieces' doc_ids and offsets."""
    in_order = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda so_far, more: concat(so_far, more)
    )
    places = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(in_order)
        .select("sequence_id", token_ids.alias("token_ids"), *places)
    )


def chunk_documents(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Per piece: doc_id, piece (from 0), start (ids before it), length, token_ids (little-endian, 32 bits each).

    Only a document that exceeds the capacity is cut: into full pieces, after a first one that takes the remainder.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary).read_text(encoding="utf-8")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for part in slice_batches(batches, "text", 2 * SLICE_BYTES):
            encoder = encoder or BatchEncoder(definition.value)
            ids, bounds = encoder.encode(part["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            n_ids = np.diff(bounds).astype(np.int64) + 1
            row, piece = expand_segments(-(-n_ids // capacity))
            end = ((n_ids - 1) % capacity + 1)[row] + piece * capacity
            start = np.maximum(end - capacity, 0)
            buffers = [
                None,
                pa.py_buffer((4 * sizes_to_offsets(end - start)).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "token_ids": pa.Array.from_buffers(pa.binary(), len(row), buffers),
                }
            )

    return docs.select(col("doc_id").cast("long"), or_empty()).mapInArrow(
        cut, _PIECES_SCHEMA
    )


@in_small_batches
def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add sequence_id and offset to rows with a ``doc_id`` and a ``length`` from 1 to the capacity.

    A full piece is a sequence of its own. The others are sorted by length and dealt out in turn, so that
    every shard has the same mix of lengths as the whole corpus and little is lost by packing shards apart.
    The search moves only lengths and bin numbers. Sequence ids are unique but not consecutive.
    """
    stored = checkpoint_to_parquet(
        pieces.withColumn("_piece", monotonically_increasing_id()), "pieces"
    )
    full = stored.filter(col("length") == capacity)
    partial = stored.filter(col("length") < capacity)
    ranked = with_rank(
        partial.select("_piece", "doc_id", "length"),
        [desc("length"), "doc_id", "_piece"],
    )
    n_shards = max(1, math.ceil(partial.count() / evolution.shard_size))
    turn = f"(rank - 1) % {n_shards} as shard", f"(rank - 1) div {n_shards} as item"
    dealt = ranked.selectExpr("_piece", "length", *turn)

    best = _find_best_packings(dealt, n_shards, capacity, evolution)
    bins = best.select("shard", posexplode("bins").alias("item", "bin"))
    so_far = F.sum("length").over(Window.partitionBy("shard", "bin").orderBy("item"))
    places = dealt.join(bins, ["shard", "item"]).select(
        "_piece",
        (2 * (col("shard") * evolution.shard_size + col("bin")) + 1).alias(
            "sequence_id"
        ),
        (so_far - col("length")).alias("offset"),
    )
    alone = full.withColumns(
        {"sequence_id": 2 * col("_piece"), "offset": lit(0).cast("long")}
    )
    return alone.unionByName(partial.join(materialize_lookup(places), "_piece")).drop(
        "_piece"
    )


def _find_best_packings(
    dealt: DataFrame, n_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Per shard, the ``bins`` of its items. An epoch is one stage, and the shuffle after it is the migration."""
    sizes = sort_array(collect_list(col("length").cast("long")), asc=False).alias(
        "sizes"
    )
    islands = explode(lit(list(range(evolution.islands))).cast("array<long>"))
    packings = dealt.groupBy("shard").agg(sizes).withColumn("island", islands)
    n_islands = n_shards * evolution.islands
    cores = dealt.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_islands, 2 * cores), n_islands // _ISLANDS_PER_TASK)
    for epoch in range(evolution.epochs):
        by_island = packings.repartition(n_tasks, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = by_island.applyInArrow(
            _make_epoch_fn(epoch, capacity, evolution), _PACKINGS_SCHEMA
        )
    return packings.groupBy("shard").agg(
        F.min(struct("cost", "bins")).bins.alias("bins")
    )


def _make_epoch_fn(epoch: int, capacity: int, evolution: EvolutionConfig):
    def evolve(rows: pa.Table) -> pa.Table:
        """The island's new population, and a copy of its best packing addressed to the next island."""
        shard = rows["shard"][0].as_py()
        number = rows["island"][0].as_py()
        sizes = rows["sizes"][0].values.to_numpy()
        island = Island(
            sizes,
            capacity,
            np.random.default_rng([evolution.seed, shard, number, epoch]),
        )
        if epoch == 0:
            population = island.founders(evolution.population)
        else:
            # Rows arrive in any order, and a retried task must breed the same children.
            population = sorted(
                (bins.values.to_numpy() for bins in rows["bins"]),
                key=np.ndarray.tobytes,
            )
        population = island.evolve(
            population, evolution.population, evolution.generations
        )
        homes = [number] * len(population) + [(number + 1) % evolution.islands]
        population.append(population[0])
        return pa.table(
            {
                "shard": [shard] * len(homes),
                "island": homes,
                "sizes": [island.sizes] * len(homes),
                "bins": population,
                "cost": [list(island.cost(packing)) for packing in population],
            }
        )

    return evolve
