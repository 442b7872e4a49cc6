"""One half-iteration of block-partitioned alternating least squares, for several models at once.

Each side of the matrix has its own copy of the ratings, partitioned into blocks by id. Blocks are never reshuffled.
Each block solves for its own ids and sends each factor vector once to every block on the other side that needs it.
Hot keys are split across several blocks, whose partial normal equations are summed before solving.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, isnotnull, isnull, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.operators.arrays import as_list_array, run_starts, mix64
from tallymill.operators.execution import materialise
from tallymill.operators.least_squares import (
    compute_loss_terms,
    compute_group_moments,
    solve_ridge,
)

# Each block is stored as a single row of arrays.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        # One element per id on this side.
        "ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int32()),
        "is_split": pa.list_(pa.bool_()),
        # One element per id on the other side.
        "others": pa.list_(pa.int64()),
        # One element per rating.
        "other": pa.list_(pa.int32()),
        "rating": pa.list_(pa.float64()),
        "fold": pa.list_(pa.int32()),
        # Indices that sort the ratings by the other side's id.
        "by_other": pa.list_(pa.int32()),
        # Routing table: one element per pair of an id and a block on the other side that needs its factors.
        "senders": pa.list_(pa.int32()),
        "receivers": pa.list_(pa.int64()),
    }
)
EXCHANGED_COLUMNS = [name for name in _BLOCK_SCHEMA.names[1:] if name != "by_other"]

# One row per model and id with training ratings.
RESULT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "model": pa.int64(),
        "n_rows": pa.int64(),
        "factors": pa.list_(pa.float32()),
        "squared_error": pa.float64(),
        "squared_norms": pa.float64(),
    }
)

# Four record types share this schema:
# - message: the destination ``block``, with ids in ``keys`` and their factors in ``values``;
# - request: a placeholder message for one hot key whose factors are not yet solved;
# - partial: a hot key's ``id``, with one block's partial sums in ``values``;
# - result: an ``id``, a ``model`` and the remaining columns.
_OUTPUT_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("keys", pa.binary()),
        ("values", pa.binary()),
        *RESULT_SCHEMA,
    ]
)


class Blocks(NamedTuple):
    """The packed rating blocks for one side of the matrix."""

    rows: DataFrame
    count: int
    has_split_ids: bool


def pack_block(rows: pa.Table) -> pa.Table:
    """Pack one block's ratings into a single row holding its block id and arrays. Expects the columns block, id,
    is_split, other (the other side's id), receiver (the other side's block), rating and fold.
    """
    rows = rows.sort_by([(name, "ascending") for name in ("id", "other", "rating")])
    ids, offsets, src_indices = np.unique(
        rows["id"], return_index=True, return_inverse=True
    )
    other_ids, other_indices = np.unique(rows["other"], return_inverse=True)
    dst_blocks, src_indices = np.divmod(
        np.unique(rows["receiver"].to_numpy() * len(ids) + src_indices), len(ids)
    )
    is_split, ratings, folds = (
        rows[name].to_numpy() for name in ("is_split", "rating", "fold")
    )
    other_order = np.argsort(other_indices, kind="stable")
    arrays = [
        ids,
        offsets,
        is_split[offsets],
        other_ids,
        other_indices,
        ratings,
        folds,
        other_order,
        src_indices,
        dst_blocks,
    ]
    return pa.table(
        [[rows["block"][0]], *([values] for values in arrays)],
        names=_BLOCK_SCHEMA.names,
    ).cast(_BLOCK_SCHEMA)


def pack_blocks(ratings: DataFrame, n_blocks: int) -> DataFrame:
    """Apply ``pack_block`` to each block, keeping the block id and the arrays needed for the factor exchange."""
    by_block = ratings.repartition(n_blocks, "block").groupBy("block")
    return by_block.applyInArrow(pack_block, from_arrow_schema(_BLOCK_SCHEMA)).select(
        "block", *EXCHANGED_COLUMNS
    )


@dataclass(frozen=True)
class Solver:
    """Solves a batch of models of the same rank, each with its own penalty, initialisation seed and held-out fold."""

    rank: int
    penalties: Sequence[float]
    seeds: Sequence[int]
    held_out_folds: Sequence[int | None]

    def solve_block(
        self, block: pa.StructScalar, emit_results: bool
    ) -> Iterator[pa.RecordBatch]:
        """Solve one block using the incoming factors in its ``mail`` field, or the initial factors if it has none."""
        arrays = (
            block[name].values.to_numpy(zero_copy_only=False)
            for name in EXCHANGED_COLUMNS
        )
        (
            ids,
            offsets,
            is_split,
            other_ids,
            other_indices,
            ratings,
            folds,
            src_indices,
            dst_blocks,
        ) = arrays
        if "mail" in block.keys():
            keys, values = block["mail"].values.flatten()
            id_order = np.argsort(_concat_blobs(keys, np.int64))
            other_factors = _concat_blobs(values, np.float32).reshape(
                len(other_ids), -1, self.rank
            )[id_order]
        else:
            other_factors = np.stack(
                [self.start(other_ids, seed) for seed in self.seeds], axis=1
            )
        moments = np.stack(
            [
                compute_group_moments(
                    other_factors[:, model_idx],
                    other_indices,
                    ratings,
                    offsets,
                    folds != held_out,
                )
                for model_idx, held_out in enumerate(self.held_out_folds)
            ]
        )
        for hot_idx in np.flatnonzero(is_split):
            pending_blocks = dst_blocks[src_indices == hot_idx]
            yield _build_output_batch(
                block=pending_blocks,
                keys=[ids[hot_idx].tobytes()] * len(pending_blocks),
            )
            yield _build_output_batch(
                id=[ids[hot_idx]], values=[moments[:, :, hot_idx].tobytes()]
            )
        is_unsplit = ~is_split
        send_mask = ~is_split[src_indices]
        src_indices = (np.cumsum(is_unsplit) - 1)[src_indices[send_mask]]
        yield from self._solve(
            ids[is_unsplit],
            moments[:, :, is_unsplit],
            src_indices,
            dst_blocks[send_mask],
            emit_results,
        )

    def solve_parts(self, partials: pa.Table, emit_results: bool) -> pa.Table:
        """Solve one hot key from its partial sums, returning any results and one factor message yet to be routed.

        The partial sums are sorted so that their floating-point total does not depend on arrival order.
        """
        sums = _concat_blobs(partials["values"], np.float64).reshape(
            len(partials), len(self.seeds), -1, 1
        )
        ids = partials["id"].to_numpy()[:1]
        moments = np.sort(sums, axis=0).sum(axis=0)
        zero_idx = np.zeros(1, np.int64)
        return pa.Table.from_batches(
            self._solve(ids, moments, zero_idx, zero_idx, emit_results)
        )

    def _solve(
        self,
        ids: np.ndarray,
        moments: np.ndarray,
        src_indices: np.ndarray,
        dst_blocks: np.ndarray,
        emit_results: bool,
    ) -> Iterator[pa.RecordBatch]:
        solutions = [
            solve_ridge(sums, self.rank, penalty)
            for sums, penalty in zip(moments, self.penalties, strict=True)
        ]
        factors = np.stack(solutions, axis=1)
        offsets = run_starts(dst_blocks)
        indices_per_block = [
            src_indices[start:end]
            for start, end in pairwise([*offsets, len(src_indices)])
        ]
        keys, values = (
            [array[indices].tobytes() for indices in indices_per_block]
            for array in (ids, factors)
        )
        yield _build_output_batch(block=dst_blocks[offsets], keys=keys, values=values)
        for model_idx, sums in enumerate(moments) if emit_results else ():
            yield _build_output_batch(
                **build_result_columns(ids, model_idx, sums, solutions[model_idx])
            )

    def start(self, ids: np.ndarray, seed: int) -> np.ndarray:
        """Return initial factors in [-0.5, 0.5], hashed from the ids to be deterministic across clusters and retries."""
        dim_hashes = mix64(
            mix64(np.array([seed])) + np.arange(self.rank, dtype=np.uint64)
        )
        return (
            mix64(mix64(ids)[:, None] + dim_hashes).view(np.int64) / 2.0**64
        ).astype(np.float32)


def build_result_columns(
    ids: np.ndarray, model_idx: int, moments: np.ndarray, solutions: np.ndarray
) -> dict:
    """Build the ``RESULT_SCHEMA`` columns for one model from each id's normal equations and their solution."""
    has_ratings = moments[0] > 0
    factors = solutions[has_ratings]
    sums = moments[:, has_ratings]
    metadata = {
        "id": ids[has_ratings],
        "model": np.full(len(factors), model_idx),
        "n_rows": sums[0].astype(np.int64),
    }
    return {
        **metadata,
        "factors": as_list_array(factors),
        **compute_loss_terms(sums, factors),
    }


def update_factors(
    solver: Solver, side: Blocks, other_output: DataFrame | None, emit_results: bool
) -> DataFrame:
    """Update one side's factors from the other side's output, or from the initial factors if there is none yet.

    The output contains the messages for the other side. With ``emit_results``, it also includes one row per model
    and id with training ratings, and is materialised.
    """

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield from solver.solve_block(block, emit_results)

    blocks = side.rows
    schema = from_arrow_schema(_OUTPUT_SCHEMA)
    if other_output is not None:
        messages = other_output.where(isnotnull("block")).repartition(
            side.count, "block"
        )
        messages_by_block = messages.groupBy("block").agg(
            collect_list(struct("keys", "values")).alias("mail")
        )
        blocks = blocks.join(messages_by_block.hint("merge"), "block")
    output = blocks.mapInArrow(solve_partition, schema)
    if side.has_split_ids:
        output = materialise(output)
        is_partial = isnull("block") & isnull("model")
        is_request = isnotnull("block") & isnull("values")
        by_id = output.where(is_partial).groupBy("id")
        solved = by_id.applyInArrow(
            lambda partials: solver.solve_parts(partials, emit_results), schema
        ).drop("block")
        routed = (
            output.where(is_request)
            .select("block", "keys")
            .distinct()
            .join(solved, "keys", "right")
        )
        output = output.where(~is_partial & ~is_request).unionByName(routed)
    return materialise(output) if emit_results else output


def _concat_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def _build_output_batch(**columns) -> pa.RecordBatch:
    """Build a record batch with the output schema, filling omitted columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _OUTPUT_SCHEMA
        ],
        schema=_OUTPUT_SCHEMA,
    )
