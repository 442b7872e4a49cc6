"""Alternating least squares when one side of the matrix, usually the movies, has few enough ids to broadcast.

Only the other, *long* side is partitioned into blocks. In a sweep, each task solves the long-side factors of its
blocks and, in the same pass, accumulates the normal equations (moments) of the *short* side. These partial sums are
shuffled once per task, regardless of how many ratings they cover. For an id with few ratings, the raw ratings are
smaller than the partial sums, so they are shuffled instead, each with its long-side vector, and aggregated on the
reduce side. An iteration therefore shuffles at most one vector per rating.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.operators.arrays import (
    as_matrix,
    to_compact_bytes,
    from_compact_bytes,
    run_starts,
)
from tallymill.operators.execution import materialise
from tallymill.operators.least_squares import (
    moment_count,
    compute_group_moments,
    solve_ridge,
)
from tallymill.recommend.blocks import (
    RESULT_SCHEMA,
    Solver,
    pack_block,
    build_result_columns,
)

# Approximate maximum size of the slices in which a task's partial sums are shuffled.
_SLICE_BYTES = 8 * 2**20
# Each row covers one slice of ids: a block's ratings for one model or, if model is null, a task's sums for all models.
_PARTIAL_SCHEMA = pa.schema(
    {"slice": pa.int32(), "model": pa.int32(), "data": pa.binary()}
)


class _Block(NamedTuple):
    """The arrays of a packed block that a sweep reads."""

    ids: np.ndarray
    starts: np.ndarray
    is_split: np.ndarray
    others: np.ndarray
    other: np.ndarray
    rating: np.ndarray
    fold: np.ndarray
    by_other: np.ndarray


def pack_for_sweeps(ratings: DataFrame, n_blocks: int) -> DataFrame:
    """Pack ``pack_block`` input rows into exactly one block per partition, to balance the load across tasks.

    The blocks stay in executor memory for the whole fit, so each array is serialised to compact bytes. A binary
    column also reaches Python in a single copy, whereas an array column is converted element by element.
    """

    def serialise_block(rows: pa.Table) -> pa.Table:
        block = pack_block(rows)
        arrays = (
            block[name][0].values.to_numpy(zero_copy_only=False)
            for name in _Block._fields
        )
        return pa.table(
            [[to_compact_bytes(values)] for values in arrays], names=_Block._fields
        )

    partitioned = ratings.withColumn("block", col("block").cast("int")).repartitionById(
        n_blocks, "block"
    )
    return partitioned.groupBy("block").applyInArrow(
        serialise_block, ", ".join(f"{name} binary" for name in _Block._fields)
    )


class _Factors(NamedTuple):
    """Sorted ids and their factor vectors for each model."""

    ids: np.ndarray
    values: np.ndarray

    def of(self, model: int, ids: np.ndarray) -> np.ndarray:
        return self.values[model, np.searchsorted(self.ids, ids)]


class _Ratings(NamedTuple):
    """Ratings grouped contiguously by ``place``, the index of their id among the ids being solved.

    See ``compute_group_moments`` for the other fields.
    """

    vectors: np.ndarray
    place: np.ndarray
    which: np.ndarray
    rating: np.ndarray
    counts: np.ndarray

    def only(self, rows: np.ndarray) -> "_Ratings":
        return _Ratings(self.vectors, *(values[rows] for values in self[1:]))

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct id indices and a row of moments for each."""
        starts = run_starts(self.place)
        if not len(starts):
            return starts, np.zeros((0, moment_count(self.vectors.shape[1])))
        return (
            self.place[starts],
            compute_group_moments(
                self.vectors, self.which, self.rating, starts, self.counts
            ).T,
        )

    def as_bytes(self) -> bytes:
        """Serialise the training ratings (selected by the ``counts`` mask), each with its vector."""
        training = self.only(self.counts)
        records = np.empty(
            len(training.place), _shuffled_rating_dtype(self.vectors.shape[1])
        )
        records["place"], records["rating"], records["vector"] = (
            training.place,
            training.rating,
            training.vectors[training.which],
        )
        return records.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, rank: int) -> "_Ratings":
        records = np.frombuffer(data, _shuffled_rating_dtype(rank))
        return cls(
            records["vector"],
            records["place"],
            np.arange(len(records)),
            records["rating"],
            np.ones(len(records), bool),
        )


def _shuffled_rating_dtype(rank: int) -> np.dtype:
    return np.dtype(
        [("place", np.int32), ("rating", np.float64), ("vector", np.float32, (rank,))]
    )


def should_preaggregate(
    n_ratings: np.ndarray, rank: int, n_tasks: int, max_bytes: int
) -> np.ndarray:
    """Return a mask of the ids whose partial sums across all tasks are smaller than their raw ratings. If one task's
    sums would exceed ``max_bytes``, select only the most rated of those ids."""
    bytes_per_id = 8 * moment_count(rank)
    over_budget_counts = np.sort(n_ratings)[::-1][max_bytes // bytes_per_id :]
    return n_ratings > over_budget_counts.max(
        initial=n_tasks * bytes_per_id // _shuffled_rating_dtype(rank).itemsize
    )


class Sweeper:
    """Alternately updates the factors of the two sides. The side updated second is initialised by ``solver.start``.

    Between sweeps, only the factors of ``short_ids`` and of the long side's ``split_ids`` are kept. Split ids span
    several blocks, so no single block can solve them. Both arrays are sorted. ``is_preaggregated`` marks the
    short-side ids whose moments are aggregated on the map side.
    """

    def __init__(
        self,
        solver: Solver,
        blocks: DataFrame,
        n_tasks: int,
        short_ids: np.ndarray,
        is_preaggregated: np.ndarray,
        split_ids: np.ndarray,
    ):
        self._solver = solver
        self._blocks = blocks.coalesce(n_tasks)
        self._n_tasks = n_tasks
        self._short = _Factors(
            short_ids,
            np.stack([solver.start(short_ids, seed) for seed in solver.seeds]),
        )
        self._is_summed = is_preaggregated
        self._split_ids = split_ids
        self._split = None

    def renew_short(self, materialise_results: bool) -> DataFrame:
        """Update the short side and return ``RESULT_SCHEMA`` rows. Set ``materialise_results`` if they will be read."""
        get_ratings = partial(
            _get_short_side_ratings, self._solver, self._short, self._split
        )
        results = self._solve_sums(self._short.ids, self._is_summed, get_ratings)
        results = materialise(results) if materialise_results else results
        self._short = self._gather(self._short.ids, results)
        return results

    def renew_long(self) -> DataFrame:
        """Update the long side and return ``RESULT_SCHEMA`` rows.

        The next sweep recomputes the factors of unsplit ids, so the result does not have to be evaluated.
        """
        solver, short = self._solver, self._short

        def solve_unsplit_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, model in _per_model(solver, batches):
                is_unsplit = ~block.is_split
                moments = _compute_long_side_moments(solver, short, block, model)
                yield _solve_to_batch(
                    solver, model, block.ids[is_unsplit], moments[:, is_unsplit]
                )

        unsplit_results = self._blocks.mapInArrow(
            solve_unsplit_ids, from_arrow_schema(RESULT_SCHEMA)
        )
        split_results = unsplit_results.limit(0)
        if len(self._split_ids):
            get_ratings = partial(_get_split_id_ratings, solver, short, self._split_ids)
            split_results = materialise(
                self._solve_sums(
                    self._split_ids, np.ones(len(self._split_ids), bool), get_ratings
                )
            )
        self._split = self._gather(self._split_ids, split_results)
        return unsplit_results.union(split_results)

    def _solve_sums(
        self, ids: np.ndarray, is_preaggregated: np.ndarray, get_ratings: Callable
    ) -> DataFrame:
        """Solve ids whose ratings span many blocks. ``get_ratings`` returns their ratings for one block and model."""
        solver = self._solver
        n_models = len(solver.seeds)
        n_moments = moment_count(solver.rank)
        n_slices = max(
            self._n_tasks, math.ceil(8 * n_models * len(ids) * n_moments / _SLICE_BYTES)
        )

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            preagg_indices = np.flatnonzero(is_preaggregated)
            totals = np.zeros((n_models, len(preagg_indices), n_moments))
            for block, model in _per_model(solver, batches):
                ratings = get_ratings(block, model)
                preagg_mask = is_preaggregated[ratings.place]
                id_indices, sums = ratings.only(preagg_mask).sums()
                totals[model, np.searchsorted(preagg_indices, id_indices)] += sums
                for slice_id, slice_ratings in _partition_by_slice(
                    ratings.only(~preagg_mask), n_slices
                ):
                    yield pa.record_batch(
                        [[slice_id], [model], [slice_ratings.as_bytes()]],
                        schema=_PARTIAL_SCHEMA,
                    )
            slice_ids = preagg_indices % n_slices
            for slice_id in np.unique(slice_ids):
                yield pa.record_batch(
                    [[slice_id], [None], [totals[:, slice_ids == slice_id].tobytes()]],
                    schema=_PARTIAL_SCHEMA,
                )

        def merge_and_solve(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for slice_id, model, data in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                if slice_id not in totals:
                    totals[slice_id] = np.zeros(
                        (n_models, len(ids[slice_id::n_slices]), n_moments)
                    )
                total = totals[slice_id]
                if model is None:
                    total[:, is_preaggregated[slice_id::n_slices]] += np.frombuffer(
                        data
                    ).reshape(n_models, -1, n_moments)
                else:
                    id_indices, sums = _Ratings.from_bytes(data, solver.rank).sums()
                    total[model, id_indices // n_slices] += sums
            for slice_id, total in totals.items():
                for model, moments in enumerate(total):
                    yield _solve_to_batch(
                        solver, model, ids[slice_id::n_slices], moments.T
                    )

        partials = self._blocks.mapInArrow(
            compute_partials, from_arrow_schema(_PARTIAL_SCHEMA)
        )
        # Sort the partials so that their floating-point sum does not depend on shuffle arrival order.
        indexed = partials.withColumn("position", monotonically_increasing_id())
        shuffled = (
            indexed.repartitionById(n_slices, "slice")
            .sortWithinPartitions("position")
            .drop("position")
        )
        return shuffled.mapInArrow(merge_and_solve, from_arrow_schema(RESULT_SCHEMA))

    def _gather(self, ids: np.ndarray, results: DataFrame) -> _Factors:
        """Collect the factors to broadcast in the next sweep. Ids without training ratings get zeros."""
        values = np.zeros(
            (len(self._solver.seeds), len(ids), self._solver.rank), np.float32
        )
        if len(ids) and len(
            collected := results.select("model", "id", "factors").toArrow()
        ):
            values[
                collected["model"].to_numpy(), np.searchsorted(ids, collected["id"])
            ] = as_matrix(collected["factors"])
        return _Factors(ids, values)


def _per_model(
    solver: Solver, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[_Block, int]]:
    for batch in batches:
        for row in batch.to_struct_array():
            block = _Block(
                *(from_compact_bytes(row[name].as_buffer()) for name in _Block._fields)
            )
            yield from ((block, model) for model in range(len(solver.seeds)))


def _partition_by_slice(
    ratings: _Ratings, n_slices: int
) -> Iterator[tuple[int, _Ratings]]:
    slice_ids = ratings.place % n_slices
    sort_order = np.argsort(slice_ids, kind="stable")
    for rows in np.split(sort_order, run_starts(slice_ids[sort_order]))[1:]:
        yield slice_ids[rows[0]], ratings.only(rows)


def _compute_long_side_moments(
    solver: Solver, short: _Factors, block: _Block, model: int
) -> np.ndarray:
    is_train = block.fold != solver.held_out_folds[model]
    return compute_group_moments(
        short.of(model, block.others), block.other, block.rating, block.starts, is_train
    )


def _get_split_id_ratings(
    solver: Solver, short: _Factors, split_ids: np.ndarray, block: _Block, model: int
) -> _Ratings:
    """Return a block's ratings for the long side's split ids."""
    group_sizes = np.diff(block.starts, append=len(block.rating))
    id_indices = np.searchsorted(split_ids, block.ids).repeat(group_sizes)
    is_train = block.fold != solver.held_out_folds[model]
    ratings = _Ratings(
        short.of(model, block.others), id_indices, block.other, block.rating, is_train
    )
    return ratings.only(block.is_split.repeat(group_sizes))


def _get_short_side_ratings(
    solver: Solver, short: _Factors, split: _Factors | None, block: _Block, model: int
) -> _Ratings:
    """Return a block's ratings grouped by short-side id. ``split`` is None until the long side's first update."""
    if split is None:
        vectors = solver.start(block.ids, solver.seeds[model])
    else:
        vectors = solve_ridge(
            _compute_long_side_moments(solver, short, block, model),
            solver.rank,
            solver.penalties[model],
        )
        vectors[block.is_split] = split.of(model, block.ids[block.is_split])
    vector_indices = np.repeat(
        np.arange(len(block.ids), dtype=np.int32),
        np.diff(block.starts, append=len(block.rating)),
    )
    id_indices = np.searchsorted(short.ids, block.others)[block.other]
    is_train = block.fold != solver.held_out_folds[model]
    return _Ratings(vectors, id_indices, vector_indices, block.rating, is_train).only(
        block.by_other
    )


def _solve_to_batch(
    solver: Solver, model: int, ids: np.ndarray, moments: np.ndarray
) -> pa.RecordBatch:
    vectors = solve_ridge(moments, solver.rank, solver.penalties[model])
    return pa.record_batch(
        build_result_columns(ids, model, moments, vectors), schema=RESULT_SCHEMA
    )
