"""Small per-key ridge regressions for high-cardinality, skewed keys.

Each key's rows are aggregated into normal equations in a streaming pass, so memory use is independent of the
key's row count. The equations are additive, so a hot key's salt buckets are aggregated separately and then merged.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallymill.operators.arrays import as_list_array, as_matrix, run_starts

KeyedMoments = tuple[np.ndarray, np.ndarray]

_SOLUTION_SCHEMA = (
    "n_rows bigint, factors array<float>, squared_error double, squared_norms double"
)
_SOLVE_BATCH_SIZE = 1024


def fit_ridge_per_key(
    df: DataFrame, n_features: int, penalty: float, keys_are_split: bool
) -> DataFrame:
    """For each key, find the w that minimises the sum over its rows of (y - w.x)^2 + penalty * |w|^2.

    ``df`` has three columns: a 64-bit key, an array x of ``n_features`` values, and y. Each key's rows must be
    contiguous within a partition. Set ``keys_are_split`` if a key may span several such runs, e.g. after salting.

    Returns the key, n_rows, w as ``factors``, ``squared_error`` as the sum of (y - w.x)^2, and
    ``squared_norms`` as the sum of |w|^2 + |x|^2.
    """
    key = df.columns[0]
    schema = StructType.fromDDL(f"{key} bigint, {_SOLUTION_SCHEMA}")

    def solve(partial_moments: Iterable[KeyedMoments]) -> Iterator[pa.RecordBatch]:
        for keys, moments in _sum_moments_by_key(partial_moments):
            w = solve_ridge(moments, n_features, penalty)
            solution = [
                moments[0].astype(np.int64),
                as_list_array(w),
                *compute_loss_terms(moments, w).values(),
            ]
            yield pa.record_batch([keys, *solution], names=schema.names)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, moments in _sum_moments_by_key(_compute_batch_moments(batches)):
            yield pa.record_batch(
                [keys, as_list_array(moments.T)], names=[key, "moments"]
            )

    if not keys_are_split:
        return df.mapInArrow(
            lambda batches: solve(_compute_batch_moments(batches)), schema
        )
    partial_moments_df = df.mapInArrow(
        aggregate_partition, f"{key} bigint, moments array<double>"
    )
    repartitioned_df = partial_moments_df.repartition(key).sortWithinPartitions(key)
    return repartitioned_df.mapInArrow(
        lambda batches: solve(_read_moments(batches)), schema
    )


def moment_count(n_features: int) -> int:
    """Return the number of moments stored per key for the given feature count."""
    return 1 + (n_features + 1) * (n_features + 2) // 2


def compute_group_moments(
    vectors: np.ndarray,
    vector_indices: np.ndarray,
    y: np.ndarray,
    starts: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    """Return one column per group: its included row count, then the upper triangle of sum(z z') for z = (x, y).

    ``vector_indices`` maps each row to its x in ``vectors``. Rows where ``mask`` is false are excluded.
    Groups of equal length use a batched matrix multiplication, which avoids storing per-row outer products.
    """
    n_features = vectors.shape[1]
    # Excluded rows point to the zero vector added by padding.
    padded_vectors = np.pad(vectors.astype(np.float64), (0, 1))
    vector_indices = np.where(mask, vector_indices, len(vectors))
    y = y * mask
    upper_indices = np.ravel_multi_index(
        np.triu_indices(n_features + 1), (n_features + 1, n_features + 1)
    )
    moments = np.empty((len(starts), moment_count(n_features)))
    moments[:, 0] = np.add.reduceat(mask, starts)
    lengths = np.diff(starts, append=len(y))
    length_order = np.argsort(lengths, kind="stable")
    batch_starts = np.union1d(
        run_starts(lengths[length_order]), np.arange(0, len(starts), _SOLVE_BATCH_SIZE)
    )
    for groups in np.split(length_order, batch_starts[1:]):
        row_indices = starts[groups, None] + np.arange(lengths[groups[0]])
        z = padded_vectors.take(vector_indices.take(row_indices), axis=0)
        z[:, :, n_features] = y.take(row_indices)
        moments[groups, 1:] = (
            (z.transpose(0, 2, 1).copy() @ z)
            .reshape(len(groups), -1)
            .take(upper_indices, axis=1)
        )
    return moments.T


def solve_ridge(moments: np.ndarray, n_features: int, penalty: float) -> np.ndarray:
    """Solve for the ridge weights w of each column of moments. Groups with no rows get zero weights."""
    w = np.empty((moments.shape[1], n_features), np.float32)
    for batch in _iter_batch_slices(len(w)):
        gram = _unpack_symmetric(moments[:, batch], n_features)
        n_rows = moments[0, batch, None]
        gram[:, range(n_features), range(n_features)] += np.where(
            n_rows > 0, penalty * n_rows, 1
        )
        w[batch] = np.linalg.solve(
            gram[:, :n_features, :n_features], gram[:, :n_features, n_features:]
        )[:, :, 0]
    return w


def compute_loss_terms(moments: np.ndarray, w: np.ndarray) -> dict[str, np.ndarray]:
    """Return the sums of (y - w.x)^2 and of |w|^2 + |x|^2 over each group's rows, computed from its moments."""
    errors = np.empty(len(w))
    norms = moments[0] * np.square(w, dtype=np.float64).sum(axis=1)
    for batch in _iter_batch_slices(len(w)):
        gram = _unpack_symmetric(moments[:, batch], w.shape[1])
        augmented_w = np.hstack([w[batch], -np.ones((len(w[batch]), 1))])
        errors[batch] = np.einsum("ki,kij,kj->k", augmented_w, gram, augmented_w).clip(
            min=0
        )
        norms[batch] += np.trace(gram[:, :-1, :-1], axis1=1, axis2=2)
    return {"squared_error": errors, "squared_norms": norms}


def _iter_batch_slices(n_groups: int) -> Iterator[slice]:
    """Slice the groups into batches to bound memory, as full matrices are several times larger than packed moments."""
    return (
        slice(start, start + _SOLVE_BATCH_SIZE)
        for start in range(0, n_groups, _SOLVE_BATCH_SIZE)
    )


def _unpack_symmetric(moments: np.ndarray, n_features: int) -> np.ndarray:
    row, column = np.triu_indices(n_features + 1)
    packed_indices = np.empty((n_features + 1, n_features + 1), np.intp)
    packed_indices[row, column] = packed_indices[column, row] = np.arange(
        1, len(moments)
    )
    return moments.T.take(packed_indices, axis=1)


def _compute_batch_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[KeyedMoments]:
    for batch in filter(len, batches):
        keys = batch.column(0).to_numpy()
        x = as_matrix(batch.column(1))
        y = batch.column(2).to_numpy()
        starts = run_starts(keys)
        yield keys[starts], compute_group_moments(
            x, np.arange(len(keys)), y, starts, np.ones(len(keys), bool)
        )


def _read_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[KeyedMoments]:
    for batch in filter(len, batches):
        yield batch.column(0).to_numpy(), as_matrix(batch.column(1)).T


def _sum_moments_by_key(
    partial_moments: Iterable[KeyedMoments],
) -> Iterator[KeyedMoments]:
    """Sum adjacent columns with the same key. Each batch's last key is buffered, as it may continue in the next."""
    pending = None
    for keys, moments in partial_moments:
        if pending:
            keys = np.concatenate([pending[0], keys])
            moments = np.hstack([pending[1], moments])
        starts = run_starts(keys)
        keys = keys[starts]
        moments = np.add.reduceat(moments, starts, axis=1)
        pending = keys[-1:], moments[:, -1:]
        if len(keys) > 1:
            yield keys[:-1], moments[:, :-1]
    if pending:
        yield pending
