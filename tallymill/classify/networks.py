"""Train multiple multilayer perceptrons with L-BFGS, sharing each pass over the data.

MLlib fits one network at a time on its own double-precision copy of the data, and restarts for each ``maxIter``.
This module packs the rows once. Each pass aggregates the gradients for all networks and folds, and a lower
``maxIter`` reuses an earlier iterate of the same run. Initialisation, loss and update steps match MLlib, so the
weights are equal up to rounding.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    spark_partition_id,
    unwrap_udt,
    when,
)

from tallymill.operators import lbfgs
from tallymill.operators.arrays import as_list_array, as_matrix
from tallymill.operators.execution import cached, run_concurrently, choose_task_count

MIN_ROWS_PER_TASK = 10_000
MAX_VALUES_PER_TASK = 2**25
# Above this many tasks, partial sums go through a second aggregation stage before the driver collects them.
MAX_COLLECTED_SUMS = 256

_CHUNK_ROWS = 1024
_BLOCK_SCHEMA = (
    "number int, dtype string, features binary, labels binary, batch_sizes binary"
)
_SUMS_SCHEMA = "sums array<double>"

# An estimator and its held-out fold, if any.
FitSpec = tuple[MultilayerPerceptronClassifier, int | None]


class _Run(NamedTuple):
    """Settings that determine the optimiser's trajectory. Excludes ``maxIter``, which only truncates it."""

    layers: tuple[int, ...]
    seed: int
    tolerance: float
    batch_size: int
    held_out: int | None

    @classmethod
    def of(cls, estimator: MultilayerPerceptronClassifier, fold: int | None) -> "_Run":
        layers = tuple(estimator.getLayers())
        return cls(
            layers,
            estimator.getSeed(),
            estimator.getTol(),
            estimator.getBlockSize(),
            fold,
        )


def supports_joint_training(estimator: ProbabilisticClassifier) -> bool:
    """Return whether ``fit_networks`` supports this estimator."""
    is_mlp = isinstance(estimator, MultilayerPerceptronClassifier)
    return (
        is_mlp
        and estimator.getSolver() == "l-bfgs"
        and not estimator.isSet("initialWeights")
    )


def fit_networks(
    fit_specs: Sequence[FitSpec], examples_df: DataFrame, n_rows: int
) -> list[MultilayerPerceptronClassificationModel]:
    """Fit one model per spec on about ``n_rows`` examples with vector features.

    Holding out a fold requires a ``fold`` column. Equivalent specs share a model instance. Each model exposes
    its loss history as ``training_losses``; its ``summary`` does not reflect this training.
    """
    spark = examples_df.sparkSession
    fit_keys = [(_Run.of(*spec), spec[0].getMaxIter()) for spec in fit_specs]
    estimators = {
        key: estimator for key, (estimator, _) in zip(fit_keys, fit_specs, strict=True)
    }
    max_iters = {
        run: max(max_iter for other_run, max_iter in fit_keys if other_run == run)
        for run, _ in fit_keys
    }
    runs = list(max_iters)

    def create_optimiser(run: _Run) -> lbfgs.Optimiser:
        initial_weights = _init_model(
            spark, estimators[run, max_iters[run]]
        ).weights.toArray()
        return lbfgs.minimise(initial_weights, max_iters[run], run.tolerance)

    def build_model(key: tuple[_Run, int]) -> MultilayerPerceptronClassificationModel:
        run, max_iter = key
        history = histories[runs.index(run)][: max_iter + 1]
        model = _init_model(
            spark, estimators[key].copy().setInitialWeights(history[-1].point)
        )
        model.clear(model.initialWeights)
        model.set(model.maxIter, max_iter)
        model.training_losses = [float(iterate.loss) for iterate in history]
        return model

    n_tasks = choose_task_count(
        spark,
        n_rows,
        MIN_ROWS_PER_TASK,
        max(MAX_VALUES_PER_TASK // runs[0].layers[0], 1),
    )
    with cached(_pack_blocks(examples_df, n_tasks, runs)) as blocks:
        histories = lbfgs.run_optimisers(
            run_concurrently(spark, create_optimiser, runs),
            partial(_compute_loss_and_gradient, blocks, n_tasks, runs),
        )
    models = dict(
        zip(estimators, run_concurrently(spark, build_model, estimators), strict=True)
    )
    return [models[key] for key in fit_keys]


def _init_model(
    spark: SparkSession, estimator: MultilayerPerceptronClassifier
) -> MultilayerPerceptronClassificationModel:
    """Create a model with the estimator's initial weights. MLlib requires a fit, so run one with zero iterations."""
    zero_vector = array_to_vector(array_repeat(lit(0.0), estimator.getLayers()[0]))
    dummy_df = spark.range(1, numPartitions=1).select(
        zero_vector.alias("features"), col("id").alias("label")
    )
    return estimator.copy().setMaxIter(0).fit(dummy_df)


def _pack_blocks(
    examples_df: DataFrame, n_tasks: int, runs: Sequence[_Run]
) -> DataFrame:
    """Pack examples into single-fold binary blocks, recording each example's batch size per run."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copy labels and folds, since a view would keep the whole Arrow batch in memory.
        columns = (batch.columns for batch in filter(len, batches))
        chunks = [
            (_downcast(as_matrix(x)), np.array(labels), np.array(folds))
            for x, labels, folds in columns
        ]
        folds = np.concatenate(
            [np.zeros(0, np.int32), *(fold for _, _, fold in chunks)]
        )
        batch_sizes = np.stack(
            [_batch_sizes(folds != run.held_out, run.batch_size) for run in runs]
        )
        offset = 0
        for chunk_idx, (x, labels, _) in enumerate(chunks):
            row_slice = slice(offset, offset + len(x))
            offset = offset + len(x)
            for fold in np.unique(folds[row_slice]):
                fold_mask = folds[row_slice] == fold
                arrays = (
                    x[fold_mask],
                    labels[fold_mask],
                    batch_sizes[:, row_slice][:, fold_mask],
                )
                fields = [
                    np.int32(chunk_idx),
                    x.dtype.str,
                    *(values.tobytes() for values in arrays),
                ]
                yield pa.record_batch(
                    [[field] for field in fields], names=_BLOCK_SCHEMA.split()[::2]
                )

    fold = col("fold") if "fold" in examples_df.columns else lit(0)
    # Dense vectors (type 1) already store their values as an array.
    vector = unwrap_udt("features")
    x = when(vector["type"] == 1, vector["values"]).otherwise(
        vector_to_array("features")
    )
    columns = x.alias("x"), col("label").cast("tinyint"), fold.cast("int").alias("fold")
    blocks = examples_df.select(*columns).mapInArrow(pack_partition, _BLOCK_SCHEMA)
    return blocks.withColumn(
        "number", col("number") + spark_partition_id()
    ).repartitionById(n_tasks, "number")


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast the values to the smallest dtype that represents them losslessly."""
    if not np.isfinite(values).all():
        raise ValueError("Features must not be NaN or infinite.")
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.int8, np.int16, np.float32))
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def _batch_sizes(train_mask: np.ndarray, size: int) -> np.ndarray:
    """Return the size of each row's batch, or 0 for held-out rows.

    The loss is a mean of batch means, and a partition's last batch may be smaller than ``size``.
    """
    batch_start = (np.cumsum(train_mask) - 1) // size * size
    return (np.minimum(train_mask.sum() - batch_start, size) * train_mask).astype(
        np.int32
    )


def _compute_loss_and_gradient(
    blocks: DataFrame,
    n_tasks: int,
    runs: Sequence[_Run],
    points: Mapping[int, np.ndarray],
) -> dict[int, lbfgs.LossAndGradient]:
    """Compute losses and gradients in a single pass. ``points`` maps each requested run's index to its weights."""
    # Each run's accumulator holds the batch count, the loss and the gradient, in that order.
    *split_indices, n_sums = np.cumsum([2 + len(point) for point in points.values()])

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_sums)
        sums_by_run = dict(zip(points, np.split(totals, split_indices), strict=True))
        for x, labels, batch_sizes in _unpack_blocks(batches):
            for run_idx, sums in sums_by_run.items():
                if batch_sizes[run_idx, 0]:
                    _accumulate_gradient(
                        runs[run_idx].layers,
                        points[run_idx],
                        x,
                        labels,
                        1 / batch_sizes[run_idx],
                        sums,
                    )
        yield pa.record_batch({"sums": as_list_array(totals[None])})

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (as_matrix(batch["sums"]).sum(axis=0) for batch in filter(len, batches)),
            np.zeros(n_sums),
        )
        yield pa.record_batch({"sums": as_list_array(totals[None])})

    partial_sums_df = blocks.mapInArrow(aggregate_partition, _SUMS_SCHEMA)
    if n_tasks > MAX_COLLECTED_SUMS:
        partial_sums_df = partial_sums_df.repartition(math.isqrt(n_tasks)).mapInArrow(
            merge_partial_sums, _SUMS_SCHEMA
        )
    totals = np.split(
        as_matrix(partial_sums_df.toArrow()["sums"]).sum(axis=0), split_indices
    )
    return {
        run_idx: (sums[1] / sums[0], sums[2:] / sums[0])
        for run_idx, sums in zip(points, totals, strict=True)
    }


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield features, labels and batch sizes with one column per example, in chunks that fit the CPU cache."""
    for batch in batches:
        for block in batch.to_struct_array():
            labels = np.frombuffer(block["labels"].as_buffer(), np.int8)
            x = np.frombuffer(
                block["features"].as_buffer(), block["dtype"].as_py()
            ).reshape(len(labels), -1)
            batch_sizes = np.frombuffer(
                block["batch_sizes"].as_buffer(), np.int32
            ).reshape(-1, len(labels))
            for start in range(0, len(labels), _CHUNK_ROWS):
                row_slice = slice(start, start + _CHUNK_ROWS)
                yield x[row_slice].astype(np.float64).T, labels[row_slice], batch_sizes[
                    :, row_slice
                ]


def _split_weights_by_layer(
    layers: Sequence[int], weights: np.ndarray
) -> list[np.ndarray]:
    """Return per-layer views of the weights in MLlib's layout: one row per input, followed by a bias row."""
    ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
    return [
        weights[start:end].reshape(-1, n)
        for (start, end), n in zip(pairwise([0, *ends]), layers[1:], strict=True)
    ]


def _accumulate_gradient(
    layers: Sequence[int],
    weights: np.ndarray,
    x: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Backpropagate cross-entropy loss through the softmax and sigmoid layers, accumulating into ``sums``."""
    matrices = _split_weights_by_layer(layers, weights)
    gradients = _split_weights_by_layer(layers, sums[2:])
    activations = [x]
    with np.errstate(over="ignore"):
        for matrix in matrices[:-1]:
            z = -matrix[:-1].T @ activations[-1]
            z -= matrix[-1:].T
            np.exp(z, out=z)
            z += 1
            activations.append(np.reciprocal(z, out=z))
    logits = matrices[-1][:-1].T @ activations[-1] + matrices[-1][-1:].T
    target_idx = (labels, np.arange(len(labels)))
    logits -= logits.max(axis=0)
    delta = np.exp(logits)
    sum_exp = delta.sum(axis=0)
    sums[:2] += sample_weights.sum(), sample_weights @ (
        np.log(sum_exp) - logits[target_idx]
    )
    delta *= sample_weights / sum_exp
    delta[target_idx] -= sample_weights
    for matrix, gradient, activation in zip(
        matrices[::-1], gradients[::-1], activations[::-1], strict=True
    ):
        gradient[:-1] += activation @ delta.T
        gradient[-1] += delta.sum(axis=1)
        if activation is not x:
            delta = matrix[:-1] @ delta
            delta *= activation
            delta *= np.subtract(1, activation, out=activation)
