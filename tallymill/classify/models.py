"""Hyperparameters, training and scoring for the three MLlib classifier families."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, raise_error, xxhash64

from tallymill.classify.features import feature_columns, filter_valid_rows
from tallymill.classify.networks import supports_joint_training, fit_networks
from tallymill.functions.hashing import DEFAULT_SEED
from tallymill.operators.execution import cached, lazy_once
from tallymill.sources.folders import AtomicDirectory

logger = logging.getLogger(__name__)

Params = Mapping[str, int | float | str]
Model = ProbabilisticClassificationModel

THRESHOLD = 0.5

# Training partitions use the minimum size until the target task count is reached, then grow up to the maximum.
MIN_ROWS_PER_TASK = 10_000
TARGET_NUM_TASKS = 64
MAX_ROWS_PER_TASK = 250_000
_DUPLICATES_PER_CHUNK = 1_000
# Row hash computed before vector conversion, so rows sort identically with array or vector features.
_DIGEST_COL = "_digest"


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type with its hyperparameter grid and default parameters."""

    name: str
    build: Callable[..., ProbabilisticClassifier]
    model_type: type[Model]
    grid: Mapping[str, Sequence]
    defaults: Params

    def estimator(
        self, params: Params, n_features: int, seed: int = DEFAULT_SEED
    ) -> ProbabilisticClassifier:
        """Build the MLlib estimator, using defaults for any missing parameters."""
        return self.build(n_features, seed, **{**self.defaults, **params})

    def points(self) -> list[Params]:
        """Return all parameter combinations in the grid, with the last parameter varying fastest."""
        return [
            dict(zip(self.grid, values, strict=True))
            for values in product(*self.grid.values())
        ]


def _build_logistic_regression(
    n_features: int,
    seed: int,
    penalty: float,
    rounds: int,
    l1_share: float,
    tolerance: float = 1e-6,
) -> LogisticRegression:
    return LogisticRegression(
        regParam=penalty, maxIter=rounds, elasticNetParam=l1_share, tol=tolerance
    )


def _build_perceptron(
    n_features: int,
    seed: int,
    step: float,
    rounds: int,
    hidden: str,
    solver: str = "l-bfgs",
) -> MultilayerPerceptronClassifier:
    layers = [n_features, *map(int, str(hidden).split("-")), 2]
    return MultilayerPerceptronClassifier(
        layers=layers, maxIter=rounds, stepSize=step, solver=solver, seed=seed
    )


def _build_random_forest(
    n_features: int, seed: int, trees: int, bins: int, depth: int
) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=trees, maxBins=bins, maxDepth=depth, seed=seed
    )


# Hyperparameter search grids, and the defaults used without tuning.
LOGISTIC = ModelFamily(
    "logistic",
    _build_logistic_regression,
    LogisticRegressionModel,
    grid={
        "penalty": (0.1, 0.01, 0.001),
        "rounds": (10, 20, 30),
        "l1_share": (0.0, 0.5, 1.0),
    },
    defaults={"penalty": 0.001, "rounds": 10, "l1_share": 0.0},
)
PERCEPTRON = ModelFamily(
    "perceptron",
    _build_perceptron,
    MultilayerPerceptronClassificationModel,
    grid={
        "step": (0.03, 0.3, 0.09),
        "rounds": (10, 15, 20),
        "hidden": ("20-5", "30-10", "15-3"),
    },
    defaults={"step": 0.03, "rounds": 10, "hidden": "30-10"},
)
FOREST = ModelFamily(
    "forest",
    _build_random_forest,
    RandomForestClassificationModel,
    grid={"trees": (20, 30, 40), "bins": (16, 32, 48), "depth": (3, 5, 7)},
    defaults={"trees": 20, "bins": 16, "depth": 7},
)
MODEL_FAMILIES = (LOGISTIC, PERCEPTRON, FOREST)


def to_ml_vectors(examples_df: DataFrame) -> DataFrame:
    """Convert ``features`` to an MLlib vector column if it is not one already."""
    if isinstance(examples_df.schema["features"].dataType, VectorUDT):
        return examples_df
    return examples_df.withColumn("features", array_to_vector("features"))


def compute_num_partitions(n_rows: int) -> int:
    return max(
        1,
        min(math.ceil(n_rows / MIN_ROWS_PER_TASK), TARGET_NUM_TASKS),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def repartition_deterministically(examples_df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition about ``n_rows`` rows and sort within partitions, based only on row values.

    MLlib bootstraps and batches per partition, so this is required for reproducible models across clusters.
    Duplicate lines from files share a row_id, so they are shuffled as chunked counts and expanded afterwards.
    """
    sort_keys = "row_id", (
        _DIGEST_COL
        if _DIGEST_COL in examples_df.columns
        else xxhash64(*examples_df.columns)
    )
    if "file_name" not in examples_df.columns:
        return examples_df.repartition(
            compute_num_partitions(n_rows), "row_id"
        ).sortWithinPartitions(*sort_keys)
    counts_df = examples_df.groupBy(examples_df.columns).count()
    chunks_df = counts_df.selectExpr(
        "*", f"explode(sequence(count, 1, -{_DUPLICATES_PER_CHUNK})) AS n_left"
    )
    partitioned_df = chunks_df.repartition(
        compute_num_partitions(n_rows), "row_id", "n_left"
    ).sortWithinPartitions(*sort_keys)
    expanded_df = partitioned_df.selectExpr(
        "*", f"explode(sequence(1, least(n_left, {_DUPLICATES_PER_CHUNK})))"
    )
    return expanded_df.select(*examples_df.columns)


def vector_size(examples_df: DataFrame) -> int:
    """Return the number of features, or 0 if the DataFrame is empty."""
    first_row = examples_df.select("features").first()
    return 0 if first_row is None else len(first_row.features)


def fit_estimator(
    estimator: ProbabilisticClassifier, examples_df: DataFrame, n_rows: int
) -> Model:
    """Fit the estimator on about ``n_rows`` examples with vector features."""
    if supports_joint_training(estimator):
        return fit_networks([(estimator, None)], examples_df, n_rows)[0]
    return estimator.fit(examples_df)


class TrainingSet:
    """Training examples, cached during each fit. Use ``with cached(training.examples)`` to cache across fits.

    Features are stored as vectors, since MLlib scans them repeatedly and conversion costs more than a scan.
    ``n_rows`` determines the partition count. The row count before cleaning is sufficient and avoids an extra pass.
    """

    def __init__(self, examples_df: DataFrame, n_rows: int | None = None):
        partitioned_df = repartition_deterministically(
            examples_df, examples_df.count() if n_rows is None else n_rows
        )
        self.examples = to_ml_vectors(
            partitioned_df.withColumn(_DIGEST_COL, xxhash64(*examples_df.columns))
        )
        self.count = lazy_once(self.examples.count)

    def fit(
        self,
        family: ModelFamily,
        params: Params | None = None,
        seed: int = DEFAULT_SEED,
    ) -> Model | None:
        """Fit a model, or log a warning and return None if the training set is empty."""
        with cached(self.examples):
            if self.count() == 0:
                logger.warning(
                    "No %s model was fitted: there are no usable training rows",
                    family.name,
                )
                return None
            estimator = family.estimator(params or {}, vector_size(self.examples), seed)
            return fit_estimator(estimator, self.examples, self.count())


def save_model(spark: SparkSession, model: Model | None, path: str) -> None:
    """Save a model for its family's ``model_type.load``. Skip it if it is None or was already saved."""
    model_dir = AtomicDirectory(spark, path)
    if model is not None and not model_dir.exists():
        with model_dir.staging() as staging_path:
            model.save(staging_path)


def missing_model_error() -> Column:
    """Return a score expression that raises when evaluated, for use when no model could be fitted."""
    return raise_error(
        "There are rows to score, but no usable training rows to fit a model to."
    ).cast("double")


def score_rows(model: Model | None, examples_df: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score`` (the probability of label 1) and a 0/1 ``prediction``."""
    passthrough_cols = [name for name in examples_df.columns if name != "features"]
    return extract_scores(
        examples_df if model is None else model.transform(to_ml_vectors(examples_df)),
        passthrough_cols,
    )


def extract_scores(
    transformed_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols``, score and prediction from an MLlib classifier's output."""
    score = missing_model_error()
    if "probability" in transformed_df.columns:
        # A model trained without positive examples has no probability for label 1.
        score = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    scored_df = transformed_df.select(*passthrough_cols, score.alias("score"))
    return scored_df.withColumn("prediction", (col("score") > THRESHOLD).cast("int"))


def fit_pipeline(
    wide_df: DataFrame,
    family: ModelFamily,
    params: Params | None = None,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit a VectorAssembler and classifier pipeline that scores wide rows using only MLlib.

    If there are no valid rows, the pipeline contains only the assembler.
    """
    columns = feature_columns(wide_df)
    assembler = VectorAssembler(
        inputCols=columns, outputCol="features", handleInvalid="skip"
    )
    with cached(
        repartition_deterministically(filter_valid_rows(wide_df), wide_df.count())
    ) as train_df:
        classifiers = (
            [family.estimator(params or {}, len(columns), seed)]
            if train_df.count() > 0
            else []
        )
        return Pipeline(stages=[assembler, *classifiers]).fit(train_df)
