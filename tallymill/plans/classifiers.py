"""Queries over ``challenge_train`` and ``challenge_test``: 128-bit challenges and their one-bit responses.

Models use only valid rows: those with no null features and a response of -1, 0 or 1.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.classify import baselines, comparison, features, inspection, models
from tallymill.classify.models import (
    FOREST,
    LOGISTIC,
    PERCEPTRON,
    ModelFamily,
    Model,
    Params,
    TrainingSet,
)
from tallymill.classify.tuning import Tuner, format_params
from tallymill.jobs.classification import run_classification, run_comparison, run_tuning
from tallymill.operators import metrics, sampling
from tallymill.operators.execution import cached, new_checkpoint_path, run_concurrently
from tallymill.operators.reports import create_literal_table, union_all
from tallymill.sources.outputs import JobOutput, publish
from tallymill.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

DATASETS = ("train", "test")


def _get_dataset_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, f"challenge_{dataset}") for dataset in DATASETS]


def _read_wide_table(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    return read_table(spark, data_dir, f"challenge_{dataset}")


def _read_examples(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    return features.examples(_read_wide_table(spark, data_dir, dataset))


def _union_datasets(
    spark: SparkSession, rows_of: Callable[[str], DataFrame]
) -> DataFrame:
    dataset_dfs = run_concurrently(
        spark,
        lambda name: rows_of(name).select(lit(name).alias("dataset"), "*"),
        DATASETS,
    )
    return union_all(dataset_dfs)


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    wide_df = _read_wide_table(spark, data_dir)
    return TrainingSet(features.examples(wide_df), wide_df.count())


def _fit(
    spark: SparkSession,
    data_dir: str,
    family: ModelFamily,
    params: Params | None = None,
) -> Model:
    return _load_training_set(spark, data_dir).fit(family, params)


def _score_test_set(
    spark: SparkSession, data_dir: str, family: ModelFamily
) -> DataFrame:
    return models.score_rows(
        _fit(spark, data_dir, family), _read_examples(spark, data_dir, "test")
    )


def _score_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline = baselines.LinearBaseline(_read_wide_table(spark, data_dir))
    return _union_datasets(
        spark, lambda name: baseline.score(_read_wide_table(spark, data_dir, name))
    )


def _grid_search(
    spark: SparkSession, data_dir: str, family: ModelFamily, output: str | None
) -> DataFrame:
    output = output or new_checkpoint_path(spark, family.name)
    JobOutput(spark, output, _get_dataset_paths(data_dir)[:1], family.grid)
    tuner = Tuner(_read_examples(spark, data_dir))
    result = tuner.search(family)
    models.save_model(spark, tuner.refit(result), f"{output}/best_model")
    return result.table(spark)


def classification_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the whole classification job and return each model's tuning and final scores in one row."""
    return run_classification(
        spark,
        *_get_dataset_paths(data_dir),
        output or new_checkpoint_path(spark, "classification"),
    ).summary()


def challenge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value distribution, null count and invalid value count of every column in both datasets."""
    return _union_datasets(
        spark,
        lambda name: features.quality_report(_read_wide_table(spark, data_dir, name)),
    )


def labelled_challenges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with its last column renamed to ``label``."""
    wide_df = _read_wide_table(spark, data_dir)
    return wide_df.withColumnsRenamed({wide_df.columns[-1]: "label"})


def recoded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every training row's label with -1 mapped to 0. Error codes and nulls are left unchanged."""
    return features.remap_label(_read_wide_table(spark, data_dir)).select(
        "row_id", "label"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector and label per training row, and log how many rows were dropped for null features."""
    wide_df = _read_wide_table(spark, data_dir)
    logger.warning(
        "%d rows were left out for a null feature", features.count_incomplete(wide_df)
    )
    double_casts = {
        "features": col("features").cast("array<double>"),
        "label": col("label").cast("double"),
    }
    return features.assemble_features(wide_df).withColumns(double_casts)


def sample_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deterministic 10% samples of both datasets with all columns, and return their ids and responses."""
    output_dir = output or new_checkpoint_path(spark, "samples")

    def write_sample(name: str) -> DataFrame:
        sample = publish(
            sampling.sample_rows(_read_wide_table(spark, data_dir, name), ["row_id"]),
            f"{output_dir}/{name}_sample",
        )
        return sample.select("row_id", sample.columns[-1])

    return _union_datasets(spark, write_sample)


def feature_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the features by evaluating each as a single-feature classifier."""
    return baselines.single_feature_metrics(_read_wide_table(spark, data_dir))


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the one-pass linear baseline on both datasets."""
    return metrics.accuracy(_score_baseline(spark, data_dir), ["dataset"])


def baseline_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class-weighted F1 of the one-pass linear baseline on both datasets."""
    return metrics.weighted_f1(_score_baseline(spark, data_dir), ["dataset"])


def baseline_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and weighted F1 of the one-pass linear baseline on both datasets."""
    metrics_df = metrics.compute_binary_metrics(
        _score_baseline(spark, data_dir), ["dataset"]
    )
    return metrics_df.select(
        "dataset", *metrics.CONFUSION_COUNTS, "accuracy", "weighted_f1"
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the one-pass linear baseline, from its hard predictions and from its scores."""
    metrics_df = metrics.compute_score_metrics(
        _score_baseline(spark, data_dir), 0, ["dataset"]
    )
    return metrics_df.selectExpr(
        "dataset", "tp + fn AS n_positive", "fp + tn AS n_negative", "auc", "auc_score"
    )


def approx_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC of the one-pass linear baseline to within 0.002, without sorting its scores."""
    return metrics.approx_area_under_roc(_score_baseline(spark, data_dir), ["dataset"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of the one-pass linear baseline on the test set, for choosing a threshold."""
    return metrics.roc_curve(
        baselines.LinearBaseline(_read_wide_table(spark, data_dir)).score(
            _read_wide_table(spark, data_dir, "test")
        )
    )


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a logistic regression fitted on all training rows."""
    return _score_test_set(spark, data_dir, LOGISTIC)


def perceptron_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a multilayer perceptron (two hidden layers) fitted on all training rows."""
    return _score_test_set(spark, data_dir, PERCEPTRON)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest fitted on all training rows."""
    return _score_test_set(spark, data_dir, FOREST)


def wide_row_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an assembler and a logistic regression as one pipeline, and score every test row with no null features."""
    model = models.fit_pipeline(_read_wide_table(spark, data_dir), LOGISTIC)
    return models.extract_scores(
        model.transform(_read_wide_table(spark, data_dir, "test")), ["row_id"]
    )


def delivered_challenge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid lines of ``challenge_lines`` with a logistic regression; null if no model could be fitted."""
    examples = features.parse_examples(read_table(spark, data_dir, "challenge_lines"))
    if model := _fit(spark, data_dir, LOGISTIC):
        return models.score_rows(model, examples)
    return examples.drop("features").selectExpr(
        "*", "double(NULL) AS score", "int(NULL) AS prediction"
    )


def logistic_regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each challenge bit's coefficient in a logistic regression fitted to convergence."""
    model = _fit(spark, data_dir, LOGISTIC, inspection.CONVERGENCE_PARAMS)
    return inspection.logistic_weights(
        spark, model, features.feature_columns(_read_wide_table(spark, data_dir))
    )


def logistic_regression_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss of a logistic regression after each iteration."""
    return inspection.training_losses(spark, _fit(spark, data_dir, LOGISTIC))


def perceptron_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss of a multilayer perceptron after each iteration."""
    return inspection.training_losses(spark, _fit(spark, data_dir, PERCEPTRON))


def random_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each challenge bit's feature importance in a random forest."""
    feature_cols = features.feature_columns(_read_wide_table(spark, data_dir))
    return inspection.feature_importances(
        spark, _fit(spark, data_dir, FOREST), feature_cols
    )


def grid_search_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 27 logistic regressions on a 10% sample; save the best, refitted on the whole sample."""
    return _grid_search(spark, data_dir, LOGISTIC, output)


def grid_search_perceptron(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 27 multilayer perceptrons on a 10% sample; save the best, refitted on the whole sample."""
    return _grid_search(spark, data_dir, PERCEPTRON, output)


def grid_search_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate 27 random forests on a 10% sample; save the best, refitted on the whole sample."""
    return _grid_search(spark, data_dir, FOREST, output)


def grid_fold_scores(
    spark: SparkSession, data_dir: str, family: ModelFamily = FOREST
) -> DataFrame:
    """Return the validation F1 of every parameter combination in every fold of the sample."""
    return Tuner(_read_examples(spark, data_dir)).search(family).fold_table(spark)


def best_model_parameters(
    spark: SparkSession, data_dir: str, family: ModelFamily = FOREST
) -> DataFrame:
    """Return all MLlib parameters, tuned or not, of the best model from the grid search."""
    tuner = Tuner(_read_examples(spark, data_dir))
    return inspection.model_parameters(spark, tuner.refit(tuner.search(family)))


def tuned_model_metrics(
    spark: SparkSession, data_dir: str, family: ModelFamily = FOREST
) -> DataFrame:
    """Tune one family on the sample, refit the best model on all training rows, and evaluate it on all test rows."""
    training_set = _load_training_set(spark, data_dir)
    with cached(training_set.examples):
        params = Tuner(training_set.examples).search(family).best_params
        result = comparison.evaluate(
            training_set, _read_examples(spark, data_dir, "test"), family, params
        )
    metrics_df = create_literal_table(spark, [result], comparison.EVALUATED).drop(
        "train_seconds", "test_seconds"
    )
    return metrics_df.withColumn("params", lit(format_params(params)))


def tuning_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the hyperparameters of all three families on a 10% sample, and write them for a later full fit."""
    return run_tuning(
        spark,
        *_get_dataset_paths(data_dir),
        output or new_checkpoint_path(spark, "tuning"),
    )


def classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: Mapping[str, Params] | None = None,
) -> DataFrame:
    """Fit all three families with given or default parameters, compare them on the test set, write the report."""
    report = run_comparison(
        spark,
        *_get_dataset_paths(data_dir),
        output or new_checkpoint_path(spark, "comparison"),
        params,
    )
    return report.drop("train_seconds", "test_seconds")
