"""Summarise fitted classifiers as small DataFrames. A model of None means there were no training rows."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession

from tallymill.classify.models import Model
from tallymill.operators.reports import create_literal_table

# Parameters for training a logistic regression to convergence.
CONVERGENCE_PARAMS = {"rounds": 1000, "tolerance": 1e-8}


def logistic_weights(
    spark: SparkSession, model: LogisticRegressionModel | None, columns: Sequence[str]
) -> DataFrame:
    """Return term and weight for the intercept and each feature, on the original feature scale."""
    terms = ["intercept", *columns]
    weights = (
        [0.0] * len(terms)
        if model is None
        else [model.intercept, *model.coefficients.toArray()]
    )
    return create_literal_table(
        spark, zip(terms, weights, strict=True), "term string, weight double"
    )


def feature_importances(
    spark: SparkSession,
    model: RandomForestClassificationModel | None,
    columns: Sequence[str],
) -> DataFrame:
    """Return the random forest's normalised impurity-based feature importances."""
    importances = (
        [0.0] * len(columns) if model is None else model.featureImportances.toArray()
    )
    return create_literal_table(
        spark,
        zip(columns, importances, strict=True),
        "feature string, importance double",
    )


def training_losses(spark: SparkSession, model: Model | None) -> DataFrame:
    """Return the loss history of a logistic regression or perceptron. Iteration 0 is the initial loss."""
    losses = getattr(model, "training_losses", [])
    if model is not None and not losses:
        losses = (
            model.summary() if callable(model.summary) else model.summary
        ).objectiveHistory
    return create_literal_table(spark, enumerate(losses), "iteration int, loss double")


def model_parameters(spark: SparkSession, model: Model | None) -> DataFrame:
    """Return all of the model's MLlib parameters as strings, including defaults."""
    param_map = {} if model is None else model.extractParamMap()
    rows = sorted((param.name, str(value)) for param, value in param_map.items())
    return create_literal_table(spark, rows, "parameter string, value string")
