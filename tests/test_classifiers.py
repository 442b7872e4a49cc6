"""Test classifiers and hyperparameter tuning against held-out accuracy, NumPy and MLlib's cross-validation."""

import random
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from tallymill.classify import features, models
from tallymill.classify.models import (
    FOREST,
    LOGISTIC,
    PERCEPTRON,
    TrainingSet,
    repartition_deterministically,
    score_rows,
)
from tallymill.operators.metrics import accuracy
from tallymill.operators.reports import create_literal_table
from tallymill.operators.sampling import assign_folds
from tallymill.plans import classifiers, classifiers_sql, ingest_sql, streams
from tallymill.sources.tables import read_table
from tests import made_up_tables
from tests.helpers import assert_same_rows, rows, fetch_sql_rows


def fetch_usable_rows(data_dir, dataset, columns="row_id, label"):
    return fetch_sql_rows(
        data_dir,
        classifiers_sql.CHALLENGES
        + f"SELECT {columns} FROM usable WHERE dataset = '{dataset}'",
    )


def count_sampled_rows(data_dir, dataset):
    sampled_keys = {
        row[:2] for row in fetch_sql_rows(data_dir, classifiers_sql.SAMPLED_ROWS)
    }
    return sum(
        (dataset, row_id) in sampled_keys
        for row_id, _ in fetch_usable_rows(data_dir, dataset)
    )


@pytest.fixture(scope="module")
def noisy(spark):
    """Return examples with 8 features of 6 values each, and a noisy label derived from three of the features."""
    rng = random.Random(11)
    vectors = [[float(rng.randrange(6)) for _ in range(8)] for _ in range(450)]
    examples = [
        (i, x, int(x[0] + x[1] - x[2] + rng.gauss(0, 2) > 2.5))
        for i, x in enumerate(vectors)
    ]
    return create_literal_table(
        spark, examples, "row_id bigint, features array<double>, label int"
    ).coalesce(1)


@pytest.mark.parametrize(
    ("query", "least_accuracy"),
    [
        (classifiers.logistic_regression_scores, 0.8),
        (classifiers.perceptron_scores, 0.75),
        (classifiers.random_forest_scores, 0.75),
    ],
)
def test_held_out_scores(spark, data_dir, query, least_accuracy):
    scored = query(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in scored], fetch_usable_rows(data_dir, "test"))
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score > 0.5) for row in scored
    )
    assert np.mean([row.prediction == row.label for row in scored]) >= least_accuracy


def test_linear_model_cannot_learn_parity(spark, odd_dir):
    def load_parity_examples(dataset):
        wide_df = read_table(spark, odd_dir, f"challenge_{dataset}")
        return features.examples(wide_df.withColumn("c128", expr("c0 * c1 * c2")))

    model = TrainingSet(load_parity_examples("train")).fit(LOGISTIC)
    assert (
        accuracy(score_rows(model, load_parity_examples("test"))).first().accuracy
        < 0.65
    )


def test_model_with_assembler_matches_preassembled_scores(spark, odd_dir):
    wide_scores = {
        row.row_id: row.score
        for row in classifiers.wide_row_scores(spark, odd_dir).collect()
    }
    assembled = classifiers.logistic_regression_scores(spark, odd_dir).collect()
    assert len(wide_scores) == len(assembled) + 2
    assert [wide_scores[row.row_id] for row in assembled] == pytest.approx(
        [row.score for row in assembled], abs=1e-6
    )


def test_raw_csv_lines_are_scored(spark, data_dir):
    scored = classifiers.delivered_challenge_scores(spark, data_dir).collect()
    assert len(scored) == len(fetch_sql_rows(data_dir, ingest_sql.CHALLENGE_RECORDS))
    assert {(row.file_name,) for row in scored} == set(
        fetch_sql_rows(data_dir, "SELECT file_name FROM challenge_lines")
    )
    assert np.mean([row.prediction == row.label for row in scored]) >= 0.8


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", "data_dir"])
def test_gradient_is_near_zero_at_convergence(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    coefficients = dict(
        classifiers.logistic_regression_weights(spark, data_dir).collect()
    )
    x, y = (
        np.array(values)
        for values in zip(
            *fetch_usable_rows(data_dir, "train", "features, label"), strict=True
        )
    )
    weights = np.array([coefficients[f"c{i}"] for i in range(128)])
    residuals = 1 / (1 + np.exp(-coefficients["intercept"] - x @ weights)) - y
    gradient = x.T @ residuals / len(y) + 0.001 * weights * x.var(axis=0, ddof=1)
    assert len(coefficients) == 129 and not weights[x.var(axis=0) == 0].any()
    assert abs(residuals.mean()) < 1e-5 and np.abs(gradient).max() < 1e-5


@pytest.mark.parametrize(
    "query", [classifiers.logistic_regression_losses, classifiers.perceptron_losses]
)
def test_training_loss_decreases(spark, odd_dir, query):
    losses = [row.loss for row in query(spark, odd_dir).collect()]
    assert len(losses) == 11 and all(
        current < previous for previous, current in pairwise(losses)
    )


def test_forest_importances_rank_informative_features_highest(spark, odd_dir):
    importances = dict(classifiers.random_forest_importances(spark, odd_dir).collect())
    assert set(sorted(importances, key=importances.get)[-3:]) == {"c0", "c1", "c2"}


@pytest.mark.parametrize(
    "family", [LOGISTIC, PERCEPTRON, FOREST], ids=lambda family: family.name
)
def test_fits_single_class_training_set(noisy, family):
    model = TrainingSet(noisy.where("label = 0")).fit(family)
    assert {row.prediction for row in score_rows(model, noisy).collect()} == {0}


def test_rows_are_not_scored_without_a_model(spark, noisy, caplog, tmp_path):
    model = TrainingSet(noisy.where("label = 2")).fit(LOGISTIC)
    with pytest.raises(Exception, match="There are rows to score"):
        score_rows(model, noisy).collect()
    assert "no usable training rows" in caplog.text
    data_dir = made_up_tables.write_folder(
        tmp_path, made_up_tables.generate_edge_case_tables() | {"challenge_train": []}
    )
    assert {
        row[-2:]
        for row in classifiers.delivered_challenge_scores(spark, data_dir).collect()
    } == {(None, None)}
    with pytest.raises(Exception, match="There are rows to score"):
        streams.stream_classifier_scores(spark, data_dir)


@pytest.mark.parametrize("family", [PERCEPTRON, FOREST], ids=lambda family: family.name)
def test_models_are_independent_of_parallelism(noisy, use_cores, monkeypatch, family):
    monkeypatch.setattr(models, "MIN_ROWS_PER_TASK", 150)
    scores = []
    for n_cores in (2, 4):
        use_cores(n_cores)
        model = TrainingSet(noisy.repartition(n_cores)).fit(family)
        scores.append([row.score for row in score_rows(model, noisy).collect()])
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_duplicate_rows_are_spread_across_partitions(spark):
    examples = spark.range(60_500).selectExpr(
        "'a.csv' AS file_name", "if(id % 2 = 0, 0, id) AS row_id", "1 AS label"
    )
    partitioned_df = repartition_deterministically(examples, 60_500).withColumn(
        "task", spark_partition_id()
    )
    duplicate_counts = dict(
        partitioned_df.groupBy("task").agg(count_if(col("row_id") == 0)).collect()
    ).values()
    assert (
        partitioned_df.count() == 60_500
        and sum(duplicate_counts) == 30_250
        and max(duplicate_counts) < 12_000
    )


@pytest.mark.parametrize(
    ("query", "n_rows", "ending"),
    [
        (classifiers.classification_job, 3, (None, None, 0, 0, None, None)),
        (classifiers.classifier_comparison, 3, (0, 0, None, None, None)),
        (classifiers.logistic_regression_weights, 129, (0.0,)),
        (classifiers.random_forest_importances, 128, (0.0,)),
        (classifiers.perceptron_scores, 0, ()),
        (classifiers.perceptron_losses, 0, ()),
        (classifiers.wide_row_scores, 0, ()),
        (streams.stream_classifier_scores, 20, (None, None)),
    ],
)
def test_handles_null_feature_in_every_row(spark, tmp_path, query, n_rows, ending):
    invalid_rows = [
        [row_id, None, *values[1:]]
        for row_id, *values in made_up_tables.generate_challenges(20, random.Random(0))
    ]
    data_dir = made_up_tables.write_folder(
        tmp_path, {"challenge_train": invalid_rows, "challenge_test": invalid_rows}
    )
    assert [row[-len(ending) :] for row in query(spark, data_dir).collect()] == [
        ending
    ] * n_rows


@pytest.mark.parametrize(
    ("query", "family", "model_type", "parameter", "mllib_name"),
    [
        (
            classifiers.grid_search_logistic,
            LOGISTIC,
            LogisticRegressionModel,
            "penalty",
            "regParam",
        ),
        (
            classifiers.grid_search_perceptron,
            PERCEPTRON,
            MultilayerPerceptronClassificationModel,
            "rounds",
            "maxIter",
        ),
        (
            classifiers.grid_search_forest,
            FOREST,
            RandomForestClassificationModel,
            "depth",
            "maxDepth",
        ),
    ],
    ids=["logistic", "perceptron", "forest"],
)
def test_full_grid_search_saves_best_model(
    spark, data_dir, tmp_path, query, family, model_type, parameter, mllib_name
):
    results = query(spark, data_dir, str(tmp_path)).collect()
    n_rows = count_sampled_rows(data_dir, "train")
    assert [row[:5] for row in results] == [
        (i, *point.values(), n_rows) for i, point in enumerate(family.points(), 1)
    ]
    best = max(results, key=lambda row: row.cv_f1)
    assert (
        len(results) == 27
        and [row for row in results if row.is_best] == [best]
        and best.cv_f1 > 0.7
    )
    assert (
        model_type.load(str(tmp_path / "best_model")).getOrDefault(mllib_name)
        == best[parameter]
    )


def test_grid_search_reports_agree_on_best_params(spark, data_dir):
    family = replace(LOGISTIC, grid={"penalty": (100.0, 0.01), "rounds": (3,)})
    fold_scores = classifiers.grid_fold_scores(spark, data_dir, family).toPandas()
    assert (
        len(fold_scores) == 6
        and fold_scores.groupby("params").f1.mean().idxmax() == "0.01,3"
    )
    assert (
        dict(classifiers.best_model_parameters(spark, data_dir, family).collect())[
            "regParam"
        ]
        == "0.01"
    )
    metrics = classifiers.tuned_model_metrics(spark, data_dir, family).first()
    assert (metrics.params, metrics.n_train) == (
        "0.01,3",
        len(fetch_usable_rows(data_dir, "train")),
    ) and metrics.accuracy > 0.8


def test_comparison_applies_params_and_matches_brute_force_metrics(
    spark, odd_dir, tmp_path
):
    results = classifiers.classifier_comparison(
        spark, odd_dir, str(tmp_path), {"forest": {"depth": 0}}
    ).collect()
    report = {row.model: row for row in results}
    assert (
        len(report)
        == spark.read.parquet(str(tmp_path / "comparison_report")).count()
        == 3
    )
    assert (report["forest"].auc, report["forest"].auc_score) == (0.5, 0.5)

    scored = classifiers.logistic_regression_scores(spark, odd_dir).toPandas()
    positives, negatives = (
        scored.score[scored.label == label].to_numpy() for label in (1, 0)
    )
    expected = (
        len(fetch_usable_rows(odd_dir, "train")),
        len(scored),
        (scored.label == scored.prediction).mean(),
        ((positives > 0.5).mean() + (negatives <= 0.5).mean()) / 2,
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2,
    )
    assert report["logistic"][1:] == pytest.approx(expected)


def test_feature_assembly_logs_dropped_row_count(spark, odd_dir, caplog):
    classifiers.assemble_features(spark, odd_dir)
    assert "3 rows were left out" in caplog.text
