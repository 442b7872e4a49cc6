"""Test metrics against manually computed values and MLlib's evaluators."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.sql.functions import col, expr

from tallymill.operators import metrics
from tallymill.operators.reports import create_literal_table


def test_binary_metrics_match_known_values(spark):
    scored_df = create_literal_table(
        spark, [(1, 1), (1, 1), (1, 0), (0, 0)], "label int, prediction int"
    )
    assert tuple(metrics.compute_binary_metrics(scored_df).first()) == pytest.approx(
        (2, 0, 1, 1, 4, 0.75, 23 / 30, 5 / 6)
    )
    assert metrics.area_under_roc(scored_df).first().auc == pytest.approx(5 / 6)


def test_multiclass_metrics_and_rmse_match_mllib(spark):
    rng = random.Random(2)
    pairs = [(float(rng.randrange(3)), float(rng.randrange(1, 4))) for _ in range(200)]
    scored_df = create_literal_table(spark, pairs, "label double, prediction double")
    for metric_fn, metric_name in (
        (metrics.accuracy, "accuracy"),
        (metrics.weighted_f1, "f1"),
    ):
        expected = MulticlassClassificationEvaluator(metricName=metric_name).evaluate(
            scored_df
        )
        assert metric_fn(scored_df).first()[0] == pytest.approx(expected)
    ratings_df = scored_df.withColumnRenamed("label", "rating")
    assert metrics.rmse(ratings_df).first().rmse == pytest.approx(
        RegressionEvaluator().evaluate(scored_df)
    )


def test_auc_across_partitions_matches_mllib(spark, as_if_large):
    rng = random.Random(3)
    pairs = [
        (float(i % 3 == 0), float(rng.randrange(60) + 20 * (i % 3 == 0)))
        for i in range(600)
    ]
    scored_df = create_literal_table(spark, pairs, "label double, score double")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    binarized_df = scored_df.withColumn("score", (col("score") > 40).cast("double"))
    actual = metrics.compute_score_metrics(scored_df, threshold=40).first()
    assert (actual.auc_score, actual.auc) == pytest.approx(
        (evaluator.evaluate(scored_df), evaluator.evaluate(binarized_df))
    )


def test_auc_is_null_for_single_class_input(spark):
    scored_df = create_literal_table(
        spark, [(1, 0.9), (1, 0.2)], "label int, score double"
    )
    actual = metrics.compute_score_metrics(scored_df, 0.5).first()
    assert (actual.accuracy, actual.auc, actual.auc_score) == (0.5, None, None)
    assert tuple(metrics.approx_area_under_roc(scored_df).first()) == (2, 0, None)
    assert {row.fpr for row in metrics.roc_curve(scored_df).collect()} == {None}


@pytest.mark.parametrize(
    "score",
    [
        "hash(id) / 1e9 + label",
        "if(id % 3 = 0, 0, hash(id) % 5 + label)",
        "if(id = 7, 1e300, exp(hash(id) / 1e8 + 9 * label))",
    ],
    ids=["smooth", "a third tied", "far outliers"],
)
def test_approx_auc_is_within_tolerance(spark, score):
    scored_df = (
        spark.range(60_000)
        .selectExpr("id", "int(id % 50 = 0) AS label")
        .withColumn("score", expr(score))
    )
    estimate = metrics.approx_area_under_roc(scored_df).first()
    assert (estimate.n_positive, estimate.n_negative) == (1_200, 58_800)
    assert estimate.auc_score == pytest.approx(
        metrics.area_under_roc(scored_df, "score").first().auc, abs=0.002
    )
