"""Test that results are unchanged when executors are lost along with their cached blocks and shuffle files."""

import pytest

from tallymill.plans import (
    classifiers,
    classifiers_sql,
    ratings,
    ratings_sql,
    recommenders,
)
from tests.helpers import assert_matches_sql, rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ratings.cohort_test_ratings, ratings_sql.COHORT_TEST_RATINGS),
        (ratings.bias_baseline, ratings_sql.BIAS_BASELINE),
        (classifiers.roc_curve, classifiers_sql.ROC_CURVE),
    ],
    ids=["ranks and salted joins", "iterations", "running totals"],
)
def test_exact_results_are_unchanged_by_executor_loss(
    spark, odd_dir, as_if_large, lose_executors, query, sql
):
    lose_executors()
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_als_factors_are_unchanged_by_executor_loss(spark, odd_dir, lose_executors):
    expected = rows(recommenders.als_factors(spark, odd_dir))
    lose_executors()
    assert rows(recommenders.als_factors(spark, odd_dir)) == expected
