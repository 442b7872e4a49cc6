"""Cross-validation of recommender hyperparameters."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.operators.execution import materialise, run_concurrently
from tallymill.operators.metrics import rmse
from tallymill.operators.reports import create_literal_table, pivot_splits
from tallymill.recommend.als import (
    CONFIGS,
    AlsSettings,
    AlsTrainer,
    FactorModel,
    predict_by,
)
from tallymill.recommend.splits import COHORT_FRACTION, COHORTS, RatingSplits

COHORT_ERRORS_SCHEMA = (
    "split int, config string, cohort string, n_scored bigint, rmse double"
)


def compute_cohort_errors(
    models: Mapping[int, FactorModel], test_ratings: DataFrame, config: str
) -> list[tuple]:
    """Evaluate one config's per-split models on the cohort test ratings, returning ``COHORT_ERRORS_SCHEMA`` rows."""
    predictions = predict_by(models, test_ratings, "split")
    errors = {
        row[:2]: row[2:] for row in rmse(predictions, ["split", "cohort"]).collect()
    }
    keys = product(models, COHORTS)
    return [
        (split, config, cohort, *errors.get((split, cohort), (0, None)))
        for split, cohort in keys
    ]


def cohort_rmse_cv(
    splits: RatingSplits,
    configs: Mapping[str, AlsSettings] = CONFIGS,
    fraction: float = COHORT_FRACTION,
) -> DataFrame:
    """Return n_scored and rmse per split, config and cohort, pooled over the cohort's test ratings.

    Each model is fitted to the full training set. Ratings of movies unseen in training are not scored.
    """
    spark = splits.folded.sparkSession
    trainer = AlsTrainer(splits.folded)
    models = trainer.fit_all(list(product(configs.values(), range(splits.k))))
    test_ratings = materialise(splits.cohort_test_ratings(fraction))

    def evaluate(config: str) -> list[tuple]:
        models_by_split = {
            split: models[configs[config], splits.held_out_fold(split)]
            for split in splits.numbers
        }
        return compute_cohort_errors(models_by_split, test_ratings, config)

    results = run_concurrently(spark, evaluate, configs, trainer.n_tasks)
    return create_literal_table(
        spark, [row for rows in results for row in rows], COHORT_ERRORS_SCHEMA
    )


def rmse_report(errors: DataFrame, splits: range) -> DataFrame:
    """Pivot cohort errors to one row per config and cohort, and one column per split."""
    return pivot_splits(errors, ["config", "cohort"], "rmse", splits)


def select_config(
    splits: RatingSplits, configs: Mapping[str, AlsSettings] = CONFIGS
) -> tuple[DataFrame, FactorModel]:
    """Cross-validate the configs over all users, and fit the best one to all ratings.

    Returns the errors (config, split, n_scored, rmse, is_best) and the model. The best config has the
    lowest mean rmse over the splits that could be scored; ties go to the first. Every config is fitted to the
    full dataset during the cross-validation passes, which is cheaper than refitting the best one separately.
    """
    spark = splits.folded.sparkSession
    trainer = AlsTrainer(splits.folded)
    models = trainer.fit_all(list(product(configs.values(), [*range(splits.k), None])))

    def evaluate(config: str) -> list[tuple]:
        models_by_split = {
            split: models[configs[config], splits.held_out_fold(split)]
            for split in splits.numbers
        }
        predictions = predict_by(models_by_split, splits.all_tests(), "split")
        errors = {row.split: row[1:] for row in rmse(predictions, ["split"]).collect()}
        return [
            (config, split, *errors.get(split, (0, None))) for split in splits.numbers
        ]

    def compute_mean_rmse(config: str) -> float:
        rmse_values = [
            error
            for name, _, _, error in results
            if name == config and error is not None
        ]
        return sum(rmse_values) / len(rmse_values) if rmse_values else float("inf")

    results = [
        row
        for rows in run_concurrently(spark, evaluate, configs, trainer.n_tasks)
        for row in rows
    ]
    best_config = min(configs, key=compute_mean_rmse)
    errors = create_literal_table(
        spark, results, "config string, split int, n_scored bigint, rmse double"
    )
    return (
        errors.withColumn("is_best", col("config") == best_config),
        models[configs[best_config], None],
    )
