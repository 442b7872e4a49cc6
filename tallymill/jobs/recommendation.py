"""Cross-validate recommenders for the most and least active users, and describe their movie clusters."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product
from operator import call
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tallymill.functions.hashing import DEFAULT_SEED
from tallymill.operators.columns import filter_without_pushdown
from tallymill.operators.execution import materialise, run_concurrently
from tallymill.operators.kmeans import N_CLUSTERS
from tallymill.operators.reports import create_literal_table
from tallymill.recommend import clusters, evaluation
from tallymill.recommend.als import CONFIGS, AlsSettings, AlsTrainer
from tallymill.recommend.ratings import is_valid_rating
from tallymill.recommend.splits import COHORT_FRACTION, COHORTS, N_FOLDS, RatingSplits
from tallymill.recommend.tags import count_tag_uses
from tallymill.sources.inputs import load_ratings, load_tags
from tallymill.sources.outputs import JobOutput


@dataclass(frozen=True)
class RecommendationSettings:
    """Settings for the recommendation job. Clustering uses the item factors from the first config."""

    configs: Mapping[str, AlsSettings] = field(default_factory=CONFIGS.copy)
    n_folds: int = N_FOLDS
    cohort_fraction: float = COHORT_FRACTION
    n_clusters: int = N_CLUSTERS
    n_largest: int = clusters.N_LARGEST
    seed: int = DEFAULT_SEED


class RecommenderReports(NamedTuple):
    errors: DataFrame
    tags: DataFrame
    settings: RecommendationSettings

    def summary(self) -> DataFrame:
        """Return one row per split with its cohort sizes, RMSE per config and cohort, and cluster tags."""
        size_columns = [
            _pivot_value("n_scored", cohort=cohort).alias(f"n_{cohort}")
            for cohort in COHORTS
        ]
        rmse_columns = [
            _pivot_value("rmse", config=config, cohort=cohort).alias(
                f"rmse_{config}_{cohort}"
            )
            for config in self.settings.configs
            for cohort in COHORTS
        ]
        tag_columns = [
            _pivot_value("tag", cluster_rank=rank, side=side).alias(
                f"{side}_tag_{rank}"
            )
            for rank in range(1, self.settings.n_largest + 1)
            for side in clusters.SIDES
        ]
        combined = self.errors.unionByName(self.tags, allowMissingColumns=True)
        return combined.groupBy("split").agg(*size_columns, *rmse_columns, *tag_columns)


def _pivot_value(column: str, **filters: object) -> Column:
    """Return the maximum of ``column`` over the rows in a group that match all equality filters."""
    matches = struct(*filters) == struct(
        *[lit(value).alias(key) for key, value in filters.items()]
    )
    return F.max(when(matches, col(column)))


def run_recommendation(
    spark: SparkSession,
    ratings_path: str,
    tags_path: str,
    output: str,
    settings: RecommendationSettings = RecommendationSettings(),
) -> RecommenderReports:
    """Write ``error_report``, ``tag_report``, ``cluster_tags`` and ``row_counts`` to the output directory.

    Each input is a Parquet table or CSV files with headers. Invalid ratings are counted and filtered out. A
    split's errors and clusters come from the same models and are written together under ``splits/`` when the
    split finishes, so a restart fits only the missing splits.
    """
    raw_ratings = load_ratings(spark, ratings_path)
    tags = load_tags(spark, tags_path)
    job_output = JobOutput(spark, output, [ratings_path, tags_path], settings)
    count_columns = count("*").alias("n_rows"), count_if(~is_valid_rating()).alias(
        "n_unusable"
    )
    job_output.table("row_counts", lambda: raw_ratings.agg(*count_columns))

    splits = RatingSplits.of(
        filter_without_pushdown(raw_ratings, is_valid_rating()),
        settings.n_folds,
        settings.seed,
    )
    if missing_splits := [
        split for split in splits.numbers if not job_output.has(f"splits/{split}")
    ]:
        _run_splits(splits.materialised(), missing_splits, settings, job_output)
    errors = job_output.read(
        (f"splits/{split}/errors" for split in splits.numbers),
        evaluation.COHORT_ERRORS_SCHEMA,
    )
    assignments = job_output.read(
        (f"splits/{split}/clusters" for split in splits.numbers),
        clusters.SPLIT_CLUSTERS_SCHEMA,
    )

    cluster_tags = job_output.table(
        "cluster_tags",
        lambda: clusters.cluster_tag_extremes(
            assignments, count_tag_uses(tags), settings.n_largest, ["split"]
        ),
    )
    job_output.table(
        "error_report", lambda: evaluation.rmse_report(errors, splits.numbers)
    )
    job_output.table(
        "tag_report", lambda: clusters.tag_report(cluster_tags, splits.numbers)
    )
    return RecommenderReports(errors, cluster_tags, settings)


def _run_splits(
    splits: RatingSplits,
    split_ids: list[int],
    settings: RecommendationSettings,
    job_output: JobOutput,
) -> None:
    spark = splits.folded.sparkSession
    trainer = AlsTrainer(splits.folded)
    fit_specs = list(
        product(settings.configs.values(), map(splits.held_out_fold, split_ids))
    )
    tasks = [
        lambda: trainer.fit_all(fit_specs),
        lambda: materialise(splits.cohort_test_ratings(settings.cohort_fraction)),
    ]
    fitted_models, test_ratings = run_concurrently(spark, call, tasks, trainer.n_tasks)
    models = {
        name: {
            split: fitted_models[config, splits.held_out_fold(split)]
            for split in split_ids
        }
        for name, config in settings.configs.items()
    }
    errors = [
        row
        for name in models
        for row in evaluation.compute_cohort_errors(models[name], test_ratings, name)
    ]

    def run_split(split: int) -> None:
        results = {
            "errors": create_literal_table(
                spark,
                [row for row in errors if row[0] == split],
                evaluation.COHORT_ERRORS_SCHEMA,
            ),
            "clusters": clusters.split_clusters(
                next(iter(models.values()))[split], split, settings.n_clusters
            ),
        }
        job_output.write_together(f"splits/{split}", results)

    run_concurrently(spark, run_split, split_ids, trainer.n_tasks)
