"""Queries that train recommenders on ``movie_ratings`` or cluster vectors.

Queries use ALS with the default ``AlsSettings`` unless they compare two configs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.functions.numbers import is_finite_vector
from tallymill.jobs.recommendation import run_recommendation
from tallymill.operators import kmeans
from tallymill.operators.execution import new_checkpoint_path, materialise
from tallymill.operators.metrics import rmse
from tallymill.operators.reports import union_all
from tallymill.recommend import als, clusters, evaluation, serving
from tallymill.recommend.ratings import (
    ENTITY_TYPES,
    RATING_KEY,
    parse_valid_ratings,
    filter_valid_ratings,
)
from tallymill.recommend.splits import RatingSplits
from tallymill.recommend.tags import count_tag_uses
from tallymill.sources.outputs import publish
from tallymill.sources.tables import read_table, table_path

EMBEDDING_SIZE = 64


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(read_table(spark, data_dir, "movie_ratings")).select(
        *RATING_KEY, "rating"
    )


def _load_splits(spark: SparkSession, data_dir: str) -> RatingSplits:
    return RatingSplits.of(_read_ratings(spark, data_dir)).materialised()


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"), EMBEDDING_SIZE)
    )


def recommendation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full recommendation job and return one row of errors and cluster tags per split."""
    input_paths = table_path(data_dir, "movie_ratings"), table_path(
        data_dir, "movie_tags"
    )
    return run_recommendation(
        spark, *input_paths, output or new_checkpoint_path(spark, "recommendation")
    ).summary()


def cohort_rmse_cv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate both configs for the most and least active users, and write the RMSE report."""
    splits = _load_splits(spark, data_dir)
    errors = evaluation.cohort_rmse_cv(splits)
    output = output or new_checkpoint_path(spark, "cohort_errors")
    publish(evaluation.rmse_report(errors, splits.numbers), f"{output}/error_report")
    return errors


def als_config_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate both configs across all users, then refit the best on all ratings and save the model."""
    errors, model = evaluation.select_config(_load_splits(spark, data_dir))
    model.save(f"{output or new_checkpoint_path(spark, 'recommender')}/model")
    return errors


def als_training_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both configs on all ratings and return the training RMSE of each."""
    ratings = _read_ratings(spark, data_dir)
    models = als.AlsTrainer(ratings).fit_all(
        [(settings, None) for settings in als.CONFIGS.values()]
    )
    return union_all(
        rmse(models[settings, None].predict(ratings)).select(
            lit(config).alias("config"), "n_scored", "rmse"
        )
        for config, settings in als.CONFIGS.items()
    )


def als_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss per iteration to check whether ALS converges within ten iterations."""
    return als.als_convergence(_read_ratings(spark, data_dir))


def als_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit ALS on all ratings, save the model and return the user and movie latent factors."""
    trainer = als.AlsTrainer(_read_ratings(spark, data_dir))
    model = trainer.fit().save(
        f"{output or new_checkpoint_path(spark, 'recommender')}/model"
    )
    return union_all(
        factors.join(trainer.counts(entity_type), f"{entity_type}_id").selectExpr(
            f"'{entity_type}' AS kind",
            f"{entity_type}_id AS id",
            "n_ratings",
            "factors",
        )
        for entity_type, factors in zip(
            ENTITY_TYPES, (model.users, model.movies), strict=True
        )
    )


def als_movie_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latent factors of each rated movie."""
    return als.AlsTrainer(_read_ratings(spark, data_dir)).fit().movies


def als_predict(spark: SparkSession, data_dir: str, split: int = 1) -> DataFrame:
    """Fit ALS on a split's training set and predict its test ratings, excluding cold-start users and movies."""
    splits = _load_splits(spark, data_dir)
    return (
        als.AlsTrainer(splits.train(split))
        .fit()
        .predict(splits.test(split).drop("fold"))
    )


def als_top_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend the top ten movies each user has not rated, and write the model and recommendations."""
    output = output or new_checkpoint_path(spark, "recommender")
    ratings = _read_ratings(spark, data_dir)
    model = als.AlsTrainer(ratings).fit().save(f"{output}/model")
    return publish(
        serving.recommend_top_movies(model, ratings), f"{output}/recommendations"
    )


def als_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours in the ALS latent space."""
    trainer = als.AlsTrainer(_read_ratings(spark, data_dir))
    return trainer.counts("movie").join(
        serving.find_similar_movies(trainer.fit()), "movie_id"
    )


def als_new_user_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an ALS model, then fold in new users from the incoming rating files."""
    model_path = f"{output or new_checkpoint_path(spark, 'recommender')}/model"
    als.AlsTrainer(_read_ratings(spark, data_dir)).fit().save(model_path)
    return serving.add_new_users(
        spark,
        model_path,
        parse_valid_ratings(read_table(spark, data_dir, "rating_lines")),
    )


def movie_factor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all rated movies into ten clusters by their ALS latent factors."""
    trainer = als.AlsTrainer(_read_ratings(spark, data_dir))
    return trainer.counts("movie").join(
        clusters.cluster_movie_factors(trainer.fit()), "movie_id"
    )


def cluster_tag_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster movie factors per split, then write the assignments and a tag report for the two largest clusters."""
    output = output or new_checkpoint_path(spark, "movie_clusters")
    splits = _load_splits(spark, data_dir)
    assignments = publish(
        clusters.cluster_movies_per_split(splits), f"{output}/clusters"
    )
    tag_counts = count_tag_uses(read_table(spark, data_dir, "movie_tags"))
    extremes = materialise(
        clusters.cluster_tag_extremes(assignments, tag_counts, by=["split"])
    )
    publish(clusters.tag_report(extremes, splits.numbers), f"{output}/tag_report")
    return extremes.drop("cluster")


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match movie clusters across the five splits and measure agreement to check that their tags are reliable."""
    splits = _load_splits(spark, data_dir)
    return clusters.cluster_stability(
        clusters.cluster_movies_per_split(splits), splits.numbers
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=10) on the valid vectors in ``embeddings`` and assign each to its nearest centroid."""
    vectors = materialise(_read_embeddings(spark, data_dir).drop("label"))
    return kmeans.kmeans_assign(vectors, "embedding").drop("embedding")


def kmeans_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the clusters defined by the labels in ``embeddings`` with k-means, keeping the labels as cluster IDs."""
    return kmeans.kmeans_refine(_read_embeddings(spark, data_dir), EMBEDDING_SIZE)
