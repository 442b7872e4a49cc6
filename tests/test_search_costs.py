"""Test that top-k similarity search limits shuffle volume while still returning exact results."""

import numpy as np
import pytest

from tallymill.operators import neighbours
from tallymill.recommend import als, serving
from tests.helpers import rows, get_shuffle_write_bytes


def make_vector_df(spark, vectors, id_col):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), f"{id_col} bigint, factors array<float>"
    )


def make_model_without_near_matches(spark, n_users, n_movies):
    """Build a model from random unit vectors, so the search can prune almost no blocks."""
    vectors = np.random.default_rng(1).normal(size=(n_users + n_movies, 10))
    user_vectors, movie_vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1)[:, None], [n_users]
    )
    factor_dfs = make_vector_df(spark, user_vectors, "user_id"), make_vector_df(
        spark, movie_vectors, "movie_id"
    )
    return als.FactorModel(
        *factor_dfs, als.AlsSettings(), {"user": n_users, "movie": n_movies}
    )


@pytest.mark.parametrize(
    "similarity",
    [neighbours.DotProduct(), neighbours.NegativeSquaredDistance()],
    ids=["product", "distance"],
)
def test_top_k_over_broadcast_blocks_is_exact(spark, monkeypatch, similarity):
    monkeypatch.setattr(neighbours, "ITEMS_PER_BLOCK", 10)
    rng = np.random.default_rng(1)
    queries, items = (
        rng.integers(-2, 3, size=(count, 2)).astype(float) for count in (40, 90)
    )
    # Exclude every item for query 0 and all but two for query 1. Item IDs >= 90 do not exist.
    excluded_pairs = (
        [(0, item) for item in range(90)]
        + [(1, item) for item in range(2, 95)]
        + [(2, None), (None, 3)]
    )
    excluded_pairs += map(tuple, rng.integers((2, 0), (40, 95), size=(600, 2)).tolist())
    expected = []
    for query, vector in enumerate(queries):
        scores = similarity.score_pairs(vector, items)
        top_items = [
            item
            for item in np.argsort(-scores, kind="stable").tolist()
            if (query, item) not in excluded_pairs
        ][:5]
        expected += [
            (query, item, scores[item], rank)
            for rank, item in enumerate(top_items, start=1)
        ]
    vector_dfs = make_vector_df(spark, queries, "query"), make_vector_df(
        spark, items, "item"
    )
    matches_df = neighbours.find_top_k_matches(
        *vector_dfs,
        2,
        5,
        similarity,
        spark.createDataFrame(excluded_pairs, "query long, item long"),
    )
    assert sorted(rows(matches_df)) == sorted(expected)


def test_user_vectors_are_not_shuffled_per_movie_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ITEMS_PER_BLOCK", 20)
    model = make_model_without_near_matches(spark, 2_000, 320)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    rated_df = spark.range(2_000).selectExpr("id AS user_id", "id % 320 AS movie_id")
    assert len(serving.recommend_top_movies(model, rated_df).collect()) == 20_000
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < 3 * 2_000 * model.settings.vector_bytes
    )


def test_movie_vectors_are_not_shuffled_per_movie_block(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ITEMS_PER_BLOCK", 250)
    model = make_model_without_near_matches(spark, 1, 2_000)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    actual = sorted(serving.find_similar_movies(model).collect())
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < 12 * 2_000 * model.settings.vector_bytes
    )
    vectors = np.array([row.factors for row in actual])
    for row in actual:
        assert (
            row.neighbours
            == np.argsort(np.square(vectors - row.factors).sum(axis=1))[1:11].tolist()
        )
