"""Tests for nearest-neighbour search, k-means and ridge regression against brute-force NumPy implementations."""

import numpy as np
import pytest

from tallymill.operators import kmeans, neighbours
from tallymill.operators.least_squares import fit_ridge_per_key
from tallymill.operators.reports import create_literal_table
from tallymill.plans import recommenders
from tests.brute_force import assert_nearest_centres, run_kmeans
from tests.helpers import assert_same_rows, rows, fetch_sql_rows

COMPLETE_EMBEDDINGS_SQL = """
SELECT * FROM embeddings
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda value: isfinite(value))) = 64
"""


def make_vector_df(spark, vectors):
    return create_literal_table(
        spark,
        [(key, list(vector)) for key, vector in vectors.items()],
        "id bigint, v array<double>",
    )


@pytest.mark.parametrize(
    "items_per_block", [1_000, 20], ids=["one block", "many blocks"]
)
@pytest.mark.parametrize(
    ("similarity", "score"),
    [
        (neighbours.DotProduct(), lambda q, v: q @ v),
        (neighbours.NegativeSquaredDistance(), lambda q, v: -((q - v) ** 2).sum()),
    ],
    ids=["dot product", "closeness"],
)
def test_top_k_matches_are_exact(
    spark, as_if_large, monkeypatch, similarity, score, items_per_block
):
    monkeypatch.setattr(neighbours, "ITEMS_PER_BLOCK", items_per_block)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 15)
    rng = np.random.default_rng(4)
    items = {
        2**40 - 7 * i: rng.normal(size=3) * rng.exponential() if i % 3 else np.ones(3)
        for i in range(150)
    }
    queries = {i: rng.normal(size=3) for i in range(-5, 55)} | {
        70: np.zeros(3),
        71: np.ones(3),
    }
    item_ids = list(items)
    excluded = {
        (query, int(item)) for query in range(20) for item in rng.choice(item_ids, 60)
    }
    excluded |= {(-1, item) for item in item_ids} | {
        (-2, item) for item in item_ids[2:]
    }

    expected = []
    for query, vector in queries.items():
        ranked = sorted(
            (-score(vector, items[item]), item)
            for item in item_ids
            if (query, item) not in excluded
        )
        expected += [
            (query, item, -float(neg_score), rank)
            for rank, (neg_score, item) in enumerate(ranked[:5], start=1)
        ]
    excluded_df = create_literal_table(
        spark,
        sorted(excluded) * 2 + [(0, 12345), (999, item_ids[0])],
        "query bigint, item bigint",
    )
    matches_df = neighbours.find_top_k_matches(
        make_vector_df(spark, queries),
        make_vector_df(spark, items),
        3,
        5,
        similarity,
        excluded_df,
    )
    assert_same_rows(matches_df.collect(), expected)


def test_empty_items_return_no_matches(spark):
    queries_df = make_vector_df(spark, {1: [1.0]})
    items_df = make_vector_df(spark, {})
    assert (
        rows(
            neighbours.find_top_k_matches(
                queries_df, items_df, 1, 3, neighbours.NegativeSquaredDistance()
            )
        )
        == []
    )


@pytest.mark.parametrize("keys_are_split", [False, True])
def test_ridge_per_key(spark, as_if_large, keys_are_split):
    rng = np.random.default_rng(5)
    keys = np.array([2**40] * 200 + [-1] + list(rng.integers(0, 30, 300)))
    x = rng.normal(size=(len(keys), 4))
    y = rng.normal(size=len(keys))
    input_rows = zip(keys.tolist(), x.tolist(), y.tolist(), strict=True)
    input_df = create_literal_table(
        spark, input_rows, "key bigint, x array<double>, y double"
    )
    training_df = (
        input_df
        if keys_are_split
        else input_df.repartition("key").sortWithinPartitions("key")
    )
    solutions = fit_ridge_per_key(training_df, 4, 0.1, keys_are_split).collect()

    assert sorted(row.key for row in solutions) == sorted(set(keys))
    for row in solutions:
        xs, ys = x[keys == row.key], y[keys == row.key]
        w = np.linalg.solve(xs.T @ xs + 0.1 * len(xs) * np.eye(4), xs.T @ ys)
        assert row.n_rows == len(xs) and row.factors == pytest.approx(w, abs=1e-6)
        assert row.squared_error == pytest.approx(((xs @ w - ys) ** 2).sum(), abs=1e-5)
        assert row.squared_norms == pytest.approx(len(xs) * w @ w + (xs**2).sum())


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir", "empty_dir"])
def test_kmeans_refine_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_kmeans(
        fetch_sql_rows(data_dir, COMPLETE_EMBEDDINGS_SQL), iterations=20
    )
    assert_same_rows(recommenders.kmeans_refine(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "max_shipped", [256, 1], ids=["centres shipped", "centres in a table"]
)
def test_kmeans_refine_keeps_empty_cluster_and_breaks_ties_by_cluster_id(
    spark, monkeypatch, max_shipped
):
    monkeypatch.setattr(kmeans, "MAX_SHIPPED_CENTRES", max_shipped)
    labelled_coords = [
        (0, 8),
        (10, 8),
        (1, 3),
        (9, 5),
        (6, None),
        (20, None),
        (30, 1),
        (30, 2),
        (31, None),
    ]
    points = [
        (i, [float(x), 0.0], label) for i, (x, label) in enumerate(labelled_coords)
    ]
    points_df = create_literal_table(
        spark, points, "id bigint, v array<double>, label int"
    )
    assert_same_rows(
        kmeans.kmeans_refine(points_df, 2, iterations=2).collect(),
        run_kmeans(points, iterations=2),
    )


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_kmeans_assigns_each_vector_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = {
        vec_id: vector
        for vec_id, vector, _ in fetch_sql_rows(data_dir, COMPLETE_EMBEDDINGS_SQL)
    }
    assignments = recommenders.kmeans_assign(spark, data_dir).collect()
    assert sorted(row.vec_id for row in assignments) == sorted(vectors)
    assert_nearest_centres([vectors[row.vec_id] for row in assignments], assignments)


def test_fewer_vectors_than_clusters(spark):
    assignments = kmeans.kmeans_assign(
        make_vector_df(spark, {1: [1.0], 2: [1.0], 3: [5.0]}), "v"
    ).collect()
    assert [row.centre for row in assignments] == [[1.0], [1.0], [5.0]]
    assert rows(kmeans.kmeans_assign(make_vector_df(spark, {}), "v")) == []
