"""Brute-force NumPy reference implementations of the library's Spark algorithms."""

from collections import defaultdict

import numpy as np


def compute_squared_distances(vectors, centroids):
    return ((np.array(vectors)[:, None, :] - np.array(centroids)[None, :, :]) ** 2).sum(
        axis=2
    )


def run_kmeans(points, iterations):
    """Run k-means on (id, vector, group), initialised from group means. Return (id, cluster, squared distance)."""
    cluster_ids = sorted({group for _, _, group in points if group is not None})
    if not cluster_ids:
        return []
    vectors = np.array([vector for _, vector, _ in points])
    centroids = [
        vectors[[group == cluster_id for _, _, group in points]].mean(axis=0)
        for cluster_id in cluster_ids
    ]
    for _ in range(iterations):
        labels = compute_squared_distances(vectors, centroids).argmin(axis=1)
        centroids = [
            vectors[labels == i].mean(axis=0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    distances = compute_squared_distances(vectors, centroids)
    return [
        (key, cluster_ids[row.argmin()], float(row.min()))
        for (key, _, _), row in zip(points, distances, strict=True)
    ]


def assert_nearest_centres(vectors, assignments):
    """Assert that there are ten near-converged clusters and each vector is assigned to its nearest centroid."""
    vectors, clusters = np.array(vectors), np.array(
        [row.cluster for row in assignments]
    )
    centroids = dict(sorted({(row.cluster, tuple(row.centre)) for row in assignments}))
    assert list(centroids) == list(range(10)) and all(
        tuple(row.centre) == centroids[row.cluster] for row in assignments
    )
    distances = compute_squared_distances(vectors, list(centroids.values()))
    assigned_distances = distances[np.arange(len(vectors)), clusters]
    assert (np.sqrt(assigned_distances) <= np.sqrt(distances.min(axis=1)) + 1e-5).all()
    updated_sse = sum(
        ((vectors[clusters == c] - vectors[clusters == c].mean(axis=0)) ** 2).sum()
        for c in centroids
    )
    assert updated_sse > 0.97 * assigned_distances.sum()


def solve_user_vectors(ratings, movie_vectors, regularisation=0.1):
    """Solve for user vectors by ridge regression on (user, movie, rating), skipping movies without a vector."""
    by_user = defaultdict(list)
    for user, movie, rating in ratings:
        if movie in movie_vectors:
            by_user[user].append((movie_vectors[movie], rating))
    user_vectors = {}
    for user, samples in by_user.items():
        x, y = (np.array(values) for values in zip(*samples, strict=True))
        user_vectors[user] = np.linalg.solve(
            x.T @ x + regularisation * len(x) * np.eye(x.shape[1]), x.T @ y
        )
    return user_vectors


def compute_rating_rmse(ratings, user_vectors, movie_vectors):
    errors = [
        rating - np.dot(user_vectors[user], movie_vectors[movie])
        for user, movie, rating in ratings
    ]
    return float(np.sqrt(np.mean(np.square(errors))))
