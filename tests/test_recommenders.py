"""Test ALS matrix factorisation and downstream queries against optimality conditions, brute force and baselines."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallymill.operators.reports import create_literal_table
from tallymill.plans import ratings_sql, recommenders
from tallymill.recommend import als, clusters, serving
from tallymill.recommend.ratings import parse_valid_ratings, filter_valid_ratings
from tallymill.recommend.splits import RatingSplits
from tallymill.sources.tables import read_table
from tests.brute_force import (
    assert_nearest_centres,
    solve_user_vectors,
    compute_rating_rmse,
    compute_squared_distances,
)
from tests.helpers import assert_same_rows, rows, fetch_sql_rows

FAST_ALS_SETTINGS = als.AlsSettings(rank=3, iterations=2)


def fetch_ratings(data_dir, table="ratings"):
    return fetch_sql_rows(
        data_dir, ratings_sql.RATINGS + f"SELECT user_id, movie_id, rating FROM {table}"
    )


def load_model_vectors(spark, path):
    model = als.FactorModel.load(spark, str(path))
    return dict(model.users.collect()), dict(model.movies.collect())


def assert_user_vectors_optimal(
    ratings, user_vectors, movie_vectors, regularisation=0.1
):
    optimal_vectors = solve_user_vectors(ratings, movie_vectors, regularisation)
    assert user_vectors.keys() == optimal_vectors.keys()
    assert (
        max(
            np.abs(user_vectors[user] - optimal_vectors[user]).max()
            for user in optimal_vectors
        )
        < 0.001
    )


@pytest.mark.parametrize("folder", ["odd_dir", "data_dir"])
def test_als_factors_match_saved_model_and_fit_ratings(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    ratings = fetch_ratings(data_dir)
    actual = recommenders.als_factors(spark, data_dir, str(tmp_path)).collect()
    user_vectors, movie_vectors = load_model_vectors(spark, tmp_path / "model")

    counts = Counter(
        key for user, movie, _ in ratings for key in (("user", user), ("movie", movie))
    )
    vectors = {"user": user_vectors, "movie": movie_vectors}
    assert_same_rows(
        actual,
        [(kind, key, n, vectors[kind][key]) for (kind, key), n in counts.items()],
    )
    assert_user_vectors_optimal(ratings, user_vectors, movie_vectors)
    assert compute_rating_rmse(ratings, user_vectors, movie_vectors) < 0.7 * np.std(
        [rating for _, _, rating in ratings]
    )


def test_hot_keys_span_blocks_and_factors_are_independent_of_core_count(
    spark, use_cores, monkeypatch
):
    monkeypatch.setattr(als, "MIN_RATINGS_PER_BLOCK", 100)
    id_exprs = (
        "if(id % 3 = 0, 7, id % 101) AS user_id",
        "if(id % 5 < 2, -9, id % 53) AS movie_id",
    )
    ratings_df = spark.range(3_000).selectExpr(*id_exprs, "id % 7 / 2 AS rating")
    vectors = []
    for n_cores in (2, 8):
        use_cores(n_cores)
        trainer = als.AlsTrainer(ratings_df)
        model = trainer.fit(FAST_ALS_SETTINGS)
        vectors.append([dict(df.collect()) for df in (model.users, model.movies)])
    for kind, hot_id in (("user", 7), ("movie", -9)):
        blocks = trainer._blocks[kind].rows.collect()
        assert (
            sum(hot_id in block.ids for block in blocks) > 4
            and max(len(block.rating) for block in blocks) < 1_000
        )
    assert_user_vectors_optimal(ratings_df.collect(), *vectors[1])
    for actual, expected in zip(*vectors, strict=True):
        assert actual.keys() == expected.keys() and all(
            actual[key] == pytest.approx(expected[key], abs=1e-3) for key in actual
        )


def test_fit_all_matches_individual_fits(spark, odd_dir):
    splits = RatingSplits.of(
        filter_valid_ratings(read_table(spark, odd_dir, "movie_ratings"))
    )
    fit_specs = [
        (FAST_ALS_SETTINGS, 0),
        (replace(FAST_ALS_SETTINGS, regularisation=0.3, seed=5), 4),
        (replace(FAST_ALS_SETTINGS, rank=2), 4),
    ]
    for (settings, fold), model in (
        als.AlsTrainer(splits.folded).fit_all(fit_specs).items()
    ):
        expected = dict(
            als.AlsTrainer(splits.train(5 - fold)).fit(settings).users.collect()
        )
        assert dict(model.users.collect()) == {
            user: pytest.approx(expected[user], abs=1e-4) for user in expected
        }


def test_factors_remain_correct_after_cache_is_cleared(spark, odd_dir):
    ratings_df = filter_valid_ratings(read_table(spark, odd_dir, "movie_ratings"))
    for users_df, movies_df in als.iterate_als(ratings_df, FAST_ALS_SETTINGS):
        spark.catalog.clearCache()
        vectors = (
            dict(df.select(df.columns[0], "factors").collect())
            for df in (users_df, movies_df)
        )
        assert_user_vectors_optimal(fetch_ratings(odd_dir), *vectors)


def test_reported_loss_matches_loss_recomputed_from_factors(spark, odd_dir):
    ratings_df = filter_valid_ratings(read_table(spark, odd_dir, "movie_ratings"))
    ratings = fetch_ratings(odd_dir)
    expected = []
    for iteration, factor_dfs in enumerate(
        als.iterate_als(ratings_df, FAST_ALS_SETTINGS), start=1
    ):
        user_vectors, movie_vectors = (
            {row[0]: np.array(row.factors) for row in df.collect()} for df in factor_dfs
        )
        rmse = compute_rating_rmse(ratings, user_vectors, movie_vectors)
        l2_penalty = np.mean(
            [
                user_vectors[user] @ user_vectors[user]
                + movie_vectors[movie] @ movie_vectors[movie]
                for user, movie, _ in ratings
            ]
        )
        expected.append(
            (iteration, len(ratings), float(rmse**2 + 0.1 * l2_penalty), rmse)
        )
    assert_same_rows(
        als.als_convergence(ratings_df, FAST_ALS_SETTINGS).collect(), expected
    )


def test_loss_is_non_increasing(spark, data_dir):
    loss_curve = recommenders.als_convergence(spark, data_dir).collect()
    assert [row["round"] for row in loss_curve] == list(range(1, 11))
    assert all(
        current.loss <= previous.loss + 1e-6
        for previous, current in pairwise(loss_curve)
    )
    assert loss_curve[-1].rmse < 0.7 * np.std(
        [rating for _, _, rating in fetch_ratings(data_dir)]
    )


def test_held_out_predictions_beat_movie_mean_baseline(spark, data_dir):
    baseline_sql = ratings_sql.SPLITS + """
        SELECT user_id, movie_id, rating, movie_mean
        FROM tests JOIN training_users USING (split, user_id) JOIN training_movies USING (split, movie_id)
        WHERE split = 1"""
    baseline = fetch_sql_rows(data_dir, baseline_sql)
    predictions = recommenders.als_predict(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in predictions], [row[:3] for row in baseline])
    assert sum((row[2] - row[3]) ** 2 for row in predictions) < sum(
        (row[2] - row[3]) ** 2 for row in baseline
    )


def test_cohort_rmse_beats_global_mean_baseline(spark, data_dir, tmp_path):
    baselines = {
        row[:3]: row[3:]
        for row in fetch_sql_rows(data_dir, ratings_sql.COHORT_BASELINE_ERRORS)
    }
    errors = recommenders.cohort_rmse_cv(spark, data_dir, str(tmp_path)).collect()
    report = {
        row[:2]: row[2:]
        for row in spark.read.parquet(str(tmp_path / "error_report")).collect()
    }
    assert len(errors) == 20 and len(report) == 4
    for split, config, cohort, n_scored, rmse in errors:
        n_expected, baseline = baselines[split, "global_mean", cohort]
        assert n_scored == n_expected and rmse < baseline
        assert report[config, cohort][split - 1] == rmse


def test_best_config_is_refitted_on_all_ratings(spark, odd_dir, tmp_path):
    errors_pdf = recommenders.als_config_selection(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    scorable_counts = {
        row[0]: row[2] for row in fetch_sql_rows(odd_dir, ratings_sql.COLD_START_REPORT)
    }
    best_config = errors_pdf.groupby("config").rmse.mean().idxmin()
    assert (
        len(errors_pdf) == 10
        and (errors_pdf.n_scored == errors_pdf.split.map(scorable_counts)).all()
    )
    assert (errors_pdf.is_best == (errors_pdf.config == best_config)).all()
    vectors = load_model_vectors(spark, tmp_path / "model")
    assert_user_vectors_optimal(
        fetch_ratings(odd_dir), *vectors, als.CONFIGS[best_config].regularisation
    )


def test_recommendations_match_brute_force(spark, odd_dir, tmp_path):
    actual = recommenders.als_top_movies(spark, odd_dir, str(tmp_path)).collect()
    user_vectors, movie_vectors = load_model_vectors(spark, tmp_path / "model")
    rated_pairs = {(user, movie) for user, movie, _ in fetch_ratings(odd_dir)}
    expected = []
    for user, vector in user_vectors.items():
        scores = [
            (-np.multiply(vector, movie_vectors[movie]).sum(), movie)
            for movie in movie_vectors
            if (user, movie) not in rated_pairs
        ]
        expected += [
            (user, rank, movie, -float(score))
            for rank, (score, movie) in enumerate(sorted(scores)[:10], 1)
        ]
    assert_same_rows(actual, expected)


def test_similar_movies_match_brute_force(spark, odd_dir):
    actual = sorted(recommenders.als_similar_movies(spark, odd_dir).collect())
    assert {row.movie_id: row.n_ratings for row in actual} == Counter(
        movie for _, movie, _ in fetch_ratings(odd_dir)
    )
    vectors = [row.factors for row in actual]
    assert max(Counter(map(tuple, vectors)).values()) > 11
    for row, distances in zip(
        actual, compute_squared_distances(vectors, vectors), strict=True
    ):
        movies_by_distance = [
            actual[i].movie_id for i in np.argsort(distances, kind="stable")
        ]
        assert (
            row.neighbours
            == [movie for movie in movies_by_distance if movie != row.movie_id][:10]
        )


def test_adding_new_users_is_idempotent_and_preserves_existing_factors(
    spark, odd_dir, tmp_path, as_if_large
):
    added_users = recommenders.als_new_user_factors(
        spark, odd_dir, str(tmp_path)
    ).collect()
    user_vectors, movie_vectors = load_model_vectors(spark, tmp_path / "model")
    existing_ratings = fetch_ratings(odd_dir)
    existing_users = {user for user, _, _ in existing_ratings}
    new_user_ratings = [
        row
        for row in fetch_ratings(odd_dir, "delivered")
        if row[0] not in existing_users and row[1] in movie_vectors
    ]

    assert_same_rows(
        added_users,
        [
            (user, n, user_vectors[user])
            for user, n in Counter(row[0] for row in new_user_ratings).items()
        ],
    )
    assert_user_vectors_optimal(
        existing_ratings + new_user_ratings, user_vectors, movie_vectors
    )
    incoming_df = parse_valid_ratings(read_table(spark, odd_dir, "rating_lines"))
    assert (
        rows(serving.add_new_users(spark, str(tmp_path / "model"), incoming_df)) == []
    )
    assert load_model_vectors(spark, tmp_path / "model") == (
        user_vectors,
        movie_vectors,
    )


def test_movies_are_assigned_to_nearest_centroid(spark, data_dir):
    actual = recommenders.movie_factor_clusters(spark, data_dir).collect()
    assert {row.movie_id: row.n_ratings for row in actual} == Counter(
        movie for _, movie, _ in fetch_ratings(data_dir)
    )
    assert_nearest_centres([row.factors for row in actual], actual)


def test_cluster_tags_match_saved_assignments(spark, odd_dir, tmp_path):
    actual = recommenders.cluster_tag_report(spark, odd_dir, str(tmp_path)).collect()
    assignments = spark.read.parquet(str(tmp_path / "clusters")).collect()
    training_movies = fetch_sql_rows(
        odd_dir, ratings_sql.SPLITS + "SELECT split, movie_id FROM training_movies"
    )
    assert_same_rows([row[:2] for row in assignments], training_movies)

    members = defaultdict(set)
    for split, movie, cluster in assignments:
        members[split, cluster].add(movie)
    tags = fetch_sql_rows(
        odd_dir, "SELECT movie_id, tag FROM movie_tags WHERE tag IS NOT NULL"
    )
    expected = []
    for split in range(1, 6):
        clusters_by_size = sorted(
            (key for key in members if key[0] == split),
            key=lambda key: (-len(members[key]), key),
        )
        for rank, key in enumerate(clusters_by_size[:2], start=1):
            tag_counts = sorted(
                Counter(tag for movie, tag in tags if movie in members[key]).items()
            )
            for side, agg_fn in (("top", max), ("bottom", min)):
                tag_and_count = agg_fn(
                    tag_counts, key=lambda item: item[1], default=(None, 0)
                )
                expected.append((split, rank, side, len(members[key]), *tag_and_count))
    assert_same_rows(actual, expected)
    report = {
        row[:2]: row[2:]
        for row in spark.read.parquet(str(tmp_path / "tag_report")).collect()
    }
    assert all(
        report[row.cluster_rank, row.side][row.split - 1] == row.tag for row in actual
    )


def test_stability_of_relabelled_and_changed_clusters(spark):
    labels = {
        1: [0, 0, 0, 1, 1, 1, 2, 2],
        2: [5, 5, 5, 0, 0, 0, 1, 1, 1],
        3: [0, 0, 1, 1, 1, 1, 1, 1],
    }
    assignments = [
        (split, movie, cluster)
        for split in labels
        for movie, cluster in enumerate(labels[split])
    ]
    assignments_df = create_literal_table(
        spark, assignments, "split int, movie_id bigint, cluster int"
    )
    actual = {
        row[:3]: row[3:]
        for row in clusters.cluster_stability(assignments_df, range(1, 4)).collect()
    }

    pairs = list(combinations(range(8), 2))
    cluster_pairs_a, cluster_pairs_b = (
        {(i, j) for i, j in pairs if labels[split][i] == labels[split][j]}
        for split in (1, 3)
    )
    chance_overlap = len(cluster_pairs_a) * len(cluster_pairs_b) / len(pairs)
    adjusted_rand = (len(cluster_pairs_a & cluster_pairs_b) - chance_overlap) / (
        (len(cluster_pairs_a) + len(cluster_pairs_b)) / 2 - chance_overlap
    )
    assert len(actual) == 9
    assert actual[1, 2, 0] == (5, 3, 3, 3, 1.0, True, 1.0) and actual[1, 2, 2] == (
        1,
        2,
        2,
        2,
        1.0,
        True,
        1.0,
    )
    assert actual[1, 3, 1] == (1, 3, 6, 3, 0.5, True, pytest.approx(adjusted_rand))
    assert actual[1, 3, 2] == (1, 2, 6, 2, 1 / 3, False, pytest.approx(adjusted_rand))


def test_cluster_agreement_across_splits_exceeds_chance(spark, data_dir):
    actual = recommenders.cluster_stability(spark, data_dir).collect()
    assert len(actual) == 100 and min(row.adjusted_rand for row in actual) > 0.2


def test_stronger_regularisation_increases_training_error(spark, odd_dir):
    (_, n_weak_reg, weak_reg_error), (_, n_strong_reg, strong_reg_error) = rows(
        recommenders.als_training_errors(spark, odd_dir)
    )
    assert (
        n_weak_reg == n_strong_reg == len(fetch_ratings(odd_dir))
        and weak_reg_error < strong_reg_error
    )


def test_movie_factors_cover_all_rated_movies_with_low_rmse(spark, odd_dir):
    movie_vectors = dict(recommenders.als_movie_factors(spark, odd_dir).collect())
    ratings = fetch_ratings(odd_dir)
    assert movie_vectors.keys() == {movie for _, movie, _ in ratings}
    assert (
        compute_rating_rmse(
            ratings, solve_user_vectors(ratings, movie_vectors), movie_vectors
        )
        < 0.5
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (recommenders.recommendation_job, 5),
        (recommenders.cohort_rmse_cv, 20),
        (recommenders.als_config_selection, 10),
        (recommenders.als_convergence, 10),
        (recommenders.als_top_movies, 0),
        (recommenders.als_similar_movies, 0),
        (recommenders.als_new_user_factors, 0),
        (recommenders.cluster_stability, 0),
    ],
)
def test_queries_handle_empty_ratings(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
