"""Test ALS shuffle volume and memory usage, and that optimizing either leaves the factors unchanged."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallymill.operators import arrays, joins
from tallymill.operators.execution import cached
from tallymill.operators.least_squares import (
    compute_loss_terms,
    compute_group_moments,
    solve_ridge,
)
from tallymill.recommend import als, evaluation, sweeps
from tallymill.recommend.splits import RatingSplits
from tests.helpers import assert_same_rows, get_shuffle_write_bytes

FAST_ALS_SETTINGS = als.AlsSettings(rank=3, iterations=2)


def assert_same_vectors(actual, expected):
    for actual_df, expected_df in (
        (actual.users, expected.users),
        (actual.movies, expected.movies),
    ):
        assert dict(actual_df.collect()) == {
            key: pytest.approx(vector, abs=1e-5)
            for key, vector in expected_df.collect()
        }


def test_iteration_shuffles_less_than_user_factor_size(spark, use_cores):
    use_cores(4)
    columns = "id % 10000 AS user_id", "id % 47 AS movie_id", "rand(1) AS rating"
    ratings = spark.range(100_000).selectExpr(*columns)
    shuffle_bytes = []
    for iterations in (1, 2):
        before = get_shuffle_write_bytes(spark)
        als.AlsTrainer(ratings).fit(als.AlsSettings(iterations=iterations))
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - before)
    assert shuffle_bytes[1] - shuffle_bytes[0] < 10_000 * 10 * 4


@pytest.mark.parametrize(("long", "short"), [("user", "movie"), ("movie", "user")])
def test_sweep_and_exchange_strategies_produce_same_factors(
    spark, use_cores, monkeypatch, long, short
):
    use_cores(4)
    monkeypatch.setattr(als, "MIN_RATINGS_PER_BLOCK", 100)
    monkeypatch.setattr(als, "ITERATIONS_PER_CHECKPOINT", 1)
    id_exprs = (
        f"if(id % 3 = 0, 7, id % 1009) AS {long}_id",
        f"if(id % 5 < 2, -9, id % 53) AS {short}_id",
    )
    trainer = als.AlsTrainer(
        spark.range(3_000).selectExpr(
            *id_exprs, "id % 7 / 2 AS rating", "int(id % 53 % 4) AS fold"
        )
    )
    assert trainer._can_sweep(FAST_ALS_SETTINGS)
    sweep_model = trainer.fit(FAST_ALS_SETTINGS, held_out_fold=1)
    monkeypatch.setattr(als, "MAX_SUM_BYTES", 0)
    assert_same_vectors(sweep_model, trainer.fit(FAST_ALS_SETTINGS, held_out_fold=1))


@pytest.mark.parametrize(
    ("max_sum_bytes", "model_bytes"),
    [(2**20, 53 * 88), (0, 101 * 12)],
    ids=["sums", "vectors"],
)
def test_models_per_pass_are_limited_by_memory_budget(
    spark, monkeypatch, max_sum_bytes, model_bytes
):
    columns = (
        "id % 101 AS user_id",
        "id % 53 AS movie_id",
        "id % 7 / 2 AS rating",
        "int(id % 3) AS fold",
    )
    trainer = als.AlsTrainer(spark.range(3_000).selectExpr(*columns))
    fits = [(FAST_ALS_SETTINGS, fold) for fold in range(3)]
    single_pass_models = trainer.fit_all(fits)
    iterate = trainer.iterate
    group_sizes = []
    monkeypatch.setattr(als, "MAX_SUM_BYTES", max_sum_bytes)
    monkeypatch.setattr(als, "SHARED_PASS_BYTES", 2 * model_bytes)
    monkeypatch.setattr(
        trainer,
        "iterate",
        lambda group, **kwargs: group_sizes.append(len(group))
        or iterate(group, **kwargs),
    )
    multi_pass_models = trainer.fit_all(fits)
    assert sorted(group_sizes) == [1, 2]
    for fit in fits:
        assert_same_vectors(multi_pass_models[fit], single_pass_models[fit])


def test_normal_equations_use_less_memory_than_one_vector_per_rating():
    rng = np.random.default_rng(1)
    vectors = rng.random((500, 10))
    indices = rng.integers(500, size=250_000)
    y = rng.random(250_000)
    group_starts = np.unique([0, *rng.integers(250_000, size=3_000)])
    mask = y > 0.2
    tracemalloc.start()
    moments = compute_group_moments(vectors, indices, y, group_starts, mask)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    z = np.column_stack([vectors[indices], y]) * mask[:, None]
    expected = [
        (group.T @ group)[np.triu_indices(11)]
        for group in np.split(z, group_starts[1:])
    ]
    assert peak < z.nbytes / 2
    assert moments[0].sum() == mask.sum() and np.allclose(moments[1:].T, expected)


def test_sweep_task_receives_one_block_per_batch(spark, use_cores, monkeypatch):
    per_model = sweeps._per_model

    def check_batch_size(solver, batches):
        for batch in batches:
            if len(batch) > 1:
                raise MemoryError("Several blocks came in one batch.")
            yield from per_model(solver, [batch])

    use_cores(1)
    monkeypatch.setattr(als, "MAX_RATINGS_PER_BLOCK", 100_000)
    monkeypatch.setattr(sweeps, "_per_model", check_batch_size)
    ratings = spark.range(200_000).selectExpr(
        "id % 1009 AS user_id", "id % 53 AS movie_id", "id % 7 / 2 AS rating"
    )
    assert [
        row.n_ratings
        for row in als.als_convergence(ratings, FAST_ALS_SETTINGS).collect()
    ] == [200_000] * 2


@pytest.mark.parametrize(
    "values",
    [
        [-128, 127],
        [0, 65_535],
        [-1, 65_535],
        [2**31, -(2**63)],
        [0.5, 5.0],
        [0.1],
        [1e300, 1e-300],
        [True, False],
    ],
)
def test_compact_bytes_round_trip_is_lossless(values):
    restored = arrays.from_compact_bytes(arrays.to_compact_bytes(np.array(values)))
    assert restored.tolist() == values and restored.dtype == np.array(values).dtype


def test_cached_blocks_use_under_twelve_bytes_per_rating(spark):
    ratings = spark.range(100_000).selectExpr(
        "id % 1009 AS user_id", "id % 353 AS movie_id", "id % 7 / 2 AS rating"
    )
    with cached(als.AlsTrainer(ratings)._long_blocks) as blocks:
        blocks.count()
        latest_rdd_info = max(
            spark.sparkContext._jsc.sc().getRDDStorageInfo(), key=lambda info: info.id()
        )
        assert 0 < latest_rdd_info.memSize() < 12 * 100_000


@pytest.fixture
def three_splits(spark):
    columns = (
        "id % 101 AS user_id",
        "if(id < 9, -id, id % 23) AS movie_id",
        "id % 7 / 2 AS rating",
    )
    return RatingSplits.of(spark.range(3_000).selectExpr(*columns), k=3)


@pytest.fixture
def broadcast_columns(monkeypatch):
    """Record broadcast columns, with the broadcast limit set to the user factor size of one of ``three_splits``."""
    columns, broadcast = set(), F.broadcast
    monkeypatch.setattr(
        joins, "MAX_BROADCAST_BYTES", 101 * FAST_ALS_SETTINGS.vector_bytes
    )
    monkeypatch.setattr(
        F, "broadcast", lambda df: columns.update(df.columns) or broadcast(df)
    )
    return columns


def test_cohort_scoring_broadcasts_only_factors_within_combined_size_limit(
    three_splits, broadcast_columns
):
    assert all(
        row.n_scored
        for row in evaluation.cohort_rmse_cv(
            three_splits, {"quick": FAST_ALS_SETTINGS}
        ).collect()
    )
    assert (
        "movie_factors" in broadcast_columns and "user_factors" not in broadcast_columns
    )


def test_batched_predictions_match_per_model_predictions(three_splits, request):
    fitted = als.AlsTrainer(three_splits.folded).fit_all(
        [(FAST_ALS_SETTINGS, 0), (FAST_ALS_SETTINGS, 1)]
    )
    models = {fold: model for (_, fold), model in fitted.items()}
    ratings = three_splits.folded
    expected = [
        row
        for fold in models
        for row in models[fold].predict(ratings.filter(ratings.fold == fold)).collect()
    ]
    assert_same_rows(als.predict_by(models, ratings, "fold").collect(), expected)
    request.getfixturevalue("as_if_large")
    assert_same_rows(als.predict_by(models, ratings, "fold").collect(), expected)


def test_config_selection_broadcasts_only_factors_within_combined_size_limit(
    three_splits, broadcast_columns
):
    errors, _ = evaluation.select_config(three_splits, {"quick": FAST_ALS_SETTINGS})
    assert all(row.n_scored for row in errors.collect())
    assert (
        "movie_factors" in broadcast_columns and "user_factors" not in broadcast_columns
    )


def test_building_rating_blocks_shuffles_once(spark, use_cores, capsys):
    use_cores(4)
    ratings = spark.range(100_000).selectExpr(
        "id % 1009 AS user_id", "id % 53 AS movie_id", "id % 7 / 2 AS rating"
    )
    blocks = als.AlsTrainer(ratings)._long_blocks
    blocks.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(
        partition_id
        for (partition_id,) in blocks.select(spark_partition_id()).collect()
    ) == [0, 1, 2, 3]


def test_solving_many_ids_uses_less_memory_than_their_moments():
    rng = np.random.default_rng(1)
    indices = np.arange(50_000)
    x = rng.random((len(indices), 10))
    y = rng.random(len(indices))
    moments = compute_group_moments(x, indices, y, indices, np.ones(len(indices), bool))
    tracemalloc.start()
    w = solve_ridge(moments, 10, 0.1)
    loss_terms = compute_loss_terms(moments, w)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < moments.nbytes / 2
    assert np.allclose(w, x * (y / (np.square(x).sum(axis=1) + 0.1))[:, None])
    assert np.allclose(loss_terms["squared_error"], np.square(y - (w * x).sum(axis=1)))
    assert np.allclose(
        loss_terms["squared_norms"], (np.square(w) + np.square(x)).sum(axis=1)
    )


def generate_long_tail_ratings(spark, n_ratings):
    """Generate ratings where 90% go to 47 popular movies and each remaining movie has five."""
    movie_expr = (
        f"if(id % 10 = 0, -1 - id div 10 % {n_ratings // 50}, id % 47) AS movie_id"
    )
    user_expr = f"pmod(xxhash64(id), {n_ratings // 10}) AS user_id"
    return spark.range(n_ratings).selectExpr(
        user_expr, movie_expr, "id % 7 / 2 AS rating", "int(id % 3) AS fold"
    )


def measure_bytes_per_iteration(ratings):
    trainer = als.AlsTrainer(ratings)
    shuffle_bytes = []
    for iterations in (1, 2):
        before = get_shuffle_write_bytes(ratings.sparkSession)
        trainer.fit(als.AlsSettings(iterations=iterations))
        shuffle_bytes.append(get_shuffle_write_bytes(ratings.sparkSession) - before)
    return shuffle_bytes[1] - shuffle_bytes[0]


@pytest.mark.parametrize(
    "max_sum_bytes", [als.MAX_SUM_BYTES, 2**18], ids=["all sums fit", "too many movies"]
)
def test_long_tail_shuffle_size_is_bounded_by_rating_count(
    spark, use_cores, monkeypatch, max_sum_bytes
):
    use_cores(4)
    monkeypatch.setattr(als, "MAX_SUM_BYTES", max_sum_bytes)
    assert (
        measure_bytes_per_iteration(generate_long_tail_ratings(spark, 100_000))
        < 10_000 * als.AlsSettings().vector_bytes
    )


def test_partially_preaggregated_sweep_matches_exchange_factors(
    spark, use_cores, monkeypatch
):
    use_cores(3)
    monkeypatch.setattr(als, "MIN_RATINGS_PER_BLOCK", 100)
    monkeypatch.setattr(als, "MAX_RATINGS_PER_BLOCK", 600)
    trainer = als.AlsTrainer(generate_long_tail_ratings(spark, 3_000))
    fits = [(FAST_ALS_SETTINGS, None), (FAST_ALS_SETTINGS, 1)]
    sweep_models = trainer.fit_all(fits)
    monkeypatch.setattr(als, "MAX_SUM_BYTES", 0)
    assert not trainer._can_sweep(FAST_ALS_SETTINGS)
    for fit, exchange_model in trainer.fit_all(fits).items():
        assert_same_vectors(sweep_models[fit], exchange_model)


@pytest.mark.parametrize(
    ("room", "expected"), [(9, [900, 124, 500]), (2, [900, 500]), (0, [])]
)
def test_task_preaggregates_only_most_rated_ids_within_memory_budget(room, expected):
    n_ratings = np.array([1, 900, 123, 124, 500])
    assert (
        n_ratings[sweeps.should_preaggregate(n_ratings, 10, 12, room * 67 * 8)].tolist()
        == expected
    )
