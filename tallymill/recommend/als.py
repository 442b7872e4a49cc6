"""Matrix factorisation of explicit ratings by alternating least squares (ALS).

Training minimises the sum over ratings of (rating - u.m)^2 + regularisation * (|u|^2 + |m|^2), for user
vector u and movie vector m. The same solver is used at every scale, so a model depends only on its ratings and
settings. MLlib's ALS is unsuitable: it sends all ratings for an id to one task, supports only 32-bit ids, and its
initialisation depends on the partitioning.

The shuffle strategy depends on the shape of the matrix. If one side's factors can be broadcast, only the inputs to its
normal equations are shuffled (see ``sweeps``). Otherwise the two sides exchange their factors (see ``blocks``).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    try_divide,
    xxhash64,
)

from tallymill.functions.hashing import DEFAULT_SEED
from tallymill.functions.numbers import dot_product, sum_or_zero
from tallymill.operators.aggregates import count_by
from tallymill.operators.execution import (
    cached,
    materialise,
    run_concurrently,
    choose_task_count,
)
from tallymill.operators.joins import join_lookup
from tallymill.operators.least_squares import moment_count
from tallymill.operators.reports import create_literal_table, union_all
from tallymill.recommend.blocks import Blocks, Solver, pack_blocks, update_factors
from tallymill.recommend.ratings import ENTITY_TYPES, RATING_KEY, explode_entity_ids
from tallymill.recommend.sweeps import Sweeper, pack_for_sweeps, should_preaggregate
from tallymill.session import temporary_settings
from tallymill.sources.outputs import publish_atomically

MIN_RATINGS_PER_BLOCK = 25_000
# A block can receive up to one factor vector per rating and model, and holds them all in memory.
MAX_RATINGS_PER_BLOCK = 250_000
ITERATIONS_PER_CHECKPOINT = 3
# Memory limit for a sweep task's normal equations. The smaller side's ids and factors are limited to half of this.
MAX_SUM_BYTES = 128 * 2**20
# A sweep task processes one block at a time, so this limits only its run time.
MAX_BLOCKS_PER_TASK = 80
# Models are batched into one pass as long as their moments, or the factors a block receives, fit within this size.
SHARED_PASS_BYTES = 16 * 2**20

# Concurrent sweeps split the available cores, with each getting at least this fraction.
_MIN_CORE_FRACTION = 1 / 4
# Each block is a single row, so the default Arrow batch size would send many blocks to Python at once.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
# Packing loads all of a block's rows anyway, and any lower limit would trigger a size check after every row.
_UNLIMITED_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
_SALT_BUCKETS_PER_BLOCK = 8
_SETTINGS_SCHEMA = "rank int, iterations int, regularisation double, seed bigint"


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1:
            raise ValueError(
                "The rank and the number of iterations must be at least 1."
            )

    @property
    def vector_bytes(self) -> int:
        """Upper bound on the size in bytes of a row holding an id and its factor vector."""
        return 48 + 4 * self.rank


# Default configurations compared by the evaluation jobs.
CONFIGS = {"v1": AlsSettings(), "v2": AlsSettings(regularisation=0.2)}


@dataclass(frozen=True)
class FactorModel:
    """A trained model: the tables (user_id, factors) and (movie_id, factors), keyed by the original 64-bit ids.

    ``max_vectors`` holds upper bounds on the 'user' and 'movie' row counts, used to choose the join strategy.
    """

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings
    max_vectors: Mapping[str, int]

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column. Rows whose user or movie has no factors are dropped."""
        joined = self.with_vectors(self.with_vectors(pairs, "user"), "movie")
        prediction = dot_product("user_factors", "movie_factors", self.settings.rank)
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def with_vectors(self, rows: DataFrame, kind: str) -> DataFrame:
        """Inner join user_factors or movie_factors onto the rows."""
        factors, n_bytes = self.lookup(kind)
        return join_lookup(rows, factors, [f"{kind}_id"], lookup_bytes=n_bytes)

    def lookup(self, kind: str) -> tuple[DataFrame, int]:
        """Return the user_factors or movie_factors lookup table and an upper bound on its size in bytes."""
        factors = (self.users if kind == "user" else self.movies).withColumnRenamed(
            "factors", f"{kind}_factors"
        )
        return factors, self.max_vectors[kind] * self.settings.vector_bytes

    def save(self, path: str) -> "FactorModel":
        """Write user_factors, movie_factors and settings to a new directory, and return the saved model."""
        spark = self.users.sparkSession
        settings = create_literal_table(
            spark, [astuple(self.settings)], _SETTINGS_SCHEMA
        )
        publish_atomically(
            spark,
            path,
            {
                "user_factors": self.users,
                "movie_factors": self.movies,
                "settings": settings,
            },
        )
        return FactorModel(*_read_factors(spark, path), self.settings, self.max_vectors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        settings = (
            spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{path}/settings").first()
        )
        users, movies = _read_factors(spark, path)
        return cls(
            users,
            movies,
            AlsSettings(*settings),
            {"user": users.count(), "movie": movies.count()},
        )


def predict_by(
    models: Mapping[int, FactorModel], pairs: DataFrame, model_col: str
) -> DataFrame:
    """Like ``FactorModel.predict``, but select each row's model by ``model_col``. All models must have the same rank.

    Executors retain a broadcast until Spark eventually cleans it up, so one join per model would accumulate every
    model's factors on each executor. Instead, the factors are unioned and broadcast only if the total is small enough.
    """
    (rank,) = {model.settings.rank for model in models.values()}
    joined = pairs
    for kind in ENTITY_TYPES:
        tables, sizes = zip(
            *(model.lookup(kind) for model in models.values()), strict=True
        )
        factors = union_all(
            table.withColumn(model_col, lit(key))
            for key, table in zip(models, tables, strict=True)
        )
        joined = join_lookup(
            joined, factors, [model_col, f"{kind}_id"], lookup_bytes=sum(sizes)
        )
    return joined.select(
        *pairs.columns,
        dot_product("user_factors", "movie_factors", rank).alias("prediction"),
    )


def _factor_schema(kind: str) -> str:
    return f"{kind}_id bigint, factors array<float>"


def _read_factors(spark: SparkSession, path: str) -> list[DataFrame]:
    # The glob also matches factors added after training.
    return [
        spark.read.schema(_factor_schema(kind)).parquet(f"{path}/{kind}_factors*")
        for kind in ENTITY_TYPES
    ]


# A model's settings and its held-out fold, if any.
FitSpec = tuple[AlsSettings, int | None]


class AlsTrainer:
    """Fits multiple models to one set of ratings, reusing the same block layout for all of them."""

    def __init__(self, ratings: DataFrame):
        self._ids = materialise(
            count_by(ratings.select(explode_entity_ids()), ["kind", "id"], "n_ratings")
        )
        stats = (
            self._ids.groupBy("kind")
            .agg(count("*"), F.sum("n_ratings"), F.max("n_ratings"))
            .collect()
        )
        n_ratings = stats[0][2] if stats else 0
        self.n_tasks = choose_task_count(
            ratings.sparkSession,
            n_ratings,
            MIN_RATINGS_PER_BLOCK,
            MAX_RATINGS_PER_BLOCK,
        )
        self._n_ids = dict.fromkeys(ENTITY_TYPES, 0) | {
            kind: n_ids for kind, n_ids, _, _ in stats
        }
        self._split_kinds = {
            kind
            for kind, _, _, max_ratings in stats
            if max_ratings > n_ratings / self.n_tasks
        }
        self._n_ratings = n_ratings
        self._long, self._short = sorted(
            ENTITY_TYPES, key=self._n_ids.get, reverse=True
        )
        self._cells = ratings.select(
            *RATING_KEY,
            "rating",
            "fold" if "fold" in ratings.columns else lit(0).alias("fold"),
        )

    def counts(self, kind: str) -> DataFrame:
        """Return n_ratings per user_id or movie_id."""
        return self._ids.filter(col("kind") == kind).select(
            col("id").alias(f"{kind}_id"), "n_ratings"
        )

    def fit(
        self, settings: AlsSettings = AlsSettings(), held_out_fold: int | None = None
    ) -> FactorModel:
        """Fit a model to the ratings, optionally holding out one fold (which requires a ``fold`` column)."""
        return self.fit_all([(settings, held_out_fold)])[settings, held_out_fold]

    def fit_all(self, specs: Sequence[FitSpec]) -> dict[FitSpec, FactorModel]:
        """Fit one model per spec, with the same results as calling ``fit`` for each. Models with the same rank and
        iteration count are trained together, in batches sized to fit in task memory."""
        groups, models = defaultdict(list), {}
        for settings, fold in dict.fromkeys(specs):
            groups[settings.rank, settings.iterations].append((settings, fold))
        for group in groups.values():
            models |= self._fit_alike(group)
        return models

    def iterate(
        self,
        specs: Sequence[FitSpec],
        last_only: bool = False,
        share_of_cores: float = 1,
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the materialised user and movie factors after each iteration, with the columns of
        ``fit_ridge_per_key`` plus the ``model`` index."""
        configs, folds = zip(*specs, strict=True)
        penalties = [config.regularisation for config in configs]
        seeds = [config.seed for config in configs]
        solver = Solver(configs[0].rank, penalties, seeds, folds)
        emit_flags = [not last_only] * (configs[0].iterations - 1) + [True]
        use_sweep = self._can_sweep(configs[0])
        for results in (
            self._sweep(solver, emit_flags, share_of_cores)
            if use_sweep
            else self._exchange(solver, emit_flags)
        ):
            yield _select_results(results["user"], "user"), _select_results(
                results["movie"], "movie"
            )

    def _fit_alike(self, specs: Sequence[FitSpec]) -> dict[FitSpec, FactorModel]:
        settings, models = specs[0][0], {}
        use_sweep = self._can_sweep(settings)
        batch_size = self._models_per_pass(settings)
        batches = [
            specs[start : start + batch_size]
            for start in range(0, len(specs), batch_size)
        ]
        core_fraction = max(1 / len(batches), _MIN_CORE_FRACTION)

        def fit_batch(batch: Sequence[FitSpec]) -> list[tuple[DataFrame, DataFrame]]:
            return list(
                self.iterate(batch, last_only=True, share_of_cores=core_fraction)
            )

        if use_sweep:
            # Concurrent sweeps share the cache and Spark config, so both must stay in place until all have finished.
            with self._ready_to_sweep() as blocks:
                results = run_concurrently(
                    blocks.sparkSession,
                    fit_batch,
                    batches,
                    self._sweep_tasks(core_fraction),
                )
        else:
            with cached(self._blocks["user"].rows), cached(self._blocks["movie"].rows):
                results = list(map(fit_batch, batches))
        for batch, (factor_dfs,) in zip(batches, results, strict=True):
            for model_idx, spec in enumerate(batch):
                factors = (
                    df.filter(df.model == model_idx).select(df.columns[0], "factors")
                    for df in factor_dfs
                )
                models[spec] = FactorModel(*factors, spec[0], self._n_ids)
        return models

    def _models_per_pass(self, settings: AlsSettings) -> int:
        n_received = min(self._n_ids[self._long], self._n_ratings // self.n_tasks)
        bytes_per_model = (
            self._sum_bytes(settings)
            if self._can_sweep(settings)
            else n_received * 4 * settings.rank
        )
        return max(SHARED_PASS_BYTES // max(bytes_per_model, 1), 1)

    def _sum_bytes(self, settings: AlsSettings) -> int:
        return self._n_ids[self._short] * 8 * moment_count(settings.rank)

    def _can_sweep(self, settings: AlsSettings) -> bool:
        """Return whether the smaller side's ids and factors are small enough to broadcast."""
        return self._n_ids[self._short] * (8 + 4 * settings.rank) <= MAX_SUM_BYTES / 2

    def _sweep_tasks(self, share_of_cores: float) -> int:
        """Return the task count for a sweep. Each task shuffles its own partial sums, so aim for one per core."""
        n_cores = math.ceil(
            self._cells.sparkSession.sparkContext.defaultParallelism * share_of_cores
        )
        return max(
            min(n_cores, self.n_tasks), math.ceil(self.n_tasks / MAX_BLOCKS_PER_TASK)
        )

    @contextmanager
    def _ready_to_sweep(self) -> Iterator[DataFrame]:
        """Yield the larger side's cached blocks, with Arrow configured to send them to Python one at a time."""
        was_cached = self._long_blocks.is_cached
        with cached(self._long_blocks) as blocks:
            if not was_cached:
                # Populate the cache eagerly: packing during the first sweep would need a second Python worker per task.
                with temporary_settings(blocks.sparkSession, _UNLIMITED_BATCH_CONF):
                    blocks.count()
            with temporary_settings(blocks.sparkSession, _SMALL_BATCH_CONF):
                yield blocks

    def _sweep(
        self, solver: Solver, emit_flags: Sequence[bool], share_of_cores: float
    ) -> Iterator[dict[str, DataFrame]]:
        broadcast_ids, n_ratings = _collect_sorted_by_id(self.counts(self._short))
        hot_ids, _ = _collect_sorted_by_id(self._hot_ids(self._long))
        n_tasks = self._sweep_tasks(share_of_cores)
        preaggregate = should_preaggregate(
            n_ratings, solver.rank, n_tasks, MAX_SUM_BYTES // len(solver.seeds)
        )
        with self._ready_to_sweep() as blocks:
            sweeper = Sweeper(
                solver, blocks, n_tasks, broadcast_ids, preaggregate, hot_ids
            )
            for emit_results in emit_flags:
                movies, users = (
                    (
                        sweeper.renew_short(emit_results)
                        if kind == self._short
                        else sweeper.renew_long()
                    )
                    for kind in ("movie", "user")
                )
                if emit_results:
                    yield {
                        "user": materialise(users),
                        "movie": materialise(self._in_block_order(movies)),
                    }

    def _in_block_order(self, results: DataFrame) -> DataFrame:
        """Repartition and sort by block. K-means initialises per partition, so order must not depend on the sweep."""
        with_block = results.withColumn(
            "block", pmod(xxhash64("id", lit(0)), lit(self.n_tasks))
        )
        return (
            with_block.repartition(self.n_tasks, "block")
            .sortWithinPartitions("block", "model", "id")
            .drop("block")
        )

    def _exchange(
        self, solver: Solver, emit_flags: Sequence[bool]
    ) -> Iterator[dict[str, DataFrame]]:
        output = None
        with cached(self._blocks["user"].rows), cached(self._blocks["movie"].rows):
            for iteration, emit_results in enumerate(emit_flags, start=1):
                results = {}
                for kind in ("movie", "user"):
                    output = results[kind] = update_factors(
                        solver, self._blocks[kind], output, emit_results
                    )
                if emit_results:
                    yield results
                elif iteration % ITERATIONS_PER_CHECKPOINT == 0:
                    output = materialise(output)

    @cached_property
    def _long_blocks(self) -> DataFrame:
        """The larger side's rating blocks, packed for sweeps."""
        ratings = self._with_block(self._cells, self._long).withColumn(
            f"{self._short}_block", lit(0)
        )
        return pack_for_sweeps(_orient_ratings(ratings, self._long), self.n_tasks)

    @cached_property
    def _blocks(self) -> dict[str, Blocks]:
        """Each side's rating blocks, packed for the factor exchange."""
        ratings = self._with_block(self._with_block(self._cells, "user"), "movie")
        if self._split_kinds:
            # Materialise so that both sides see the same salted block assignment for each hot key's ratings.
            ratings = materialise(ratings)
        blocks = {}
        for kind in ENTITY_TYPES:
            packed = pack_blocks(
                _orient_ratings(ratings, kind), self.n_tasks
            ).repartition(self.n_tasks, "block")
            blocks[kind] = Blocks(
                packed.sortWithinPartitions("block"),
                self.n_tasks,
                kind in self._split_kinds,
            )
        return blocks

    def _hot_ids(self, kind: str) -> DataFrame:
        """Return counts for hot keys: ids with more ratings than an average block. There are fewer than ``n_tasks``."""
        return self.counts(kind).filter(
            col("n_ratings") > self._n_ratings / self.n_tasks
        )

    def _with_block(self, cells: DataFrame, kind: str) -> DataFrame:
        """Assign each rating to a block on one side, salting hot keys across blocks and flagging them as split."""
        key = f"{kind}_id"
        salt = lit(0)
        is_split = lit(False)
        if kind in self._split_kinds:
            cells = join_lookup(cells, self._hot_ids(kind), [key], "left")
            n_buckets = ceil(
                col("n_ratings")
                / (self._n_ratings / self.n_tasks)
                * _SALT_BUCKETS_PER_BLOCK
            )
            salt = pmod(xxhash64(*RATING_KEY, spark_partition_id()), n_buckets)
            is_split = isnotnull("n_ratings")
        block = pmod(xxhash64(key, salt), lit(self.n_tasks))
        return cells.withColumns(
            {f"{kind}_block": block, f"{kind}_is_split": is_split}
        ).drop("n_ratings")


def _orient_ratings(cells: DataFrame, kind: str) -> DataFrame:
    """Select and rename the rating columns needed to pack one side's blocks."""
    (other_kind,) = set(ENTITY_TYPES) - {kind}
    entity_cols = [f"{kind}_{name} AS {name}" for name in ("block", "id", "is_split")]
    return cells.selectExpr(
        *entity_cols,
        f"{other_kind}_id AS other",
        f"{other_kind}_block AS receiver",
        "rating",
        "fold",
    )


def _collect_sorted_by_id(counts: DataFrame) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in counts.toArrow().sort_by(counts.columns[0]).columns
    ]


def _select_results(output: DataFrame, kind: str) -> DataFrame:
    columns = "n_rows", "factors", "squared_error", "squared_norms", "model"
    return output.filter(isnotnull("model")).select(
        col("id").alias(f"{kind}_id"), *columns
    )


def iterate_als(
    ratings: DataFrame, settings: AlsSettings
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Fit one model to all ratings, yielding the user and movie factors after each iteration."""
    return AlsTrainer(ratings).iterate([(settings, None)])


def als_convergence(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Return the mean training loss and RMSE after each iteration, as round, n_ratings, loss and rmse.

    Both metrics are derived from the users' normal equations, so they need no extra pass over the ratings.
    """
    n_ratings = sum_or_zero("n_rows")
    squared_error = F.sum("squared_error")
    loss = try_divide(
        squared_error + settings.regularisation * F.sum("squared_norms"), n_ratings
    )
    rmse = sqrt(try_divide(squared_error, n_ratings))
    history = [
        (iteration, *users.agg(n_ratings, loss, rmse).first())
        for iteration, (users, _) in enumerate(iterate_als(ratings, settings), start=1)
    ]
    return create_literal_table(
        ratings.sparkSession,
        history,
        "round int, n_ratings bigint, loss double, rmse double",
    )
