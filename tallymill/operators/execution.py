"""Utilities for fault-tolerant checkpointing, caching and concurrent job submission."""

import atexit
import functools
import math
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from tallymill.session import temporary_settings

Item = TypeVar("Item")
Result = TypeVar("Result")

_QUEUED_TASKS_PER_CORE = 3
_MAX_THREADS = 10

_checkpoint_dir_lock = threading.Lock()
_ref_count_lock = threading.RLock()
_cache_ref_counts: Counter[int] = Counter()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when it ends.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or _create_temp_dir())
        return sc.getCheckpointDir()


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tallymill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_checkpoint_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Like ``materialise``, but delete upstream shuffle files immediately instead of waiting for garbage
    collection. Temporarily changes a session setting, so it is not safe for concurrent jobs.
    """
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # The setting only affects DataFrames created while it is enabled.
        return materialise(df.select("*"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the last ``with`` block using it exits, across all threads. A DataFrame already
    persisted by the caller stays persisted. Lost blocks are recomputed from lineage."""
    with _ref_count_lock:
        is_managed = id(df) in _cache_ref_counts or not df.is_cached
        if not df.is_cached:
            df.persist()
        if is_managed:
            _cache_ref_counts[id(df)] += 1
    try:
        yield df
    finally:
        if is_managed:
            _release_cache(df)


def _release_cache(df: DataFrame) -> None:
    with _ref_count_lock:
        _cache_ref_counts[id(df)] -= 1
        if not _cache_ref_counts[id(df)]:
            del _cache_ref_counts[id(df)]
            df.unpersist()


def choose_task_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return the task count for an iterative job: one per core, reduced to limit overhead if tasks would get
    fewer than ``min_rows`` each, or increased to bound memory if they would get more than ``max_rows``.
    """
    preferred_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(1, preferred_tasks, math.ceil(n_rows / max_rows))


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    tasks_per_item: int = 1,
) -> list[Result]:
    """Run ``func`` on independent items in a thread pool and return the results in input order.

    Concurrent fits use the cores that an iterative fit leaves idle between iterations. Each fit also
    caches its own copy of the data, so concurrency is capped at what is needed to saturate the cores.
    Items run sequentially if ``tasks_per_item`` is several times the core count.
    """
    n_threads = min(
        math.ceil(
            _QUEUED_TASKS_PER_CORE
            * spark.sparkContext.defaultParallelism
            / tasks_per_item
        ),
        _MAX_THREADS,
    )
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def lazy_once(factory: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe getter that calls ``factory`` on first use and caches the result for all threads."""
    lock = threading.Lock()
    cached_factory = functools.cache(factory)

    def get() -> Result:
        with lock:
            return cached_factory()

    return get
