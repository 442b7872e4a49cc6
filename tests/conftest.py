import contextlib
import os
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tallymill.operators import joins
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tallymill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The tests run thousands of tiny queries, so the optimising JIT compiler (C2) is not worth its overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    # Start from a temporary directory so that Python workers cannot import the package, as on a real cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a data directory of synthetic rows covering all known kinds of malformed input."""
    return made_up_tables.write_folder(
        tmp_path_factory.mktemp("odd"), made_up_tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory of empty tables."""
    return made_up_tables.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf, monkeypatch):
    """Force large-table code paths on small inputs: many tasks, no broadcast joins and salted keys."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 25)


@pytest.fixture
def use_cores(set_conf, monkeypatch):
    """Return a function that sets default parallelism and shuffle partitions to simulate a given core count."""

    def set_parallelism(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        set_conf("spark.sql.shuffle.partitions", str(n_cores))

    return set_parallelism


@pytest.fixture
def lose_executors(spark, monkeypatch):
    """Return a function that enables simulated executor loss: each checkpoint then drops shuffle and cached data."""
    context = spark.sparkContext._jsc
    original_checkpoint = DataFrame.checkpoint
    spark_env = context.sc().env()

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    return lambda: monkeypatch.setattr(
        DataFrame, "checkpoint", checkpoint_with_executor_loss
    )
