"""Spark session setup for the CLI. Library functions use the session they are given."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state grows with the number of keys, so store it off-heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Defaults that apply unless overridden by spark-submit or spark-defaults.conf.
DEFAULT_CONF = {
    # At the default of 4,096 rows, the column buffers of a wide table compete for the same CPU cache lines.
    "spark.sql.parquet.columnarReaderBatchSize": "1000",
    # Arrow batches are already capped by row count, and a byte limit recomputes the batch size after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    **ROCKSDB_STATE_CONF,
}


def build_session(
    app_name: str, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and checkpoint directory come from the cluster config."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    sc = spark.sparkContext
    defaults = {**DEFAULT_CONF, **(extra_defaults or {})}
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
