"""Writing results atomically as plain Parquet directories."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.execution import run_concurrently
from tallymill.sources.folders import Folder, AtomicDirectory

logger = logging.getLogger(__name__)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back. The path must not exist yet."""
    with AtomicDirectory(df.sparkSession, path).staging() as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    logger.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_atomically(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame]
) -> AtomicDirectory:
    """Write several tables to a new directory in a single atomic commit."""
    output_dir = AtomicDirectory(spark, path)
    with output_dir.staging() as staging_path:
        run_concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{staging_path}/{name}"),
            tables,
        )
    logger.info("Wrote %s", path)
    return output_dir


def publish_if_absent(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building and writing it first if it does not exist."""
    if Folder(spark, path).exists():
        logger.info("Keeping %s", path)
        return spark.read.parquet(path)
    return publish(build(), path)


class JobOutput:
    """The output directory of a restartable job. Completed tables are not rebuilt.

    A marker in the directory records a hash of the job's input file metadata and settings. A run with
    different inputs or settings is rejected, so that stale tables are never mistaken for its results.
    """

    _MARK = "_run-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_paths: Sequence[str],
        settings: object,
    ):
        self._folder = Folder(spark, path)
        fingerprint = repr(
            (
                [Folder(spark, input_path).signature() for input_path in input_paths],
                settings,
            )
        )
        marker = self._MARK + hashlib.sha256(fingerprint.encode()).hexdigest()
        if any(
            name.startswith(self._MARK) and name != marker
            for name in self._folder.names()
        ):
            raise FileExistsError(
                f"{path} holds results for other inputs or settings; choose a new folder."
            )
        (self._folder / marker).create()

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, reusing existing output or creating it with ``build``."""
        return publish_if_absent(
            self._folder.spark, f"{self._folder.path}/{name}", build
        )

    def has(self, name: str) -> bool:
        return (self._folder / name).exists()

    def read(self, names: Iterable[str], schema: str) -> DataFrame:
        """Read several completed tables into one DataFrame."""
        return self._folder.spark.read.schema(schema).parquet(
            *[f"{self._folder.path}/{name}" for name in names]
        )

    def write_together(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        """Atomically write tables that must come from the same run under ``name/``."""
        publish_atomically(self._folder.spark, f"{self._folder.path}/{name}", tables)
