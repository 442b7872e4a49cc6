"""Base classes for append-only and upsert tables maintained by Structured Streaming."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.session import temporary_settings
from tallymill.sources.merged_tables import MergedTables, MergeSpec

_start_lock = threading.Lock()


@contextmanager
def starting_with(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override Spark config while starting a query. The query copies it at startup, so it is safe to restore."""
    with _start_lock, temporary_settings(spark, settings):
        yield


class LiveTable(ABC):
    """A streaming output table and its checkpoint, stored in one directory.

    Restarting with the same directory resumes from the checkpoint with exactly-once semantics.
    No watermark is applied, so late data is never dropped.
    """

    schema: str
    # Each state partition writes files on every micro-batch, so keep this small for low-cardinality state.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = (
            {"spark.sql.shuffle.partitions": self.state_partitions}
            if self.state_partitions
            else {}
        )
        with starting_with(stream.sparkSession, settings):
            writer = self._writer(self.transform(stream)).option(
                "checkpointLocation", f"{self.folder}/progress"
            )
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the table."""
        self.start(stream).awaitTermination()
        return self.read()

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to write to the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Configure the stream writer for the output of ``transform``."""


class AppendOnlyTable(LiveTable):
    """A table appended to by Spark's Parquet sink, whose metadata log hides uncommitted files from readers."""

    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format("parquet").option("path", f"{self.folder}/table")
        return writer.partitionBy(*self.partition_by)


class UpsertTable(LiveTable):
    """A merged table that commits one version per micro-batch, using the batch ID as the version number.

    In 'complete' output mode, each batch overwrites the table. In other modes, a batch contains only
    the changed ``keys``, and only those are written.
    """

    output_mode = "append"
    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._store = MergedTables(
            spark,
            f"{folder}/table",
            {"rows": MergeSpec(self.schema, self.keys, self.merge)},
        )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Convert one micro-batch of query output to the table schema."""
        return batch_df

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge table rows that share a key."""
        return df

    def read(self) -> DataFrame:
        return self._store.read("rows")

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        self._store.refresh()
        return df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._store_batch
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_version = self._store.next_version() - 1
        if batch_id not in (last_version, last_version + 1):
            raise RuntimeError(
                f"The stream in {self.folder} is at batch {batch_id}, but its table at {last_version}."
            )
        if batch_id == last_version:
            # Already written before the query stopped. The replay must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        elif self.output_mode == "complete":
            self._store.replace(batch_id, {"rows": self.summarise(batch_df)})
        else:
            self._store.merge(batch_id, {"rows": self.summarise(batch_df)})
