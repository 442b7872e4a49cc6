"""Exact deduplication of an append-only Parquet table using stateful streaming. No Python runs on the executors.

A *locator* identifies a row by file path and row index. State and shuffles carry locators and digests;
a text is reread only when its digest has been seen more than once.
"""

import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, sha2, struct
from pyspark.sql.streaming import DataStreamWriter

from tallymill.llm.corpus import (
    materialize_lookup,
    ascii_lower,
    or_empty,
    prepare_for_skew_join,
)
from tallymill.operators.execution import new_checkpoint_path, materialise
from tallymill.session import ROCKSDB_STATE_CONF
from tallymill.sources.folders import Folder
from tallymill.sources.outputs import publish, publish_if_absent
from tallymill.sources.tables import stream_parquet
from tallymill.streaming.live_tables import starting_with

_MAX_LISTED_FILES = 10_000

_SOURCE_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = "digest string, doc_id bigint, file string, row bigint"
_GROUPS_SCHEMA = "digest string, group_size bigint, keeper struct<doc_id: bigint, file: string, row: bigint>"
_MISMATCHES_SCHEMA = "digest string, file string, row bigint, variant string"
_LOCATOR_COLUMNS = ["file", "row"]
# By default, RocksDB preallocates megabytes of disk for every state partition, even nearly empty ones.
_STATE_SETTINGS = {
    **ROCKSDB_STATE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _locator_exprs() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]


def _group_aggregates() -> list[Column]:
    return [
        count("*").alias("group_size"),
        F.max(struct("doc_id", *_LOCATOR_COLUMNS)).alias("keeper"),
    ]


class DuplicateIndex:
    """An incremental index of duplicate texts in the (``doc_id``, ``text``) files under ``source``.

    One stream appends each new row's digest and locator to a ledger table. A second keeps per-digest state in
    RocksDB with no TTL: the row count, the row to keep, and the locator of the first row seen, which serves as
    the reference row (``witness``). Every later row with that digest is compared with the reference row byte
    by byte, so hash collisions are not treated as duplicates.

    Texts are compared after lowercasing A-Z, with null treated as an empty string. Among duplicates, the row with
    the largest ID is kept, and null IDs sort lowest. If that ID is repeated, only its last row is kept. Files may
    be added but not modified. Runs on the same ``folder`` resume from the last checkpoint and count each row
    exactly once.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str):
        self.spark = spark
        self.source = source
        self.folder = Folder(spark, folder)

    def digest(self, text: Column) -> Column:
        """Hash the text to produce the state key."""
        return sha2(text, 256)

    def catch_up(self) -> DataFrame:
        """Ingest the files added since the last call and return ``read()``."""
        source_stream = stream_parquet(self.spark, self.source, _SOURCE_SCHEMA)
        entries = source_stream.select(
            self.digest(ascii_lower(or_empty())).alias("digest"),
            "doc_id",
            *_locator_exprs(),
        )
        self._drain(
            entries.writeStream.format("parquet").option("path", self._path("ledger")),
            "ledger-progress",
        )

        reference_row = F.min(struct("batch_time", *_LOCATOR_COLUMNS)).alias("witness")
        ledger = self.spark.readStream.schema(_LEDGER_SCHEMA).parquet(
            self._path("ledger")
        )
        state = (
            ledger.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(*_group_aggregates(), reference_row)
        )
        changes = state.unionByName(ledger.drop("doc_id"), allowMissingColumns=True)
        self._drain(
            changes.writeStream.outputMode("update").foreachBatch(self._store_batch),
            "state",
        )
        return self.read()

    def read(self) -> DataFrame:
        """Return each row's doc_id, keep_id, group_size, kept, digest, file and row. Run ``catch_up`` first."""
        ledger = self.spark.read.schema(_LEDGER_SCHEMA).parquet(self._path("ledger"))
        latest_aggs = [F.max(name).alias(name) for name in ("group_size", "keeper")]
        groups = (
            self._batches("changes", _GROUPS_SCHEMA)
            .filter(col("group_size").isNotNull())
            .groupBy("digest")
            .agg(*latest_aggs)
        )
        joined_df = ledger.join(prepare_for_skew_join(groups), "digest")
        mismatches = self._batches("mismatches", _MISMATCHES_SCHEMA)
        if not mismatches.isEmpty():
            joined_df = joined_df.join(mismatches, "digest", "left_anti").unionByName(
                _resolve_hash_collisions(ledger, mismatches)
            )
        is_kept = (col("file") == col("keeper.file")) & (
            col("row") == col("keeper.row")
        )
        keep_id = col("keeper.doc_id").alias("keep_id")
        return joined_df.select(
            "doc_id",
            keep_id,
            "group_size",
            is_kept.alias("kept"),
            "digest",
            *_LOCATOR_COLUMNS,
        )

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        with starting_with(self.spark, _STATE_SETTINGS):
            query = (
                writer.option("checkpointLocation", self._path(checkpoint_name))
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows and updated groups, then any rows whose text differs from their reference row."""
        batch_dir = self.folder / f"batches/{batch_id}"
        if (batch_dir / "changes").exists():
            # Already written before the query stopped. The replay must still run so that Spark commits the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            publish(batch_df, f"{batch_dir.path}/changes")
        # Read with the main session: the stream's session has AQE disabled and would not split a skewed digest.
        changes = self.spark.read.schema(batch_df.schema).parquet(
            f"{batch_dir.path}/changes"
        )
        publish_if_absent(
            self.spark,
            f"{batch_dir.path}/mismatches",
            lambda: self._check_hits(changes),
        )

    def _check_hits(self, changes: DataFrame) -> DataFrame:
        groups = changes.filter(col("group_size").isNotNull())
        reference_rows = groups.filter(col("group_size") > 1).select(
            "digest", "witness.file", "witness.row"
        )
        new_rows = changes.filter(col("group_size").isNull()).select(
            *reference_rows.columns
        )
        candidates = new_rows.join(
            reference_rows.select("digest"), "digest", "left_semi"
        )
        locators = reference_rows.withColumn("is_witness", lit(True)).union(
            candidates.withColumn("is_witness", lit(False))
        )
        texts = self._fetch(
            locators.groupBy(*reference_rows.columns).agg(
                F.max("is_witness").alias("is_witness")
            )
        )
        reference_texts = texts.filter("is_witness").select(
            "digest", col("variant").alias("expected")
        )
        mismatches = (
            texts.filter("not is_witness")
            .join(reference_texts, "digest")
            .filter("variant != expected")
        )
        return mismatches.select("digest", *_LOCATOR_COLUMNS, "variant")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add each locator's normalized text as ``variant``. If the locators span few files, scan only those."""
        locators = materialize_lookup(locators)
        source_df = (
            self.spark.read.schema(_SOURCE_SCHEMA)
            .parquet(self.source)
            .select("text", *_locator_exprs())
        )
        files = [
            file
            for (file,) in locators.select("file")
            .distinct()
            .sort("file")
            .take(_MAX_LISTED_FILES + 1)
        ]
        if len(files) <= _MAX_LISTED_FILES:
            source_df = source_df.filter(col("file").isin(files))
        matched_df = source_df.join(locators, _LOCATOR_COLUMNS)
        return materialise(
            matched_df.select(
                *locators.columns, ascii_lower(or_empty()).alias("variant")
            )
        )

    def _batches(self, name: str, schema: str) -> DataFrame:
        batch_glob = self.folder / f"batches/[0-9]*/{name}"
        if not batch_glob.has_match():
            return self.spark.read.schema(schema).parquet()
        return self.spark.read.schema(schema).parquet(batch_glob.path)

    def _path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"


def _resolve_hash_collisions(ledger: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Regroup rows with colliding digests by text. A null ``variant`` represents the reference row's text."""
    collisions = ledger.join(mismatches, "digest", "left_semi").join(
        mismatches.drop("digest"), _LOCATOR_COLUMNS, "left"
    )
    collisions = collisions.select(
        *ledger.columns, struct("digest", "variant").alias("text")
    )
    return collisions.join(
        prepare_for_skew_join(collisions.groupBy("text").agg(*_group_aggregates())),
        "text",
    ).drop("text")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using the ``DuplicateIndex`` rules, preserving all columns.

    A DataFrame read directly from Parquet is streamed in place. Any other input is staged to Parquet first.
    """
    spark = docs.sparkSession
    checkpoint_dir = new_checkpoint_path(spark, "duplicates")
    source = _find_parquet_source(docs)
    if source is None:
        source = f"{checkpoint_dir}/documents"
        docs.write.parquet(source)
    duplicates = materialize_lookup(
        DuplicateIndex(spark, source, checkpoint_dir)
        .catch_up()
        .filter("not kept")
        .select(*_LOCATOR_COLUMNS)
    )
    source_df = spark.read.schema(docs.schema).parquet(source)
    metadata = source_df.metadataColumn("_metadata")
    return source_df.join(
        duplicates,
        (metadata.file_path == duplicates.file)
        & (metadata.row_index == duplicates.row),
        "left_anti",
    )


def _find_parquet_source(docs: DataFrame) -> str | None:
    """Return the Parquet file or directory that contains exactly the rows of ``docs``, or None."""
    files = docs.inputFiles()
    is_direct_scan = (
        docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    )
    if not (
        is_direct_scan and files and all(file.endswith(".parquet") for file in files)
    ):
        return None
    path = unquote(files[0] if len(files) == 1 else posixpath.dirname(files[0]))
    files_at_path = (
        docs.sparkSession.read.schema(docs.schema).parquet(path).inputFiles()
    )
    return path if set(files_at_path) == set(files) else None
