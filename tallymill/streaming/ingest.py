"""Ingest raw text lines into typed tables, quarantining invalid records.

A single pass parses each line and routes it to ``table/outcome=accepted`` or ``table/outcome=quarantined``.
Both partitions are committed atomically, so every line lands in exactly one. The checkpoint tracks processed
files, which makes ``catch_up(stream_lines(spark, folder))`` an idempotent incremental batch load.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, when
from pyspark.sql.types import StructType

from tallymill.functions.numbers import sum_or_zero
from tallymill.sources import tables
from tallymill.sources.deliveries import RATING_FILES, TAG_FILES, parse_challenge_lines
from tallymill.streaming.live_tables import AppendOnlyTable
from tallymill.weblog.parsing import with_log_fields


class IngestedTable(AppendOnlyTable):
    """Base class for ingestion tables. Subclasses define the row schema, parser and validation predicate."""

    row_schema: str
    accepted_when: str
    partition_by = ("outcome",)

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the raw lines, adding the columns in ``row_schema``."""

    @property
    def schema(self) -> str:
        return f"{self.row_schema}, {tables.LINES_SCHEMA}, outcome string"

    def transform(self, stream: DataFrame) -> DataFrame:
        is_accepted = expr(self.accepted_when)
        return self.parse(stream).select(
            *self._columns(),
            "file_name",
            when(~is_accepted, col("line")).alias("line"),
            when(is_accepted, "accepted").otherwise("quarantined").alias("outcome"),
        )

    def read(self) -> DataFrame:
        return (
            self._all_lines()
            .filter(col("outcome") == "accepted")
            .select(*self._columns())
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined raw lines with their source file names."""
        return (
            self._all_lines()
            .filter(col("outcome") == "quarantined")
            .select("file_name", "line")
        )

    def _all_lines(self) -> DataFrame:
        return super().read()

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.row_schema).names


class AccessLogTable(IngestedTable):
    """Parsed log lines, partitioned by event date regardless of source file. Undated lines are quarantined."""

    row_schema = "host string, timestamp string, request string, status int, bytes bigint, date date"
    accepted_when = "date IS NOT NULL"
    partition_by = ("outcome", "date")

    def parse(self, lines: DataFrame) -> DataFrame:
        return with_log_fields(lines)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Rebalance to avoid writing one file per task per date. This also splits skewed dates by size.
        return super().transform(stream).hint("rebalance", "date")

    def summary(self) -> DataFrame:
        """Return n_lines and total_bytes per destination: a date, or 'quarantine' with null total_bytes."""
        has_date = isnotnull("date")
        by_date = self._all_lines().groupBy("date")
        return by_date.agg(
            count("*").alias("n_lines"), sum_or_zero("bytes").alias("bytes")
        ).select(
            when(has_date, col("date").cast("string"))
            .otherwise("quarantine")
            .alias("destination"),
            "n_lines",
            when(has_date, col("bytes")).alias("total_bytes"),
        )


class RatingTable(IngestedTable):
    """Ingested ratings, with malformed values set to null. Lines with invalid quoting are quarantined."""

    row_schema = tables.RATINGS_SCHEMA
    accepted_when = "is_record"

    def parse(self, lines: DataFrame) -> DataFrame:
        return RATING_FILES.parse(lines)


class TagTable(IngestedTable):
    """Ingested tags, with their text preserved. Lines with invalid quoting are quarantined."""

    row_schema = tables.TAGS_SCHEMA
    accepted_when = "is_record"

    def parse(self, lines: DataFrame) -> DataFrame:
        return TAG_FILES.parse(lines)


class ChallengeTable(IngestedTable):
    """Feature vectors with binary (0/1) labels. Lines unusable for training are quarantined."""

    row_schema = "features array<double>, label int"
    accepted_when = "label IS NOT NULL"

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_challenge_lines(lines)
