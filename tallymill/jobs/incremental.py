"""Incremental ingestion of files into persistent tables. Each run writes only what it changes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallymill.functions.access_log import VIDEO_EXTENSION
from tallymill.operators.aggregates import count_by
from tallymill.operators.execution import materialise
from tallymill.operators.reports import create_literal_table
from tallymill.recommend.ratings import (
    RATING_KEY,
    is_valid_rating,
    latest_ratings,
    filter_valid_ratings,
)
from tallymill.sources import tables
from tallymill.sources.deliveries import RATING_FILES
from tallymill.sources.inputs import load_file_names, load_lines
from tallymill.sources.merged_tables import MergedTables, MergeSpec
from tallymill.weblog.media import daily_media_counts
from tallymill.weblog.parsing import parse_lines_containing

logger = logging.getLogger(__name__)

MAX_FILES_PER_RUN = 10_000


class RatingStore:
    """Stores the latest rating per user and movie, plus a quarantine table of invalid input lines.

    Both tables merge by taking a maximum, so upserts are idempotent and independent of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        merge_specs = {
            "ratings": MergeSpec(tables.RATINGS_SCHEMA, RATING_KEY, latest_ratings),
            "quarantine": MergeSpec(
                f"{tables.LINES_SCHEMA}, n_copies bigint",
                ["file_name", "line"],
                _most_copies,
            ),
        }
        self._tables = MergedTables(spark, path, merge_specs)

    def start_from(self, raw_ratings: DataFrame) -> None:
        """Initialise a new store from a table of raw ratings. An already initialised store is left unchanged."""
        self._tables.refresh()
        if self._tables.next_version() == 0:
            self._tables.merge(
                0,
                {
                    "ratings": filter_valid_ratings(raw_ratings),
                    "quarantine": self.quarantine(),
                },
            )

    def upsert(self, lines: DataFrame) -> None:
        """Upsert ratings from CSV lines, keeping the latest per user and movie, and quarantine invalid lines."""
        parsed = RATING_FILES.parse(lines)
        staged = materialise(
            parsed.withColumn("line", when(~is_valid_rating(), col("line")))
        )
        changes = {
            "ratings": filter_valid_ratings(staged).select(*RATING_FILES.fields),
            "quarantine": count_by(
                staged.filter(~is_valid_rating()), ["file_name", "line"], "n_copies"
            ),
        }
        self._tables.refresh()
        self._tables.merge(self._tables.next_version(), changes)

    def ratings(self) -> DataFrame:
        return self._tables.read("ratings")

    def quarantine(self) -> DataFrame:
        return self._tables.read("quarantine")


def _most_copies(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name", "line").agg(F.max("n_copies").alias("n_copies"))


class DailyMediaCounts:
    """Stores request counts per date and video name, and tracks which log files have been ingested.

    Both tables are updated in one atomic commit, so each file is counted exactly once even if a run is interrupted.
    """

    def __init__(
        self, spark: SparkSession, path: str, extension: str = VIDEO_EXTENSION
    ):
        merge_specs = {
            "counts": MergeSpec(
                "date date, name string, n_requests bigint",
                ["date", "name"],
                _sum_requests,
            ),
            "files": MergeSpec("file_name string", ["file_name"]),
        }
        self._spark = spark
        self._tables = MergedTables(spark, path, merge_specs)
        self._extension = extension

    def take_in(self, log_path: str, max_files: int = MAX_FILES_PER_RUN) -> int:
        """Ingest up to ``max_files`` pending files in name order, and return the number ingested.

        The log is a directory of text files or a table of lines. Text files are identified by their path relative
        to that directory. The file name filter is pushed down to the scan, so previously ingested text files are
        not opened and their row groups in a table are skipped.
        """
        pending_files = load_file_names(self._spark, log_path).join(
            self.loaded_files(), "file_name", "left_anti"
        )
        files = pending_files.orderBy("file_name").limit(max_files).collect()
        if files:
            lines = load_lines(self._spark, log_path).filter(
                col("file_name").isin([name for (name,) in files])
            )
            changes = {
                "counts": daily_media_counts(
                    parse_lines_containing(lines, self._extension), self._extension
                ),
                "files": create_literal_table(self._spark, files, pending_files.schema),
            }
            self._tables.refresh()
            self._tables.merge(self._tables.next_version(), changes)
        return len(files)

    def catch_up(self, log_path: str, max_files: int = MAX_FILES_PER_RUN) -> DataFrame:
        """Call ``take_in`` until no files are pending, and return the counts."""
        if max_files < 1:
            raise ValueError(f"A run must take in at least one file, not {max_files}.")
        while self.take_in(log_path, max_files) == max_files:
            logger.info(
                "Took in %d files from %s; looking for more", max_files, log_path
            )
        return self.counts()

    def counts(self) -> DataFrame:
        return self._tables.read("counts")

    def loaded_files(self) -> DataFrame:
        return self._tables.read("files")


def _sum_requests(counts: DataFrame) -> DataFrame:
    return counts.groupBy("date", "name").agg(F.sum("n_requests").alias("n_requests"))
