"""Queries that read files or maintain persisted tables.

A data directory archives raw input files as tables of lines. The ingest queries restore those files, line
for line, and then load them as they would be loaded on arrival.
"""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from tallymill.jobs.incremental import MAX_FILES_PER_RUN, DailyMediaCounts, RatingStore
from tallymill.operators.aggregates import count_distinct_keys
from tallymill.operators.columns import cast_columns
from tallymill.operators.execution import new_checkpoint_path
from tallymill.sources import csv_files, deliveries, text_files
from tallymill.sources.outputs import JobOutput
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming.ingest import (
    AccessLogTable,
    ChallengeTable,
    IngestedTable,
    RatingTable,
    TagTable,
)

Table = TypeVar("Table", bound=IngestedTable)


def _ingest(
    spark: SparkSession,
    data_dir: str,
    name: str,
    kind: type[Table],
    output: str | None,
    compression: str = "none",
) -> Table:
    """Restore the files to ``arrivals`` in the output directory, and ingest the new ones.

    The stream tracks files by path, so they are restored only once, which keeps reruns idempotent.
    """
    output = output or new_checkpoint_path(spark, name)
    landing_dir = f"{output}/arrivals"
    if not JobOutput(spark, output, [table_path(data_dir, name)], name).has("arrivals"):
        text_files.write_lines(
            read_table(spark, data_dir, name), landing_dir, compression
        )
    table = kind(spark, output)
    table.start(text_files.stream_lines(spark, landing_dir)).awaitTermination()
    return table


def ingest_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load gzip logs into a date-partitioned table and a quarantine; return the line and byte counts of each."""
    return _ingest(
        spark, data_dir, "access_log", AccessLogTable, output, "gzip"
    ).summary()


def ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load rating files into a typed table, with null for malformed values, and return its rows."""
    return _ingest(spark, data_dir, "rating_lines", RatingTable, output).read()


def ingest_tags_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load tag files into a typed table, keeping free text intact, and return its rows."""
    return _ingest(spark, data_dir, "tag_lines", TagTable, output).read()


def ingest_challenges_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load challenge files into a table of feature vectors and 0/1 labels, and return its rows."""
    return _ingest(spark, data_dir, "challenge_lines", ChallengeTable, output).read()


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the challenge files from all of its values."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "challenge_lines"))


def loosely_cast_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every rating line on commas and cast the fields with Spark's lenient rules, without format validation."""
    column_types = {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
    }
    fields = [
        get(split("line", ","), position).alias(name)
        for position, name in enumerate(column_types)
    ]
    return cast_columns(
        read_table(spark, data_dir, "rating_lines").select("file_name", *fields),
        column_types,
    )


def upsert_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise the rating store, upsert the incoming files, and return the latest rating per user and movie."""
    store = RatingStore(spark, output or new_checkpoint_path(spark, "current_ratings"))
    store.start_from(read_table(spark, data_dir, "movie_ratings"))
    store.upsert(read_table(spark, data_dir, "rating_lines"))
    return store.ratings()


def merge_daily_media_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count requests per day and video incrementally: load up to half of the log files first, then the rest."""
    n_files = (
        count_distinct_keys(read_table(spark, data_dir, "access_log"), "file_name")
        .first()
        .n_keys
    )
    store = DailyMediaCounts(
        spark, output or new_checkpoint_path(spark, "daily_media_counts")
    )
    store.take_in(
        table_path(data_dir, "access_log"),
        max_files=min(n_files // 2, MAX_FILES_PER_RUN),
    )
    return store.catch_up(table_path(data_dir, "access_log"))


def log_through_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the log's gzip files and read them back, one row per line."""
    files = text_files.write_lines(
        read_table(spark, data_dir, "access_log"),
        new_checkpoint_path(spark, "access_log"),
        "gzip",
    )
    return text_files.read_lines(spark, files)


def challenges_through_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the training challenges as headerless CSV files, and read them back with inferred types."""
    challenges = read_table(spark, data_dir, "challenge_train").drop("row_id")
    path = csv_files.write_csv(
        challenges,
        f"{output or new_checkpoint_path(spark, 'export')}/challenges",
        header=False,
    )
    return csv_files.scan_csv_inferred(spark, path)


def tags_through_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the tags as CSV files with headers, and read them back as string columns."""
    tags = read_table(spark, data_dir, "movie_tags")
    path = csv_files.write_csv(
        tags, f"{output or new_checkpoint_path(spark, 'export')}/tags", header=True
    )
    # Multiline CSV files are not splittable, so use that mode only if a tag contains a line break.
    return csv_files.scan_csv_header(
        spark, path, multi_line=not tags.filter(col("tag").rlike(r"[\r\n]")).isEmpty()
    )
