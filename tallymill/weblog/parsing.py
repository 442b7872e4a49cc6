"""Parse raw access log lines into the typed DataFrame used by all reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tallymill.functions import access_log

LOG_COLUMNS = ("host", "timestamp", "request", "status", "bytes", "date")


def with_log_fields(lines: DataFrame) -> DataFrame:
    """Add the ``LOG_COLUMNS`` to a batch or streaming DataFrame of raw lines. Missing fields are null."""
    line = col("line")
    return lines.withColumns(
        {
            "host": access_log.host(line),
            "timestamp": access_log.parse_timestamp(line),
            "request": access_log.parse_request(line),
            "status": access_log.parse_status(line),
            "bytes": access_log.parse_response_bytes(line),
            "date": access_log.parse_date(line),
        }
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed row, including malformed lines."""
    return with_log_fields(lines).select(*LOG_COLUMNS)


def parse_lines_containing(
    lines: DataFrame, substring: str = access_log.VIDEO_EXTENSION
) -> DataFrame:
    """Parse only lines containing the substring, so that video reports avoid parsing most of the log."""
    return parse_access_log(lines.filter(col("line").contains(substring)))


def build_quality_report(lines: DataFrame) -> DataFrame:
    """Return data quality metrics per file: line count, missing dates and requests, duplicates and date range."""
    line, occurrences = col("line"), col("copies")
    # Grouping by line distributes a large file across all tasks and parses each distinct line only once.
    line_counts = lines.groupBy("file_name", "line").agg(count("*").alias("copies"))
    parsed = line_counts.withColumns(
        {"date": access_log.parse_date(line), "request": access_log.parse_request(line)}
    )
    return parsed.groupBy("file_name").agg(
        F.sum(occurrences).alias("n_lines"),
        F.sum(when(isnull("date"), occurrences).otherwise(0)).alias("n_undated"),
        F.sum(when(isnull("request"), occurrences).otherwise(0)).alias("n_no_request"),
        F.sum(occurrences - 1).alias("n_repeats"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
