"""Build the weekday traffic report and the video report from a raw access log."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from tallymill.functions.access_log import (
    VIDEO_EXTENSION,
    media_name,
    parse_request,
    extract_raw_date,
)
from tallymill.operators.execution import run_concurrently
from tallymill.sources.inputs import load_lines
from tallymill.sources.outputs import JobOutput
from tallymill.weblog import media, traffic


class LogReports(NamedTuple):
    weekdays: DataFrame
    videos: DataFrame

    def summary(self) -> DataFrame:
        """Union both reports into one DataFrame with columns report, position, name and n_requests."""
        weekdays = self.weekdays.selectExpr(
            "stack(2, 'weekday_max', max_count, 'weekday_min', min_count) AS (report, n_requests)",
            "day_of_week AS position",
        )
        videos = self.videos.withColumnsRenamed({"side": "report", "rank": "position"})
        return videos.unionByName(weekdays, allowMissingColumns=True)


def request_counts(lines: DataFrame, extension: str = VIDEO_EXTENSION) -> DataFrame:
    """Count requests by unparsed ``day`` and by video ``name``, as separate grouping sets that feed both reports."""
    line = col("line")
    name = when(line.contains(extension), media_name(parse_request(line), extension))
    keys = lines.select(extract_raw_date(line).alias("day"), name.alias("name"))
    return keys.groupingSets([["day"], ["name"]], "day", "name").agg(
        count("*").alias("n_requests")
    )


def run_log_mining(
    spark: SparkSession,
    log_path: str,
    output: str,
    extension: str = VIDEO_EXTENSION,
    k: int = media.DEFAULT_TOP_K,
) -> LogReports:
    """Write ``weekday_report``, ``video_report`` and the intermediate ``request_counts`` table.

    The log is plain or gzip text, or a Parquet table of lines, and is scanned once. Malformed lines are counted
    where possible and never fail the job. A rerun builds only the missing tables.
    """
    lines = load_lines(spark, log_path, spread=False)
    job_output = JobOutput(spark, output, [log_path], (extension, k))
    counts = job_output.table(
        "request_counts", lambda: request_counts(lines, extension)
    )

    def build_weekday_report() -> DataFrame:
        return traffic.weekday_request_extremes(traffic.sum_requests_per_date(counts))

    def build_video_report() -> DataFrame:
        return media.media_top_bottom(counts.filter(isnotnull("name")).drop("day"), k)

    builders = {
        "weekday_report": build_weekday_report,
        "video_report": build_video_report,
    }
    return LogReports(
        *run_concurrently(
            spark, lambda name: job_output.table(name, builders[name]), builders
        )
    )
