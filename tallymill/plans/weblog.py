"""Queries over ``access_log``. Lines are not deduplicated or filtered by HTTP method or status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallymill.functions import text
from tallymill.functions.access_log import VIDEO_EXTENSION
from tallymill.functions.dates import compose_date, day_of_week
from tallymill.jobs.log_mining import run_log_mining
from tallymill.operators.columns import filter_not_null
from tallymill.operators.execution import new_checkpoint_path, materialise
from tallymill.operators.ranking import bottom_k, top_k
from tallymill.sources.outputs import publish
from tallymill.sources.tables import read_table, table_path
from tallymill.weblog import hosts, media, parsing, traffic

# Month assumed for a monthly log when none is specified.
DEFAULT_MONTH = "1995-07"


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _read_video_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_lines_containing(_read_log_lines(spark, data_dir))


def log_mining_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full log mining job and return its weekday and video reports in one DataFrame."""
    output = output or new_checkpoint_path(spark, "log_mining")
    return run_log_mining(spark, table_path(data_dir, "access_log"), output).summary()


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log line into typed columns, with nulls for missing fields."""
    return parsing.parse_access_log(_read_log_lines(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed and duplicate line counts and the date range for each source file."""
    return parsing.build_quality_report(_read_log_lines(spark, data_dir))


def request_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's HTTP method, or an empty string if there is no match."""
    method = text.extract_pattern(col("line"), r'"([A-Z]+) ')
    return _read_log_lines(spark, data_dir).select("file_name", method.alias("method"))


def reply_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's last two raw tokens to help debug status or response size parse failures."""
    status, size = (text.token_from_end(col("line"), n) for n in (2, 1))
    return _read_log_lines(spark, data_dir).select(
        "file_name", status.alias("status_text"), size.alias("bytes_text")
    )


def written_day_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's timestamp and its day-of-month prefix."""
    return parse_access_log(spark, data_dir).select(
        "timestamp", text.string_prefix(col("timestamp")).alias("day")
    )


def dates_in_month(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Derive each line's date assuming the given month, with null if the day is invalid for that month."""
    return written_day_numbers(spark, data_dir).withColumn(
        "date", compose_date(f"{month}-", col("day"))
    )


def request_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's host, date and day of the week."""
    return parse_access_log(spark, data_dir).select("host", "date", day_of_week("date"))


def dated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed lines with a non-null date, which feed the traffic reports."""
    return filter_not_null(parse_access_log(spark, data_dir), "date")


def daily_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per date and include the day of the week."""
    return traffic.daily_request_counts(_read_log_lines(spark, data_dir))


def days_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dates in descending order of request count."""
    return daily_request_counts(spark, data_dir).orderBy(desc("n_requests"), "date")


def weekday_request_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum daily request count for each day of the week."""
    return traffic.weekday_request_extremes(daily_request_counts(spark, data_dir))


def weekday_extreme_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest and quietest date per weekday to help locate traffic peaks and outages."""
    return traffic.get_weekday_extreme_dates(daily_request_counts(spark, data_dir))


def daily_load_in_weekday_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each date's request count to the maximum and minimum count for its weekday."""
    daily_counts = materialise(daily_request_counts(spark, data_dir))
    return daily_counts.join(
        traffic.weekday_request_extremes(daily_counts), "day_of_week"
    )


def fixed_month_dates(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Count daily requests assuming all lines are from the given month, and report how many are from other months."""
    return traffic.count_daily_requests_for_month(
        parse_access_log(spark, data_dir), month
    )


def daily_status_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct hosts and bytes by date and HTTP status."""
    return traffic.aggregate_daily_status_traffic(parse_access_log(spark, data_dir))


def host_traffic_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all hosts by request count and write the output files in rank order."""
    ranking = hosts.host_traffic_ranking(parse_access_log(spark, data_dir))
    return publish(
        ranking, f"{output or new_checkpoint_path(spark, 'hosts')}/host_ranking"
    )


def host_cohort_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested videos for the top and bottom deciles of hosts by request count."""
    return hosts.host_cohort_media(parse_access_log(spark, data_dir))


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct host counts per date, per weekday and overall."""
    return hosts.approx_distinct_hosts(parse_access_log(spark, data_dir))


def video_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that contain the video extension anywhere (case-sensitive)."""
    return _read_log_lines(spark, data_dir).filter(
        col("line").contains(VIDEO_EXTENSION)
    )


def media_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request that references a video, with its host, date and video name."""
    return media.media_requests(_read_video_log(spark, data_dir))


def media_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per video file name, regardless of directory."""
    return media.media_request_counts(_read_video_log(spark, data_dir))


def most_requested_media(
    spark: SparkSession, data_dir: str, k: int = media.DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most requested videos."""
    return top_k(media_request_counts(spark, data_dir), "n_requests", "name", k)


def least_requested_media(
    spark: SparkSession, data_dir: str, k: int = media.DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` least requested videos."""
    return bottom_k(media_request_counts(spark, data_dir), "n_requests", "name", k)


def media_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most and 12 least requested videos in one DataFrame."""
    return media.media_top_bottom(media_request_counts(spark, data_dir))


def daily_media_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least requested video per date."""
    return media.daily_media_extremes(_read_video_log(spark, data_dir))


def approx_top_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 12 most requested videos without maintaining a count for every name."""
    return media.approx_top_media(_read_video_log(spark, data_dir))
