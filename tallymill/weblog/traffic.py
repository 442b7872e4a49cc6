"""Traffic aggregates by date and weekday. Undated lines are excluded, and dates with no traffic have no row."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tallymill.functions.access_log import extract_raw_date
from tallymill.functions.dates import compose_date, day_of_week, parse_day
from tallymill.functions.numbers import sum_or_zero
from tallymill.functions.text import string_prefix
from tallymill.operators.aggregates import count_by, count_extremes, group_extremes
from tallymill.operators.columns import filter_not_null

# Month abbreviations used in access logs, independent of locale.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def daily_traffic(log: DataFrame) -> DataFrame:
    """Aggregate a batch or streaming log into date, day_of_week, n_requests and total_bytes."""
    by_date = filter_not_null(log, "date").groupBy("date")
    totals = by_date.agg(
        count("*").alias("n_requests"), sum_or_zero("bytes").alias("total_bytes")
    )
    return totals.select("date", day_of_week("date"), "n_requests", "total_bytes")


def daily_request_counts(lines: DataFrame) -> DataFrame:
    """Aggregate raw lines into date, day_of_week and n_requests, parsing each distinct date string only once."""
    return sum_requests_per_date(
        count_by(
            lines.select(extract_raw_date(col("line")).alias("day")),
            ["day"],
            "n_requests",
        )
    )


def sum_requests_per_date(raw_date_counts: DataFrame) -> DataFrame:
    """Parse the raw ``day`` strings and sum n_requests by date and day_of_week."""
    parsed = filter_not_null(
        raw_date_counts.withColumn("date", parse_day(col("day"))), "date"
    )
    return parsed.groupBy("date", day_of_week("date")).agg(
        F.sum("n_requests").alias("n_requests")
    )


def weekday_request_extremes(daily_counts: DataFrame) -> DataFrame:
    """Return the max_count and min_count of daily requests for each weekday."""
    return group_extremes(
        daily_counts.withColumnRenamed("n_requests", "count"), ["day_of_week"], "count"
    )


def get_weekday_extreme_dates(daily_counts: DataFrame) -> DataFrame:
    """Return the dates with the most and fewest requests for each weekday, breaking ties by earliest date."""
    extremes = count_extremes(daily_counts, ["day_of_week"], "date", "n_requests")
    return extremes.toDF(
        "day_of_week",
        "n_days",
        "busiest_date",
        "max_count",
        "quietest_date",
        "min_count",
    )


def aggregate_daily_status_traffic(log: DataFrame) -> DataFrame:
    """Return the request count, distinct host count and total bytes per date and HTTP status."""
    return (
        filter_not_null(log, "date", "status")
        .groupBy("date", "status")
        .agg(
            count("*").alias("n_requests"),
            count_distinct("host").alias("n_hosts"),
            sum_or_zero("bytes").alias("total_bytes"),
        )
    )


def count_daily_requests_for_month(log: DataFrame, month: str) -> DataFrame:
    """Count requests per day, assuming every line belongs to ``month`` (yyyy-MM).

    Only the day of month is taken from each timestamp. ``n_other_month`` counts lines with a different month
    or year, showing how often the assumption is violated.
    """
    first_day = datetime.date.fromisoformat(f"{month}-01")
    matches_month = col("day").rlike(
        rf"(?i)^../{MONTHS[first_day.month - 1]}/{first_day.year:04d}"
    )
    raw_date_counts = count_by(
        log.select(string_prefix(col("timestamp"), 11).alias("day")), ["day"]
    )
    parsed = raw_date_counts.withColumn(
        "date", compose_date(f"{month}-", string_prefix(col("day")))
    )
    return (
        filter_not_null(parsed, "date")
        .groupBy("date", day_of_week("date"))
        .agg(
            F.sum("n_rows").alias("n_requests"),
            sum_or_zero(when(~matches_month, col("n_rows"))).alias("n_other_month"),
        )
    )
