"""Date parsing and conversion functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    replace,
    try_to_timestamp,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))


def parse_day(text: Column) -> Column:
    """Parse a dd/Mon/yyyy date with a case-insensitive English month. Return null if the date is invalid."""
    # Reject year 0, which Spark would otherwise accept. Parsing in UTC preserves dates that a
    # local time zone skipped.
    utc_midnight = concat(replace(text, lit("/0000")), lit("Z"))
    return utc_date(unix_seconds(try_to_timestamp(utc_midnight, lit("dd/MMM/yyyyX"))))


def compose_date(prefix: str, day: Column) -> Column:
    """Build a date from a prefix such as '1995-07-' and a two-digit day. Return null if the date is invalid."""
    return when(day.rlike(r"^[0-9]{2}\z"), concat(lit(prefix), day).try_cast("date"))


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(date).alias("day_of_week")
