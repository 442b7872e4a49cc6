"""Strict parsing of single-line RFC 4180 records.

Spark's CSV reader silently repairs broken quoting, and its casts accept strings such as 'NaN' or '1e3'.
Input files are validated with these expressions instead, so that malformed lines can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from tallymill.functions.numbers import is_finite
from tallymill.functions.text import first_group

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
INTEGER = r"-?[0-9]++"
DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?+"


def is_record(line: Column) -> Column:
    """Check that every quote in the line encloses a field or is doubled inside a quoted field."""
    return ~line.contains('"') | line.rlike(rf"^{FIELD}(?:,{FIELD})*+\z")


def split_raw_fields(record: Column) -> Column:
    """Split a well-formed record into an array of fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD}),"), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def text_value(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes. Return null if the result is empty."""
    return nullif(regexp_replace(field, r'^"|"\z|"(")', "$1"), lit(""))


def integer_value(field: Column) -> Column:
    """Parse a raw field as a bigint. Return null unless it is digits with an optional minus sign."""
    return _extract_number(field, INTEGER).try_cast("bigint")


def decimal_value(field: Column) -> Column:
    """Parse a raw field as a finite double. Return null unless it is digits with an optional minus and fraction."""
    value = _extract_number(field, DECIMAL).cast("double")
    return when(is_finite(value), value)


def _extract_number(field: Column, pattern: str) -> Column:
    return first_group(field, rf'^"? *+({pattern}) *+"?\z')
