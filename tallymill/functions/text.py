"""Functions for extracting substrings and numbers from string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    split,
    substring,
    substring_index,
    try_element_at,
    when,
)


def extract_pattern(text: Column, regex: str) -> Column:
    """Return the first capture group of the first match, or an empty string if there is no match."""
    return regexp_extract(text, regex, 1)


def first_group(text: Column, regex: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return get(regexp_extract_all(text, lit(regex), 1), 0)


def token_from_end(text: Column, n: int) -> Column:
    """Split on every space and return the n-th token from the end, or null if there are fewer than n tokens."""
    tail = substring_index(text, " ", -n)
    return tail if n == 1 else try_element_at(split(tail, " "), lit(-n))


def string_prefix(text: Column, n: int = 2) -> Column:
    """Return the first n characters."""
    return substring(text, 1, n)


def extract_between_outermost(text: Column, delimiter: str) -> Column:
    """Return the substring between the first and last delimiter, or null if there are fewer than two."""
    # Byte offsets avoid the cost of decoding every line, which a regular expression would require.
    delimiter_length = len(delimiter.encode())
    prefix_length = octet_length(substring_index(text, delimiter, 1)) + delimiter_length
    suffix_length = (
        octet_length(substring_index(text, delimiter, -1)) + delimiter_length
    )
    length = octet_length(text) - prefix_length - suffix_length
    return substring(
        text.cast("binary"), prefix_length + 1, when(length >= 0, length)
    ).cast("string")


def parse_unsigned(text: Column, data_type: str) -> Column:
    """Cast a digits-only string to ``data_type``. Return null for any other input or on overflow."""
    return when(text.rlike(r"^[0-9]+\z"), text.try_cast(data_type))
