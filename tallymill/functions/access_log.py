"""Parse the fields of a Common Log Format line:

    host ident user [dd/Mon/yyyy:HH:mm:ss zone] "request" status bytes

Each field is parsed independently, so a malformed line still yields its valid fields, and a query parses
only the fields it reads.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import instr, lit, position, substring, substring_index, when

from tallymill.functions.dates import parse_day
from tallymill.functions.text import (
    extract_between_outermost,
    first_group,
    token_from_end,
    parse_unsigned,
)

# Default video file extension, and the regex that captures the file name from a request.
VIDEO_EXTENSION = ".mpg"
FILE_NAME_PATTERN = r".*/([^/$]*{extension})"


def host(line: Column) -> Column:
    """Extract the host: the non-empty text before the first space."""
    return when(instr(line, " ") > 1, substring_index(line, " ", 1))


def parse_timestamp(line: Column) -> Column:
    """Extract the timestamp string between the first opening bracket and the next closing bracket."""
    return first_group(line, r"^[^\[]*+\[([^\]]*+)\]")


def extract_raw_date(line: Column) -> Column:
    """Extract the unparsed date substring. Aggregating on it first avoids parsing a date for every line."""
    open_bracket_pos = instr(line, "[")
    has_closing_bracket = position(lit("]"), line, open_bracket_pos) > 0
    return substring(
        line, open_bracket_pos + 1, when(has_closing_bracket, len("dd/Mon/yyyy"))
    )


def parse_date(line: Column) -> Column:
    """Parse the date part of the timestamp, ignoring the time zone."""
    return parse_day(extract_raw_date(line))


def parse_request(line: Column) -> Column:
    """Extract the request between the first and last double quotes. It may be empty or contain quotes."""
    return extract_between_outermost(line, '"')


def parse_status(line: Column) -> Column:
    """Parse the HTTP status code from the second-to-last token."""
    return parse_unsigned(token_from_end(line, 2), "int")


def parse_response_bytes(line: Column) -> Column:
    """Parse the response size from the last token. Error responses log '-', which yields null."""
    return parse_unsigned(token_from_end(line, 1), "bigint")


def media_name(request_text: Column, extension: str = VIDEO_EXTENSION) -> Column:
    """Extract the basename of the last file in the request with the given extension."""
    # Anchor the regex so a long non-matching request is scanned once instead of once per character.
    return first_group(
        request_text, "(?s)^" + FILE_NAME_PATTERN.format(extension=re.escape(extension))
    )
