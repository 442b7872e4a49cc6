"""Test column expressions on hand-written and generated text. All log and CSV lines here are synthetic."""

import csv
import datetime
import hashlib
import io
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tallymill.functions import access_log, csv_fields
from tallymill.functions.dates import compose_date, day_of_week, parse_day
from tallymill.functions.hashing import key_hash
from tallymill.functions.text import extract_pattern, string_prefix, token_from_end
from tallymill.operators.reports import create_literal_table
from tallymill.weblog.parsing import parse_access_log
from tallymill.weblog.traffic import MONTHS
from tests.made_up_tables import EDGE_CASE_LOG_LINES

LINE_COLUMN = "line"
batch_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_lines_df(spark, texts):
    return create_literal_table(spark, [(text,) for text in texts], "line string")


def evaluate(spark, texts, column_fn):
    return [
        value
        for (value,) in make_lines_df(spark, texts)
        .select(column_fn(col(LINE_COLUMN)))
        .collect()
    ]


def parse_in_python(line):
    def parse_int(position, bits):
        text = tokens[position] if len(tokens) >= -position else ""
        return (
            int(text)
            if re.fullmatch("[0-9]+", text) and int(text) < 2 ** (bits - 1)
            else None
        )

    tokens = line.split(" ")
    timestamp, closing_bracket, _ = line.partition("[")[2].partition("]")
    date_match = (
        re.match("([0-9]{2})/([A-Za-z]{3})/([0-9]{4})", timestamp)
        if closing_bracket
        else None
    )
    try:
        date = date_match and datetime.date(
            int(date_match[3]),
            MONTHS.index(date_match[2].title()) + 1,
            int(date_match[1]),
        )
    except ValueError:
        date = None
    request = (
        line[line.index('"') + 1 : line.rindex('"')] if line.count('"') > 1 else None
    )
    host = tokens[0] if tokens[0] and len(tokens) > 1 else None
    return (
        host,
        timestamp if closing_bracket else None,
        request,
        parse_int(-2, 32),
        parse_int(-1, 64),
        date,
    )


def test_parses_complete_log_line(spark):
    line = (
        'a.example - alice [07/Jan/2024:23:30:00 -0400] "GET /say "hi" HTTP/1.0" 404 -'
    )
    expected = (
        "a.example",
        "07/Jan/2024:23:30:00 -0400",
        'GET /say "hi" HTTP/1.0',
        404,
        None,
        datetime.date(2024, 1, 7),
    )
    assert tuple(parse_access_log(make_lines_df(spark, [line])).first()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_lines_yield_nulls_without_raising(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    parsed = parse_access_log(make_lines_df(spark, EDGE_CASE_LOG_LINES)).collect()
    assert [tuple(row) for row in parsed] == [
        parse_in_python(line) for line in EDGE_CASE_LOG_LINES
    ]


@batch_settings
@given(st.randoms(use_true_random=True))
def test_fuzzed_lines_match_reference_parser(spark, rng):
    fragments = [
        " ",
        " ",
        "[",
        "[",
        "]",
        '"',
        "é",
        "\U0001f3ac",
        "7",
        "200",
        "-",
        "/",
        "29/fEb/1996",
        "29/Feb/1995",
    ]
    lines = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    parsed = parse_access_log(make_lines_df(spark, lines)).collect()
    assert [tuple(row) for row in parsed] == [parse_in_python(line) for line in lines]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Apia"])
def test_dates_ignore_the_session_time_zone(spark, set_conf, zone):
    # Samoa skipped 30 December 2011.
    set_conf("spark.sql.session.timeZone", zone)
    dates = evaluate(spark, ["30/Dec/2011", "31/dec/1969"], parse_day)
    assert dates == [datetime.date(2011, 12, 30), datetime.date(1969, 12, 31)]


def test_extracts_media_names(spark):
    requests = [
        "GET /a/x.mpg",
        "GET /b/x.mpg?s=1",
        "GET /a/X.MPG",
        "GET /a/x_mpg",
        "GET /a/$x.mpg",
        "GET x.mpg",
        None,
    ]
    assert evaluate(spark, requests, access_log.media_name) == [
        "x.mpg",
        "x.mpg",
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(
        spark, ["/a.c++ ", "/a.cc"], lambda text: access_log.media_name(text, ".c++")
    ) == ["a.c++", None]


def test_extracts_tokens_patterns_and_prefixes(spark):
    texts = ["a b c", "a b ", "a", "", None]
    assert evaluate(spark, texts, lambda text: token_from_end(text, 1)) == [
        "c",
        "",
        "a",
        "",
        None,
    ]
    assert evaluate(spark, texts, lambda text: token_from_end(text, 2)) == [
        "b",
        "b",
        None,
        None,
        None,
    ]
    assert evaluate(spark, texts, lambda text: extract_pattern(text, " (b)")) == [
        "b",
        "b",
        "",
        "",
        None,
    ]
    assert evaluate(spark, texts, string_prefix) == ["a ", "a ", "a", "", None]


def test_day_of_week_for_composed_dates(spark):
    days = ["02", "08", "31", "32", "00", "1/", " 1", None]
    weekdays = evaluate(
        spark, days, lambda day: day_of_week(compose_date("1995-07-", day))
    )
    assert weekdays == [1, 7, 2, None, None, None, None, None]


@batch_settings
@given(
    st.lists(
        st.lists(st.text('",\\ aé', max_size=5), min_size=2, max_size=4),
        min_size=30,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert all(evaluate(spark, lines, csv_fields.is_record))
    parsed = evaluate(
        spark,
        lines,
        lambda line: transform(
            csv_fields.split_raw_fields(line), csv_fields.text_value
        ),
    )
    assert parsed == [[field or None for field in record] for record in records]


def test_detects_malformed_csv_quoting(spark):
    assert not any(
        evaluate(
            spark,
            ['"a', 'a"b', '"a"b', ' "a"', 'a,"b""', '"a\\"b"'],
            csv_fields.is_record,
        )
    )


def test_csv_number_parsing_is_strict(spark):
    fields = [
        " 007 ",
        '"-3"',
        "12.0",
        "+1",
        "1e3",
        "NaN",
        "",
        ".5",
        "9" * 19,
        "9" * 400,
    ]
    assert evaluate(spark, fields, csv_fields.integer_value) == [7, -3] + [None] * 8
    assert evaluate(spark, fields, csv_fields.decimal_value) == [7, -3, 12] + [
        None
    ] * 5 + [1e19, None]


def test_key_hash_matches_md5_prefix(spark):
    keys = create_literal_table(spark, [(-7, 2**40)], "a bigint, b bigint")
    expected = int(hashlib.md5(f"fold:5:-7:{2**40}".encode()).hexdigest()[:8], 16)
    assert keys.select(key_hash("fold", 5, ["a", "b"])).first()[0] == expected
