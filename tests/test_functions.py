from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions import json_values, numbers, text, timeframes, times
from tests.support import at, frame


def apply_column_function(spark, data_type, inputs, function):
    df = frame(spark, f"position long, x {data_type}", enumerate(inputs))
    return (
        df.orderBy("position")
        .select(function(F.col("x")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_maps(spark, data_type, function, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, data_type, cases, function)))
        == cases
    )


def test_parses_iso_timestamps_as_utc(spark):
    assert_maps(
        spark,
        "string",
        times.parse_timestamp,
        {
            "2024-01-02": at("2024-01-02"),
            "2024-01-02 09:30": at("2024-01-02 09:30"),
            "2024-01-02 09:30:00-05:00": at("2024-01-02 14:30"),
            "2024-01-02T09:30+0530": at("2024-01-02 04:00"),
            "2024-01-02T09:30:00.125Z": at("2024-01-02 09:30:00.125"),
            "1969-12-31T23:59:59.5Z": at("1969-12-31 23:59:59.5"),
            "2025-03-09 02:30:00": at("2025-03-09 02:30"),
            "2025-11-02 01:30:00-05:00": at("2025-11-02 06:30"),
            **dict.fromkeys(
                [
                    None,
                    "",
                    "pending",
                    "2024",
                    "2024-1-2",
                    "2024-02-30",
                    " 2024-01-02",
                    "2024-01-02\n",
                ]
            ),
            **dict.fromkeys(
                ["2024-01-02 25:00:00", "2024-01-02 09:30:00 EST", "09:30:00", "now"]
            ),
        },
    )


def test_source_timezone_applies_only_to_timestamps_without_offset(spark):
    cases = {
        "2024-07-01 09:30:00": at("2024-07-01 07:30"),
        "2024-07-01T09:30:00Z": at("2024-07-01 09:30"),
    }
    assert_maps(
        spark, "string", lambda x: times.parse_timestamp(x, "Europe/Paris"), cases
    )


@pytest.mark.parametrize(
    ("size", "start"),
    [
        ("1min", "2025-03-09 02:47"),
        ("5min", "2025-03-09 02:45"),
        ("15min", "2025-03-09 02:45"),
        ("30min", "2025-03-09 02:30"),
        ("hourly", "2025-03-09 02:00"),
        ("daily", "2025-03-09"),
        ("weekly", "2025-03-03"),
        ("monthly", "2025-03-01"),
    ],
)
def test_time_buckets_use_utc_during_dst_gap(spark, size, start):
    cases = dict.fromkeys([at("2025-03-09 02:47:59.999999"), at(start)], at(start))
    assert_maps(spark, "timestamp_ntz", lambda x: times.bucket_start(x, size), cases)


def test_rejects_unknown_bucket_sizes_and_lookbacks(spark):
    with pytest.raises(ValueError, match="fortnightly"):
        times.bucket_start(F.col("x"), "fortnightly")
    with pytest.raises(ValueError, match="3w"):
        timeframes.in_lookback(F.col("x"), "3w", F.col("x"))


def test_timestamp_output_formats(spark):
    def apply_formats(x):
        return F.array(
            times.format_iso_timestamp(x),
            times.format_to_minute(x),
            times.format_run_timestamp(x),
            times.file_stamp(x),
        )

    timestamps = [at("2025-03-09 02:30:05"), at("2025-03-09 02:30:05.25"), None]
    assert apply_column_function(spark, "timestamp_ntz", timestamps, apply_formats) == [
        [
            "2025-03-09T02:30:05",
            "2025-03-09 02:30",
            "2025-03-09_02-30-05",
            "20250309_023005",
        ],
        [
            "2025-03-09T02:30:05.250000",
            "2025-03-09 02:30",
            "2025-03-09_02-30-05",
            "20250309_023005",
        ],
        [None] * 4,
    ]


def test_timestamp_literals_are_converted_to_utc(spark):
    timestamp = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=7)))
    assert apply_column_function(
        spark, "int", [0], lambda _: times.timestamp_literal(timestamp)
    ) == [at("2025-01-01 05:00")]


@pytest.mark.parametrize(
    ("lookback", "first_inside"),
    [
        ("5d", "2024-03-26 12:00:00.000001"),
        ("1mo", "2024-02-29 12:00:00.000001"),
        ("1y", "2023-03-31 12:00:00.000001"),
        ("ytd", "2024-01-01"),
    ],
)
def test_lookbacks_use_calendar_units(spark, lookback, first_inside):
    as_of = at("2024-03-31 12:00")
    epsilon = timedelta(microseconds=1)
    cases = {
        at(first_inside) - epsilon: False,
        at(first_inside): True,
        as_of: True,
        as_of + epsilon: False,
    }
    assert_maps(
        spark,
        "timestamp_ntz",
        lambda x: timeframes.in_lookback(x, lookback, times.timestamp_literal(as_of)),
        cases,
    )


def test_number_parsing_is_strict(spark):
    def parse_with_sentinel(x):
        return F.nanvl(numbers.parse_number(x, missing="NaN"), F.lit(-1.0))

    invalid = dict.fromkeys(
        ["", " 1", "1 ", "1d", "0x10", "1,000", "$1", "1.2.3", "-", "nan"], -1.0
    )
    valid = {
        "1": 1.0,
        "+2.": 2.0,
        ".5": 0.5,
        "-1.5E3": -1500.0,
        "NaN": None,
        None: None,
    }
    assert_maps(spark, "string", parse_with_sentinel, valid | invalid)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(-(10**6), 10**6).map(lambda n: n / 1000),
        min_size=100,
    )
)
def test_fixed_text_rounds_like_python(spark, generated_values):
    inputs = [
        2.675,
        0.125,
        -0.001,
        0.005,
        12345678.0,
        2.0**53,
        2.0**63,
        -1.2345e30,
        *generated_values,
    ]
    assert apply_column_function(spark, "double", inputs, numbers.fixed_text) == [
        f"{value:.2f}" for value in inputs
    ]


def test_json_parsing_requires_entire_document_to_be_valid(spark):
    valid = dict.fromkeys(['{"a": 1}', " [1] \n", "null", '"text"', "3"], True)
    invalid = dict.fromkeys(
        [None, "", " ", '{"a": 1} x', '{"a": 1}]', "1, 2", "{}{}", '{"a":', "{'a': 1}"],
        False,
    )
    assert_maps(
        spark,
        "string",
        lambda x: json_values.parse_json_variant(x).isNotNull(),
        valid | invalid,
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            schemas.TEXT,
            {r'"é\n"': "é\n", '""': "", "1": None, "[]": None, "null": None},
        ),
        (
            schemas.DOUBLE,
            {"1": 1.0, "1.5": 1.5, "1e-7": 1e-7, '"1"': None, "true": None},
        ),
        (schemas.INT, {"7": 7, "7.5": None, "99999999999": None, '"7"': None}),
        (
            schemas.TIME,
            {'"2025-01-01T01:00:00+01:00"': at("2025-01-01"), "1735689600": None},
        ),
        (
            schemas.TEXT_LIST,
            {'["A", null]': ["A", None], "[]": [], '"A"': None, "[1]": None},
        ),
        (json_values.RAW_JSON, {'{"a": [1]}': '{"a":[1]}', '"x"': '"x"', "null": None}),
    ],
)
def test_json_type_mismatch_returns_null(spark, kind, cases):
    assert_maps(
        spark,
        "string",
        lambda x: json_values.json_as_type(F.parse_json(x), kind),
        cases,
    )


def test_template_values_are_substituted_literally(spark):
    cases = {"{other} 100%s $1 \\": "{literal} {other} 100%s $1 \\!"}
    assert_maps(
        spark,
        "string",
        lambda x: text.fill_template("{{literal}} {slot}!", {"slot": x}),
        cases,
    )
    with pytest.raises(ValueError, match="other"):
        text.fill_template("{other}", {"slot": F.lit("")})


def test_contains_word_matches_literally_with_ascii_boundaries(spark):
    cases = {
        "^A.B": True,
        "é^A.B_": True,
        "x^A.B ^A.B": True,
        "^AxB": False,
        "^A.B1": False,
        "z^A.B": False,
    }
    assert_maps(spark, "string", lambda x: text.contains_word(x, F.lit("^A.B")), cases)


def test_time_period_prefers_hourly_over_daily(spark):
    cases = {
        "Daily and HOURLY": "hourly",
        "daily": "daily",
        "weekly": "short-term",
        None: "short-term",
    }
    assert_maps(spark, "string", text.time_period, cases)
