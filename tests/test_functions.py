"""Tests for column expressions, covering edge cases and randomized comparisons with the standard library."""

import csv
import io
import json
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lidowatch.functions import clock, numbers, text, weather
from lidowatch.functions.csv_text import parse_csv_record, split_csv_records
from lidowatch.functions.json_text import is_json, parse_json
from tests.odd_tables import JSON_INJECTION_SUFFIXES

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def evaluate(spark):
    def apply_to_values(function, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return df.select(function(F.col("value"))).toArrow()[0].to_pylist()

    return apply_to_values


@pytest.fixture
def check(evaluate):
    def assert_outputs(function, expected: dict):
        assert dict(zip(expected, evaluate(function, expected))) == expected

    return assert_outputs


def test_parse_number_accepts_only_decimal_or_scientific_notation(check):
    check(
        numbers.parse_number,
        {
            "7": 7,
            " -1.5 ": -1.5,
            ".5": 0.5,
            "5.": 5,
            "+1250e-3": 1.25,
            "1e-999999999": 0,
        },
    )
    invalid = [
        "",
        ".",
        "--",
        "NaN",
        "inf",
        "Infinity",
        "1,25",
        "2f",
        "1d",
        "0x1p3",
        "<15",
        "1 300",
        "1\n",
        "١",
        None,
    ]
    check(
        numbers.parse_number,
        dict.fromkeys([*invalid, "1e12", "-9.9e37", "1e999999999"]),
    )


def test_decimal_places_matches_python_decimal(check):
    mantissas = [
        "0",
        "0.000",
        "100",
        "12.50",
        ".25",
        "5.",
        "-1.00000000000000000001",
        "+1250",
    ]
    numeric_strings = [
        mantissa + exponent
        for mantissa in mantissas
        for exponent in ["", "e0", "E3", "e-1", "e-03", "e+1 "]
    ]
    exponents = {
        number: Decimal(number).normalize().as_tuple().exponent
        for number in numeric_strings
    }
    check(
        numbers.decimal_places,
        {number: max(0, -exponent) for number, exponent in exponents.items()},
    )


def test_round_decimal_rounds_half_to_even(check):
    check(
        lambda value: numbers.round_decimal(value, 1),
        {0.05: 0.0, 0.15: 0.2, 0.25: 0.2, 0.35: 0.4, None: None},
    )


def test_decimal_sum_does_not_depend_on_partitioning(spark):
    df = spark.range(1000).select(F.lit(0.1).alias("amount"))
    assert {
        df.repartition(num_partitions).agg(numbers.decimal_sum("amount")).first()[0]
        for num_partitions in (1, 16)
    } == {100.0}


def test_sunshine_hours_match_python_float_rounding_for_every_second_of_day(check):
    seconds = [float(second) for second in range(86_401)]
    check(
        weather.observed_sunshine_hours,
        {second: round(second / 3600, 2) for second in seconds} | {None: None},
    )
    check(
        weather.forecast_sunshine_hours,
        {second: round(second / 3600, 1) for second in seconds} | {0.0: None},
    )


def test_compass_point_rounds_ties_to_even_sector_and_wraps_angles(check):
    angles_by_point = {
        "N": [0.0, 22.5, 337.5, 360.0],
        "NO": [22.6, 405.0],
        "O": [67.5, 112.5],
        "ZO": [135.0],
        "Z": [157.5, 202.5],
        "ZW": [225.0],
        "W": [247.5, 292.5],
        "NW": [-45.0],
        "": [None, NAN, INFINITY],
    }
    check(
        weather.to_compass_point,
        {angle: point for point, angles in angles_by_point.items() for angle in angles},
    )
    check(weather.to_compass_point, {"90": "O", "abc": ""})
    check(
        lambda degrees: weather.to_compass_point(degrees, "NESW"),
        {100.0: "E", 280.0: "W"},
    )


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = [
        "2026-02-29",
        "2026-2-1",
        "2026-02",
        " 2026-02-01",
        "2026-02-01\n",
        "2026-02-01T00:00",
        "0000-01-01",
        "",
    ]
    check(clock.parse_date, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)})


def test_timestamp_parsing_preserves_local_time_and_offset(check):
    # This local time does not exist in the session time zone because it falls in the DST gap.
    dst_gap_time = datetime(2026, 3, 29, 2, 30)
    malformed = [
        "2026-03-29",
        "2026-03-29 02:30",
        "2026-03-29T24:00",
        "2026-03-29T02:30:61",
        "2026-03-29T02:30+1",
    ]
    check(
        clock.parse_local_timestamp,
        {
            "2026-03-29T02:30": dst_gap_time,
            "2026-03-29T02:30-03:30": dst_gap_time,
            "2026-03-29T02:30:00.1234567Z": dst_gap_time.replace(microsecond=123456),
            **dict.fromkeys(malformed),
        },
    )
    offsets = {
        "": None,
        ":00.000": None,
        "Z": 0,
        "+02:00": 120,
        ":00-03:30": -210,
        "-00:30": -30,
    }
    check(
        clock.parse_utc_offset,
        {f"2026-03-29T02:30{suffix}": minutes for suffix, minutes in offsets.items()},
    )


@pytest.mark.parametrize(
    "time", ["1969-12-31 23:59:59.999999", "2026-03-29 02:30:00", "2026-10-25 02:00:00"]
)
def test_time_buckets_round_down_before_epoch_and_at_dst_transitions(spark, time):
    hour = clock.from_micros(
        clock.floor_to_multiple(clock.to_micros("time"), clock.MICROS_PER_HOUR)
    ).cast("string")
    assert (
        spark.sql(f"select timestamp_ntz '{time}' as time").select(hour).first()[0]
        == f"{time[:13]}:00:00"
    )


def test_trim_whitespace_handles_unicode_and_preserves_inner_whitespace(check):
    check(
        text.trim_whitespace,
        {
            "\N{IDEOGRAPHIC SPACE}\t a \n b\N{NO-BREAK SPACE}\r\n": "a \n b",
            " ": "",
            None: "",
        },
    )


def test_fill_empty_preserves_zero(check):
    check(text.fill_empty, {"0": "0", " ": " ", "": "—", None: "—"})


def _random_texts(tokens: list[str], count: int, token_limit: int) -> set[str]:
    random = Random(0)
    return {
        "".join(random.choices(tokens, k=random.randrange(token_limit)))
        for _ in range(count)
    }


def test_is_json_matches_standard_library(check):
    def is_valid(candidate: str) -> bool:
        try:
            json.loads(candidate, parse_constant=int)
        except ValueError:
            return False
        return True

    tokens = [
        *'[]{},: \n1"\\',
        '"a"',
        '{"a":',
        "null",
        "NaN",
        "'a'",
        "0",
        ".5",
        "-",
        "[1]",
        "{}",
    ]
    check(
        is_json,
        {
            candidate: is_valid(candidate)
            for candidate in _random_texts(tokens, 20_000, 7)
        },
    )


def test_parse_json_requires_well_formed_input_matching_schema(check):
    invalid = [
        '{"a":[1]',
        '{"a":[1]} x',
        '{"a":[1]}]',
        '{"a":[1]},{}',
        '[{"a":[1]}]',
        '{"a":["1"]}',
        "null",
        "",
    ]
    invalid += [
        '{"a":[1]}' + suffix + trailing
        for suffix in JSON_INJECTION_SUFFIXES
        for trailing in ("", "{}")
    ]
    check(
        lambda body: parse_json(body, "struct<a array<double>>"),
        {
            ' {"b":{},"a":[0],"a":[1,null]}\n': {"a": [1.0, None]},
            "{}": {"a": None},
            **dict.fromkeys(invalid),
        },
    )


def _split_csv(content):
    return F.transform(split_csv_records(content), parse_csv_record)


def test_csv_parsing_matches_standard_library(check):
    contents = _random_texts([*'a,,""\n\\é', "\r\n", " b"], 5000, 25)
    check(
        _split_csv,
        {
            content: [*filter(None, csv.reader(io.StringIO(content, newline="")))]
            for content in contents
        },
    )


def test_csv_parsing_drops_byte_order_mark_and_blank_lines(check):
    content = '\N{BYTE ORDER MARK}"a,b",c\r\n \t\r\n" "\n,\n'
    check(
        _split_csv,
        {content: [["a,b", "c"], [" "], ["", ""]], "\N{BYTE ORDER MARK}": []},
    )


def test_csv_parsing_does_not_truncate_long_fields(evaluate):
    note = 'line, with "quotes"\r\n' * 50_000
    assert evaluate(_split_csv, ['a,"' + note.replace('"', '""') + '"\n']) == [
        [["a", note]]
    ]
