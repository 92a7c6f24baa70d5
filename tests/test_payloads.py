"""Tests for validating and decoding API responses. The malformed response bodies are synthetic."""

import json
import re
from datetime import datetime
from random import Random

import pytest

from lidowatch.fields import FORECAST_FIELDS, WEATHER_FIELDS
from lidowatch.sources.payloads import PAYLOAD_KINDS, decode_payloads
from tests.building import day, with_sequential_ids, make_payload
from tests.comparing import rows
from tests.odd_tables import generate_response, serialize_response

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"T([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?"
)
BLOCKS = {
    "weather": [
        ("daily", WEATHER_FIELDS, DATE_PATTERN),
        ("hourly", ["precipitation"], TIMESTAMP_PATTERN),
    ],
    "forecast": [("daily", FORECAST_FIELDS, DATE_PATTERN)],
}


def is_list_of(value, *types) -> bool:
    return type(value) is list and all(type(item) in types for item in value)


def get_timestamp_status(timestamp_patterns: list[tuple[object, str]]) -> str:
    try:
        return (
            "sound"
            if all(
                re.fullmatch(pattern, ts) and datetime.fromisoformat(ts)
                for ts, pattern in timestamp_patterns
            )
            else "bad_time"
        )
    except (TypeError, ValueError):
        return "bad_time"


def get_array_payload_status(kind: str, response) -> str:
    timestamp_patterns, lengths_match = [], True
    for name, fields, pattern in BLOCKS[kind]:
        block = response.get(name) if type(response) is dict else None
        if type(block) is not dict or type(block.get("time")) is not list:
            return "bad_shape"
        if not all(
            is_list_of(block.get(field), int, float, type(None)) for field in fields
        ):
            return "bad_shape"
        if "weathercode" in fields and any(
            code and code % 1 for code in block["weathercode"]
        ):
            return "bad_shape"
        lengths_match &= all(
            len(block[field]) == len(block["time"]) for field in fields
        )
        timestamp_patterns += [(ts, pattern) for ts in block["time"]]
    return (
        get_timestamp_status(timestamp_patterns) if lengths_match else "unequal_lengths"
    )


def get_gauge_payload_status(response) -> str:
    if type(response) is not list or not is_list_of(response[:1], dict):
        return "bad_shape"
    pairs = response[0].get("data") if response else None
    if pairs is None:
        return "sound"
    if not is_list_of(pairs, list) or any(
        len(pair) != 2 or type(pair[1]) in (bool, list, dict) for pair in pairs
    ):
        return "bad_shape"
    return get_timestamp_status([(ts, TIMESTAMP_PATTERN) for ts, _ in pairs])


def reference_payload_status(kind: str, body: str) -> str:
    try:
        response = json.loads(body)
    except ValueError:
        return "not_json"
    if kind == "catalog":
        matches_schema = is_list_of(response, list) and all(
            row and is_list_of(row, str, int) for row in response
        )
        return "sound" if matches_schema else "bad_shape"
    return (
        get_gauge_payload_status(response)
        if kind == "gauge"
        else get_array_payload_status(kind, response)
    )


@pytest.fixture
def decode(table):
    return lambda *records: decode_payloads(
        table("payloads", with_sequential_ids(list(records), "payload_id"))
    )


@pytest.mark.parametrize("kind", PAYLOAD_KINDS)
def test_statuses_match_reference_validator(decode, kind):
    rng = Random(kind)
    bodies = {
        serialize_response(rng, generate_response(rng, kind, day(31)), 0.9)
        for _ in range(1500)
    }
    statuses = dict(
        rows(decode(*[make_payload(kind, body) for body in bodies]), "body", "status")
    )
    assert statuses == {body: reference_payload_status(kind, body) for body in bodies}
    assert {"sound", "not_json", "bad_shape"} <= set(statuses.values())


def test_failed_requests_and_unknown_kinds_are_invalid(decode):
    decoded_df = decode(
        make_payload("catalog", [], error="HTTP 500"),
        make_payload("gauge", None),
        make_payload("tides", []),
    )
    assert rows(decoded_df, "payload_id", "status") == [
        (1, "failed"),
        (2, "failed"),
        (3, "bad_shape"),
    ]


def test_only_first_gauge_series_is_validated(decode):
    first_series = {"data": [["2026-10-31T00:30+01:00", "2"]]}
    invalid_series = [
        '{"data": [["never"]]}',
        '{"data": 5}',
        "null",
        "5",
        '"x"',
        "[]",
        '{"data": {"a": 1, "a": 2}}',
    ]
    decoded_df = decode(
        *[
            make_payload("gauge", f"[{json.dumps(first_series)}, {second_series}]")
            for second_series in invalid_series
        ]
    )
    assert {
        (row.status, row.gauge[0].value, len(row.gauge)) for row in decoded_df.collect()
    } == {("sound", 2.0, 1)}
    assert rows(
        decode(make_payload("gauge", [json.dumps(first_series), 5])), "status"
    ) == [("bad_shape",)]
