"""Small, randomly generated test tables with ties, boundary values, duplicates and malformed data."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from lidowatch.fields import (
    FORECAST_FIELDS,
    GAUGE_STATISTICS,
    SAMPLE_FIELDS,
    SAMPLE_TYPES,
    SAMPLE_VALUES,
    STORED_MEASURES,
    WEATHER_FIELDS,
)
from tests.building import (
    timestamp_at,
    day,
    make_forecast_response,
    with_sequential_ids,
    make_payload,
    make_reading,
    make_series,
    make_site,
    make_weather_response,
)

SITE_IDS = [-7, 0, 1, 2, 3, 4, 5, 6, 2**40]
UNKNOWN_SITE_ID = 99
PREFIXES = [*GAUGE_STATISTICS, "Level"]

MEASUREMENT_VALUES = [
    None,
    0.0,
    0.0,
    0.05,
    0.1,
    0.15,
    0.25,
    1.0,
    2.345,
    4.95,
    19.95,
    22.5,
    54.0,
    67.5,
    100.0,
    540.0,
    -45.0,
]
NUMERIC_STRINGS = [
    "0",
    "1",
    "2",
    "1.0",
    "12.50",
    "18.55",
    "1e3",
    "2.5",
    "-3",
    ".5",
    "+7",
    " 8 ",
    "1255e-3",
    "3000000000",
]
INVALID_NUMERIC_STRINGS = [
    "",
    "--",
    "NaN",
    "inf",
    "1,25",
    "2f",
    "<15",
    "9.9e37",
    "1e12",
    "0x10",
    "١٢",
]
NOTES = [
    "",
    "NA",
    "null",
    " padded ",
    "a, b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "end\r",
    "a\\",
    "#1",
    "µg 水🦆",
]
INVALID_DATES = ["2026-02-30", "14/09/2026", "2026-9-1", "2026-10-01T00:00"]
JSON_REPLACEMENT_VALUES = [
    None,
    True,
    5,
    2.5,
    "",
    "x",
    "2026-02-30",
    "2026-10-01T24:00",
    [],
    [1],
    [[]],
    {},
    {"a": 1},
]
# Placeholders for JSON that ``json.dumps`` cannot produce: an object with a duplicate key, and a huge exponent.
RAW_JSON = {"@repeated": '{"a":1,"a":2}', "@huge": "1e999"}
# Suffixes that would close a JSON wrapper around the text and open another.
JSON_INJECTION_SUFFIXES = [
    '],"x":[',
    '],"items":[',
    ']},"x":{"y":[',
    ']},"items":{"y":[',
    "]}}",
]


def corrupt_json(random: Random, value):
    """Return a copy of a JSON value with one element removed, duplicated or replaced, at any depth."""
    if not isinstance(value, (list, dict)) or not value or random.random() < 0.08:
        return random.choice(JSON_REPLACEMENT_VALUES)
    corrupted = value.copy()
    key = random.choice(list(value) if isinstance(value, dict) else range(len(value)))
    action = random.random()
    if action < 0.12:
        del corrupted[key]
    elif action < 0.2 and isinstance(value, list):
        corrupted.append(value[key])
    else:
        corrupted[key] = corrupt_json(random, value[key])
    return corrupted


def serialize_response(random: Random, response, corruption_rate: float) -> str:
    """Serialize a response to JSON. With probability ``corruption_rate``, corrupt it, truncate it or add trailing data."""
    text = json.dumps(response, indent=random.choice([None, 1]))
    for placeholder, raw in RAW_JSON.items():
        text = text.replace(f'"{placeholder}"', raw)
    if random.random() >= corruption_rate:
        return text
    if random.random() < 0.75:
        return json.dumps(corrupt_json(random, response))
    split_index = random.randrange(len(text))
    suffix = random.choice(
        [
            "]",
            "}",
            " x",
            ",1",
            text,
            *JSON_INJECTION_SUFFIXES,
            random.choice(JSON_INJECTION_SUFFIXES) + text,
        ]
    )
    return random.choice(
        [text[:split_index], text[split_index:], text + suffix, text + suffix, "<html>"]
    )


def _random_subset(random: Random, items, fraction: float) -> list:
    return [item for item in items if random.random() < fraction]


def _add_duplicates(random: Random, records: list[dict]) -> list[dict]:
    with_duplicates = records + _random_subset(random, records, 0.1)
    return random.sample(with_duplicates, len(with_duplicates))


def _generate_measurements(random: Random, names) -> dict:
    return {name: random.choice(MEASUREMENT_VALUES) for name in names}


def generate_response(random: Random, kind: str, issued_on: date):
    """Generate a well-formed response of the given kind for a run issued on ``issued_on``."""
    past_days = [
        issued_on - timedelta(days=random.randrange(4))
        for _ in range(random.randrange(5))
    ]
    time_suffixes = [
        "T00:00",
        "T23:59:59",
        "T00:30+02:00",
        "T12:00:00.250Z",
        "T23:30:00-03:30",
    ]
    timestamps = [
        f"{local_day}{suffix}"
        for local_day in [*past_days, issued_on]
        for suffix in _random_subset(random, time_suffixes, 0.5)
    ]
    if kind == "weather":
        daily_values = {
            field: random.choices(MEASUREMENT_VALUES, k=len(past_days))
            for field in WEATHER_FIELDS
        }
        return make_weather_response(
            past_days, _generate_measurements(random, timestamps), **daily_values
        )
    if kind == "forecast":
        days = [
            issued_on + timedelta(days=random.randrange(-1, 9))
            for _ in range(random.randrange(9))
        ]
        daily_values = {
            field: random.choices(MEASUREMENT_VALUES, k=len(days))
            for field in FORECAST_FIELDS
        }
        return make_forecast_response(
            days,
            **daily_values
            | {"weathercode": random.choices([None, 3, 61.0], k=len(days))},
        )
    if kind == "catalog":
        return random.choice(
            [[], [["id"]], *[[["id"], [701, "raw"], ["700"]]] * 5, [[1], ["702"]]]
        )
    pairs = [
        [
            timestamp,
            random.choice(
                MEASUREMENT_VALUES + NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS
            ),
        ]
        for timestamp in timestamps
    ]
    trailing_items = _random_subset(
        random, [5, "x", [], None, {"data": "@repeated"}], 0.05
    )
    return random.choice(
        [[], [{}], [{"data": None}], *[[{"data": pairs}, *trailing_items]] * 9]
    )


def _generate_payloads(random: Random, site_ids: list[int]) -> list[dict]:
    requests = [
        ("weather", None),
        ("forecast", None),
        *[(kind, p) for kind in ("catalog", "gauge") for p in PREFIXES],
    ]
    records = [
        make_payload("tides", {}),
        make_payload("tides", "{"),
        make_payload("weather", None),
    ]
    for site_id in site_ids:
        for issued_on in _random_subset(random, map(day, range(27, 32)), 0.7):
            for kind, prefix in _random_subset(random, requests * 2, 0.65):
                body = serialize_response(
                    random, generate_response(random, kind, issued_on), 0.2
                )
                series_id = (
                    random.choice(["701", "701", "701", "702"])
                    if kind == "gauge"
                    else None
                )
                error = "HTTP 500" if random.random() < 0.05 else None
                records.append(
                    make_payload(
                        kind,
                        body,
                        site_id,
                        issued_on,
                        prefix=prefix,
                        series_id=series_id,
                        error=error,
                    )
                )
    return with_sequential_ids(random.sample(records, len(records)), "payload_id")


def _generate_document(random: Random) -> str:
    keys, values = [*STORED_MEASURES, "focus_ecoli", "focus_enterococci"], [
        *MEASUREMENT_VALUES,
        7,
        "1.5",
        True,
        [1],
        {},
    ]
    values = random.choice(
        [MEASUREMENT_VALUES, [*values, *RAW_JSON], [*values, *RAW_JSON]]
    )
    entries = [
        {"day": str(day(random.randrange(20, 34)))}
        | {key: random.choice(values) for key in _random_subset(random, keys, 0.9)}
        for _ in range(random.randrange(9))
    ]
    return serialize_response(random, {"daily": entries, "samples": "ignored"}, 0.25)


def _generate_sample_cells(random: Random, invalid_date_rate: float) -> dict[str, str]:
    cells = {
        name: random.choice(NUMERIC_STRINGS * 2 + INVALID_NUMERIC_STRINGS)
        for name in SAMPLE_VALUES
    }
    default_day = random.choice(
        ["", *[str(day(day_number)) for day_number in range(22, 32)]]
    )
    day_text = (
        random.choice(INVALID_DATES)
        if random.random() < invalid_date_rate
        else default_day
    )
    return cells | {"day": day_text, "notes": random.choice(NOTES)}


def _generate_sample_csv(random: Random) -> str:
    header = random.choice(
        [
            SAMPLE_FIELDS,
            SAMPLE_FIELDS,
            random.sample([*SAMPLE_FIELDS, "notes", "Day", "who"], 17),
        ]
    )
    samples = [
        _generate_sample_cells(random, 0.02) for _ in range(random.randrange(16))
    ]
    ragged_rows = [
        [
            cells.get(name, "?")
            for name in [*header, "extra"][: random.randrange(12, 20)]
        ]
        for cells in samples
    ]
    lines = []
    for row in [header, *ragged_rows]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        lines += [buffer.getvalue()[:-2], *_random_subset(random, ["", " \t"], 0.05)]
    text = random.choice(["\n", "\r\n"]).join(lines) + random.choice(["", "\n"])
    return random.choice(["", "\N{BYTE ORDER MARK}" + text, *[text] * 8])


def _generate_submission(random: Random, site_id: int) -> dict:
    padding = [
        "",
        "",
        "",
        " ",
        "\t",
        "\n",
        "\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
    ]
    cells = _random_subset(random, _generate_sample_cells(random, 0.1).items(), 0.95)
    padded = {
        name: random.choice(padding) + text + random.choice(padding)
        for name, text in cells
    }
    return {
        "site_id": site_id,
        "submitted_at": random.choice([None, timestamp_at(random.randrange(30))]),
        **padded,
    }


def _generate_stored_sample(random: Random) -> dict:
    values_by_type = {
        "double": [*MEASUREMENT_VALUES, -5.0, 40.0, 12.3],
        "bigint": [None, -1, 0, 0, 1, 7, 54, 100, 2400],
        "int": [None, 0, 0, 1, 1, 1, 2],
        "string": [None, *NOTES],
    }
    return {
        name: random.choice(values_by_type[SAMPLE_TYPES[name]])
        for name in SAMPLE_VALUES
    }


def _generate_readings(random: Random, site_ids: list[int]) -> list[dict]:
    one_microsecond = timedelta(microseconds=1)
    intervals = [
        timedelta(minutes=minutes)
        for minutes in (0, 10, 10, 10, 20, 20, 30, 30, 60, 60, 60, 180, 360)
    ]
    records = []
    for site_id in site_ids:
        # The first site has every series, each with enough readings for curve fitting.
        has_all_series = site_id == site_ids[0]
        for prefix in _random_subset(random, PREFIXES, 1 if has_all_series else 0.85):
            # Site 0's clocks are reset to just before the Unix epoch; the other sites span the end of DST.
            clock_skew = (
                datetime(1969, 12, 30) - timestamp_at(23)
                if site_id == 0
                else timedelta()
            )
            grid_time, value = timestamp_at(23), "1.25"
            for _ in range(
                300 if has_all_series else random.choice([1, 5, 120, 120, 120])
            ):
                grid_time += random.choice(intervals)
                instant = (
                    grid_time + random.choice([0, 0, 0, 0, 1, -1]) * one_microsecond
                )
                if random.random() < 0.25:
                    value = random.choice(
                        [
                            "1.25",
                            "1250e-3",
                            "1.35",
                            "1.3505",
                            "1.26",
                            "1.2515",
                            "0",
                            "-0.4",
                        ]
                    )
                text = (
                    random.choice([None, "9", *INVALID_NUMERIC_STRINGS])
                    if random.random() < 0.1
                    else value
                )
                offset = random.choice([120, 120, 120, 60, -210])
                metadata = {
                    "utc_offset_min": random.choice([offset] * 30 + [None]),
                    "received_at": instant
                    + timedelta(hours=random.choice([-1, 0, 0, 0, 0, 1, 48, 49, 200])),
                }
                ts_local = random.choice(
                    [instant + clock_skew + timedelta(minutes=offset)] * 30 + [None]
                )
                records.append(
                    make_reading(ts_local, text, prefix, site_id, **metadata)
                )
    return _add_duplicates(
        random,
        with_sequential_ids(
            sorted(records, key=lambda record: record["received_at"]), "reading_id"
        ),
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    random = Random(seed)

    def sample_site_ids() -> list[int]:
        return _random_subset(random, [*SITE_IDS, UNKNOWN_SITE_ID], 0.85)

    def sample_days(start: int) -> list[date]:
        return _random_subset(
            random, map(day, range(start, random.randrange(20, 35))), 0.85
        )

    def sample_fetch_times(start: datetime) -> list[datetime]:
        return [
            start + timedelta(hours=hours)
            for hours in _random_subset(random, (0, 24, 200), 0.6)
        ]

    # Sites lie on both sides of the antimeridian, a few kilometres apart or at identical coordinates.
    coordinates = [
        (60 + 0.03 * lat_step, lon)
        for lat_step in range(3)
        for lon in (179.9, 179.99, -179.95)
    ]
    return {
        "sites": [
            make_site(
                site_id,
                name=random.choice(NOTES),
                lat=lat,
                lon=lon,
                gauge_access=random.random() < 0.8,
            )
            for site_id, (lat, lon) in zip(
                SITE_IDS, random.choices(coordinates, k=len(SITE_IDS))
            )
        ],
        "series_config": [
            make_series(
                site_id,
                prefix,
                f"station {random.randrange(90)}",
                random.random() < 0.5,
            )
            for site_id in sample_site_ids()
            for prefix in _random_subset(random, PREFIXES, 0.8)
        ],
        "payloads": _generate_payloads(random, sample_site_ids()),
        "site_documents": [
            {"site_id": site_id, "body": _generate_document(random)}
            for site_id in sample_site_ids()
        ],
        "sample_files": [
            {"site_id": site_id, "content": _generate_sample_csv(random)}
            for site_id in sample_site_ids()
        ],
        "submissions": _add_duplicates(
            random,
            with_sequential_ids(
                [_generate_submission(random, s) for s in sample_site_ids() * 12], "seq"
            ),
        ),
        "site_history": [
            {"site_id": site_id, "day": stored_day}
            | _generate_measurements(
                random, random.choice([STORED_MEASURES] * 4 + [WEATHER_FIELDS.values()])
            )
            for site_id in sample_site_ids()
            for stored_day in [
                *_random_subset(random, [date(1969, 12, 31), day(-900)], 0.3),
                *sample_days(random.choice([-80, -80, 15])),
            ]
        ],
        "water_samples": [
            {"site_id": site_id, "day": sampled_on, **_generate_stored_sample(random)}
            for site_id in sample_site_ids()
            for sampled_on in _random_subset(
                random, [day(-400), *sample_days(-85)], 0.4
            )
        ],
        "weather_daily": _add_duplicates(
            random,
            [
                {
                    "site_id": site_id,
                    "day": observed_on,
                    "fetched_at": fetched_at,
                    **_generate_measurements(random, WEATHER_FIELDS),
                }
                for site_id in sample_site_ids()
                for observed_on in [day(-59), day(-58), *sample_days(12)]
                for fetched_at in sample_fetch_times(
                    datetime.combine(observed_on, datetime.min.time())
                )
            ],
        ),
        "weather_hourly": [
            {
                "site_id": site_id,
                "ts_local": ts_local,
                "fetched_at": fetched_at,
                **_generate_measurements(random, ["precipitation"]),
            }
            for site_id in sample_site_ids()
            for fraction in [random.choice([0.15, 0.6, 1])]
            for ts_local in _random_subset(
                random,
                [
                    None,
                    timestamp_at(26, 0.5),
                    *[timestamp_at(22, hour) for hour in range(260)],
                ],
                fraction,
            )
            for fetched_at in sample_fetch_times(ts_local or timestamp_at(1))
            + sample_fetch_times(ts_local or timestamp_at(1))
        ],
        "forecast_issues": _add_duplicates(
            random,
            [
                {
                    "site_id": site_id,
                    "issued_at": timestamp_at(day_number, hour),
                    "day": day(day_number + lead_days),
                }
                | _generate_measurements(random, FORECAST_FIELDS)
                | {"weathercode": random.choice([None, 61])}
                for site_id in sample_site_ids()
                for day_number in _random_subset(random, range(22, 33), 0.6)
                for hour in _random_subset(random, (0, 23.5), 0.7)
                for lead_days in _random_subset(
                    random, random.choice([range(-1, 9)] * 4 + [(-1, 7)]), 0.9
                )
            ],
        ),
        "gauge_readings": _generate_readings(random, sample_site_ids()),
    }
