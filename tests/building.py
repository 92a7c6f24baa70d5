"""Builders for small input tables and API responses. All test data here is synthetic."""

import json
import os
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lidowatch.fields import FORECAST_FIELDS, SAMPLE_FIELDS, WEATHER_FIELDS
from lidowatch.schemas import TABLE_SCHEMAS

SAMPLE_CSV_HEADER = ",".join(SAMPLE_FIELDS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the given day of October 2026; out-of-range numbers roll over into the surrounding months."""
    return date(2026, 10, 1) + timedelta(days=number - 1)


def timestamp_at(number: int, hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` after the start of ``day(number)``."""
    return datetime(2026, 10, 1) + timedelta(days=number - 1, hours=hours)


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    unknown_columns = {key for record in records for key in record} - {
        column for column, _ in columns
    }
    assert not unknown_columns, unknown_columns
    return pa.Table.from_pylist(
        records, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def make_table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write a complete data directory; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_stream_file(directory: Path, name: str, records: list[dict]) -> None:
    """Add a Parquet file to a stream's source directory, with a later modification time than the previous file."""
    directory.mkdir(exist_ok=True)
    file_index = len(list(directory.iterdir()))
    temp_path = directory / "_unfinished"
    pq.write_table(make_arrow_table(name, records), temp_path)
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(directory / f"{file_index}.parquet")


def make_site(site_id: int, **changes) -> dict:
    location = {
        "name": f"Lido {site_id}",
        "lat": 51.0,
        "lon": 4.0,
        "time_zone": "Europe/Brussels",
    }
    return {"site_id": site_id, **location, "gauge_access": True, **changes}


def make_series(
    site_id: int, prefix: str = "level", station: str = "weir", with_min: bool = False
) -> dict:
    return {
        "site_id": site_id,
        "prefix": prefix,
        "station": station,
        "parameter": "stage",
        "with_min": with_min,
    }


def with_sequential_ids(records: list[dict], id_column: str) -> list[dict]:
    """Assign ids from 1 in list order, preserving any existing ids."""
    return [
        {id_column: record_id, **record} for record_id, record in enumerate(records, 1)
    ]


def make_reading(
    local_ts: datetime | None, value, prefix: str = "level", site_id: int = 1, **changes
) -> dict:
    text = None if value is None else str(value)
    fields = {
        "ts_local": local_ts,
        "utc_offset_min": 0,
        "value_text": text,
        "received_at": local_ts or timestamp_at(1),
    }
    return {"site_id": site_id, "prefix": prefix, **fields, **changes}


def make_payload(
    kind: str, response, site_id: int = 1, issued_on: date = day(31), **changes
) -> dict:
    body = (
        response
        if response is None or isinstance(response, str)
        else json.dumps(response)
    )
    landed_at = datetime.combine(issued_on, datetime.min.time())
    return {
        "site_id": site_id,
        "kind": kind,
        "issued_on": issued_on,
        "landed_at": landed_at,
        "body": body,
        **changes,
    }


def make_weather_response(
    days: list[date], hours: dict[str, float | None] | None = None, **overrides
) -> dict:
    daily = {
        "time": [str(d) for d in days],
        **{field: [0] * len(days) for field in WEATHER_FIELDS},
    }
    return {
        "daily": daily | overrides,
        "hourly": {
            "time": list(hours or {}),
            "precipitation": [*(hours or {}).values()],
        },
    }


def make_forecast_response(days: list[date], **overrides) -> dict:
    daily = {
        "time": [str(d) for d in days],
        **{field: [0] * len(days) for field in FORECAST_FIELDS},
    }
    return {"daily": daily | overrides}


def make_run_payloads(
    site_id: int, issued_on: date, rain: dict[date, float]
) -> list[dict]:
    """Build the weather and forecast payloads for a successful run."""
    return [
        make_payload(
            "weather",
            make_weather_response(list(rain), precipitation_sum=list(rain.values())),
            site_id,
            issued_on,
        ),
        make_payload(
            "forecast", make_forecast_response([issued_on]), site_id, issued_on
        ),
    ]


def make_level_payloads(site_id: int, issued_on: date, level: float) -> list[dict]:
    """Build the catalog and gauge payloads for a run's level series."""
    values = [{"data": [[f"{issued_on}T12:00", level]]}]
    return [
        make_payload("catalog", [["id"], ["7"]], site_id, issued_on, prefix="level"),
        make_payload(
            "gauge", values, site_id, issued_on, prefix="level", series_id="7"
        ),
    ]


def make_document(rain: dict[int, float]) -> str:
    """Build a JSON document with the rainfall for the given days of October."""
    return json.dumps(
        {
            "daily": [
                {"day": str(day(number)), "precip_mm": mm}
                for number, mm in rain.items()
            ]
        }
    )
