"""Explicit schemas for the input tables. Schemas are never inferred, so an all-null column keeps its type."""

from collections.abc import Iterable, Mapping

from lidowatch.fields import (
    FORECAST_FIELDS,
    SAMPLE_FIELDS,
    SAMPLE_TYPES,
    STORED_MEASURES,
    WEATHER_FIELDS,
)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def uniform_ddl(column_names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string in which every column has the same type."""
    return to_ddl(dict.fromkeys(column_names, data_type))


FORECAST_VALUES_DDL = to_ddl(
    dict.fromkeys(FORECAST_FIELDS, "double") | {"weathercode": "int"}
)

TABLE_SCHEMAS = {
    "sites": "site_id bigint, name string, lat double, lon double, time_zone string, gauge_access boolean",
    "series_config": "site_id bigint, prefix string, station string, parameter string, with_min boolean",
    "payloads": (
        "payload_id bigint, site_id bigint, kind string, prefix string, issued_on date, "
        "landed_at timestamp_ntz, series_id string, start_day date, end_day date, body string, error string"
    ),
    "site_documents": "site_id bigint, body string",
    "sample_files": "site_id bigint, content string",
    "dutch_documents": "site_id bigint, body string",
    "dutch_sample_files": "site_id bigint, content string",
    "submissions": (
        f"seq bigint, site_id bigint, submitted_at timestamp_ntz, {uniform_ddl(SAMPLE_FIELDS, 'string')}"
    ),
    "site_history": f"site_id bigint, day date, {uniform_ddl(STORED_MEASURES, 'double')}",
    "water_samples": f"site_id bigint, {to_ddl(SAMPLE_TYPES)}",
    "weather_daily": (
        f"site_id bigint, day date, fetched_at timestamp_ntz, {uniform_ddl(WEATHER_FIELDS, 'double')}"
    ),
    "weather_hourly": (
        "site_id bigint, ts_local timestamp_ntz, precipitation double, fetched_at timestamp_ntz"
    ),
    "forecast_issues": f"site_id bigint, issued_at timestamp_ntz, day date, {FORECAST_VALUES_DDL}",
    "gauge_readings": (
        "reading_id bigint, site_id bigint, prefix string, ts_local timestamp_ntz, utc_offset_min int, "
        "value_text string, received_at timestamp_ntz"
    ),
}
