"""Parsing, filtering and deduplication of the raw gauge feed.

A reading's instant is its local timestamp minus its UTC offset, which disambiguates the repeated hour at
the end of daylight saving time. The ``at`` column stores it as microseconds since the Unix epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import SERIES_KEYS
from lidowatch.functions.clock import MICROS_PER_MINUTE, to_local_date, to_micros
from lidowatch.functions.numbers import parse_number
from lidowatch.operators.shaping import with_columns_evaluated_once


def with_parsed_value(readings: DataFrame) -> DataFrame:
    """Add a numeric ``value`` column, which is null if ``value_text`` cannot be parsed."""
    return with_columns_evaluated_once(
        readings, value=parse_number(F.col("value_text"))
    )


def with_local_day(readings: DataFrame) -> DataFrame:
    """Drop readings without a local timestamp and add the local ``day``."""
    return readings.filter(F.isnotnull("ts_local")).withColumn(
        "day", to_local_date("ts_local")
    )


def reading_instant() -> Column:
    """Return a reading's instant in epoch microseconds, or null if its local timestamp or UTC offset is missing."""
    return (
        to_micros("ts_local")
        - F.col("utc_offset_min").cast("bigint") * MICROS_PER_MINUTE
    )


def with_instant(readings: DataFrame) -> DataFrame:
    """Drop readings without a local timestamp or UTC offset, and add the local ``day`` and ``at``."""
    return (
        with_local_day(readings)
        .filter(F.isnotnull("utc_offset_min"))
        .withColumn("at", reading_instant())
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that have both an instant and a value, including duplicates and corrections."""
    return with_parsed_value(with_instant(readings)).filter(F.isnotnull("value"))


def latest_per_instant(valid_readings: DataFrame) -> DataFrame:
    """Return the ID, value and UTC offset of the last reading sent for each series and instant ``at``."""
    latest_cols = [
        F.max_by(name, "reading_id").alias(name) for name in ("value", "utc_offset_min")
    ]
    return valid_readings.groupBy(*SERIES_KEYS, "at").agg(
        F.max("reading_id").alias("reading_id"), *latest_cols
    )


def deduplicate_readings(
    readings: DataFrame, prefixes: Sequence[str] | None = None
) -> DataFrame:
    """Keep the last valid reading sent for each series and instant ``at``, with its ID, value and UTC offset.

    Implemented as an aggregation, so duplicates are combined map-side before the shuffle.
    """
    if prefixes:
        readings = readings.filter(F.col("prefix").isin(*prefixes))
    return latest_per_instant(filter_valid_readings(readings))


def when_series(prefix: str, column: Column | str = "value") -> Column:
    """Return ``column`` for rows of the series with the given ``prefix``, and null otherwise."""
    return F.when(
        F.col("prefix") == prefix, F.col(column) if isinstance(column, str) else column
    )
