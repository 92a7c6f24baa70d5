"""Conversion of the weather service's daily and hourly values into stored daily measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS, WEATHER_FIELDS
from lidowatch.functions.clock import to_local_date
from lidowatch.functions.weather import observed_sunshine_hours
from lidowatch.operators.merge import first_per_key
from lidowatch.operators.shaping import select_renamed


def latest_fetch_per_day(daily_df: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each site and day, with all of its columns."""
    return first_per_key(daily_df, SITE_DAY_KEYS, F.desc("fetched_at"))


def final_observations(daily_df: DataFrame) -> DataFrame:
    """Return the latest row for each site and day, considering only rows fetched after that day ended."""
    return latest_fetch_per_day(
        daily_df.filter(to_local_date("fetched_at") > F.col("day"))
    )


def to_stored_weather(
    daily_df: DataFrame, keys: Sequence[str] = SITE_DAY_KEYS
) -> DataFrame:
    """Select ``keys`` and the daily weather fields under their stored names, converting sunshine to hours."""
    renamed = select_renamed(daily_df, WEATHER_FIELDS, keys)
    return renamed.withColumn(
        "sunshine_hours", observed_sunshine_hours(F.col("sunshine_hours"))
    )


def with_hourly_peak(
    daily_df: DataFrame, hourly_df: DataFrame, keys: Sequence[str] = ("site_id",)
) -> DataFrame:
    """Add ``precip_peak_mm_h``, the maximum hourly precipitation per ``keys`` and local day, or null if unavailable."""
    peaks = hourly_df.groupBy(*keys, to_local_date("ts_local").alias("day")).agg(
        F.max("precipitation").alias("peak")
    )
    return daily_df.join(peaks, [*keys, "day"], "left").select(
        *daily_df.columns, F.col("peak").alias("precip_peak_mm_h")
    )
