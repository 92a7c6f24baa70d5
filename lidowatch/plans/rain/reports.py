"""Rainfall totals, events and data quality checks, based on the daily history and the hourly feed."""

from pyspark.sql import DataFrame, SparkSession

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.operators import hourly_rain, rain
from lidowatch.operators.neighbours import estimate_missing_rain
from lidowatch.operators.site_reports import level_response_by_lag
from lidowatch.plans import plan
from lidowatch.sources.tables import read_table, read_tables


@plan
def trailing_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24, 48 and 72 hour rain totals for each stored day, using row-based windows."""
    return rain.with_trailing_totals(
        read_table(spark, data_dir, "site_history").select(*SITE_DAY_KEYS, "precip_mm")
    )


@plan
def wettest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten sites by 72-hour rainfall, to prioritize sampling."""
    return rain.wettest_sites_per_day(
        *read_tables(spark, data_dir, "site_history", "sites")
    )


@plan
def antecedent_rain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate catchment wetness as a rain total with daily decay instead of a 72-hour cutoff."""
    return rain.antecedent_precipitation_index(
        read_table(spark, data_dir, "site_history")
    )


@plan
def fill_rain_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily rainfall from the three nearest sites within 10 km."""
    return estimate_missing_rain(*read_tables(spark, data_dir, "sites", "site_history"))


@plan
def level_response_to_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and lag of each site's water level rise after rain."""
    return level_response_by_lag(read_table(spark, data_dir, "site_history"))


@plan
def daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hourly rainfall of each local day and the hour it occurred."""
    return hourly_rain.peak_hours(read_table(spark, data_dir, "weather_hourly"))


@plan
def rolling_hourly_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24, 48 and 72 hour rain totals for each hour, using time-based windows."""
    return hourly_rain.rolling_totals(read_table(spark, data_dir, "weather_hourly"))


@plan
def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each site's hourly rainfall into events, with their duration, total and peak."""
    return hourly_rain.sessionize_rain_events(
        read_table(spark, data_dir, "weather_hourly")
    )


@plan
def reconcile_hourly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's reported precipitation with the sum of its hourly values."""
    return hourly_rain.reconcile_daily_totals(
        *read_tables(spark, data_dir, "weather_daily", "weather_hourly")
    )
