"""The individual filter, join and merge steps between the feeds and the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lidowatch.fields import (
    FORECAST_FIELDS,
    SAMPLE_VALUES,
    SITE_DAY_KEYS,
    STORED_MEASURES,
)
from lidowatch.operators import history, merge, submissions, weather
from lidowatch.operators.forecasts import get_latest_forecast
from lidowatch.operators.gauge_days import filter_accessible_series
from lidowatch.operators.shaping import conform_to_schema, repartition_by_keys
from lidowatch.plans import DEFAULT_RUN_DATE, plan
from lidowatch.schemas import TABLE_SCHEMAS
from lidowatch.sources.documents import decode_documents, published_days
from lidowatch.sources.tables import read_table, read_tables


def _read_fetched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.to_stored_weather(
        weather.latest_fetch_per_day(read_table(spark, data_dir, "weather_daily"))
    )


def _read_published_days(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = repartition_by_keys(
        read_table(spark, data_dir, "site_documents"), "site_id"
    )
    return published_days(
        decode_documents(documents, [*STORED_MEASURES, *SAMPLE_VALUES])
    )


@plan
def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest stored day."""
    return history.last_stored_days(read_table(spark, data_dir, "site_history"))


@plan
def filter_time_range(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Filter the hourly feed to each site's missing date range."""
    sites, stored, hourly = read_tables(
        spark, data_dir, "sites", "site_history", "weather_hourly"
    )
    return history.SiteDateRanges(
        history.missing_ranges(sites, stored, run_date)
    ).select(hourly, "ts_local")


@plan
def filter_forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven days of each site's latest forecast issue, with raw values."""
    return get_latest_forecast(read_table(spark, data_dir, "forecast_issues")).select(
        *SITE_DAY_KEYS, "issued_at", *FORECAST_FIELDS
    )


@plan
def join_hourly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fetched weather day to its peak hourly rainfall, which is null if there is no hourly data."""
    return weather.with_hourly_peak(
        _read_fetched_days(spark, data_dir),
        read_table(spark, data_dir, "weather_hourly"),
    )


@plan
def join_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fetched weather day to the gauge columns of the series its site can access."""
    sites, config, readings = read_tables(
        spark, data_dir, "sites", "series_config", "gauge_readings"
    )
    return history.with_gauge_columns(
        _read_fetched_days(spark, data_dir),
        readings,
        filter_accessible_series(config, sites),
    )


@plan
def conform_optional_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform fetched weather days to the full history schema, as when there is no hourly or gauge data."""
    return conform_to_schema(
        _read_fetched_days(spark, data_dir), TABLE_SCHEMAS["site_history"]
    )


@plan
def union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and fetched days, before deduplication by site and date."""
    return merge.union_with_stored_flag(
        read_table(spark, data_dir, "site_history"), _read_fetched_days(spark, data_dir)
    )


@plan
def dedup_keep_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the history from the weather feed, keeping existing rows unchanged."""
    return merge.insert_if_absent(
        read_table(spark, data_dir, "site_history"),
        _read_fetched_days(spark, data_dir),
        SITE_DAY_KEYS,
    )


@plan
def drop_overlaid_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published days without the columns sourced from the samples table."""
    return merge.drop_overlapping_columns(
        _read_published_days(spark, data_dir),
        read_table(spark, data_dir, "water_samples"),
    )


@plan
def overlay_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published days with their sample columns replaced by values from the samples table."""
    return merge.overlay_columns(
        _read_published_days(spark, data_dir),
        read_table(spark, data_dir, "water_samples"),
    )


@plan
def remove_replaced_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored samples that are not superseded by an accepted submission."""
    samples, raw_submissions = read_tables(
        spark, data_dir, "water_samples", "submissions"
    )
    return merge.anti_join(
        samples, submissions.accepted_submissions(raw_submissions), SITE_DAY_KEYS
    )
