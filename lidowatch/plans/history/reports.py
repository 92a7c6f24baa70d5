"""Reports on the daily history table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lidowatch.operators import history, site_reports
from lidowatch.plans import DEFAULT_RUN_DATE, plan
from lidowatch.sources.tables import read_table, read_tables


@plan
def combined_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history with trailing rain totals, same-day sample values and the compass label."""
    return history.build_daily_table(
        *read_tables(spark, data_dir, "site_history", "water_samples")
    )


@plan
def missing_date_range(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the date range still to fetch for each site, starting after its latest stored day."""
    return history.missing_ranges(
        *read_tables(spark, data_dir, "sites", "site_history"), run_date
    )


@plan
def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each site's history, which are never refetched, and report how much the feed could backfill."""
    return history.find_gaps(
        *read_tables(spark, data_dir, "site_history", "weather_daily")
    )


@plan
def frozen_day_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rain, temperature and wind values that the weather service later revised."""
    return history.detect_drift(
        *read_tables(spark, data_dir, "site_history", "weather_daily")
    )


@plan
def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind frequency and speed by site and compass point."""
    return site_reports.wind_direction_distribution(
        read_table(spark, data_dir, "site_history")
    )


@plan
def site_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather, discharge and sampling per site by month, by year and overall."""
    return site_reports.summarize_by_period(
        *read_tables(spark, data_dir, "site_history", "water_samples")
    )


@plan
def site_status_board(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one dashboard row per site: latest sample, latest stored rainfall and tomorrow's rain forecast."""
    tables = read_tables(
        spark, data_dir, "sites", "site_history", "water_samples", "forecast_issues"
    )
    return site_reports.build_status_board(*tables, run_date)
