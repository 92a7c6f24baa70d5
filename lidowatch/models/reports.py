"""Run the models on a data directory. ``cutoff`` separates the training period from the prediction period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lidowatch.models.forecast_bias import corrected_temperatures
from lidowatch.models.gauge_anomalies import score_readings
from lidowatch.models.nowcasts import nowcast_blooms, nowcast_ecoli
from lidowatch.models.site_clusters import cluster_profiles, build_quality_profiles
from lidowatch.models.site_lines import (
    estimate_discharge,
    fit_site_rating_curves,
    fit_water_temperature_regressions,
)
from lidowatch.plans import plan
from lidowatch.sources.tables import read_table, read_tables

DEFAULT_SAMPLE_CUTOFF = date(2026, 9, 1)
DEFAULT_FORECAST_CUTOFF = date(2026, 10, 26)


@plan
def predict_ecoli(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_SAMPLE_CUTOFF
) -> DataFrame:
    """Predict E. coli levels from rain, weather and flow for each stored day on or after the cutoff."""
    return nowcast_ecoli(
        *read_tables(spark, data_dir, "water_samples", "site_history"), cutoff
    )


@plan
def predict_cyanobacteria(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_SAMPLE_CUTOFF
) -> DataFrame:
    """Predict bloom probability from temperature, sun, wind and rain for each stored day on or after the cutoff."""
    return nowcast_blooms(
        *read_tables(spark, data_dir, "water_samples", "site_history"), cutoff
    )


@plan
def fit_water_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each site's water temperature on the trailing seven-day mean air temperature."""
    return fit_water_temperature_regressions(
        *read_tables(spark, data_dir, "water_samples", "site_history")
    )


@plan
def fit_rating_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each site's level-to-discharge rating curve, used to estimate flow when the discharge sensor fails."""
    return fit_site_rating_curves(read_table(spark, data_dir, "gauge_readings"))


@plan
def estimate_missing_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate discharge from the site's rating curve for stored days that have a level but no discharge."""
    return estimate_discharge(
        read_table(spark, data_dir, "site_history"), fit_rating_curves(spark, data_dir)
    )


@plan
def correct_forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_FORECAST_CUTOFF
) -> DataFrame:
    """Apply per-site bias correction to new maximum-temperature forecasts."""
    return corrected_temperatures(
        *read_tables(spark, data_dir, "forecast_issues", "weather_daily"), cutoff
    )


@plan
def cluster_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into four clusters by water quality so that each cluster can share a sampling plan."""
    return cluster_profiles(
        build_quality_profiles(read_table(spark, data_dir, "water_samples"))
    )


@plan
def detect_gauge_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against rainfall and the site's other gauges to detect outliers and gradual drift."""
    return score_readings(
        *read_tables(
            spark, data_dir, "gauge_readings", "weather_hourly", "series_config"
        )
    )
