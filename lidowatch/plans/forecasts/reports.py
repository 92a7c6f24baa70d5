"""Reports on the coming week's forecast and the accuracy of past forecasts."""

from pyspark.sql import DataFrame, SparkSession

from lidowatch.operators import forecasts
from lidowatch.plans import plan
from lidowatch.sources.tables import read_tables


@plan
def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecasts against observed weather, per site and lead time."""
    return forecasts.forecast_error_metrics(
        *read_tables(spark, data_dir, "forecast_issues", "weather_daily")
    )


@plan
def rain_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast rain probability with observed rain frequency across all sites."""
    return forecasts.rain_calibration_bins(
        *read_tables(spark, data_dir, "forecast_issues", "weather_daily")
    )


@plan
def rain_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing rainfall totals for the forecast week, to identify upcoming days that follow heavy rain."""
    return forecasts.forecast_trailing_totals(
        *read_tables(spark, data_dir, "site_history", "forecast_issues")
    )
