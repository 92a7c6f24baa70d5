"""Daily statistics, fault detection, time series and approximate aggregates for the gauge feed."""

from pyspark.sql import DataFrame, SparkSession

from lidowatch.operators import gauge_curves, gauge_days, gauge_faults, gauge_sketches
from lidowatch.operators.components import find_station_groups
from lidowatch.plans import plan
from lidowatch.sources.tables import read_table, read_tables


def _read_gauge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gauge_readings")


@plan
def daily_gauge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, maximum and optional minimum of each configured series, without deduplication."""
    return gauge_days.configured_series_statistics(
        *read_tables(spark, data_dir, "gauge_readings", "series_config")
    )


@plan
def align_gauge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each site's four series into one row per day, after applying corrections and removing duplicates."""
    return gauge_days.corrected_daily_statistics(_read_gauge_readings(spark, data_dir))


@plan
def gauge_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of more than three hours in which a series has no valid reading."""
    return gauge_faults.detect_outages(_read_gauge_readings(spark, data_dir))


@plan
def gauge_flatlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors: periods of six hours or more in which a series reports a constant value."""
    return gauge_faults.detect_flatlines(_read_gauge_readings(spark, data_dir))


@plan
def gauge_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single readings that deviate sharply from their neighbors and would distort a daily maximum."""
    return gauge_faults.detect_spikes(_read_gauge_readings(spark, data_dir))


@plan
def time_weighted_gauge_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily means, which avoid bias from irregular reporting intervals."""
    return gauge_curves.time_weighted_means(_read_gauge_readings(spark, data_dir))


@plan
def resample_gauges_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to a common hourly grid, linearly interpolating gaps of up to six hours."""
    return gauge_curves.resample_hourly(_read_gauge_readings(spark, data_dir))


@plan
def downsample_gauge_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every series to four points per six hours (M4), preserving peaks and troughs."""
    return gauge_curves.downsample_m4(_read_gauge_readings(spark, data_dir))


@plan
def lock_level_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the water level difference across each site's lock at every upstream reading."""
    return gauge_curves.lock_level_differences(_read_gauge_readings(spark, data_dir))


@plan
def approx_gauge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for the low, typical and high values of every series."""
    return gauge_sketches.value_quantiles(_read_gauge_readings(spark, data_dir))


@plan
def approx_gauge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting sites and measurements per day and week."""
    return gauge_sketches.estimate_coverage(_read_gauge_readings(spark, data_dir))


@plan
def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay quantiles, to decide how long to wait for late data before finalizing a day."""
    return gauge_sketches.delivery_delay_quantiles(
        _read_gauge_readings(spark, data_dir)
    )


@plan
def shared_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of sites linked by shared gauge stations."""
    return find_station_groups(*read_tables(spark, data_dir, "sites", "series_config"))
