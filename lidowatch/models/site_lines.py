"""Fit per-site least-squares regressions using partial aggregation instead of collecting each site's rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.functions.clock import MICROS_PER_HOUR, floor_to_multiple
from lidowatch.functions.numbers import decimal_mean
from lidowatch.functions.statistics import (
    decimal_median,
    regression_rmse,
    has_multiple_values,
)
from lidowatch.operators.readings import deduplicate_readings, when_series
from lidowatch.operators.water_quality import plausible_temperature


def _fit_linear_regressions(
    points: DataFrame, y: Column, x: Column, min_points: int
) -> DataFrame:
    """Return the point count, intercept, slope and RMSE for each site with enough points and non-constant ``x``."""
    regressions = points.groupBy("site_id").agg(
        F.count("*").alias("points"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        regression_rmse(y, x).alias("rmse"),
        has_multiple_values(x).alias("is_defined"),
    )
    return regressions.filter(
        F.col("is_defined") & (F.col("points") >= min_points)
    ).drop("is_defined")


def fit_water_temperature_regressions(
    samples: DataFrame, history: DataFrame, min_samples: int = 8
) -> DataFrame:
    """Regress water temperature on the trailing seven-day mean air temperature for each site."""
    water_temps = samples.select(
        *SITE_DAY_KEYS, plausible_temperature().alias("water")
    ).dropna()
    air_temps = history.select(*SITE_DAY_KEYS, F.col("temp_mean_c").alias("air"))
    # Union rather than join, so a sample is kept even if its day is missing from the history.
    week_window = (
        Window.partitionBy("site_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    temperatures = water_temps.unionByName(air_temps, allowMissingColumns=True)
    points = temperatures.withColumn("air", decimal_mean("air", week_window)).dropna()
    return _fit_linear_regressions(
        points, F.col("water"), F.col("air"), min_samples
    ).withColumnRenamed("points", "samples")


def fit_site_rating_curves(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Fit a level-to-discharge power law for each site by log-log regression on hourly medians."""
    prefixes = ["level", "discharge"]
    level, discharge = (F.col(prefix) for prefix in prefixes)
    hourly_medians = (
        deduplicate_readings(readings, prefixes)
        .groupBy("site_id", floor_to_multiple("at", MICROS_PER_HOUR))
        .agg(
            *[decimal_median(when_series(prefix)).alias(prefix) for prefix in prefixes]
        )
        .filter((level > 0) & (discharge > 0))
    )
    curves = _fit_linear_regressions(
        hourly_medians, F.ln(discharge), F.ln(level), min_hours
    )
    return curves.toDF("site_id", "hours", "log_scale", "exponent", "rmse_log")


def estimate_discharge(history: DataFrame, curves: DataFrame) -> DataFrame:
    """Estimate discharge from the site's rating curve for each stored day that has a level but no discharge.

    The estimate is null if the site has no curve or the level is not positive. ``rmse_log`` is the curve's fit error.
    """
    level = F.col("level_mean")
    estimate = F.when(
        level > 0, F.exp(F.col("log_scale") + F.col("exponent") * F.ln(level))
    )
    missing_discharge = history.filter(F.isnull("discharge_mean") & level.isNotNull())
    return missing_discharge.join(curves, "site_id", "left").select(
        *SITE_DAY_KEYS, level, estimate.alias("estimate"), "rmse_log"
    )
