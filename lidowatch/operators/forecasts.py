"""Select, format and evaluate forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import FORECAST_DAYS, SITE_DAY_KEYS
from lidowatch.functions.clock import to_local_date
from lidowatch.functions.numbers import decimal_difference, decimal_sum
from lidowatch.functions.weather import to_compass_point, forecast_sunshine_hours
from lidowatch.operators.merge import first_per_key
from lidowatch.operators.rain import with_trailing_totals
from lidowatch.operators.shaping import rows_of
from lidowatch.operators.weather import final_observations

SCORED_MEASURES = ["precipitation_sum", "temperature_2m_max", "windspeed_10m_max"]


def in_horizon(issued_on: Column) -> Column:
    """Return whether ``day`` is within the forecast horizon, which starts on the issue date."""
    return F.datediff("day", issued_on).between(0, FORECAST_DAYS - 1)


def build_published_columns() -> list[Column]:
    """Map the weather service's forecast fields to the names and units used in published documents."""
    return [
        F.col("temperature_2m_max").alias("temp_max_c"),
        F.col("temperature_2m_min").alias("temp_min_c"),
        F.col("temperature_2m_mean").alias("temp_mean_c"),
        F.col("precipitation_sum").alias("precip_mm"),
        F.col("precipitation_probability_max").alias("precip_prob_pct"),
        F.col("windspeed_10m_max").alias("wind_max_kmh"),
        to_compass_point(F.col("winddirection_10m_dominant")).alias("wind_dir_label"),
        F.col("uv_index_max"),
        forecast_sunshine_hours(F.col("sunshine_duration")).alias("sunshine_hours"),
        F.col("cloudcover_mean").alias("cloud_pct"),
        F.col("weathercode").cast("int").alias("weather_code"),
    ]


def get_latest_forecast(issues: DataFrame) -> DataFrame:
    """Return one row per in-horizon day of each site's latest issue. Gaps are not filled from older issues.

    Each site is first reduced to its latest row per lead time, plus one for all days outside the horizon,
    so the window that finds the latest issue processes at most eight rows per site.
    """
    issued_on = to_local_date("issued_at")
    with_lead = issues.withColumn(
        "_lead", F.when(in_horizon(issued_on), F.datediff("day", issued_on))
    )
    latest_per_lead = first_per_key(
        with_lead, ["site_id", "_lead"], F.desc("issued_at")
    )
    with_latest_issue = latest_per_lead.withColumn(
        "_latest", F.max("issued_at").over(Window.partitionBy("site_id"))
    )
    return with_latest_issue.filter(
        (F.col("issued_at") == F.col("_latest")) & F.isnotnull("_lead")
    ).select(issues.columns)


def forecast_trailing_totals(history: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute trailing rainfall totals for each forecast day, using stored history for days before the issue date."""
    forecast_days = get_latest_forecast(issues).select(
        *SITE_DAY_KEYS,
        to_local_date("issued_at").alias("issued_on"),
        F.col("precipitation_sum").alias("precip_mm"),
    )
    is_forecast = F.isnotnull("issued_on")
    combined_days = (
        forecast_days.unionByName(
            history.select(*SITE_DAY_KEYS, "precip_mm"), allowMissingColumns=True
        )
        .withColumn("handover", F.max("issued_on").over(Window.partitionBy("site_id")))
        .filter(is_forecast | (F.col("day") < F.col("handover")))
    )
    return with_trailing_totals(combined_days).filter(is_forecast).drop("handover")


def with_observations(
    issues: DataFrame, daily: DataFrame, fields: list[str]
) -> DataFrame:
    """Return deduplicated in-horizon forecast rows with ``fields``, ``lead_days`` and the day's ``observed`` weather.

    ``observed`` is a struct of the scored measures, or null if the day has no final observation yet.
    """
    issued_on = to_local_date("issued_at")
    forecasts = (
        issues.filter(in_horizon(issued_on))
        .select("site_id", "issued_at", "day", *fields)
        .distinct()
    )
    observed = final_observations(daily).select(
        *SITE_DAY_KEYS, F.struct(*SCORED_MEASURES).alias("observed")
    )
    return forecasts.withColumn("lead_days", F.datediff("day", issued_on)).join(
        observed, SITE_DAY_KEYS, "left"
    )


def forecast_error_metrics(issues: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per site, lead time and measure."""
    errors = rows_of(
        {"measure": name, "error": decimal_difference(name, f"observed.{name}")}
        for name in SCORED_MEASURES
    )
    error, pair_count = F.col("error"), F.count("*")
    return (
        with_observations(issues, daily, SCORED_MEASURES)
        .filter(F.isnotnull("observed"))
        .select("site_id", "lead_days", errors)
        .filter(error.isNotNull())
        .groupBy("site_id", "lead_days", "measure")
        .agg(
            pair_count.alias("pairs"),
            (decimal_sum(error) / pair_count).alias("bias"),
            (decimal_sum(F.abs(error)) / pair_count).alias("mae"),
            F.sqrt(F.avg(F.pow(error, 2))).alias("rmse"),
        )
    )


def rain_calibration_bins(
    issues: DataFrame, daily: DataFrame, rain_threshold_mm: float = 0.1
) -> DataFrame:
    """Compare forecast rain probability with observed frequency per lead time and 10% probability bin."""
    probability_pct = F.col("precipitation_probability_max")
    observed_mm = F.col("observed.precipitation_sum")
    probability = probability_pct / 100
    rained = (observed_mm >= rain_threshold_mm).cast("double")
    probability_bin = F.least(F.floor(probability_pct / 10) * 10, F.lit(90)).cast("int")
    return (
        with_observations(issues, daily, ["precipitation_probability_max"])
        .filter(probability_pct.between(0, 100) & observed_mm.isNotNull())
        .groupBy("lead_days", probability_bin.alias("band"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(probability).alias("mean_probability"),
            F.avg(rained).alias("rain_share"),
            F.avg(F.pow(probability - rained, 2)).alias("brier"),
        )
    )
