"""The value conversions applied by the jobs, each shown alongside its input."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.functions import clock, numbers, weather
from lidowatch.functions.json_text import is_json
from lidowatch.operators.history import missing_ranges, with_next_range
from lidowatch.operators.readings import reading_instant, with_parsed_value
from lidowatch.operators.shaping import rows_of, repartition_by_keys
from lidowatch.operators.weather import to_stored_weather
from lidowatch.plans import DEFAULT_RUN_DATE, plan
from lidowatch.sources.sample_files import parse_rows_by_position
from lidowatch.sources.tables import read_table, read_tables


@plan
def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the daily weather feed and convert it to the stored column names and units."""
    return to_stored_weather(
        read_table(spark, data_dir, "weather_daily").distinct(),
        [*SITE_DAY_KEYS, "fetched_at"],
    )


@plan
def compass_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored wind direction to its compass point."""
    label = weather.to_compass_point(F.col("wind_dir_deg")).alias("wind_dir_label")
    return read_table(spark, data_dir, "site_history").select(
        *SITE_DAY_KEYS, "wind_dir_deg", label
    )


@plan
def sunshine_hours_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated observed sunshine durations, in seconds and converted to hours for storage."""
    durations = read_table(spark, data_dir, "weather_daily").select(
        *SITE_DAY_KEYS, "fetched_at", "sunshine_duration"
    )
    return durations.distinct().withColumn(
        "sunshine_hours", weather.observed_sunshine_hours(F.col("sunshine_duration"))
    )


@plan
def sunshine_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated forecast sunshine durations, in seconds and converted to hours for publishing."""
    durations = read_table(spark, data_dir, "forecast_issues").select(
        *SITE_DAY_KEYS, "issued_at", "sunshine_duration"
    )
    return durations.distinct().withColumn(
        "sunshine_hours", weather.forecast_sunshine_hours(F.col("sunshine_duration"))
    )


@plan
def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round stored discharge to one decimal place and water level to the centimetre, using half-even rounding."""
    return read_table(spark, data_dir, "site_history").select(
        *SITE_DAY_KEYS,
        numbers.round_decimal(F.col("discharge_mean"), 1).alias("discharge_mean"),
        numbers.round_decimal(F.col("level_mean"), 2).alias("level_mean"),
    )


@plan
def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each gauge reading's text as a number, returning null for invalid values."""
    return with_parsed_value(read_table(spark, data_dir, "gauge_readings")).select(
        "reading_id", "value_text", "value"
    )


@plan
def parse_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and timestamp strings in the sample files and service responses.

    ``origin_id`` is the file's site ID or the response's payload ID. Unparseable values yield nulls.
    """
    files, payloads = read_tables(spark, data_dir, "sample_files", "payloads")
    sample_dates = parse_rows_by_position(files).select(
        F.lit("sample_file"), "site_id", "pos", "day"
    )

    def extract_json_array(path: str) -> Column:
        return F.from_json(F.get_json_object("body", path), "array<string>")

    time_arrays = {
        "daily": extract_json_array("$.daily.time"),
        "hourly": extract_json_array("$.hourly.time"),
        "gauge": F.transform(
            extract_json_array("$[0].data"),
            lambda pair: F.get(F.from_json(pair, "array<string>"), 0),
        ),
    }
    responses = repartition_by_keys(payloads, "payload_id").withColumn(
        "body", F.when(is_json(F.col("body")), F.col("body"))
    )
    times = responses.select(
        "payload_id",
        rows_of(
            {"origin": origin, "texts": texts} for origin, texts in time_arrays.items()
        ),
    )
    times = times.select("origin", "payload_id", F.posexplode("texts")).withColumn(
        "pos", F.col("pos") + 1
    )
    text = F.col("text")
    ts_local = clock.parse_local_timestamp(F.col("text"))
    parsed_columns = {
        "day": F.coalesce(clock.parse_date(text), ts_local.cast("date")),
        "ts_local": ts_local,
        "utc_offset_min": F.when(ts_local.isNotNull(), clock.parse_utc_offset(text)),
    }
    return (
        sample_dates.union(times)
        .toDF("origin", "origin_id", "pos", "text")
        .withColumns(parsed_columns)
    )


@plan
def local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge reading with its local date and UTC timestamp, where available."""
    day = clock.to_local_date("ts_local").alias("day")
    ts_utc = clock.from_micros(reading_instant()).alias("instant")
    return read_table(spark, data_dir, "gauge_readings").select(
        "reading_id", "ts_local", day, ts_utc
    )


@plan
def shift_day(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each site's last stored day and next fetch start date, even if that date is in the future."""
    sites, history = read_tables(spark, data_dir, "sites", "site_history")
    return with_next_range(sites.select("site_id"), history, run_date)


@plan
def format_day(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Format each site's missing date range as request parameters for the weather and gauge services."""
    start_day = F.col("start_day")
    end_day = F.col("end_day")
    return missing_ranges(
        *read_tables(spark, data_dir, "sites", "site_history"), run_date
    ).select(
        "site_id",
        clock.format_date(start_day).alias("start_date"),
        clock.format_date(end_day).alias("end_date"),
        clock.format_day_start(start_day).alias("start_time"),
        clock.format_day_end(end_day).alias("end_time"),
    )
