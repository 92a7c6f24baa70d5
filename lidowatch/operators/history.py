"""Incremental loading, enrichment, data quality checks and backfills for the stored daily table."""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import (
    GAUGE_COLUMNS,
    GAUGE_STATISTICS,
    SAMPLE_VALUES,
    SERIES_KEYS,
    SITE_DAY_KEYS,
    STORED_MEASURES,
    WEATHER_FIELDS,
)
from lidowatch.functions.weather import to_compass_point
from lidowatch.operators.gauge_days import (
    filter_accessible_series,
    daily_statistics,
    pivot_series,
)
from lidowatch.operators.merge import overlay_columns
from lidowatch.operators.rain import TRAILING_ROWS, with_trailing_totals
from lidowatch.operators.shaping import rows_of
from lidowatch.operators.weather import (
    latest_fetch_per_day,
    final_observations,
    to_stored_weather,
    with_hourly_peak,
)

# Number of days loaded for a new site, including the run date.
INITIAL_LOAD_DAYS = 90

_DRIFT_CHECK_FIELDS = ["precipitation_sum", "temperature_2m_max", "windspeed_10m_max"]


def last_stored_days(history: DataFrame) -> DataFrame:
    """Return each site's latest stored day as ``last_day``."""
    return history.groupBy("site_id").agg(F.max("day").alias("last_day"))


def with_next_range(sites: DataFrame, history: DataFrame, run_date: date) -> DataFrame:
    """Add each site's ``last_day`` and the date range after it through the run date, which may be empty."""
    end_day = F.lit(run_date)
    start_day = F.coalesce(
        F.date_add("last_day", 1), F.date_sub(end_day, INITIAL_LOAD_DAYS - 1)
    )
    with_last_day = sites.join(last_stored_days(history), "site_id", "left")
    return with_last_day.withColumns({"start_day": start_day, "end_day": end_day})


def has_days_to_fetch() -> Column:
    """Return a predicate that is true when the range from ``with_next_range`` is non-empty."""
    return F.col("start_day") <= F.col("end_day")


def missing_ranges(sites: DataFrame, history: DataFrame, run_date: date) -> DataFrame:
    """Return the date range each site has yet to fetch. Gaps before its last day are ignored; catch-up is uncapped."""
    pending = with_next_range(sites.select("site_id"), history, run_date).filter(
        has_days_to_fetch()
    )
    return pending.withColumn("days", F.datediff("end_day", "start_day") + 1)


class SiteDateRanges:
    """Per-site date ranges, from ``start_day`` through ``end_day``, used to filter the feeds."""

    def __init__(self, ranges: DataFrame):
        self.ranges = ranges.selectExpr(
            "site_id as _site", "start_day as _start", "end_day as _end"
        )
        self.span = [
            F.lit(day).cast("date")
            for day in ranges.agg(F.min("start_day"), F.max("end_day")).first()
        ]

    def select(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter to rows whose date or timestamp column ``time_col`` is within their site's range.

        The overall date bounds are pushed down to the scan, which then skips older files. A semi join applies the
        per-site ranges, so one site that is months behind does not pull in those months for all the others.
        """

        def in_date_range(first_day: Column, last_day: Column) -> Column:
            return (F.col(time_col) >= first_day) & (
                F.col(time_col) < F.date_add(last_day, 1)
            )

        join_condition = (F.col("site_id") == F.col("_site")) & in_date_range(
            F.col("_start"), F.col("_end")
        )
        return df.filter(in_date_range(*self.span)).join(
            self.ranges, join_condition, "left_semi"
        )


def with_gauge_columns(
    days: DataFrame, readings: DataFrame, series: DataFrame
) -> DataFrame:
    """Add the nine gauge columns from the readings of ``series``. Days with only gauge data add no rows."""
    statistics = daily_statistics(readings).join(series, SERIES_KEYS, "left_semi")
    return days.join(pivot_series(statistics), SITE_DAY_KEYS, "left")


def build_new_history_rows(
    ranges: DataFrame,
    sites: DataFrame,
    series_config: DataFrame,
    daily: DataFrame,
    hourly: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Build history rows for the days in ``missing_ranges`` that are present in the daily weather feed.

    Each feed is filtered to the missing days first, and the sub-daily feeds are then aggregated by day.
    """
    missing_days = SiteDateRanges(ranges)
    weather = to_stored_weather(latest_fetch_per_day(missing_days.select(daily, "day")))
    days = with_hourly_peak(weather, missing_days.select(hourly, "ts_local"))
    return with_gauge_columns(
        days,
        missing_days.select(readings, "ts_local"),
        filter_accessible_series(series_config, sites),
    )


def build_daily_table(history: DataFrame, samples: DataFrame) -> DataFrame:
    """Build the published daily table: stored measures, trailing rain totals, same-day sample and compass label."""
    wind_label = to_compass_point(F.col("wind_dir_deg")).alias("wind_dir_label")
    combined = with_trailing_totals(overlay_columns(history, samples))
    return combined.select(
        *SITE_DAY_KEYS, *STORED_MEASURES, *TRAILING_ROWS, *SAMPLE_VALUES, wind_label
    )


def find_gaps(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Find ranges of missing days between stored days, and count how many are recoverable from the weather feed."""
    known_days = (
        history.select(*SITE_DAY_KEYS, F.col("day").alias("stored_day"))
        .unionByName(daily.select(SITE_DAY_KEYS), allowMissingColumns=True)
        .groupBy(SITE_DAY_KEYS)
        .agg(F.max("stored_day").alias("stored_day"))
    )
    preceding_window = (
        Window.partitionBy("site_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each group runs from the day after one stored day through the next stored day.
    with_gap_start = known_days.withColumn(
        "gap_start", F.date_add(F.max("stored_day").over(preceding_window), 1)
    )
    gaps = with_gap_start.groupBy("site_id", "gap_start").agg(
        F.date_sub(F.max("stored_day"), 1).alias("gap_end"),
        F.datediff(F.max("stored_day"), "gap_start").alias("missing_days"),
        F.count_if(F.isnull("stored_day")).cast("int").alias("recoverable_days"),
    )
    return gaps.filter(F.col("missing_days") > 0)


def detect_drift(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Find values that were stored before their day ended and differ from the service's final observation."""
    unpivoted_measures = rows_of(
        {
            "measure": WEATHER_FIELDS[field],
            "stored_value": F.col(WEATHER_FIELDS[field]),
            "final_value": F.col(field),
        }
        for field in _DRIFT_CHECK_FIELDS
    )
    stored_value = F.col("stored_value")
    final_value = F.col("final_value")
    return (
        history.join(
            final_observations(daily).select(*SITE_DAY_KEYS, *_DRIFT_CHECK_FIELDS),
            SITE_DAY_KEYS,
        )
        .select(*SITE_DAY_KEYS, unpivoted_measures)
        .filter(final_value.isNotNull() & ~final_value.eqNullSafe(stored_value))
        .withColumn("difference", final_value - stored_value)
    )


def backfill_gauges(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Backfill each series whose columns are all null on a day from that day's readings.

    All other values are unchanged. ``repaired_series`` counts the series backfilled in each row.
    """
    late_statistics = pivot_series(daily_statistics(readings)).select(
        *SITE_DAY_KEYS, F.struct(GAUGE_COLUMNS).alias("late")
    )
    updates, backfill_flags = {}, []
    for prefix, statistics in GAUGE_STATISTICS.items():
        columns = [f"{prefix}_{name}" for name in statistics]
        should_backfill = F.coalesce(*columns).isNull() & F.isnotnull(
            f"late.{prefix}_mean"
        )
        updates |= {
            name: F.when(should_backfill, F.col(f"late.{name}")).otherwise(F.col(name))
            for name in columns
        }
        backfill_flags.append(should_backfill.cast("int"))
    updates["repaired_series"] = reduce(add, backfill_flags)
    return (
        history.join(late_statistics, SITE_DAY_KEYS, "left")
        .withColumns(updates)
        .drop("late")
    )
