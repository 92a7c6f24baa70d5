"""Metrics derived from the hourly precipitation feed.

Raw rows are always grouped by a key that includes time, so a high-volume site does not skew one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    to_local_date,
    floor_to_multiple,
    from_micros,
    to_micros,
)
from lidowatch.functions.numbers import (
    combine_partial_sums,
    decimal_difference,
    split_by_magnitude,
    decimal_sum,
)
from lidowatch.operators.blocks import explode_to_overlapping_blocks
from lidowatch.operators.weather import latest_fetch_per_day

ROLLING_HOURS = (24, 48, 72)
WINDOW_DURATION = 24 * MICROS_PER_HOUR
WINDOW_SLIDE = 6 * MICROS_PER_HOUR
_ROLLING_BUCKET_SIZE = 7 * MICROS_PER_DAY


def deduplicate_hours(hourly: DataFrame) -> DataFrame:
    """Keep the latest fetch per site and ``ts_local``, breaking ties by the largest amount."""
    grouped = hourly.filter(F.isnotnull("ts_local")).groupBy("site_id", "ts_local")
    latest = grouped.agg(F.max(F.struct("fetched_at", "precipitation")).alias("newest"))
    return latest.select(
        "site_id", "ts_local", "newest.precipitation", "newest.fetched_at"
    )


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Return the peak amount across all fetches, its earliest time and the hours reported, per site and local day."""
    hours = (
        hourly.filter(F.isnotnull("ts_local"))
        .groupBy("site_id", "ts_local")
        .agg(F.max("precipitation").alias("amount"))
    )
    peak_sort_key = F.when(
        F.isnotnull("amount"), F.struct(-F.col("amount"), "ts_local")
    )
    return hours.groupBy("site_id", to_local_date("ts_local").alias("day")).agg(
        F.max("amount").alias("precip_peak_mm_h"),
        F.min(peak_sort_key)["ts_local"].alias("peak_at"),
        F.count("amount").cast("int").alias("hours_reported"),
    )


def rolling_totals(hourly: DataFrame) -> DataFrame:
    """Compute rolling rain totals over the last 24, 48 and 72 wall-clock hours for every hour.

    Rows are partitioned by site and week, with the preceding 72 hours replicated into each block. A total is the
    difference of two running sums, which takes one pass regardless of window size. The rare amount too large for
    a decimal would destroy the precision of those sums, so such amounts are collected and added separately.
    """
    max_hours = max(ROLLING_HOURS)
    regular_amount, oversized_amount = split_by_magnitude("precipitation")
    hours = deduplicate_hours(hourly).withColumns(
        {
            "at": to_micros("ts_local"),
            "ordinary": regular_amount,
            "huge": oversized_amount,
        }
    )
    blocks = explode_to_overlapping_blocks(
        hours, max_hours * MICROS_PER_HOUR, _ROLLING_BUCKET_SIZE
    )
    block_window = Window.partitionBy("site_id", "block").orderBy("at")

    def rolling_aggregate(aggregate: Column, window_hours: int) -> Column:
        cumulative = aggregate.over(
            block_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        before_window = aggregate.over(
            block_window.rangeBetween(
                Window.unboundedPreceding, -window_hours * MICROS_PER_HOUR
            )
        )
        return cumulative - F.coalesce(before_window, F.lit(0))

    def rolling_total(window_hours: int) -> Column:
        oversized_in_window = F.filter(
            "huge_so_far",
            lambda hour: hour["at"] > F.col("at") - window_hours * MICROS_PER_HOUR,
        )
        oversized_total = F.aggregate(
            oversized_in_window["huge"], F.lit(0.0), lambda acc, amount: acc + amount
        )
        rounded = combine_partial_sums(
            rolling_aggregate(F.sum("ordinary"), window_hours),
            oversized_total,
            places=1,
        )
        return F.when(
            rolling_aggregate(F.count("precipitation"), window_hours) > 0, rounded
        )

    metrics = {
        f"rain_{window_hours}h_mm": rolling_total(window_hours)
        for window_hours in ROLLING_HOURS
    }
    metrics[f"hours_{max_hours}h"] = rolling_aggregate(
        F.count("precipitation"), max_hours
    ).cast("int")
    collected_oversized = F.collect_list(
        F.when(F.isnotnull("huge"), F.struct("at", "huge"))
    ).over(block_window)
    original_rows = (
        blocks.withColumn("huge_so_far", collected_oversized)
        .withColumns(metrics)
        .filter(F.col("at") >= F.col("block"))
    )
    return original_rows.select("site_id", "ts_local", "precipitation", *metrics)


def sessionize_rain_events(
    hourly: DataFrame, max_gap: int = 6 * MICROS_PER_HOUR
) -> DataFrame:
    """Group wet hours at most ``max_gap`` microseconds apart into rain events, returning one row per event.

    Wet hours within a block of that length always belong to the same event, so sessionization runs on blocks.
    """
    wet_hours = (
        deduplicate_hours(hourly)
        .filter(F.col("precipitation") > 0)
        .withColumn("at", to_micros("ts_local"))
    )
    blocks = wet_hours.groupBy("site_id", floor_to_multiple("at", max_gap)).agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.count("*").alias("wet_hours"),
        decimal_sum("precipitation").alias("total"),
        F.max("precipitation").alias("peak"),
    )
    site_window = Window.partitionBy("site_id").orderBy("first_at")
    with_gap = blocks.withColumn(
        "pause", F.col("first_at") - F.lag("last_at").over(site_window)
    )
    with_event_id = with_gap.withColumn(
        "event", F.count_if(F.col("pause") > max_gap).over(site_window)
    )
    events = with_event_id.groupBy("site_id", "event").agg(
        from_micros(F.min("first_at")).alias("started_at"),
        from_micros(F.max("last_at")).alias("ended_at"),
        F.sum("wet_hours").cast("int").alias("wet_hours"),
        decimal_sum("total").alias("total_mm"),
        F.max("peak").alias("peak_mm_h"),
        (F.min_by("pause", "first_at") / MICROS_PER_HOUR).alias("hours_since_previous"),
    )
    return events.drop("event")


def reconcile_daily_totals(
    daily: DataFrame, hourly: DataFrame, tolerance_mm: float = 0.1
) -> DataFrame:
    """Compare the reported daily total with the sum of hourly amounts for each site and day in either feed."""
    daily_totals = latest_fetch_per_day(daily).select(
        *SITE_DAY_KEYS, F.col("precipitation_sum").alias("daily_mm")
    )
    hourly_sums = (
        deduplicate_hours(hourly)
        .groupBy("site_id", to_local_date("ts_local").alias("day"))
        .agg(
            decimal_sum("precipitation").alias("total"),
            F.count("precipitation").alias("hours"),
        )
    )
    total = F.col("total")
    hours = F.zeroifnull("hours").cast("int")
    status = (
        F.when(F.isnull("daily_mm"), "no_daily")
        .when(total.isNull(), "no_hourly")
        .when(F.abs(decimal_difference("daily_mm", total)) <= tolerance_mm, "match")
        .when(hours < 24, "incomplete")
        .otherwise("mismatch")
    )
    return daily_totals.join(hourly_sums, SITE_DAY_KEYS, "full").select(
        *SITE_DAY_KEYS,
        "daily_mm",
        total.alias("hourly_mm"),
        hours.alias("hours"),
        status.alias("status"),
    )


def with_sliding_windows(hours: DataFrame) -> DataFrame:
    """Explode each hour into its four sliding 24-hour windows, identified by ``span_start``."""
    latest_start = floor_to_multiple(to_micros("ts_local"), WINDOW_SLIDE)
    window_starts = F.sequence(
        latest_start - (WINDOW_DURATION - WINDOW_SLIDE),
        latest_start,
        F.lit(WINDOW_SLIDE),
    )
    return hours.withColumn("span_start", F.explode(window_starts)).withColumn(
        "span_start", from_micros("span_start")
    )


def sliding_window_totals(windowed_hours: DataFrame) -> DataFrame:
    """Compute the count, sum and maximum of the amounts per site and window. An all-null window has 0 ``hours``."""
    return windowed_hours.groupBy("site_id", "span_start").agg(
        F.count("precipitation").cast("int").alias("hours"),
        decimal_sum("precipitation").alias("total_mm"),
        F.max("precipitation").alias("peak_mm_h"),
    )
