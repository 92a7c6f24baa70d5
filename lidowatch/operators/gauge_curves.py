"""Time series operations on gauges: time-weighted means, hourly resampling, downsampling and lock level differences.

Raw readings are always grouped by a key that includes a time block, so a high-volume sensor does not skew one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SERIES_KEYS
from lidowatch.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_to_multiple,
    from_micros,
)
from lidowatch.operators.blocks import explode_to_overlapping_blocks
from lidowatch.operators.readings import (
    deduplicate_readings,
    when_series,
    filter_valid_readings,
)
from lidowatch.operators.shaping import rows_of, repartition_by_keys

# Maximum time a value is carried forward. It divides a day evenly, so a block of this length never spans midnight.
MAX_HOLD_DURATION = 3 * MICROS_PER_HOUR

_ASOF_BUCKET_SIZE = 6 * MICROS_PER_HOUR
_GRID_CHUNK_SIZE = 1000 * MICROS_PER_HOUR


def time_weighted_means(readings: DataFrame) -> DataFrame:
    """Compute the time-weighted mean per series and UTC day.

    Each value is carried forward to the next reading, up to ``MAX_HOLD_DURATION``. The last reading has zero weight.
    """
    block_window = Window.partitionBy(*SERIES_KEYS, "block").orderBy("at")
    blocks = (
        deduplicate_readings(readings)
        .withColumn("block", floor_to_multiple("at", MAX_HOLD_DURATION))
        .withColumn(
            "area", F.col("value") * (F.lead("at").over(block_window) - F.col("at"))
        )
        .groupBy(*SERIES_KEYS, "block")
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.max_by("value", "at").alias("last_value"),
            F.coalesce(F.sum("area"), F.lit(0.0)).alias("inner_area"),
        )
    )
    last_at = F.col("last_at")
    last_value = F.col("last_value")
    hold_end = F.col("until")
    next_at = F.lead("first_at").over(Window.partitionBy(SERIES_KEYS).orderBy("block"))
    intervals = blocks.withColumn(
        "until", F.least(F.coalesce(next_at, last_at), last_at + MAX_HOLD_DURATION)
    )

    next_midnight = floor_to_multiple(last_at, MICROS_PER_DAY) + MICROS_PER_DAY
    split_at = F.least(hold_end, next_midnight)
    current_day = {
        "day_start": next_midnight - MICROS_PER_DAY,
        "covered": split_at - F.col("first_at"),
        "area": F.col("inner_area") + last_value * (split_at - last_at),
    }
    next_day = {
        "day_start": next_midnight,
        "covered": hold_end - split_at,
        "area": last_value * (hold_end - split_at),
    }
    return (
        intervals.select(*SERIES_KEYS, rows_of([current_day, next_day]))
        .filter(F.col("covered") > 0)
        .groupBy(*SERIES_KEYS, from_micros("day_start").cast("date").alias("utc_day"))
        .agg(
            (F.sum("covered") / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum("area") / F.sum("covered")).alias("weighted_mean"),
        )
    )


def resample_hourly(
    readings: DataFrame, max_gap: int = 6 * MICROS_PER_HOUR
) -> DataFrame:
    """Resample each series to whole UTC hours, linearly interpolating gaps of up to ``max_gap`` microseconds.

    Only the first and last reading of each hour can be adjacent to a grid point, so only those are kept. A long
    gap, e.g. after a clock reset, is split into chunks that are filled by separate tasks.
    """
    # On a timestamp tie the higher id is the correction, and must be chosen for both the first and last reading.
    hour_boundaries = (
        filter_valid_readings(readings)
        .groupBy(*SERIES_KEYS, floor_to_multiple("at", MICROS_PER_HOUR).alias("hour"))
        .agg(
            F.min(F.struct("at", F.bitwise_not("reading_id"), "value")).alias("first"),
            F.max(F.struct("at", "reading_id", "value")).alias("before"),
        )
        .withColumn(
            "after",
            F.lead("first").over(Window.partitionBy(SERIES_KEYS).orderBy("hour")),
        )
    )
    hour, point = F.col("hour"), F.col("point")
    first = F.col("first")
    before = F.col("before")
    after = F.col("after")
    chunk_start = F.col("stretch")
    fill_end = F.coalesce(after["at"] - 1, hour)
    chunks = hour_boundaries.withColumn(
        "stretch", F.explode(F.sequence(hour, fill_end, F.lit(_GRID_CHUNK_SIZE)))
    )
    hours = F.sequence(
        chunk_start,
        F.least(chunk_start + _GRID_CHUNK_SIZE - 1, fill_end),
        F.lit(MICROS_PER_HOUR),
    )
    points = (
        repartition_by_keys(chunks, *SERIES_KEYS, "stretch")
        .withColumn("point", F.explode(hours))
        .filter(point >= first["at"])
    )

    gap = after["at"] - before["at"]
    is_observed = point == first["at"]
    can_interpolate = gap <= max_gap
    interpolated = before["value"] + (after["value"] - before["value"]) * (
        (point - before["at"]) / gap
    )
    return points.select(
        *SERIES_KEYS,
        from_micros(point).alias("hour_utc"),
        F.when(is_observed, first["value"])
        .when(can_interpolate, interpolated)
        .alias("value"),
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("gap")
        .alias("method"),
    )


def downsample_m4(
    readings: DataFrame, bucket_size: int = 6 * MICROS_PER_HOUR
) -> DataFrame:
    """Downsample for line charts with M4: keep the first, last, minimum and maximum reading per series and bucket."""
    buckets = deduplicate_readings(readings).groupBy(
        *SERIES_KEYS, floor_to_multiple("at", bucket_size).alias("bucket_start")
    )
    points = buckets.agg(
        F.count("*").alias("readings"),
        F.min_by("value", "at").alias("first_value"),
        F.max_by("value", "at").alias("last_value"),
        F.min("value").alias("min_value"),
        from_micros(F.min(F.struct("value", "at"))["at"]).alias("min_at"),
        F.max("value").alias("max_value"),
        from_micros(F.min(F.struct(-F.col("value"), "at"))["at"]).alias("max_at"),
    )
    return points.withColumn("bucket_start", from_micros("bucket_start"))


def lock_level_differences(
    readings: DataFrame, max_age: int = MICROS_PER_HOUR
) -> DataFrame:
    """Compare each upstream level with the latest downstream level at most ``max_age`` microseconds older.

    The as-of join is a single ordered pass over both series per block, so candidate pairs are never materialised.
    """
    levels = deduplicate_readings(readings, ["upstream_level", "downstream_level"])
    is_upstream = F.col("prefix") == "upstream_level"
    blocks = explode_to_overlapping_blocks(
        levels, F.when(is_upstream, 0).otherwise(max_age), _ASOF_BUCKET_SIZE
    )
    block_window = Window.partitionBy("site_id", "block").orderBy("at")
    latest_downstream = F.last(
        when_series("downstream_level", F.struct("at", "value")), ignorenulls=True
    ).over(block_window)
    asof_match = F.when(F.col("at") - F.col("latest.at") <= max_age, F.col("latest"))
    upstream = blocks.withColumn("latest", latest_downstream).filter(is_upstream)
    return upstream.select(
        "site_id",
        from_micros("at").alias("instant"),
        F.col("value").alias("upstream_m"),
        from_micros(asof_match["at"]).alias("downstream_at"),
        asof_match["value"].alias("downstream_m"),
        (F.col("value") - asof_match["value"]).alias("drop_m"),
    )
