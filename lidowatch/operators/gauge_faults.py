"""Gauge fault detection: outages, flatlines and spikes.

Readings are first aggregated or windowed per series and time block. A per-series window then processes a
fixed number of rows per block, regardless of the sensor's reporting rate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SERIES_KEYS
from lidowatch.functions.arrays import has_null
from lidowatch.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_to_multiple,
    from_micros,
)
from lidowatch.functions.numbers import to_decimal
from lidowatch.operators.blocks import with_neighbourhood
from lidowatch.operators.readings import deduplicate_readings, filter_valid_readings
from lidowatch.operators.shaping import (
    with_columns_evaluated_once,
    choose_partition_count,
)

# Rows at block boundaries are shuffled twice, so short blocks are costly; long ones cause skew on high-volume sensors.
_BUCKET_SIZE = MICROS_PER_DAY
_READINGS_PER_TASK = 1_000_000


def detect_outages(
    readings: DataFrame, max_gap: int = 3 * MICROS_PER_HOUR
) -> DataFrame:
    """Find periods longer than ``max_gap`` microseconds in which a series has no valid reading.

    An outage still ongoing at the feed's latest timestamp has a null ``resumed_at``. No outage fits inside
    a block of length ``max_gap``, so only the first and last timestamp of each block are needed.
    """
    blocks = (
        filter_valid_readings(readings)
        .groupBy(*SERIES_KEYS, floor_to_multiple("at", max_gap))
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    next_at = F.col("next_at")
    last_at = F.col("last_at")
    with_next_at = blocks.withColumn(
        "next_at",
        F.lead("first_at").over(Window.partitionBy(SERIES_KEYS).orderBy("first_at")),
    )
    gaps = with_next_at.filter(next_at.isNull() | (next_at - last_at > max_gap))
    feed_end = gaps.agg(F.max("last_at")).scalar()
    gap_durations = gaps.withColumn("silence", F.coalesce(next_at, feed_end) - last_at)
    return gap_durations.filter(F.col("silence") > max_gap).select(
        *SERIES_KEYS,
        from_micros(last_at).alias("last_seen"),
        from_micros(next_at).alias("resumed_at"),
        (F.col("silence") / MICROS_PER_MINUTE).alias("minutes"),
    )


def detect_flatlines(
    readings: DataFrame, min_readings: int = 4, min_duration: int = 6 * MICROS_PER_HOUR
) -> DataFrame:
    """Find runs in which a series repeats the same value for at least ``min_duration`` microseconds.

    Runs are detected within each day, then merged across day boundaries. The readings are counted first to
    choose a partition count, so the number of rows sorted per task does not grow with the feed.
    """
    value = F.col("value")
    meets_min_duration = F.col("last_at") - F.col("first_at") >= min_duration
    num_partitions = choose_partition_count(
        readings.sparkSession, readings.count(), _READINGS_PER_TASK
    )
    block_window = Window.partitionBy(*SERIES_KEYS, "block").orderBy("at")
    change_flags = {
        "differs": value != F.lag(value).over(block_window),
        "next_differs": value != F.lead(value).over(block_window),
    }
    # Most readings differ from both neighbours, forming zero-duration runs that can be filtered out early.
    is_too_short = F.expr("(differs and next_differs) is true") & F.lit(
        min_duration > 0
    )
    partial_runs = (
        deduplicate_readings(readings)
        .withColumn("block", floor_to_multiple("at", MICROS_PER_DAY))
        .repartition(num_partitions, *SERIES_KEYS, "block")
        .withColumns(change_flags)
        .filter(~is_too_short)
        .withColumn("piece", F.count_if("differs").over(block_window))
        .groupBy(*SERIES_KEYS, "block", "piece")
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.count("*").alias("readings"),
            F.max(value).alias("value"),
            F.bool_or(F.isnull("next_differs")).alias("ends_block"),
        )
    )
    starts_block = F.col("piece") == 0
    series_window = Window.partitionBy(SERIES_KEYS).orderBy("first_at")
    runs = (
        partial_runs.filter(starts_block | F.col("ends_block") | meets_min_duration)
        .repartition(num_partitions, *SERIES_KEYS)
        .withColumn(
            "differs", ~starts_block | (value != F.lag(value).over(series_window))
        )
        .withColumn("stretch", F.count_if("differs").over(series_window))
        .groupBy(*SERIES_KEYS, "stretch")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
            F.max(value).alias("value"),
        )
    )
    return runs.filter(meets_min_duration & (F.col("readings") >= min_readings)).select(
        *SERIES_KEYS,
        from_micros("first_at").alias("started_at"),
        from_micros("last_at").alias("ended_at"),
        "readings",
        "value",
    )


def detect_spikes(
    readings: DataFrame,
    half_window: int = 3,
    min_deviation: float = 0.1,
    spreads: int = 10,
) -> DataFrame:
    """Find outliers with a Hampel filter over each reading and the ``half_window`` readings on either side.

    A spike differs from the window median by more than ``min_deviation`` and by more than ``spreads`` median
    absolute deviations (MAD). Both comparisons use decimal arithmetic.
    """

    def median(values: Column) -> Column:
        return F.get(F.sort_array(values), half_window)

    window_values = F.col("neighbourhood")
    local_median = median(window_values)
    deviation = F.abs(to_decimal("value") - to_decimal(local_median))
    mad = median(
        F.transform(
            window_values,
            lambda value: F.abs(to_decimal(value) - to_decimal(local_median)),
        )
    )
    # A conservative pre-filter on doubles excludes nearly every reading; the rest are checked in decimal.
    is_candidate = (
        F.abs(F.col("value") - local_median) > min_deviation / 2
    ) & ~has_null(window_values)
    is_spike = F.when(
        is_candidate,
        (deviation > to_decimal(F.lit(min_deviation))) & (deviation > mad * spreads),
    )
    blocks = deduplicate_readings(readings).withColumn(
        "block", floor_to_multiple("at", _BUCKET_SIZE)
    )
    spikes = with_neighbourhood(
        blocks, SERIES_KEYS, "at", "value", half_window, wanted=is_spike
    )
    return with_columns_evaluated_once(
        spikes, local_median=local_median, spread=mad.cast("double")
    ).select(
        "reading_id",
        *SERIES_KEYS,
        from_micros("at").alias("instant"),
        "value",
        "local_median",
        "spread",
    )
