"""Approximate aggregates over the whole gauge feed, using mergeable sketches of bounded size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SERIES_KEYS
from lidowatch.functions.clock import MICROS_PER_SECOND, to_micros
from lidowatch.operators.readings import (
    with_instant,
    filter_valid_readings,
    with_parsed_value,
)

# The relative rank error of a quantile is at most about 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def _approx_quantile_columns(
    value: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one approximate quantile column per probability, all computed from the same sketch."""
    estimates = F.percentile_approx(
        value, list(probabilities.values()), _PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def value_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th percentiles of each series over all non-null values."""
    quantiles = _approx_quantile_columns(
        F.col("value"), {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    )
    values = with_parsed_value(readings).filter(F.isnotnull("value"))
    return values.groupBy(SERIES_KEYS).agg(F.count("*").alias("readings"), *quantiles)


def delivery_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from event time to arrival, in seconds, per prefix and local day."""
    delay = (to_micros("received_at") - F.col("at")) / MICROS_PER_SECOND
    quantiles = _approx_quantile_columns(
        F.col("delay"), {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    )
    grouped = with_instant(readings).withColumn("delay", delay).groupBy("prefix", "day")
    return grouped.agg(
        F.count("*").alias("readings"), *quantiles, F.max("delay").alias("max_seconds")
    )


def estimate_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct measurements and sites per prefix and local day, plus distinct sites in the trailing week.

    The weekly count merges seven daily HyperLogLog sketches, so the readings are scanned once.
    """
    daily_sketches = (
        filter_valid_readings(readings)
        .groupBy("prefix", "day")
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64("site_id", "at"), _HLL_LG_CONFIG_K).alias(
                "measurements"
            ),
            F.hll_sketch_agg("site_id", _HLL_LG_CONFIG_K).alias("sites"),
        )
    )
    week_window = (
        Window.partitionBy("prefix").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "prefix",
        "day",
        "readings",
        F.hll_sketch_estimate("measurements").alias("measurements"),
        F.hll_sketch_estimate("sites").alias("sites_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sites").over(week_window)).alias(
            "sites_week"
        ),
    )
