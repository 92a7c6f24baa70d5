"""Daily statistics of gauge series, in long and wide format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import (
    GAUGE_STATISTICS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SITE_DAY_KEYS,
)
from lidowatch.functions.numbers import to_decimal, round_decimal
from lidowatch.operators.readings import (
    with_local_day,
    when_series,
    with_instant,
    filter_valid_readings,
    with_parsed_value,
)

_DECIMAL_PLACES = 3


def filter_stored_series(df: DataFrame) -> DataFrame:
    """Filter to the series that have columns in the daily table."""
    return df.filter(F.col("prefix").isin(*GAUGE_STATISTICS))


def filter_accessible_series(series_config: DataFrame, sites: DataFrame) -> DataFrame:
    """Filter the configured series to sites that have credentials for the gauge service."""
    return series_config.join(sites.filter("gauge_access"), "site_id", "left_semi")


def partial_statistics(
    df: DataFrame, keys: Sequence[str] = SERIES_DAY_KEYS
) -> DataFrame:
    """Compute the counts, decimal sum, maximum and minimum of ``value`` per key. All-null keys are retained."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("readings"),
        F.count("value").alias("valid_readings"),
        F.sum(to_decimal("value")).alias("total"),
        F.max("value").alias("highest"),
        F.min("value").alias("lowest"),
    )


def merge_statistics(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``partial_statistics`` into one row per series and day."""
    agg_funcs = {
        "readings": F.sum,
        "valid_readings": F.sum,
        "total": F.sum,
        "highest": F.max,
        "lowest": F.min,
    }
    return partials.groupBy(SERIES_DAY_KEYS).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )


def finalize_statistics(partials: DataFrame) -> DataFrame:
    """Convert partial aggregates to the unweighted mean, maximum and minimum, rounded to three decimal places."""
    metrics = {
        "mean_value": F.try_divide("total", "valid_readings"),
        "max_value": F.col("highest"),
        "min_value": F.col("lowest"),
    }
    rounded = partials.withColumns(
        {
            name: round_decimal(metric, _DECIMAL_PLACES)
            for name, metric in metrics.items()
        }
    )
    return rounded.drop("total", "highest", "lowest")


def value_statistics(df: DataFrame, keys: Sequence[str] = SERIES_DAY_KEYS) -> DataFrame:
    """Compute the counts, mean, maximum and minimum of ``value`` per key."""
    return finalize_statistics(partial_statistics(df, keys))


def daily_statistics(readings: DataFrame) -> DataFrame:
    """Compute ``value_statistics`` per series and local day over every row of the raw feed."""
    return value_statistics(with_parsed_value(with_local_day(readings)))


def configured_series_statistics(
    readings: DataFrame, series_config: DataFrame
) -> DataFrame:
    """Compute daily statistics for the configured series. The minimum is null unless ``with_min`` is set.

    Readings are aggregated to one row per series and day first, so a high-volume series does not skew the join.
    """
    joined = daily_statistics(readings).join(
        series_config.select(*SERIES_KEYS, "with_min"), SERIES_KEYS
    )
    return joined.withColumn(
        "min_value", F.when(F.col("with_min"), F.col("min_value"))
    ).drop("with_min")


def pivot_series(
    statistics: DataFrame, keys: Sequence[str] = SITE_DAY_KEYS
) -> DataFrame:
    """Pivot the four series into nine gauge columns per key, using one aggregation instead of a full outer join."""
    columns = [
        F.max(when_series(prefix, f"{name}_value")).alias(f"{prefix}_{name}")
        for prefix, names in GAUGE_STATISTICS.items()
        for name in names
    ]
    return filter_stored_series(statistics).groupBy(*keys).agg(*columns)


def corrected_daily_statistics(readings: DataFrame) -> DataFrame:
    """Compute the nine gauge columns per site and local day, using only the latest valid reading per instant.

    A day whose readings are all invalid or superseded keeps a row of nulls. Senders with different UTC offsets
    can assign one instant to several dates, so the set of days is derived separately from the values.
    """
    readings = filter_stored_series(readings)
    latest_columns = [
        F.max_by(name, "reading_id").alias(name) for name in ("value", "day")
    ]
    statistics = value_statistics(
        filter_valid_readings(readings).groupBy(*SERIES_KEYS, "at").agg(*latest_columns)
    )
    return pivot_series(
        statistics.unionByName(
            with_instant(readings).select(SERIES_DAY_KEYS), allowMissingColumns=True
        )
    )
