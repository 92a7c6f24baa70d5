"""Per-site bias correction for temperature forecasts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.functions.clock import to_local_date
from lidowatch.operators.forecasts import with_observations

_MEASURE = "temperature_2m_max"

# Number of verified forecasts at which a site's own bias has the same weight as the network-wide bias.
_PRIOR_WEIGHT = 2


def _join_observations(
    forecasts_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    joined_df = with_observations(
        forecasts_df.filter(F.isnotnull(_MEASURE)), observations_df, [_MEASURE]
    )
    return joined_df.select(
        "site_id",
        "issued_at",
        "day",
        F.col(_MEASURE).alias("forecast_c"),
        F.col(f"observed.{_MEASURE}").alias("observed_c"),
    )


def corrected_temperatures(
    forecasts_df: DataFrame, observations_df: DataFrame, cutoff: date
) -> DataFrame:
    """Bias-correct the maximum temperature forecasts issued on or after ``cutoff``, using only earlier data.

    A site's bias is its mean error, shrunk towards the network-wide mean error. Sites without any history use the
    network-wide mean error.
    """
    issued_before_cutoff = to_local_date("issued_at") < F.lit(cutoff)
    history_df = _join_observations(
        forecasts_df.filter(issued_before_cutoff),
        observations_df.filter(to_local_date("fetched_at") < F.lit(cutoff)),
    )
    site_errors_df = (
        history_df.filter(F.isnotnull("observed_c"))
        .groupBy("site_id")
        .agg(
            F.sum(F.col("forecast_c") - F.col("observed_c")).alias("error_sum"),
            F.count("*").alias("checks"),
        )
    )
    network_bias = site_errors_df.agg(
        F.zeroifnull(F.sum("error_sum") / F.sum("checks"))
    ).scalar()
    bias = (F.zeroifnull("error_sum") + _PRIOR_WEIGHT * network_bias) / (
        F.zeroifnull("checks") + _PRIOR_WEIGHT
    )
    new_forecasts_df = _join_observations(
        forecasts_df.filter(~issued_before_cutoff), observations_df
    ).join(site_errors_df, "site_id", "left")
    return new_forecasts_df.select(
        "site_id",
        "issued_at",
        "day",
        "forecast_c",
        (F.col("forecast_c") - bias).alias("corrected_c"),
        "observed_c",
    )
