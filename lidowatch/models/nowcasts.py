"""Estimate water quality on unsampled days from the weather and flow up to each day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.models.site_model import BINOMIAL, GAUSSIAN, Family, SiteModel
from lidowatch.operators.merge import overlay_columns
from lidowatch.operators.water_quality import bloom_flag, log1p_count

# Rain washes bacteria in and sunlight kills them; blooms need warm, bright, calm and dry spells.
ECOLI_FEATURES = [
    "rain_1d",
    "rain_2d",
    "rain_3d",
    "sunshine_3d",
    "warmth_7d",
    "relative_flow",
]
BLOOM_FEATURES = ["warmth_3d", "warmth_7d", "sunshine_3d", "wind_3d", "rain_3d"]


def with_rolling_features(history: DataFrame) -> DataFrame:
    """Add rolling features per site and day, using only that day and earlier ones to avoid data leakage."""
    site_window = Window.partitionBy("site_id").orderBy("day_number")

    def over_trailing_days(aggregate: Column, days: int) -> Column:
        return aggregate.over(site_window.rangeBetween(1 - days, 0))

    return history.withColumn("day_number", F.unix_date("day")).select(
        *history.columns,
        *[
            F.log1p(over_trailing_days(F.sum("precip_mm"), days)).alias(f"rain_{days}d")
            for days in (1, 2, 3)
        ],
        *[
            over_trailing_days(F.avg("temp_mean_c"), days).alias(f"warmth_{days}d")
            for days in (3, 7)
        ],
        over_trailing_days(F.avg("sunshine_hours"), 3).alias("sunshine_3d"),
        over_trailing_days(F.avg("wind_max_kmh"), 3).alias("wind_3d"),
        F.try_divide(
            "discharge_mean", F.avg(F.abs("discharge_mean")).over(site_window)
        ).alias("relative_flow"),
    )


def _fit_and_predict(
    samples: DataFrame,
    history: DataFrame,
    label: Column,
    features: Sequence[str],
    family: Family,
    cutoff: date,
) -> DataFrame:
    """Train on samples before ``cutoff`` and return the prediction and label for each stored day on or after it."""
    labels = samples.select(*SITE_DAY_KEYS, label.cast("double").alias("label")).filter(
        F.isnotnull("label")
    )
    is_training = F.col("day") < F.lit(cutoff)
    labelled_days = overlay_columns(history, labels)
    model = SiteModel.fit(
        with_rolling_features(labelled_days.filter(is_training)).filter(
            F.isnotnull("label")
        ),
        features,
        family,
    )
    return model.predict(
        with_rolling_features(labelled_days).filter(~is_training), "prediction"
    )


def nowcast_ecoli(samples: DataFrame, history: DataFrame, cutoff: date) -> DataFrame:
    """Return the predicted and actual log1p E. coli count for each day on or after ``cutoff``."""
    predictions = _fit_and_predict(
        samples, history, log1p_count("focus_ecoli"), ECOLI_FEATURES, GAUSSIAN, cutoff
    )
    return predictions.selectExpr(
        *SITE_DAY_KEYS, "prediction as predicted_log", "label as actual_log"
    )


def nowcast_blooms(samples: DataFrame, history: DataFrame, cutoff: date) -> DataFrame:
    """Return the probability of a visible bloom and the observed outcome for each day on or after ``cutoff``."""
    predictions = _fit_and_predict(
        samples, history, bloom_flag(), BLOOM_FEATURES, BINOMIAL, cutoff
    )
    return predictions.selectExpr(
        *SITE_DAY_KEYS, "prediction as probability", "int(label) as observed"
    )
