"""Cluster sites by water quality."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.operators.water_quality import (
    bloom_flag,
    log1p_count,
    plausible_temperature,
)
from lidowatch.sinks.workspace import materialize, run_concurrently

FEATURES = ["log_ecoli", "water_temp_c", "bloom_share"]

# A standard deviation across sites below this is rounding noise, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def build_quality_profiles(samples: DataFrame, min_values: int = 5) -> DataFrame:
    """Compute the mean log E. coli count, mean water temperature and bloom rate per site.

    Sites with fewer than ``min_values`` non-null values for any feature are excluded.
    """
    feature_columns = dict(
        zip(
            FEATURES,
            [log1p_count("focus_ecoli"), plausible_temperature(), bloom_flag()],
        )
    )
    profiles = samples.groupBy("site_id").agg(
        *[F.avg(column).alias(name) for name, column in feature_columns.items()],
        F.least(*[F.count(column) for column in feature_columns.values()]).alias(
            "fewest"
        ),
    )
    return profiles.filter(F.col("fewest") >= min_values).drop("fewest")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``cluster`` using k-means on standardised features, keeping the lowest-cost of ``num_runs`` seeded runs."""
    profiles = materialize(profiles, "profiles")
    feature_stats = profiles.agg(
        *[F.struct(F.avg(name), F.zeroifnull(F.stddev_pop(name))) for name in FEATURES]
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not z_scores:
        return profiles.withColumn("cluster", F.lit(0))

    features_df = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    fit_tasks = [
        partial(
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit, features_df
        )
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
