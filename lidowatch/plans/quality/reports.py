"""Water quality reports per site, based on samples and their relationship to the weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lidowatch.operators import bathing_classes, water_quality
from lidowatch.plans import DEFAULT_RUN_DATE, plan
from lidowatch.sources.tables import read_table, read_tables


@plan
def samples_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sample to the latest known weather and flow, even if its date is missing from the history."""
    return water_quality.with_conditions(
        *read_tables(spark, data_dir, "water_samples", "site_history")
    )


@plan
def bacteria_by_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's E. coli counts by 72-hour rainfall class: dry, light, moderate or heavy."""
    return water_quality.ecoli_by_rain_class(
        *read_tables(spark, data_dir, "water_samples", "site_history")
    )


@plan
def rain_bacteria_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each site's bacteria counts with rainfall at lags of zero to five days."""
    return water_quality.rain_correlations(
        *read_tables(spark, data_dir, "water_samples", "site_history")
    )


@plan
def focus_versus_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the swimming spot with its three reference points on days when both were sampled."""
    return water_quality.reference_point_differences(
        read_table(spark, data_dir, "water_samples")
    )


@plan
def yearly_sample_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly percentiles of bacteria counts for each sampling point."""
    return water_quality.yearly_percentiles(
        read_table(spark, data_dir, "water_samples")
    )


@plan
def classify_bathing_water(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Assign each site an indicative EU bathing water class from the last four years of bacteria counts."""
    return bathing_classes.classify_water_quality(
        read_table(spark, data_dir, "water_samples"), run_date
    )


@plan
def cyano_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive cyanobacteria observations into bloom episodes, with their end date and peak toxin level."""
    return water_quality.bloom_episodes(read_table(spark, data_dir, "water_samples"))
