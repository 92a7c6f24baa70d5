"""Publishing steps that turn stored rows into site documents and sample files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.functions.json_text import to_json_with_nulls
from lidowatch.operators.changes import compute_site_versions
from lidowatch.operators.documents import as_record, nest
from lidowatch.operators.shaping import filter_by_sites
from lidowatch.operators.water_quality import latest_samples_per_site
from lidowatch.plans import DEFAULT_RUN_DATE, plan
from lidowatch.plans.refresh.jobs import StoredTables
from lidowatch.plans.samples.files import RECENT_SAMPLE_COUNT
from lidowatch.sinks.documents import read_manifest_daily_rows
from lidowatch.sinks.sample_csv import with_csv_content
from lidowatch.sinks.site_files import publish_site_files, read_manifest_files
from lidowatch.sinks.workspace import new_work_folder
from lidowatch.sources.sample_files import (
    LISTED_MEASURES,
    decode_sample_files,
    explode_samples,
)
from lidowatch.sources.tables import read_table
from lidowatch.vocabulary import ENGLISH, Vocabulary


@plan
def sort_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored day with its position (``pos``) in the site's document."""
    pos = F.row_number().over(Window.partitionBy("site_id").orderBy("day"))
    return read_table(spark, data_dir, "site_history").select(
        *SITE_DAY_KEYS, pos.alias("pos")
    )


@plan
def latest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest stored samples for each site, with typed columns."""
    latest_df = latest_samples_per_site(
        read_table(spark, data_dir, "water_samples"), RECENT_SAMPLE_COUNT
    )
    return latest_df.select("site_id", "pos", "day", *LISTED_MEASURES, "notes")


@plan
def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored sample to its published JSON representation."""
    samples_df = read_table(spark, data_dir, "water_samples")
    return samples_df.select(
        *SITE_DAY_KEYS, to_json_with_nulls(as_record(samples_df)).alias("record")
    )


@plan
def nest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's samples into a JSON array, oldest first. Sites without samples are omitted."""
    nested_df = nest(read_table(spark, data_dir, "water_samples"), "samples")
    samples = F.col("samples")
    return nested_df.select(
        "site_id",
        F.size(samples).alias("sample_count"),
        to_json_with_nulls(samples).alias("samples"),
    )


@plan
def build_site_document(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each site's document metadata and array sizes as a dry run, without writing anything."""
    return (
        StoredTables.read(spark, data_dir)
        .parts(run_date)
        .select(
            "site_id",
            "generated_on",
            "site.*",
            F.size("daily").alias("daily_count"),
            F.size("samples").alias("sample_count"),
            F.size("forecast").alias("forecast_count"),
        )
    )


@plan
def sink_site_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Write one JSON document per site for a web server, and return the daily rows read back from the files.

    Later runs are incremental: only sites whose rows changed are rebuilt. The others keep their file and date.
    """
    folder = output_dir or new_work_folder(spark, "document-files")
    tables = StoredTables.read(spark, data_dir)
    build_contents = partial(tables.contents, run_date=run_date, words=words)
    manifest_df = publish_site_files(
        compute_site_versions(*tables, salt=str(words)), build_contents, folder, "json"
    )
    return read_manifest_daily_rows(manifest_df, folder, words).drop("path")


@plan
def sink_samples_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Write one CSV of stored samples per site for manual editing, and return the rows read back from the files.

    Later runs are incremental: only sites whose samples changed are rebuilt.
    """
    folder = output_dir or new_work_folder(spark, "sample-files")
    samples_df = read_table(spark, data_dir, "water_samples")

    def build_contents(sites_df: DataFrame | None) -> DataFrame:
        filtered_df = filter_by_sites(samples_df, sites_df)
        return with_csv_content(
            filtered_df.select("site_id").distinct(), filtered_df, words
        )

    manifest_df = publish_site_files(
        compute_site_versions(samples_df, salt=str(words)),
        build_contents,
        folder,
        "csv",
    )
    return explode_samples(
        decode_sample_files(read_manifest_files(manifest_df, folder), words)
    )
