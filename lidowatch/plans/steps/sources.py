"""Source steps that read raw API responses, files and form submissions before any merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.fields import RUN_KEYS, SERIES_KEYS, WEATHER_FIELDS
from lidowatch.functions.samples import to_sample_columns
from lidowatch.operators import runs, submissions
from lidowatch.operators.shaping import explode_records, repartition_by_keys
from lidowatch.plans import plan
from lidowatch.plans.payloads.jobs import gauge_series_status, read_decoded
from lidowatch.sources.documents import decode_documents
from lidowatch.sources.payloads import is_valid_payload
from lidowatch.sources.sample_files import (
    decode_sample_files,
    explode_samples,
    format_listing,
    parse_rows_by_position,
)
from lidowatch.sources.tables import read_sample_files, read_site_documents, read_table
from lidowatch.vocabulary import ENGLISH, Vocabulary


@plan
def scan_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid weather payloads into one row per day, keeping the API's field names and units."""
    valid_df = read_decoded(spark, data_dir, "weather").filter(
        is_valid_payload("weather")
    )
    daily_df = explode_records(valid_df, "weather.daily", ["payload_id", *RUN_KEYS])
    return daily_df.select("payload_id", "pos", *RUN_KEYS, "day", *WEATHER_FIELDS)


@plan
def scan_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid catalog payloads into one row per series ID, with its position in the catalog."""
    valid_df = read_decoded(spark, data_dir, "catalog").filter(
        is_valid_payload("catalog")
    )
    series_df = valid_df.select(
        "payload_id", *SERIES_KEYS, F.posexplode("catalog").alias("index", "series_id")
    )
    return series_df.select(
        "payload_id", (F.col("index") + 1).alias("pos"), *SERIES_KEYS, "series_id"
    )


@plan
def first_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID selected by each run's series lookup, with the number of candidates."""
    return runs.first_listed_ids(read_decoded(spark, data_dir, "catalog")).drop(
        "resolved_on"
    )


@plan
def skip_failed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured series that each run skips, with the reason."""
    return runs.skipped_series(gauge_series_status(spark, data_dir))


@plan
def scan_published_history(
    spark: SparkSession,
    data_dir: str,
    documents_dir: str | None = None,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Explode the daily entries of all parseable documents in source order, keeping duplicate days."""
    documents_df = repartition_by_keys(
        read_site_documents(spark, data_dir, documents_dir), "site_id"
    )
    return explode_records(
        decode_documents(documents_df, words=words), "daily", ["site_id"]
    )


@plan
def scan_samples_csv(
    spark: SparkSession,
    data_dir: str,
    samples_dir: str | None = None,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Read the dated rows of all parseable sample files as the daily job does: typed and mapped by header name."""
    files_df = read_sample_files(spark, data_dir, samples_dir)
    return explode_samples(decode_sample_files(files_df, words)).filter(
        F.isnotnull("day")
    )


@plan
def scan_samples_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sample file rows as the entry form does: 16 string fields mapped by position."""
    return parse_rows_by_position(read_table(spark, data_dir, "sample_files"))


@plan
def fill_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all sample file rows as the entry form displays them, with a dash for each blank measure."""
    return format_listing(scan_samples_positional(spark, data_dir))


@plan
def normalize_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated submissions with all 16 fields trimmed and missing values left blank."""
    normalized_df = submissions.normalize(read_table(spark, data_dir, "submissions"))
    return normalized_df.select(
        "seq", "site_id", *to_sample_columns(F.col("cells"))
    ).distinct()


@plan
def require_sample_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated submissions, each with its sample date or rejection reason."""
    return (
        submissions.normalize(read_table(spark, data_dir, "submissions"))
        .drop("cells")
        .distinct()
    )
