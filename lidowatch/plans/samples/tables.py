"""Jobs and reports on the typed samples table and the submissions that update it."""

from pyspark.sql import DataFrame, SparkSession

from lidowatch.fields import SAMPLE_VALUES, SITE_DAY_KEYS
from lidowatch.operators import submissions as form
from lidowatch.operators.shaping import repartition_by_keys
from lidowatch.operators.water_quality import FOCUS_COUNT_COLUMNS, diff_published_counts
from lidowatch.plans import plan
from lidowatch.sinks.maintained import sample_table
from lidowatch.sinks.sample_csv import read_samples, write_samples
from lidowatch.sinks.store import open_store
from lidowatch.sinks.workspace import run_concurrently
from lidowatch.sources.documents import decode_documents, published_days
from lidowatch.sources.tables import read_table, read_tables


@plan
def upsert_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert submissions into the samples table; the latest submission per site and date replaces the whole row."""
    store = open_store(spark, output_dir, "samples")
    submissions = read_table(spark, data_dir, "submissions")
    samples = sample_table(store, read_table(spark, data_dir, "water_samples"))
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: samples.replace(
                form.upsert_into_table(samples.read(), submissions), commit
            ),
            lambda: form.rejected_submissions(submissions).write.parquet(
                commit.path("rejects")
            ),
        )
    return samples.read()


@plan
def export_samples_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the samples table as CSV, and read the rows back with their position in the file."""
    with open_store(spark, output_dir, "samples-csv").commit() as commit:
        write_samples(
            read_table(spark, data_dir, "water_samples"), commit.path("samples")
        )
    return read_samples(spark, commit.path("samples")).select(
        *SITE_DAY_KEYS, "pos", *SAMPLE_VALUES
    )


@plan
def check_sample_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted values that are invalid dates, numbers or flags, or not a multiple of the field's step size."""
    return form.find_domain_violations(read_table(spark, data_dir, "submissions"))


@plan
def sample_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of all sample versions, with the fields each edit changed or cleared."""
    return form.build_version_history(read_table(spark, data_dir, "submissions"))


@plan
def stale_published_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bacteria counts that republishing from the samples table would add, change or clear."""
    documents, samples = read_tables(spark, data_dir, "site_documents", "water_samples")
    return diff_published_counts(
        published_days(
            decode_documents(
                repartition_by_keys(documents, "site_id"), FOCUS_COUNT_COLUMNS
            )
        ),
        samples,
    )
