"""Jobs on each site's manually maintained sample file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.operators import submissions as form
from lidowatch.plans import plan
from lidowatch.sinks.maintained import (
    read_current_sample_files,
    sample_manifest,
    save_sample_files,
)
from lidowatch.sinks.sample_csv import with_csv_content
from lidowatch.sinks.site_files import read_manifest_files
from lidowatch.sinks.store import Store, open_store
from lidowatch.sinks.workspace import run_concurrently, scratch_tables, write_table
from lidowatch.sources import sample_files
from lidowatch.sources.tables import read_sample_files, read_table
from lidowatch.vocabulary import ENGLISH, Vocabulary

RECENT_SAMPLE_COUNT = 10


def _build_updated_files(
    store: Store, source_files: DataFrame, upserts: DataFrame, words: Vocabulary
) -> DataFrame:
    """Build the file content and manifest entry for each site with pending upserts or an edited source file."""
    manifest = sample_manifest(store).read()
    edited = manifest.join(source_files, "site_id").filter(
        ~F.equal_null("source", "content")
    )
    affected_sites = (
        upserts.select("site_id").union(edited.select("site_id")).distinct()
    )
    stored = sample_files.parse_rows_by_position(
        read_current_sample_files(store, source_files, affected_sites)
    )
    if store.latest():
        source_versions = (
            edited.selectExpr("site_id", f"{column} as content")
            for column in ("source", "content")
        )
        stored = form.merge_manual_edits(
            stored, *map(sample_files.parse_rows_by_position, source_versions)
        )

    previous_entries = manifest.join(affected_sites, "site_id", "left_semi")
    seqs = previous_entries.select("site_id", F.inline("applied")).union(
        upserts.select(*SITE_DAY_KEYS, "seq")
    )
    applied_by_site = (
        seqs.groupBy(SITE_DAY_KEYS).agg(F.max("seq").alias("seq")).groupBy("site_id")
    )
    entries = (
        affected_sites.join(
            applied_by_site.agg(
                F.collect_list(F.struct("day", "seq")).alias("applied")
            ),
            "site_id",
            "left",
        )
        .join(previous_entries.select("site_id", "source"), "site_id", "left")
        .join(source_files, "site_id", "left")
        .select("site_id", F.coalesce("content", "source").alias("source"), "applied")
    )
    return with_csv_content(entries, form.upsert_into_files(stored, upserts), words)


@plan
def save_sample_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples_dir: str | None = None,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Run the data-entry job: upsert submissions into each site's CSV file, and return those files' rows.

    A submission replaces the rows for its date and is applied only once. Manual edits are preserved, whether made
    in the saved file or in the original source file. Only changed files are written, in a single commit, and a run
    with no changes writes nothing.
    """
    store = open_store(spark, output_dir, "sample-files")
    submissions = read_table(spark, data_dir, "submissions")
    manifest = sample_manifest(store)
    source_files = read_sample_files(spark, data_dir, samples_dir, beneath=store)
    rejects = form.rejected_submissions(submissions)
    with scratch_tables(spark) as stage:
        upserts = stage(
            form.unapplied_submissions(
                submissions, manifest.read().select("site_id", F.inline("applied"))
            )
        )
        files, has_changes = (
            _build_updated_files(store, source_files, upserts, words),
            True,
        )
        if store.latest():
            files, previous_rejects = stage(files), store.read(
                "rejects", rejects.limit(0)
            )
            has_changes = not (
                files.isEmpty()
                and rejects.join(previous_rejects, "seq", "left_anti").isEmpty()
            )
        if has_changes:
            with store.commit() as commit:
                run_concurrently(
                    spark,
                    lambda: save_sample_files(store, commit, files),
                    lambda: rejects.write.parquet(commit.path("rejects")),
                )
    return sample_files.parse_rows_by_position(
        read_manifest_files(manifest.read(), store.folder)
    )


@plan
def import_sample_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    samples_dir: str | None = None,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Load sample files with differing layouts into one typed table, and record invalid files in ``rejects``."""
    files = read_sample_files(spark, data_dir, samples_dir)
    with scratch_tables(spark) as stage, open_store(
        spark, output_dir, "imported-samples"
    ).commit() as commit:
        decoded = stage(sample_files.decode_sample_files(files, words))
        samples, _ = run_concurrently(
            spark,
            lambda: write_table(
                sample_files.explode_samples(decoded), commit.path("samples")
            ),
            lambda: decoded.select("site_id", "reason")
            .dropna()
            .write.parquet(commit.path("rejects")),
        )
    return samples


@plan
def list_recent_samples(
    spark: SparkSession, data_dir: str, samples_dir: str | None = None
) -> DataFrame:
    """Return the last ten rows of each site's file, newest first, formatted for the entry form."""
    files = read_sample_files(spark, data_dir, samples_dir)
    return sample_files.format_listing(
        sample_files.tail_rows(files, RECENT_SAMPLE_COUNT)
    )


@plan
def audit_sample_files(
    spark: SparkSession, data_dir: str, samples_dir: str | None = None
) -> DataFrame:
    """Report each file's layout and its counts of ragged, undated, duplicate and out-of-order rows."""
    return sample_files.audit_files(read_sample_files(spark, data_dir, samples_dir))
