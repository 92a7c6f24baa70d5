"""Incrementally propagate form submissions to the published documents."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.operators import submissions as form
from lidowatch.operators.changes import compute_day_changes
from lidowatch.operators.shaping import with_columns_evaluated_once
from lidowatch.plans.refresh.jobs import StoredTables
from lidowatch.sinks.keyed_table import KeyedTable
from lidowatch.sinks.maintained import sample_table
from lidowatch.sinks.site_files import publish_site_files, read_manifest_files
from lidowatch.sinks.store import Store
from lidowatch.sinks.workspace import run_concurrently, scratch_tables

_CHANGES_SCHEMA = (
    "site_id bigint, added_days int, changed_days int, changed_on date, version string"
)


def _merge_submissions(
    samples: KeyedTable, changes: KeyedTable, submissions: DataFrame, run_date: date
) -> None:
    """Upsert submissions newer than the stored samples, and bump the ``version`` of each site whose values changed."""
    spark = samples.store.spark
    with scratch_tables(spark) as stage, samples.store.commit() as commit:
        latest = stage(form.latest_submitted_samples(submissions))
        stored = stage(samples.lookup(latest.select(SITE_DAY_KEYS)))
        candidates = latest.join(
            stored.selectExpr(*SITE_DAY_KEYS, "seq as stored_seq"),
            SITE_DAY_KEYS,
            "left",
        )
        upserts = candidates.filter("stored_seq is null or seq > stored_seq").drop(
            "stored_seq"
        )
        changed_sites = (
            compute_day_changes(stored, upserts.drop("seq"))
            .drop("removed_days")
            .filter("added_days + changed_days > 0")
        )
        version_columns = {
            "changed_on": F.lit(run_date),
            "version": F.lit(str(commit.number)),
        }
        run_concurrently(
            spark,
            lambda: samples.update(upserts, commit),
            lambda: changes.update(changed_sites.withColumns(version_columns), commit),
            lambda: form.rejected_submissions(submissions).write.parquet(
                commit.path("rejects")
            ),
        )


def publish_sample_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    submissions: DataFrame,
) -> DataFrame:
    """Merge new submissions into the samples, and rewrite documents only for sites whose samples changed.

    The first run writes every site. After that, rejected, duplicate, stale and no-op submissions trigger no
    rewrite, and the manifest still lists the files of unchanged sites. The merged samples and each run's ``rejects``
    are stored in ``water_samples/`` under ``output_dir``. Return each site's document, read back from the output,
    with the number of days added and changed by the last run on ``run_date`` that modified the site.
    """
    store = Store(spark, f"{output_dir}/water_samples")
    tables = StoredTables.read(spark, data_dir)
    samples = sample_table(store, tables.samples)
    changes = KeyedTable(store, "changes", _CHANGES_SCHEMA, ["site_id"])
    _merge_submissions(samples, changes, submissions, run_date)

    tables = tables._replace(samples=samples.read().drop("seq"))
    last_changes = changes.read()
    versions = (
        tables.sites.join(last_changes, "site_id", "left")
        .select("site_id", "version")
        .fillna("initial")
    )
    manifest = publish_site_files(
        versions, partial(tables.contents, run_date=run_date), output_dir, "json"
    )

    outline_schema = "generated_on date, samples array<struct<day date>>, daily array<struct<focus_ecoli bigint>>"
    manifest_with_changes = manifest.join(
        last_changes.filter(F.col("changed_on") == F.lit(run_date)),
        ["site_id", "version"],
        "left",
    )
    files = read_manifest_files(
        manifest_with_changes.fillna(0), output_dir, "added_days", "changed_days"
    )
    return with_columns_evaluated_once(
        files, outline=F.from_json("content", outline_schema, {"mode": "FAILFAST"})
    ).selectExpr(
        "site_id",
        "added_days + changed_days > 0 as rewritten",
        "added_days",
        "changed_days",
        "outline.generated_on",
        "size(outline.samples) as sample_count",
        "size(array_compact(outline.daily.focus_ecoli)) as ecoli_days",
        "path",
        "content as document",
    )
