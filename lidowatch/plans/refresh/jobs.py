"""Jobs that publish one JSON document per site.

The daily job's first commit contains ``documents`` (the new documents, as JSON Lines) and ``documents_carried_over``
(the previous documents of all other sites). Later commits contain only changed documents. Each also has ``rejects``.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.fields import FORECAST_DAYS, SITE_DAY_KEYS
from lidowatch.operators.documents import document_parts, document_tasks, serialize
from lidowatch.operators.forecasts import get_latest_forecast, build_published_columns
from lidowatch.operators.history import build_daily_table
from lidowatch.operators.salvage import recover_document
from lidowatch.operators.shaping import (
    with_columns_evaluated_once,
    filter_by_sites,
    repartition_by_keys,
)
from lidowatch.plans import DEFAULT_RUN_DATE, plan
from lidowatch.plans.refresh.incremental import (
    LAST_PAYLOAD,
    SITES_CHECKED,
    Refresh,
    published_documents,
)
from lidowatch.plans.refresh.progress import progress_table, with_documents
from lidowatch.plans.refresh.update import summarize
from lidowatch.sinks.documents import parse_daily_rows
from lidowatch.sinks.maintained import (
    mark_carried_over,
    document_table,
    mark_republished,
)
from lidowatch.sinks.store import Store, open_store
from lidowatch.sinks.workspace import scratch_tables, write_table
from lidowatch.sources.documents import decode_documents
from lidowatch.sources.landed import PayloadLandingTable
from lidowatch.sources.tables import read_site_documents, read_tables
from lidowatch.vocabulary import DUTCH, ENGLISH, Vocabulary


@plan
def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    documents_dir: str | None = None,
    samples_dir: str | None = None,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Run the daily job: update and republish each site's document, and return the republished daily rows.

    New weather and gauge days are appended to the previous document, rain totals are recomputed, and the samples
    and forecast are replaced. Subsequent runs are incremental: they parse only runs with newly landed payloads
    (including late arrivals) and new or modified documents and sample files, and rewrite only the affected sites.
    An input document replaces one that was never republished; otherwise its days are merged in, and published
    days take precedence.
    """
    store = open_store(spark, output_dir, "documents")
    landing_table = PayloadLandingTable(Store(spark, f"{data_dir}/payloads"))
    high_water_mark = store.notes().get(LAST_PAYLOAD)
    payloads = (
        landing_table.read()
        if high_water_mark is None
        else landing_table.runs_since(high_water_mark)
    )
    with scratch_tables(spark) as stage, store.commit() as commit:
        Refresh(store, stage, data_dir, documents_dir, samples_dir, words).apply(
            payloads, commit, run_date
        )
    return parse_daily_rows(published_documents(store), words)


@plan
def restore_damaged_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    documents_dir: str | None = None,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Rebuild corrupt documents from their recoverable daily entries, then read back all documents with their status.

    The originals are quarantined in the commit's ``damaged`` table, with the reason. Running this on the daily
    job's output directory lets that job resume processing the sites it was rejecting.
    """
    store = open_store(spark, output_dir, "documents")
    documents = document_table(
        store, read_site_documents(spark, data_dir, documents_dir, beneath=store)
    )
    previous = documents.read()
    progress = progress_table(store)
    with store.commit() as commit:
        decoded = decode_documents(
            repartition_by_keys(previous, "site_id"), [], words, keep=["body"]
        )
        corrupt = write_table(
            decoded.select("site_id", "body", "reason").dropna(), commit.path("damaged")
        )
        recovered_body = recover_document(F.col("body"), words["daily"], words["day"])
        rebuilt = mark_carried_over(
            corrupt.select("site_id", recovered_body.alias("body"))
        )
        if progress.is_written():
            documents.update(rebuilt, commit)
            previous_progress = progress.lookup(corrupt.select("site_id"))
            progress.update(
                with_documents(previous_progress, rebuilt, commit.number, words), commit
            )
            commit.notes[SITES_CHECKED] = None
        else:
            documents.replace(
                previous.join(corrupt, "site_id", "left_anti").union(rebuilt), commit
            )

    restored = decode_documents(
        repartition_by_keys(documents.read(), "site_id"), [], words, keep=["body"]
    )
    days = F.coalesce("daily.day", F.array())
    status = (
        F.when(F.isnull("damage"), "intact")
        .when(F.size(days) > 0, "repaired")
        .otherwise("emptied")
    )
    return restored.join(
        corrupt.selectExpr("site_id", "reason as damage"), "site_id", "left"
    ).select(
        "site_id",
        status.alias("status"),
        F.size(days).alias("entries"),
        F.size(F.array_distinct(days)).alias("days"),
        F.array_min(days).alias("first_day"),
        F.array_max(days).alias("last_day"),
        "body",
    )


@plan
def run_summary(
    spark: SparkSession, data_dir: str, words: Vocabulary = ENGLISH
) -> DataFrame:
    """Report the daily job's outcome per site, with counts of the days and samples loaded and published."""
    return summarize(
        *read_tables(
            spark, data_dir, "sites", "payloads", "site_documents", "sample_files"
        ),
        words,
    )


class StoredTables(NamedTuple):
    """The input DataFrames for building documents from the stored tables."""

    sites: DataFrame
    history: DataFrame
    samples: DataFrame
    forecast: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "StoredTables":
        """Load the input tables from ``data_dir``."""
        sites, history, samples, forecast_issues = read_tables(
            spark, data_dir, "sites", "site_history", "water_samples", "forecast_issues"
        )
        forecast = get_latest_forecast(forecast_issues).select(
            *SITE_DAY_KEYS, *build_published_columns()
        )
        return cls(
            sites.select("site_id", "name", "lat", "lon"), history, samples, forecast
        )

    def parts(self, run_date: date, words: Vocabulary = ENGLISH) -> DataFrame:
        """Build each site's document as a nested row. Inputs are co-partitioned to avoid shuffling documents."""
        entry_count = (
            self.history.count()
            + self.samples.count()
            + FORECAST_DAYS * self.sites.count()
        )
        num_partitions = document_tasks(self.sites.sparkSession, entry_count)
        sites, history, samples, forecast = (
            df.repartition(num_partitions, "site_id") for df in self
        )
        return document_parts(
            sites,
            build_daily_table(history, samples),
            samples,
            forecast,
            F.lit(run_date),
            words,
        )

    def contents(
        self, sites: DataFrame | None, run_date: date, words: Vocabulary = ENGLISH
    ) -> DataFrame:
        """Serialize the documents of the given sites, or of all sites if None, into a ``content`` column."""
        filtered_tables = StoredTables(*[filter_by_sites(df, sites) for df in self])
        return serialize(filtered_tables.parts(run_date, words)).withColumnRenamed(
            "body", "content"
        )


def _publish_documents(parts: DataFrame, output_dir: str | None) -> DataFrame:
    """Overwrite all documents in the output, and read them back."""
    store = open_store(parts.sparkSession, output_dir, "documents")
    documents = document_table(store)
    with store.commit() as commit:
        # Overwriting the documents invalidates the daily job's incremental state.
        commit.notes.clear()
        documents.replace(mark_republished(serialize(parts)), commit)
    return documents.read().filter("not is_carried_over")


@plan
def publish_site_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish every site's document from the stored tables, and read them back with summary columns."""
    documents = _publish_documents(
        StoredTables.read(spark, data_dir).parts(run_date), output_dir
    )
    days_type = "array<struct<day date>>"
    outline_schema = f"generated_on date, site struct<name string>, daily {days_type}, samples {days_type}, forecast {days_type}"
    return with_columns_evaluated_once(
        documents, outline=F.from_json("body", outline_schema, {"mode": "FAILFAST"})
    ).select(
        "site_id",
        "outline.generated_on",
        "outline.site.name",
        F.size("outline.daily").alias("daily_count"),
        F.size("outline.samples").alias("sample_count"),
        F.size("outline.forecast").alias("forecast_count"),
        F.try_element_at("outline.daily.day", F.lit(1)).alias("first_day"),
        F.try_element_at("outline.daily.day", F.lit(-1)).alias("last_day"),
        F.col("body").alias("document"),
    )


@plan
def publish_dutch_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish every site's document with Dutch keys, and read back the daily rows."""
    return parse_daily_rows(
        _publish_documents(
            StoredTables.read(spark, data_dir).parts(run_date, DUTCH), output_dir
        ),
        DUTCH,
    )
