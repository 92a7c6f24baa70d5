"""Jobs that write the daily history table. Jobs that share an output directory operate on the same table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lidowatch.fields import (
    GAUGE_COLUMNS,
    SAMPLE_VALUES,
    SITE_DAY_KEYS,
    STORED_MEASURES,
)
from lidowatch.operators.history import (
    missing_ranges,
    build_new_history_rows,
    backfill_gauges,
)
from lidowatch.operators.merge import insert_if_absent
from lidowatch.operators.shaping import explode_records, repartition_by_keys
from lidowatch.plans import DEFAULT_RUN_DATE, plan
from lidowatch.sinks.store import Commit, Store, open_store
from lidowatch.sinks.workspace import run_concurrently, scratch_tables, write_table
from lidowatch.sources.documents import decode_documents, published_days
from lidowatch.sources.sample_files import decode_sample_files, explode_samples
from lidowatch.sources.tables import read_site_documents, read_table, read_tables
from lidowatch.vocabulary import DUTCH, ENGLISH, Vocabulary

_HISTORY_TABLE = "site_history"


def _read_stored_history(store: Store, data_dir: str) -> DataFrame:
    return store.read(_HISTORY_TABLE, read_table(store.spark, data_dir, _HISTORY_TABLE))


def _write_history(history: DataFrame, path: str) -> DataFrame:
    """Write history partitioned by month, so that filters on ``day`` can skip files, and read it back."""
    by_month = history.withColumn("month", F.trunc("day", "month")).hint(
        "rebalance", "month"
    )
    by_month.write.partitionBy("month").parquet(path)
    return history.sparkSession.read.schema(history.schema).parquet(
        path, recursiveFileLookup=True
    )


@plan
def append_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Append each site's missing days from the weather and gauge feeds, and return the full table.

    The first run copies ``site_history`` into the output. Every run then commits only the days after each
    site's last stored day, so existing rows are never updated and reruns are idempotent.
    """
    store = open_store(spark, output_dir, "history")
    stored = _read_stored_history(store, data_dir)
    sites, config, daily, hourly, readings = read_tables(
        spark,
        data_dir,
        "sites",
        "series_config",
        "weather_daily",
        "weather_hourly",
        "gauge_readings",
    )

    def copy_on_first_run(commit: Commit) -> None:
        if commit.number == 0:
            _write_history(stored, commit.path(_HISTORY_TABLE))

    def append_missing_days(commit: Commit) -> None:
        with scratch_tables(spark) as stage:
            ranges = stage(missing_ranges(sites, stored, run_date))
            _write_history(
                build_new_history_rows(ranges, sites, config, daily, hourly, readings),
                commit.additions(_HISTORY_TABLE),
            )

    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: copy_on_first_run(commit),
            lambda: append_missing_days(commit),
        )
    return _read_stored_history(store, data_dir)


def _commit_import(store: Store, history: DataFrame, documents: DataFrame) -> DataFrame:
    with store.commit() as commit:
        written, _ = run_concurrently(
            store.spark,
            lambda: _write_history(history, commit.path(_HISTORY_TABLE)),
            lambda: documents.select("site_id", "reason")
            .dropna()
            .write.parquet(commit.path("rejects")),
        )
    return written


@plan
def import_published_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    documents_dir: str | None = None,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Rebuild the history table from each site's last published document; unparseable ones go to ``rejects``."""
    raw_documents = read_site_documents(spark, data_dir, documents_dir)
    with scratch_tables(spark) as stage:
        documents = stage(
            decode_documents(repartition_by_keys(raw_documents, "site_id"), words=words)
        )
        return _commit_import(
            open_store(spark, output_dir, "history"),
            published_days(documents),
            documents,
        )


@plan
def import_dutch_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate single-site setups, loading Dutch documents into a history table and CSV files into a samples table.

    Return the union of both with the stored column names and an ``origin`` column. Unparseable inputs are written
    to ``rejects`` with the reason.
    """
    raw_documents, raw_files = read_tables(
        spark, data_dir, "dutch_documents", "dutch_sample_files"
    )

    def union_with_origin(document_rows: DataFrame, file_rows: DataFrame) -> DataFrame:
        document_rows = document_rows.withColumn("origin", F.lit("document"))
        return document_rows.unionByName(
            file_rows.withColumn("origin", F.lit("file")), allowMissingColumns=True
        )

    with scratch_tables(spark) as stage, open_store(
        spark, output_dir, "dutch-import"
    ).commit() as commit:
        documents, files = run_concurrently(
            spark,
            lambda: stage(
                decode_documents(
                    repartition_by_keys(raw_documents, "site_id"), words=DUTCH
                )
            ),
            lambda: stage(decode_sample_files(raw_files, DUTCH)),
        )
        rejects = (
            union_with_origin(documents, files)
            .select("site_id", "origin", "reason")
            .dropna()
        )
        history, samples, _ = run_concurrently(
            spark,
            lambda: _write_history(
                published_days(documents), commit.path(_HISTORY_TABLE)
            ),
            lambda: write_table(explode_samples(files), commit.path("samples")),
            lambda: rejects.write.parquet(commit.path("rejects")),
        )
    numbered = history.withColumn(
        "pos", F.row_number().over(Window.partitionBy("site_id").orderBy("day"))
    )
    return union_with_origin(numbered, samples).select(
        "site_id", "origin", "pos", "day", *STORED_MEASURES, *SAMPLE_VALUES
    )


@plan
def merge_documents_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert days found only in published documents into the history table; ``origin`` records each row's source."""
    store = open_store(spark, output_dir, "history")
    stored = _read_stored_history(store, data_dir).withColumn("origin", F.lit("table"))
    raw_documents = read_table(spark, data_dir, "site_documents")
    with scratch_tables(spark) as stage:
        documents = stage(
            decode_documents(repartition_by_keys(raw_documents, "site_id"))
        )
        published = explode_records(documents, "daily", ["site_id"]).withColumn(
            "origin", F.lit("document")
        )
        return _commit_import(
            store,
            insert_if_absent(stored, published, SITE_DAY_KEYS, "pos").drop("pos"),
            documents,
        )


@plan
def repair_gauge_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing gauge values from late-arriving readings, and return the gauge columns."""
    store = open_store(spark, output_dir, "history")
    repaired = backfill_gauges(
        _read_stored_history(store, data_dir),
        read_table(spark, data_dir, "gauge_readings"),
    )
    with store.commit() as commit:
        return _write_history(repaired, commit.path(_HISTORY_TABLE)).select(
            *SITE_DAY_KEYS, *GAUGE_COLUMNS, "repaired_series"
        )
