"""Incremental sync of the history and samples tables from folders of documents and manually edited sample files."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.fields import SAMPLE_TYPES, SITE_DAY_KEYS
from lidowatch.operators.changes import DAY_CHANGE_COLUMNS, compute_day_changes
from lidowatch.operators.merge import first_per_key
from lidowatch.operators.shaping import conform_to_schema, repartition_by_keys
from lidowatch.schemas import TABLE_SCHEMAS, uniform_ddl, to_ddl
from lidowatch.sinks.keyed_table import KeyedTable
from lidowatch.sinks.store import Commit, Store
from lidowatch.sinks.workspace import (
    Stage,
    run_concurrently,
    scratch_tables,
    write_table,
)
from lidowatch.sources.changes import Intake, SiteTexts, record_of_texts
from lidowatch.sources.documents import decode_documents, published_days
from lidowatch.sources.sample_files import decode_sample_files, explode_samples
from lidowatch.sources.tables import folder_texts
from lidowatch.vocabulary import ENGLISH, Vocabulary

_CHANGE_LOG_SCHEMA = (
    "sync int, site_id bigint, origin string, change string, accepted boolean, stored_rows int, "
    f"{uniform_ddl(DAY_CHANGE_COLUMNS, 'int')}"
)


def _decode_documents_with_counts(texts: DataFrame, words: Vocabulary) -> DataFrame:
    decoded = decode_documents(
        texts.withColumnRenamed("content", "body"), words=words, keep=["stamp", "hash"]
    )
    return decoded.withColumn(
        "stored_rows", F.array_size(F.array_distinct("daily.day"))
    )


def _decode_sample_files_with_counts(texts: DataFrame, words: Vocabulary) -> DataFrame:
    return decode_sample_files(texts, words).withColumn(
        "stored_rows", F.array_size("samples")
    )


def _deduplicate_days(df: DataFrame) -> DataFrame:
    """Drop sample file rows without a day and keep the last row per site and day; input without ``pos`` is unchanged."""
    if "pos" not in df.columns:
        return df
    return first_per_key(df.dropna(subset="day"), SITE_DAY_KEYS, F.desc("pos")).drop(
        "pos"
    )


@dataclass(frozen=True)
class _MirrorTable:
    """A typed table that mirrors the rows of one type of source file.

    Each row stores its source file's content hash and is visible only while that hash is in the manifest (``record``).
    Rows of rewritten or deleted files are thus hidden immediately, and purged when their partition is next compacted.
    """

    store: Store
    name: str
    origin: str
    schema: str
    decode: Callable[[DataFrame, Vocabulary], DataFrame]
    rows_of: Callable[..., DataFrame]

    @property
    def record(self) -> KeyedTable:
        return record_of_texts(
            self.store, f"{self.origin}s", "reason string, stored_rows int"
        )

    @property
    def table(self) -> KeyedTable:
        keys = [column.split()[0] for column in self.schema.split(", ")[:2]]
        return KeyedTable(self.store, self.name, f"{self.schema}, hash bigint", keys)

    def read(self) -> DataFrame:
        return _filter_current_rows(self.table.read(), self.record.read()).drop("hash")

    def rejects(self) -> DataFrame:
        return (
            self.record.read()
            .select("site_id", F.lit(self.origin).alias("origin"), "reason")
            .dropna()
        )

    def sync(
        self, texts: SiteTexts, words: Vocabulary, stage: Stage, commit: Commit
    ) -> DataFrame:
        """Write the changes to an open commit and return the corresponding change log rows."""
        intake = Intake.of(
            texts,
            self.record,
            lambda df: self.decode(repartition_by_keys(df, "site_id"), words),
            stage,
        )
        changed_sites = intake.changed_sites()
        current_manifest = intake.current()
        if intake.has_news():
            table = replace(
                self.table,
                still_needed=lambda df: _filter_current_rows(df, current_manifest),
            )
            new_rows = self.rows_of(intake.parsed, "hash")
            run_concurrently(
                self.store.spark,
                lambda: intake.save(commit),
                lambda: table.update(new_rows, commit),
            )
        previous_rows = _filter_current_rows(
            self.table.lookup(changed_sites), self.record.lookup(changed_sites)
        )
        day_changes = compute_day_changes(
            _deduplicate_days(previous_rows),
            _deduplicate_days(self.rows_of(intake.parsed)),
        )
        file_statuses = current_manifest.withColumn(
            "accepted", F.isnull("reason")
        ).join(intake.touched, "site_id", "full")
        metadata_cols = {"sync": F.lit(commit.number + 1), "origin": F.lit(self.origin)}
        log_entries = conform_to_schema(
            file_statuses.join(day_changes, "site_id", "left").withColumns(
                metadata_cols
            ),
            _CHANGE_LOG_SCHEMA,
        )
        return log_entries.fillna({"change": "unchanged", "accepted": False}).fillna(0)


def _filter_current_rows(df: DataFrame, manifest: DataFrame) -> DataFrame:
    return df.join(manifest, ["site_id", "hash"], "left_semi")


class SyncedTables:
    """The tables that ``sync_site_folders`` maintains in an output directory, as of the last completed sync."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.store = Store(spark, output_dir)
        history_schema = TABLE_SCHEMAS["site_history"]
        samples_schema = f"site_id bigint, pos int, {to_ddl(SAMPLE_TYPES)}"
        self.documents = _MirrorTable(
            self.store,
            "history",
            "document",
            history_schema,
            _decode_documents_with_counts,
            published_days,
        )
        self.files = _MirrorTable(
            self.store,
            "samples",
            "file",
            samples_schema,
            _decode_sample_files_with_counts,
            explode_samples,
        )

    def history(self) -> DataFrame:
        """Return the rows that ``import_published_history`` would produce from the documents."""
        return self.documents.read()

    def samples(self) -> DataFrame:
        """Return the rows that ``import_sample_files`` would produce from the sample files."""
        return self.files.read()

    def rejects(self) -> DataFrame:
        """Return the rejected files with their reasons. A file stays listed until it is fixed or deleted."""
        return self.documents.rejects().union(self.files.rejects())

    def change_log(self) -> DataFrame:
        """Return the change log entries of all syncs."""
        return self.store.read_added("change_log", _CHANGE_LOG_SCHEMA)


def sync_site_folders(
    spark: SparkSession,
    documents_dir: str,
    samples_dir: str,
    output_dir: str,
    words: Vocabulary = ENGLISH,
) -> DataFrame:
    """Incrementally sync the ``SyncedTables`` with two folders, reading only new or rewritten files.

    Returns one row per ``<site_id>.json`` and ``<site_id>.csv`` with its change type (added, rewritten or unchanged),
    whether it is accepted, its stored row count, and the number of days added, removed and changed. A removed file is
    reported once, as deleted. The tables and change log are committed atomically, so each change is logged exactly once.
    """
    tables = SyncedTables(spark, output_dir)
    with scratch_tables(spark) as stage, tables.store.commit() as commit:
        document_changes, file_changes = run_concurrently(
            spark,
            lambda: tables.documents.sync(
                folder_texts(spark, documents_dir, "json"), words, stage, commit
            ),
            lambda: tables.files.sync(
                folder_texts(spark, samples_dir, "csv"), words, stage, commit
            ),
        )
        return write_table(
            document_changes.union(file_changes), commit.additions("change_log")
        )
