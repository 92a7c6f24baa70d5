"""Storage layout of the incrementally maintained documents, sample files and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import SITE_DAY_KEYS
from lidowatch.operators.shaping import conform_to_schema
from lidowatch.sinks.documents import read_documents
from lidowatch.sinks.keyed_table import KeyedTable
from lidowatch.sinks.site_files import read_manifest_files, write_site_files
from lidowatch.sinks.store import Commit, Store
from lidowatch.sinks.workspace import run_concurrently

_SAMPLE_MANIFEST_SCHEMA = "site_id bigint, path string, source string, applied array<struct<day date, seq bigint>>"


class _DocumentTable(KeyedTable):
    def _save(self, df: DataFrame, path: str) -> list[str]:
        """Write documents without another shuffle, since they are already partitioned by site."""
        sorted_df = df.sortWithinPartitions("part", "site_id")
        carried_over_path = f"{path}_carried_over"
        run_concurrently(
            self.store.spark,
            lambda: sorted_df.filter("not is_carried_over")
            .select("body", "part")
            .write.partitionBy("part")
            .text(path),
            lambda: sorted_df.filter("is_carried_over").write.parquet(
                carried_over_path, partitionBy="part"
            ),
        )
        return [path, carried_over_path]

    def _load(self, paths: list[str], template_df: DataFrame) -> DataFrame:
        parquet_paths = [
            path
            for path in paths
            if "_carried_over" in path.removeprefix(self.store.folder)
        ]
        carried_over_df = super()._load(parquet_paths, template_df)
        text_paths = sorted(set(paths) - set(parquet_paths))
        if not text_paths:
            return carried_over_df
        commit_number = F.regexp_extract(
            "file", "/([0-9]+)-[^/]+/[^/]+/part=[^/]+/[^/]+$", 1
        ).cast("int")
        republished_df = mark_republished(
            read_documents(self.store.spark, text_paths)
        ).withColumn("_commit", commit_number)
        return carried_over_df.unionByName(republished_df.drop("file"))


def mark_republished(documents_df: DataFrame) -> DataFrame:
    """Flag newly serialized documents as not carried over, for storage in ``document_table``."""
    return documents_df.withColumn("is_carried_over", F.lit(False))


def mark_carried_over(documents_df: DataFrame) -> DataFrame:
    """Flag existing documents as carried over, for storage in ``document_table``."""
    return documents_df.withColumn("is_carried_over", F.lit(True))


def document_table(store: Store, initial_df: DataFrame | None = None) -> KeyedTable:
    """Return the table of each site's document ``body`` and ``is_carried_over`` flag.

    New documents are stored as JSON Lines. Carried-over documents are preserved byte for byte in Parquet, since
    they may span multiple lines or be malformed.
    """
    schema_or_df = (
        "site_id bigint, body string, is_carried_over boolean"
        if initial_df is None
        else mark_carried_over(initial_df)
    )
    return _DocumentTable(store, "documents", schema_or_df, ["site_id"])


def sample_manifest(store: Store) -> KeyedTable:
    """Return the manifest of saved sample files: ``path``, ingested ``source`` text and ``applied`` submissions."""
    return KeyedTable(store, "manifest", _SAMPLE_MANIFEST_SCHEMA, ["site_id"])


def save_sample_files(store: Store, commit: Commit, files_df: DataFrame) -> None:
    """Write each row's ``content`` to ``<site_id>.csv`` and upsert the remaining columns into the manifest."""
    written_df = write_site_files(
        files_df,
        store.folder,
        commit.path("files").removeprefix(f"{store.folder}/"),
        "csv",
    )
    sample_manifest(store).update(
        conform_to_schema(written_df, _SAMPLE_MANIFEST_SCHEMA), commit
    )


def read_current_sample_files(
    store: Store, sources: DataFrame, sites: DataFrame | None = None
) -> DataFrame:
    """Read each site's saved ``content``, falling back to its source file. If given, ``sites`` filters the result."""
    if sites is not None:
        sources = sources.join(sites, "site_id", "left_semi")
    if not store.latest():
        return sources
    manifest_df = (
        sample_manifest(store).read()
        if sites is None
        else sample_manifest(store).lookup(sites)
    )
    return sources.join(manifest_df, "site_id", "left_anti").union(
        read_manifest_files(manifest_df, store.folder).drop("path")
    )


def sample_table(store: Store, initial_df: DataFrame) -> KeyedTable:
    """Return the table of typed samples, each with the ``seq`` of its source submission, if any."""
    if "seq" not in initial_df.columns:
        initial_df = initial_df.withColumn("seq", F.lit(None).cast("bigint"))
    return KeyedTable(store, "water_samples", initial_df, SITE_DAY_KEYS, ["seq"])
