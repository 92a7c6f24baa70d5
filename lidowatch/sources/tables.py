"""Read the tables in a data folder.

A table is seeded from the Parquet file or folder ``<name>.parquet``. If a job writes its output to the sibling
folder ``<name>``, reads return that job's latest state, so all jobs and reports see each other's updates.
"""

from pyspark.sql import DataFrame, SparkSession

from lidowatch.operators.shaping import empty_table
from lidowatch.schemas import TABLE_SCHEMAS
from lidowatch.sinks.folders import exists, qualify_path, get_size_bytes
from lidowatch.sinks.maintained import (
    read_current_sample_files,
    document_table,
    sample_manifest,
    sample_table,
)
from lidowatch.sinks.site_files import fingerprint_manifest_files
from lidowatch.sinks.store import Store
from lidowatch.sources.changes import STAMPED_TEXTS, SiteTexts
from lidowatch.sources.files import list_site_files, read_site_files
from lidowatch.sources.landed import PayloadLandingTable

# Readers that build each job-maintained table from its store and seed data. A new folder may have no seed data.
_MAINTAINED_TABLE_READERS = {
    "payloads": lambda store, seed_df: PayloadLandingTable(store).read(),
    "site_history": lambda store, seed_df: store.read("site_history", seed_df),
    "site_documents": lambda store, seed_df: document_table(store, seed_df).read(),
    "water_samples": lambda store, seed_df: sample_table(store, seed_df).read(),
    "sample_files": read_current_sample_files,
}

# Each split holds 1-2 million rows, which expand to 8-20x their on-disk size in the task that sorts or shuffles them.
_SPLIT_BYTES = {
    "gauge_readings": 8 * 2**20,
    "site_history": 32 * 2**20,
    "water_samples": 16 * 2**20,
    "forecast_issues": 16 * 2**20,
}


def _read_with_split_size(
    spark: SparkSession, path: str, schema: str, split_bytes: int
) -> DataFrame:
    """Read a Parquet table, limiting each task to roughly ``split_bytes`` or a single row group.

    File splitting can only be configured per session, so a large table is read in a copy of the caller's session.
    """
    num_splits = -(-get_size_bytes(spark, path) // split_bytes)
    conf_key = "spark.sql.files.minPartitionNum"
    if num_splits <= int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    ):
        return spark.read.schema(schema).parquet(path)
    read_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {conf_key: str(num_splits)}
    ).items() - read_session.conf.getAll.items():
        read_session.conf.set(key, value)
    # A union uses the session of its left side, which binds the result to the caller's session.
    return empty_table(spark, schema).union(
        read_session.read.schema(schema).parquet(path)
    )


def _starting_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    path = f"{data_dir}/{name}.parquet"
    if (
        name in _MAINTAINED_TABLE_READERS
        and not exists(spark, path)
        and exists(spark, data_dir)
    ):
        return empty_table(spark, schema)
    if name in _SPLIT_BYTES:
        return _read_with_split_size(spark, path, schema, _SPLIT_BYTES[name])
    return spark.read.schema(schema).parquet(path)


def _find_maintaining_store(
    spark: SparkSession, data_dir: str, name: str, beneath: Store | None = None
) -> Store | None:
    """Return the store in which a job maintains the table, or None if there is none or it is ``beneath``."""
    store = Store(spark, f"{data_dir}/{name}")
    if name not in _MAINTAINED_TABLE_READERS or not store.latest():
        return None
    return (
        None
        if beneath
        and qualify_path(spark, beneath.folder) == qualify_path(spark, store.folder)
        else store
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, beneath: Store | None = None
) -> DataFrame:
    """Read a table from a data folder with its declared schema.

    A job that maintains the table passes its own store as ``beneath`` to exclude its own changes.
    """
    seed_df = _starting_rows(spark, data_dir, name)
    store = _find_maintaining_store(spark, data_dir, name, beneath)
    return (
        _MAINTAINED_TABLE_READERS[name](store, seed_df).select(seed_df.columns)
        if store
        else seed_df
    )


def read_site_documents(
    spark: SparkSession,
    data_dir: str,
    documents_dir: str | None = None,
    beneath: Store | None = None,
) -> DataFrame:
    """Read the ``<site_id>.json`` files in ``documents_dir`` if given, otherwise the ``site_documents`` table."""
    if documents_dir:
        return read_site_files(spark, documents_dir, "json").withColumnRenamed(
            "content", "body"
        )
    return read_table(spark, data_dir, "site_documents", beneath)


def read_sample_files(
    spark: SparkSession,
    data_dir: str,
    samples_dir: str | None = None,
    beneath: Store | None = None,
) -> DataFrame:
    """Read the ``<site_id>.csv`` files in ``samples_dir`` if given, otherwise the ``sample_files`` table."""
    if samples_dir:
        return read_site_files(spark, samples_dir, "csv")
    return read_table(spark, data_dir, "sample_files", beneath)


def _read_fingerprinted_texts(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read the seed rows of a text table, each with the fingerprint of its Parquet file as ``stamp``."""
    seed_df = _starting_rows(spark, data_dir, name)
    if not exists(spark, f"{data_dir}/{name}.parquet"):
        return empty_table(spark, STAMPED_TEXTS)
    fingerprint_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    return seed_df.selectExpr(
        "site_id", f"{fingerprint_expr} as stamp", f"{seed_df.columns[1]} as content"
    )


def folder_texts(spark: SparkSession, folder: str, extension: str) -> SiteTexts:
    """Return a folder's ``<site_id>.<extension>`` files for an incremental job that reads only changed files."""
    return SiteTexts(
        empty_table(spark, STAMPED_TEXTS),
        list_site_files(spark, folder, extension),
        folder,
    )


def document_texts(
    spark: SparkSession, data_dir: str, documents_dir: str | None, beneath: Store
) -> SiteTexts:
    """Return the same documents as ``read_site_documents``, fingerprinted for incremental reads."""
    if documents_dir:
        return folder_texts(spark, documents_dir, "json")
    if _find_maintaining_store(spark, data_dir, "site_documents", beneath):
        documents = read_table(spark, data_dir, "site_documents")
        return SiteTexts(
            documents.selectExpr(
                "site_id", "xxhash64(body) as stamp", "body as content"
            )
        )
    return SiteTexts(_read_fingerprinted_texts(spark, data_dir, "site_documents"))


def sample_texts(
    spark: SparkSession, data_dir: str, samples_dir: str | None
) -> SiteTexts:
    """Return the same files as ``read_sample_files``, fingerprinted for incremental reads.

    Saved files can also be edited manually, so each one is checked for changes.
    """
    if samples_dir:
        return folder_texts(spark, samples_dir, "csv")
    seed_df = _read_fingerprinted_texts(spark, data_dir, "sample_files")
    store = _find_maintaining_store(spark, data_dir, "sample_files")
    if not store:
        return SiteTexts(seed_df)
    manifest_df = sample_manifest(store).read()
    return SiteTexts(
        seed_df.join(manifest_df, "site_id", "left_anti"),
        fingerprint_manifest_files(manifest_df, store.folder),
        store.folder,
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
