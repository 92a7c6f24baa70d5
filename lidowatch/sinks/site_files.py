"""Per-site output files for users and web servers, and the manifest that tracks their paths.

Spark's writers cannot set file names, and per-site folders would have to be committed and listed one at a time.
Instead, tasks write ``<bucket>/<site_id>.<extension>`` directly, into a folder that stays unreferenced until the
manifest is committed. Files are read back using the paths in the manifest.
"""

import sys
import uuid
from collections.abc import Callable, Iterator
from functools import cache, partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lidowatch.operators.shaping import empty_table, repartition_by_keys
from lidowatch.sinks.folders import exists, list_names, qualify_path
from lidowatch.sinks.workspace import scratch_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_BUCKETS = 256
# One batch of paths can expand to gigabytes of content, so tasks yield files in small batches.
_FILES_PER_BATCH = 64
_MANIFEST_SCHEMA = "site_id bigint, path string, md5 string, version string"
_FILE_INFO_SCHEMA = "path string, size bigint, modified bigint"
_ARROW_FILE_INFO_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)


def _open_filesystem(folder_uri: str) -> fs.FileSystem:
    """Open an Arrow file system rooted at a URI returned by ``qualify_path``."""
    scheme, authority = urlsplit(folder_uri)[:2]
    path = folder_uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs.SubTreeFileSystem(root.rstrip("/") + path, file_system)


def write_site_files(
    files_df: DataFrame, folder: str, subfolder: str, extension: str
) -> DataFrame:
    """Write each row's ``content`` to a file and replace that column with the file's ``path`` relative to ``folder``.

    Files are written lazily, when the result is computed. Each write is atomic, and a retried task rewrites the
    same files.
    """
    folder_uri = qualify_path(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = _open_filesystem(folder_uri)
        ensure_folder = cache(file_system.create_dir)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                ensure_folder(path.rpartition("/")[0])
                temp_path = f"{path}.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, path)
            yield batch.drop_columns("content")

    path_col = F.format_string(
        "%s/%d/%d.%s",
        F.lit(subfolder),
        F.pmod("site_id", _NUM_BUCKETS),
        "site_id",
        F.lit(extension),
    )
    output_df = files_df.withColumn("path", path_col)
    return output_df.mapInArrow(write_batches, output_df.drop("content").schema)


def read_manifest_files(
    manifest_df: DataFrame, folder: str, *extra_cols: str, ignore_missing: bool = False
) -> DataFrame:
    """Return ``site_id``, ``path``, ``extra_cols`` and the current ``content`` of each manifest file in ``folder``.

    A missing file raises an error. For externally managed folders, set ``ignore_missing`` to skip it instead.
    """
    folder_uri = qualify_path(manifest_df.sparkSession, folder)

    def read_file(file_system: fs.FileSystem, path: str) -> bytes | None:
        try:
            with file_system.open_input_stream(path) as stream:
                return stream.readall()
        except FileNotFoundError:
            if ignore_missing:
                return None
            raise

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = _open_filesystem(folder_uri)
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents = pa.array(
                    [
                        read_file(file_system, path)
                        for path in chunk["path"].to_pylist()
                    ],
                    pa.binary(),
                )
                yield chunk.append_column("content", contents).filter(
                    contents.is_valid()
                )

    paths_df = repartition_by_keys(
        manifest_df.select("site_id", "path", *extra_cols), "site_id"
    )
    files_df = paths_df.mapInArrow(
        read_batches, StructType(list(paths_df.schema)).add("content", "binary")
    )
    return files_df.withColumn("content", F.col("content").cast("string"))


def _to_file_info_batch(file_infos: list[fs.FileInfo]) -> pa.RecordBatch:
    """Convert file metadata to a record batch matching ``_FILE_INFO_SCHEMA``. Folders have a null size."""
    rows = [
        {"path": info.path, "size": info.size, "modified": info.mtime_ns}
        for info in file_infos
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_FILE_INFO_SCHEMA)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's ``path``, with a fingerprint (``stamp``) that changes when it is modified.

    One task lists the top level and the subfolders are listed in parallel, so no listing goes through the driver.
    """
    folder_uri = qualify_path(spark, folder)

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system = _open_filesystem(folder_uri)
        for batch in batches:
            yield batch.filter(batch["size"].is_valid()).cast(_ARROW_FILE_INFO_SCHEMA)
            for path in batch["path"].filter(batch["size"].is_null()).to_pylist():
                yield _to_file_info_batch(
                    file_system.get_file_info(fs.FileSelector(path, True, recursive))
                )

    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' as path", "bigint(null) as size", "bigint(null) as modified"
    )
    top_level_df = root_df.mapInArrow(
        partial(expand_folders, recursive=False), _FILE_INFO_SCHEMA
    )
    files_df = (
        repartition_by_keys(top_level_df, "path")
        .mapInArrow(partial(expand_folders, recursive=True), _FILE_INFO_SCHEMA)
        .dropna(subset="size")
    )
    return files_df.select("path", F.xxhash64(*files_df.columns).alias("stamp"))


def fingerprint_manifest_files(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Return ``site_id``, ``path`` and a fingerprint (``stamp``) for each manifest file, without opening any."""
    folder_uri = qualify_path(manifest_df.sparkSession, folder)

    @F.arrow_udf(_FILE_INFO_SCHEMA)
    def stat_files(paths: pa.Array) -> pa.Array:
        return _to_file_info_batch(
            _open_filesystem(folder_uri).get_file_info(paths.to_pylist())
        ).to_struct_array()

    return repartition_by_keys(
        manifest_df.select("site_id", "path"), "site_id"
    ).withColumn("stamp", F.xxhash64(stat_files("path")))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete manifest snapshot that ``publish_site_files`` wrote under ``manifest/``."""
    snapshot_paths = (
        f"{folder}/manifest/{name}"
        for name in sorted(list_names(spark, f"{folder}/manifest"), reverse=True)
    )
    latest_path = next(
        (path for path in snapshot_paths if exists(spark, f"{path}/_SUCCESS")), None
    )
    return (
        spark.read.schema(_MANIFEST_SCHEMA).json(latest_path)
        if latest_path
        else empty_table(spark, _MANIFEST_SCHEMA)
    )


def publish_site_files(
    versions_df: DataFrame,
    build_contents: Callable[[DataFrame | None], DataFrame],
    folder: str,
    extension: str,
) -> DataFrame:
    """Write a file under ``files/`` for each site with a new or changed ``version``, and return the manifest.

    ``build_contents`` receives those sites, or ``None`` for all, and returns each site's ``content``, which is
    computed once. The manifest is JSON Lines in ``manifest/<snapshot_id>/`` with the ``site_id``, ``path``, ``md5``
    and ``version`` of every site in ``versions_df``. Unchanged files keep their paths, earlier snapshots are never
    modified, and no snapshot is created if nothing has changed.
    """
    spark = versions_df.sparkSession
    manifest_df = read_manifest(spark, folder)
    with scratch_tables(spark) as stage:
        joined_df = stage(versions_df.join(manifest_df, ["site_id", "version"], "left"))
        site_count, unchanged_count = joined_df.agg(
            F.count("*"), F.count("path")
        ).first()
        if site_count == unchanged_count == manifest_df.count():
            return manifest_df
        snapshot_id = f"{max(map(int, list_names(spark, f'{folder}/manifest')), default=-1) + 1:08d}"
        changed_df = joined_df.filter(F.isnull("path")).select("site_id", "version")
        files_df = build_contents(
            changed_df.select("site_id") if unchanged_count else None
        ).withColumn("md5", F.md5("content"))
        written_df = write_site_files(
            files_df, folder, f"files/{snapshot_id}", extension
        ).join(changed_df, "site_id", "left")
        written_df.unionByName(joined_df.dropna(subset="path")).write.json(
            f"{folder}/manifest/{snapshot_id}"
        )
    return read_manifest(spark, folder)
