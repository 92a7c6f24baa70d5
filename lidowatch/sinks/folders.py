"""Hadoop FileSystem helpers that work on any storage the Spark session can access."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, class_name: str):
    """Look up a class by its fully qualified name, which takes one JVM call instead of one per package."""
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names, or ``[]`` if it is missing. All names are fetched from the JVM as one string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def get_path_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a fingerprint that changes when a file or a folder's files are rewritten, or ``None`` if missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    summary = file_system.getContentSummary(hadoop_path)
    status = file_system.getFileStatus(hadoop_path)
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes at {status.getModificationTime()}"


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder, or 0 if the path does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    (file_system, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, target)
    if not (
        file_system.mkdirs(destination.getParent())
        and file_system.rename(source, destination)
    ):
        raise OSError(f"could not move {path} to {target}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it on exit."""
    path = f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
