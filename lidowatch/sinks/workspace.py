"""Intermediate tables materialized on shared storage so that they survive executor loss."""

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lidowatch.sinks.folders import temporary_folder

# Writes a DataFrame, with optional partition columns, and returns a DataFrame backed by the written files.
Stage = Callable[..., DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the session's warehouse.

    A local session may use ``LIDOWATCH_LOCAL_WORK_DIR`` instead of its warehouse. A cluster whose warehouse is on
    one machine's own disk has no folder that its executors share.
    """
    sc = spark.sparkContext
    is_local = sc.master.split("[")[0] == "local"
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and is_local:
        folder = os.environ.get("LIDOWATCH_LOCAL_WORK_DIR")
    if folder:
        return folder
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/lidowatch-work"


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame for reuse, giving its consumers column pruning and a truncated lineage.

    As with a checkpoint, the files are not deleted, since a result returned to the caller may still read them.
    """
    return write_table(df, new_work_folder(df.sparkSession, name))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda df, *partition_by: write_table(
            df, f"{folder}/{uuid.uuid4().hex}", *partition_by
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
