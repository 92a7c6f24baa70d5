"""Corpus table I/O and helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lidowatch.session import temporary_settings
from lidowatch.sinks.folders import temporary_folder
from lidowatch.sinks.workspace import Stage, scratch_tables, get_shared_folder

MAX_BROADCAST_BYTES = 2**25


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, keeping any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as bytes, the only columns sent to Python workers."""
    return docs.select(F.col("doc_id").cast("bigint"), to_utf8_bytes().alias("text"))


def is_held_out() -> Column:
    """Flag documents in the deterministic 25% holdout split, which is used for evaluation and never for training."""
    return (F.crc32(to_utf8_bytes("doc_id")) % 4 == 2).alias("held_out")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all columns.

    Rows with a null id are dropped, since no result could reference them. Among rows with the same id, the one
    whose text sorts last is kept. The check for duplicates shuffles only the ids.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    row = F.struct("*")
    deduplicated = docs.groupBy("doc_id").agg(
        F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    )
    return deduplicated.select("row.*")


def join_by_id(docs: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``docs`` to a narrow table of numeric and binary columns on ``doc_id``, without sorting the texts.

    ``lookup`` grows with the corpus, so its size is estimated first and it is broadcast up to ``MAX_BROADCAST_BYTES``.
    Above that, a shuffle hash join is used, which also shuffles the texts unless ``bucketed_staging_tables`` wrote them.
    """
    sizes = [
        F.zeroifnull(F.length(name)) + 8 if dtype == "binary" else 8
        for name, dtype in lookup.dtypes
    ]
    can_broadcast = (
        lookup.agg(F.zeroifnull(F.sum(sum(sizes, F.lit(16))))).first()[0]
        <= MAX_BROADCAST_BYTES
    )
    return docs.join(
        lookup.hint("broadcast" if can_broadcast else "shuffle_hash"), "doc_id", how
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def staging_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes the intermediate results of a multi-phase job to temporary tables on shared storage.

    Later phases can recover from executor loss using the staged output alone, so shuffle files are cleaned up
    immediately and the disk only holds those of one phase at a time. Arrow batches are kept small because Python
    workers need memory on top of a JVM heap that the shuffles already fill.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
        "spark.sql.execution.arrow.maxBytesPerBatch": 8_000_000,
    }
    with temporary_settings(spark, settings), scratch_tables(spark) as stage:
        yield stage


@contextmanager
def bucketed_staging_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes successive versions of a corpus to temporary tables bucketed by ``doc_id``.

    Only the first write is repartitioned. Later joins on ``doc_id`` move only the lookup side, so their output is
    already partitioned correctly for the next write.
    """
    num_buckets = get_shuffle_partitions(spark)
    table_names = []
    with temporary_folder(
        spark, get_shared_folder(spark)
    ) as folder, ExitStack() as cleanup:

        def write_table(docs: DataFrame) -> DataFrame:
            partitioned = (
                docs if table_names else docs.repartition(num_buckets, "doc_id")
            )
            table_names.append(f"corpus_{uuid.uuid4().hex}")
            partitioned.write.bucketBy(num_buckets, "doc_id").saveAsTable(
                table_names[-1], "parquet", path=f"{folder}/{table_names[-1]}"
            )
            cleanup.callback(spark.sql, f"drop table {table_names[-1]}")
            return spark.table(table_names[-1])

        yield write_table
