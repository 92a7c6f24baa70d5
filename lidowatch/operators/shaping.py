"""Helpers for reshaping and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def select_renamed(
    rows: DataFrame, column_mapping: Mapping[str, str], keep_cols: Iterable[str] = ()
) -> DataFrame:
    """Select ``keep_cols``, followed by the columns in ``column_mapping`` under their new names."""
    return rows.select(*keep_cols, *column_mapping).withColumnsRenamed(
        dict(column_mapping)
    )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling missing columns with null."""
    target_schema = StructType.fromDDL(schema)
    quoted_names = {name: f"`{name}`" for name in rows.columns}
    casts = [
        f"cast({quoted_names.get(field.name, 'null')} as {field.dataType.simpleString()})"
        for field in target_schema
    ]
    return rows.selectExpr(*casts).toDF(*target_schema.names)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, as a placeholder for a missing input."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def filter_by_sites(rows: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Keep the rows whose ``site_id`` is in ``sites``, or all rows if ``sites`` is ``None``."""
    return rows if sites is None else rows.join(sites, "site_id", "left_semi")


def rows_of(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that expands each row into one row per record; values are columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def explode_records(
    rows: DataFrame, array_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode an array of structs into rows with ``keep_cols``, a 1-based ``pos`` and the struct fields."""
    exploded = rows.select(
        *keep_cols, F.posexplode(array_col).alias("_index", "_record")
    )
    return exploded.select(*keep_cols, (F.col("_index") + 1).alias("pos"), "_record.*")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter on it, which would reparse a document
    for each condition. A generator prevents this, because filters on its output cannot be pushed below it.
    """
    return rows.select("*", rows_of([columns]))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``spark.sql.shuffle.partitions``, ahead of work that is costly for its input size.

    JSON compresses so well that one Parquet row group can take minutes to parse, and one small row can expand
    into many. The partition count is explicit so that AQE does not coalesce the partitions by size.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def choose_partition_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count that uses the available cores and limits each task to about ``rows_per_task`` rows.

    Above the core count it is a power of two, so that when partitioning by site each task writes to few table buckets.
    """
    cores = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(cores, 2 ** (max(rows - 1, 0) // rows_per_task).bit_length())
