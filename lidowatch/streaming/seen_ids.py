"""Deduplication of redelivered rows in a stream with unbounded lateness.

``dropDuplicates`` without a watermark would hold every id ever seen in the state store. Instead, ids are stored
as Parquet, partitioned by the week of a date column that all duplicates of a row share. A micro-batch reads only
the partitions it touches, and within those only the files whose id range overlaps its own.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidowatch.operators.merge import first_per_key
from lidowatch.sinks.folders import list_names


@dataclass(frozen=True)
class SeenIds:
    """Persistent set of the ids seen in previous micro-batches.

    Each id is stored with its batch id. A batch that is replayed after a restart ignores the ids
    from its own earlier attempt, so these files need no separate commit.
    """

    folder: str
    id_column: str
    date_column: str

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch by id and drop rows whose id was seen before ``batch_id``."""
        spark = batch.sparkSession
        row_id = F.col(self.id_column)
        deduped_df = first_per_key(batch, [row_id], row_id)
        partitions = set(list_names(spark, self.folder))
        if not partitions:
            return deduped_df
        weeks, min_id, max_id = batch.agg(
            F.collect_set(self._week()), F.min(row_id), F.max(row_id)
        ).first()
        paths = [
            f"{self.folder}/week={week}"
            for week in weeks
            if f"week={week}" in partitions
        ]
        if not paths:
            return deduped_df
        seen_df = spark.read.schema(f"{self.id_column} bigint, batch bigint").parquet(
            *paths
        )
        prior_ids_df = seen_df.filter(
            (F.col("batch") < batch_id) & row_id.between(min_id, max_id)
        )
        return deduped_df.join(prior_ids_df, self.id_column, "left_anti")

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Record the ids in ``df`` as seen in batch ``batch_id``."""
        ids_df = df.select(
            self.id_column,
            F.lit(batch_id).cast("bigint").alias("batch"),
            self._week().alias("week"),
        )
        ids_df.write.partitionBy("week").parquet(self.folder, mode="append")

    def _week(self) -> Column:
        return F.trunc(self.date_column, "week")
