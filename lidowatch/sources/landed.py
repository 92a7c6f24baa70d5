"""The payload landing table, partitioned by ``issued_on``."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import RUN_KEYS
from lidowatch.operators.shaping import empty_table
from lidowatch.schemas import TABLE_SCHEMAS
from lidowatch.sinks.folders import exists, get_path_fingerprint
from lidowatch.sinks.store import Store
from lidowatch.sinks.workspace import write_table

_SCHEMA = TABLE_SCHEMAS["payloads"]


@dataclass(frozen=True)
class PayloadLandingTable:
    """Landed payloads, seeded from ``<store folder>.parquet`` if it exists, like any table in a data folder.

    Commit metadata records the maximum payload id per run date, so finding a day's payloads, the next available id
    or the runs with new payloads does not scan files from other dates.
    """

    store: Store

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the payloads for the given run dates, or all payloads if ``dates`` is None."""
        landed_df = self.store.read_partitions(_SCHEMA, "issued_on", dates)
        if dates is None:
            return self._starting_rows().union(landed_df)
        if not any(str(day) in self._start()["highest_ids"] for day in dates):
            return landed_df
        return (
            self._starting_rows()
            .filter(F.col("issued_on").isin(*dates))
            .union(landed_df)
        )

    def highest_ids(self) -> dict[date, int]:
        """Return the maximum payload id for each run date."""
        max_ids = [
            *self._start()["highest_ids"].items(),
            *self.store.notes().get("highest_ids", {}).items(),
        ]
        return {date.fromisoformat(day): max_id for day, max_id in sorted(max_ids)}

    def runs_since(self, payload_id: int) -> DataFrame:
        """Return all payloads of every run, regardless of age, that has a payload newer than ``payload_id``."""
        payloads = self.read(
            [day for day, max_id in self.highest_ids().items() if max_id > payload_id]
        )
        return payloads.join(
            payloads.filter(F.col("payload_id") > payload_id)
            .select(RUN_KEYS)
            .distinct(),
            RUN_KEYS,
            "left_semi",
        )

    def append(self, payloads: DataFrame, run_date: date) -> None:
        """Append and commit the payloads of one run date. Their ids must exceed all ids already in the table."""
        with self.store.commit() as commit:
            written_df = write_table(
                payloads, commit.add_partition("issued_on", run_date)
            )
            commit.notes["start"] = self._start()
            if (max_id := written_df.agg(F.max("payload_id")).first()[0]) is not None:
                commit.notes.setdefault("highest_ids", {})[str(run_date)] = max_id

    def _starting_rows(self) -> DataFrame:
        spark = self.store.spark
        path = f"{self.store.folder}.parquet"
        return (
            spark.read.schema(_SCHEMA).parquet(path)
            if exists(spark, path)
            else empty_table(spark, _SCHEMA)
        )

    def _start(self) -> dict:
        """Return the seed file's fingerprint and maximum id per date, recomputed only if the file has changed."""
        fingerprint = get_path_fingerprint(
            self.store.spark, f"{self.store.folder}.parquet"
        )
        cached = self.store.notes().get("start")
        if cached and cached["stamp"] == fingerprint:
            return cached
        max_ids = (
            self._starting_rows()
            .groupBy("issued_on")
            .max("payload_id")
            .dropna()
            .collect()
            if fingerprint
            else []
        )
        return {
            "stamp": fingerprint,
            "highest_ids": {str(day): max_id for day, max_id in max_ids},
        }
