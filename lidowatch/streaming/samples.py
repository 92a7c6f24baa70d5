"""Streaming upserts of form submissions into the samples table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lidowatch.fields import SAMPLE_FIELDS
from lidowatch.operators import submissions as form
from lidowatch.schemas import uniform_ddl
from lidowatch.sinks.keyed_table import KeyedTable
from lidowatch.sinks.maintained import sample_table
from lidowatch.sinks.store import Commit
from lidowatch.sinks.workspace import run_concurrently
from lidowatch.sources.tables import read_table
from lidowatch.streaming.job import StreamJob

_REJECT_SCHEMA = (
    f"seq bigint, site_id bigint, {uniform_ddl(SAMPLE_FIELDS, 'string')}, reason string"
)


@dataclass
class SampleUpserts(StreamJob):
    """Upsert into the samples table of ``data_dir``, keeping each day's highest ``seq`` regardless of arrival order.

    Each micro-batch writes only its own latest records and compacts only the buckets of its own sites. The base
    table is never copied, so corrections to it are visible unless a submission has replaced the row.
    """

    data_dir: str

    feed = "submissions"

    @property
    def samples(self) -> KeyedTable:
        return sample_table(
            self.store,
            read_table(self.spark, self.data_dir, "water_samples", beneath=self.store),
        )

    def write_batch(self, batch: DataFrame, commit: Commit) -> None:
        run_concurrently(
            self.spark,
            lambda: self.samples.update(form.latest_submitted_samples(batch), commit),
            lambda: form.rejected_submissions(batch).write.parquet(
                commit.additions("rejects")
            ),
        )

    def result(self) -> DataFrame:
        return self.samples.read()

    def rejects(self) -> DataFrame:
        """Return the distinct rejected submissions with their rejection reasons."""
        return self.store.read_added("rejects", _REJECT_SCHEMA).distinct()
