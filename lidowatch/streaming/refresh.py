"""Incrementally refresh each site's document as runs land."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lidowatch.fields import RUN_KEYS
from lidowatch.operators.merge import anti_join
from lidowatch.operators.shaping import conform_to_schema, empty_table
from lidowatch.plans.refresh.incremental import Refresh, published_documents
from lidowatch.plans.refresh.update import REJECT_SCHEMA
from lidowatch.schemas import TABLE_SCHEMAS
from lidowatch.sinks.documents import parse_daily_rows
from lidowatch.sinks.keyed_table import KeyedTable
from lidowatch.sinks.maintained import document_table
from lidowatch.sinks.store import Commit
from lidowatch.sinks.workspace import Stage, run_concurrently, scratch_tables
from lidowatch.streaming.job import StreamJob
from lidowatch.vocabulary import ENGLISH, Vocabulary


@dataclass
class DailyRefresh(StreamJob):
    """Run the daily job on a stream of payloads. Each micro-batch republishes only the sites with new data.

    A run may be split across batches, and a site's runs may overlap. A run is *open* until its site has another one
    issued more than ``open_days`` later. Its payloads stay in state until then, and the run is reassembled and
    reapplied whenever more arrive; its days are final once a later run has added any days. Payloads for a closed run
    are rejected as ``closed_run``, so a run is never evaluated from a late payload alone. To avoid publishing
    incomplete runs, feed this job from ``AssembleRuns``.

    A document takes its date from its latest successful run and contains its site's latest valid forecast. New or
    modified documents and sample files are ingested on every startup and with every batch.
    """

    data_dir: str
    words: Vocabulary = ENGLISH
    documents_dir: str | None = None
    samples_dir: str | None = None
    open_days: int = 2

    feed = "payloads"

    @property
    def documents(self) -> KeyedTable:
        """The current document for every site, whether republished or carried over."""
        return document_table(self.store)

    @property
    def open_runs(self) -> KeyedTable:
        """The payloads of open runs, plus those of closed runs until their partition is compacted."""
        keys = [*RUN_KEYS, "payload_id"]
        return KeyedTable(
            self.store,
            "open_runs",
            TABLE_SCHEMAS[self.feed],
            keys,
            still_needed=self._still_open,
        )

    def _with_is_closed(self, payloads: DataFrame, known_runs: DataFrame) -> DataFrame:
        """Add ``last_run``, the site's latest date in ``known_runs``, and ``is_closed`` for the payload's own run."""
        last_runs = known_runs.groupBy("site_id").agg(
            F.max("issued_on").alias("last_run")
        )
        is_closed = F.isnotnull("last_run") & (
            F.col("issued_on") < F.date_sub("last_run", self.open_days)
        )
        return payloads.join(last_runs, "site_id", "left").withColumn(
            "is_closed", is_closed
        )

    def _still_open(
        self, payloads: DataFrame, runs: DataFrame | None = None
    ) -> DataFrame:
        """Drop payloads whose run is closed by another in the same input. Pass their ``runs`` to avoid a second scan."""
        known_runs = payloads if runs is None else runs
        return (
            self._with_is_closed(payloads, known_runs)
            .filter("not is_closed")
            .select(payloads.columns)
        )

    def _refresh(self, stage: Stage) -> Refresh:
        return Refresh(
            self.store,
            stage,
            self.data_dir,
            self.documents_dir,
            self.samples_dir,
            self.words,
        )

    def start(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Apply changes made while the job was stopped, since no new payload may trigger a batch, then start the query."""
        with scratch_tables(self.spark) as stage:
            refresh = self._refresh(stage)
            if self.last_batch() is not None and refresh.has_news():
                with self.store.commit() as commit:
                    refresh.apply(
                        empty_table(self.spark, TABLE_SCHEMAS[self.feed]), commit
                    )
        return super().start(stream, every, partitions)

    def write_batch(self, batch: DataFrame, commit: Commit) -> None:
        with scratch_tables(self.spark) as stage:
            # Spark rereads the batch, including bodies, on every use, so stage the run keys once and classify those.
            runs = stage(batch.select(RUN_KEYS).distinct())
            flagged_runs = self._with_is_closed(
                runs, self.open_runs.lookup(runs.select("site_id"))
            )
            prior_runs = stage(
                flagged_runs.filter("is_closed or issued_on <= last_run")
            )
            closed_runs = prior_runs.filter("is_closed")
            on_time_df, late_df = (
                batch.join(closed_runs, RUN_KEYS, how).select(batch.columns)
                for how in ("left_anti", "left_semi")
            )
            stored_df = self.open_runs.lookup(
                prior_runs.filter("not is_closed").select(RUN_KEYS)
            )
            assembled_df = on_time_df.unionByName(
                anti_join(stored_df, batch, self.open_runs.keys)
            )
            run_concurrently(
                self.spark,
                lambda: self._refresh(stage).apply(assembled_df, commit),
                lambda: self.open_runs.update(
                    self._still_open(on_time_df, runs), commit
                ),
                lambda: late_df.write.parquet(commit.additions("late")),
            )

    def late_payloads(self) -> DataFrame:
        """Return the raw payloads that arrived after their run was closed."""
        return self.store.read_added("late", TABLE_SCHEMAS[self.feed])

    def result(self) -> DataFrame:
        """Return the daily rows of the documents republished by the stream, excluding any that were later withheld."""
        return parse_daily_rows(published_documents(self.store), self.words)

    def rejects(self) -> DataFrame:
        """Return the distinct inputs that were rejected when their batch was applied, with the reason."""
        late_df = self.late_payloads().withColumns(
            {"input": F.lit("payload"), "reason": F.lit("closed_run")}
        )
        return (
            self.store.read_added("rejects", REJECT_SCHEMA)
            .union(conform_to_schema(late_df, REJECT_SCHEMA))
            .distinct()
        )
