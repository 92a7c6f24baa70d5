"""Output folders with atomic commits.

Each run writes its tables to a new subfolder and then creates a single marker file whose name lists them. Readers
only follow markers, so an interrupted run is invisible, the previous output stays readable, and one listing locates
every table. Nothing is overwritten or deleted, which also makes this safe on object stores. A folder supports one
writer at a time: a run that detects a concurrent commit fails instead of undoing the other run's changes.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession

from lidowatch.operators.shaping import conform_to_schema, empty_table
from lidowatch.sinks.folders import create_marker, list_names, read_text, write_text
from lidowatch.sinks.workspace import new_work_folder


@dataclass(frozen=True, order=True)
class Commit:
    """The output of one run or micro-batch. While it is open, ``notes`` holds metadata for the next commit."""

    number: int
    folder: str
    tables: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the path for a full snapshot of a table in this commit."""
        return f"{self.folder}/{table}"

    def additions(self, table: str) -> str:
        """Return the path for the rows that this commit appends to a table."""
        return self.path(f"{table}_added")

    def partition(self, name: str) -> str:
        """Return this commit's path within the ``<column>=<value>`` partition of a single-table store."""
        store_folder, _, commit_name = self.folder.rpartition("/")
        return f"{store_folder}/{name}/{commit_name}"

    def add_partition(self, column: str, value: object) -> str:
        """Register a partition with this open commit and return the path to write its rows to."""
        self.tables.append(f"{column}={value}")
        return self.partition(self.tables[-1])


class Store:
    """A job's output folder, organized as a sequence of commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._beneath_open: list[Commit] | None = None
        self._read_notes = lru_cache(maxsize=1)(partial(read_text, spark))

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first. The listing is cached while a commit is open."""
        cached_commits = self._beneath_open
        return self._list_commits() if cached_commits is None else cached_commits

    def _list_commits(self) -> list[Commit]:
        markers = (
            marker.split("+")
            for marker in list_names(self.spark, f"{self.folder}/_commits")
        )
        return sorted(
            Commit(int(name.split("-")[0]), f"{self.folder}/{name}", tables)
            for name, *tables in markers
        )

    def latest(self) -> Commit | None:
        """Return the latest completed commit, if any."""
        return next(reversed(self.commits()), None)

    def notes(self) -> dict:
        """Return the metadata saved by the latest completed commit, such as input offsets."""
        latest = self.latest()
        return (
            json.loads(self._read_notes(latest.path("_notes.json"))) if latest else {}
        )

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a commit in a new folder and make it visible if the block exits without an error."""
        previous_commits = self._beneath_open = self._list_commits()
        number = previous_commits[-1].number + 1 if previous_commits else 0
        name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        try:
            commit = Commit(number, f"{self.folder}/{name}", notes=self.notes())
            yield commit
        finally:
            self._beneath_open = None
        marker = "+".join(
            [name, *commit.tables, *sorted(list_names(self.spark, commit.folder))]
        )
        write_text(self.spark, commit.path("_notes.json"), json.dumps(commit.notes))
        if any(other.number >= number for other in self._list_commits()):
            raise RuntimeError(
                f"another run has written to {self.folder} meanwhile; this one is not committed"
            )
        create_marker(self.spark, f"{self.folder}/_commits/{marker}")

    def paths(self, table: str) -> tuple[str | None, list[str]]:
        """Return the path of a table's latest snapshot, if any, and its append paths from then on, oldest first."""
        append_paths: list[str] = []
        for commit in reversed(self.commits()):
            committed_paths = set(map(commit.path, commit.tables))
            if commit.additions(table) in committed_paths:
                append_paths.insert(0, commit.additions(table))
            if commit.path(table) in committed_paths:
                return commit.path(table), append_paths
        return None, append_paths

    def read(self, table: str, initial: DataFrame) -> DataFrame:
        """Read a Parquet table's latest snapshot, or ``initial`` if it has none, plus the rows appended since."""
        snapshot_path, append_paths = self.paths(table)
        reader = self.spark.read.schema(initial.schema).option(
            "recursiveFileLookup", True
        )
        if snapshot_path:
            return reader.parquet(snapshot_path, *append_paths)
        return initial.union(reader.parquet(*append_paths)) if append_paths else initial

    def read_added(self, table: str, schema: str) -> DataFrame:
        """Read a Parquet table that has no initial rows."""
        return self.read(table, empty_table(self.spark, schema))

    def partition_folders(
        self, column: str, values: Collection | None = None
    ) -> list[str]:
        """Return the committed folders for the given partition values, or for all partitions by default."""
        selected_names = (
            None if values is None else {f"{column}={value}" for value in values}
        )
        commit_partitions = [
            (commit, name)
            for commit in self.commits()
            for name in commit.tables
            if name.startswith(f"{column}=")
        ]
        return [
            commit.partition(name)
            for commit, name in commit_partitions
            if selected_names is None or name in selected_names
        ]

    def read_partitions(
        self, schema: str, column: str, values: Collection | None = None
    ) -> DataFrame:
        """Read the rows in ``partition_folders``. Filters on ``column`` still benefit from partition pruning."""
        folders = self.partition_folders(column, values)
        reader = self.spark.read.option("basePath", self.folder)
        return (
            conform_to_schema(reader.schema(schema).parquet(*folders), schema)
            if folders
            else empty_table(self.spark, schema)
        )


def open_store(spark: SparkSession, output_dir: str | None, job: str) -> Store:
    """Open the store in ``output_dir``, or a new one in the shared work folder if none is given."""
    return Store(spark, output_dir or new_work_folder(spark, job))
