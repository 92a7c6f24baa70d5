"""A partitioned Parquet table that batch runs and micro-batches upsert into by key."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.operators.merge import first_per_key
from lidowatch.operators.shaping import empty_table
from lidowatch.sinks.folders import list_names
from lidowatch.sinks.store import Commit, Store

# Partition expressions. ``hash`` matches Spark's shuffle hash, so each task writes to only a few buckets.
PARTITION_BY_SITE = "pmod(hash(site_id), {buckets})"
PARTITION_BY_WEEK = "unix_date(day) div 7"
# Session config key for the number of buckets in a new table.
SITE_BUCKETS_CONF = "spark.lidowatch.siteBuckets"
# Maximum number of (key, edition) rows to broadcast; larger sets use a shuffle hash join.
_MAX_BROADCAST_VERSIONS = 1_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Each commit writes only changed rows and never reads or rewrites untouched partitions.

    ``initial`` is either the schema or a base DataFrame that underlies all commits and is re-read each time. For each
    key, the current row is the one with the highest ``precedence`` values, with ties going to the latest commit. Files
    are partitioned by ``part``, an expression over the keys, and sorted by the first key. A partition is compacted
    once ``compact_every`` commits have written to it, retaining only the rows that ``still_needed`` returns.
    """

    store: Store
    name: str
    initial: DataFrame | str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    part: str = PARTITION_BY_SITE
    compact_every: int = 16
    still_needed: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        """Read the table as of the latest completed commit."""
        return self._current(self._noted())

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows that match ``wanted``, whose columns must be a prefix of the table's keys."""
        metadata = self._noted()
        first_key = F.col(self.keys[0])
        if not metadata["folders"]:
            return self._current(metadata, wanted=wanted)
        partitions, *key_range = wanted.agg(
            F.collect_set(F.expr(metadata["part"])), F.min(first_key), F.max(first_key)
        ).first()
        return self._current(metadata, set(partitions), wanted).filter(
            first_key.between(*key_range)
        )

    def of_editions(self, versions_df: DataFrame) -> DataFrame:
        """Return the current rows for a set of unique keys, each given with its last commit number as ``edition``.

        Earlier commits are skipped and superseded rows are filtered out on read, so no sort is needed to deduplicate.
        A row since rewritten by compaction has a higher commit number and is then the only row for its key.
        """
        metadata = self._noted()
        key_count, min_commit, partitions = versions_df.selectExpr(
            "count(*)", "min(edition)", f"collect_set({metadata['part']})"
        ).first()
        folders = [
            folder
            for folder in metadata["folders"]
            if min_commit is not None and _parse_commit_number(folder) >= min_commit
        ]
        df = self._load(
            self._paths(folders, partitions),
            self._starting_rows().withColumn("_commit", F.lit(-1)),
        )
        join_hint = (
            "broadcast" if key_count <= _MAX_BROADCAST_VERSIONS else "shuffle_hash"
        )
        matched_df = df.join(
            versions_df.select(*self.keys, "edition").hint(join_hint), list(self.keys)
        )
        return matched_df.filter("_commit >= edition").drop("_commit", "edition")

    def last_edition(self) -> int:
        """Return the number of the latest commit containing rows of this table, or 0 if there is none."""
        return max(map(_parse_commit_number, self._noted()["folders"]), default=0)

    def update(self, changes_df: DataFrame, commit: Commit) -> None:
        """Upsert changed rows, one per key, as part of an open commit."""
        metadata = commit.notes[self.name] = self._noted()
        self._write(changes_df, commit, commit.additions(self.name), metadata)
        partitions_to_compact = {
            part
            for part, count in _count_commits_per_partition(metadata).items()
            if count >= self.compact_every
        }
        if partitions_to_compact:
            compacted_df = self._current(
                metadata | {"is_replaced": True}, partitions_to_compact
            ).transform(self.still_needed)
            for folder in metadata["folders"]:
                folder["current"] = sorted(
                    set(folder["current"]) - partitions_to_compact
                )
            self._write(compacted_df, commit, commit.path(self.name), metadata)

    def replace(self, df: DataFrame, commit: Commit) -> None:
        """Replace the entire table, including the ``initial`` rows, as part of an open commit."""
        metadata = commit.notes[self.name] = self._noted() | {
            "is_replaced": True,
            "folders": [],
        }
        self._write(df, commit, commit.path(self.name), metadata)

    def is_written(self) -> bool:
        """Return whether any completed commit has written to the table."""
        return self.name in self.store.notes()

    def _noted(self) -> dict:
        """Return the table metadata: its partition expression and its folders with their ``current`` partitions."""
        partition_expr = self.part.format(
            buckets=int(self.store.spark.conf.get(SITE_BUCKETS_CONF, "16"))
        )
        return self.store.notes().get(
            self.name, {"part": partition_expr, "is_replaced": False, "folders": []}
        )

    def _starting_rows(self) -> DataFrame:
        return (
            empty_table(self.store.spark, self.initial)
            if isinstance(self.initial, str)
            else self.initial
        )

    def _write(self, df: DataFrame, commit: Commit, path: str, metadata: dict) -> None:
        output_df = df.withColumns(
            {"_commit": F.lit(commit.number), "part": F.expr(metadata["part"])}
        )
        for output_path in self._save(output_df, path):
            partitions = [
                int(name[5:])
                for name in list_names(self.store.spark, output_path)
                if name.startswith("part=")
            ]
            relative_path = output_path.removeprefix(f"{self.store.folder}/")
            metadata["folders"].append(
                {
                    "path": relative_path,
                    "written": len(partitions),
                    "current": partitions,
                }
            )
        metadata["folders"] = [
            folder for folder in metadata["folders"] if folder["current"]
        ]

    def _save(self, df: DataFrame, path: str) -> list[str]:
        sorted_df = df.hint("rebalance", "part").sortWithinPartitions(
            "part", self.keys[0]
        )
        sorted_df.write.parquet(path, partitionBy="part")
        return [path]

    def _load(self, paths: list[str], template_df: DataFrame) -> DataFrame:
        reader = self.store.spark.read.schema(template_df.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths) if paths else template_df.limit(0)

    def _paths(
        self, folders: list[dict], partitions: Collection[int] | None
    ) -> list[str]:
        paths = []
        for folder in folders:
            path = f"{self.store.folder}/{folder['path']}"
            partition_paths = [
                f"{path}/part={part}"
                for part in folder["current"]
                if partitions is None or part in partitions
            ]
            paths += (
                [path] if len(partition_paths) == folder["written"] else partition_paths
            )
        return paths

    def _current(
        self,
        metadata: dict,
        partitions: Collection[int] | None = None,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        paths = self._paths(metadata["folders"], partitions)
        initial_df = self._starting_rows().withColumn("_commit", F.lit(-1))
        has_initial = not (metadata["is_replaced"] or isinstance(self.initial, str))
        df = (
            self._load(paths, initial_df).unionByName(initial_df)
            if has_initial
            else self._load(paths, initial_df)
        )
        if wanted is not None:
            df = df.join(wanted.distinct(), wanted.columns, "left_semi")
        if (
            has_initial
            + max(_count_commits_per_partition(metadata).values(), default=0)
            > 1
        ):
            df = first_per_key(
                df,
                self.keys,
                *[F.desc_nulls_last(name) for name in [*self.precedence, "_commit"]],
            )
        return df.drop("_commit")


def _parse_commit_number(folder: dict) -> int:
    return int(folder["path"].split("-")[0])


def _count_commits_per_partition(metadata: dict) -> Counter:
    partition_commits = {
        (part, _parse_commit_number(folder))
        for folder in metadata["folders"]
        for part in folder["current"]
    }
    return Counter(part for part, _ in partition_commits)
