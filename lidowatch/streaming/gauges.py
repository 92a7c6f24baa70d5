"""Streaming jobs on the gauge feed."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.fields import SERIES_KEYS, SERIES_DAY_KEYS, SITE_DAY_KEYS
from lidowatch.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    to_local_date,
    floor_to_multiple,
    from_micros,
    to_micros,
)
from lidowatch.functions.numbers import DECIMAL_TYPE
from lidowatch.operators.gauge_days import (
    finalize_statistics,
    merge_statistics,
    partial_statistics,
)
from lidowatch.operators.merge import union_with_stored_flag, top_n_per_key
from lidowatch.operators.readings import (
    deduplicate_readings,
    with_local_day,
    filter_valid_readings,
    with_parsed_value,
)
from lidowatch.operators.shaping import conform_to_schema
from lidowatch.sinks.keyed_table import PARTITION_BY_WEEK, KeyedTable
from lidowatch.sinks.store import Commit
from lidowatch.sinks.workspace import run_concurrently, scratch_tables
from lidowatch.streaming.job import StreamJob
from lidowatch.streaming.seen_ids import SeenIds

_LEVELS_SCHEMA = "site_id bigint, day date, reading_id bigint, prefix string, at bigint, received bigint, value double"


class GaugeDailyStats(StreamJob):
    """Maintain daily statistics per series, counting each reading once despite duplicate or late deliveries."""

    feed = "gauge_readings"

    @cached_property
    def statistics(self) -> KeyedTable:
        schema = (
            "site_id bigint, prefix string, day date, readings bigint, valid_readings bigint, "
            f"total {DECIMAL_TYPE}, highest double, lowest double"
        )
        return self.keyed_table(
            "statistics", schema, SERIES_DAY_KEYS, part=PARTITION_BY_WEEK
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        received_on = to_local_date("received_at").alias("received_on")
        return with_local_day(stream).select(
            "reading_id", received_on, *SERIES_DAY_KEYS, "value_text"
        )

    def write_batch(self, batch: DataFrame, commit: Commit) -> None:
        seen_ids = SeenIds(f"{self.store.folder}/seen", "reading_id", "received_on")
        with scratch_tables(self.spark) as stage:
            new_readings = stage(seen_ids.unseen(batch, commit.number))
            stored_stats = self.statistics.lookup(new_readings.select(SERIES_DAY_KEYS))
            updated_stats = merge_statistics(
                partial_statistics(with_parsed_value(new_readings)).unionByName(
                    stored_stats
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.statistics.update(updated_stats, commit),
                lambda: seen_ids.record(new_readings, commit.number),
            )

    def result(self) -> DataFrame:
        return finalize_statistics(self.statistics.read())


class LatestGaugeValues(StreamJob):
    """Track each series' current value and trend. The state holds its two latest readings, which can be corrected."""

    feed = "gauge_readings"

    @cached_property
    def values(self) -> KeyedTable:
        schema = "site_id bigint, prefix string, latest array<struct<at bigint, reading_id bigint, value double>>"
        return self.keyed_table("values", schema, SERIES_KEYS)

    def write_batch(self, batch: DataFrame, commit: Commit) -> None:
        reading_cols = ["at", "reading_id", "value"]
        incoming_df = top_n_per_key(
            deduplicate_readings(batch), SERIES_KEYS, [F.desc("at")], 2, "place"
        ).select(*SERIES_KEYS, *reading_cols)
        stored_df = self.values.lookup(batch.select(SERIES_KEYS)).select(
            *SERIES_KEYS, F.inline("latest")
        )
        # At most four readings per series are left to compare.
        deduplicated_df = (
            incoming_df.unionByName(stored_df)
            .groupBy(*SERIES_KEYS, "at")
            .agg(F.max(F.struct(reading_cols)).alias("reading"))
        )
        latest = F.slice(F.sort_array(F.collect_list("reading"), asc=False), 1, 2)
        self.values.update(
            deduplicated_df.groupBy(SERIES_KEYS).agg(latest.alias("latest")), commit
        )

    def result(self) -> DataFrame:
        current = F.get("latest", 0)
        previous = F.get("latest", 1)
        trend = (
            F.when(current["value"] > previous["value"], "rising")
            .when(current["value"] < previous["value"], "falling")
            .when(previous.isNotNull(), "steady")
        )
        return self.values.read().select(
            *SERIES_KEYS,
            from_micros(current["at"]).alias("instant"),
            current["value"].alias("value"),
            current["reading_id"].alias("reading_id"),
            from_micros(previous["at"]).alias("previous_instant"),
            previous["value"].alias("previous_value"),
            trend.alias("trend"),
        )


class LateReadings(StreamJob):
    """Write readings dated before their series' high-water mark to a side table.

    First deliveries must arrive in ``reading_id`` order. The state is then just two values per series: its latest
    day (the high-water mark) and its maximum id, at or below which every reading is a redelivery.
    """

    feed = "gauge_readings"

    @cached_property
    def marks(self) -> KeyedTable:
        schema = "site_id bigint, prefix string, mark date, seen_id bigint"
        return self.keyed_table("marks", schema, SERIES_KEYS)

    def write_batch(self, batch: DataFrame, commit: Commit) -> None:
        readings = with_local_day(batch).select("reading_id", *SERIES_DAY_KEYS)
        id_ranges = readings.groupBy(SERIES_DAY_KEYS).agg(
            F.min("reading_id").alias("first_id"), F.max("reading_id").alias("last_id")
        )
        with scratch_tables(self.spark) as stage:
            series_days = stage(
                id_ranges.join(
                    self.marks.lookup(batch.select(SERIES_KEYS)), SERIES_KEYS, "left"
                )
            )
            high_water_marks = series_days.groupBy(SERIES_KEYS).agg(
                F.max(F.greatest("day", "mark")).alias("mark"),
                F.max(F.greatest("last_id", "seen_id")).alias("seen_id"),
            )
            run_concurrently(
                self.spark,
                lambda: self.marks.update(high_water_marks, commit),
                lambda: self._late(readings, series_days).write.parquet(
                    commit.additions("late")
                ),
            )

    @staticmethod
    def _late(readings: DataFrame, series_days: DataFrame) -> DataFrame:
        """Find the batch's late readings without sorting each series' readings.

        A series' high-water mark only advances on the first reading of a day, so one row per day is enough to track it.
        """
        arrival_window = Window.partitionBy(SERIES_KEYS).orderBy("first_id")
        mark_update = F.when(
            F.col("day") == F.max("day").over(arrival_window),
            F.struct("first_id", "day"),
        )
        updates_past_day = F.filter(
            F.collect_list("advance").over(Window.partitionBy(SERIES_KEYS)),
            lambda update: (update["day"] > F.col("day"))
            & (update["first_id"] < F.col("last_id")),
        )
        candidate_days = (
            series_days.withColumn("advance", mark_update)
            .withColumn("overtaking", updates_past_day)
            .filter((F.size("overtaking") > 0) | (F.col("mark") > F.col("day")))
        )
        reading_id = F.col("reading_id")
        prior_updates = F.filter(
            "overtaking", lambda update: update["first_id"] < reading_id
        )
        return (
            readings.join(candidate_days, SERIES_DAY_KEYS)
            .filter(F.isnull("seen_id") | (reading_id > F.col("seen_id")))
            .withColumn(
                "high_water_day", F.greatest("mark", F.array_max(prior_updates["day"]))
            )
            .filter(F.col("high_water_day") > F.col("day"))
            .select("reading_id", *SERIES_DAY_KEYS, "high_water_day")
            .distinct()
            .withColumn("days_late", F.datediff("high_water_day", "day"))
        )

    def result(self) -> DataFrame:
        schema = "reading_id bigint, site_id bigint, prefix string, day date, high_water_day date, days_late int"
        return self.store.read_added("late", schema)


@dataclass
class LockLevelJoin(StreamJob):
    """Join each upstream level to the downstream levels measured within ten minutes of it.

    Both must also have been received within 48 hours of each other, so older levels can be evicted from state. Spark's
    global watermark would follow the fastest clock across all sites, so this job keeps a per-site watermark
    (``horizon``): ``lateness_hours`` before the earliest ``received_at`` in the site's last two batches. Clock skew
    therefore never affects other sites, and affects its own only if two consecutive batches have no correct timestamp.
    Readings that arrive behind the watermark go to ``late_readings``; a feed ordered by ``received_at`` has none.
    """

    lateness_hours: float = 72

    feed = "gauge_readings"

    MAX_APART = 10 * MICROS_PER_MINUTE
    MAX_RECEIVED_APART = 48 * MICROS_PER_HOUR

    @cached_property
    def levels(self) -> KeyedTable:
        """Join state: levels that can still be matched, plus expired ones until their partition is compacted."""
        return KeyedTable(
            self.store,
            "levels",
            _LEVELS_SCHEMA,
            [*SITE_DAY_KEYS, "reading_id"],
            still_needed=self._within_reach,
        )

    @cached_property
    def clocks(self) -> KeyedTable:
        return self.keyed_table(
            "clocks", "site_id bigint, earliest bigint, horizon bigint", ["site_id"]
        )

    def _within_reach(self, levels: DataFrame) -> DataFrame:
        watermarked_df = levels.join(
            self.clocks.lookup(levels.select("site_id")), "site_id", "left"
        )
        return watermarked_df.filter(
            f"horizon is null or received >= horizon - {self.MAX_RECEIVED_APART}"
        ).select(levels.columns)

    @staticmethod
    def _utc_day(event_time: Column) -> Column:
        return from_micros(event_time).cast("date").alias("day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        levels = filter_valid_readings(
            stream.filter(F.col("prefix").isin("upstream_level", "downstream_level"))
        )
        enriched_df = levels.withColumns(
            {"day": self._utc_day(F.col("at")), "received": to_micros("received_at")}
        )
        return conform_to_schema(enriched_df, _LEVELS_SCHEMA)

    def _days_reached(self, levels: DataFrame) -> DataFrame:
        """Return the days on which each site's levels may have matches, with those levels' earliest ``received`` time.

        Levels with a null ``received`` are grouped separately, since they are on time only while their site has no
        watermark.
        """
        days = F.array(
            *[
                self._utc_day(F.col("at") + offset)
                for offset in (-self.MAX_APART, self.MAX_APART)
            ]
        )
        exploded_df = levels.select("site_id", F.explode(days).alias("day"), "received")
        earliest_df = exploded_df.groupBy(*SITE_DAY_KEYS, F.isnull("received")).agg(
            F.min("received").alias("received")
        )
        return earliest_df.select(exploded_df.columns)

    def _moved_clocks(self, on_time_df: DataFrame) -> DataFrame:
        """Advance each site's watermark from its previous state and the ``received`` times of its on-time levels."""
        earliest = F.min("received")
        previous_earliest = F.max("earliest")
        candidate_watermark = F.when(
            previous_earliest.isNotNull(),
            F.least(earliest, previous_earliest)
            - round(self.lateness_hours * MICROS_PER_HOUR),
        )
        watermark = F.greatest(F.max("horizon"), candidate_watermark)
        return on_time_df.groupBy("site_id").agg(
            earliest.alias("earliest"), watermark.alias("horizon")
        )

    def write_batch(self, batch: DataFrame, commit: Commit) -> None:
        is_on_time = F.expr("(horizon is null or received >= horizon) is true")
        with scratch_tables(self.spark) as stage:
            # Spark rereads and reparses the batch on every use, so drive lookups and watermarks from its staged days.
            site_days = stage(self._days_reached(batch))
            stored_levels, watermarks = run_concurrently(
                self.spark,
                lambda: self.levels.lookup(site_days.select(SITE_DAY_KEYS)),
                lambda: self.clocks.lookup(site_days.select("site_id")),
            )
            watermarked_df = stage(site_days.join(watermarks, "site_id", "left"))
            if watermarked_df.filter(~is_on_time).isEmpty():
                on_time_df, late_df = batch, batch.limit(0)
            else:
                # Row-level data is needed to identify the late levels and the earliest ``received`` of the rest.
                watermarked_df = stage(batch.join(watermarks, "site_id", "left"))
                on_time_df, late_df = watermarked_df.filter(
                    is_on_time
                ), watermarked_df.filter("received < horizon")
            levels = stage(
                union_with_stored_flag(stored_levels, on_time_df)
                .groupBy(batch.columns)
                .agg(F.max("is_stored").alias("is_stored"))
            )
            run_concurrently(
                self.spark,
                lambda: self.levels.update(
                    levels.filter("not is_stored").drop("is_stored"), commit
                ),
                lambda: self.clocks.update(
                    self._moved_clocks(watermarked_df.filter(is_on_time)), commit
                ),
                lambda: self._new_pairs(levels).write.parquet(
                    commit.additions("pairs")
                ),
                lambda: late_df.select(batch.columns).write.parquet(
                    commit.additions("late")
                ),
            )

    def late_readings(self) -> DataFrame:
        """Return the levels that arrived behind their site's watermark, when their matches may have been evicted."""
        return self.store.read_added("late", _LEVELS_SCHEMA).distinct()

    def _new_pairs(self, levels: DataFrame) -> DataFrame:
        # Adding a time bin to the join key limits the candidates per reading in this range join. A bin is
        # twice as wide as the tolerance, so each upstream reading's range overlaps exactly two bins.
        event_time = F.col("at")
        bin_width = 2 * self.MAX_APART
        candidate_bins = F.array(
            floor_to_multiple(event_time - self.MAX_APART, bin_width),
            floor_to_multiple(event_time + self.MAX_APART, bin_width),
        )
        upstream_df = (
            levels.filter("prefix = 'upstream_level'")
            .withColumn("slot", F.explode(candidate_bins))
            .alias("up")
        )
        downstream_df = (
            levels.filter("prefix = 'downstream_level'")
            .withColumn("slot", floor_to_multiple(event_time, bin_width))
            .alias("down")
        )
        join_condition = F.expr(f"""
            up.site_id = down.site_id and up.slot = down.slot and not (up.is_stored and down.is_stored)
            and abs(up.at - down.at) <= {self.MAX_APART}
            and abs(up.received - down.received) <= {self.MAX_RECEIVED_APART}
        """)
        return upstream_df.join(downstream_df, join_condition).select(
            F.col("up.reading_id").alias("upstream_id"),
            F.col("down.reading_id").alias("downstream_id"),
            "up.site_id",
            from_micros("up.at").alias("instant"),
            (F.col("up.value") - F.col("down.value")).alias("drop_m"),
        )

    def result(self) -> DataFrame:
        schema = "upstream_id bigint, downstream_id bigint, site_id bigint, instant timestamp_ntz, drop_m double"
        return self.store.read_added("pairs", schema)
