"""Streaming jobs for the hourly rain and forecast issue feeds."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import FORECAST_DAYS, FORECAST_FIELDS, SITE_DAY_KEYS
from lidowatch.functions.clock import to_local_date
from lidowatch.operators.hourly_rain import (
    deduplicate_hours,
    sliding_window_totals,
    with_sliding_windows,
)
from lidowatch.schemas import FORECAST_VALUES_DDL, TABLE_SCHEMAS
from lidowatch.sinks.keyed_table import PARTITION_BY_WEEK, KeyedTable
from lidowatch.sinks.store import Commit
from lidowatch.sinks.workspace import run_concurrently
from lidowatch.streaming.job import StreamJob


class SlidingRainTotals(StreamJob):
    """Maintain sliding 24-hour rain totals, applying hourly revisions no matter how late they arrive.

    A max aggregate cannot be retracted, so the latest hourly records are stored too, and the windows
    affected by a micro-batch are recomputed from them.
    """

    feed = "weather_hourly"

    @cached_property
    def hours(self) -> KeyedTable:
        schema = f"{TABLE_SCHEMAS[self.feed]}, day date"
        ordering_columns = ["fetched_at", "precipitation"]
        return self.keyed_table(
            "hours",
            schema,
            [*SITE_DAY_KEYS, "ts_local"],
            ordering_columns,
            PARTITION_BY_WEEK,
        )

    @cached_property
    def totals(self) -> KeyedTable:
        schema = "site_id bigint, span_start timestamp_ntz, hours int, total_mm double, peak_mm_h double"
        partition_expr = "unix_date(date(span_start)) div 7"
        return self.keyed_table(
            "totals", schema, ["site_id", "span_start"], part=partition_expr
        )

    def write_batch(self, batch: DataFrame, commit: Commit) -> None:
        # An incoming hour can only share a window with the same site's hours within one day of it.
        incoming_df = deduplicate_hours(batch).withColumn(
            "day", to_local_date("ts_local")
        )
        days_df = batch.select(
            "site_id", to_local_date("ts_local").alias("day")
        ).distinct()
        lookup_keys_df = days_df.withColumn(
            "day", F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1)))
        )
        hours_df = deduplicate_hours(
            self.hours.lookup(lookup_keys_df).unionByName(
                batch, allowMissingColumns=True
            )
        )
        affected_df = with_sliding_windows(batch).select(*self.totals.keys).distinct()
        totals_df = sliding_window_totals(with_sliding_windows(hours_df)).join(
            affected_df, affected_df.columns, "left_semi"
        )
        run_concurrently(
            self.spark,
            lambda: self.hours.update(incoming_df, commit),
            lambda: self.totals.update(totals_df, commit),
        )

    def result(self) -> DataFrame:
        return self.totals.read().filter(F.col("hours") > 0)


class CurrentForecast(StreamJob):
    """Maintain each site's latest weekly forecast. State is one row per site, with the latest entry per lead time."""

    feed = "forecast_issues"
    output_mode = "update"

    @cached_property
    def forecasts(self) -> KeyedTable:
        schema = f"site_id bigint, week array<struct<issued_at timestamp_ntz, day date, {FORECAST_VALUES_DDL}>>"
        return self.keyed_table("forecasts", schema, ["site_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        entries_df = stream.select(
            "site_id",
            F.datediff("day", to_local_date("issued_at")).alias("lead"),
            F.struct("issued_at", "day", *FORECAST_FIELDS).alias("entry"),
        )
        latest_by_lead = [
            F.max(F.when(F.col("lead") == lead, F.col("entry")))
            for lead in range(FORECAST_DAYS)
        ]
        sites_df = entries_df.groupBy("site_id").agg(
            F.max("entry.issued_at").alias("newest"),
            F.array(*latest_by_lead).alias("leads"),
        )
        latest_week = F.filter(
            "leads", lambda entry: entry["issued_at"] == F.col("newest")
        )
        return sites_df.select("site_id", latest_week.alias("week"))

    def write_batch(self, batch: DataFrame, commit: Commit) -> None:
        self.forecasts.update(batch, commit)

    def result(self) -> DataFrame:
        daily_df = self.forecasts.read().select("site_id", F.inline("week"))
        return daily_df.select(*SITE_DAY_KEYS, "issued_at", *FORECAST_FIELDS)
