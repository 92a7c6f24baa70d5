"""Tests for loading and repairing the daily history table."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from lidowatch.fields import WEATHER_FIELDS
from lidowatch.operators.history import missing_ranges
from lidowatch.plans.history.jobs import (
    append_history,
    merge_documents_into_history,
    repair_gauge_history,
)
from lidowatch.plans.history.reports import combined_daily_table
from lidowatch.sinks.store import Store
from lidowatch.sources.tables import read_table
from tests.building import timestamp_at, day, make_reading, make_site, write_tables
from tests.comparing import assert_same_rows, rows


def test_missing_ranges_start_after_last_stored_day(table):
    days_by_site = {
        2: [day(30)],
        3: [day(1), day(29)],
        4: [date(2025, 10, 30)],
        5: [day(31)],
        6: [day(1), day(33)],
    }
    history = [
        {"site_id": site_id, "day": stored_day}
        for site_id, days in days_by_site.items()
        for stored_day in days
    ]
    ranges_df = missing_ranges(
        table("sites", [*map(make_site, range(1, 7))]),
        table("site_history", history),
        day(31),
    )
    assert rows(ranges_df, "site_id", "start_day", "days") == [
        (1, date(2026, 8, 3), 90),
        (2, day(31), 1),
        (3, day(30), 2),
        (4, date(2025, 10, 31), 366),
    ]


def test_append_writes_only_new_days_and_never_updates_existing_rows(spark, tmp_path):
    def run_append(run_date: date, precip_mm: float):
        weather = [
            {
                "site_id": 1,
                "day": day(n),
                "fetched_at": timestamp_at(n),
                "precipitation_sum": precip_mm,
            }
            for n in range(27, 33)
        ]
        history = [{"site_id": 1, "day": day(28)}]
        data_dir = write_tables(
            tmp_path / f"data-{precip_mm}",
            sites=[make_site(1)],
            site_history=history,
            weather_daily=weather,
        )
        return append_history(spark, data_dir, str(tmp_path / "out"), run_date)

    run_append(day(29), 1.0)
    run_append(day(31), 2.0)
    assert dict(rows(run_append(day(31), 3.0), "day", "precip_mm")) == {
        day(28): None,
        day(29): 1,
        day(30): 2,
        day(31): 2,
    }
    commits = Store(spark, str(tmp_path / "out")).commits()
    reader = spark.read.schema("day date")
    assert [
        reader.parquet(commit.additions("site_history")).count() for commit in commits
    ] == [1, 2, 0]


def test_repair_preserves_weather_columns_and_is_idempotent(spark, odd_dir, tmp_path):
    first_df, second_df = (
        repair_gauge_history(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert (
        max(rows(first_df, "repaired_series"))
        > (0,)
        == max(rows(second_df, "repaired_series"))
    )
    assert_same_rows(
        first_df.drop("repaired_series"), second_df.drop("repaired_series")
    )
    weather_columns = ["site_id", "day", *WEATHER_FIELDS.values()]
    written_df = spark.read.parquet(
        Store(spark, str(tmp_path)).latest().path("site_history")
    )
    assert rows(written_df, *weather_columns) == rows(
        read_table(spark, odd_dir, "site_history"), *weather_columns
    )


def test_merge_documents_is_idempotent(spark, odd_dir, tmp_path):
    assert_same_rows(
        *[
            merge_documents_into_history(spark, odd_dir, str(tmp_path)).drop("origin")
            for _ in range(2)
        ]
    )


def test_report_reflects_output_of_chained_jobs(spark, tmp_path):
    document = {
        "site_id": 1,
        "body": '{"daily": [{"day": "2026-10-30", "precip_mm": 1}]}',
    }
    weather = [
        {
            "site_id": 1,
            "day": day(31),
            "fetched_at": timestamp_at(31),
            "precipitation_sum": 2,
        }
    ]
    late_readings = [make_reading(timestamp_at(30), 1.5, reading_id=1)]
    data_dir = write_tables(
        tmp_path,
        sites=[make_site(1)],
        site_documents=[document],
        weather_daily=weather,
        gauge_readings=late_readings,
    )
    for job in (merge_documents_into_history, repair_gauge_history, append_history):
        job(spark, data_dir, f"{data_dir}/site_history")
    daily_df = combined_daily_table(spark, data_dir)
    assert rows(daily_df, "day", "precip_48h_mm", "level_mean") == [
        (day(30), 1, 1.5),
        (day(31), 3, None),
    ]


def test_read_history_is_empty_for_new_directory_and_raises_for_missing_directory(
    spark, tmp_path
):
    assert read_table(spark, str(tmp_path), "site_history").isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path / "mistyped"), "site_history")
