"""Tests that each streaming job matches its batch result despite late data, crashes, restarts and replayed batches."""

import json
from datetime import timedelta
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lidowatch.functions.clock import from_micros
from lidowatch.operators.forecasts import get_latest_forecast
from lidowatch.operators.gauge_days import daily_statistics
from lidowatch.operators.hourly_rain import (
    deduplicate_hours,
    sliding_window_totals,
    with_sliding_windows,
)
from lidowatch.operators.submissions import rejected_submissions
from lidowatch.plans.refresh.jobs import daily_refresh
from lidowatch.plans.samples.files import save_sample_submissions
from lidowatch.sinks import store
from lidowatch.sinks.documents import parse_daily_rows
from lidowatch.sources.tables import read_table, stream_table
from lidowatch.sql_files import load_sql
from lidowatch.streaming.gauges import (
    GaugeDailyStats,
    LateReadings,
    LatestGaugeValues,
    LockLevelJoin,
)
from lidowatch.streaming.refresh import DailyRefresh
from lidowatch.streaming.samples import SampleUpserts
from lidowatch.streaming.weather import CurrentForecast, SlidingRainTotals
from tests.building import (
    timestamp_at,
    day,
    make_forecast_response,
    write_stream_file,
    with_sequential_ids,
    make_payload,
    make_reading,
    make_run_payloads,
    make_site,
    make_weather_response,
    write_tables,
)
from tests.comparing import assert_same_rows, rows, run_sql


def split_into_thirds(records: list) -> list[list]:
    return [
        records[start:end]
        for start, end in pairwise(len(records) * i // 3 for i in range(4))
    ]


def shuffled(records: list) -> list:
    return Random(0).sample(records, len(records))


@pytest.fixture
def records(odd_dir):
    return lambda table_name: pq.read_table(
        f"{odd_dir}/{table_name}.parquet"
    ).to_pylist()


@pytest.fixture
def rows_read(spark, tmp_path):
    """Return a function that runs a job with one micro-batch per record list and returns each batch's numInputRows."""

    def run(job, *batches: list[dict]) -> list[int]:
        for batch in batches:
            write_stream_file(tmp_path / "feed", job.feed, batch)
        query = job.start(
            stream_table(spark, str(tmp_path / "feed"), job.feed, files_per_batch=1),
            partitions=2,
        )
        query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    return run


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on three batches, crashing just before and then just after batch two commits."""

    def run(job_class, batches, **options):
        def run_from_checkpoint():
            job = job_class(spark, str(tmp_path / "out"), **options)
            job.catch_up(stream_table(spark, str(tmp_path / "feed"), job_class.feed))
            return job

        create_marker = store.create_marker

        def crash_before_commit(*_):
            raise InterruptedError

        def crash_after_commit(*args):
            create_marker(*args)
            raise InterruptedError

        first, second, third = batches
        write_stream_file(tmp_path / "feed", job_class.feed, first)
        run_from_checkpoint()
        write_stream_file(tmp_path / "feed", job_class.feed, second)
        for crash in (crash_before_commit, crash_after_commit):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(store, "create_marker", crash)
                run_from_checkpoint()
        write_stream_file(tmp_path / "feed", job_class.feed, third)
        return run_from_checkpoint()

    return run


def test_single_site_batch_updates_forecast_without_reading_other_sites_files(
    spark, tmp_path
):
    job = DailyRefresh(
        spark,
        str(tmp_path / "out"),
        write_tables(tmp_path / "data", sites=[make_site(1), make_site(2)]),
    )

    def process_batch(payloads: list[dict]) -> None:
        write_stream_file(
            tmp_path / "feed", job.feed, with_sequential_ids(payloads, "payload_id")
        )
        job.start(
            stream_table(spark, str(tmp_path / "feed"), job.feed)
        ).awaitTermination()

    process_batch(
        [
            make_payload(
                "forecast", make_forecast_response([day(30)]), site_id, day(30)
            )
            for site_id in (1, 2)
        ]
    )
    [other_site_file] = [
        file
        for file in (tmp_path / "out").rglob("*.txt")
        if json.loads(file.read_text())["site_id"] == 2
    ]
    for file in (tmp_path / "out").rglob(f"{other_site_file.parent.name}/part-*"):
        file.write_text("made unreadable for the test")
    process_batch(
        [
            make_payload("weather", "<html>"),
            make_payload("forecast", make_forecast_response([day(31)])),
        ]
    )
    rewritten_df = spark.read.json(job.store.latest().additions("documents"))
    assert rows(rewritten_df, "site_id", "generated_on", "forecast.day") == [
        (1, "2026-10-30", ["2026-10-31"])
    ]


def test_batch_of_new_runs_is_scanned_only_to_list_decode_and_store_them(
    spark, tmp_path, rows_read
):
    job = DailyRefresh(
        spark,
        str(tmp_path / "out"),
        write_tables(tmp_path / "data", sites=[make_site(1)]),
    )
    payloads = with_sequential_ids(
        [
            *make_run_payloads(1, day(1), {day(1): 1.0}),
            *make_run_payloads(1, day(2), {day(2): 2.0}),
        ],
        "payload_id",
    )
    assert rows_read(job, payloads[:2], payloads[2:]) == [3 * 2, 3 * 2]
    assert rows(job.result(), "day", "precip_mm") == [(day(1), 1), (day(2), 2)]


def test_duplicate_payloads_and_null_site_or_date_do_not_affect_runs(
    spark, tmp_path, rows_read, quick_plans
):
    job = DailyRefresh(
        spark,
        str(tmp_path / "out"),
        write_tables(tmp_path / "data", sites=[make_site(1)]),
    )
    run_payloads = [
        *make_run_payloads(1, day(9), {day(9): 1.0}),
        *make_run_payloads(1, day(6), {day(6): 2.0}),
    ]
    null_key_payloads = [
        make_payload("forecast", "<html>", None, day(1)),
        make_payload("forecast", "<html>") | {"issued_on": None},
    ]
    weather, forecast, late_payload, _, *null_key_payloads = with_sequential_ids(
        [*run_payloads, *null_key_payloads], "payload_id"
    )
    rows_read(
        job,
        [weather, weather, *null_key_payloads],
        [forecast, forecast, late_payload, late_payload, *null_key_payloads],
        [],
    )
    assert rows(job.result(), "day", "precip_mm") == [(day(9), 1)]
    assert rows(job.late_payloads(), "payload_id") == [(3,), (3,)]
    assert rows(job.rejects(), "payload_id", "reason") == [
        (3, "closed_run"),
        (5, "not_json"),
        (6, "not_json"),
    ]


def test_running_stream_picks_up_samples_saved_between_batches(spark, tmp_path):
    submission = {"seq": 1, "site_id": 1, "day": "2026-10-30", "focus_ecoli": "120"}
    data_dir = write_tables(tmp_path, sites=[make_site(1)], submissions=[submission])
    job = DailyRefresh(spark, f"{data_dir}/site_documents", data_dir)

    def write_run_payloads(day_number: int) -> None:
        responses = {
            "weather": make_weather_response([day(day_number)]),
            "forecast": make_forecast_response([]),
        }
        payloads = [
            make_payload(kind, response, issued_on=day(day_number))
            for kind, response in responses.items()
        ]
        write_stream_file(
            tmp_path / "feed", job.feed, with_sequential_ids(payloads, "payload_id")
        )

    write_run_payloads(30)
    query = job.start(
        stream_table(spark, str(tmp_path / "feed"), job.feed), every="1 second"
    )
    try:
        query.processAllAvailable()
        save_sample_submissions(spark, data_dir, f"{data_dir}/sample_files")
        write_run_payloads(31)
        query.processAllAvailable()
    finally:
        query.stop()
    published_df = parse_daily_rows(read_table(spark, data_dir, "site_documents"))
    assert rows(published_df, "day", "focus_ecoli") == [(day(30), 120), (day(31), None)]


def test_sample_upserts_handle_out_of_order_submissions(
    spark, run_roughly, records, odd_dir
):
    job = run_roughly(
        SampleUpserts,
        split_into_thirds(shuffled(records("submissions") * 2)),
        data_dir=odd_dir,
    )
    assert_same_rows(job.result(), run_sql(load_sql("upsert_samples"), odd_dir))
    assert_same_rows(
        job.rejects(), rejected_submissions(read_table(spark, odd_dir, "submissions"))
    )


def test_daily_stats_deduplicate_redelivered_readings(
    spark, run_roughly, records, odd_dir
):
    job = run_roughly(
        GaugeDailyStats, split_into_thirds(shuffled(records("gauge_readings")))
    )
    assert_same_rows(
        job.result(),
        daily_statistics(read_table(spark, odd_dir, "gauge_readings").distinct()),
    )


def test_latest_gauge_values_handle_late_readings(run_roughly, records, odd_dir):
    job = run_roughly(
        LatestGaugeValues, split_into_thirds(shuffled(records("gauge_readings")))
    )
    ordered_sql = f"SELECT site_id, prefix, instant, value, reading_id FROM ({load_sql('corrected_readings')}) ORDER BY 3"
    expected = {}
    for site_id, prefix, instant, value, reading_id in (
        row.values() for row in run_sql(ordered_sql, odd_dir).to_pylist()
    ):
        prev_instant, prev_value = expected.get((site_id, prefix), (None, None))[:2]
        trend = (
            None
            if prev_value is None
            else (
                "rising"
                if value > prev_value
                else "falling" if value < prev_value else "steady"
            )
        )
        expected[site_id, prefix] = (
            instant,
            value,
            reading_id,
            prev_instant,
            prev_value,
            trend,
        )
    assert rows(job.result()) == sorted(
        key + values for key, values in expected.items()
    )


def test_late_readings_are_emitted_exactly_once(run_roughly, records):
    readings = sorted(
        records("gauge_readings"), key=lambda record: record["reading_id"]
    )
    first, second, third = split_into_thirds(readings)
    job = run_roughly(LateReadings, [first, second, third + first])

    watermarks, expected = {}, set()
    for record in filter(lambda record: record["ts_local"], readings):
        key = (record["site_id"], record["prefix"])
        local_day = record["ts_local"].date()
        watermarks[key] = max(watermarks.get(key, local_day), local_day)
        if local_day < watermarks[key]:
            expected.add(
                (
                    record["reading_id"],
                    *key,
                    local_day,
                    watermarks[key],
                    (watermarks[key] - local_day).days,
                )
            )
    assert expected and rows(job.result()) == sorted(expected)


def test_lock_level_join_appends_each_pair_exactly_once(run_roughly, records, odd_dir):
    job = run_roughly(
        LockLevelJoin, split_into_thirds(shuffled(records("gauge_readings")))
    )
    valid_readings_sql = f"SELECT DISTINCT * FROM ({load_sql('typed_readings')}) WHERE instant IS NOT NULL AND value IS NOT NULL"
    readings = run_sql(valid_readings_sql, odd_dir).to_pylist()
    expected_pairs = [
        (
            up["reading_id"],
            down["reading_id"],
            up["site_id"],
            up["instant"],
            up["value"] - down["value"],
        )
        for up in readings
        if up["prefix"] == "upstream_level"
        for down in readings
        if (down["site_id"], down["prefix"]) == (up["site_id"], "downstream_level")
        and abs(up["instant"] - down["instant"]) <= timedelta(minutes=10)
        and abs(up["received_at"] - down["received_at"]) <= timedelta(hours=48)
    ]
    assert expected_pairs and rows(job.result()) == sorted(expected_pairs)


def test_clock_skew_at_one_site_does_not_drop_pairs_at_other_sites(spark, tmp_path):
    job = LockLevelJoin(spark, str(tmp_path / "out"))
    for site_id, received_at in enumerate(
        [timestamp_at(400), timestamp_at(1), timestamp_at(-30_000)]
    ):
        sides = [
            (timestamp_at(1, 23.95), "upstream_level"),
            (timestamp_at(2, 0.05), "downstream_level"),
        ]
        pair = [
            make_reading(ts_local, 1, side, site_id, reading_id=2 * site_id + i)
            for i, (ts_local, side) in enumerate(sides)
        ]
        write_stream_file(
            tmp_path / "feed",
            job.feed,
            [record | {"received_at": received_at} for record in pair],
        )
    pairs_df = job.catch_up(
        stream_table(spark, str(tmp_path / "feed"), job.feed, files_per_batch=1)
    )
    assert rows(pairs_df, "upstream_id", "downstream_id") == [(0, 1), (2, 3), (4, 5)]


def make_lock_level_reading(
    reading_id: int, side: str, received_day: int | None, site_id: int | None = 1
) -> dict:
    """Build a lock level reading measured at noon on day 1 and received on `received_day`."""
    received_at = None if received_day is None else timestamp_at(received_day)
    return make_reading(
        timestamp_at(1, 12),
        1,
        f"{side}stream_level",
        site_id,
        reading_id=reading_id,
        received_at=received_at,
    )


def test_lock_level_batch_is_scanned_twice_with_or_without_late_readings(
    spark, tmp_path, rows_read
):
    job = LockLevelJoin(spark, str(tmp_path / "out"))
    batches = [
        [make_lock_level_reading(1, "up", 10)],
        [make_lock_level_reading(2, "down", 10)],
        [make_lock_level_reading(3, "down", 1)],
    ]
    assert rows_read(job, *batches) == [2, 2, 2]
    assert rows(job.result(), "upstream_id", "downstream_id") == [(1, 2)]
    assert rows(job.late_readings(), "reading_id") == [(3,)]


@pytest.mark.parametrize(("received", "late"), [(None, []), (1, [(6,)])])
def test_irregular_lock_levels_do_not_duplicate_pairs_or_move_watermark(
    spark, tmp_path, rows_read, quick_plans, received, late
):
    job = LockLevelJoin(spark, str(tmp_path / "out"))
    up = make_lock_level_reading(1, "up", 10)
    down = make_lock_level_reading(2, "down", 11)
    null_site_readings = [
        make_lock_level_reading(3, "up", 10, None),
        make_lock_level_reading(4, "down", 10, None),
    ]
    pre_watermark_batch = [
        up,
        up,
        make_lock_level_reading(5, "down", None),
        *null_site_readings,
    ]
    rows_read(
        job,
        pre_watermark_batch,
        [down, down],
        [
            down,
            make_lock_level_reading(6, "down", received),
            make_lock_level_reading(7, "up", 12),
        ],
    )
    assert rows(job.result(), "upstream_id", "downstream_id") == [(1, 2), (7, 2)]
    assert rows(job.late_readings(), "reading_id") == late
    assert rows(job.levels.read().filter("site_id = 1"), "reading_id") == [
        (1,),
        (2,),
        (5,),
        (7,),
    ]
    watermark_df = (
        job.clocks.read()
        .filter("site_id = 1")
        .select(from_micros("earliest"), from_micros("horizon"))
    )
    assert rows(watermark_df.toDF("earliest", "horizon")) == [
        (timestamp_at(11), timestamp_at(8))
    ]


def test_rain_totals_handle_out_of_order_revisions(
    spark, run_roughly, records, odd_dir
):
    job = run_roughly(
        SlidingRainTotals, split_into_thirds(shuffled(records("weather_hourly")))
    )
    totals_df = sliding_window_totals(
        with_sliding_windows(
            deduplicate_hours(read_table(spark, odd_dir, "weather_hourly"))
        )
    )
    assert_same_rows(job.result(), totals_df.filter("hours > 0"))


def test_window_is_removed_when_its_only_value_is_retracted(spark, tmp_path):
    job = SlidingRainTotals(spark, str(tmp_path / "out"))
    for fetch_hour, precip_by_hour in enumerate([{5: 9.0, 6: 0.5}, {5: None}]):
        hourly_records = [
            {"site_id": 1, "ts_local": timestamp_at(2, hour), "precipitation": mm}
            for hour, mm in precip_by_hour.items()
        ]
        write_stream_file(
            tmp_path / "feed",
            job.feed,
            [
                record | {"fetched_at": timestamp_at(3, fetch_hour)}
                for record in hourly_records
            ],
        )
        totals_df = job.catch_up(stream_table(spark, str(tmp_path / "feed"), job.feed))
    assert rows(totals_df) == [
        (1, timestamp_at(1, start_hour), 1, 0.5, 0.5) for start_hour in (12, 18, 24, 30)
    ]


def test_current_forecast_keeps_only_latest_issue(spark, run_roughly, records, odd_dir):
    forecast_df = run_roughly(
        CurrentForecast, split_into_thirds(shuffled(records("forecast_issues")))
    ).result()
    assert_same_rows(
        forecast_df,
        get_latest_forecast(read_table(spark, odd_dir, "forecast_issues")).select(
            forecast_df.columns
        ),
    )


def test_start_fails_when_output_exists_without_checkpoint(spark, tmp_path):
    job = CurrentForecast(spark, str(tmp_path))
    with job.store.commit():
        pass
    with pytest.raises(ValueError, match="no checkpoint"):
        job.start(stream_table(spark, str(tmp_path), job.feed))
