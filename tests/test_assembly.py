"""Tests for runs split across micro-batches, checked against a per-payload replay and the daily job."""

from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from random import Random

import pyarrow.parquet as pq
import pytest
from lidowatch.sources.tables import stream_table
from lidowatch.streaming.refresh import DailyRefresh
from tests.building import (
    timestamp_at,
    day,
    make_document,
    write_stream_file,
    make_level_payloads,
    with_sequential_ids,
    make_payload,
    make_run_payloads,
    make_series,
    make_site,
    write_tables,
)
from tests.comparing import rows

pytestmark = pytest.mark.usefixtures("quick_plans")

RUN = itemgetter("site_id", "issued_on")
LANDING = itemgetter("landed_at", "payload_id")


def count_pending_payloads(payloads: list[dict], has_series: bool) -> int:
    successful = [record for record in payloads if not record.get("error")]
    missing_count = len(
        {"weather", "forecast"} - {record["kind"] for record in successful}
    )
    level_payloads = [
        record for record in successful if record.get("prefix") == "level"
    ]
    catalogs = sorted(
        (record["payload_id"], record["body"])
        for record in level_payloads
        if record["kind"] == "catalog"
    )
    fulfilled_catalogs = [
        f'[["id"], ["{record["series_id"]}"]]'
        for record in level_payloads
        if record["kind"] == "gauge"
    ]
    return missing_count + (
        has_series and not (catalogs and catalogs[-1][1] in ["[]", *fulfilled_catalogs])
    )


def reference_run_release(run: list[dict], has_series: bool) -> tuple:
    deadline = run[0]["landed_at"] + timedelta(minutes=7)
    on_time = [record for record in run if record["landed_at"] <= deadline]
    for count, record in enumerate(on_time, 1):
        if not count_pending_payloads(run[:count], has_series):
            return "complete", record["landed_at"], count, len(run) - count, 0
    return (
        "timed_out",
        deadline,
        len(on_time),
        len(run) - len(on_time),
        count_pending_payloads(on_time, has_series),
    )


def generate_unordered_payloads(site_ids: range) -> list[dict]:
    """Generate payloads with shuffled ids, covering errors, duplicates, ties, series id changes and arrivals at the deadline."""
    random, records = Random(0), []
    for site_id in site_ids:
        catalog, gauge = make_level_payloads(site_id, day(31), 1)
        other_series = [
            catalog | {"body": '[["id"], ["8"]]'},
            gauge | {"series_id": "8"},
        ]
        irrelevant = [
            catalog | {"prefix": "weather"},
            gauge | {"prefix": None},
            make_payload("tides", {}, site_id),
        ]
        candidates = [
            *make_run_payloads(site_id, day(31), {}) * 2,
            catalog,
            gauge,
            catalog | {"body": "[]"},
            *other_series,
            *irrelevant,
        ]
        start_time = timestamp_at(31, 6) + timedelta(minutes=random.randrange(20))
        for payload in random.choices(candidates, k=random.randint(1, 20)):
            landed_at = start_time + timedelta(minutes=random.randrange(10))
            records.append(
                payload
                | {
                    "landed_at": landed_at,
                    "error": random.choice([None] * 7 + ["HTTP 500"]),
                }
            )
    return sorted(
        with_sequential_ids(random.sample(records, len(records)), "payload_id"),
        key=LANDING,
    )


def test_late_payload_completes_open_run_and_is_rejected_for_closed_run(
    spark, tmp_path
):
    run_dates = {1: day(29), 2: day(28)}
    data_dir = write_tables(
        tmp_path / "data",
        sites=list(map(make_site, run_dates)),
        series_config=list(map(make_series, run_dates)),
    )
    successful = [
        payload
        for site_id, issued_on in run_dates.items()
        for payload in make_run_payloads(site_id, issued_on, {issued_on: 4})
    ]
    failed = [
        payload | {"error": "HTTP 500"}
        for site_id in run_dates
        for payload in make_run_payloads(site_id, day(31), {})
    ]
    gauge_payloads = [
        payload
        for site_id, issued_on in run_dates.items()
        for payload in make_level_payloads(site_id, issued_on, 2.5)
    ]
    payloads = with_sequential_ids(
        [*successful, *failed, *gauge_payloads], "payload_id"
    )
    for batch in (payloads[: -len(gauge_payloads)], payloads[-len(gauge_payloads) :]):
        write_stream_file(tmp_path / "feed", "payloads", batch)

    job = DailyRefresh(spark, str(tmp_path / "out"), data_dir, open_days=2)
    daily_df = job.catch_up(
        stream_table(spark, str(tmp_path / "feed"), job.feed, files_per_batch=1)
    )
    assert rows(daily_df, "site_id", "precip_mm", "level_mean") == [
        (1, 4, 2.5),
        (2, 4, None),
    ]
    assert (
        rows(job.rejects().filter("reason = 'closed_run'"), "site_id", "issued_on")
        == [(2, day(28))] * 2
    )
    assert rows(job.late_payloads(), "kind") == [("catalog",), ("gauge",)]


def test_stream_picks_up_repaired_document_without_new_payloads(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", sites=[make_site(1)])
    job = DailyRefresh(spark, str(tmp_path / "out"), data_dir, documents_dir=data_dir)
    write_stream_file(
        tmp_path / "feed",
        job.feed,
        with_sequential_ids(make_run_payloads(1, day(31), {day(31): 4}), "payload_id"),
    )
    # The first document is deliberately truncated.
    for body, expected_precip in [
        ('{"daily": [', []),
        (make_document({29: 1, 30: 2}), [(1,), (2,), (4,)]),
    ]:
        (tmp_path / "data" / "1.json").write_text(body)
        assert (
            rows(
                job.catch_up(stream_table(spark, str(tmp_path / "feed"), job.feed)),
                "precip_mm",
            )
            == expected_precip
        )
