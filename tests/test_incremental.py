"""Tests that an incremental daily run matches a full refresh and processes only new data. Corrupt files are synthetic."""

import json

import pytest
from lidowatch.plans.refresh.jobs import (
    daily_refresh,
    publish_site_documents,
    restore_damaged_documents,
)
from lidowatch.sinks.store import Store
from lidowatch.sources.tables import read_table
from tests.building import (
    day,
    make_document,
    make_level_payloads,
    with_sequential_ids,
    make_run_payloads,
    make_series,
    make_site,
    write_tables,
)
from tests.comparing import rows

pytestmark = pytest.mark.usefixtures("quick_plans")

TRUNCATED_DOCUMENT = '{"daily": [{"day": "2026-10-27", "precip_mm": 7}, {"day": "2026-1'


def to_document_records(documents: dict[int, str]) -> list[dict]:
    return [{"site_id": site_id, "body": body} for site_id, body in documents.items()]


def test_days_for_quarantined_site_are_deferred_until_repair(spark, tmp_path):
    def run_refresh(documents: dict[int, str], sample_csv: str):
        sample_files = [{"site_id": 1, "content": sample_csv}]
        tables = {
            "payloads": with_sequential_ids(payloads, "payload_id"),
            "site_documents": to_document_records(documents | {2: TRUNCATED_DOCUMENT}),
        }
        write_tables(
            tmp_path,
            sites=[make_site(1), make_site(2)],
            series_config=[make_series(1)],
            sample_files=sample_files,
            **tables,
        )
        return rows(
            daily_refresh(spark, str(tmp_path), output_dir),
            "site_id",
            "day",
            "level_mean",
        )

    output_dir, payloads = str(tmp_path / "out"), [
        *make_run_payloads(1, day(31), {day(31): 1}),
        *make_run_payloads(2, day(31), {day(31): 1}),
    ]
    assert run_refresh({}, "day") == [(1, day(31), None)]
    payloads += make_level_payloads(1, day(31), 2.5)
    assert run_refresh({1: make_document({30: 1})}, "day\nspoiled") == []
    rejects_df = spark.read.parquet(Store(spark, output_dir).latest().path("rejects"))
    assert rows(rejects_df, "site_id", "input") == [(1, "sample_file"), (2, "document")]
    restore_damaged_documents(spark, str(tmp_path), output_dir)
    assert run_refresh({}, "day") == [
        (1, day(30), None),
        (1, day(31), 2.5),
        (2, day(27), None),
        (2, day(31), None),
    ]


def test_daily_refresh_extends_documents_published_by_another_job(spark, tmp_path):
    history = [{"site_id": 1, "day": day(30)}]
    payloads = with_sequential_ids(
        make_run_payloads(1, day(31), {day(31): 1}), "payload_id"
    )
    data_dir = write_tables(
        tmp_path, sites=[make_site(1)], site_history=history, payloads=payloads
    )
    publish_site_documents(spark, data_dir, f"{data_dir}/site_documents")
    assert rows(
        daily_refresh(spark, data_dir, f"{data_dir}/site_documents"), "day"
    ) == [(day(30),), (day(31),)]
