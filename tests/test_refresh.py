"""Tests for the daily refresh job and the documents it publishes. The corrupt documents are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lidowatch.fields import SAMPLE_FIELDS
from lidowatch.plans.history.jobs import import_published_history
from lidowatch.plans.refresh.jobs import (
    daily_refresh,
    publish_dutch_documents,
    publish_site_documents,
    run_summary,
)
from lidowatch.plans.steps.publishing import nest_records, records_to_json
from lidowatch.session import temporary_settings
from lidowatch.sinks import maintained
from lidowatch.sinks.store import Store
from lidowatch.sources.tables import _SPLIT_BYTES, read_table
from lidowatch.sql_files import load_sql
from lidowatch.vocabulary import DUTCH
from tests.building import (
    make_arrow_table,
    timestamp_at,
    day,
    with_sequential_ids,
    make_payload,
    make_run_payloads,
    make_site,
    write_tables,
)
from tests.comparing import rows, run_sql

TRUNCATED_DOCUMENT = '{\n  "daily": [\n    {"day": "2026-10-0'
UNCHANGED_DOCUMENT = '{\r\n  "daily": []\r\n}\r\n'


def read_published_documents(spark, output_dir) -> dict[int, str]:
    return dict(rows(read_table(spark, str(Path(output_dir).parent), "site_documents")))


@pytest.fixture(scope="module")
def four_sites(tmp_path_factory):
    """Write inputs where site 1 is valid, 2 has a truncated document, 3 an invalid sample date and 4 no forecast."""
    stored_document = {
        "daily": [
            {"day": "2026-10-27", "precip_mm": 1, "focus_ecoli": 5},
            {"day": "2026-10-29"},
        ]
    }
    payloads = [
        *make_run_payloads(1, day(30), {day(29): 9, day(30): 2.5}),
        *make_run_payloads(1, day(31), {day(30): 9, day(31): 4}),
        *make_run_payloads(2, day(31), {day(31): 1}),
        *make_run_payloads(3, day(31), {day(31): 1}),
        make_payload("forecast", None, 4, error="read timed out"),
    ]
    documents = {
        1: json.dumps(stored_document, indent=2),
        2: TRUNCATED_DOCUMENT,
        4: UNCHANGED_DOCUMENT,
    }
    files = {
        1: "focus_ecoli,day\n7,2026-10-30\n8,2026-10-30\n1,2024-01-01\n2,\n",
        3: "day\n30/10/2026\n",
    }
    return write_tables(
        tmp_path_factory.mktemp("four-sites"),
        sites=[make_site(site_id) for site_id in (1, 2, 3, 4)],
        payloads=with_sequential_ids(payloads, "payload_id"),
        site_documents=[
            {"site_id": site_id, "body": body} for site_id, body in documents.items()
        ],
        sample_files=[
            {"site_id": site_id, "content": content}
            for site_id, content in files.items()
        ],
    )


@pytest.fixture(scope="module")
def output(spark, four_sites, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published") / "site_documents")
    daily_refresh(spark, four_sites, output_dir)
    return output_dir


def test_refresh_preserves_stored_days_and_replaces_samples(spark, output):
    document = json.loads(read_published_documents(spark, output)[1])
    assert [
        (e["day"], e["precip_mm"], e["precip_72h_mm"], e["focus_ecoli"])
        for e in document["daily"]
    ] == [
        ("2026-10-27", 1, 1, None),
        ("2026-10-29", None, 1, None),
        ("2026-10-30", 2.5, 3.5, 8),
        ("2026-10-31", 4, 6.5, None),
    ]
    assert [sample["focus_ecoli"] for sample in document["samples"]] == [1, 7, 8]
    assert [list(sample) for sample in document["samples"]] == [SAMPLE_FIELDS] * 3
    assert [entry["day"] for entry in document["forecast"]] == ["2026-10-31"]
    assert (document["generated_on"], document["site"]) == (
        "2026-10-31",
        {"name": "Lido 1", "lat": 51, "lon": 4},
    )


def test_refresh_leaves_rejected_sites_unchanged_and_records_reasons(
    spark, four_sites, output
):
    documents = read_published_documents(spark, output)
    assert (documents[2], documents.get(3), documents[4]) == (
        TRUNCATED_DOCUMENT,
        None,
        UNCHANGED_DOCUMENT,
    )
    rejects_df = spark.read.parquet(Store(spark, output).latest().path("rejects"))
    assert rows(rejects_df, "site_id", "input", "reason") == [
        (2, "document", "not_json"),
        (3, "sample_file", "bad_day"),
        (4, "payload", "failed"),
    ]
    assert rows(run_summary(spark, four_sites)) == [
        (1, "published", 2, 2, 4, 2, 4),
        (2, "bad_document", 1, 0, 0, 0, 0),
        (3, "bad_samples", 1, 0, 0, 0, 0),
        (4, "no_good_run", 0, 0, 0, 0, 0),
    ]


def test_refresh_is_atomic_and_idempotent(spark, four_sites, output, monkeypatch):
    def fail_after_partial_write(self, documents_df, path):
        documents_df.select(F.lit("half a document")).write.text(path)
        raise InterruptedError

    documents_before = read_published_documents(spark, output)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintained._DocumentTable, "_save", fail_after_partial_write)
        daily_refresh(spark, four_sites, output)
    assert read_published_documents(spark, output) == documents_before

    daily_refresh(spark, four_sites, output)
    assert Store(spark, output).latest().number == 1
    assert read_published_documents(spark, output) == documents_before


def test_refresh_reads_dutch_files_from_directories_and_publishes_in_dutch(
    spark, tmp_path
):
    payloads = with_sequential_ids(
        make_run_payloads(1, day(31), {day(31): 4}), "payload_id"
    )
    input_dir = write_tables(tmp_path / "data", sites=[make_site(1)], payloads=payloads)
    files_dir = tmp_path / "files"
    output_dir = str(tmp_path / "site_documents")
    files_dir.mkdir()
    (files_dir / "1.json").write_text(
        json.dumps({"data": [{"datum": "2026-10-30", "neerslag_mm": 1.5}]}, indent=2)
    )
    (files_dir / "1.csv").write_text(
        "datum,ss_ecoli,notities\n2026-10-31,120,één eend\n", encoding="utf-8"
    )
    (files_dir / "template.csv").write_text("datum\nnot a day\n")

    daily_df = daily_refresh(
        spark,
        input_dir,
        output_dir,
        documents_dir=str(files_dir),
        samples_dir=str(files_dir),
        words=DUTCH,
    )
    assert rows(daily_df, "day", "precip_48h_mm", "focus_ecoli") == [
        (day(30), 1.5, None),
        (day(31), 5.5, 120),
    ]
    body = read_published_documents(spark, output_dir)[1]
    assert '"notities":"één eend"' in body
    assert list(json.loads(body)) == [
        "site_id",
        "gegenereerd_op",
        "locatie",
        "data",
        "metingen",
        "voorspelling",
    ]


def test_malformed_documents_are_rejected_with_a_reason(spark, tmp_path):
    expected_reasons = {
        "{}": None,
        '{"daily": null, "samples": 3}': None,
        TRUNCATED_DOCUMENT: "not_json",
        "{} {}": "not_json",
        '{}],"x":[': "not_json",
        json.dumps({"daily": ['{"day": "2026-10-01"}']}): "bad_shape",
        "[]": "bad_shape",
        '{"daily": {}}': "bad_shape",
        '{"daily": [{"day": "2026-10-01"}, null]}': "bad_shape",
        '{"daily": [{"day": "2026-10-01"}, {"day": 20261002}]}': "bad_day",
    }
    documents = with_sequential_ids(
        [{"body": body} for body in expected_reasons], "site_id"
    )
    history_df = import_published_history(
        spark, write_tables(tmp_path / "data", site_documents=documents), str(tmp_path)
    )
    assert history_df.isEmpty()
    reason_by_site = dict(
        rows(spark.read.parquet(Store(spark, str(tmp_path)).latest().path("rejects")))
    )
    assert {
        document["body"]: reason_by_site.get(document["site_id"])
        for document in documents
    } == expected_reasons


def test_invalid_measure_becomes_null_without_affecting_other_fields(spark, tmp_path):
    invalid_values = [
        '{"a": 1, "a": 2}',
        "1e999",
        "-1e999",
        '"1.5"',
        '"NaN"',
        '""',
        "true",
        "[1, {}]",
    ]
    bodies = [
        f'{{"daily": [{{"precip_mm": {value}, "day": "2026-10-01", "rain_mm": 0.1}}]}}'
        for value in invalid_values
    ]
    input_dir = write_tables(
        tmp_path,
        site_documents=with_sequential_ids(
            [{"body": body} for body in bodies], "site_id"
        ),
    )
    assert rows(import_published_history(spark, input_dir), "precip_mm", "rain_mm") == [
        (None, 0.1)
    ] * len(invalid_values)


def query_records_by_site(sql: str, input_dir: str) -> dict[int, list[dict]]:
    records_by_site = {}
    for record in run_sql(f"SELECT * FROM ({sql}) ORDER BY day", input_dir).to_pylist():
        records_by_site.setdefault(record.pop("site_id"), []).append(
            record | {"day": str(record["day"])}
        )
    return records_by_site


def test_published_documents_match_stored_tables(spark, any_dir):
    daily = query_records_by_site(load_sql("combined_daily_table"), any_dir)
    samples = query_records_by_site("FROM water_samples", any_dir)
    forecast = query_records_by_site(load_sql("published_forecast"), any_dir)
    published = {
        row.site_id: row for row in publish_site_documents(spark, any_dir).collect()
    }
    for site in run_sql(
        "SELECT site_id, name, lat, lon FROM sites", any_dir
    ).to_pylist():
        row = published.pop(site.pop("site_id"))
        sections = [
            records_by_site.get(row.site_id, [])
            for records_by_site in (daily, samples, forecast)
        ]
        envelope = {"site_id": row.site_id, "generated_on": "2026-10-31", "site": site}
        assert json.loads(row.document) == envelope | dict(
            zip(["daily", "samples", "forecast"], sections)
        )
        assert [row.daily_count, row.sample_count, row.forecast_count] == [
            len(entries) for entries in sections
        ]
        days = [entry["day"] for entry in sections[0]] or ["None"]
        assert (row.name, str(row.first_day), str(row.last_day)) == (
            site["name"],
            days[0],
            days[-1],
        )
        assert "\\u" not in row.document
    assert not published


def test_samples_round_trip_through_json(spark, odd_dir):
    samples = query_records_by_site("FROM water_samples", odd_dir)
    assert {
        row.site_id: json.loads(row.samples)
        for row in nest_records(spark, odd_dir).collect()
    } == samples
    records = [
        json.loads(record) for _, _, record in rows(records_to_json(spark, odd_dir))
    ]
    assert records == [
        sample for site_id in sorted(samples) for sample in samples[site_id]
    ]


def test_nan_is_serialized_as_null_and_strings_are_unchanged(spark, tmp_path):
    sample = {
        "site_id": 1,
        "day": day(1),
        "focus_temp_c": float("nan"),
        "notes": "probe: NaN",
    }
    record = json.loads(
        records_to_json(spark, write_tables(tmp_path, water_samples=[sample]))
        .first()
        .record
    )
    assert (record["focus_temp_c"], record["notes"]) == (None, "probe: NaN")


def test_reading_large_tables_in_small_splits_produces_identical_documents(
    spark, quick_plans, tmp_path, monkeypatch
):
    site_days = [
        {"site_id": site_id, "day": day(day_number)}
        for site_id in range(40)
        for day_number in range(1, 21)
    ]
    stored_tables = {
        "site_history": [row | {"precip_mm": row["site_id"]} for row in site_days],
        "water_samples": [row | {"focus_ecoli": row["day"].day} for row in site_days],
        "forecast_issues": [
            row | {"issued_at": timestamp_at(row["day"].day // 2)} for row in site_days
        ],
    }
    input_dir = write_tables(tmp_path, sites=list(map(make_site, range(40))))
    for name, records in stored_tables.items():
        pq.write_table(
            make_arrow_table(name, records),
            tmp_path / f"{name}.parquet",
            row_group_size=50,
        )
    split_bytes = (
        min((tmp_path / f"{name}.parquet").stat().st_size for name in stored_tables)
        // 8
    )

    def publish_and_collect(subdir: str) -> tuple[list[tuple], list[tuple]]:
        daily_rows = rows(
            publish_dutch_documents(spark, input_dir, str(tmp_path / subdir))
        )
        return daily_rows, rows(
            maintained.document_table(Store(spark, str(tmp_path / subdir))).read()
        )

    with temporary_settings(
        spark,
        {"spark.sql.files.openCostInBytes": 1, "spark.sql.files.minPartitionNum": 1},
    ):
        baseline = publish_and_collect("whole")
        for name in _SPLIT_BYTES:
            monkeypatch.setitem(_SPLIT_BYTES, name, split_bytes)
        assert [
            name
            for name in stored_tables
            if read_table(spark, input_dir, name).rdd.getNumPartitions() < 8
        ] == []
        assert publish_and_collect("split") == baseline and list(
            map(len, baseline)
        ) == [800, 40]


@pytest.mark.parametrize("name", ["site_history", "water_samples"])
def test_missing_table_with_custom_split_size_reads_as_empty(spark, tmp_path, name):
    assert read_table(spark, str(tmp_path), name).isEmpty()
