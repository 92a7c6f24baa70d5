"""Tests for importing Dutch-language files and restoring corrupt documents. The corrupt inputs are synthetic."""

import json
import re

import pyarrow.parquet as pq
import pytest

from lidowatch.fields import SAMPLE_VALUES, STORED_MEASURES
from lidowatch.operators.salvage import recover_entries
from lidowatch.plans.history.jobs import import_dutch_documents
from lidowatch.plans.refresh.jobs import daily_refresh, restore_damaged_documents
from lidowatch.sinks.store import Store
from lidowatch.sql_files import load_sql
from lidowatch.vocabulary import DUTCH
from tests.building import (
    day,
    make_forecast_response,
    with_sequential_ids,
    make_payload,
    make_site,
    make_weather_response,
    write_tables,
)
from tests.comparing import assert_same_rows, rows, run_sql

FIRST_ENTRY_JSON = '{ "day": "2026-10-01", "precip_mm": 1.50, "notes": "}]\\"é" }'
SECOND_ENTRY_JSON = '{"day":"2026-10-02","more":{"daily":[{"day":"2026-10-09"}]}}'


def test_recovers_complete_entries_from_document_truncated_at_any_offset():
    nested = '{"daily": [{"day": "2026-10-08"}]}'
    body = f'{{"site": {nested},\n "daily": [\n{FIRST_ENTRY_JSON} ,{SECOND_ENTRY_JSON}\n], "samples": [{FIRST_ENTRY_JSON}]}}'
    for length in range(len(body) + 1):
        assert recover_entries(body[:length]) == [
            entry
            for entry in (FIRST_ENTRY_JSON, SECOND_ENTRY_JSON)
            if entry in body[:length]
        ]


@pytest.mark.parametrize(
    ("between", "survives"),
    [
        (
            ',null,5,"2026-10-03",[],{},{"day":20261003},{"day":"20261003"},{"day":"2026-02-30"},',
            True,
        ),
        (',{"day":"2026-10-03","precip_mm":NaN},', False),
        (",,", False),
        (" ", False),
        ('],"samples":[', False),
    ],
)
def test_recovery_skips_invalid_entries_and_stops_at_syntax_error(between, survives):
    assert (
        recover_entries(f'{{"daily":[{FIRST_ENTRY_JSON}{between}{SECOND_ENTRY_JSON}]}}')
        == [FIRST_ENTRY_JSON, SECOND_ENTRY_JSON][: 1 + survives]
    )


def test_restored_site_is_republished_with_missed_days_backfilled(spark, tmp_path):
    bodies = [
        f'{{"daily": [{SECOND_ENTRY_JSON}, {FIRST_ENTRY_JSON}, {FIRST_ENTRY_JSON}, {{"day": "2026-10-0',
        '{\r\n"daily": null}',
        "[]",
    ]
    run_payloads = [
        make_payload("weather", make_weather_response([day(31)])),
        make_payload("forecast", make_forecast_response([])),
    ]
    input_dir = write_tables(
        tmp_path,
        sites=[make_site(1)],
        site_documents=with_sequential_ids(
            [{"body": body} for body in bodies], "site_id"
        ),
        payloads=with_sequential_ids(run_payloads, "payload_id"),
    )
    output_dir = f"{input_dir}/site_documents"
    assert daily_refresh(spark, input_dir, output_dir).isEmpty()

    restored_rows = rows(restore_damaged_documents(spark, input_dir, output_dir))
    assert restored_rows == [
        (
            1,
            "repaired",
            3,
            2,
            day(1),
            day(2),
            f'{{"daily":[{SECOND_ENTRY_JSON},{FIRST_ENTRY_JSON},{FIRST_ENTRY_JSON}]}}',
        ),
        (2, "intact", 0, 0, None, None, bodies[1]),
        (3, "emptied", 0, 0, None, None, '{"daily":[]}'),
    ]
    quarantined_df = spark.read.parquet(
        Store(spark, output_dir).latest().path("damaged")
    )
    assert rows(quarantined_df) == [(1, bodies[0], "not_json"), (3, "[]", "bad_shape")]
    assert rows(restore_damaged_documents(spark, input_dir, output_dir)) == [
        (row[0], "intact", *row[2:]) for row in restored_rows
    ]
    assert rows(daily_refresh(spark, input_dir, output_dir), "day", "precip_mm") == [
        (day(1), 1.5),
        (day(2), None),
        (day(31), 0),
    ]


def test_dutch_import_matches_english_import(spark, odd_dir, tmp_path):
    def translate_to_dutch(table_name: str, column: str) -> list[dict]:
        records = pq.read_table(f"{odd_dir}/{table_name}.parquet").to_pylist()
        return [
            record
            | {column: re.sub(r"\w+", lambda match: DUTCH[match[0]], record[column])}
            for record in records
        ]

    documents = translate_to_dutch("site_documents", "body")
    files = translate_to_dutch("sample_files", "content")
    input_dir = write_tables(
        tmp_path, dutch_documents=documents, dutch_sample_files=files
    )
    imported_df = import_dutch_documents(spark, input_dir)
    history_df = imported_df.filter("origin = 'document'").select(
        "site_id", "day", *STORED_MEASURES
    )
    assert_same_rows(history_df, run_sql(load_sql("import_published_history"), odd_dir))
    samples_df = imported_df.filter("origin = 'file'").select(
        "site_id", "pos", "day", *SAMPLE_VALUES
    )
    assert_same_rows(samples_df, run_sql(load_sql("import_sample_files"), odd_dir))


def test_dutch_import_ignores_english_fields_and_rejects_each_origin_independently(
    spark, tmp_path
):
    daily_entries = [
        {"datum": "2026-10-02", "precip_mm": 9, "ss_ecoli": 9},
        {"datum": "2026-10-01", "neerslag_mm": 1},
    ]
    bodies = [
        {"data": [*daily_entries, {"datum": "2026-10-02", "neerslag_mm": 9}]},
        {"data": [{"day": "2026-10-01"}]},
    ]
    contents = ["datum\ngisteren\n", "datum,focus_ecoli,notities\n,9,ss_ecoli\n"]
    input_dir = write_tables(
        tmp_path / "data",
        dutch_documents=with_sequential_ids(
            [{"body": json.dumps(body)} for body in bodies], "site_id"
        ),
        dutch_sample_files=with_sequential_ids(
            [{"content": content} for content in contents], "site_id"
        ),
    )
    imported_df = import_dutch_documents(spark, input_dir, str(tmp_path))
    assert rows(
        imported_df,
        "site_id",
        "origin",
        "pos",
        "day",
        "precip_mm",
        "focus_ecoli",
        "notes",
    ) == [
        (1, "document", 1, day(1), 1, None, None),
        (1, "document", 2, day(2), None, None, None),
        (2, "file", 1, None, None, None, "ss_ecoli"),
    ]
    rejects_df = spark.read.parquet(
        Store(spark, str(tmp_path)).latest().path("rejects")
    )
    assert rows(rejects_df) == [(1, "file", "bad_day"), (2, "document", "bad_day")]
