"""Tests for sample submission, import and export."""

import csv
import io
from pathlib import Path
from random import Random

from lidowatch.fields import SAMPLE_FIELDS
from lidowatch.operators import submissions as form
from lidowatch.plans.samples.files import (
    import_sample_files,
    list_recent_samples,
    save_sample_submissions,
)
from lidowatch.plans.samples.tables import export_samples_csv, upsert_samples
from lidowatch.sinks.store import Store
from lidowatch.sources.tables import read_table
from tests.building import SAMPLE_CSV_HEADER, day, with_sequential_ids, write_tables
from tests.comparing import assert_same_rows, rows


def make_sample_entry(seq: int, day_text: str | None, **fields) -> dict:
    return {"seq": seq, "site_id": 1, "day": day_text, **fields}


def generate_csv_edge_case_text(rng: Random, min_tokens: int) -> str:
    """Generate random text from tokens that CSV readers and writers often mishandle."""
    tokens = [*' ,"\\\n\r\t#é🦆', "\r\n", "NA", "null", "\N{BYTE ORDER MARK}"]
    return "".join(rng.choices(tokens, k=rng.randrange(min_tokens, 6)))


def read_csv_files(directory: Path) -> list[list[list[str]]]:
    files = []
    for path in directory.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return files


def test_save_upserts_by_date_and_leaves_other_files_unchanged(spark, tmp_path):
    note = 'sign reads "keep out",\r\nµg \\'
    unchanged_csv = "day\r\n2026-10-09\r\n\r\n"
    stored_csv = "any,header\n2026-10-03,b\n2026-10-02,old\n2026-10-03,a\n2026-10-02,older\n,undated\n"
    input_dir = write_tables(
        tmp_path / "data",
        sample_files=[
            {"site_id": 1, "content": stored_csv},
            {"site_id": 2, "content": unchanged_csv},
        ],
        submissions=[
            make_sample_entry(2, " 2026-10-02\t", notes=f" {note} "),
            make_sample_entry(1, "2026-10-02", focus_temp_c="12"),
            make_sample_entry(3, None, site_id=2),
            make_sample_entry(3, None, site_id=2),
            make_sample_entry(4, "2026-02-30"),
        ],
    )
    output_dir = f"{input_dir}/sample_files"
    saved_df = save_sample_submissions(spark, input_dir, output_dir)

    [[header, *lines]] = read_csv_files(Path(output_dir))
    assert header == SAMPLE_FIELDS
    assert [(line[0], line[1], line[15]) for line in lines] == [
        ("", "undated", ""),
        ("2026-10-02", "", note),
        ("2026-10-03", "b", ""),
        ("2026-10-03", "a", ""),
    ]
    assert [list(row[2:]) for row in rows(saved_df)] == lines
    rejects_df = spark.read.parquet(Store(spark, output_dir).latest().path("rejects"))
    assert rows(rejects_df, "seq", "reason") == [(3, "missing"), (4, "bad_date")]

    assert_same_rows(save_sample_submissions(spark, input_dir, output_dir), saved_df)
    files = dict(rows(read_table(spark, input_dir, "sample_files")))
    assert files[1].startswith(SAMPLE_CSV_HEADER) and files[2] == unchanged_csv


def test_later_saves_preserve_manual_edits(spark, tmp_path):
    source_file = tmp_path / "files" / "1.csv"
    output_dir = tmp_path / "out"
    source_file.parent.mkdir()
    entries = [
        make_sample_entry(5, "2026-10-02", focus_temp_c="form"),
        make_sample_entry(6, "2026-10-03", focus_temp_c="typo"),
    ]

    def save_and_collect() -> list[tuple]:
        input_dir = write_tables(
            tmp_path / "data",
            submissions=[*entries, make_sample_entry(7, "2026-10-01", site_id=2)],
        )
        saved_df = save_sample_submissions(
            spark, input_dir, str(output_dir), str(source_file.parent)
        ).filter("site_id = 1")
        return [
            (int(day_text[-2:]), value)
            for day_text, value in rows(saved_df, "day", "focus_temp_c")
        ]

    source_file.write_text("day\n2026-10-01,old\n2026-10-02,old\n2026-10-09,mistake\n")
    assert save_and_collect() == [(1, "old"), (2, "form"), (3, "typo"), (9, "mistake")]

    [saved_file] = output_dir.rglob("1.csv")
    saved_file.write_text(saved_file.read_text().replace("typo", "mended"))
    source_file.write_text("day\n2026-10-01,old\n2026-10-02,old\n2026-10-04,by hand\n")
    entries += [
        make_sample_entry(1, "2026-10-02", focus_temp_c="stale"),
        make_sample_entry(2, "2026-10-05", focus_temp_c="late"),
    ]
    assert save_and_collect() == [
        (1, "old"),
        (2, "form"),
        (3, "mended"),
        (4, "by hand"),
        (5, "late"),
    ]
    assert sorted(path.name for path in output_dir.rglob("*.csv")) == [
        "1.csv",
        "1.csv",
        "2.csv",
    ]

    paths_before = set(output_dir.rglob("*"))
    assert len(save_and_collect()) == 5 and set(output_dir.rglob("*")) == paths_before


def test_save_preserves_arbitrary_stored_cell_values(spark, tmp_path):
    rng = Random(1)
    stored_rows = [
        [generate_csv_edge_case_text(rng, 0) for _ in SAMPLE_FIELDS] for _ in range(300)
    ] + [[""] * len(SAMPLE_FIELDS)]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows([SAMPLE_FIELDS, *stored_rows])
    files = [{"site_id": 1, "content": csv_buffer.getvalue()}]
    input_dir = write_tables(
        tmp_path, sample_files=files, submissions=[make_sample_entry(1, "2026-10-01")]
    )
    expected = sorted(
        [*stored_rows, ["2026-10-01", *[""] * 15]], key=lambda cells: cells[0]
    )
    assert [
        list(row[2:]) for row in rows(save_sample_submissions(spark, input_dir))
    ] == expected


def test_upsert_ignores_stale_submission_in_later_run(spark, tmp_path):
    stored_samples = [
        {"site_id": 1, "day": day(1), "focus_ecoli": 5, "notes": "stored"}
    ]
    newer_dir = write_tables(
        tmp_path / "a",
        water_samples=stored_samples,
        submissions=[make_sample_entry(9, "2026-10-01", focus_ecoli="1e3")],
    )
    older_dir = write_tables(
        tmp_path / "b",
        water_samples=stored_samples,
        submissions=[make_sample_entry(8, "2026-10-01", notes="stale")],
    )
    for input_dir in (newer_dir, older_dir, newer_dir):
        merged_df = upsert_samples(spark, input_dir, str(tmp_path / "out"))
        assert rows(merged_df, "focus_ecoli", "notes", "seq") == [(1000, None, 9)]


def test_arbitrary_notes_round_trip_through_csv_export(spark, tmp_path):
    rng = Random(0)
    notes = [generate_csv_edge_case_text(rng, 1) for _ in range(2000)]
    samples = [
        {"site_id": index % 3, "day": day(index), "notes": note}
        for index, note in enumerate(notes)
    ]
    input_dir = write_tables(
        tmp_path / "data", water_samples=rng.sample(samples, len(samples))
    )

    exported_df = export_samples_csv(spark, input_dir, str(tmp_path / "out"))
    assert rows(exported_df, "day", "pos", "notes") == [
        (day(index), index // 3 + 1, n) for index, n in enumerate(notes)
    ]
    files = read_csv_files(tmp_path / "out")
    assert {",".join(lines[0]) for lines in files} == {f"site_id,{SAMPLE_CSV_HEADER}"}
    assert [
        note
        for _, note in sorted(
            (line[1], line[-1]) for lines in files for line in lines[1:]
        )
    ] == notes


def test_import_maps_columns_by_header_and_rejects_entire_invalid_file(spark, tmp_path):
    contents = [
        "notes,focus_ecoli,day,focus_ecoli,who\nNA,140.0,2026-10-01,9\n null ,2.5\n",
        "day\n2026-10-01\n2026-13-01\n",
        "Day\n2026-10-01\n",
        SAMPLE_CSV_HEADER,
        "",
    ]
    input_dir = write_tables(
        tmp_path / "data",
        sample_files=with_sequential_ids(
            [{"content": text} for text in contents], "site_id"
        ),
    )
    imported_df = import_sample_files(spark, input_dir, str(tmp_path))
    assert rows(
        imported_df, "site_id", "pos", "day", "focus_ecoli", "ref1_ecoli", "notes"
    ) == [
        (1, 1, day(1), 140, None, "NA"),
        (1, 2, None, None, None, " null "),
    ]
    assert rows(
        spark.read.parquet(Store(spark, str(tmp_path)).latest().path("rejects"))
    ) == [(2, "bad_day")]
    assert import_sample_files(
        spark, input_dir, samples_dir=str(tmp_path / "absent")
    ).isEmpty()


def test_recent_samples_lists_last_ten_rows_and_preserves_zero(spark, tmp_path):
    content = "\n".join(
        [SAMPLE_CSV_HEADER, *[f"row {number},9" for number in range(11)], "last,,0"]
    )
    recent_rows = rows(
        list_recent_samples(
            spark,
            write_tables(tmp_path, sample_files=[{"site_id": 1, "content": content}]),
        )
    )
    assert (len(recent_rows), recent_rows[0], recent_rows[-1][2]) == (
        10,
        (1, 1, "last", "—", "0", "—", ""),
        "row 2",
    )


def test_flags_values_that_violate_form_constraints(table):
    valid_fields = {
        "ref1_temp_c": "-12.50",
        "ref1_ecoli": "1e3",
        "microcystins_ug_l": "0.07",
        "notes": "2f",
    }
    entries = [
        make_sample_entry(
            1,
            "",
            focus_temp_c="18.55",
            focus_ecoli="1.00000000000000000001",
            cyano_observed="2",
            **valid_fields,
        ),
        make_sample_entry(
            2, "2026-10-01", focus_ecoli="<15", cyano_observed="1.0", **valid_fields
        ),
    ]
    assert rows(
        form.find_domain_violations(table("submissions", entries * 2)),
        "seq",
        "field",
        "problem",
    ) == [
        (1, "cyano_observed", "bad_flag"),
        (1, "day", "missing"),
        (1, "focus_ecoli", "off_step"),
        (1, "focus_temp_c", "off_step"),
        (2, "focus_ecoli", "not_number"),
    ]


def test_versions_of_heavily_edited_sample_are_numbered_consecutively_across_blocks(
    table,
):
    seqs = [number**3 for number in range(1, 301)]
    entries = [
        make_sample_entry(seq, "2026-10-01", notes="x" * (index // 2 % 2))
        for index, seq in enumerate(seqs)
    ]
    versions_df = form.build_version_history(
        table("submissions", entries[::-1] + entries[:50])
    )
    assert rows(
        versions_df, "version", "replaced_by", "changed_fields", "erased_fields"
    ) == [
        (
            index + 1,
            next_seq,
            "notes" if index and index % 2 == 0 else "",
            int(index > 0 and index % 4 == 0),
        )
        for index, next_seq in enumerate([*seqs[1:], None])
    ]
