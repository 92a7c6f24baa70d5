"""Tests for commits, keyed tables and working directories."""

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import CALL_COMMAND_NAME

from lidowatch.plans.steps.publishing import sink_samples_csv, sink_site_documents
from lidowatch.session import temporary_settings
from lidowatch.sinks import store as store_module
from lidowatch.sinks.folders import exists, list_names
from lidowatch.sinks.keyed_table import PARTITION_BY_SITE, SITE_BUCKETS_CONF, KeyedTable
from lidowatch.sinks.maintained import document_table, mark_republished
from lidowatch.sinks.store import Store
from lidowatch.sinks.workspace import (
    materialize,
    run_concurrently,
    scratch_tables,
    get_shared_folder,
)
from lidowatch.sources.tables import read_table
from tests.building import SAMPLE_CSV_HEADER, day, make_site, write_tables
from tests.comparing import rows


def test_read_returns_latest_snapshot_plus_committed_appends(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    initial_df = spark.range(1)

    def read_numbers() -> list[int]:
        return [number for (number,) in rows(store.read("numbers", initial_df))]

    assert read_numbers() == [0]
    with store.commit() as commit:
        spark.range(1, 2).write.parquet(commit.additions("numbers"))
    with pytest.raises(InterruptedError), store.commit() as commit:
        spark.range(2, 3).write.parquet(commit.path("numbers"))
        raise InterruptedError
    assert read_numbers() == [0, 1]

    with store.commit() as commit:
        spark.range(3, 4).write.parquet(commit.path("numbers"))
    with store.commit() as commit:
        spark.range(4, 5).write.parquet(commit.additions("numbers"))
    assert read_numbers() == [3, 4]
    assert [commit.number for commit in store.commits()] == [0, 1, 2]


def test_keyed_table_skips_commits_before_last_compaction(spark, tmp_path):
    def make_df(values: str):
        return spark.sql(f"values {values}").toDF("key", "version")

    store = Store(spark, str(tmp_path))
    table = KeyedTable(
        store,
        "t",
        make_df("(1, 0), (9, 0)"),
        ["key"],
        ["version"],
        part="0",
        compact_every=3,
    )
    for updates in ["(1, 5)", "(1, 4), (2, 1)", "(3, 1)", "(2, 2)"]:
        with store.commit() as commit:
            table.update(make_df(updates), commit)
    assert dict(rows(table.read())) == {1: 5, 2: 2, 3: 1, 9: 0}
    assert {Path(file).parts[-4][:8] for file in table.read().inputFiles()} == {
        "00000002",
        "00000003",
    }
    assert rows(table.lookup(make_df("(2, 0), (7, 0)").select("key"))) == [(2, 2)]
    assert dict(rows(replace(table, initial=make_df("(1, 1), (8, 1)")).read())) == {
        1: 5,
        2: 2,
        3: 1,
        8: 1,
    }


def test_keyed_table_keeps_initial_bucket_count(spark, tmp_path):
    sites_df = spark.range(50).toDF("site_id")
    store = Store(spark, str(tmp_path))
    table = KeyedTable(store, "t", "site_id bigint", ["site_id"])
    for num_buckets in (3, 5):
        with temporary_settings(
            spark, {SITE_BUCKETS_CONF: num_buckets}
        ), store.commit() as commit:
            table.update(sites_df, commit)
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "part=0",
        "part=1",
        "part=2",
    }
    assert rows(table.lookup(sites_df.filter("site_id > 47"))) == [(48,), (49,)]


def test_lookup_prunes_partitions(spark, tmp_path):
    sites_df = spark.range(200).toDF("site_id")
    store = Store(spark, str(tmp_path))
    table = KeyedTable(
        store, "t", sites_df.limit(0), ["site_id"], part=PARTITION_BY_SITE
    )
    for updates_df in (sites_df, sites_df.limit(0), sites_df.filter("site_id < 100")):
        with store.commit() as commit:
            table.update(updates_df, commit)
    matched_df = table.lookup(sites_df.filter("site_id = 7"))
    assert rows(matched_df) == [(7,)] and table.read().count() == 200
    assert [
        len({Path(file).parent.name for file in df.inputFiles()})
        for df in (matched_df, table.read())
    ] == [1, 16]


def test_resolves_table_paths_across_commits_with_one_listing(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    list_calls = []
    for name in ("numbers", "other", "numbers"):
        with store.commit() as commit:
            Path(commit.additions(name)).mkdir(parents=True)
    monkeypatch.setattr(
        store_module,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    assert len(store.paths("numbers")[1]) == 2 and len(list_calls) == 1


def test_list_names_preserves_special_characters_and_avoids_per_entry_jvm_calls(
    spark, tmp_path, monkeypatch
):
    assert (
        list_names(spark, str(tmp_path))
        == list_names(spark, str(tmp_path / "absent"))
        == []
    )
    names = [*map(str, range(500)), "a, b", "day=2026-10-31+t", "é%20 #?", "two\nlines"]
    for name in names:
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: commands.append(args) or send(*args, **kwargs),
    )
    assert sorted(list_names(spark, str(tmp_path))) == sorted(names)
    assert (
        0 < sum(command.startswith(CALL_COMMAND_NAME) for command, *_ in commands) < 20
    )


def test_commit_lists_commit_log_twice_regardless_of_table_count(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    sites_df = spark.range(1).toDF("site_id")
    listed_paths = []
    tables = [
        KeyedTable(store, name, "site_id bigint", ["site_id"])
        for name in ("one", "other")
    ]
    monkeypatch.setattr(
        store_module,
        "list_names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    for expected_rows in ([], [(0,)]):
        listed_paths.clear()
        with store.commit() as commit:
            for table in tables:
                table.update(sites_df, commit)
                assert rows(table.lookup(sites_df)) == expected_rows
        assert listed_paths.count(f"{tmp_path}/_commits") == 2


def test_commit_fails_when_concurrent_writer_commits_first(spark, tmp_path):
    slow_store = Store(spark, str(tmp_path))
    quick_store = Store(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="another run"
    ), slow_store.commit() as stale_commit:
        stale_commit.notes["writer"] = "slow"
        with quick_store.commit() as commit:
            commit.notes["writer"] = "quick"
    assert len(slow_store.commits()) == 1 and slow_store.notes() == {"writer": "quick"}


def test_compaction_preserves_unchanged_documents_byte_for_byte(spark, table, tmp_path):
    # Synthetic, deliberately malformed JSON.
    unchanged_body = ' {\r\n"cut off'
    data_dir = write_tables(
        tmp_path,
        site_documents=[
            {"site_id": site_id, "body": unchanged_body} for site_id in (1, 2)
        ],
    )
    store = Store(spark, f"{data_dir}/site_documents")
    documents = replace(
        document_table(store, read_table(spark, data_dir, "site_documents")),
        compact_every=2,
    )
    with store.commit() as commit:
        documents.replace(documents.read(), commit)
    for edition in (1, 2, 3):
        body = f'{{"site_id":1,"edition":{edition}}}'
        with store.commit() as commit:
            documents.update(
                mark_republished(
                    table("site_documents", [{"site_id": 1, "body": body}])
                ),
                commit,
            )
        assert rows(read_table(spark, data_dir, "site_documents")) == [
            (1, body),
            (2, unchanged_body),
        ]


def test_sinks_write_one_file_per_site_named_by_site_id(spark, tmp_path):
    samples = [
        {"site_id": -1, "day": day(2), "notes": 'é, "x"'},
        {"site_id": -1, "day": day(1), "focus_ecoli": 0},
    ]
    data_dir = write_tables(
        tmp_path / "data", sites=[make_site(-1), make_site(300)], water_samples=samples
    )
    sink_samples_csv(spark, data_dir, str(tmp_path / "csv"))
    sink_site_documents(spark, data_dir, str(tmp_path / "json"))

    def read_output_files(folder: Path) -> dict[str, str]:
        lines = [
            line
            for part in folder.glob("manifest/*/*.json")
            for line in part.read_text().splitlines()
        ]
        return {
            entry["path"]: (folder / entry["path"]).read_text(encoding="utf-8")
            for entry in map(json.loads, lines)
        }

    expected_lines = [
        SAMPLE_CSV_HEADER,
        "2026-10-01,,0" + "," * 13,
        "2026-10-02" + "," * 15 + '"é, ""x"""',
        "",
    ]
    assert read_output_files(tmp_path / "csv") == {
        "files/00000000/255/-1.csv": "\n".join(expected_lines)
    }
    documents = read_output_files(tmp_path / "json")
    assert (
        '"focus_ecoli":null' in documents["files/00000000/255/-1.json"]
        and len(documents) == 2
    )
    assert (
        json.loads(documents["files/00000000/44/300.json"]).items()
        >= {"daily": [], "samples": []}.items()
    )


def test_cleanup_removes_only_scratch_tables(spark):
    materialized_df = materialize(spark.range(3), "kept")
    with scratch_tables(spark) as stage:
        files = stage(spark.range(3)).inputFiles()
        assert all(exists(spark, path) for path in files)
    assert files and not any(exists(spark, path) for path in files)
    assert materialized_df.count() == 3


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/own/disk"}, sparkContext=context
            )
        )
    shared_folder = get_shared_folder(
        SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "hdfs:/sql"}, sparkContext=context
        )
    )
    assert shared_folder.startswith("hdfs:/sql/")
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_read_by_edition_skips_earlier_commits_even_after_compaction(
    spark, table, tmp_path
):
    store, current_editions = Store(spark, str(tmp_path)), {}
    documents = replace(document_table(store), part="0", compact_every=3)

    def read_documents(*site_ids: int):
        editions = [(site_id, current_editions[site_id]) for site_id in site_ids]
        return documents.of_editions(
            spark.createDataFrame(editions, "site_id bigint, edition int")
        )

    for site_ids in ([1, 2, 3], [1, 2], [1], [2]):
        with store.commit() as commit:
            updates = [
                {"site_id": n, "body": f'{{"site_id":{n},"edition":{commit.number}}}'}
                for n in site_ids
            ]
            documents.update(mark_republished(table("site_documents", updates)), commit)
        current_editions |= dict.fromkeys(site_ids, commit.number)
        assert [
            (n, json.loads(body)["edition"])
            for n, body, _ in rows(read_documents(1, 2, 3))
        ] == list(current_editions.items())
    assert (
        all(commit.folder in path for path in read_documents(2).inputFiles())
        and read_documents().isEmpty()
    )
