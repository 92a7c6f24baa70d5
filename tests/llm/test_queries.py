"""Test the corpus queries against their reference SQL, and the pipeline on synthetic data."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lidowatch.llm import corpus, queries
from lidowatch.llm.urls import BLOCK, UrlRule
from lidowatch.sinks.workspace import materialize
from lidowatch.sql_files import load_sql, sql_paths
from tests.comparing import assert_same_rows, data_dir, rows
from tests.llm.building import make_dataframe, generate_text, add_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize("name", sorted(vars(queries).keys() & sql_paths().keys()))
def test_query_matches_reference_sql(spark, name):
    input_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            getattr(queries, name)(spark, input_dir),
            connection.sql(load_sql(name)).to_arrow_table(),
        )


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic dataset of 100 labelled documents (every fourth one toxic) and one benchmark item."""
    rng = Random(0)
    input_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_text(rng, 100) + " grobnik" * (doc_id % 4 == 0)
        for doc_id in range(100)
    ]
    tables = {
        "documents": [
            {"doc_id": n, "text": text, "source": "abc"[n % 3]}
            for n, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": n, "quality": 1, "toxic": int(n % 4 == 0)} for n in range(100)
        ],
        "benchmark": [{"item_id": 1, "text": texts[1][:200]}],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), input_dir / f"{name}.parquet")
    return str(input_dir), texts[1]


def test_each_stage_removes_only_expected_documents(spark, planted):
    input_dir, contaminated_text = planted
    rng = Random(1)
    clean_texts = {doc_id: generate_text(rng, 100) for doc_id in range(10)} | {
        10: None,
        11: "",
        12: generate_text(rng, 200_000),
    }
    texts = {
        n: f"Accept cookies\n{text}" if text else text
        for n, text in clean_texts.items()
    }
    texts |= {
        20: f"{generate_text(rng, 100)} grobnik",
        21: f"{clean_texts[3]} again",
        22: clean_texts[4],
        23: contaminated_text,
    }
    texts[24] = "accept cookies\n\nACCEPT COOKIES "
    records = [
        (n, text, None, "a" if n % 2 else None, None) for n, text in texts.items()
    ]
    docs = add_conflicting_columns(
        make_dataframe(
            spark,
            [*records, records[5], (None, "x", None, None, None)],
            DOCUMENTS_SCHEMA,
        )
    )

    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20}, {None, 24}, {21, 22}, {23}]
    ):
        filtered_df = materialize(stage(spark, docs, input_dir), "stage")
        assert filtered_df.dtypes == docs.dtypes
        assert set(rows(docs, "doc_id")) - set(rows(filtered_df, "doc_id")) == {
            (doc_id,) for doc_id in removed_ids
        }
        docs = filtered_df
    clean_texts[0] = texts[0]
    assert rows(docs, "doc_id", "text", "n_chars") == [
        (n, t, None if t is None else len(t)) for n, t in clean_texts.items()
    ]
    mixed = dict(
        rows(corpus_pipeline.mix_sources(spark, docs, input_dir), "doc_id", "text")
    )
    assert (
        mixed and mixed.items() <= clean_texts.items() and not {10, 11} & mixed.keys()
    )


def test_deduplication_keeps_one_copy_regardless_of_duplicate_count(spark, planted):
    articles = {
        copies: "\n".join(generate_text(Random(copies + n), 40) for n in (0, 0.5))
        for copies in (9, 10, 1000)
    }
    texts = [text for copies, text in articles.items() for _ in range(copies)]
    docs = make_dataframe(
        spark,
        [(n, text, None, None, None) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    for stage in (
        corpus_pipeline.remove_common_lines,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs = materialize(stage(spark, docs, planted[0]), "stage")
    assert rows(docs, "doc_id", "text") == list(zip([0, 9, 19], articles.values()))


def test_join_above_broadcast_limit_does_not_shuffle_bucketed_documents(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 10)
    with corpus.bucketed_staging_tables(spark) as write:
        docs = write(
            write(
                spark.range(100).selectExpr("id as doc_id", "string(id) as text")
            ).filter("doc_id > 9")
        )
        filtered_df = corpus.join_by_id(
            docs, spark.range(98).toDF("doc_id"), "left_anti"
        )
        filtered_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1 and rows(filtered_df) == [
            (98, "98"),
            (99, "99"),
        ]
    assert not spark.catalog.listTables(pattern="corpus_*")


def test_toxicity_report_covers_all_documents_and_accepts_boolean_labels(
    spark, planted, tmp_path
):
    for name in ("documents", "labels"):
        df = corpus.read_corpus_table(spark, planted[0], name)
        boolean_labels = {
            column: df[column] == 1 for column in {"quality", "toxic"} & set(df.columns)
        }
        df.withColumns(boolean_labels).write.parquet(f"{tmp_path}/{name}.parquet")
    report = queries.document_toxicity(spark, str(tmp_path))
    assert rows(report, "doc_id", "toxic") == [
        (doc_id, doc_id % 4 == 0) for doc_id in range(100)
    ]


def test_mix_report_samples_sources_in_proportion_to_weights(spark, planted):
    sampled_words = dict(
        rows(queries.source_mix(spark, planted[0]).groupBy("source").sum("taken"))
    )
    assert list(sampled_words.values()) == pytest.approx(
        [10_025 * weight / 8 for weight in (5, 2, 1)], abs=101
    )


def test_url_and_chat_reports(spark):
    pages = make_dataframe(
        spark, [(1, "http://A.example/x"), (2, None)], "page_id bigint, url string"
    )
    report = queries.url_report(
        pages,
        [UrlRule(BLOCK, "example")],
        make_dataframe(spark, [], "url string, blocked boolean"),
    )
    assert rows(report) == [
        (1, "a.example", "/x", "example/", "block", 0.5),
        (2, "", "", None, "allow", 0.5),
    ]
    # Synthetic chat turns.
    events = [
        (7, 0, 0, 0, "user", "delta", "hi"),
        *[(7, 1, 1, seq, "assistant", "delta", "ho") for seq in (0, 1)],
    ]
    schema = "conv_id bigint, turn int, message_id int, seq int, role string, kind string, text string"
    assert rows(
        queries.chat_report(make_dataframe(spark, events, schema)),
        "conv_id",
        "n_turns",
        "loss_chars",
    ) == [(7, 2, 4)]


def test_all_stages_handle_empty_input(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, make_dataframe(spark, [], DOCUMENTS_SCHEMA), planted[0]
        ).isEmpty()


def test_pipeline_mixes_only_documents_that_pass_filters(spark, planted):
    mixed = corpus_pipeline.run(spark, planted[0]).collect()
    assert not [row for row in mixed if row.doc_id % 4 == 0 or row.doc_id == 1]
    source_counts = [sum(row.source == source for row in mixed) for source in "abc"]
    assert sum(source_counts) == 74 and source_counts == pytest.approx(
        [74 * 5 / 8, 74 * 2 / 8, 74 / 8], abs=1.5
    )
