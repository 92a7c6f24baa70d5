"""Test prefix refinement and the source divergence audit against in-memory reference counts."""

import re
from collections import Counter
from collections.abc import Iterator
from random import Random

import pyarrow as pa
import pytest

from lidowatch.llm import divergence
from lidowatch.llm.corpus import staging_tables, to_utf8_bytes
from lidowatch.llm.divergence import compute_source_divergence
from lidowatch.llm.iceberg import find_frequent_terms
from tests.comparing import rows
from tests.llm.building import (
    make_dataframe,
    lower,
    generate_text,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, lang string, source string, text string"
TERM_PATTERN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def reference_divergence_audit(
    records, min_documents: int = 3, top_terms: int = 200
) -> list[tuple]:
    docs = [
        (lang or "", source or "", TERM_PATTERN.findall(lower(text)))
        for _, lang, source, text in records
    ]
    result = []
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        vocab = [
            term
            for term, n in Counter(
                t for _, terms in lang_docs for t in set(terms)
            ).items()
            if n >= min_documents
        ]
        counts = {
            source: Counter(
                t for name, terms in lang_docs if name == source for t in terms
            )
            for source, _ in lang_docs
        }

        def smooth_frequencies(term_counts: Counter, vocab=vocab) -> dict[str, int]:
            total = sum(term_counts[term] + 1 for term in vocab)
            return {
                term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocab
            }

        q, freqs_by_source = smooth_frequencies(sum(counts.values(), Counter())), {
            name: smooth_frequencies(n) for name, n in counts.items()
        }
        for source, p in freqs_by_source.items():
            other_sources = {
                name: r for name, r in freqs_by_source.items() if name != source
            }
            pair_scores = {
                name: sum((p[t] - r[t]) ** 2 // r[t] for t in vocab)
                for name, r in other_sources.items()
            }
            term_scores = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in vocab
                if counts[source][t] and p[t] > q[t]
            }
            for part, scores, limit in [
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ]:
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(result)


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("options", [(3, 200), (5, 4)])
def test_divergence_matches_reference_across_batches_and_buckets(
    spark, monkeypatch, options
):
    monkeypatch.setattr(divergence, "_COUNTS_PER_BUCKET", 50)
    rng = Random(0)
    sources = ["hot"] * 4 + ["a", "É", "～", "\U0001f600", "", None]
    texts = [
        generate_text(rng, rng.randrange(30), "a B é É ß-1 long 𝔸 ～")
        for _ in range(200)
    ]
    records = [
        (n, rng.choice(["en", "en", "fr", "", None]), rng.choice(sources), t)
        for n, t in enumerate(texts)
    ]
    assert rows(
        compute_source_divergence(
            make_dataframe(spark, records, DOCUMENTS_SCHEMA), *options
        )
    ) == reference_divergence_audit(records, *options)


def test_source_pairs_are_distributed_across_tasks(spark, monkeypatch):
    original_compare = divergence._compare_sources

    def compare_with_row_limit(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        output_batches = list(original_compare(key, batches))
        if sum(map(len, output_batches)) > 600:
            raise OverflowError("one task wrote too many of the 3,540 pairs")
        yield from output_batches

    monkeypatch.setattr(divergence, "_PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(divergence, "_COUNTS_PER_BUCKET", 100)
    monkeypatch.setattr(divergence, "_compare_sources", compare_with_row_limit)
    rng = Random(1)
    records = [
        (
            n,
            "en",
            f"host {n % 60}",
            generate_text(rng, rng.randrange(6), "a b c d e f g"),
        )
        for n in range(120)
    ]
    assert rows(
        compute_source_divergence(make_dataframe(spark, records, DOCUMENTS_SCHEMA))
    ) == reference_divergence_audit(records)


def test_prefixes_are_counted_once_per_document_and_pruned_when_rare(spark):
    texts = [
        "rarest rarely rarefied " * 9 + "shared",
        "rarefied shared commonplace",
        "sharpen commonly",
        "commoner",
    ]
    docs = make_dataframe(
        spark,
        [(n, "en", "web", text) for n, text in enumerate([*texts, "shared"])],
        DOCUMENTS_SCHEMA,
    )
    prefixes_per_round = []
    with staging_tables(spark) as stage:

        def stage_spy(df, *partition_by):
            if "parent" in df.columns:
                prefixes_per_round.append(rows(df, "parent"))
            return stage(df, *partition_by)

        frequent_terms = find_frequent_terms(
            docs.withColumn("text", to_utf8_bytes()), stage_spy, 3
        )
        assert rows(frequent_terms, "term", "count", "lang_documents") == [
            ("shared", 3, 3)
        ]
    assert prefixes_per_round == [[(b"comm",), (b"shar",)], []]


def test_smoothed_frequency_is_exact_when_products_exceed_64_bits(spark):
    counts = make_dataframe(
        spark,
        [(count, 3 * 10**13 + 1) for count in (0, 4 * 10**9, 10**13)],
        "n bigint, total bigint",
    )
    actual = rows(
        counts.select("n", "total", divergence._smoothed_frequency("n", "total"))
    )
    assert all(
        frequency == 1 + 10**9 * (count + 1) // total
        for count, total, frequency in actual
    )


def test_divergence_edge_cases(spark):
    long_term = "Ab" * 70
    long_text = generate_text(Random(0), 300_000)
    records = [
        *[
            (n, "en", "ab"[n % 2], f"{long_term} {long_term}{'xyz'[n]} tie TIED")
            for n in range(3)
        ],
        *[
            (3, "en", "c", None),
            (4, "en", None, ""),
            (5, "en", "a", f"{long_text} tie"),
        ],
        *[(6, "fr", "a", "seul"), (7, "fr", "b", "seul 12"), (8, None, None, None)],
    ]
    docs = add_conflicting_columns(
        make_dataframe(
            spark, [*records, records[6], (None, "fr", "c", "seul")], DOCUMENTS_SCHEMA
        )
    )
    assert rows(compute_source_divergence(docs)) == reference_divergence_audit(records)
    assert compute_source_divergence(docs.limit(0)).isEmpty()
