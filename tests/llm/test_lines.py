"""Test line deduplication against an in-memory reference implementation."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lidowatch.llm.lines import (
    decode_bitmap,
    drop_common_lines,
    encode_bitmap,
    build_line_keep_bitmaps,
)
from tests.comparing import rows
from tests.llm.building import make_corpus, lower


def reference_deduplicate_lines(
    texts: list[str], min_documents: int, min_length: int, keep_first: bool
) -> list[str]:
    def normalize(line: str) -> str:
        return lower(line).strip(" \t\n\v\f\r")

    doc_counts = Counter(
        key for text in texts for key in set(map(normalize, text.split("\n")))
    )
    seen = set()

    def should_keep(line: str) -> bool:
        is_first = normalize(line) not in seen
        seen.add(normalize(line))
        return (
            len(normalize(line)) < min_length
            or doc_counts[normalize(line)] < min_documents
            or (keep_first and is_first)
        )

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


@given(st.sets(st.integers(0, 40_000)))
@settings(deadline=None, database=None)
def test_bitmap_round_trip(dropped):
    keep_mask = decode_bitmap(encode_bitmap(sorted(dropped)), 40_001)
    assert (
        len(keep_mask) == 40_001
        and {line for line, is_kept in enumerate(keep_mask) if not is_kept} == dropped
    )


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("options", [(10, 1, False), (4, 2, True), (1, 0, True)])
def test_line_deduplication_matches_reference_across_ranges_and_batches(spark, options):
    rng = Random(0)
    lines = (
        ["Menu", "menu \r", "\tMENU"] * 20
        + ["", " ", "É", "é", "\xa0menu"] * 3
        + [f"line {n}" for n in range(60)]
    )
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(16))) for _ in range(150)]
    cleaned = drop_common_lines(make_corpus(spark, texts), *options)
    assert rows(cleaned, "doc_id", "text") == list(
        enumerate(reference_deduplicate_lines(texts, *options))
    )


def test_line_deduplication_edge_cases(spark):
    long_text = "\n".join(map(str, range(200_000)))
    docs = make_corpus(
        spark,
        [
            None,
            "",
            "ad",
            "ad\n" * 50_000 + long_text + "\nad",
            (4, "own"),
            (4, "own"),
            (None, "own"),
        ],
    )
    cleaned = drop_common_lines(docs, min_documents=2)
    assert cleaned.columns == docs.columns
    assert rows(cleaned, "doc_id", "text") == [
        (0, None),
        (1, ""),
        (2, ""),
        (3, long_text),
        (4, "own"),
    ]
    bitmaps = rows(build_line_keep_bitmaps(docs, min_documents=2))
    assert [(dropped, len(bitmap)) for _, dropped, bitmap in bitmaps] == [
        (0, 0),
        (0, 0),
        (1, 2),
        (50_001, 8),
        (0, 0),
    ]
    assert build_line_keep_bitmaps(docs.limit(0)).isEmpty()
