"""Test phrase search and the contamination report against a brute-force scan."""

import re
from random import Random

import pytest

from lidowatch.llm.decontamination import build_contamination_report, drop_contaminated
from lidowatch.llm.phrase_index import build_index, search_index
from lidowatch.sinks.workspace import scratch_tables
from tests.comparing import rows
from tests.llm.building import (
    make_corpus,
    make_dataframe,
    lower,
    generate_text,
    add_conflicting_columns,
)

# A synthetic benchmark item of 13 words.
BENCHMARK_ITEM = "Which of the 3 lakes is deepest, and by how many metres exactly?"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_phrase_matches(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    matches = []
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        window = enumerate(words[start : start + len(phrase) + slop], start + 1)
        ends = [
            next((end for end, word in window if word == phrase_word), None)
            for phrase_word in phrase
        ]
        matches += [(start, ends[-1])] if ends[-1] else []
    return matches


def items(spark, records):
    return add_conflicting_columns(
        make_dataframe(spark, records, "item_id bigint, text string")
    )


def random_text(rng: Random, words: int) -> str:
    return "".join(
        rng.choice("aAbéÉ7") + rng.choice([" ", "_", ".\n"]) for _ in range(words)
    )


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_all_matches_across_segments_and_blocks(spark, slop):
    rng = Random(slop)
    texts = [random_text(rng, rng.randrange(30)) for _ in range(60)]
    phrases = [tokenize(random_text(rng, rng.randint(1, 5))) for _ in range(40)] + [
        ["a", "absent"]
    ]
    encoded = [
        (phrase_id, [word.encode() for word in phrase])
        for phrase_id, phrase in enumerate(phrases)
    ]
    with scratch_tables(spark) as stage:
        index = stage(build_index(make_corpus(spark, texts), segment_bytes=150))
        phrases_df = make_dataframe(
            spark, encoded, "phrase_id bigint, words array<binary>"
        )
        assert rows(
            search_index(index, phrases_df, stage, slop, phrases_per_block=15)
        ) == [
            (phrase_id, doc_id, *span)
            for phrase_id, phrase in enumerate(phrases)
            for doc_id, text in enumerate(texts)
            for span in reference_phrase_matches(tokenize(text), phrase, slop)
        ]


def test_matched_words_are_counted_once(spark):
    rng = Random(0)
    texts = [random_text(rng, rng.randrange(80)) for _ in range(60)]
    benchmark = [
        (i * 3, random_text(rng, length))
        for i, length in enumerate([0, 3, 4, 5, 9, 12])
    ]
    report = build_contamination_report(
        make_corpus(spark, texts), items(spark, benchmark), window=4, percent=25
    ).collect()
    for row in report:
        words = tokenize(texts[row.doc_id])
        hit_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in benchmark
        ):
            for start in range(max(len(item_words) - 3, bool(item_words))):
                for span in reference_phrase_matches(
                    words, item_words[start : start + 4], 0
                ):
                    hit_positions.update(range(*span))
                    matched_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            hit_positions
        )
        assert row.contaminated == (
            len(hit_positions) > 0 and 4 * len(hit_positions) >= len(words)
        )
    assert len(report) == len(texts) and {row.contaminated for row in report} == {
        False,
        True,
    }


def test_contamination_edge_cases(spark):
    half = len(BENCHMARK_ITEM) // 2
    long_text = f"{generate_text(Random(0), 300_000)} {BENCHMARK_ITEM}"
    texts = [
        None,
        "",
        "x " * 247 + BENCHMARK_ITEM,
        "x " * 248 + BENCHMARK_ITEM,
        long_text,
        BENCHMARK_ITEM[:half],
        BENCHMARK_ITEM[half:],
    ]
    docs = make_corpus(
        spark,
        [*texts, (7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)],
    )
    benchmark = items(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, None),
            (3, "?!"),
        ],
    )
    report = build_contamination_report(docs, benchmark).filter("n_hit > 0")
    assert rows(report, "doc_id", "n_hit", "item_ids") == [
        (doc_id, 13, ["", "1"]) for doc_id in (2, 3, 4, 7)
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and rows(clean_df, "doc_id") == [
        (0,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 8
    assert build_contamination_report(docs.limit(0), benchmark).isEmpty()
