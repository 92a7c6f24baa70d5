"""Test the PII detectors, the CRF and the tagger. All names, numbers and keys are synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lidowatch.llm import tagger as tagging
from lidowatch.llm.corpus import read_corpus_table
from lidowatch.llm.crf import LinearChainCRF
from lidowatch.llm.identifiers import PII_DETECTORS
from lidowatch.llm.personal_data import (
    find_personal_data,
    fit_personal_data_tagger,
    mask_personal_data,
)
from lidowatch.llm.queries import personal_data_report
from lidowatch.llm.texts import Texts
from tests.comparing import data_dir, rows
from tests.llm.building import (
    make_corpus,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_pii_matches(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return {
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }.get(kind, True)

    candidates = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"@@..-_+ (a01\n",
                "a.b",
                "255.",
                "256.",
                "0007.",
                "1.2",
                "+31",
                "4242 4242 " * 2,
            ]
        )
    )
)
@settings(deadline=None, database=None, max_examples=2000)
def test_detectors_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        (kind, *span)
        for kind, detect in PII_DETECTORS.items()
        for span in detect(text.encode())
    ] == reference_pii_matches(text)


def test_detectors_run_in_linear_time_on_pathological_input():
    texts = [
        b"a" * 10**6 + b" @a.b",
        b"1" * 10**6 + b".1.1.1",
        b"1" * 10**6,
        b" @a.b" * 10**5,
        b"+1" + b" " * 10**6,
    ]
    assert not [
        span
        for text in texts
        for detect in PII_DETECTORS.values()
        for span in detect(text)
    ]


@pytest.fixture
def small_chain():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 6, 3, 2])
    crf = LinearChainCRF(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    return crf, rng.integers(7, size=(2, lengths.sum())), lengths


def score_all_paths(
    crf: LinearChainCRF, features: np.ndarray, lengths: np.ndarray
) -> list[dict[tuple, float]]:
    def score(tokens, path) -> float:
        emission_score = sum(
            crf.weights[feature, state]
            for token, state in zip(tokens, path)
            for feature in token
        )
        return emission_score + sum(
            crf.transitions[transition] for transition in pairwise(path)
        )

    sequences = np.split(features.T, np.cumsum(lengths)[:-1])
    return [
        {path: score(tokens, path) for path in product(range(3), repeat=len(tokens))}
        for tokens in sequences
    ]


def test_viterbi_finds_highest_scoring_path(small_chain):
    crf, features, lengths = small_chain
    best_states = [
        state
        for path_scores in score_all_paths(*small_chain)
        for state in max(path_scores, key=path_scores.get)
    ]
    assert (
        crf.decode(features, lengths).tolist()
        == best_states
        != crf.scores(features).argmax(axis=1).tolist()
    )


def test_gradients_match_finite_differences(small_chain):
    crf, features, lengths = small_chain
    states = np.arange(lengths.sum()) ** 2 % 5 % 3

    def loss() -> float:
        sequences = zip(
            score_all_paths(*small_chain), np.split(states, np.cumsum(lengths))
        )
        return sum(
            np.logaddexp.reduce(list(path_scores.values())) - path_scores[tuple(path)]
            for path_scores, path in sequences
        )

    base_loss = loss()
    for params, gradient in zip(crf, crf.gradients(features, lengths, states)):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


@given(st.lists(st.text("aé€ \n", max_size=40), max_size=4))
@settings(deadline=None, database=None)
def test_chunks_respect_size_limit_without_splitting_characters_or_short_lines(texts):
    data, offsets = Texts.of(pa.array(texts, pa.string())).cut(12)
    chunks = [data[start:end].tobytes().decode() for start, end in pairwise(offsets)]
    assert "".join(chunks) == "".join(texts) and all(
        len(chunk.encode()) <= 12 for chunk in chunks
    )
    short_lines = {
        line
        for text in texts
        for line in text.split("\n")
        if 0 < len(line.encode()) < 12
    }
    assert short_lines <= {line for chunk in chunks for line in chunk.split("\n")}


def generate_labelled_examples(seed: int, count: int) -> list[tuple[str, list[tuple]]]:
    """Generate labelled lines with a name, a key, or a hard negative distinguishable only by its context."""
    rng, examples = Random(seed), []
    for _ in range(count):
        name = generate_text(rng, 2, "Zoé ma rin ko").title()
        key = f"{rng.getrandbits(128):032x}"
        variants = [
            ("person", "Dr. ", name),
            ("secret", "key: ", key),
            (None, "Lake ", name),
            (None, "commit ", key),
        ]
        structured_pii = f"{generate_text(rng, 1)}@{generate_text(rng, 1)}.org, +1 (555) {rng.randrange(999):03}-0100."
        kind, cue, value = rng.choice([*variants, (None, "", structured_pii)])
        start = len(
            prefix := f"{generate_text(rng, rng.randrange(6), 'né ta so')} {cue}"
        )
        spans = [(kind, start, start + len(value))] if kind else []
        examples.append(
            (f"{prefix}{value} {generate_text(rng, rng.randrange(6))}", spans)
        )
    return examples


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_examples = [
        (None, [("x", 0, 1)]),
        ("", []),
        ("ta", None),
        ("ta ne", [None, ("x", 3, 9), ("x", 1, 1), (None, 0, 1)]),
    ]
    return add_conflicting_columns(
        make_dataframe(
            spark,
            generate_labelled_examples(0, 400) + invalid_examples,
            LABELLED_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_personal_data_tagger(labelled)


@pytest.mark.usefixtures("tiny_batches")
def test_tagger_detects_unseen_names_and_keys_but_not_hard_negatives(spark, tagger):
    texts, expected = zip(*generate_labelled_examples(1, 300))
    tagged = rows(
        find_personal_data(make_corpus(spark, texts), tagger), "doc_id", "spans"
    )
    predicted = [[span[:3] for span in spans if span.learned] for _, spans in tagged]
    assert tagger.kinds == ["person", "secret"]
    assert (
        np.mean(
            [
                spans == expected_spans
                for spans, expected_spans in zip(predicted, expected)
            ]
        )
        >= 0.99
    )


def test_chunking_does_not_change_spans(tagger, monkeypatch):
    texts = Texts.of(
        pa.array(
            [
                "\n".join(text for text, _ in generate_labelled_examples(seed, 100))
                for seed in range(3)
            ]
        )
    )
    expected = np.stack(tagger.spans(texts))
    monkeypatch.setattr(tagging, "PIECE_BYTES", 300)
    assert expected.size and np.array_equal(tagger.spans(texts), expected)


def test_personal_data_edge_cases(spark, labelled, tagger):
    long_text = "\n".join(
        generate_text(Random(seed), 50_000 if seed == 0 else 100)
        for seed in range(2000)
    )
    expected_by_text = {
        None: None,
        "": "",
        " \n": " \n",
        "𝔸 é a@b.org, +1 (555) 010-0199.": "𝔸 é [email], [phone].",
        "a@10.0.0.1, 4242 4242 4242 4242 ta 4242424242424241": "[email], [card] ta 4242424242424241",
        f"{long_text} Dr. Zoéma Korin": f"{long_text} Dr. [person]",
    }
    docs = make_corpus(
        spark, [*expected_by_text, (None, "a@b.org"), (None, "a@b.org")]
    ).withColumn("spans", F.lit("extra"))
    masked_df = mask_personal_data(docs, tagger)
    assert masked_df.dtypes == docs.dtypes
    assert rows(masked_df, "doc_id", "text") == [(None, "[email]")] * 2 + list(
        enumerate(expected_by_text.values())
    )
    untrained_rows = find_personal_data(
        docs, fit_personal_data_tagger(labelled.limit(0))
    ).collect()
    assert all(
        [span[:3] for span in row.spans] == reference_pii_matches(row.text or "")
        for row in untrained_rows
    )
    assert find_personal_data(docs.limit(0), tagger).isEmpty()
    assert rows(find_personal_data(make_corpus(spark, [None]), tagger), "spans") == [
        ([],)
    ]


def test_report_includes_all_pattern_matches(spark, labelled):
    docs = read_corpus_table(spark, data_dir("sf0.01"), "documents")
    texts = dict(rows(docs, "doc_id", "text"))
    for row in personal_data_report(docs, labelled).collect():
        matches = reference_pii_matches(texts.pop(row.doc_id))
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        assert list(row[1:5]) == [
            sum(match[0] == kind for match in matches) for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
    assert not texts
