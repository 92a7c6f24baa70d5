"""Tests for replaying chat event logs and rendering turns. All chat turns are synthetic."""

import hashlib
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lidowatch.llm.chat import (
    Turn,
    compute_conversation_digests,
    format_conversations,
    parse,
    render_turns,
    unescape,
)
from tests.comparing import rows
from tests.llm.building import make_dataframe, add_conflicting_columns

pieces = st.sampled_from([*"\\#:<\n 🦆", "### ", "</turn>", "/turn>", "assistant"])
edge_case_texts = st.lists(pieces, max_size=8).map("".join)


def log(spark, events):
    schema = "conv_id bigint, turn bigint, message_id string, seq bigint, kind string, role string, text string"
    return add_conflicting_columns(
        make_dataframe(spark, Random(0).sample(events, len(events)), schema)
    )


def group_turns_by_conversation(parts_df) -> dict[int | None, list[Turn]]:
    turns_by_conv_id = {}
    for conv_id, _, formatted in rows(parts_df, "conv_id", "part", "formatted"):
        turns_by_conv_id.setdefault(conv_id, []).extend(parse(formatted))
    return turns_by_conv_id


@given(
    st.lists(
        st.builds(Turn, st.just("assistant") | edge_case_texts, edge_case_texts),
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_rendering_round_trips_and_prevents_turn_injection(turns):
    formatted, loss_spans = render_turns(turns)
    assert parse(formatted) == turns
    assert formatted.count("### ") == formatted.count("</turn>") == len(turns)
    loss_texts = [unescape(formatted[start:end]) for start, end in loss_spans]
    assert loss_texts == [turn.text for turn in turns if turn.role == "assistant"]


def test_applies_deltas_edits_regenerations_and_deletes_in_order(spark):
    events = [
        (1, 0, "q", 1, "delta", "user", "Is the lake open"),
        (1, 1, "a", 2, "delta", "assistant", "No"),
        (1, 2, "t", 3, "delta", "user", "Pity"),
        (1, 0, "q", 4, "edit", None, "Is the canal open?"),
        (1, 2, "t", 5, "delete", None, None),
        (1, 1, "a", 6, "regenerate", None, None),
        (1, 1, "a", 7, "delta", None, "Yes, "),
        (1, 1, "a", 10, "delta", None, "until six."),
    ]
    formatted = (
        "### user: Is the canal open?</turn>\n### assistant: Yes, until six.</turn>\n"
    )
    assert rows(format_conversations(log(spark, events * 2))) == [
        (1, 0, 2, 0, formatted, [(51, 66)])
    ]


@pytest.mark.usefixtures("tiny_batches")
def test_long_conversation_is_split_into_parts_with_a_single_digest(spark):
    turns = [Turn(["user", "assistant"][i % 2], f"é### {i}") for i in range(3000)]
    events = [(5, i - 70, "m", i, "delta", *turn) for i, turn in enumerate(turns)]
    parts_df = format_conversations(log(spark, events), turns_per_part=8)
    assert parts_df.count() > 300 and group_turns_by_conversation(parts_df) == {
        5: turns
    }

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    expected = (
        5,
        3000,
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        len(render_turns(turns)[0]),
    )
    assert rows(compute_conversation_digests(parts_df)) == [expected]


def test_chat_formatting_handles_edge_cases(spark):
    long_text = "#\\" * 1_000_000
    events = [
        (None, None, None, None, "delta", None, None),
        (1, None, "a", 0, "delta", "user", "no turn"),
        (1, 9, "b", None, "delta", "user", "z"),
        (1, 9, "b", 1, "delta", "user", "y"),
        (1, 9, "b", 1, "delta", "user", "x"),
        (1, 9, "c", 2, "delta", "assistant", long_text),
        (2, 0, "d", 0, None, "user", "lost"),
        (2, 0, "d", 1, "like", "user", "lost"),
    ]
    parts_df = format_conversations(log(spark, events))
    expected = {
        None: [("", "")],
        1: [("assistant", long_text), ("user", "xyz"), ("user", "no turn")],
        2: [],
    }
    assert group_turns_by_conversation(parts_df) == expected and rows(
        parts_df.filter("n_ignored > 0"), "conv_id", "n_ignored"
    ) == [(2, 2)]
    assert compute_conversation_digests(format_conversations(log(spark, []))).isEmpty()
