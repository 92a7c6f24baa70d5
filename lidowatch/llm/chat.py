"""Chat formatting from event logs: replay each message's deltas, edits and regenerations, then render the turns.

An event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number ``seq``, a ``kind``, a
``role`` and a ``text``. Conversations are replayed and rendered in *parts* of consecutive turns, so that a very long
conversation is distributed across tasks instead of causing skew. Nearly all conversations fit in a single part.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
ASSISTANT = "assistant"

# Turn template: opening delimiter, role, separator, text, closing delimiter.
_OPENING, _SEPARATOR, _CLOSING = "### ", ": ", "</turn>\n"
# Match the first character of each delimiter, which is escaped by appending a backslash. Backslashes are doubled.
_CONTROL_IN_TEXT = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_CONTROL_IN_ROLE = re.compile(_CONTROL_IN_TEXT.pattern + "|:(?= )")
_ESCAPE = re.compile(r"\\(\\?)")

_PARTS_SCHEMA = (
    "conv_id bigint, part bigint, n_turns bigint, n_ignored bigint, formatted string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_OUTPUT_BATCH_ROWS = 256


class Turn(NamedTuple):
    """The final state of a message."""

    role: str
    text: str


def unescape(text: str) -> str:
    """Recover the original role or text from its escaped form."""
    return _ESCAPE.sub(r"\1", text)


def render_turns(turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted turns and the loss mask, given as the code point ranges of the assistant's messages."""
    rendered_turns, loss_spans, offset = [], [], 0
    for turn in turns:
        header = _OPENING + _CONTROL_IN_ROLE.sub(r"\g<0>\\", turn.role) + _SEPARATOR
        body = _CONTROL_IN_TEXT.sub(r"\g<0>\\", turn.text)
        if turn.role == ASSISTANT:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered_turns.append(header + body + _CLOSING)
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), loss_spans


def parse(formatted: str) -> list[Turn]:
    """Parse the text produced by ``render_turns`` back into turns."""
    pairs = (
        segment.removeprefix(_OPENING).split(_SEPARATOR, 1)
        for segment in formatted.split(_CLOSING)[:-1]
    )
    return [Turn(unescape(role), unescape(text)) for role, text in pairs]


def replay_events(events: Iterable[dict]) -> tuple[list[Turn], int]:
    """Replay events sorted by ``seq``. Return the resulting turns and the number of events of unknown kind."""
    roles: dict[tuple, str] = {}
    chunks: dict[tuple, list[str]] = {}
    n_ignored = 0
    for event, _ in groupby(events):
        message_key = (event["turn"] or 0, event["message_id"])
        if event["kind"] == DELTA:
            chunks.setdefault(message_key, []).append(event["text"] or "")
        elif event["kind"] in (EDIT, REGENERATE):
            chunks[message_key] = [event["text"] or ""]
        elif event["kind"] == DELETE:
            chunks.pop(message_key, None)
        else:
            n_ignored += 1
            continue
        roles[message_key] = event["role"] or roles.get(message_key, "")
    messages = sorted(
        (message_key[0], roles[message_key], "".join(text))
        for message_key, text in chunks.items()
    )
    return [Turn(role, text) for _, role, text in messages], n_ignored


def _map_sorted_groups(
    df: DataFrame,
    key_cols: list[str],
    sort_cols: list[Column | str],
    aggregate: Callable[[Iterable[dict]], tuple],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``aggregate`` and return one row per group: the key, then the result."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _OUTPUT_BATCH_ROWS)
            for batch in batches
            for i in range(0, len(batch), _OUTPUT_BATCH_ROWS)
        )
        buffer = []
        sorted_rows = (row for chunk in chunks for row in chunk.to_pylist())
        for key_values, group in groupby(
            sorted_rows, lambda row: [row[name] for name in key_cols]
        ):
            buffer.append((*key_values, *aggregate(group)))
            if len(buffer) == _OUTPUT_BATCH_ROWS:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer = []
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, *sort_cols)
        .mapInArrow(process_partition, schema)
    )


def format_conversations(events_df: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` with ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    A delta appends to a message, an edit replaces its text, a regeneration restarts it from the event's text, and
    a delete removes it. The latest non-empty role is used. Concatenate the parts in order to get a full conversation.

    Null texts and roles are treated as empty strings. Events with a null ``seq`` are applied last, and ties are broken
    by message, kind, role and text. Duplicate events are applied once, and events of unknown kind are skipped and
    counted in ``n_ignored``. Messages within a turn are sorted by role and text, and those with a null turn go in a
    final part. Events with a null ``conv_id`` form one conversation. Long texts are not truncated, extra columns are
    ignored, and empty input gives empty output.
    """

    def format_part(part_events: Iterable[dict]) -> tuple:
        turns, n_ignored = replay_events(part_events)
        return len(turns), n_ignored, *render_turns(turns)

    numeric_cols = [F.col(name).cast("bigint") for name in ("conv_id", "turn", "seq")]
    string_cols = [F.col(name).cast("string") for name in ("kind", "role", "text")]
    part = F.ifnull(F.expr(f"turn div {turns_per_part}"), F.lit(2**63 - 1))
    prepared_df = events_df.select(
        *numeric_cols, "message_id", *string_cols
    ).withColumn("part", part)
    sort_cols = [F.asc_nulls_last("seq"), "turn", "message_id", "kind", "role", "text"]
    return _map_sorted_groups(
        prepared_df, ["conv_id", "part"], sort_cols, format_part, _PARTS_SCHEMA
    )


def compute_conversation_digests(parts_df: DataFrame) -> DataFrame:
    """Parse formatted parts and compute per-conversation digests to verify the round trip and the loss mask.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256`` hashes the
    unescaped text in the loss spans. SHA-256 is sequential, so all parts of a conversation stream through one task.
    """

    def compute_digests(conversation_parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conversation_parts:
            formatted_chars += len(part["formatted"])
            for turn in parse(part["formatted"]):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["formatted"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    projected_df = parts_df.select("conv_id", "part", "formatted", "loss_spans")
    return _map_sorted_groups(
        projected_df, ["conv_id"], ["part"], compute_digests, _DIGESTS_SCHEMA
    )
