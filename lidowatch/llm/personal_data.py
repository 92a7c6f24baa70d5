"""PII detection and masking: pattern matching for structured identifiers, a trained tagger for names, addresses, etc.

A span has a ``kind``, a ``start`` and an exclusive ``end``. Offsets are zero-based and measured in code points.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.llm.corpus import to_utf8_bytes
from lidowatch.llm.identifiers import PII_DETECTORS
from lidowatch.llm.tagger import TaggedSpans, Tagger, train_tagger
from lidowatch.llm.texts import (
    Texts,
    is_continuation,
    counts_to_offsets,
    iter_text_slices,
)

PATTERN_KINDS = list(PII_DETECTORS)
_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, learned boolean>>"


def fit_personal_data_tagger(
    labelled_df: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 2**21,
    max_text_bytes: int = 2**14,
    steps: int = 200,
) -> Tagger:
    """Train a tagger on ``text`` and ``spans``, using at most ``max_rows`` distinct rows and ``max_bytes`` of text.

    Null ``spans`` are treated as an empty list. Texts that are null, empty or longer than ``max_text_bytes`` are
    skipped, as are spans that are empty, out of bounds or have a null field. A tagger trained on no spans predicts none.
    """

    def is_valid_span(span: Column) -> Column:
        return (
            span["kind"].isNotNull()
            & span["start"].between(0, span["end"] - 1)
            & (span["end"] <= F.length("text"))
        )

    def normalize_span(span: Column) -> Column:
        return F.struct(*[span[name].alias(name) for name in ("start", "end", "kind")])

    spans = F.sort_array(
        F.ifnull(
            F.transform(F.filter("spans", is_valid_span), normalize_span), F.array()
        )
    )
    text_size = F.length("text")
    sort_keys = [F.xxhash64("text"), "text", "spans"]
    valid_df = labelled_df.select(
        to_utf8_bytes().alias("text"), spans.alias("spans")
    ).filter(text_size.between(1, max_text_bytes))
    limited_df = valid_df.distinct().orderBy(*sort_keys).limit(max_rows)
    sample_df = limited_df.withColumn(
        "bytes", F.sum(text_size).over(Window.orderBy(*sort_keys))
    ).filter(F.col("bytes") <= max_bytes)
    texts, spans = (
        column.combine_chunks()
        for column in sample_df.select("text", "spans").toArrow().columns
    )

    texts, (starts, ends, kind_names) = Texts.of(texts), spans.flatten().flatten()
    kinds, kind_ids = np.unique(
        np.array(kind_names.to_pylist(), object), return_inverse=True
    )
    char_to_byte = np.flatnonzero(np.append(~is_continuation(texts.data), True))
    text_starts = np.searchsorted(char_to_byte, texts.offsets)[
        spans.value_parent_indices().to_numpy()
    ]
    byte_spans = TaggedSpans(
        kind_ids,
        char_to_byte[text_starts + starts.to_numpy()],
        char_to_byte[text_starts + ends.to_numpy()],
    )
    return train_tagger(texts, byte_spans, kinds.tolist(), steps)


def _find_pattern_spans(texts: Texts) -> TaggedSpans:
    spans, data = [], texts.data.tobytes()
    for text_start, text_end in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
        text = data[text_start:text_end]
        for kind_id, detector in enumerate(PII_DETECTORS.values()):
            spans += [
                (kind_id, text_start + start, text_start + end)
                for start, end in detector(text)
            ]
    return TaggedSpans(*np.array(spans, np.int64).reshape(-1, 3).T)


def _find_all_spans(texts: Texts, tagger: Tagger) -> pa.Array:
    """Return the list of spans for each text, dropping tagger spans that are contained in a pattern match."""
    pattern_spans = _find_pattern_spans(texts)
    tagger_spans = tagger.spans(texts)
    start_order = np.argsort(pattern_spans.starts)
    running_max_end = np.maximum.accumulate(
        np.append(0, pattern_spans.ends[start_order])
    )
    is_new = (
        tagger_spans.ends
        > running_max_end[
            np.searchsorted(
                pattern_spans.starts[start_order], tagger_spans.starts, "right"
            )
        ]
    )
    new_spans = np.stack(
        [
            tagger_spans.kinds + len(PATTERN_KINDS),
            tagger_spans.starts,
            tagger_spans.ends,
        ]
    )[:, is_new]
    spans = np.hstack([pattern_spans, new_spans])
    text_indices = np.searchsorted(texts.offsets, spans[1], "right") - 1
    order = np.lexsort([spans[1], spans[0], text_indices])
    (kind_ids, starts, ends), text_indices = spans[:, order], text_indices[order]

    byte_offsets = np.stack([texts.offsets[text_indices], starts, ends])
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(is_continuation(texts.data)), byte_offsets
    )
    kind_names = pa.array([*PATTERN_KINDS, *tagger.kinds]).take(kind_ids)
    fields = {
        "kind": kind_names,
        "start": starts - text_starts,
        "end": ends - text_starts,
        "learned": kind_ids >= len(PATTERN_KINDS),
    }
    offsets = counts_to_offsets(
        np.bincount(text_indices, minlength=len(texts.offsets) - 1)
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.record_batch(fields).to_struct_array()
    )


def _build_spans_column(tagger: Tagger) -> Column:
    @F.arrow_udf(_SPANS_SCHEMA)
    def find_pii_spans(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_all_spans(text_slice, tagger)
                for _, text_slice in iter_text_slices(texts)
            ]
        )

    return find_pii_spans(to_utf8_bytes())


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column without a shuffle: ``identifiers.PII_DETECTORS`` matches first, then ``learned`` spans.

    Spans are ordered by kind and start, and spans of different kinds may overlap. A null or empty text has no spans.
    Long texts are not truncated, and task memory grows only by the size of the text and its spans. Duplicate rows are
    preserved and empty input gives empty output. Other columns, including nulls, pass through unchanged, except that
    an existing ``spans`` column is overwritten.
    """
    return docs.withColumn("spans", _build_spans_column(tagger))


def _mask_spans(text: bytes, spans: list[dict]) -> bytes:
    char_to_byte = np.flatnonzero(
        np.append(~is_continuation(np.frombuffer(text, np.uint8)), True)
    )
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if char_to_byte[span["start"]] >= cursor:
            parts += [
                text[cursor : char_to_byte[span["start"]]],
                f"[{span['kind']}]".encode(),
            ]
        cursor = max(cursor, char_to_byte[span["end"]])
    return b"".join([*parts, text[cursor:]])


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with ``[<kind>]``, keeping all rows and columns.

    Overlapping spans are merged and take the kind of the earliest span (the longest on ties). A null text stays null.
    """

    @F.arrow_udf("binary")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            (
                _mask_spans(text, text_spans) if text_spans else text
                for text, text_spans in rows
            ),
            pa.binary(),
        )

    return docs.withColumn(
        "text",
        mask_texts(F.col("text").cast("binary"), _build_spans_column(tagger)).cast(
            "string"
        ),
    )
