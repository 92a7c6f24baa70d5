"""Line-level deduplication that shuffles line hashes instead of text.

Line hashes are range-partitioned and sorted by hash, document and position. Including the document in the partition
key avoids skew: a line that appears in every document is spread across tasks. Each task streams over runs of equal
hashes, where the first row of a run is the line's first occurrence. The result is a small bitmap per document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidowatch.llm.corpus import (
    join_by_id,
    staging_tables,
    select_text_bytes,
    deduplicate_documents,
)
from lidowatch.llm.texts import SLICE_BYTES, is_run_start, slice_by_size
from lidowatch.sinks.workspace import materialize

_HASH_COLUMNS = ["hash_high", "hash_low"]
_OCCURRENCES_SCHEMA = (
    "hash_high bigint, hash_low bigint, doc_id bigint, position int, repeats array<int>"
)
_SCANNED_SCHEMA = f"{_OCCURRENCES_SCHEMA}, first boolean, open boolean"


def encode_bitmap(dropped: list[int]) -> bytes:
    """Build a run-length encoded keep bitmap from the ascending line numbers in ``dropped``.

    The lengths of alternating runs of kept and dropped lines are stored as base-128 varints. Lines after the last
    run are kept, so a document with no dropped lines has an empty bitmap.
    """
    run_lengths, end = [], 0
    for position in dropped:
        if run_lengths and position == end:
            run_lengths[-1] += 1
        else:
            run_lengths += [position - end, 1]
        end = position + 1
    encoded = bytearray()
    for run_length in run_lengths:
        while run_length >= 0x80:
            encoded.append(run_length & 0x7F | 0x80)
            run_length >>= 7
        encoded.append(run_length)
    return bytes(encoded)


def decode_bitmap(bitmap: bytes, n_lines: int) -> list[bool]:
    """Decode a keep bitmap into one boolean per line, true if the line is kept."""
    keep_mask = []
    is_kept = True
    run_length = 0
    shift = 0
    for byte in bitmap:
        run_length = run_length | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            keep_mask += [is_kept] * run_length
            is_kept, run_length, shift = not is_kept, 0, 0
    return keep_mask + [True] * (n_lines - len(keep_mask))


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and normalized line, with its 128-bit hash, first position and repeat positions."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            digests, doc_ids, position_lists = [], [], []
            for doc_id, text in zip(
                batch["doc_id"][rows].to_pylist(), batch["text"][rows].to_pylist()
            ):
                positions_by_key: dict[bytes, list[int]] = {}
                for position, line in enumerate(text.lower().split(b"\n")):
                    positions_by_key.setdefault(line.strip(), []).append(position)
                for key, positions in positions_by_key.items():
                    if (
                        len(key) >= 4 * min_length
                        or len(key.decode(errors="replace")) >= min_length
                    ):
                        digests.append(xxhash.xxh3_128_digest(key))
                        doc_ids.append(doc_id)
                        position_lists.append(positions)
            hash_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {
                    **dict(zip(_HASH_COLUMNS, hash_halves)),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "position": pa.array(
                        [positions[0] for positions in position_lists], pa.int32()
                    ),
                    "repeats": pa.array(
                        [positions[1:] or None for positions in position_lists],
                        pa.list_(pa.int32()),
                    ),
                }
            )


def _scan_runs(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a sorted partition whose key occurs, or may occur, in at least ``min_documents`` documents.

    The first and last runs may continue in adjacent partitions, so up to ``min_documents`` rows of each are flagged
    ``open`` and resolved in a second pass. At most that many rows are buffered between batches.
    """

    def append_flags(
        rows: pa.RecordBatch, is_first: np.ndarray, is_open: np.ndarray
    ) -> pa.RecordBatch:
        return rows.append_column("first", pa.array(is_first)).append_column(
            "open", pa.array(is_open)
        )

    buffered_rows, in_first_run = None, True
    for batch in batches:
        rows = (
            batch
            if buffered_rows is None
            else pa.concat_batches([buffered_rows, batch])
        )
        is_first = is_run_start(*[rows[column].to_numpy() for column in _HASH_COLUMNS])
        run_ids = np.cumsum(is_first) - 1
        in_run_head = (
            np.arange(len(run_ids)) - np.flatnonzero(is_first)[run_ids] < min_documents
        )
        is_pending, is_open = (
            in_run_head & (run_ids == run_ids[-1]),
            in_run_head & (run_ids == 0) & in_first_run,
        )
        is_common = np.bincount(run_ids)[run_ids] >= min_documents
        yield append_flags(rows, is_first, is_open).filter(
            pa.array((is_common | is_open) & ~is_pending)
        )
        buffered_rows = rows.filter(pa.array(is_pending))
        in_first_run = in_first_run and run_ids[-1] == 0
    if buffered_rows is not None:
        yield append_flags(
            buffered_rows,
            np.zeros(len(buffered_rows), bool),
            np.ones(len(buffered_rows), bool),
        )


def _find_dropped_lines(
    docs: DataFrame, min_documents: int, min_length: int, keep_first: bool
) -> DataFrame:
    """Return ``n_dropped`` and ``keep_bitmap`` for each document that contains a common line."""
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")

    @F.arrow_udf("binary")
    def encode_bitmaps(dropped: pa.Array) -> pa.Array:
        return pa.array(map(encode_bitmap, dropped.to_pylist()), pa.binary())

    sort_keys = [*_HASH_COLUMNS, "doc_id", "position"]
    with staging_tables(docs.sparkSession) as stage:
        # Stage the hashes first, because repartitionByRange reads its input an extra time to sample range bounds.
        occurrences = stage(
            select_text_bytes(docs).mapInArrow(
                partial(_hash_lines, min_length=min_length), _OCCURRENCES_SCHEMA
            )
        )
        partitioned = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        scanned = stage(
            partitioned.mapInArrow(
                partial(_scan_runs, min_documents=min_documents), _SCANNED_SCHEMA
            )
        )
        boundary_rows = scanned.filter("open")
        totals = boundary_rows.groupBy(*_HASH_COLUMNS).agg(
            F.count("*").alias("documents"), F.min("doc_id").alias("first_doc")
        )
        resolved = boundary_rows.join(
            totals.filter(F.col("documents") >= min_documents), _HASH_COLUMNS
        )
        resolved = resolved.withColumn(
            "first", F.col("doc_id") == F.col("first_doc")
        ).select(scanned.columns)
        repeats = F.ifnull("repeats", F.array())
        positions_to_drop = F.when(
            F.col("first") & F.lit(keep_first), repeats
        ).otherwise(F.array_append(repeats, F.col("position")))
        dropped = F.sort_array(F.flatten(F.collect_list(positions_to_drop)))
        per_document = (
            scanned.filter("not open")
            .union(resolved)
            .groupBy("doc_id")
            .agg(dropped.alias("dropped"))
        )
        n_dropped = F.size("dropped").cast("bigint").alias("n_dropped")
        return materialize(
            per_document.select(
                "doc_id", n_dropped, encode_bitmaps("dropped").alias("keep_bitmap")
            ),
            "lines",
        )


def build_line_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_dropped`` and ``keep_bitmap`` (see ``encode_bitmap``) for every document.

    Texts are split on line feeds, and each line is normalized to a key by trimming ASCII whitespace and lowercasing
    A-Z. If a key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents, all its
    occurrences are dropped. With ``keep_first``, the first occurrence in the lowest ``doc_id`` is kept.

    A null or empty text counts as one empty line, and texts are not truncated. Null and duplicate ids are handled
    as in ``deduplicate_documents``, other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_documents(docs)
    bitmaps = docs.select("doc_id").join(
        _find_dropped_lines(docs, min_documents, min_length, keep_first),
        "doc_id",
        "left",
    )
    return bitmaps.selectExpr(
        "doc_id",
        "zeroifnull(n_dropped) as n_dropped",
        "ifnull(keep_bitmap, X'') as keep_bitmap",
    )


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Return the lines that ``bitmap`` keeps, joined by line feeds. A null or empty bitmap leaves the text unchanged."""

    def filter_lines(text: bytes | None, bitmap: bytes | None) -> bytes | None:
        if not text or not bitmap:
            return text
        lines = text.split(b"\n")
        return b"\n".join(compress(lines, decode_bitmap(bitmap, len(lines))))

    @F.arrow_udf("binary")
    def apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            (
                filter_lines(text.as_py(), bitmap)
                for text, bitmap in zip(texts, bitmaps.to_pylist())
            ),
            pa.binary(),
        )

    return apply_bitmaps(text.cast("binary"), bitmap).cast("string")


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove the lines that ``build_line_keep_bitmaps`` marks as dropped, preserving all document columns.

    A null text stays null. A document that loses at least as many lines as it has non-blank lines is kept with its
    remaining text, unless ``keep_emptied`` is false.
    """
    docs = deduplicate_documents(docs)
    bitmaps = _find_dropped_lines(docs, min_documents, min_length, keep_first)
    rows = join_by_id(
        docs.select("doc_id", F.struct("*").alias("row")),
        bitmaps.filter("n_dropped > 0"),
        "left",
    )
    if not keep_emptied:
        n_nonblank_lines = F.regexp_count("row.text", F.lit(r"[^\x20\x09-\x0D][^\n]*"))
        rows = rows.filter(
            F.isnull("n_dropped") | (F.col("n_dropped") < n_nonblank_lines)
        )
    text = apply_keep_bitmap(F.col("row.text"), F.col("keep_bitmap"))
    return rows.select(
        *[
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )
