"""Hash word shingles to 64 bits and count the shingles that are unique to each document."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.llm.corpus import join_by_id, get_shuffle_partitions
from lidowatch.llm.texts import (
    Texts,
    to_blobs,
    to_list_array,
    is_run_start,
    iter_document_slices,
    from_blobs,
    is_space,
    counts_to_offsets,
    ranges,
    mix64,
    iter_text_slices,
)

# 2**64 divided by the golden ratio, an odd number with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BUCKET = 2**24
_BUCKETS_PER_TASK = 64
_FAN_OUT = 512
_COUNT_SLICE_BYTES = 2**21
# Column dtypes of the three entry types used to count unique shingles. Each type's first column is its target bucket.
_ENTRY_DTYPES = [
    {"slot_buckets": np.uint32, "slots": np.uint32, "owners": np.int64},
    {"repeated_buckets": np.uint32, "repeated": np.uint32},
    {"doc_buckets": np.uint32, "doc_ids": np.int64, "claims": np.int64},
]
_PACKED_ENTRIES_SCHEMA = ", ".join(
    ["bucket int", *[f"{name} binary" for fields in _ENTRY_DTYPES for name in fields]]
)


def _hash_shingles(
    texts: Texts, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, including duplicates, and the shingle count of each text."""
    texts = texts.lowered()
    words = texts.runs(~is_space(texts.data))
    # Zero-pad each text's words so that a text shorter than one shingle yields all its words as a single shingle.
    offsets = counts_to_offsets(words.counts + words_per_shingle)
    padded_hashes = np.zeros(offsets[-1] + words_per_shingle, np.uint64)
    padded_hashes[ranges(offsets[:-1], words.counts)] = mix64(
        texts.hashes(words.starts, words.lengths)
    )
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(words_per_shingle):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.counts - words_per_shingle + 1, words.counts > 0)
    return mix64(rolling_hashes[ranges(offsets[:-1], counts)]), counts


def _pack_entries(entries: list[list[np.ndarray]], width: int) -> pa.RecordBatch:
    """Pack entries (see ``_ENTRY_DTYPES``) into one row per range of ``width`` buckets, keyed by its first bucket."""
    keys_by_type = [
        buckets.astype(np.int64) // width * width for buckets, *_ in entries
    ]
    row_keys = np.sort(pc.unique(np.concatenate(keys_by_type)))
    columns = {"bucket": row_keys.astype(np.int32)}
    for fields, values, keys in zip(_ENTRY_DTYPES, entries, keys_by_type):
        sorted_keys = np.sort(keys << 32 | np.arange(len(keys)))
        offsets = np.append(
            np.searchsorted(sorted_keys, row_keys << 32), len(sorted_keys)
        )
        for field_index, (name, dtype) in enumerate(fields.items()):
            is_needed = field_index > 0 or width > 1
            columns[name] = to_blobs(
                values[field_index][sorted_keys & 0xFFFFFFFF].astype(dtype),
                offsets * is_needed,
            )
    return pa.record_batch(columns)


def _repack_entries(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for table in map(pa.table, batches):
        yield _pack_entries(
            [
                [from_blobs(table[name], dtype) for name, dtype in fields.items()]
                for fields in _ENTRY_DTYPES
            ],
            width,
        )


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], words_per_shingle: int, buckets: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Hash each slice's shingles to a bucket and a 32-bit slot within it, and pack them for the shuffle.

    A slot used by only one document in the slice is a candidate unique shingle for that document. Any other slot is
    emitted once, as ``repeated``, so a common passage costs one entry per slice. Each document's candidate count is
    also emitted, as ``claims``.
    """
    for doc_ids, texts in iter_document_slices(batches, _COUNT_SLICE_BYTES):
        hashes, counts = _hash_shingles(texts, words_per_shingle)
        keys = (hashes % (buckets << 32)).view(np.int64)
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(keys)
        is_new_key = is_run_start(keys[order])
        is_shared = np.zeros(is_new_key.sum(), bool)
        is_shared[
            np.cumsum(is_new_key)[is_run_start(doc_indices[order]) & ~is_new_key] - 1
        ] = True
        candidate_indices = np.sort(order[is_new_key][~is_shared])
        shared_keys = keys[order[is_new_key][is_shared]]
        candidate_counts = np.bincount(
            doc_indices[candidate_indices], minlength=len(counts)
        )
        entries = [
            [
                keys[candidate_indices] >> 32,
                keys[candidate_indices],
                doc_ids[doc_indices[candidate_indices]],
            ],
            [shared_keys >> 32, shared_keys],
            [mix64(doc_ids.view(np.uint64)) % buckets, doc_ids, candidate_counts],
        ]
        yield _pack_entries(entries, width)


def _resolve_unique_counts(bucket: pa.Table) -> pa.Table:
    """Return the bucket's candidate counts, plus a -1 correction for each candidate whose slot occurs more than once."""
    slots = np.concatenate(
        [
            from_blobs(bucket["slots"], np.uint32),
            from_blobs(bucket["repeated"], np.uint32),
        ]
    )
    entries = np.sort(
        slots.astype(np.uint64) << 32 | np.arange(len(slots), dtype=np.uint64)
    )
    is_new_slot = np.append(is_run_start(entries >> 32), True)
    owner_ids = from_blobs(bucket["owners"], np.int64)
    shared_indices = entries[~(is_new_slot[:-1] & is_new_slot[1:])] & 0xFFFFFFFF
    decrement_ids = np.sort(owner_ids[shared_indices[shared_indices < len(owner_ids)]])
    return pa.table(
        {
            "doc_id": np.concatenate(
                [from_blobs(bucket["doc_ids"], np.int64), decrement_ids]
            ),
            "unique": np.concatenate(
                [
                    from_blobs(bucket["claims"], np.int64),
                    np.full(len(decrement_ids), -1),
                ]
            ),
        }
    )


def count_unique_shingles(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    """Return, for each document, a lower bound on the number of its shingles that appear in no other document.

    About five bytes are shuffled per shingle. Shingles that collide in a slot count as shared, which can only lower
    the result. The bucket count scales with the corpus to keep bucket size constant. With more than ``_FAN_OUT``
    buckets, shingles are partitioned over several shuffle rounds, so a slice never produces more than that many rows.
    """
    text_bytes = texts.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0]
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession), text_bytes // _TEXT_BYTES_PER_BUCKET
    )
    num_tasks = max(
        get_shuffle_partitions(texts.sparkSession), num_buckets // _BUCKETS_PER_TASK
    )
    num_rounds = max(1, math.ceil(math.log(num_buckets, _FAN_OUT)))
    first_width, *next_widths = [
        math.ceil(num_buckets ** (1 / num_rounds)) ** level
        for level in reversed(range(num_rounds))
    ]
    assign_buckets = partial(
        _bucket_shingles,
        words_per_shingle=words_per_shingle,
        buckets=num_buckets,
        width=first_width,
    )
    # A candidate count and its corrections go to different buckets, so a retried task must produce identical slices.
    packed_df = texts.sortWithinPartitions("doc_id").mapInArrow(
        assign_buckets, _PACKED_ENTRIES_SCHEMA
    )
    for width, next_width in zip([first_width, *next_widths], next_widths):
        # A row may be routed to any of the partitions that cover its bucket range.
        partition_id = F.expr(
            f"int((bucket + pmod(xxhash64(slots, repeated, doc_ids), {width})) * {num_tasks} div {num_buckets})"
        )
        packed_df = packed_df.repartitionById(num_tasks, partition_id).mapInArrow(
            partial(_repack_entries, width=next_width), _PACKED_ENTRIES_SCHEMA
        )
    packed_df = packed_df.repartitionById(num_tasks, "bucket")
    partial_counts_df = packed_df.groupBy("bucket").applyInArrow(
        _resolve_unique_counts, "doc_id bigint, unique bigint"
    )
    return partial_counts_df.groupBy("doc_id").agg(F.sum("unique").alias("unique"))


def _compute_signatures(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute a bitmap signature for each non-empty set, in which every shingle toggles one bit.

    The length is a power of two with at least two bits per shingle, so it is as selective for long texts as short ones.
    """
    lengths = (sizes > 0) * 2 ** np.ceil(np.log2(np.maximum(sizes / 32, 16))).astype(
        np.int64
    )
    offsets = counts_to_offsets(lengths)
    bit_indices = (shingles >> 8) % np.repeat(64 * lengths, sizes)
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(offsets[:-1], sizes) + bit_indices // 64,
        1 << bit_indices % 64,
    )
    return to_list_array(bitmaps, offsets)


def _build_shingle_sets(
    batches: Iterator[pa.RecordBatch], words_per_shingle: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            hashes, counts = _hash_shingles(texts, words_per_shingle)
            hashes = hashes.view(np.int64)
            doc_indices = np.repeat(np.arange(len(counts)), counts)
            for doc_hashes in np.split(hashes, np.cumsum(counts)):
                doc_hashes.sort()
            is_distinct = is_run_start(doc_indices, hashes)
            sizes = np.bincount(doc_indices[is_distinct], minlength=len(counts))
            is_candidate = (sizes > 0) & (
                100 * (sizes - batch["unique"][rows].to_numpy()) >= percent * sizes
            )
            shingles, offsets = hashes[
                is_distinct & is_candidate[doc_indices]
            ], counts_to_offsets(sizes * is_candidate)
            fingerprints = [
                xxhash.xxh3_128_digest(doc_hashes) if len(doc_hashes) else None
                for doc_hashes in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "size": sizes,
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "shingles": to_list_array(shingles, offsets),
                    "signature": _compute_signatures(shingles, np.diff(offsets)),
                }
            )


def build_candidate_sets(
    texts: DataFrame, unique_counts: DataFrame, words_per_shingle: int, percent: int
) -> DataFrame:
    """Return each document's set ``size``, plus ``shingles``, ``fingerprint`` and ``signature`` for match candidates.

    A document that shares less than ``percent`` of its shingles cannot reach that similarity with any other, so it is
    not a candidate. Equal sets have equal 128-bit fingerprints, and the Hamming distance between two signatures is a
    lower bound on the size of the sets' symmetric difference.
    """
    build_sets = partial(
        _build_shingle_sets, words_per_shingle=words_per_shingle, percent=percent
    )
    schema = "doc_id bigint, size bigint, fingerprint binary, shingles array<bigint>, signature array<bigint>"
    return join_by_id(texts, unique_counts).mapInArrow(build_sets, schema)
