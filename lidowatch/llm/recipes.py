"""Exact deduplication using content-defined chunking. A text's *recipe* is the ordered list of its chunk ids.

Chunk contents are shuffled once, for a byte-for-byte comparison with other chunks that have the same digest.
After that, equal ids guarantee equal bytes, so documents are compared by their recipes alone.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.llm.corpus import (
    staging_tables,
    select_text_bytes,
    deduplicate_documents,
)
from lidowatch.llm.texts import Texts, to_blobs, iter_document_slices, is_space, ranges
from lidowatch.sinks.workspace import materialize

_CHUNKS_SCHEMA = (
    "doc_id bigint, place int, digest bigint, content binary, text_sha256 binary"
)
_WINDOW_BYTES = 8
# 2**64 divided by the golden ratio, the multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _collapse_whitespace(texts: Texts) -> Texts:
    """Replace each run of ASCII whitespace with a single space."""
    is_whitespace = is_space(texts.data)
    follows_space = np.concatenate([[False], is_whitespace])
    follows_space[texts.offsets] = False
    is_redundant = is_whitespace & follows_space[:-1]
    data = texts.data.copy()
    data[is_whitespace & (data != 0x20)] = 0x20
    return Texts(
        data[~is_redundant],
        texts.offsets - np.searchsorted(np.flatnonzero(is_redundant), texts.offsets),
    )


class Chunker(NamedTuple):
    """Content-defined chunker that splits after any 8-byte window hashing into the lowest ``1 / spacing`` of the range.

    A boundary depends only on the preceding bytes, so an edit affects only nearby chunks. Only a text's last chunk can
    be shorter than ``min_bytes``. Lowering ``digest_bits`` causes more hash collisions but never an incorrect result.
    """

    spacing: int = 2048
    min_bytes: int = 512
    max_bytes: int = 16384
    digest_bits: int = 63

    def ends(self, start: int, stop: int, candidates: list[int]) -> list[int]:
        """Return the chunk end offsets for the text from ``start`` to ``stop``. An empty text is one empty chunk."""
        ends = []
        while start < stop or not ends:
            next_index = bisect_left(
                candidates, start + max(self.min_bytes, _WINDOW_BYTES)
            )
            start = min(
                stop, start + self.max_bytes, *candidates[next_index : next_index + 1]
            )
            ends.append(start)
        return ends

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per chunk of each whitespace-normalized text; the first chunk holds the full text's checksum."""
        for doc_ids, texts in iter_document_slices(batches):
            texts = _collapse_whitespace(texts)
            is_candidate = texts.octets() * _HASH_MULTIPLIER <= np.uint64(
                (2**64 - 1) // self.spacing
            )
            candidates, data = (
                np.flatnonzero(is_candidate) + _WINDOW_BYTES
            ).tolist(), memoryview(texts.data)
            boundaries, chunk_counts, checksums = [0], [], []
            for start, stop in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
                ends = self.ends(start, stop, candidates)
                boundaries += ends
                chunk_counts.append(len(ends))
                checksums += [hashlib.sha256(data[start:stop]).digest()] + [None] * (
                    len(ends) - 1
                )
            hashes = [
                xxhash.xxh3_64_intdigest(data[start:stop])
                for start, stop in zip(boundaries, boundaries[1:])
            ]
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(doc_ids, chunk_counts),
                    "place": ranges(0, np.array(chunk_counts)).astype(np.int32),
                    "digest": (
                        np.array(hashes, np.uint64) >> (64 - self.digest_bits)
                    ).view(np.int64),
                    "content": to_blobs(texts.data, np.array(boundaries)),
                    "text_sha256": pa.array(checksums, pa.binary()),
                }
            )


def _chunk_documents(docs: DataFrame, chunker: Chunker) -> DataFrame:
    return select_text_bytes(docs).mapInArrow(chunker.chunks, _CHUNKS_SCHEMA)


def _group_contents_by_digest(chunks_df: DataFrame) -> DataFrame:
    """Collect the sorted distinct contents for each digest. Duplicate chunks are combined map-side before the shuffle."""
    return chunks_df.groupBy("digest").agg(
        F.sort_array(F.collect_set("content")).alias("contents")
    )


def build_chunk_store(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each distinct chunk's ``chunk_id`` and ``content``, from which the recipes can reconstruct every text."""
    contents_df = _group_contents_by_digest(
        _chunk_documents(deduplicate_documents(docs), chunker)
    )
    variants_df = contents_df.select(
        "digest", F.posexplode("contents").alias("variant", "content")
    )
    return variants_df.select(
        F.struct("digest", "variant").alias("chunk_id"), "content"
    )


def build_chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each document's ``doc_id``, its ``recipe`` of chunk ids, and the ``text_sha256`` of its normalized text.

    A chunk id consists of a digest and the chunk's rank among the distinct contents with that digest.
    """
    chunks_df = _chunk_documents(deduplicate_documents(docs), chunker)
    with staging_tables(docs.sparkSession) as stage:
        # Almost always empty. Staging it gives Spark its size, so the join can avoid shuffling the chunks.
        collisions_df = stage(
            _group_contents_by_digest(chunks_df).filter(F.size("contents") > 1)
        )
        variant = (
            F.zeroifnull(F.array_position("contents", F.col("content")) - 1)
            .cast("int")
            .alias("variant")
        )
        chunk_ref = F.struct(
            "place", F.struct("digest", variant).alias("chunk_id")
        ).alias("step")
        chunk_refs_df = chunks_df.join(collisions_df, "digest", "left").select(
            "doc_id", chunk_ref, "text_sha256"
        )
        recipe = F.sort_array(F.collect_list("step"))["chunk_id"].alias("recipe")
        return materialize(
            chunk_refs_df.groupBy("doc_id").agg(
                recipe, F.max("text_sha256").alias("text_sha256")
            ),
            "recipes",
        )


def find_exact_duplicate_groups(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return each document's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and binary ``text_sha256``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The lowest
    id in each group is kept. Groups are aggregated map-side and joined back, so no task collects a whole group.

    A null text equals an empty one, and texts of any length are compared in full. Null and duplicate ids are
    handled as in ``deduplicate_documents``, other columns are ignored, and empty input gives empty output.
    """
    recipes_df = build_chunk_recipes(docs, chunker)
    groups_df = recipes_df.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Spark splits a skewed join only if both sides are shuffled for that join, so materialize the groups first.
    duplicate_groups_df = materialize(groups_df.filter("group_size > 1"), "copies")
    keep_id = F.coalesce("keep_id", "doc_id")
    return recipes_df.join(duplicate_groups_df, "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.ifnull("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
