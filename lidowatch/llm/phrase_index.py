"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: a *segment* holds a few megabytes of whole documents with consecutive word
positions, and each row holds one term's positions in one segment. This bounds every posting list by the segment size,
even for frequent terms, and colocates all the posting lists needed for a match.
"""

import re
from collections.abc import Iterator
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.llm.corpus import select_text_bytes, deduplicate_documents, to_utf8_bytes
from lidowatch.llm.texts import (
    Texts,
    to_blobs,
    to_list_array,
    is_run_start,
    iter_document_slices,
    is_alphanumeric,
    counts_to_offsets,
    ranges,
    slice_by_size,
)
from lidowatch.sinks.workspace import Stage

_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_INDEX_SCHEMA = "segment bigint, term binary, count int, gaps array<int>, doc_ids array<bigint>, doc_words array<bigint>"
_MATCHES_SCHEMA = "phrase_id bigint, doc_id bigint, start bigint, end bigint"
_CANDIDATE_BATCH_SIZE = 2**20


def _tokenize_and_encode(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order as a dictionary-encoded array, and the word count of each text."""
    texts = texts.lowered()
    is_word_byte = is_alphanumeric(texts.data)
    words = texts.runs(is_word_byte)
    return (
        to_blobs(
            texts.data[is_word_byte], counts_to_offsets(words.lengths)
        ).dictionary_encode(),
        words.counts,
    )


def _build_segment_index(doc_ids: np.ndarray, texts: Texts) -> pa.RecordBatch:
    """Build the index rows for one segment, using its first document's id as the segment id."""
    words, word_counts = _tokenize_and_encode(texts)
    term_ids = words.indices.to_numpy()
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(np.int32)
    counts = np.bincount(term_ids, minlength=len(words.dictionary) + 1)
    offsets = counts_to_offsets(counts)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-2]] = positions[offsets[:-2]]
    metadata_offsets = np.append(np.zeros(len(counts), int), len(doc_ids))
    # Arrow would otherwise retain its hash table's memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    return pa.record_batch(
        {
            "segment": np.full(len(counts), doc_ids[0]),
            "term": pa.concat_arrays([words.dictionary, pa.nulls(1, pa.binary())]),
            "count": counts.astype(np.int32),
            "gaps": to_list_array(gaps, offsets),
            "doc_ids": to_list_array(doc_ids, metadata_offsets),
            "doc_words": to_list_array(word_counts, metadata_offsets),
        }
    )


def build_index(docs: DataFrame, segment_bytes: int = 2**23) -> DataFrame:
    """Build the index without a shuffle, as a table meant to be written once and searched many times.

    A word is a run of digits, letters and non-ASCII characters, with A-Z lower-cased. Each term's row holds its
    ``count`` and its delta-encoded positions in ``gaps``. Each segment also has one metadata row with a null term,
    listing its ``doc_ids`` and their word counts. Null and duplicate ids are handled as in ``deduplicate_documents``.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return starmap(
            _build_segment_index, iter_document_slices(batches, segment_bytes)
        )

    return select_text_bytes(deduplicate_documents(docs)).mapInArrow(
        build_segments, _INDEX_SCHEMA
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``n_words`` of every document in the index."""
    metadata_df = index.filter(F.col("term").isNull()).select(
        F.inline(F.arrays_zip("doc_ids", "doc_words"))
    )
    return metadata_df.toDF("doc_id", "n_words")


def extract_word_ngrams(items: DataFrame, ngram_size: int) -> DataFrame:
    """Return each ``item_id`` with every word n-gram of its ``text``; a shorter, non-empty word list is one n-gram."""

    @F.arrow_udf("array<binary>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_WORD_PATTERN.findall(text.lower()) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    tokenized_df = items.select("item_id", tokenize(to_utf8_bytes()).alias("words"))
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1)))
    )
    ngrams_df = tokenized_df.withColumn("first", starts).select(
        "item_id", F.slice("words", "first", ngram_size).alias("words")
    )
    return ngrams_df.filter(F.size("words") > 0)


class _Segment(NamedTuple):
    """The postings a search needs from one segment, each packed as ``term_id << 32 | position``."""

    terms: pa.Array
    offsets: np.ndarray
    postings: np.ndarray
    doc_ids: np.ndarray
    doc_starts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Segment":
        """Decode index rows into a segment."""
        counts = rows["count"].to_numpy()
        offsets = counts_to_offsets(counts)
        cumulative_gaps = counts_to_offsets(pc.list_flatten(rows["gaps"]).to_numpy())
        postings = cumulative_gaps[1:] + np.repeat(
            (np.arange(len(counts)) << 32) - cumulative_gaps[offsets[:-1]], counts
        )
        return cls(
            rows["term"].combine_chunks(),
            offsets,
            np.append(postings, 2**62),
            pc.list_flatten(rows["doc_ids"]).to_numpy(),
            counts_to_offsets(pc.list_flatten(rows["doc_words"]).to_numpy()),
        )

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a sentinel past all documents."""
        prefixes = term_ids << 32
        return np.minimum(
            self.postings[np.searchsorted(self.postings, prefixes + positions)]
            - prefixes,
            2**31,
        )

    def search(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase row, doc id, start and end of matches for equal-length phrases given as rows of term ids."""
        counts = np.diff(self.offsets)
        rarity_order = np.argsort(counts[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        for batch in slice_by_size(
            counts[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            rows = np.repeat(
                np.arange(batch.start, batch.stop), counts[rarest_terms[batch]]
            )
            anchors = (
                self.postings[
                    ranges(
                        self.offsets[rarest_terms[batch]], counts[rarest_terms[batch]]
                    )
                ]
                & 0xFFFFFFFF
            )
            starts = np.maximum(
                anchors - rarity_order[rows, 0] - np.arange(slop + 1)[:, None], 0
            )
            candidates = np.sort(rows << 32 | starts, axis=None)
            rows, starts = np.divmod(candidates[is_run_start(candidates)], 2**32)
            for word_offsets in rarity_order.T[1:]:
                expected = starts + word_offsets[rows]
                is_match = (
                    self.next_position(phrases[rows, word_offsets[rows]], expected)
                    <= expected + slop
                )
                rows, starts = rows[is_match], starts[is_match]
            # Every word is within slop of its expected position. Now verify word order, start and document boundary.
            ends = starts
            for term_ids in phrases.T:
                ends = self.next_position(term_ids[rows], ends) + 1
            doc_indices = np.searchsorted(self.doc_starts, starts, "right") - 1
            is_match = (
                ends
                <= np.minimum(
                    starts + phrases.shape[1] + slop, self.doc_starts[doc_indices + 1]
                )
            ) & (self.next_position(phrases[rows, 0], starts) == starts)
            doc_starts = self.doc_starts[doc_indices[is_match]]
            yield rows[is_match], self.doc_ids[doc_indices[is_match]], starts[
                is_match
            ] - doc_starts, ends[is_match] - doc_starts


def _match_in_segment(postings: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    if len(phrases):
        segment = _Segment.of(postings)
        phrase_ids = phrases["phrase_id"].to_numpy()
        lengths = pc.list_value_length(phrases["words"]).to_numpy()
        term_ids = (
            pc.index_in(pc.list_flatten(phrases["words"]), segment.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        phrase_starts = counts_to_offsets(lengths)[:-1]
        has_all_terms = np.minimum.reduceat(term_ids, phrase_starts) >= 0
        for length in np.unique(lengths[has_all_terms]):
            phrase_indices = np.flatnonzero(has_all_terms & (lengths == length))
            for rows, *spans in segment.search(
                term_ids[phrase_starts[phrase_indices, None] + np.arange(length)], slop
            ):
                matches.append(np.stack([phrase_ids[phrase_indices[rows]], *spans]))
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["phrase_id", "doc_id", "start", "end"]
    )


def search_index(
    index: DataFrame,
    phrases: DataFrame,
    stage: Stage,
    slop: int = 0,
    phrases_per_block: int = 200_000,
) -> DataFrame:
    """Find every match of ``phrases`` (a unique ``phrase_id`` and its ``words``) in a materialized index.

    A match has a ``phrase_id``, a ``doc_id`` and zero-based word offsets ``start`` and ``end`` (exclusive). It contains
    the phrase's words in order, each at its earliest possible position, with at most ``slop`` other words between
    them in total; 0 means an exact match. Each phrase is routed only to segments that contain its rarest term, and
    only the posting lists of query terms are shuffled. Large phrase sets are split into blocks, so a task holds at
    most one segment and one block at a time.
    """
    num_blocks = phrases.count() // phrases_per_block + 1
    phrases = phrases.select(
        "phrase_id",
        "words",
        F.pmod(F.xxhash64("phrase_id"), F.lit(num_blocks)).alias("block"),
    )
    phrase_terms_df = phrases.select(
        "phrase_id", "block", F.explode("words").alias("term")
    )
    postings_df = index.join(
        stage(phrase_terms_df.select("block", "term").distinct()), "term"
    )

    frequencies_df = stage(
        postings_df.groupBy("block", "term").agg(F.sum("count").alias("frequency"))
    )
    rarest_term = F.min_by("term", F.struct(F.zeroifnull("frequency"), "term")).alias(
        "term"
    )
    anchors_df = (
        phrase_terms_df.join(frequencies_df, ["block", "term"], "left")
        .groupBy("phrase_id")
        .agg(rarest_term)
    )
    anchor_hits_df = index.join(stage(phrases.join(anchors_df, "phrase_id")), "term")
    routed_phrases_df = anchor_hits_df.selectExpr(
        "segment as to_segment", "block as to_block", "phrase_id", "words"
    )

    all_blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1)))
    segments_df = postings_df.unionByName(
        index.filter(F.col("term").isNull()).withColumn("block", all_blocks)
    )
    cogrouped = segments_df.groupBy("segment", "block").cogroup(
        routed_phrases_df.groupBy("to_segment", "to_block")
    )
    return cogrouped.applyInArrow(
        lambda postings, queries: _match_in_segment(postings, queries, slop),
        _MATCHES_SCHEMA,
    )
