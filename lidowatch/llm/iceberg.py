"""Find the terms that reach a minimum document frequency within their language, using prefix pruning.

A term's document frequency cannot exceed that of any of its prefixes, which is the pruning rule of iceberg queries
(Beyer and Ramakrishnan, 1999). The prefix length doubles at each level, and a prefix is counted only if its first half
met the threshold. Rare terms are therefore pruned as short prefixes, and an n-byte term takes about log n levels.

The texts are scanned once, in slices. Each document belongs to exactly one slice, so a prefix's per-slice distinct
document counts sum to the exact total, and even a very common word produces only one row per slice.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.llm.texts import (
    to_blobs,
    is_run_start,
    counts_to_offsets,
    slice_by_size,
    iter_text_slices,
)
from lidowatch.session import temporary_settings
from lidowatch.sinks.workspace import Stage

_FIRST_PREFIX_BYTES = 4
_SLICE_BYTES = 2**23
_PARTIAL_COUNTS_SCHEMA = "prefix binary, documents int, sources array<string>, counts array<int>, lang string, level int, complete int"


def _count_term_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms and parallel arrays of term index, text index and count, sorted by term and text."""
    words, word_counts = [], []
    for _, text_slice in iter_text_slices(texts):
        data = text_slice.lowered().data
        is_letter = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A))
        spans = text_slice.runs(is_letter)
        words.append(to_blobs(data[is_letter], counts_to_offsets(spans.lengths)))
        word_counts.append(spans.counts)
    encoded = pa.concat_arrays(words).dictionary_encode()
    keys = encoded.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        np.arange(len(texts)), np.concatenate(word_counts)
    )
    keys, counts = np.unique(keys, return_counts=True)
    return (
        encoded.dictionary,
        (keys >> 32).astype(np.int32),
        keys.astype(np.int32),
        counts.astype(np.int32),
    )


def _count_language_terms(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield per-level counts of ``complete`` terms and prefixes of longer terms. ``docs`` must be sorted by source."""

    def add_constant_columns(
        rows: pa.RecordBatch, level: int, complete: int
    ) -> pa.RecordBatch:
        constants = {
            "lang": docs["lang"][0],
            "level": np.int32(level),
            "complete": np.int32(complete),
        }
        for name, value in constants.items():
            rows = rows.append_column(name, pa.repeat(value, len(rows)))
        return rows

    terms, term_ids, doc_indices, counts = _count_term_occurrences(docs["text"])
    if not len(terms):
        return
    group_starts = np.flatnonzero(
        is_run_start(
            term_ids, docs["source"].dictionary_encode().indices.to_numpy()[doc_indices]
        )
    )
    offsets = pa.array(
        counts_to_offsets(np.bincount(term_ids[group_starts])), pa.int32()
    )
    term_counts = pa.record_batch(
        {
            "prefix": terms,
            "documents": np.bincount(term_ids).astype(np.int32),
            "sources": pa.ListArray.from_arrays(
                offsets, docs["source"].take(doc_indices[group_starts])
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, np.add.reduceat(counts, group_starts, dtype=np.int32)
            ),
        }
    )
    lengths = pc.binary_length(terms).to_numpy()
    is_pending = np.ones(len(terms), bool)
    for level in count():
        is_longer = lengths > _FIRST_PREFIX_BYTES << level
        yield add_constant_columns(
            term_counts.filter(is_pending & ~is_longer), level, complete=1
        )
        if not is_longer.any():
            return
        is_pending, term_ids, doc_indices = (
            is_longer,
            term_ids[is_longer[term_ids]],
            doc_indices[is_longer[term_ids]],
        )
        prefixes = pc.binary_slice(
            terms.filter(is_longer), 0, _FIRST_PREFIX_BYTES << level
        ).dictionary_encode()
        keys = np.sort(
            prefixes.indices.to_numpy().astype(np.int64)[np.cumsum(is_longer) - 1][
                term_ids
            ]
            << 32
            | doc_indices
        )
        doc_counts = np.bincount(keys[is_run_start(keys)] >> 32).astype(np.int32)
        null_columns = [
            pa.nulls(len(doc_counts), term_counts[name].type)
            for name in ("sources", "counts")
        ]
        yield add_constant_columns(
            pa.record_batch(
                [prefixes.dictionary, doc_counts, *null_columns], term_counts.schema
            ),
            level,
            complete=0,
        )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], portion_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), portion_bytes
        ):
            docs = batch[row_slice].sort_by(
                [("lang", "ascending"), ("source", "ascending")]
            )
            for start, end in pairwise(
                [0, *pc.run_end_encode(docs["lang"]).run_ends.to_pylist()]
            ):
                yield from _count_language_terms(docs[start:end])


def _aggregate_term_counts(terms: DataFrame, min_documents: int) -> DataFrame:
    """Sum per-source counts for complete terms that reach ``min_documents``, shuffling once before exploding the arrays."""
    term_window = Window.partitionBy("lang", "prefix")
    exploded = terms.repartition("lang", "prefix").select(
        "*", F.posexplode("sources").alias("place", "source")
    )
    source_counts = exploded.groupBy("lang", "prefix", "source").agg(
        F.expr("sum(counts[place]) as count"),
        F.expr("sum(if(place = 0, documents, 0)) as documents"),
    )
    return source_counts.select(
        "lang",
        F.col("prefix").cast("string").alias("term"),
        "source",
        "count",
        F.sum("count").over(term_window).alias("lang_count"),
        F.sum("documents").over(term_window).alias("lang_documents"),
        (F.col("source") == F.min("source").over(term_window)).alias("is_first"),
    ).filter(F.col("lang_documents") >= min_documents)


def find_frequent_terms(docs: DataFrame, stage: Stage, min_documents: int) -> DataFrame:
    """Return one row per ``lang``, ``term`` and ``source`` for terms in at least ``min_documents`` of a language's documents.

    ``docs`` must have one row per document with non-null ``lang``, ``source`` and binary ``text``. A term is a run of
    lowercased ASCII letters and non-ASCII characters. Each row has the term's ``count`` in the source, its
    ``lang_count`` and ``lang_documents`` across all sources, and an ``is_first`` flag marking the term's first row.
    """
    partial_counts = docs.mapInArrow(
        partial(_compute_partial_counts, portion_bytes=_SLICE_BYTES),
        _PARTIAL_COUNTS_SCHEMA,
    )
    # Keep a file writer open for every level so that the partitioned write does not need a sort.
    with temporary_settings(
        docs.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 64}
    ):
        partial_counts = stage(partial_counts, "level", "complete")
    level_results, frequent_prefixes = [], None
    for level in count():
        candidates = partial_counts.filter(F.col("level") == level)
        if frequent_prefixes is not None:
            parent_prefix = F.substring("prefix", 1, _FIRST_PREFIX_BYTES << level - 1)
            candidates = candidates.withColumn("parent", parent_prefix).join(
                frequent_prefixes, ["lang", "parent"], "left_semi"
            )
        level_results.append(
            stage(
                _aggregate_term_counts(candidates.filter("complete = 1"), min_documents)
            )
        )
        prefix_counts = (
            candidates.filter("complete = 0")
            .groupBy("lang", "prefix")
            .agg(F.sum("documents").alias("documents"))
        )
        frequent_prefixes = stage(
            prefix_counts.filter(F.col("documents") >= min_documents).selectExpr(
                "lang", "prefix as parent"
            )
        )
        if not frequent_prefixes.count():
            return reduce(DataFrame.union, level_results)
