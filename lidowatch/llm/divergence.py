"""Measure how term distributions diverge between the sources of a language, and which terms contribute most.

Relative frequencies use add-one smoothing and are stored as fixed-point integers scaled by 10**9. Two frequencies p
and q contribute the chi-squared term floor((p - q)**2 / q), so all sums are exact regardless of aggregation order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.llm.corpus import staging_tables, deduplicate_documents, to_utf8_bytes
from lidowatch.llm.iceberg import find_frequent_terms
from lidowatch.llm.texts import counts_to_offsets, ranges
from lidowatch.operators.merge import top_n_per_key
from lidowatch.sinks.workspace import materialize

_GROUP_KEYS = ["lang", "source"]
_FIXED_POINT_SCALE = 10**9
_COUNTS_PER_BUCKET = 2**18
_PAIRS_PER_BLOCK = 2**22


def _smoothed_frequency(count: str, total: str) -> Column:
    """Compute 1 + floor(scale * (count + 1) / total), falling back to decimal where the product could overflow bigint."""
    template = "({} + 1) * " + f"{_FIXED_POINT_SCALE} div {total}"
    bigint_expr = template.format(f"bigint({count})")
    decimal_expr = template.format(f"cast({count} as decimal(20))")
    return F.expr(
        f"1 + if({count} < {2**62 // _FIXED_POINT_SCALE}, {bigint_expr}, {decimal_expr})"
    )


def _build_source_groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row per language and source, with the smoothed source ``total`` and ``lang_total``.

    Each language's terms are hash-partitioned into ``buckets`` and its sources into ``blocks``, which bounds a task's
    input size and the number of pairs it writes.
    """
    source_totals = counts.groupBy(_GROUP_KEYS).agg(
        F.sum("count").alias("words"),
        F.count_if("is_first").alias("terms"),
        F.count("*").alias("counts"),
    )
    groups = (
        docs.select(_GROUP_KEYS)
        .distinct()
        .join(source_totals, _GROUP_KEYS, "left")
        .fillna(0)
    )
    lang_window = Window.partitionBy("lang")
    num_words, num_terms, num_rows, num_sources = (
        F.sum(column).over(lang_window)
        for column in ("words", "terms", "counts", F.lit(1))
    )
    return groups.select(
        *_GROUP_KEYS,
        F.greatest(F.col("words") + num_terms, F.lit(1)).alias("total"),
        (num_words + num_terms).alias("lang_total"),
        (F.floor(num_rows / _COUNTS_PER_BUCKET) + 1).alias("buckets"),
        F.least(
            F.ceil(num_sources * num_sources / _PAIRS_PER_BLOCK), num_sources
        ).alias("blocks"),
    )


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare_sources(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the divergence of each ``in_block`` source from every other source, over one bucket of a language's terms.

    A row with a null term holds its source's default frequency for unseen terms. Terms that occur in only one source
    of a pair are summed from a histogram of that source's frequencies, so only shared terms are processed individually.
    """
    rows = pa.concat_batches(list(batches))
    default_rows = rows.filter(rows["term"].is_null())
    rows = rows.filter(rows["term"].is_valid())
    sources = default_rows["source"]
    default_freqs = default_rows["p"].to_numpy()
    terms = rows["term"].dictionary_encode()
    term_order = np.argsort(terms.indices)
    columns = (
        terms.indices,
        pc.index_in(rows["source"], sources).cast(pa.int64()),
        rows["p"],
    )
    term_ids, source_ids, freqs = (column.to_numpy()[term_order] for column in columns)
    sources_per_term = np.bincount(term_ids)
    terms_per_source = np.bincount(source_ids, minlength=len(sources))
    term_offsets, (hist_keys, hist_counts) = counts_to_offsets(
        sources_per_term
    ), np.unique(source_ids << 32 | freqs, return_counts=True)

    source_order = np.argsort(source_ids)
    source_offsets = counts_to_offsets(terms_per_source)
    for source_id in pc.indices_nonzero(default_rows["in_block"]).to_pylist():
        source_rows = source_order[
            source_offsets[source_id] : source_offsets[source_id + 1]
        ]
        # Start as if this source had no terms, add its terms as if no other source had them, then correct for shared terms.
        divergences = (
            len(terms.dictionary) - terms_per_source - len(source_rows)
        ) * _chi_square_terms(default_freqs[source_id], default_freqs)
        np.add.at(
            divergences,
            hist_keys >> 32,
            hist_counts
            * _chi_square_terms(default_freqs[source_id], hist_keys & 0xFFFFFFFF),
        )
        for freq, num_terms in zip(*np.unique(freqs[source_rows], return_counts=True)):
            divergences += num_terms * _chi_square_terms(freq, default_freqs)
        shared_rows = ranges(
            term_offsets[term_ids[source_rows]], sources_per_term[term_ids[source_rows]]
        )
        p = np.repeat(freqs[source_rows], sources_per_term[term_ids[source_rows]])
        q = freqs[shared_rows]
        q_default = default_freqs[source_ids[shared_rows]]
        correction = (
            _chi_square_terms(p, q)
            - _chi_square_terms(p, q_default)
            - _chi_square_terms(default_freqs[source_id], q)
            + _chi_square_terms(default_freqs[source_id], q_default)
        )
        np.add.at(divergences, source_ids[shared_rows], correction)
        key_columns = {
            name: pa.repeat(value, len(sources))
            for name, value in zip(_GROUP_KEYS, (key[0], sources[source_id]))
        }
        yield pa.record_batch(
            {**key_columns, "item": sources, "value": divergences}
        ).filter(np.arange(len(sources)) != source_id)


def _pairs(frequencies: DataFrame, groups: DataFrame) -> DataFrame:
    term_rows = frequencies.select(
        *_GROUP_KEYS,
        F.pmod(F.xxhash64("term"), "buckets").alias("bucket"),
        "term",
        "p",
        "blocks",
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))
    default_rows = groups.select(
        *_GROUP_KEYS,
        all_buckets,
        F.lit(None),
        _smoothed_frequency("0", "total"),
        "blocks",
    )
    replicated = term_rows.union(default_rows).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    replicated = replicated.withColumn(
        "in_block", F.pmod(F.xxhash64("source"), "blocks") == F.col("block")
    ).drop("blocks")
    schema = "lang string, source string, item string, value bigint"
    partial_sums = replicated.groupBy("lang", "bucket", "block").applyInArrow(
        _compare_sources, schema
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def compute_source_divergence(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return two rankings (``item``, ``value``, ``rank``) per ``lang`` and ``source``, distinguished by ``part``.

    A language's vocabulary is the terms (see ``iceberg.find_frequent_terms``) that occur in at least ``min_documents``
    of its documents. Part ``pair`` holds the source's divergence from each other source in the language, summed over
    the vocabulary, so its size is quadratic in the number of sources. Part ``term`` holds the ``top_terms`` terms most
    overrepresented in the source relative to its language. Rows are ranked by descending value, with ties broken by
    the item's byte order.

    A null text, language or source is treated as an empty string. A source with no vocabulary terms is still compared,
    and all divergences are 0 in a language with an empty vocabulary. Texts and terms are never truncated; a task needs
    about 12 times the size of its longest text in memory. Null and duplicate ids are handled as in
    ``deduplicate_documents``, while identical texts with different ids count separately. Other columns are ignored,
    and empty input produces no rows.
    """
    if min_documents < 1 or top_terms < 0:
        raise ValueError(
            "min_documents must be at least 1 and top_terms must not be negative"
        )
    key_columns = [
        to_utf8_bytes(name).cast("string").alias(name) for name in _GROUP_KEYS
    ]
    docs = deduplicate_documents(docs.select("doc_id", *key_columns, "text")).select(
        *_GROUP_KEYS, to_utf8_bytes().alias("text")
    )
    sort_order = [F.desc("value"), "item"]
    with staging_tables(docs.sparkSession) as stage:
        counts = find_frequent_terms(docs, stage, min_documents)
        groups = stage(_build_source_groups(docs, counts))
        frequency_columns = {
            "p": _smoothed_frequency("count", "total"),
            "q": _smoothed_frequency("lang_count", "lang_total"),
        }
        frequencies = counts.join(groups, _GROUP_KEYS).withColumns(frequency_columns)
        overrepresented = frequencies.filter("p > q").selectExpr(
            *_GROUP_KEYS, "term as item", "(p - q) * (p - q) div q as value"
        )
        rank = F.row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(*sort_order))
        pairs = _pairs(frequencies, groups).withColumns(
            {"rank": rank, "part": F.lit("pair")}
        )
        terms = top_n_per_key(
            overrepresented, _GROUP_KEYS, sort_order, top_terms, "rank"
        ).withColumn("part", F.lit("term"))
        return materialize(
            pairs.union(terms).select(*_GROUP_KEYS, "part", "item", "value", "rank"),
            "divergence",
        )
