"""Benchmark decontamination: find passages from benchmark items in a corpus using its positional index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.llm.corpus import join_by_id, staging_tables, deduplicate_documents
from lidowatch.llm.phrase_index import (
    build_index,
    get_indexed_documents,
    search_index,
    extract_word_ngrams,
)
from lidowatch.sinks.workspace import Stage, materialize


def find_benchmark_matches(
    index: DataFrame, items: DataFrame, stage: Stage, window: int = 13, slop: int = 0
) -> DataFrame:
    """Find every occurrence of a word n-gram from ``items`` in a materialized index, using ``search_index``.

    Return ``doc_id``, ``start``, ``end``, an ``exact`` match flag, and the ``item_ids`` (as strings) of the items
    that contain the n-gram. An n-gram shared by several items is searched only once.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be at least 1 and slop must not be negative")
    item_ids = F.collect_set(
        F.ifnull(F.col("item_id").cast("string"), F.lit(""))
    ).alias("item_ids")
    ngrams = extract_word_ngrams(items, window).groupBy("words").agg(item_ids)
    # Materialize so that the generated ids stay stable if a downstream task is retried.
    phrases = stage(ngrams.withColumn("phrase_id", F.monotonically_increasing_id()))
    phrase_metadata = phrases.select(
        "phrase_id", F.size("words").alias("length"), "item_ids"
    )
    matches = search_index(index, phrases, stage, slop).join(
        phrase_metadata, "phrase_id"
    )
    return matches.selectExpr(
        "doc_id", "start", "end", "end - start = length as exact", "item_ids"
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches into ``spans``, with their total word count and matched item ids."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    begins_span = F.ifnull(
        F.col("start") > F.max("end").over(preceding_rows), F.lit(True)
    )
    span_start = F.max(F.when(F.col("begins_span"), F.col("start"))).over(doc_window)

    def collect_item_ids() -> Column:
        return F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("item_ids")))
        ).alias("item_ids")

    return (
        matches.withColumn("begins_span", begins_span)
        .withColumn("start", span_start)
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"), collect_item_ids())
        .groupBy("doc_id")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            collect_item_ids(),
        )
    )


def build_contamination_report(
    docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0, percent: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for every document.

    A word is a hit if it falls within a match of ``window`` consecutive words of an item, or of the whole item if
    it is shorter. A document is contaminated if it has hits and they make up at least ``percent`` percent of its
    words (the threshold is inclusive).

    Null or empty document and item texts have no words, and long texts are not truncated. A null item id becomes
    an empty string, and duplicate items count once. Null and duplicate ``doc_id`` values are handled as in
    ``deduplicate_documents``, and other columns are ignored. Empty ``items`` produces no hits, and empty ``docs``
    produces no rows.
    """
    with staging_tables(docs.sparkSession) as stage:
        index = stage(build_index(docs))
        hits = _aggregate_matches(
            find_benchmark_matches(index, items, stage, window, slop)
        )
        report = get_indexed_documents(index).join(hits, "doc_id", "left")
        return materialize(
            report.selectExpr(
                "doc_id",
                "n_words",
                "zeroifnull(n_hit) as n_hit",
                "ifnull(spans, array()) as spans",
                "ifnull(item_ids, array()) as item_ids",
                f"ifnull(100 * n_hit >= {percent} * n_words, false) as contaminated",
            ),
            "contamination",
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0, percent: int = 5
) -> DataFrame:
    """Deduplicate ``docs`` and drop those flagged by ``build_contamination_report``, keeping the input columns."""
    contaminated_ids = (
        build_contamination_report(docs, items, window, slop, percent)
        .filter("contaminated")
        .select("doc_id")
    )
    return join_by_id(deduplicate_documents(docs), contaminated_ids, "left_anti")
