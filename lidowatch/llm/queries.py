"""Queries that run the operators with default parameters on the full tables of a data directory.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding); reports that need other tables take them as DataFrames. A
``.sql`` file next to this module with the same name as a query defines its expected result in DuckDB SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lidowatch.llm.chat import compute_conversation_digests, format_conversations
from lidowatch.llm.clustering import cluster_embeddings
from lidowatch.llm.corpus import (
    is_held_out,
    read_corpus_table,
    deduplicate_documents,
    to_utf8_bytes,
)
from lidowatch.llm.decontamination import build_contamination_report
from lidowatch.llm.divergence import compute_source_divergence
from lidowatch.llm.jaccard import find_near_duplicate_groups, find_similar_pairs
from lidowatch.llm.language import fit_language_model, identify_language
from lidowatch.llm.lines import apply_keep_bitmap, build_line_keep_bitmaps
from lidowatch.llm.mixing import DataMixture, assign_cyclic_weights
from lidowatch.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    fit_personal_data_tagger,
)
from lidowatch.llm.quality import fit_quality_model, score_quality
from lidowatch.llm.recipes import find_exact_duplicate_groups
from lidowatch.llm.toxicity import ToxicityChain, fit_toxicity_chain, score_toxicity
from lidowatch.llm.urls import UrlRule, filter_urls, fit_url_model

SOURCE_WEIGHTS = (5, 2, 1)


def fit_moderation_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain on the two labelled categories: ``spam`` (quality 0), then ``toxic``."""
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - F.col("quality").try_cast("double")
    )
    return fit_toxicity_chain(
        read_corpus_table(spark, data_dir, "documents"), labels, ["spam", "toxic"]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_language(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped for appearing in ten or more documents, and checksum the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    texts_df = deduplicate_documents(docs).select(
        "doc_id", to_utf8_bytes().cast("string").alias("text")
    )
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return texts_df.join(build_line_keep_bitmaps(docs), "doc_id").select(
        "doc_id",
        (newline_count.cast("bigint") + 1).alias("n_lines"),
        "n_dropped",
        F.sha2(apply_keep_bitmap(F.col("text"), F.col("keep_bitmap")), 256).alias(
            "kept_sha256"
        ),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its probability for each category in the classifier chain."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_moderation_chain(spark, data_dir), reject=["toxic"]
    )
    return scored_df.select(
        "doc_id", F.col("rejected").alias("toxic"), "toxic_score", "spam_score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    groups_df = find_exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("text_sha256", F.lower(F.hex("text_sha256")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 13-grams, and which items they match."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_report(
    pages: DataFrame, rules: Sequence[UrlRule], labelled_df: DataFrame
) -> DataFrame:
    """Classify each page's URL by the longest matching rule, falling back to a model trained on ``labelled_df``."""
    classified_df = filter_urls(pages, rules, fit_url_model(labelled_df))
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def similar_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate edges between classes of identical shingle sets (keyed by lowest id), with class sizes."""
    edges_df, members_df = find_similar_pairs(
        read_corpus_table(spark, data_dir, "documents")
    )
    high_df, low_df = (
        members_df.groupBy("class_id").count().toDF(side, f"{side}_documents")
        for side in ("high", "low")
    )
    return (
        edges_df.join(high_df, "high")
        .join(low_df, "low")
        .select(*edges_df.columns, "high_documents", "low_documents")
    )


def chat_report(events: DataFrame) -> DataFrame:
    """Format each conversation in an event log and compute its digests from the formatted text."""
    return compute_conversation_digests(format_conversations(events))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id", is_held_out(), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words drawn from each document for a corpus-sized mixture with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return DataMixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).summary()


def personal_data_report(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum of the pattern-matched spans.

    The remaining spans, counted in ``n_learned``, come from a tagger trained on ``labelled_df`` (text, spans).
    """

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: ~span["learned"])
    return find_personal_data(docs, fit_personal_data_tagger(labelled_df)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("bigint").alias("n_learned"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language, and its 200 most overrepresented terms."""
    return compute_source_divergence(read_corpus_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with the cluster inertia, total inertia and centroid checksum."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    assignments_df, clusters_df = cluster_embeddings(
        embeddings, clusters=8, dimensions=64, seed=3
    )
    global_window = Window.partitionBy()
    total_inertia = F.when(
        F.every(F.isnotnull("inertia")).over(global_window),
        F.try_sum("inertia").over(global_window),
    )
    checksum = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    stats_df = clusters_df.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        total_inertia.alias("inertia"),
        checksum,
    )
    return assignments_df.join(F.broadcast(stats_df), "cluster").select(
        *assignments_df.columns, *stats_df.columns[1:]
    )
