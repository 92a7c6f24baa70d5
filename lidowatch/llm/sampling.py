"""Size-bounded stratified sampling of labelled texts for classifier training."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lidowatch.llm.corpus import to_utf8_bytes
from lidowatch.sinks.workspace import scratch_tables


class LabelledSample(NamedTuple):
    """Sampled texts as bytes, and a table with one column per label."""

    texts: pa.Array
    labels: pa.Table


def collect_stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> LabelledSample:
    """Collect up to ``max_rows`` whole, non-empty texts totalling at most ``max_bytes``, with their ``label_cols``.

    Each label combination contributes about the same number of rows until it is exhausted, so rare classes are
    represented and a trained model's probabilities reflect this balanced distribution. Label rows with no id, no value
    or no text are dropped before sampling, as are texts larger than a quarter of ``max_bytes``. Only the ``max_rows``
    sampled ids are broadcast, and only their texts enter the global sort that applies the byte limit. The sample size
    is logged.
    """
    label = F.struct(*[F.col(name) for name in label_cols])
    text_size = F.length("text")
    labels_df = (
        labels.dropna(subset="doc_id")
        .dropna("all", subset=list(label_cols))
        .select("doc_id", label.alias("label"))
    )
    texts_df = docs.select("doc_id", to_utf8_bytes().alias("text")).filter(
        text_size.between(1, max_bytes // 4)
    )
    sampling_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double") * F.col(
        "class_size"
    )
    sort_keys = ["place", "doc_id", "label"]
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    with scratch_tables(docs.sparkSession) as stage:
        labels_df = stage(
            labels_df.join(
                texts_df.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
            ).distinct()
        )
        class_sizes_df = labels_df.groupBy("label").agg(
            F.count("*").alias("class_size")
        )
        sampled_df = (
            labels_df.join(class_sizes_df, "label")
            .withColumn("place", sampling_key)
            .orderBy(*sort_keys)
            .limit(max_rows)
        )
        sample = (
            texts_df.join(F.broadcast(sampled_df), "doc_id")
            .groupBy(*sort_keys)
            .agg(F.max("text").alias("text"))
            .withColumn("bytes", F.sum(text_size).over(cumulative_window))
            .filter(F.col("bytes") <= max_bytes)
            .select("text", "label")
            .toArrow()
        )
    level = logging.INFO if len(sample) else logging.WARNING
    logging.getLogger(__name__).log(
        level, "learning %s from %d texts", ", ".join(label_cols), len(sample)
    )
    return LabelledSample(
        sample["text"].combine_chunks(),
        pa.Table.from_struct_array(sample["label"].combine_chunks()),
    )
