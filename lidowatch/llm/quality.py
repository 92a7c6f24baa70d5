"""Document quality classifier: a byte-level CNN applied to overlapping chunks of the whole document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lidowatch.llm.convnet import (
    ByteConvNet,
    build_sliding_windows,
    mean_per_text,
    train_convnet,
)
from lidowatch.llm.corpus import to_utf8_bytes
from lidowatch.llm.learning import softmax
from lidowatch.llm.sampling import collect_stratified_sample
from lidowatch.llm.texts import Texts, iter_text_slices

_KERNEL_WIDTHS = (2, 3, 5)
_CHUNK_OVERLAP = 8


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 2**24,
    chunk: int = 128,
    steps: int = 500,
) -> ByteConvNet:
    """Train a classifier for ``labels.quality`` on at most ``max_rows`` documents and ``max_bytes`` of text.

    Only documents with text and a label of 0 or 1 (or false or true) are used; if there are none, every score is 0.5.
    The loss uses the mean over several chunks, as scoring does, since a low-quality document may have some good lines.
    """
    if chunk <= _CHUNK_OVERLAP:
        raise ValueError(
            f"a chunk must be longer than the {_CHUNK_OVERLAP} bytes that it shares with the next"
        )
    valid_labels_df = labels.withColumn(
        "quality", F.col("quality").try_cast("double")
    ).filter(F.col("quality").isin(0, 1))
    sample = collect_stratified_sample(
        docs,
        valid_labels_df.selectExpr("doc_id", "int(quality)"),
        ["quality"],
        max_rows,
        max_bytes,
    )
    return train_convnet(
        Texts.of(sample.texts),
        sample.labels["quality"].to_numpy().astype(int),
        classes=2,
        window=chunk,
        widths=_KERNEL_WIDTHS,
        filters_per_width=16,
        texts_per_step=24,
        windows_per_text=3,
        steps=steps,
    )


def predict_quality_scores(model: ByteConvNet, texts: pa.Array) -> np.ndarray:
    """Return each text's probability of being high quality, max-pooling filters per chunk and averaging chunk logits."""
    scores = np.empty(len(texts))
    for rows, text_slice in iter_text_slices(texts):
        chunks = build_sliding_windows(text_slice, model.window, _CHUNK_OVERLAP)
        scores[rows] = softmax(mean_per_text(model.logits(text_slice, chunks), chunks))[
            :, 1
        ] * (np.diff(text_slice.offsets) > 0)
    return scores.round(6)


def score_quality(
    docs: DataFrame, model: ByteConvNet, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) columns without a shuffle.

    Null or empty texts score 0, and long texts are not truncated. Duplicate rows are preserved. Other columns,
    including nulls, pass through unchanged, except that existing ``score`` and ``predicted`` columns are overwritten.
    """

    @F.arrow_udf("double")
    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.array(predict_quality_scores(model, texts))

    scored_df = docs.withColumn("score", predict_scores(to_utf8_bytes()))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
