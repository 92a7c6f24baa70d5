"""Language identification with a byte-level convolutional network, averaging predictions over sliding windows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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

UNDETERMINED = "und"
_KERNEL_WIDTHS = (2, 3, 4, 5)


class LanguageModel(NamedTuple):
    """A trained network and the language label of each of its outputs."""

    net: ByteConvNet
    languages: list[str]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities of each text, averaging the softmax over all its windows."""
        result = np.empty((len(texts), len(self.languages)))
        for rows, batch in iter_text_slices(texts):
            windows = build_sliding_windows(
                batch, self.net.window, max(_KERNEL_WIDTHS) - 1
            )
            result[rows] = mean_per_text(
                softmax(self.net.logits(batch, windows)), windows
            )
        return result


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 2**24,
    window: int = 96,
    steps: int = 500,
    filters: int | None = None,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, sampling at most ``max_rows`` documents and ``max_bytes`` of text.

    Documents missing an id, language or text are excluded. If none remain, the model's only language is ``und``.
    ``filters`` is the number of filters per kernel width. It defaults to one per language, with a minimum of 12.
    """
    if window < max(_KERNEL_WIDTHS):
        raise ValueError(
            f"a window must hold the widest filter, of {max(_KERNEL_WIDTHS)} bytes"
        )
    sample = collect_stratified_sample(docs, docs, ["lang"], max_rows, max_bytes)
    languages, labels = np.unique(
        np.array(sample.labels["lang"].to_pylist(), object), return_inverse=True
    )
    languages = languages.tolist() or [UNDETERMINED]
    net = train_convnet(
        Texts.of(sample.texts),
        labels,
        len(languages),
        window=window,
        widths=_KERNEL_WIDTHS,
        filters_per_width=filters or max(12, len(languages)),
        texts_per_step=64,
        windows_per_text=1,
        steps=steps,
        cut_share=0.5,
    )
    return LanguageModel(net, languages)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using the full text and no shuffle.

    A text that is null or has no letters gets ``und`` with score 0. A mixed-language text gets its dominant language,
    with a score close to that language's share. Ties go to the language that sorts first. Duplicate rows are
    preserved. Existing ``lang_pred`` and ``score`` columns are overwritten; all others pass through, including nulls.
    """

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        letter_mask = has_letter.to_numpy(zero_copy_only=False)
        label_indices = np.where(
            letter_mask, probabilities.argmax(axis=1), len(model.languages)
        )
        languages = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
        scores = pa.array(probabilities.max(axis=1).round(6) * letter_mask)
        return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])

    prediction = predict_language(to_utf8_bytes(), _has_letter())
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )
