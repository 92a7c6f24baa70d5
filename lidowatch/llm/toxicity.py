"""Toxicity scoring with a classifier chain (Read et al., 2009): each model also uses the earlier categories' scores.

A model trained on the earlier models' in-sample predictions would overweight them, so it is trained on out-of-fold
probabilities, which are as noisy as those it receives at inference time.

The chain scores overlapping fixed-size passages, and a text's score is the maximum over its passages. Among many clean
passages one will score high by chance, so the maximum log-odds are corrected for multiple comparisons, using a tail
distribution that is also estimated out of fold. Length alone therefore does not cause a rejection, and a toxic passage
is not diluted by a long text.
"""

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidowatch.llm.corpus import to_utf8_bytes
from lidowatch.llm.learning import LogisticModel, SparseRows, fit_logistic, sigmoid
from lidowatch.llm.sampling import collect_stratified_sample
from lidowatch.llm.texts import (
    Texts,
    is_run_start,
    is_alphanumeric,
    is_space,
    counts_to_offsets,
    iter_text_slices,
)

# Prefixes of these lengths approximate stemming, so that unseen inflections of a known word still match.
_STEM_BYTES = (4, 5, 6, 7)
_TERM_FILTER_MASK = 2**18 - 1
# A passage consists of two adjacent blocks of a text.
_BLOCK_BYTES = 1500


def _extract_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and hashes of the lowercased words, word prefixes and punctuation runs."""
    texts = texts.lowered()
    in_word = is_alphanumeric(texts.data)
    words = texts.runs(in_word)
    punctuation = texts.runs(~in_word & ~is_space(texts.data))
    starts = [words.starts, punctuation.starts]
    hashes = [
        texts.hashes(words.starts, words.lengths),
        texts.hashes(punctuation.starts, punctuation.lengths),
    ]
    for prefix_length in _STEM_BYTES:
        starts.append(words.starts[words.lengths > prefix_length])
        hashes.append(
            ~texts.hashes(starts[-1], np.full(len(starts[-1]), prefix_length))
        )
    return np.concatenate(starts), np.concatenate(hashes).view(np.int64)


class _Terms(NamedTuple):
    """The distinct terms of each text, as parallel arrays of text indices and term hashes."""

    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Terms":
        term_batches = [(np.empty(0, np.int32), np.empty(0, np.int64))]
        for rows, batch in iter_text_slices(texts):
            starts, hashes = _extract_terms(batch)
            encoded = pa.array(hashes).dictionary_encode()
            packed_keys = np.sort(
                (np.searchsorted(batch.offsets, starts, "right") - 1) << 32
                | encoded.indices.to_numpy()
            )
            text_indices, term_indices = np.divmod(
                packed_keys[is_run_start(packed_keys)], 2**32
            )
            term_batches.append(
                (
                    (rows.start + text_indices).astype(np.int32),
                    encoded.dictionary.to_numpy()[term_indices],
                )
            )
        return cls(*map(np.concatenate, zip(*term_batches)))


class _Passages(NamedTuple):
    """Passage offsets per text, passage sizes in bytes, and the passage index and hash of each candidate term."""

    offsets: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, vocabulary: np.ndarray) -> "_Passages":
        """Split texts into passages, reading long texts in chunks.

        A hash prefilter keeps only the terms in ``vocabulary``, plus some false positives.
        """
        term_filter = np.zeros(_TERM_FILTER_MASK + 1, bool)
        term_chunks = [np.empty((2, 0), np.int64)]
        term_filter[vocabulary & _TERM_FILTER_MASK] = True
        for offset, chunk in texts.pieces():
            starts, hashes = _extract_terms(chunk)
            is_candidate = term_filter[hashes & _TERM_FILTER_MASK]
            term_chunks.append([starts[is_candidate] + offset, hashes[is_candidate]])
        (starts, hashes), sizes = np.hstack(term_chunks), np.diff(texts.offsets)
        text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        passage_counts = np.maximum((sizes - 1) // _BLOCK_BYTES, 1)
        passage_indices = (
            starts - texts.offsets[text_indices]
        ) // _BLOCK_BYTES - np.array([[0], [1]])
        offsets = counts_to_offsets(passage_counts)
        in_bounds = (passage_indices >= 0) & (
            passage_indices < passage_counts[text_indices]
        )
        sizes = np.repeat(np.minimum(sizes, 2 * _BLOCK_BYTES), passage_counts)
        return cls(
            offsets,
            sizes,
            (offsets[text_indices] + passage_indices)[in_bounds],
            np.stack([hashes, hashes])[in_bounds],
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each passage."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def densities(self, vocabulary: np.ndarray) -> SparseRows:
        """Return a term frequency matrix with a row per passage and a column per term of the sorted ``vocabulary``.

        Each value is the square root of the length-normalized term count, capped at 2. The length norm grows from 1
        for an empty passage to 2 for a passage of one block or more.
        """
        in_vocabulary = np.isin(self.hashes, vocabulary)
        packed_keys = self.rows[in_vocabulary] << 32 | np.searchsorted(
            vocabulary, self.hashes[in_vocabulary]
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        rows, columns = np.divmod(packed_keys, 2**32)
        length_norms = np.minimum(1 + self.sizes[rows] / _BLOCK_BYTES, 2)
        return SparseRows(
            rows,
            columns,
            np.minimum(np.sqrt(counts / length_norms), 2),
            (len(self.sizes), len(vocabulary)),
        )


class Tail(NamedTuple):
    """Exponential model of the upper tail of clean passages' log-odds.

    A fraction ``share`` of clean passages reaches ``level``. That fraction decays by a factor of e for each further
    increase of ``scale``.
    """

    share: float = 1.0
    level: float = 0.0
    scale: float = 0.0

    @classmethod
    def of(cls, clean_scores: np.ndarray) -> "Tail":
        """Fit to the top sqrt(n) of n scores using their 90th percentile, which is robust to a few wrong labels."""
        if not len(clean_scores):
            return cls()
        top_scores = np.sort(clean_scores)[-isqrt(len(clean_scores)) :]
        return cls(
            len(top_scores) / len(clean_scores),
            top_scores[0],
            (np.quantile(top_scores, 0.9) - top_scores[0]) / np.log(10),
        )

    def allowance(self, passages: np.ndarray, false_positive_rate: float) -> np.ndarray:
        """Return the multiple-comparisons correction, in log-odds, for the given passage counts.

        This is the score that the maximum of that many clean passages exceeds at ``false_positive_rate``, minus the
        equivalent score for a single passage. Both are floored at zero (even odds).
        """

        def critical_value(count: np.ndarray | int) -> np.ndarray:
            return np.maximum(
                self.level
                + self.scale * np.log(count * self.share / false_positive_rate),
                0,
            )

        return critical_value(passages) - critical_value(1)


class CategoryModel(NamedTuple):
    """Classifier for one category. Its features are term frequencies, then the earlier categories' probabilities."""

    vocabulary: np.ndarray
    regression: LogisticModel
    tail: Tail = Tail()

    def log_odds(self, passages: _Passages, earlier: np.ndarray) -> np.ndarray:
        """Return the category's log-odds for each passage."""
        return (
            passages.densities(self.vocabulary)
            .beside(earlier)
            .dot(self.regression.weights)
            + self.regression.bias
        )


def _select_discriminative_terms(
    terms: _Terms, is_positive: np.ndarray, is_negative: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the terms most associated with positive texts, and their log lift over negatives."""
    vocabulary, positive_counts = np.unique(
        terms.hashes[is_positive[terms.owners]], return_counts=True
    )
    negative_hashes = np.sort(terms.hashes[is_negative[terms.owners]])
    negative_counts = np.searchsorted(
        negative_hashes, vocabulary, "right"
    ) - np.searchsorted(negative_hashes, vocabulary)
    # Smooth each term with one pseudocount, split between the classes in proportion to their total term counts.
    prior = (positive_counts.sum() + 1) / (
        positive_counts.sum() + len(negative_hashes) + 2
    )
    lift = np.log((positive_counts / prior + 1) / (negative_counts / (1 - prior) + 1))
    positive_rate = (positive_counts + prior) / (positive_counts + negative_counts + 1)
    log_likelihood_ratio = positive_counts * np.log(
        positive_rate / prior
    ) + negative_counts * np.log((1 - positive_rate) / (1 - prior))
    # Among n terms, some reach a log-likelihood ratio of almost log n by chance alone.
    significant = np.flatnonzero(
        (lift > 1) & (log_likelihood_ratio > 0.6 * np.log(len(vocabulary) + 1))
    )
    selected = np.sort(
        significant[
            np.argsort(-log_likelihood_ratio[significant], kind="stable")[:max_terms]
        ]
    )
    return vocabulary[selected], lift[selected]


def _fit_link(
    passages: _Passages,
    earlier: np.ndarray,
    labels: np.ndarray,
    vocabulary: np.ndarray,
    lift: np.ndarray,
) -> CategoryModel:
    """Fit one category's model on each text's top passage, ranked by lift-weighted term frequency.

    Texts with a NaN label are skipped. Terms with a higher lift are regularized less.
    """
    densities = passages.densities(vocabulary)
    top_passages = np.lexsort([-densities.dot(lift), passages.owners()])[
        passages.offsets[:-1]
    ][~np.isnan(labels)]
    rows, columns, values, (_, feature_count) = densities.beside(earlier)
    is_selected = np.isin(rows, top_passages)
    features = SparseRows(
        np.searchsorted(top_passages, rows[is_selected]),
        columns[is_selected],
        values[is_selected],
        (len(top_passages), feature_count),
    )
    penalty = np.concatenate([20 / lift**4, np.ones(earlier.shape[1])])
    return CategoryModel(
        vocabulary, fit_logistic(features, labels[~np.isnan(labels)], penalty)
    )


def _fit_category_models(
    texts: pa.Array, labels: Sequence[np.ndarray], folds: int, max_terms: int
) -> list[CategoryModel]:
    """Fit each category's model once per held-out fold for out-of-fold scores, then once more on all texts."""
    terms = _Terms.of(texts)
    fold_ids = np.arange(len(texts)) % folds
    train_labels = [
        [np.where(fold_ids == fold, np.nan, targets) for fold in range(folds + 1)]
        for targets in labels
    ]
    selected_terms = [
        [
            _select_discriminative_terms(terms, targets == 1, targets == 0, max_terms)
            for targets in per_fold
        ]
        for per_fold in train_labels
    ]
    passages = _Passages.of(
        Texts.of(texts),
        np.concatenate(
            [vocabulary for per_fold in selected_terms for vocabulary, _ in per_fold]
        ),
    )
    text_indices, models = passages.owners(), []
    out_of_fold = np.empty((len(text_indices), len(labels)))
    for index, targets in enumerate(labels):
        earlier = sigmoid(out_of_fold[:, :index])
        fold_models = [
            _fit_link(passages, earlier, fold_labels, *fold_terms)
            for fold_labels, fold_terms in zip(
                train_labels[index], selected_terms[index]
            )
        ]
        out_of_fold[:, index] = np.choose(
            fold_ids[text_indices],
            [model.log_odds(passages, earlier) for model in fold_models[:-1]],
        )
        models.append(
            fold_models[-1]._replace(
                tail=Tail.of(out_of_fold[targets[text_indices] == 0, index])
            )
        )
    return models


class ToxicityChain(NamedTuple):
    """A fitted classifier chain: the categories in prediction order, and their models.

    ``false_alarms`` is the target false positive rate: the fraction of long clean texts that may score above 0.5.
    """

    categories: list[str]
    links: list[CategoryModel]
    false_alarms: float = 0.05

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text. An empty text scores 0 in every category."""
        passages = _Passages.of(
            Texts.of(texts), np.concatenate([model.vocabulary for model in self.links])
        )
        log_odds = np.empty((len(passages.sizes), len(self.links)))
        first_passages = passages.offsets[:-1]
        for index, model in enumerate(self.links):
            log_odds[:, index] = model.log_odds(passages, sigmoid(log_odds[:, :index]))
        corrections = [
            model.tail.allowance(np.diff(passages.offsets), self.false_alarms)
            for model in self.links
        ]
        corrected_log_odds = np.maximum.reduceat(log_odds, first_passages) - np.stack(
            corrections, axis=1
        )
        return sigmoid(corrected_log_odds) * (passages.sizes[first_passages, None] > 0)


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 4000,
    max_bytes: int = 2**24,
    folds: int = 4,
    max_terms: int = 5000,
    false_alarms: float = 0.05,
) -> ToxicityChain:
    """Fit a chain on the 0/1 ``categories`` columns of ``labels``, using up to ``max_rows`` rows and ``max_bytes``.

    A null label excludes the document from that category only. A category without any labels scores 0.5.
    Each model keeps its ``max_terms`` most discriminative terms, selected separately within each fold. If the labelled
    documents exceed the limits, the sample is class-balanced, and the probabilities reflect that balanced distribution.
    """
    if not 2 <= folds <= 32 or not 0 < false_alarms < 1:
        raise ValueError("folds must be from 2 to 32, and false_alarms between 0 and 1")
    sample = collect_stratified_sample(docs, labels, categories, max_rows, max_bytes)
    targets = [
        np.sign(column.cast(pa.float64()).to_numpy())
        for column in sample.labels.columns
    ]
    return ToxicityChain(
        list(categories),
        _fit_category_models(sample.texts, targets, folds, max_terms),
        false_alarms,
    )


def _build_score_columns(chain: ToxicityChain) -> dict[str, Column]:
    @F.arrow_udf("array<double>")
    def probabilities(texts: pa.Array) -> pa.Array:
        values = pa.array(chain.probabilities(texts).round(6).ravel())
        return pa.FixedSizeListArray.from_arrays(values, len(chain.links)).cast(
            pa.list_(pa.float64())
        )

    scores = probabilities(to_utf8_bytes())
    return {category: scores[index] for index, category in enumerate(chain.categories)}


def _is_rejected(
    scores: dict[str, Column], reject: Sequence[str] | None, threshold: float
) -> Column:
    reject_categories = list(scores if reject is None else reject)
    if not reject_categories or not scores.keys() >= set(reject_categories):
        raise ValueError(
            f"reject must name one or more of the chain's categories: {', '.join(scores)}"
        )
    return (
        F.array_max(F.array(*[scores[category] for category in reject_categories]))
        > threshold
    )


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``<category>_score`` column for each category and a ``rejected`` flag, without a shuffle.

    A row is rejected if any category in ``reject`` (all by default) scores strictly above ``threshold``.
    Null or empty texts score 0. Long texts are scored in full, in 1 MiB chunks. Duplicate rows are preserved, and
    other columns, including their nulls, pass through unchanged unless an added column has the same name.
    """
    scores = _build_score_columns(chain)
    score_columns = {f"{category}_score": score for category, score in scores.items()}
    return docs.withColumns(
        {**score_columns, "rejected": _is_rejected(scores, reject, threshold)}
    )


def drop_toxic(
    docs: DataFrame,
    chain: ToxicityChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would reject, keeping the input schema."""
    return docs.filter(~_is_rejected(_build_score_columns(chain), reject, threshold))
