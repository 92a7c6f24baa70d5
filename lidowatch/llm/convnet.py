"""A small byte-level convolutional network: embedding, filters of several widths, max pooling and a linear layer.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014), using bytes instead of words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lidowatch.llm.learning import Adam, softmax
from lidowatch.llm.texts import Spans, Texts, ranges

_PADDING_TOKEN = 256
_EMBEDDING_SIZE = 8
# Byte positions per forward pass, kept small so that the feature maps fit in the CPU cache.
_BATCH_POSITIONS = 4096


def build_sliding_windows(texts: Texts, length: int, overlap: int) -> Spans:
    """Build windows covering every byte of each text, with adjacent windows sharing at least ``overlap`` bytes.

    The last window is aligned to the end of the text. A text shorter than ``length``, including an empty one,
    produces a single short window.
    """
    text_lengths = np.diff(texts.offsets)
    stride = length - overlap
    max_shifts = np.maximum(text_lengths - length, 0)
    counts = -(-max_shifts // stride) + 1
    shifts = np.minimum(ranges(0, counts) * stride, np.repeat(max_shifts, counts))
    return Spans(
        np.repeat(texts.offsets[:-1], counts) + shifts,
        np.repeat(np.minimum(text_lengths, length), counts),
        counts,
    )


def mean_per_text(values: np.ndarray, windows: Spans) -> np.ndarray:
    """Average ``values``, which has one row per window, over the windows of each text."""
    group_starts = np.cumsum(windows.counts) - windows.counts
    return (
        np.add.reduceat(values.astype(np.float64), group_starts)
        / windows.counts[:, None]
    )


class ByteConvNet(NamedTuple):
    """Weights of a convolutional network whose inputs are windows of ``window`` bytes.

    Each row of ``kernels`` is one filter, zero-padded to the maximum width so a single matrix product applies them all.
    """

    window: int
    embedding: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def symbols(
        self, padded_data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return byte tokens indexed by (position, window), filling short windows with the padding token."""
        positions = np.arange(self.window)[:, None]
        return np.where(
            positions < lengths,
            padded_data[starts + positions],
            np.intp(_PADDING_TOKEN),
        )

    def patches(self, tokens: np.ndarray) -> np.ndarray:
        """Return a strided view of embedding patches at the widest filter size: (position, kernel column, window)."""
        embedded = (
            self.embedding.take(tokens, axis=0)
            .transpose(0, 2, 1)
            .reshape(-1, tokens.shape[1])
        )
        return sliding_window_view(embedded, self.kernels.shape[1], axis=0)[
            ::_EMBEDDING_SIZE
        ].transpose(0, 2, 1)

    def logits(self, texts: Texts, windows: Spans) -> np.ndarray:
        """Compute the class logits for each window."""
        padded_data = np.pad(texts.data, (0, self.window))
        batch_size = max(1, _BATCH_POSITIONS // self.window)
        logits = np.empty(
            (len(windows.starts), len(self.output_bias)), self.output.dtype
        )
        for start in range(0, len(logits), batch_size):
            batch = slice(start, start + batch_size)
            feature_maps = self.kernels @ self.patches(
                self.symbols(padded_data, windows.starts[batch], windows.lengths[batch])
            )
            logits[batch] = (
                np.maximum(feature_maps.max(axis=0).T + self.kernel_bias, 0)
                @ self.output
            )
        return logits + self.output_bias

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Each label is compared with the mean logits of an equally sized group of consecutive windows.
        """
        patches = self.patches(tokens)
        feature_maps = self.kernels @ patches
        max_positions = feature_maps.argmax(axis=0)
        hidden = np.maximum(
            np.take_along_axis(feature_maps, max_positions[None], axis=0)[0].T
            + self.kernel_bias,
            0,
        )
        logits = (hidden @ self.output + self.output_bias).reshape(
            len(labels), -1, len(self.output_bias)
        )
        grad_logits = softmax(logits.mean(axis=1))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits = np.repeat(grad_logits, logits.shape[1], axis=0) / len(hidden)
        # Max pooling backpropagates only to the argmax position of each filter.
        grad_pooled = (self.output @ grad_logits.T) * (hidden.T > 0)
        window_indices = np.arange(len(hidden))
        tap_offsets = np.arange(self.kernels.shape[1] // _EMBEDDING_SIZE)
        grad_kernels = np.einsum(
            "fw,fwk->fk", grad_pooled, patches[max_positions, :, window_indices]
        )
        pooled_tokens = tokens[
            max_positions[:, :, None] + tap_offsets, window_indices[:, None]
        ].ravel()
        grad_per_token = (grad_pooled[:, :, None] * self.kernels[:, None]).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [
                np.bincount(pooled_tokens, column, _PADDING_TOKEN + 1)
                for column in grad_per_token.T
            ],
            axis=1,
        )
        return [
            grad_embedding,
            grad_kernels,
            grad_pooled.sum(axis=1),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def train_convnet(
    texts: Texts,
    labels: np.ndarray,
    classes: int,
    *,
    window: int,
    widths: Sequence[int],
    filters_per_width: int,
    texts_per_step: int,
    windows_per_text: int,
    steps: int,
    cut_share: float = 0.0,
    seed: int = 0,
) -> ByteConvNet:
    """Train a network on windows sampled at random from labelled texts. With no training data, all logits are zero.

    A ``cut_share`` fraction of the windows is truncated, so the model learns short texts even if the sample has none.
    """
    rng = np.random.default_rng(seed)
    fan_in = np.repeat(widths, filters_per_width)[:, None] * _EMBEDDING_SIZE
    kernel_mask = np.arange(fan_in.max()) < fan_in
    weights = [
        rng.normal(size=(_PADDING_TOKEN + 1, _EMBEDDING_SIZE)) / 2,
        rng.normal(size=kernel_mask.shape) * kernel_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        np.zeros((len(fan_in), classes)),
        np.zeros(classes),
    ]
    weights = [array.astype(np.float32) for array in weights]
    model = ByteConvNet(window, *weights)
    optimizer = Adam(weights, 0.02, steps)
    padded_data = np.pad(texts.data, (0, window))
    text_lengths = np.diff(texts.offsets)
    for _ in range(steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=texts_per_step)
        text_indices = np.repeat(batch_indices, windows_per_text)
        starts = texts.offsets[text_indices] + rng.integers(
            np.maximum(text_lengths[text_indices] - window, 0) + 1
        )
        lengths = np.where(
            rng.random(len(text_indices)) < cut_share,
            rng.integers(1, window, len(text_indices)),
            window,
        )
        gradients = model.gradients(
            model.symbols(
                padded_data, starts, np.minimum(text_lengths[text_indices], lengths)
            ),
            labels[batch_indices],
        )
        gradients[1] *= kernel_mask
        optimizer.step(gradients)
    return model
