"""Span tagging with a conditional random field (CRF) over word-shape features.

A token is a word or a single other character, and each line is one sequence. States follow the BIO scheme: state 0 is
outside any span, and each span type has one state for its first token and one for the remaining tokens.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lidowatch.llm.crf import LinearChainCRF, train_crf
from lidowatch.llm.texts import Texts, is_run_start, is_space, ranges, mix64

PIECE_BYTES = 2**16
_LOWER, _UPPER, _DIGIT, _FOREIGN = 1, 2, 4, 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
(
    _BYTE_CLASSES[0x61:0x7B],
    _BYTE_CLASSES[0x41:0x5B],
    _BYTE_CLASSES[0x30:0x3A],
    _BYTE_CLASSES[0x80:],
) = (_LOWER, _UPPER, _DIGIT, _FOREIGN)
_LENGTH_CLASSES = np.searchsorted([1, 2, 3, 4, 5, 8, 12, 19, 31], np.arange(33))
# Relative token positions in the context window of each attribute: shape, shape with length, and word.
_CONTEXT_OFFSETS = [(-2, -1, 0, 1, 2), (-1, 0, 1), (-3, -2, -1, 0, 1, 2)]
_CONTEXT_RADIUS = max(abs(shift) for shifts in _CONTEXT_OFFSETS for shift in shifts)
_EDGE, _UNKNOWN, _FIRST_KNOWN = 0, 1, 2


class TaggedSpans(NamedTuple):
    """Tagged spans, stored as span type indices and start and end byte offsets into a batch of texts."""

    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Tokens(NamedTuple):
    """Token byte offsets, token counts per line, and token attributes in the order of ``_CONTEXT_OFFSETS``."""

    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    attributes: list[np.ndarray]

    @classmethod
    def of(cls, texts: Texts) -> "_Tokens":
        """Tokenize the texts and compute each token's attributes.

        A shape encodes the class of the first character (or the punctuation character itself), all character classes
        in the token, and whether whitespace precedes it.
        """
        classes = _BYTE_CLASSES[texts.data]
        non_space = np.pad(~is_space(texts.data), 1)
        in_word = np.pad(classes > 0, 1)
        continues_word = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(non_space[1:] ^ continues_word)
        ends = np.flatnonzero(non_space[:-1] ^ continues_word)
        line_breaks = np.sort(
            np.concatenate([texts.offsets, np.flatnonzero(texts.data == 0x0A)])
        )
        follows_non_space = non_space[:-1].copy()
        follows_non_space[texts.offsets] = False

        first_char_codes = np.where(
            classes[starts] > 0, classes[starts] | 0x80, texts.data[starts]
        ).astype(np.uint64)
        shapes = (
            first_char_codes << 5
            | np.bitwise_or.reduceat(classes, starts) << 1
            | follows_non_space[starts]
        )
        shapes_with_length = shapes << 4 | _LENGTH_CLASSES.take(
            ends - starts, mode="clip"
        ).astype(np.uint64)
        word_hashes = texts.lowered().hashes(starts, np.minimum(ends - starts, 8))
        return cls(
            starts,
            ends,
            np.diff(np.searchsorted(starts, line_breaks)),
            [mix64(shapes), mix64(shapes_with_length), word_hashes],
        )

    def features(self, vocabularies: Sequence[np.ndarray]) -> tuple[np.ndarray, int]:
        """Return the tokens' feature indices and the size of the feature space."""
        positions = np.arange(len(self.starts))
        positions += np.repeat(
            _CONTEXT_RADIUS * np.cumsum(self.line_lengths > 0), self.line_lengths
        )
        rows, feature_count = [], 0
        for values, vocabulary, shifts in zip(
            self.attributes, vocabularies, _CONTEXT_OFFSETS
        ):
            padded_ids = np.full(
                positions.max(initial=0) + _CONTEXT_RADIUS + 1, _EDGE, np.int32
            )
            vocabulary_ids = pc.add(
                pc.index_in(values, pa.array(vocabulary)), _FIRST_KNOWN
            )
            padded_ids[positions] = vocabulary_ids.fill_null(_UNKNOWN).to_numpy()
            for shift in shifts:
                rows.append(padded_ids[positions + shift] + feature_count)
                feature_count += _FIRST_KNOWN + len(vocabulary)
        return np.stack(rows), feature_count


class Tagger(NamedTuple):
    """A trained tagger: the span types (``kinds``), the shape and word vocabularies, and the CRF."""

    kinds: list[str]
    vocabularies: list[np.ndarray]
    chain: LinearChainCRF

    def spans(self, texts: Texts) -> TaggedSpans:
        """Decode the most likely state sequence of each line and return its spans, ordered by start offset.

        Long texts are processed in chunks, which only affects the result if a single line exceeds ``PIECE_BYTES``.
        Such a line is split at whitespace, or failing that at a character boundary, and decoding restarts there.
        """
        span_chunks = [np.empty((3, 0), np.int64)]
        for offset, chunk in texts.cut(PIECE_BYTES).pieces():
            tokens = _Tokens.of(chunk)
            states = self.chain.decode(
                tokens.features(self.vocabularies)[0], tokens.line_lengths
            )
            tagged = np.flatnonzero(states)
            kinds, inside_flags = np.divmod(states[tagged] - 1, 2)
            line_indices = np.searchsorted(
                np.cumsum(tokens.line_lengths), tagged, "right"
            )
            is_start = is_run_start(
                tagged - np.arange(len(tagged)), kinds, line_indices
            ) | (inside_flags == 0)
            first_tokens = tagged[is_start]
            last_tokens = tagged[np.roll(is_start, -1)]
            span_chunks.append(
                [
                    kinds[is_start],
                    tokens.starts[first_tokens] + offset,
                    tokens.ends[last_tokens] + offset,
                ]
            )
        return TaggedSpans(*np.hstack(span_chunks))


def train_tagger(
    texts: Texts,
    spans: TaggedSpans,
    kinds: Sequence[str],
    steps: int,
    min_count: int = 5,
) -> Tagger:
    """Train a tagger on labelled spans. Each token is assigned to the last span that overlaps it.

    Shapes and words that occur fewer than ``min_count`` times are treated as unknown, so the model learns to handle
    out-of-vocabulary values.
    """
    tokens = _Tokens.of(texts)
    value_counts = [
        np.unique(values, return_counts=True) for values in tokens.attributes
    ]
    vocabularies = [values[counts >= min_count] for values, counts in value_counts]
    first_tokens = np.searchsorted(tokens.ends, spans.starts, "right")
    token_counts = np.searchsorted(tokens.starts, spans.ends) - first_tokens
    states = np.zeros(len(tokens.starts), np.intp)
    states[ranges(first_tokens, token_counts)] = np.repeat(
        2 * spans.kinds + 1, token_counts
    ) + (ranges(0, token_counts) > 0)
    features, feature_count = tokens.features(vocabularies)
    crf = train_crf(
        features,
        tokens.line_lengths,
        states,
        (feature_count, 2 * len(kinds) + 1),
        steps,
    )
    return Tagger(list(kinds), vocabularies, crf)
