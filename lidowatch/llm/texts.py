"""Batches of texts stored in one contiguous byte array, for vectorized tokenization and hashing within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 2**20
_LONG_SPAN_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the digit, letter and non-ASCII bytes. The text must already be lowercased."""
    return (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to their start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


class Spans(NamedTuple):
    """Ordered byte spans and the number of spans in each text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class Texts(NamedTuple):
    """A batch of texts in one byte array, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow binary or string array. The array must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def cut(self, max_bytes: int) -> "Texts":
        """Split texts into chunks of at most ``max_bytes``, preferring line, then word, then character boundaries."""
        boundaries = [self.offsets]
        for text_index in np.flatnonzero(np.diff(self.offsets) > max_bytes):
            start, end = self.offsets[text_index : text_index + 2]
            while end - start > max_bytes:
                window = self.data[start + 1 : start + max_bytes + 1]
                split_priority = (
                    (window == 0x0A).astype(np.uint8)
                    + is_space(window)
                    + ~is_continuation(window)
                )
                start += max_bytes - split_priority[::-1].argmax()
                boundaries.append([start])
        return Texts(self.data, np.sort(np.concatenate(boundaries)))

    def pieces(self, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, "Texts"]]:
        """Yield ``(offset, chunk)`` pairs of at most ``max_bytes`` each, splitting longer texts with ``cut``."""
        boundaries = self.cut(max_bytes).offsets
        for rows in slice_by_size(np.diff(boundaries), max_bytes):
            offsets = boundaries[rows.start : rows.stop + 1]
            yield offsets[0], Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        padded_mask = np.concatenate([[False], mask, [False]])
        continues_run = padded_mask[1:] & padded_mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(padded_mask[1:] ^ continues_run)
        ends = np.flatnonzero(padded_mask[:-1] ^ continues_run)
        return Spans(
            starts, ends - starts, np.diff(np.searchsorted(starts, self.offsets))
        )

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        blocks = self.octets()
        hashes = mix64(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            remaining = lengths[pending] - offset
            next_blocks = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ mix64(next_blocks))
            pending = pending[remaining > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : starts[span] + lengths[span]]
            )
        return hashes


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield ``(rows, texts)`` slices of an array to limit a task's memory use. Individual texts are never split."""
    for rows in slice_by_size(np.diff(Texts.of(texts).offsets), max_bytes):
        yield rows, Texts.of(texts[rows])


def iter_document_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, Texts]]:
    """Yield ``(doc_ids, texts)`` from ``corpus.select_text_bytes`` batches, sliced by ``iter_text_slices``."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for rows, texts in iter_text_slices(batch["text"], max_bytes):
            yield doc_ids[rows], texts


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per group of values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each group of values into a binary blob, which Spark can transfer without per-element overhead."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int64))
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column created by ``to_blobs`` into one flat array."""
    return np.concatenate([Texts.of(chunk).data for chunk in blobs.chunks]).view(dtype)
