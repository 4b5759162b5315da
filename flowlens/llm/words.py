"""Vectorized splitting and hashing of the texts in an Arrow column.

All texts of a column lie behind each other in one byte array, so words are
found and hashed for the whole column at once, without a Python object per
word. Hashes are polynomials modulo 2**64 over random byte codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LINE_ENDS = np.arange(256) == 0x0A
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, stream: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers; every stream has its own."""
    x = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 32)
    return mix(x * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


BYTE_CODES = seeds(256, 1)


@lru_cache(maxsize=16)
def _powers(size: int, stream: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the stream's base and of its inverse modulo 2**64."""
    base = int(seeds(1, stream)[0])
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        x = np.full(size, b, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, stream: int = 2) -> np.ndarray:
    """The hash of ``codes[start:end]`` for many ranges, ordered by start and end.

    ``codes`` are 64-bit values, or bytes that get random codes. Prefix sums
    are kept for one block of ranges at a time, so memory stays bounded.
    """
    out = np.empty(len(start), np.uint64)
    k = 0
    while k < len(start):
        low = int(start[k])
        j = max(k + 1, int(np.searchsorted(end, low + BLOCK, "right")))
        part = codes[low : int(end[j - 1])]
        if part.dtype == np.uint8:
            part = BYTE_CODES[part]
        power, inverse = _powers(1 << max(18, len(part).bit_length()), stream)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[: len(part)], out=total[1:])
        first = start[k:j] - low
        out[k:j] = (total[end[k:j] - low] - total[first]) * inverse[first]
        k = j
    return mix(out)


class Texts(NamedTuple):
    """The bytes of a column's texts and where each text begins and ends."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> Texts:
        """Missing texts count as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        if data is None or not len(column):
            return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        return Texts(np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0])


def slices(batch: pa.RecordBatch, column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a column's texts take ``most`` bytes, or are one long text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


class Words(NamedTuple):
    """Byte ranges of all words, and per text the index of its first word."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """Per word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def place(self) -> np.ndarray:
        """Per word its number within its text."""
        return np.arange(len(self.start)) - np.repeat(self.first[:-1], np.diff(self.first))


def split_words(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators; none crosses texts."""
    data, offsets = texts
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def measure_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts, the last column, by their numbers of words and bytes."""
    for batch in batches:
        for part in slices(batch, batch.num_columns - 1):
            *kept, column = part.columns
            texts = Texts.of(column)
            measures = [pa.array(np.diff(ends)) for ends in (split_words(texts).first, texts.offsets)]
            yield pa.RecordBatch.from_arrays([*kept, *measures], [*part.schema.names[:-1], "n_words", "n_bytes"])


def window_hashes(values: np.ndarray, width: int, stream: int = 3) -> np.ndarray:
    """The hash of every ``width`` consecutive values or bytes, by first value."""
    out = np.empty(max(0, len(values) - width + 1), np.uint64)
    for low in range(0, len(out), BLOCK):
        part = values[low : low + BLOCK + width - 1]
        if part.dtype == np.uint8:
            part = BYTE_CODES[part]
        power, inverse = _powers(2 * BLOCK, stream)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[: len(part)], out=total[1:])
        out[low : low + BLOCK] = (total[width:] - total[:-width]) * inverse[: len(part) - width + 1]
    return mix(out)


def window_fits(words: Words, width: int) -> np.ndarray:
    """Per window of :func:`window_hashes`, whether it lies in one text."""
    n = max(0, len(words.start) - width + 1)
    return np.repeat(words.first[1:], np.diff(words.first))[:n] >= np.arange(n) + width


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie within ``width`` places after a start."""
    ends = np.minimum(starts + width, n)
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


def repeated(keys: np.ndarray) -> np.ndarray:
    """The keys that occur twice or more, in order."""
    ordered = np.sort(keys)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
