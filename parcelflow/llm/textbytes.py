"""Whole-batch text kernels on UTF-8 bytes.

An Arrow string column is one byte buffer plus offsets, so splitting words,
hashing them and hashing word windows for thousands of documents takes a few
numpy passes instead of a Python loop per document. Separators are ASCII, which
never occur inside a multi-byte UTF-8 character, so working on bytes is exact.

Hashes have 64 bits. Two different words or windows share one with a probability
of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Text bytes that one numpy pass works on; bounds a worker's memory.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything ASCII that is neither a letter nor a digit.
NOT_ALNUM = np.zeros(256, bool)
NOT_ALNUM[:128] = [not chr(b).isalnum() for b in range(128)]

#: Masks that keep the first 0 to 8 bytes of a little-endian word.
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Texts:
    """Consecutive documents in one byte buffer; document i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        return Texts(_LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Words of a Texts; words of document i are those from first[i] up to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The column's buffers without a copy per row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches with about ``limit`` text bytes each; a longer document is a slice of its own."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        ends = texts_of(column).offsets
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            part = batch.slice(at, to - at)
            yield part, texts_of(part.column(part.schema.get_field_index(text)))
            at = to


def split_words(texts: Texts, separator: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that are no separators; no word crosses documents."""
    n = len(texts.data)
    inside = ~separator[texts.data]
    before = np.empty(n, bool)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = texts.offsets[1:-1]
    begins = inside & ~before
    cut = edges[edges < n]
    begins[cut] = inside[cut]
    start = np.flatnonzero(begins)
    last = np.empty(n, bool)
    last[-1:] = True
    last[:-1] = ~inside[1:]
    cut = edges[(edges > 0) & (edges <= n)] - 1
    last[cut] = True
    end = np.flatnonzero(inside & last) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the word (a standard 64-bit finaliser)."""
    h = h ^ (h >> _U(32))
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of data[start:end] for every pair; equal bytes, equal hash.

    Reads eight bytes of all spans at a time; spans over 64 bytes are rare in
    text and are hashed one by one.
    """
    length = end - start
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded.view(np.uint8)[:8].view(np.uint64), (len(data) + 1,), (1,))
    rest = np.minimum(length, 8)
    h = mix((eight[start] & _KEEP[rest]) + length.astype(np.uint64) * _U(_BASE))
    long = np.flatnonzero((length > 8) & (length <= 64))
    for at in range(8, 64, 8):
        long = long[length[long] > at]
        if not len(long):
            break
        part = eight[start[long] + at] & _KEEP[np.minimum(length[long] - at, 8)]
        h[long] = mix(h[long] * _U(_BASE) + part)
    for i in np.flatnonzero(length > 64):
        h[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]].tobytes())
    return h


def hash_windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive word hashes inside each document.

    Returns the hashes and each document's first index among them. A document
    with one to ``size - 1`` words has one window, all its words.
    """
    n = np.diff(first)
    count = np.where(n >= size, n - size + 1, (n > 0).astype(n.dtype))
    at = np.concatenate([[0], np.cumsum(count)])
    factor = _U(_BASE)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * factor + words[k : k + len(rolled)]
    full = n >= size
    source = np.repeat(first[:-1] - at[:-1], count) + np.arange(at[-1])
    out = np.zeros(at[-1], np.uint64)
    whole = np.repeat(full, count)
    out[whole] = rolled[source[whole]]
    for i in np.flatnonzero((n > 0) & ~full):
        h = int(n[i])
        for w in words[first[i] : first[i + 1]].tolist():
            h = (h * _BASE + w) % (1 << 64)
        out[at[i]] = h
    return mix(out), at


def reduce_runs(ufunc: np.ufunc, values: np.ndarray, first: np.ndarray, empty: float = 0) -> np.ndarray:
    """ufunc over values[first[i]:first[i + 1]] for every i, ``empty`` where there are none."""
    out = np.full(len(first) - 1, empty, values.dtype if len(values) else np.float64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = ufunc.reduceat(values, first[:-1][some])
    return out


def table_map(function: Callable[[pa.RecordBatch, Texts], pa.RecordBatch], text: str = "text") -> Callable:
    """A mapInArrow function that applies ``function`` to slices of bounded text size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, text):
            yield function(part, texts)

    return run
