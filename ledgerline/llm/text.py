"""Vectorised access to the words and substrings of Arrow text columns.

A column is seen as one byte array with document offsets.  Fingerprints are
64-bit polynomial hashes taken from running sums, so the hash of any substring
costs a few array operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Kinds of bytes: 0 white space, 1 others; ``MARKS`` sets ASCII punctuation apart as 2.
PLAIN = np.ones(256, np.uint8)
PLAIN[[0x20, *range(0x09, 0x0E)]] = 0
MARKS = PLAIN.copy()
MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257))


def flat_text(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset where each row starts
    (one more offset than rows).  Null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return flat_bytes(pc.fill_null(column.cast(pa.large_string()), ""))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets, as ``flat_text`` has them, of a text or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` text bytes each, so
    that working arrays stay small; a longer single text is a run of its own."""
    for batch in batches:
        text = batch.column(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


class Fingerprints:
    """Hashes of substrings of one byte array."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(Fingerprints._powers) < n:
            size = max(n, 2 * len(Fingerprints._powers))
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(Fingerprints, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(n, np.uint64)
        # In place, as copies would take eight times the text each.
        sums = self.sums[1:]
        np.take(_BYTE_VALUES, data, out=sums, mode="clip")
        sums *= Fingerprints._powers[: n - 1]
        np.cumsum(sums, out=sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start up to each end."""
        lengths = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * Fingerprints._inverses[starts] + lengths)


class Words:
    """The words of some documents: maximal runs of bytes of one kind other than
    white space, with A-Z folded to a-z unless ``fold`` is False."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold: bool = True, kinds: np.ndarray = PLAIN):
        kind = np.zeros(len(data) + 2, np.uint8)
        kind[1:-1] = kinds[data]
        edge = kind[1:] != kind[:-1]
        edge[offsets] = True
        self.starts = np.flatnonzero(edge & (kind[1:] > 0))
        self.ends = np.flatnonzero(edge & (kind[:-1] > 0))
        #: Words before each document, one more entry than documents.
        self.bounds = np.searchsorted(self.starts, offsets)
        self.data = _LOWER[data] if fold else data
        self.hashes = Fingerprints(self.data).of(self.starts, self.ends)

    def documents(self) -> np.ndarray:
        """Row number of each word's document."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
