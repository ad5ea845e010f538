"""Vectorised access to the bytes of many texts at once.

A :class:`TextBlock` holds the UTF-8 bytes of a few texts side by side, so that
word, line and n-gram work runs as array operations over the whole block rather
than per text. :func:`blocks` cuts Arrow batches into blocks of bounded size; only
a single text longer than the bound makes a larger block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
# From this many bytes on, separate ranges are hashed cryptographically.
LONG_RANGE = 512

# Word separators: space and the control characters from tab to carriage return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << max(16, (n - 1).bit_length())
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for base in (_BASE, inverse):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers, _inverse_powers = tables
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class TextBlock:
    """The bytes of several texts, text ``i`` at ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self.count = len(bounds) - 1
        self._sums: np.ndarray | None = None

    @classmethod
    def of(cls, texts: list[str | None]) -> "TextBlock":
        return cls.from_arrow(pa.array(texts, pa.string()))

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "TextBlock":
        """Bytes of a string column; null counts as the empty text."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        if not len(column) or offsets is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(raw[bounds[0]:bounds[-1]], bounds - bounds[0])

    def lowered(self) -> "TextBlock":
        """The same texts with A-Z in lower case."""
        return TextBlock(LOWER_ASCII[self.data], self.bounds)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of flagged bytes; runs end at text borders."""
        n = len(inside)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        borders = self.bounds[1:-1]
        borders = borders[(borders > 0) & (borders < n)]
        first[borders] = inside[borders]
        last[borders - 1] = inside[borders - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words: runs of bytes other than separators."""
        return self.spans(~SEPARATOR[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the non-empty lines, without their line feed."""
        return self.spans(self.data != 10)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range, equal for equal bytes wherever they stand."""
        powers, inverse = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    def separate_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """As :meth:`hashes`, for ranges that do not overlap, and safe for texts made to collide.

        Different ranges that share a polynomial hash whatever its base can be written down,
        but only long ones, so those get a cryptographic hash.
        """
        found = self.hashes(starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_RANGE):
            digest = hashlib.blake2b(self.data[starts[i]:ends[i]], digest_size=8).digest()
            found[i] = int.from_bytes(digest, "little")
        return found


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes (across text borders too)."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mix(total + words[k:k + n] + np.uint64(k + 1)) if k else words[:n].copy()
    return total


def pieces(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose texts together stay within ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(total, total[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Rows and their text bytes, in blocks of bounded size."""
    for batch in batches:
        for piece in pieces(batch, column, limit):
            yield piece, TextBlock.from_arrow(piece.column(column))
