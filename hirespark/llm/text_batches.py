"""Array views of Arrow text columns: words, hashes and windows of whole batches at once.

Operators that need Python run inside ``mapInArrow``.  They see a text column
as one byte array plus document offsets, so the work is a few numpy passes per
slice of about ``SLICE_BYTES`` rather than a loop over documents or words.
A word is a maximal run of bytes other than space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19    # a slice's arrays take up to about 200 times as much

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.arange(256, dtype=np.uint8)
LOWER_ASCII = np.where((_LETTERS >= 65) & (_LETTERS <= 90), _LETTERS + 32, _LETTERS).astype(np.uint8)
IS_SPACE = (_LETTERS == 32) | ((_LETTERS >= 9) & (_LETTERS <= 13))

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class RangeHash:
    """64-bit hashes of any byte ranges of ``data``, from one prefix sum."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hashes of data[start:end] for arrays (or slices) of starts and ends."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


@dataclass
class TextSlice:
    """Some rows of a batch: their bytes end to end, and where each document starts."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each document."""
        sums = np.zeros(len(flags) + 1, np.float64 if flags.dtype.kind == "f" else np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut batches into slices of about ``slice_bytes`` of text; null texts count as empty.

    A document is never cut: one longer than the limit is a slice of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        wide = pa.types.is_large_string(texts.type)
        _, offsets, data = texts.buffers()
        if not len(texts):
            continue
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
        offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1
            to = min(max(to, at + 1), len(texts))
            yield TextSlice(batch.slice(at, to - at), data[offsets[at]: offsets[to]],
                            offsets[at: to + 1] - offsets[at])
            at = to


@dataclass
class Words:
    """The words of a slice: byte ranges, hashes, and each document's first word."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte positions of all words; words never cross documents."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[offsets] |= inside[offsets]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    inner = offsets[offsets > 0]
    ends[inner] |= inside[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def words_of(piece: TextSlice, lower: bool = True) -> Words:
    """Find and hash the words of a slice, with A-Z lower-cased first if asked."""
    data = LOWER_ASCII[piece.data] if lower else piece.data
    start, end = word_edges(data, piece.offsets)
    hashes = RangeHash(data).of(start, end) if len(start) else np.zeros(0, np.uint64)
    return Words(start, end, np.searchsorted(start, piece.offsets), hashes)


def word_windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n-word window within a document, and the window's first word."""
    total = len(words.hashes)
    if total < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    combined = words.hashes[: total - n + 1].copy()
    for i in range(1, n):
        combined *= np.uint64(_BASE)
        combined += words.hashes[i: total - n + 1 + i]
    last = np.repeat(words.first[1:], words.counts)
    at = np.flatnonzero(np.arange(total - n + 1) + n <= last[: total - n + 1])
    return mix(combined[at]), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once in ``keys``."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting: several times faster than ``np.unique`` on long arrays of hashes."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed integers that Spark stores."""
    return values.view(np.int64)
