"""Texts of an Arrow batch as flat byte arrays, with words, word hashes and word windows.

Tasks read a batch in blocks of a few megabytes, so that the working arrays
stay small whatever the length of the texts; a single longer text makes a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``max_bytes`` of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its rows; null reads as empty."""
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache(maxsize=2)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    out = []
    for base in (_ODD, inverse):
        steps = np.full(1 << log_size, base)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


class Alphabet:
    """Which bytes belong to words; A-Z count as a-z."""

    def __init__(self, separators: bytes):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.code = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
        self.code[ord("A"):ord("Z") + 1] = self.code[ord("a"):ord("z") + 1]


def span_hashes(data: np.ndarray, code: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, whose values ``code`` gives."""
    up, down = _powers(max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _ODD)


class Words:
    """The words of a block of texts: starts, ends, 64-bit hashes, and each text's range of words."""

    def __init__(self, column: pa.Array, alphabet: Alphabet):
        data, offsets = flat(column)
        inside = alphabet.inside[data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = span_hashes(data, alphabet.code, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def gather(values: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``at`` of ``values`` one after another, and their offsets; ``ends`` holds the n + 1 offsets of all runs."""
    first = ends[at]
    size = ends[at + 1] - first
    out = np.append(0, np.cumsum(size))
    return values[np.repeat(first - out[:-1], size) + np.arange(out[-1])], out


class Spans:
    """Texts cut at the byte positions ``at``.

    ``which`` numbers the distinct spans of the block, ``hashes`` and
    ``texts`` are theirs, and ``bounds`` gives each text's range of spans.
    """

    _CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)

    def __init__(self, data: np.ndarray, offsets: np.ndarray, at: np.ndarray):
        cut = np.zeros(len(data) + 1, bool)
        cut[at] = True
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        self.bounds = np.searchsorted(starts, offsets)
        self.which, self.hashes = pd.factorize(span_hashes(data, self._CODE, starts, ends))
        some = np.zeros(len(self.hashes), np.int64)
        some[self.which] = np.arange(len(starts))
        self._data, self._starts, self._ends = data, starts[some], ends[some]

    def texts(self, rows: np.ndarray) -> list[str]:
        """The distinct spans of these numbers."""
        data = self._data.tobytes()
        return [data[a:b].decode() for a, b in zip(self._starts[rows].tolist(), self._ends[rows].tolist())]


class Pieces(Spans):
    """Texts cut before single spaces between characters that are not white space.

    Byte-level BPE starts a word at each such space, so the tokens of a text
    are those of its pieces.
    """

    # Last two bytes, and first byte, of characters that may be white space beyond ASCII.
    _LAST = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
    _BEFORE_LAST = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
    _FIRST = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]) | (np.arange(256) <= 0x20)

    def __init__(self, column: pa.Array):
        data, offsets = flat(column)
        at = np.flatnonzero(data == 0x20)
        at = at[(at > 1) & (at < len(data) - 1)]
        last = data[at - 1]
        at = at[(last > 0x20) & ~(self._LAST[last] & self._BEFORE_LAST[data[at - 2]]) & ~self._FIRST[data[at + 1]]]
        super().__init__(data, offsets, at)


class Memo:
    """Numbers the 64-bit keys it has seen, in the order they came."""

    def __init__(self):
        self._keys, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        if not len(self):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self) - 1)
        return np.where(self._keys[at] == keys, self._slots[at], -1)

    def add(self, keys: np.ndarray) -> None:
        """Number new, distinct keys."""
        order = np.argsort(keys)
        at = np.searchsorted(self._keys, keys[order])
        slots = len(self) + order
        self._keys, self._slots = np.insert(self._keys, at, keys[order]), np.insert(self._slots, at, slots)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` neighbouring values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _ODD
        out += hashes[k:k + n]
    return mix(out)
