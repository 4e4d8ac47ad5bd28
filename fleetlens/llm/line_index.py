"""A minimal perfect hash over 128-bit keys, with a fingerprint, a count and an owner for each key.

Keys that fall alone on a bit of a level own that bit; the others move on to
the next level.  A key's number is the rank of its bit.  The fingerprint, the
key's second half, turns away keys that were never put in.
"""

from __future__ import annotations

import io

import numpy as np

from fleetlens.llm.blocks import mix

_BITS_PER_KEY = 2
_STEPS = mix(np.arange(1, 1025, dtype=np.uint64))


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + _STEPS[level]) % np.uint64(size)).astype(np.int64)


class LineIndex:
    def __init__(self, words: np.ndarray, sizes: np.ndarray, prints: np.ndarray, counts: np.ndarray,
                 owners: np.ndarray):
        self.words, self.sizes, self.prints, self.counts, self.owners = words, sizes, prints, counts, owners
        self._ranks = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> LineIndex:
        """Index distinct keys, given as their two unsigned 64-bit halves."""
        left, levels, sizes = high ^ mix(low.copy()), [], []
        while len(left):
            size = -(-max(64, _BITS_PER_KEY * len(left)) // 64) * 64
            at = _place(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[at]]
        words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        out = cls(words, np.array(sizes, np.int64), low, counts, owners)
        slot, _ = out._slots(high, low)
        order = np.argsort(slot)
        return cls(words, out.sizes, low[order], counts[order], owners[order])

    def _slots(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's number, and whether it has one; a foreign key may have one by chance."""
        keys, slot, base = high ^ mix(low.copy()), np.full(len(high), -1), 0
        todo = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = _place(keys[todo], level, size) + base
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            here = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            slot[todo[here]] = (self._ranks[word] + np.bitwise_count(below))[here]
            todo, base = todo[~here], base + size
        return slot, slot >= 0

    def find(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and owner of each key; a count of 0 for keys that are not in the index."""
        slot, known = self._slots(high, low)
        known[known] = self.prints[slot[known]] == low[known]
        counts, owners = np.zeros(len(high), np.int64), np.zeros(len(high), np.int64)
        counts[known], owners[known] = self.counts[slot[known]], self.owners[slot[known]]
        return counts, owners

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, words=self.words, sizes=self.sizes, prints=self.prints, counts=self.counts, owners=self.owners)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LineIndex:
        with np.load(io.BytesIO(data)) as saved:
            return cls(*(saved[k] for k in ("words", "sizes", "prints", "counts", "owners")))
