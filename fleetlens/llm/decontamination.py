"""Benchmark passages in training documents.

The words of all benchmark items form one suffix automaton.  A task streams
its documents' words through it, tracking the longest run that some item
holds; runs of at least ``window`` words are hits, and so is every complete
occurrence of an item shorter than that.  Stretches too short to hold a hit,
because a word in between is in no item, are skipped without being streamed.

Rows without text have no words and are clean.  Items without text are never
found; items without an id mark words but are not named.  Items that share an
id count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.blocks import Alphabet, Words, blocks

WINDOW = 13
# Words are runs of digits, letters A-Z in either case, and all characters beyond ASCII.
ALPHABET = Alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
# Text of the items that one automaton holds; larger benchmarks take one pass for each part.
PART_BYTES = 4 << 20


class PassageAutomaton:
    """Generalised suffix automaton over the word hashes of items."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        self.shortest = min((min(window, len(w)) for _, w in items), default=window)
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Items that hold the window ending in a state, and short items that end there.
        self.owners: dict[int, set] = defaultdict(set)
        self.short: dict[int, list[tuple[int, str | None]]] = defaultdict(list)
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.owners[self._holding(state, window)].add(name)
            if len(words) < window:
                self.short[self._holding(state, len(words))].append((len(words), name))
        self.vocabulary = np.array(sorted({w for _, words in items for w in words}), np.uint64)

    def _extend(self, last: int, word: int) -> int:
        if (old := self.next[last].get(word)) is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = self._add({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return new

    def _add(self, moves: dict[int, int], length: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """Give the shorter strings of state ``old`` a state of their own."""
        new = self._add(dict(self.next[old]), self.length[last] + 1)
        self.link[new], self.link[old] = self.link[old], new
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = new
            last = self.link[last]
        return new

    def _holding(self, state: int, length: int) -> int:
        """The state on the suffix path whose strings include that of this length."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def stream(self, words: list[int], offset: int, hits: list[tuple[int, int]], names: set) -> None:
        """Add the hit ranges (first, past the last) and the items found in ``words``."""
        state = size = 0
        for i, word in enumerate(words, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            size += 1
            if size >= self.window:
                hits.append((i - size, i))
                names |= self.owners[self._holding(state, self.window)]
            if self.short:
                at, held = state, size
                while at > 0:
                    for length, name in self.short.get(at, ()):
                        if length <= held:
                            hits.append((i - length, i))
                            names.add(name)
                    at = self.link[at]
                    held = self.length[at]

    def find(self, words: Words) -> Iterator[tuple[list[tuple[int, int]], set]]:
        """Merged hit ranges, in words of the block, and item names, for each text."""
        n = len(words.hashes)
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == words.hashes
        else:
            known = np.zeros(n, bool)
        change = np.flatnonzero(np.diff(known, prepend=False, append=False))
        cuts = np.unique(np.concatenate([change, words.bounds]))  # runs end with their text
        starts, ends = cuts[:-1], cuts[1:]
        good = (ends - starts >= self.shortest) & known[np.minimum(starts, max(0, n - 1))] if n else starts < 0
        starts, ends = starts[good], ends[good]
        of_text = np.searchsorted(starts, words.bounds)
        for a, b in zip(of_text, of_text[1:]):
            hits: list[tuple[int, int]] = []
            names: set = set()
            for first, last in zip(starts[a:b].tolist(), ends[a:b].tolist()):
                self.stream(words.hashes[first:last].tolist(), first, hits, names)
            yield merged(hits), names


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def _automata(items: DataFrame, window: int) -> Iterator[PassageAutomaton]:
    """One automaton for each part of the items of bounded size."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        words = Words(pa.array([r.text for r in rows], pa.string()), ALPHABET)
        hashes = words.hashes.tolist()
        yield PassageAutomaton([(r.item_id, hashes[a:b]) for r, a, b in zip(rows, words.bounds, words.bounds[1:])],
                               window)


_RANGES = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]))
_ARROW_RANGES = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def mark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (disjoint ranges of words) and ``found_items`` (names).

    Existing columns of these names are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_words", "hits", "found_items")]
    out = docs.select(*own, F.lit(None).cast("long").alias("n_words"), F.lit(None).cast(_RANGES).alias("hits"),
                      F.lit(None).cast("array<string>").alias("found_items"))
    # One part at a time, so that the driver never holds all items.
    for automaton in _automata(items, window):
        out = _mark(out, own, docs.sparkSession.sparkContext.broadcast(automaton))
    return out


def _mark(docs: DataFrame, own: list[str], shared) -> DataFrame:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(block.column("text"), ALPHABET)
            all_hits, all_names = [], []
            before = zip(block.column("hits").to_pylist(), block.column("found_items").to_pylist())
            for (hits, names), first, (old_hits, old_names) in zip(shared.value.find(words), words.bounds.tolist(),
                                                                   before):
                ranges = [(a - first, b - first) for a, b in hits]
                if old_hits:
                    ranges = merged(ranges + [(r["first"], r["last"]) for r in old_hits])
                all_hits.append([{"first": a, "last": b} for a, b in ranges])
                all_names.append(sorted({n for n in names if n is not None}.union(old_names or ())))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in own), pa.array(words.counts()), pa.array(all_hits, _ARROW_RANGES),
                 pa.array(all_names, pa.list_(pa.string()))], [*own, "n_words", "hits", "found_items"])

    return docs.mapInArrow(mark, docs.schema)


def hit_words() -> F.Column:
    """How many words of a marked document are in a hit."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"])


def is_contaminated(percent: int = 5) -> F.Column:
    """Whether hits cover at least ``percent`` of a marked document's words."""
    return (F.size("hits") > 0) & (100 * hit_words() >= percent * F.col("n_words"))


def cut_passages(marked: DataFrame, min_words: int = WINDOW) -> DataFrame:
    """Marked documents without the hits of at least ``min_words`` words; the text around them stays as it is."""
    names = marked.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, texts = Words(block.column("text"), ALPHABET), []
            base = 0
            rows = zip(block.column("text").to_pylist(), block.column("hits").to_pylist(), words.bounds.tolist())
            for text, hits, first in rows:
                data = (text or "").encode()
                kept, at = [], 0
                for r in hits or ():
                    if r["last"] - r["first"] >= min_words:
                        kept.append(data[at:words.starts[first + r["first"]] - base])
                        at = words.ends[first + r["last"] - 1] - base
                texts.append(None if text is None else b"".join([*kept, data[at:]]).decode())
                base += len(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else block.column(c) for c in names], names)

    return marked.mapInArrow(cut, marked.schema)
