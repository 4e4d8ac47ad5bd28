"""Byte-level BPE: encoding and decoding of whole texts.

A tokenizer file gives the byte vocabulary and the ranked merges.  A task
splits its texts into pieces that encode alike wherever they stand, encodes each
distinct piece once, and puts the texts' ids together by array indexing.  Distinct words are merged together:
their symbols lie in one flat array, and each round finds, by binary search
over the sorted pair keys, the lowest-ranked pair of every word and merges
all its occurrences.

Null and empty texts have no ids.  Special tokens written out in a text are
matched first, as the tokenizer's own library does by default.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlens.llm.blocks import Memo, Pieces, blocks, flat, gather

# How byte-level BPE splits a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Distinct pieces of text a task remembers before it starts afresh; bounds memory only.
MEMO_PIECES = 1_000_000
_NONE = np.int64(1 << 40)


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the rest follow from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Vocabulary, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, to_byte = spec["model"], _printable_bytes()
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if self.special else None
        self._words = regex.compile(WORD_PATTERN)

        texts = {i: bytes(to_byte[c] for c in t) for t, i in vocab.items()}
        texts |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(texts) + 1
        self.pieces = [texts.get(i, b"") for i in range(self.size)]

        self.of_byte = np.zeros(256, np.int64)
        for c, b in to_byte.items():
            self.of_byte[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        self._forget()

    def _forget(self) -> None:
        self._memo = Memo()
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _pair_ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of the pairs that start at ``at``."""
        key = ids[at] * self.size + ids[at + 1]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        good = (self.keys[found] == key) & (word[at] == word[at + 1])
        return np.where(good, self.ranks[found], _NONE), self.merged[found]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the n + 1 offsets of the words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        rank, into = np.full(len(ids), _NONE), np.zeros(len(ids), np.int64)
        changed = np.arange(len(ids) - 1)
        done_ids, done_words = [], []
        while len(ids):
            rank[changed], into[changed] = self._pair_ranks(ids, word, changed)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            stay = lowest < _NONE
            done_ids.append(ids[~stay])
            done_words.append(word[~stay])
            hit = np.flatnonzero((rank == lowest) & stay)
            # In a run such as "aaa" the same pair overlaps itself: take every other one.
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, hit, 0))
            hit = hit[(hit - run) % 2 == 0]
            ids[hit] = into[hit]
            rank[hit] = _NONE
            stay[hit + 1] = False
            now = np.cumsum(stay)[hit] - 1
            ids, word, rank, into = ids[stay], word[stay], rank[stay], into[stay]
            changed = np.concatenate([now, now - 1])
            rank[now] = _NONE
            changed = changed[(changed >= 0) & (changed < len(ids) - 1)]
        all_words = np.concatenate([*done_words, word])
        order = np.argsort(all_words, kind="stable")
        counts = np.bincount(all_words, minlength=len(words))
        return np.concatenate([*done_ids, ids])[order].astype(np.uint32), np.append(0, np.cumsum(counts))

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand alone."""
        if self._special is None or not (found := list(self._special.finditer(text))):
            return self._words.findall(text)
        out, at = [], 0
        for m in found:
            out += [*self._words.findall(text[at:m.start()]), m[0]]
            at = m.end()
        return out + self._words.findall(text[at:])

    def _encode_new(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of texts, through their distinct words."""
        marked = self._special is not None and self._special.search("\n".join(texts))
        parts = list(map(self.split if marked else self._words.findall, texts))
        ends = np.cumsum([0, *map(len, parts)])
        which, distinct = pd.factorize(np.array(list(chain.from_iterable(parts)), object))
        alone = [i for i, w in enumerate(distinct) if w in self.special] if marked else []
        words = [w.encode() for w in distinct]
        for i in alone:
            words[i] = b""
        ids, word_ends = self.merge(words)
        for i in alone:
            ids = np.insert(ids, word_ends[i], self.special[distinct[i]])
            word_ends[i + 1:] += 1
        ids, word_ends = gather(ids, word_ends, which)
        return ids, word_ends[ends]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the n + 1 offsets of the texts."""
        if len(self._memo) > MEMO_PIECES:
            self._forget()
        pieces = Pieces(column)
        slots = self._memo.find(pieces.hashes)
        new = np.flatnonzero(slots < 0)
        if len(new):
            ids, ends = self._encode_new(pieces.texts(new))
            slots[new] = np.arange(len(new)) + len(self._memo)
            self._memo.add(pieces.hashes[new])
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + ends[1:]])
        ids, ends = gather(self._ids, self._ends, slots[pieces.which])
        return ids, ends[pieces.bounds]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of id runs; bytes that are not UTF-8 become replacement characters."""
        piece, cuts = self.pieces.__getitem__, ends.tolist()
        return [b"".join(map(piece, ids[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def read_definition(path: str) -> str:
    """A tokenizer file's text, read where the job is started."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``n_tokens`` and ``ids`` of each row's ``text``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, the layout in
    which token files are usually stored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for block in blocks(batches):
            ids, ends = codec.encode(block.column("text"))
            data = pa.py_buffer(ids.astype("<u4").tobytes())
            packed = pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                           [None, pa.py_buffer((ends * 4).astype(np.int32)), data])
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(np.diff(ends)), packed], [*keep, "n_tokens", "ids"])

    source = docs.select(*keep, "text")
    schema = T.StructType([*(source.schema[c] for c in keep), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return source.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with the column ``ids`` replaced by the ``text`` it stands for, ids kept beside it."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    names = [c for c in encoded.columns if c != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for block in blocks(batches, "ids"):
            data, ends = flat(block.column("ids"))
            texts = codec.decode(np.frombuffer(data.tobytes(), "<u4"), ends // 4)
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), pa.array(texts, pa.string())],
                                             [*names, "text"])

    source = encoded.select(*names)
    return source.mapInArrow(decode, T.StructType([*source.schema, T.StructField("text", T.StringType())]))
