"""SentencePiece BPE: encoding and decoding of whole texts.

A model file gives scored pieces.  Encoding starts from single characters and
joins, again and again, the neighbouring pair that makes the best-scored
piece, the leftmost first.  Spaces belong to the word after them, and no piece
holds a space after another character, so the words of a text are encoded apart,
each distinct one once.  The symbols of all new words lie in one flat array:
a round finds the lowest pair rank of every word, joins that pair in all words
together, and closes the gaps; it ends when no pair is left.

Characters without a piece become the pieces of their UTF-8 bytes.  Null reads
as an empty text, which has only the end id, if one is asked for.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from fleetlens.llm.blocks import BLOCK_BYTES, Memo, Spans, blocks, flat, gather

# Stands for a space in the pieces of a model.
SPACE = "▁"
# Distinct words a task remembers before it starts afresh; bounds memory only.
MEMO_WORDS = 300_000
# Text that a task encodes or decodes at once; half of the usual, as ids in writing take more room than texts.
PIECE_BLOCK_BYTES = BLOCK_BYTES // 2
_NONE = np.int64(1 << 30)
_SHIFT = 22  # of a pair's first symbol; pieces and characters together number less than 2**22

# A byte that is not UTF-8 reads as one replacement character.
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    """Pieces, ranks and byte pieces of a SentencePiece BPE model.

    Only models that leave their input as it is, but for a space put in front,
    and that have byte pieces are taken; others raise ValueError.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind, norm, trained = sentencepiece_model_pb2.ModelProto.SentencePiece, spec.normalizer_spec, spec.trainer_spec
        if (norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or not trained.byte_fallback or trained.treat_whitespace_as_suffix
                or trained.model_type != trained.BPE
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in spec.pieces)):
            raise ValueError("needs a BPE model with byte pieces and without text normalisation")
        self.end = next(i for i, p in enumerate(spec.pieces) if p.piece == trained.eos_piece)
        normal = {p.piece.replace(SPACE, " "): i for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
        if any(" " in piece.lstrip(" ") for piece in normal):
            raise ValueError("needs a model whose pieces have spaces only in front")
        self.longest = max(map(len, normal))

        size = len(spec.pieces)
        self.of_char = np.arange(size, size + 0x110000, dtype=np.int64)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.size, self.of_byte = size, np.zeros(256, np.int64)
        self.texts = [b""] * size
        for piece, i in normal.items():
            self.texts[i] = piece.encode()
        for i, p in enumerate(spec.pieces):
            if p.type == kind.BYTE:
                self.of_byte[int(p.piece[1:-1], 16)] = i
                self.texts[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == kind.UNKNOWN:
                self.texts[i] = trained.unk_surface.encode()
        self.spaced = np.zeros(size, bool)
        self.spaced[[i for piece, i in normal.items() if piece[0] == " "]] = True

        scores = np.array([-p.score for p in spec.pieces])
        rank = np.unique(scores, return_inverse=True)[1]
        pairs = np.array([(normal[w[:k]] << _SHIFT | normal[w[k:]], i) for w, i in normal.items()
                          for k in range(1, len(w)) if w[:k] in normal and w[k:] in normal], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.keys, self.merged, self.ranks = pairs[:, 0].copy(), pairs[:, 1].copy(), rank[pairs[:, 1]].astype(np.int64)
        self._forget()

    def _forget(self) -> None:
        self._memo, self._ids, self._ends = Memo(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _look_up(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of the pairs that start at ``at``."""
        key = symbols[at] << _SHIFT | symbols[at + 1]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        good = (self.keys[found] == key) & (word[at] == word[at + 1])
        return np.where(good, self.ranks[found], _NONE), self.merged[found]

    def _lowest_nearby(self, order: np.ndarray) -> np.ndarray:
        """Pairs that come before all others within two pieces' length: what happens farther away can't reach them."""
        reach = 1 << (2 * self.longest).bit_length()
        low, step = order.copy(), 1
        while step < reach:
            low[:-step] = np.minimum(low[:-step], low[step:])
            step *= 2
        around = np.minimum(low, low[0])
        around[reach:] = np.minimum(low[reach:], low[:-reach])
        return np.flatnonzero(around == order)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the n + 1 offsets of the words."""
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        rank, into = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        changed = np.arange(len(symbols) - 1)
        done = []
        while len(symbols):
            rank[changed], into[changed] = self._look_up(symbols, word, changed)
            order = rank * len(symbols) + np.arange(len(symbols))
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(order, first)
            lengths = np.diff(np.append(first, len(symbols)))
            stay = np.repeat(lowest < _NONE * len(symbols), lengths)
            done.append((word[~stay], symbols[~stay]))
            # One pair a round would be slow for very long words, so they join all pairs that can't affect one another.
            long = len(symbols) > 4 * self.longest * len(first)
            hit = self._lowest_nearby(order) if long else lowest % len(symbols)
            hit = hit[rank[hit] < _NONE]
            symbols[hit] = into[hit]
            rank[hit] = _NONE
            stay[hit + 1] = False
            now = np.cumsum(stay)[hit] - 1
            symbols, word, rank, into = symbols[stay], word[stay], rank[stay], into[stay]
            changed = np.concatenate([now, now - 1])
            rank[now] = _NONE
            changed = changed[(changed >= 0) & (changed < len(symbols) - 1)]
        all_words = np.concatenate([np.zeros(0, np.int64), *(w for w, _ in done)])
        ids = np.concatenate([np.zeros(0, np.int64), *(s for _, s in done)])[np.argsort(all_words, kind="stable")]
        return self._spell_out(ids, np.append(0, np.cumsum(np.bincount(all_words, minlength=len(words)))))

    def _spell_out(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        odd = np.flatnonzero(ids >= self.size)
        if not len(odd):
            return ids.astype(np.int32), ends
        spelled = [chr(c).encode() for c in (ids[odd] - self.size).tolist()]
        counts = np.ones(len(ids), np.int64)
        counts[odd] = [len(b) for b in spelled]
        out = np.repeat(ids, counts)
        out[out >= self.size] = self.of_byte[np.frombuffer(b"".join(spelled), np.uint8)]
        return out.astype(np.int32), np.append(0, np.cumsum(counts))[ends]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the n + 1 offsets of the texts."""
        if len(self._memo) > MEMO_WORDS:
            self._forget()
        column = pc.replace_substring(pc.fill_null(column, ""), SPACE, " ")
        column = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(" ", column, ""))
        data, offsets = flat(column)
        space = data == 0x20
        words = Spans(data, offsets, np.flatnonzero(space[1:] & ~space[:-1]) + 1)
        slots = self._memo.find(words.hashes)
        new = np.flatnonzero(slots < 0)
        if len(new):
            ids, ends = self.merge(words.texts(new))
            slots[new] = np.arange(len(new)) + len(self._memo)
            self._memo.add(words.hashes[new])
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + ends[1:]])
        ids, ends = gather(self._ids, self._ends, slots[words.which])
        return ids, ends[words.bounds]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding put in front."""
        parts = [self.texts[i] for i in ids]
        joined = b"".join(parts)
        if joined[:1] == b" " and self.spaced[ids[next(i for i, part in enumerate(parts) if part)]]:
            joined = joined[1:]
        return joined.decode("utf-8", "each_byte")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """A model file's bytes, read where the job is started."""
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model_path: str, keep: tuple[str, ...] = ("doc_id",),
                     end_id: bool = False) -> DataFrame:
    """``keep`` columns, ``n_tokens`` and the ``ids`` of each row's ``text``, closed by the model's end id if asked for.

    ``ids`` is text: decimal numbers joined by spaces, as SentencePiece's own tools write them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        decimal = [str(i) for i in range(codec.size)].__getitem__
        for block in blocks(batches, max_bytes=PIECE_BLOCK_BYTES):
            ids, ends = codec.encode(block.column("text"))
            if end_id:
                ids = np.insert(ids, ends[1:], codec.end)
                ends = ends + np.arange(len(ends))
            cuts = ends.tolist()
            texts = [" ".join(map(decimal, ids[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(np.diff(ends)), pa.array(texts, pa.string())],
                [*keep, "n_tokens", "ids"])

    source = docs.select(*keep, "text")
    schema = T.StructType([*(source.schema[c] for c in keep), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.StringType())])
    return source.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the ``text`` that the ids of its column ``ids`` stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))
    names = [c for c in encoded.columns if c != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for block in blocks(batches, "ids", PIECE_BLOCK_BYTES):
            ids = [list(map(int, text.split())) if text else [] for text in block.column("ids").to_pylist()]
            texts = pa.array(map(codec.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), texts], [*names, "text"])

    source = encoded.select(*names)
    return source.mapInArrow(decode, T.StructType([*source.schema, T.StructField("text", T.StringType())]))
