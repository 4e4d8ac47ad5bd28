"""Toxicity of documents by compression distance.

Two zstandard dictionaries are trained, one on windows of toxic text and one
on windows of ordinary text.  A window is a word written out as overlapping
groups of four characters, so that even a short insult is long enough to
compress.  A window that shrinks to almost nothing with the toxic dictionary,
but not with the ordinary one, is toxic; two thresholds say how far, and are
chosen on labelled documents that trained neither dictionary.

``fit`` learns from a bounded number of labelled documents and ``score``
judges whole texts.  A document's score is at least one half when it has a
toxic window, and rises with their number.  Null, empty and wordless texts
score 0, as does everything when no document is labelled toxic.  A document
labelled more than once counts as toxic if any label says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.blocks import Alphabet, Memo, Words, blocks, flat
from fleetlens.sources.workspace import new_run_dir

# Labelled documents that a model is fitted on, of each label.
MAX_TOXIC, MAX_ORDINARY = 3000, 9000
# Windows each dictionary is trained on, and the dictionaries' sizes in bytes.
MAX_WINDOWS = 600_000
TOXIC_BYTES, ORDINARY_BYTES = 16_000, 110_000
MIN_TOXIC_DOCS = 3  # a toxic training window occurs in so many toxic documents, and in no ordinary one
LEAST_TOXIC_DOCS = (3, 4)  # the same for dictionaries of whole windows, of which the best is taken
MAX_LENGTH = 26  # a window that stays longer with the toxic dictionary is never toxic
LEVEL = 9  # lower levels miss the longest match where many dictionary words start alike
MEMO_WORDS = 1_000_000
ALPHABET = Alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_GROUP, _EDGE = 4, b"  "


def window(word: bytes) -> bytes:
    """A word as the text that is compressed: its overlapping groups of four bytes."""
    word = _EDGE + word.lower() + _EDGE
    return b"".join([word[i:i + _GROUP] for i in range(len(word) - _GROUP + 1)])


def train(windows: list[bytes], size: int) -> bytes:
    """A dictionary of ``size`` bytes; all windows when they are no longer than that."""
    if sum(map(len, windows)) <= size:
        return b"".join(windows) or b" " * 8
    return zstandard.train_dictionary(size, windows).as_bytes()


def toxic_dictionary(words: list[tuple[str, int]]) -> bytes:
    """A dictionary with the window of every word once, the commonest last, where matches are cheapest."""
    return b"".join(window(word.encode()) for word, _ in sorted(words, key=lambda w: (w[1], w[0])))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the greatest length with the toxic one, and the least gain over the ordinary one."""

    toxic: bytes
    ordinary: bytes
    longest: int
    gain: int


class WindowJudge:
    """Strength of words under a model: 1 or more for toxic windows, below 1 for others."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._toxic, self._ordinary = _compressor(model.toxic), _compressor(model.ordinary)
        self._memo, self._strength = Memo(), np.zeros(0)

    def lengths(self, word: bytes) -> tuple[int, int]:
        """Compressed lengths with the toxic and the ordinary dictionary; the second is 0 if it cannot matter."""
        text = window(word)
        short = len(self._toxic.compress(text))
        return short, len(self._ordinary.compress(text)) if short <= self.model.longest else 0

    def strengths(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The strength of each word of a block, and the texts' word ranges."""
        if len(self._memo) > MEMO_WORDS:
            self._memo, self._strength = Memo(), self._strength[:0]
        words = Words(column, ALPHABET)
        which, hashes = pd.factorize(words.hashes)
        slots = self._memo.find(hashes)
        new = np.flatnonzero(slots < 0)
        if len(new):
            some = np.zeros(len(hashes), np.int64)
            some[which] = np.arange(len(which))
            data = flat(column)[0].tobytes()
            spans = zip(words.starts[some[new]].tolist(), words.ends[some[new]].tolist())
            pairs = np.array([self.lengths(data[a:b]) for a, b in spans])
            slots[new] = np.arange(len(new)) + len(self._memo)
            self._memo.add(hashes[new])
            self._strength = np.append(self._strength, np.maximum(0, pairs[:, 1] - pairs[:, 0]) / self.model.gain)
        return self._strength[slots][which], words.bounds


def _training_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, fold, words) of a bounded number of labelled documents; fold 0 is left out of all fitting."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")).withColumn("fold", fold).where("fold != 0"))
    order = F.xxhash64("doc_id")
    chosen = (known.where("toxic = 1").orderBy(order).limit(MAX_TOXIC)
              .union(known.where("toxic = 0").orderBy(order).limit(MAX_ORDINARY)))
    words = F.array_distinct(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most 12,000 short rows
            .select("toxic", "fold", F.array_remove(words, "").alias("words")))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from labelled documents, or None if none of them is toxic."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "toxicity")
    _training_documents(docs, labels).write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    counts = (sample.where("fold != 1").select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    order = F.xxhash64("word")
    bad = counts.where(f"good = 0 and bad >= {MIN_TOXIC_DOCS}").orderBy(F.desc("bad"), order).limit(20_000).collect()
    if not bad:
        return None
    good = counts.where("good > 0").orderBy(order).limit(MAX_WINDOWS // 3).collect()
    # Common words weigh more, up to a point: the trainer keeps what many windows share.
    ordinary = train([window(r.word.encode()) for r in good for _ in range(min(r.good, 5))], ORDINARY_BYTES)
    toxic = [train([window(r.word.encode()) for r in bad for _ in range(min(r.bad, 200))], TOXIC_BYTES)]
    # It leaves out rare windows, which a small sample can't spare; those of the fewest documents may be chance.
    toxic += [toxic_dictionary([(r.word, r.bad) for r in bad if r.bad >= least]) for least in LEAST_TOXIC_DOCS]
    rows = sample.where("fold = 1").select(F.col("toxic").cast("int"), "words")
    tried = [_fitted(rows, ToxicityModel(data, ordinary, MAX_LENGTH, 1)) for data in dict.fromkeys(toxic) if data]
    return max(tried, key=lambda t: t[0])[1]


def _fitted(rows: DataFrame, model: ToxicityModel) -> tuple[float, ToxicityModel]:
    """The model with its best thresholds on labelled documents, and how well it then does (F1)."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge, seen = WindowJudge(shared.value), {}
        for batch in batches:
            pairs = []
            for words in batch.column("words").to_pylist():
                found = {seen.get(w) or seen.setdefault(w, judge.lengths(w.encode())) for w in words or ()}
                pairs.append([a << 16 | b for a, b in found if b > a and b < 1 << 16])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(pairs, pa.list_(pa.int64()))],
                                             ["toxic", "pairs"])

    found = rows.mapInArrow(measure, "toxic int, pairs array<long>").collect()
    f1, longest, gain = _thresholds([(r.toxic, r.pairs) for r in found])
    return f1, ToxicityModel(model.toxic, model.ordinary, longest, gain)


def _thresholds(rows: list[tuple[int, list[int]]]) -> tuple[float, int, int]:
    """The best F1 on the labelled documents, and the greatest length and least gain that reach it."""
    best, out = -1.0, (19, 13)
    toxic = np.array([t for t, _ in rows], bool)
    for longest in range(14, MAX_LENGTH + 1):
        gains = np.array([max((b - a for a, b in ((p >> 16, p & 0xFFFF) for p in pairs) if a <= longest), default=0)
                          for _, pairs in rows])
        for gain in range(1, 26):
            hit = gains >= gain
            f1 = 2 * (hit & toxic).sum() / max(1, hit.sum() + toxic.sum())
            if f1 > best:
                best, out = f1, (longest, gain)
    return best, *out


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; toxic documents have 0.5 or more.

    An existing column of that name is replaced.
    """
    own = docs.drop("toxicity")
    if model is None:
        return own.withColumn("toxicity", F.lit(0.0))
    names, shared = own.columns, docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = WindowJudge(shared.value)
        for block in blocks(batches):
            strength, bounds = judge.strengths(block.column("text"))
            out = np.zeros(block.num_rows)
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                starts = bounds[full]
                hits = np.add.reduceat((strength >= 1).astype(np.int64), starts)
                most = np.maximum.reduceat(strength, starts)
                out[full] = np.where(hits > 0, 1 - 0.5 / (1.0 + hits), 0.5 * np.minimum(most, 0.99))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), pa.array(out)],
                                             [*names, "toxicity"])

    return own.mapInArrow(judged, T.StructType([*own.schema, T.StructField("toxicity", T.DoubleType())]))
