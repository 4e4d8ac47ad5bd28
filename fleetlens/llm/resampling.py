"""Importance resampling: documents drawn by how much they resemble a target collection.

Features are runs of consecutive words, hashed into buckets.  A bucket's gain
says how much more frequent it is in the target than in the documents, and a
document's weight is the mean gain of its features.  Random noise of a
Gumbel distribution, fixed by a seed and the document's id, is added to the
weight; the highest sums are then a sample without replacement in which the
chance of a document grows with its weight.

Words come from a plain regular-expression split of the tokenizers library.
Pieces of text that recur are split once a task.  Histograms are added up in
each task, so that only the buckets are shuffled.

Null and empty texts have no features and weight 0.  Documents without an id get
no score and are never drawn.  Repeated rows are scored and drawn one by one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from fleetlens.llm.blocks import Memo, Pieces, blocks, gather, mix, span_hashes
from fleetlens.sources.workspace import new_run_dir

# Letters and digits of ASCII, and everything beyond it.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
SEED = 2024
# Distinct pieces of text a task remembers before it starts afresh; bounds memory only.
MEMO_PIECES = 1_000_000


@dataclass(frozen=True)
class Features:
    """Runs of ``shortest`` to ``longest`` consecutive words, hashed into ``buckets``."""

    shortest: int = 1
    longest: int = 1
    buckets: int = BUCKETS


class WordRuns:
    """Buckets of the word runs of texts, A-Z read as a-z."""

    _CODE = mix(np.arange(1, 257, dtype=np.uint64))

    def __init__(self, features: Features):
        self.features = features
        self._split = pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True)
        self._forget()

    def _forget(self) -> None:
        self._memo = Memo()
        # The words of all pieces seen, each followed by a space; offsets of the words, and of the pieces' words.
        self._data, self._ends, self._words = np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Split new pieces, all in one text; the offsets tell whose word each is."""
        text = "\n".join(pieces).encode().lower().decode()
        found = self._split.pre_tokenize_str(text)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)
        owner = np.searchsorted(ends, np.array([start for _, (start, _) in found], np.int64), side="right")
        data = np.frombuffer("".join(word + " " for word, _ in found).encode(), np.uint8)
        self._words = np.concatenate([self._words, self._words[-1] + np.cumsum(np.bincount(owner, minlength=len(pieces)))])
        self._ends = np.concatenate([self._ends, len(self._data) + np.flatnonzero(data == 0x20) + 1])
        self._data = np.concatenate([self._data, data])

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of each feature, its bucket, words of each row) of a block of texts."""
        if len(self._memo) > MEMO_PIECES:
            self._forget()
        pieces = Pieces(column)
        slots = self._memo.find(pieces.hashes)
        new = np.flatnonzero(slots < 0)
        if len(new):
            slots[new] = np.arange(len(new)) + len(self._memo)
            self._learn(pieces.texts(new))
            self._memo.add(pieces.hashes[new])
        words, piece_ends = gather(np.arange(len(self._ends) - 1), self._words, slots[pieces.which])
        data, ends = gather(self._data, self._ends, words)
        n_words = np.diff(piece_ends[pieces.bounds])
        row, starts, closes = np.repeat(np.arange(len(column)), n_words), ends[:-1], ends[1:] - 1
        rows, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in range(self.features.shortest, min(self.features.longest, len(row)) + 1):
            last = len(row) - size + 1
            inside = np.flatnonzero(row[:last] == row[size - 1:])
            rows.append(row[inside])
            buckets.append(self._buckets(data, starts[inside], closes[inside + size - 1]))
        return np.concatenate(rows), np.concatenate(buckets), n_words

    def _buckets(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bucket of each span of words, worked out once for spans that are alike."""
        which, distinct = pd.factorize(span_hashes(data, self._CODE, starts, ends))
        some = np.zeros(len(distinct), np.int64)
        some[which] = np.arange(len(starts))
        text = data.tobytes()
        sums = [zlib.crc32(text[a:b]) for a, b in zip(starts[some].tolist(), ends[some].tolist())]
        return (np.array(sums, np.int64) % self.features.buckets)[which]


def bucket_counts(docs: DataFrame, features: Features = Features()) -> np.ndarray:
    """How many features of all texts fall into each bucket; one number a bucket comes back to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, total = WordRuns(features), np.zeros(features.buckets, np.int64)
        for block in blocks(batches):
            total += np.bincount(runs.read(block.column("text"))[1], minlength=features.buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    summed = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(features.buckets, np.int64)
    for bucket, n in summed.collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's frequency in the target over that in the source, rounded down."""
    size, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def score_documents(docs: DataFrame, target: DataFrame, features: Features = Features(), seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, features), bucket_counts(target, features)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, gains = WordRuns(features), shared.value
        for block in blocks(batches):
            row, buckets, n_words = runs.read(block.column("text"))
            n = np.bincount(row, minlength=block.num_rows)
            total = np.zeros(block.num_rows, np.int64)
            np.add.at(total, row, gains[buckets])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + _noise(F.col("doc_id"), seed))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
             features: Features = Features(), seed: int = SEED) -> DataFrame:
    """``score_documents`` with the ``rank`` of the documents drawn: ``percent`` of those of at least ``min_words``.

    Highest scores come first, ties by id; ``rank`` is null for all others.
    Scores are whole numbers that the noise spreads over some thousand
    values, so documents are counted by score, and only those of one score,
    less than a thousandth of all, are put in order together.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "resampling") + "/scores"
    score_documents(docs, target, features, seed).write.parquet(path)
    scored = spark.read.parquet(path)
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    counts = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("score")).collect()
    quota, before, places = percent * sum(n for _, n in counts) // 100, 0, []
    for score, n in counts:
        if before >= quota:
            break
        places.append((score, before))
        before += n
    drawn = spark.createDataFrame(places, "score long, _before long")
    # One row for each score that is drawn.
    placed = scored.join(F.broadcast(drawn), "score", "left").withColumn("_before", F.when(able, F.col("_before")))
    in_order = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("_before")
    ranked = placed.where("_before IS NOT NULL").withColumn("rank", in_order).withColumn(
        "rank", F.when(F.col("rank") <= quota, F.col("rank")))
    others = placed.where("_before IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).drop("_before")
