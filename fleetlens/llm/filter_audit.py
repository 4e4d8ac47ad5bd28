"""What each filter of a corpus removes, in every order in which the filters can run.

A document fails some set of filters and is removed by the first of them to
run.  What a filter removes therefore depends only on which filters ran before
it, not on their order.  The sets of filters that have run are the states of a lattice, an
order is a path through it, and each edge adds one filter.  Documents are
counted by the set they fail, those counts are carried to the edges, and the
steps of every order are read from there.  A filter's Shapley sum weights each
of its edges by the number of orders that take it: those that reach the state
before it, times those that lead on from the state after it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.blocks import Alphabet, Words, blocks, flat, mix

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Characters that tell code or markup from prose.
CODE_SIGNS = b"#$%&*|"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


class _ExactCase(Alphabet):
    """Words of everything but white space, upper and lower case apart."""

    def __init__(self):
        super().__init__(WHITE_SPACE)
        self.code = mix(np.arange(1, 257, dtype=np.uint64))


def text_measures(docs: DataFrame, keep: Sequence[str] = ("doc_id", "source")) -> DataFrame:
    """``keep`` columns with ``n_words``, ``n_distinct`` words, ``n_chars``, ``n_capitals`` and ``n_signs`` of each text.

    ``text_key`` is the text's SHA-256.  Null reads as an empty text.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = _ExactCase()
        for block in blocks(batches):
            column, rows = block.column("text"), block.num_rows
            words, (data, offsets) = Words(column, alphabet), flat(column)
            n_words = words.counts()
            # Each text gives its words other hashes, so that distinct hashes count distinct words of each.
            owner = np.repeat(np.arange(rows), n_words)
            _, first = np.unique(mix(words.hashes + mix(np.arange(1, rows + 1, dtype=np.uint64))[owner]), return_index=True)

            def count(chosen: np.ndarray) -> pa.Array:
                sums = np.append(0, np.cumsum(chosen))
                return pa.array(sums[offsets[1:]] - sums[offsets[:-1]])

            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in names), pa.array(n_words), pa.array(np.bincount(owner[first], minlength=rows)),
                 count((data & 0xC0) != 0x80), count((data >= ord("A")) & (data <= ord("Z"))),
                 count(np.isin(data, list(CODE_SIGNS)))],
                [*names, "n_words", "n_distinct", "n_chars", "n_capitals", "n_signs"])

    text = F.coalesce("text", F.lit(""))
    source = docs.select(*keep, F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key"), text.alias("text"))
    names = source.columns[:-1]
    kinds = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in names)
    return source.mapInArrow(
        measure, f"{kinds}, n_words long, n_distinct long, n_chars long, n_capitals long, n_signs long")


def quality_failures() -> dict[str, Column]:
    """The filters on one text's measures: too short, too repetitive, too many capitals, code or markup."""
    return {"A": F.col("n_words") < 200,
            "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
            "C": 100 * F.col("n_capitals") > 2 * F.col("n_chars"),
            "D": F.col("n_signs") > 0}


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and ``mask``, with how many of them are labelled ``good`` and ``toxic``.

    Bit 0 of ``mask`` is filter A, bit 4 is filter E: the same text stands
    under a smaller ``doc_id``.  Documents without an id never fail E, nor make others fail it.
    A text held by a large share of all documents is counted before its copies meet.
    """
    marks = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("_good"), F.max((F.col("toxic") == 1).cast("int")).alias("_toxic")))
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(quality_failures().values())), F.lit(0))
    judged = text_measures(docs).select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text_key", mask.alias("mask"))
    kind = ["text_key", "part", "mask", "good", "toxic"]
    rows = (judged.join(marks, "doc_id", "left")
            .withColumn("good", F.coalesce("_good", F.lit(0))).withColumn("toxic", F.coalesce("_toxic", F.lit(0)))
            .groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n")))
    # Of the copies of one text alike in part and labels, only the smallest id and the numbers matter.
    alike = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("_first"),
                                    F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("_no_id"))
    original = F.min("_first.doc_id").over(Window.partitionBy("text_key"))
    unique = F.col("_no_id") + F.when(F.col("_first.doc_id") == F.col("_original"), F.col("_first.n")).otherwise(0)
    split = alike.withColumn("_original", original).select(
        "part", "good", "toxic", F.inline(F.array(F.struct(F.col("mask").alias("mask"), unique.alias("n")),
                                                  F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - unique).alias("n")))))
    return split.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def lattice_edges(size: int) -> list[tuple[int, int, int]]:
    """(filters run before, next filter, orders that take this edge) of ``size`` filters."""
    full = (1 << size) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    steps = [(state, k) for state in range(full) for k in range(size) if not state >> k & 1]
    for state, k in steps:
        reach[state | 1 << k] += reach[state]
    for state, k in reversed(steps):
        leave[state] += leave[state | 1 << k]
    return [(state, k, reach[state] * leave[state | 1 << k]) for state, k in steps]


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step``, from documents counted by the set of filters they fail.

    ``counts`` has ``part``, ``mask``, ``n``, ``good`` and ``toxic``; bit k of ``mask`` is the k-th letter of ``filters``.
    """
    spark, size = counts.sparkSession, len(filters)
    edges = spark.createDataFrame(lattice_edges(size), "state long, filter int, orders long")
    # What a document that fails the set ``mask`` does at each edge; a few thousand rows, whatever the data.
    roles = spark.createDataFrame(
        [(mask, state, k, int(not mask & (state | 1 << k)), int(mask >> k & 1 and not mask & state),
          int(mask >> k & 1 and bool(mask & state)), int(mask == 1 << k))
         for mask in range(1 << size) for state, k, _ in lattice_edges(size)],
        "mask int, state long, filter int, _kept int, _removed int, _redundant int, _unique int")
    at_edges = (counts.join(F.broadcast(roles), "mask").groupBy("part", "state", "filter").agg(
        *(F.sum(F.col("n") * F.col(f"_{c.split('_')[0]}")).alias(c) for c in _COUNTS[:4]),
        *(F.sum(F.col(c) * F.col("_removed")).alias(f"{c}_lost") for c in ("good", "toxic")))
        .join(F.broadcast(edges), ["state", "filter"])
        .withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))))
    steps = []
    for order in permutations(range(size)):
        state = 0
        for step, k in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, state, k))
            state |= 1 << k
    paths = spark.createDataFrame(steps, "filter_order string, step int, state long, filter int")
    return at_edges.join(F.broadcast(paths), ["state", "filter"]).select(
        "part", "filter_order", "step", *_COUNTS, "shapley")
