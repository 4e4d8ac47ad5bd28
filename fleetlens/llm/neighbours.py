"""Approximate nearest neighbours by a forest of random-projection trees.

Trees are grown on a bounded sample; each split is the plane half way between
two sampled vectors.  Every vector is then sorted into one leaf of each tree.
A query walks all trees through one priority queue, nearest branches first,
until the leaves it has reached hold enough vectors, and is compared exactly
with all of them.  How many are enough is a share of the table: vectors
without clusters need a large one for nine in ten true neighbours, and tables
of clustered embeddings do with far less.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part, nor do rows without an id.  Of rows that
share an id the smallest vector counts.  Of equal vectors only as many are
indexed as a query can return, those with the smallest ids, so a vector in a
third of all rows costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SAMPLE = 20_000
TREES = 12
LEAF = 64  # sampled vectors in a leaf
# Vectors in the leaves a query reaches, counted once for each tree: at least so many, and this share of all.
SEARCH, SHARE = 4000, 0.8
BLOCK = 20_000  # vectors of a leaf compared in one task


@dataclass
class Tree:
    """Planes of the inner nodes; a child below 0 is leaf ``-child - 1``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> Tree:
        normals, offsets, children, leaves = [], [], [], 0
        todo = [(np.arange(len(points)), -1, 0)]
        while todo:
            rows, parent, side = todo.pop()
            node = -leaves - 1
            if len(rows) > LEAF:
                a, b = points[rng.choice(rows, 2, replace=False)]
                above = (points[rows] - (a + b) / 2) @ (a - b) > 0
                if 0 < above.sum() < len(rows):
                    node = len(normals)
                    length = np.linalg.norm(a - b)
                    normals.append((a - b) / length)
                    offsets.append(normals[-1] @ (a + b) / 2)
                    children.append([0, 0])
                    todo += [(rows[~above], node, 0), (rows[above], node, 1)]
            leaves += node < 0
            if parent >= 0:
                children[parent][side] = node
        size = points.shape[1] if points.ndim == 2 else 0
        return cls(np.array(normals).reshape(-1, size), np.array(offsets), np.array(children).reshape(-1, 2), leaves)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.full(len(vectors), 0 if len(self.normals) else -1)
        while len(inner := np.flatnonzero(node >= 0)):
            at = node[inner]
            above = np.einsum("ij,ij->i", vectors[inner], self.normals[at]) > self.offsets[at]
            node[inner] = self.children[at, above.astype(int)]
        return -node - 1


def search_leaves(trees: list[Tree], sizes: list[np.ndarray], query: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """(tree, leaf) in the order of one shared queue, until they hold ``wanted`` vectors."""
    heap = [(0.0, t, 0 if len(tree.normals) else -1) for t, tree in enumerate(trees)]
    margins = [tree.normals @ query - tree.offsets for tree in trees]
    out, held = [], 0
    while heap and held < wanted:
        far, t, node = heapq.heappop(heap)
        while node >= 0:
            margin = margins[t][node]
            near = int(margin > 0)
            heapq.heappush(heap, (far + margin * margin, t, int(trees[t].children[node, 1 - near])))
            node = int(trees[t].children[node, near])
        out.append((t, -node - 1))
        held += int(sizes[t][-node - 1])
    return out


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that take part, one for each id."""
    good = table.where("vec_id is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0)).select(F.col("vec_id").cast("long"), "embedding")
    common = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (good.where(F.size("embedding") == (common.n if common else 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest(table: DataFrame, is_query: F.Column, k: int = 10, share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query, by Euclidean distance."""
    spark = table.sparkSession
    vectors = usable_vectors(table)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    points = vectors.withColumn("__n", F.row_number().over(same)).where(F.col("__n") <= k + 1).drop("__n")
    chosen = points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    rng = np.random.default_rng(0)
    sample = _matrix(chosen.column("embedding")) if len(chosen) else np.zeros((0, 1))
    trees = [Tree.grow(sample, rng) for _ in range(TREES)]
    firsts = np.cumsum([0, *(t.leaves for t in trees)])
    forest = spark.sparkContext.broadcast(trees)

    def sort_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data = _matrix(batch.column("embedding"))
                leaves = np.stack([t.leaf_of(data) + first for t, first in zip(forest.value, firsts)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("embedding"), pa.array(list(leaves), pa.list_(pa.int64()))],
                    ["vec_id", "embedding", "leaves"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    indexed = points.mapInArrow(sort_in, f"vec_id long, embedding {kind}, leaves array<long>").select(
        "vec_id", "embedding", F.explode("leaves").alias("leaf"))
    counts = np.zeros(firsts[-1], np.int64)
    for row in indexed.groupBy("leaf").count().collect():  # one row for each leaf of the forest
        counts[row.leaf] = row["count"]
    sizes = np.split(counts, firsts[1:-1])
    search = max(SEARCH, share * counts.sum() / TREES)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[int(firsts[t] + leaf) for t, leaf in search_leaves(forest.value, sizes, q, search)]
                     for q in _matrix(batch.column("embedding"))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"),
                                              pa.array(found, pa.list_(pa.int64()))],
                                             ["vec_id", "embedding", "leaves"])

    asked = vectors.where(is_query).mapInArrow(walk, f"vec_id long, embedding {kind}, leaves array<long>").select(
        "vec_id", "embedding", F.explode("leaves").alias("leaf"))
    parts = spark.createDataFrame(
        [(leaf, int(-(-n // BLOCK))) for leaf, n in enumerate(counts.tolist()) if n], "leaf long, n_parts long")
    members = indexed.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "n_parts"))
    asked = asked.join(parts, "leaf").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                              F.col("n_parts") - 1)))

    def compare(key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[list, np.ndarray, np.ndarray]] = []
        if len(queries) and len(rows):
            ids, data = rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding"))
            for query, vector in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("embedding"))):
                distance = np.sqrt(((data - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids, distance))[:k + 1]
                best = best[ids[best] != query][:k]
                out.append(([query] * len(best), ids[best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = (asked.select("leaf", "part", "vec_id", "embedding").groupBy("leaf", "part")
             .cogroup(members.select("leaf", "part", "vec_id", "embedding").groupBy("leaf", "part"))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
