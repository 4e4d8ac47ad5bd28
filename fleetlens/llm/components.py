"""Connected components of a graph given as an edge table, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.workspace import new_run_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Join each node's neighbours to the smallest of them and itself.

    The large star moves the neighbours above a node, the small star the node
    and its neighbours below.
    """
    sides = edges.union(edges.select("b", "a")) if large else edges
    near = sides.toDF("node", "other")
    least = near.groupBy("node").agg(F.min("other").alias("low"))
    joined = near.join(least, "node").withColumn("low", F.least("node", "low"))
    if large:
        moved = joined.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            least.select("node", "low"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each step is written to the shared folder, so a lost executor costs one
    step at most.  Steps grow with the logarithm of the longest path.
    """
    spark = edges.sparkSession
    folder, step, last = new_run_dir(spark, "components"), 0, None
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        if step % 2 == 0:
            state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                                    F.sum(F.xxhash64("b", "a").bitwiseAND(F.lit(0xFFFFFF)))).first())
            if state == last or state[0] == 0:
                break
            last = state
        step += 1
        edges = _star(edges, large=step % 2 == 1)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
