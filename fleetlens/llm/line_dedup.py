"""Lines that several documents share stay only in the document with the smallest id.

1. The hashes of all long lines are written once, one row for each document
   and distinct line.
2. Lines of two or more documents go into shards of about equal size; a task
   indexes each shard by a minimal perfect hash (see ``line_index``).
3. The written hashes stream past their shard's index, which names the lines
   that each document loses.  A shard is read by several tasks, so a line in a
   third of all documents does not land in one.
4. Documents are rebuilt without those lines.

A line's key is the line without white space at its ends, A-Z in lower case;
keys under ``min_chars`` characters are never dropped.  A null or empty text
is one empty line.  Rows that share an id are one document, and rows without
an id are together one document that comes after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.blocks import blocks
from fleetlens.llm.line_index import LineIndex
from fleetlens.sources.workspace import new_run_dir

MIN_CHARS = 10
SHARD_KEYS = 500_000
READER_ROWS = 1_000_000  # rows of repeated lines that one task compares with a shard's index
_SPACE = b" \t\n\r\x0b\x0c"
_NO_ID = (1 << 63) - 1


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The 16-byte hash of a line's key, or None for a short line."""
    key = line.strip(_SPACE)
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def _keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc, high, low) for each document row and distinct long line."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, sizes = [], []
            for text in block.column("text").cast(pa.binary()).to_pylist():
                keys = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                found += keys
                sizes.append(len(keys))
            pairs = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            doc = np.repeat(block.column("doc").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, pairs[:, 0], pairs[:, 1])],
                                             ["doc", "high", "low"])

    source = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc"), "text")
    return source.mapInArrow(hashes, "doc long, high long, low long")


def _index(repeated: DataFrame) -> DataFrame:
    """(shard, index) with the serialised index of each shard's lines."""
    def build(table: pa.Table) -> pa.Table:
        high, low, n, owner = (table.column(c).to_numpy() for c in ("high", "low", "n", "owner"))
        index = LineIndex.build(high.view(np.uint64), low.view(np.uint64), np.minimum(n, 2**32 - 1).astype(np.uint32),
                                owner)
        return pa.table({"shard": table.column("shard")[:1], "index": [index.to_bytes()]})

    return repeated.groupBy("shard").applyInArrow(build, "shard long, index binary")


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from rows sorted so that each shard's index comes before its keys."""
    index = None
    for batch in batches:
        at = np.flatnonzero(batch.column("index").is_valid().to_numpy(zero_copy_only=False)).tolist()
        for first, last in zip([0, *at], [*at, batch.num_rows]):
            part = batch.slice(first, last - first)
            if part.num_rows and part.column("index")[0].is_valid:
                index = LineIndex.from_bytes(part.column("index")[0].as_py())
                part = part.slice(1)
            if not part.num_rows:
                continue
            doc, high, low = (part.column(c).to_numpy() for c in ("doc", "high", "low"))
            count, owner = index.find(high.view(np.uint64), low.view(np.uint64))
            drop = (count > 1) & (owner != doc)
            yield pa.RecordBatch.from_arrays([pa.array(x[drop]) for x in (doc, high, low)], ["doc", "high", "low"])


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc, lines): for each document that loses lines, the 16-byte hashes of their keys in one binary."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line-dedup")
    _keys(docs, min_chars).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    repeated = (keys.groupBy("high", "low")
                .agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("owner"), F.max("doc").alias("last"))
                .where("owner < last").drop("last"))
    repeated.write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    shard = F.pmod("high", F.lit(shards)).alias("shard")
    # Several tasks share a shard when there are fewer shards than tasks, and when its lines are very common.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    readers = repeated.groupBy(shard).agg(F.greatest(
        F.lit(-(-tasks // shards)), F.ceil(F.sum("n") / READER_ROWS)).cast("int").alias("readers"))
    index = (_index(repeated.select("*", shard)).join(readers, "shard")
             .select("shard", F.explode(F.sequence(F.lit(0), F.col("readers") - 1)).alias("copy"), "index",
                     *(F.lit(None).cast("long").alias(c) for c in ("doc", "high", "low"))))
    # One short row for each half a million repeated lines.
    probes = keys.withColumn("shard", shard).join(F.broadcast(readers), "shard").select(
        "shard", F.pmod(F.xxhash64("doc"), F.col("readers")).cast("int").alias("copy"), F.lit(None).cast("binary").alias("index"),
        "doc", "high", "low")
    if repeated.isEmpty():
        probes = probes.limit(0)
    dropped = (index.unionByName(probes).repartition(max(tasks, shards), "shard", "copy")
               .sortWithinPartitions("shard", "copy", F.col("index").isNull())
               .mapInArrow(_probe, "doc long, high long, low long"))
    return dropped.groupBy("doc").agg(F.collect_list(F.struct("high", "low")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the kept lines as ``text``, and the columns ``n_lines`` (before) and ``n_dropped``.

    Existing columns of these names are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = (docs.select(*own, F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("__doc"))
              .join(repeated_lines(docs, min_chars).toDF("__doc", "__lines"), "__doc", "left"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, lost in zip(block.column("text").cast(pa.binary()).to_pylist(),
                                  block.column("__lines").to_pylist()):
                lines = kept = (text or b"").split(b"\n")
                if lost:
                    gone = {np.array([x["high"], x["low"]], "<i8").tobytes() for x in lost}
                    kept = [line for line in lines if line_key(line, min_chars) not in gone]
                    text = b"\n".join(kept)
                texts.append(text)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(texts, pa.binary()).cast(pa.string()) if c == "text" else block.column(c) for c in own),
                 pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], [*own, "n_lines", "n_dropped"])

    schema = T.StructType([*docs.select(*own).schema, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return joined.select(*own, "__lines").mapInArrow(rebuild, schema)
