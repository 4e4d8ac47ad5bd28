"""Groups of near-duplicate documents.

Two documents are linked when their sets of word shingles overlap by at least
``percent`` (intersection over union); a group is what links connect.

1. Each document gets 256 minima of universal hash functions over its
   shingles.  Documents with equal sets go on as one.
2. Documents that agree on all minima of a band meet in a bucket, where short
   signatures (one byte of each minimum) are compared.  Only enough pairs leave
   a bucket to connect what looks similar there.  Bands are as long as ``percent``
   allows without missing pairs.
3. The connected candidates form clusters.  Inside a cluster full shingle
   sets are compared, most promising pairs first, skipping pairs that are
   connected already.
4. Confirmed links give the groups.

A large bucket or cluster is dealt out as pairs of blocks, so that every pair
still meets in some task and no task holds more than two blocks.

Documents without words have no shingles and no links; with fewer words than
a shingle, the whole sequence is one.  Rows that share an id are one document
with the links of each.  Rows without an id belong to no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.blocks import Alphabet, Words, blocks, mix, windows
from fleetlens.llm.components import components
from fleetlens.sources.workspace import new_run_dir

SHINGLE_WORDS = 5
PERCENT = 85
MINIMA = 256
MAX_MISSED = 1e-4  # share of the pairs at exactly ``percent`` that may meet in no band
ALPHABET = Alphabet(b" \t\n\r\x0b\x0c")
# How far the share of equal minima may fall below the similarity it estimates, in standard errors.
MARGIN = 3.6
BLOCK_DOCS = 2000  # signatures compared at once
BLOCK_SHINGLES = 2_000_000  # full sets compared at once

_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles."""
    words = Words(column, ALPHABET)
    runs, out = windows(words.hashes, size), []
    for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(windows(words.hashes[a:b], b - a) if b > a else runs[:0])
    return out


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima for each non-empty set."""
    values = np.concatenate(sets)
    values = (values >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out, hashed = np.empty((len(_FACTORS), len(sets)), np.uint32), np.empty_like(values)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        np.multiply(values, factor, out=hashed)
        np.add(hashed, shift, out=hashed)
        np.minimum.reduceat(hashed, starts, out=out[k])
    return out.T.copy()


def band_rows(percent: int) -> int:
    """The most minima in a band with which similar documents still meet."""
    return max((rows for rows in range(1, 17)
                if (1 - (percent / 100) ** rows) ** (MINIMA // rows) <= MAX_MISSED), default=1)


def _sign(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingle_sets(block.column("text"))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        prints = np.zeros((2, len(sets)), np.int64)
        bands, sketches = [None] * len(sets), [None] * len(sets)
        if len(full):
            some = [sets[i] for i in full]
            values, starts = np.concatenate(some), np.append(0, np.cumsum(sizes[full])[:-1])
            prints[0, full] = np.add.reduceat(mix(values), starts).view(np.int64)
            prints[1, full] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), starts).view(np.int64)
            low = minima(some)
            keys = windows_of_rows(low, rows)
            for i, row, key in zip(full.tolist(), low.astype(np.uint8), keys):
                bands[i], sketches[i] = key, row.tobytes()
        yield pa.RecordBatch.from_arrays(
            [block.column("doc"), pa.array(sizes), pa.array(prints[0]), pa.array(prints[1]),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["doc", "n_shingles", "print_a", "print_b", "bands", "sketch"])


def windows_of_rows(low: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band, of ``rows`` minima, of each row of minima."""
    bands = MINIMA // rows
    parts = low[:, :bands * rows].reshape(len(low), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _deal(rows: DataFrame, group: str, n_blocks: str, bins: int) -> DataFrame:
    """Send each row to the units (pairs of blocks) that need it; ``bin`` collects units for one call."""
    block = F.pmod(F.xxhash64("doc"), F.col(n_blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_blocks) - 1))
    return (rows.withColumn("__block", block).withColumn("__other", other)
            .withColumn("unit", F.xxhash64(group, F.least("__block", "__other"), F.greatest("__block", "__other")))
            .withColumn("bin", F.pmod("unit", F.lit(bins))).drop("__block", "__other", n_blocks))


def _units(table: pa.Table) -> Iterator[pa.Table]:
    table = table.sort_by("unit").combine_chunks()
    unit = table.column("unit").to_numpy()
    cuts = np.flatnonzero(np.diff(unit, prepend=unit[0] - 1, append=unit[-1] + 1)).tolist() if len(unit) else []
    for a, b in zip(cuts, cuts[1:]):
        yield table.slice(a, b - a)


def _signatures(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _alike(sketches: np.ndarray, i: int, least: float) -> np.ndarray:
    """Later rows whose signature agrees with row ``i`` on at least this share, and the shares."""
    share = np.count_nonzero(sketches[i + 1:] == sketches[i], axis=1) / sketches.shape[1]
    later = np.flatnonzero(share >= least)
    return later + i + 1, share[later]


def _candidates(least: float):
    """Enough pairs to connect the documents of each bucket whose signatures agree."""
    def connect(table: pa.Table) -> pa.Table:
        pairs: list[tuple[int, int]] = []
        for unit in _units(table):
            docs, sketches = unit.column("doc").to_numpy(), _signatures(unit.column("sketch"))
            label = np.arange(len(docs))
            for i in range(len(docs) - 1):
                later, _ = _alike(sketches, i, least)
                found, first = np.unique(label[later], return_index=True)
                new = found != label[i]
                if new.any():
                    pairs += [(docs[i], docs[j]) for j in later[first[new]]]
                    label[np.isin(label, found[new])] = label[i]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()),
                         "b": pa.array([b for _, b in pairs], pa.int64())})
    return connect


def _confirmed(least: float, percent: int):
    """Links between full sets, enough to connect what they connect."""
    def confirm(table: pa.Table) -> pa.Table:
        links: list[tuple[int, int]] = []
        for unit in _units(table):
            docs, sketches = unit.column("doc").to_numpy(), _signatures(unit.column("sketch"))
            sets = [s.tolist() for s in shingle_sets(unit.column("text").combine_chunks())]
            as_sets: dict[int, set] = {}
            sizes, label = np.array([len(s) for s in sets]), np.arange(len(docs))
            pairs = [(share, np.full(len(later), i), later) for i in range(len(docs) - 1)
                     for later, share in [_alike(sketches, i, least)]]
            if not pairs:
                continue
            share, left, right = (np.concatenate(x) for x in zip(*pairs))
            fits = 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])
            order = np.argsort(-share[fits], kind="stable")
            for i, j in zip(left[fits][order].tolist(), right[fits][order].tolist()):
                if label[i] == label[j]:
                    continue
                a, b = (as_sets.get(k) or as_sets.setdefault(k, set(sets[k])) for k in (i, j))
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    links.append((docs[i], docs[j]))
                    label[label == label[j]] = label[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return confirm


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``; a group is named by its smallest id."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-dedup")
    share, rows = percent / 100, band_rows(percent)
    least = share - MARGIN * (share * (1 - share) / MINIMA) ** 0.5

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = written(docs.select(F.col("doc_id").cast("long").alias("doc"), "text").mapInArrow(
        lambda batches: _sign(batches, rows),
        "doc long, n_shingles long, print_a long, print_b long, bands array<long>, sketch binary"), "signed")
    some = signed.where("doc is not null and n_shingles > 0")
    classes = some.groupBy("print_a", "print_b").agg(F.min("doc").alias("first"))
    firsts = (some.join(classes.withColumnRenamed("first", "doc"), ["print_a", "print_b", "doc"])
              .dropDuplicates(["doc", "print_a", "print_b"]))

    in_band = firsts.select("doc", F.explode("bands").alias("band"))
    shared = (in_band.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .withColumn("n_blocks", F.ceil(F.col("n") / BLOCK_DOCS)))
    met = written(in_band.join(shared, "band"), "met")
    size = met.agg(F.sum("n_blocks")).first()[0] or 0
    # Documents in shared buckets only; a document's buckets are few, so its signature travels a few times.
    dealt = _deal(met.drop("n").join(firsts.select("doc", "sketch"), "doc"), "band", "n_blocks",
                  max(1, size // (4 * BLOCK_DOCS)))
    candidates = dealt.select("unit", "bin", "doc", "sketch").groupBy("bin").applyInArrow(
        _candidates(least), "a long, b long")
    clusters = components(candidates)

    members = written(clusters.join(firsts.select("doc", "n_shingles", "sketch"), F.col("node") == F.col("doc"))
                      .select("doc", "component", "n_shingles", "sketch"), "members")
    weights = (members.groupBy("component").agg(F.sum("n_shingles").alias("w"), F.count(F.lit(1)).alias("n"))
               .select("component", F.greatest(F.ceil(F.col("w") / BLOCK_SHINGLES),
                                               F.ceil(F.col("n") / BLOCK_DOCS)).alias("n_blocks")))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    dealt = _deal(members.join(weights, "component").join(texts, "doc"), "component", "n_blocks",
                  max(1, total // (BLOCK_SHINGLES // 2)))
    links = dealt.select("unit", "bin", "doc", "sketch", "text").groupBy("bin").applyInArrow(
        _confirmed(least, percent), "a long, b long")

    # Rows that share an id but not a text tie their classes together.
    with_first = some.join(classes, ["print_a", "print_b"]).select("doc", "first")
    several = with_first.groupBy("doc").agg(F.collect_set("first").alias("firsts")).where(F.size("firsts") > 1)
    ties = several.select(F.col("doc").alias("a"), F.explode("firsts").alias("b"))
    groups = components(links.union(ties)).withColumnRenamed("node", "first")
    return (signed.join(classes, ["print_a", "print_b"], "left").join(groups, "first", "left")
            .select(F.col("doc").alias("doc_id"), "n_shingles",
                    F.when(F.col("doc").isNotNull(), F.when(F.col("n_shingles") > 0, F.coalesce("component", "first"))
                           .otherwise(F.col("doc"))).alias("component_id")))
