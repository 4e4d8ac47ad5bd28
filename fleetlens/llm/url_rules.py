"""Allow and block rules for web addresses.

A rule names a host and a path.  It fits the host and its subdomains where the
address's path starts with the rule's; of several, the longest decides.  Rule
lists may hold many millions of entries, so an address first asks a blocked
Bloom filter of the canonical rules which of its own host suffixes and path
prefixes may be listed.  The few that may be are joined with the rules, which
removes the filter's false positives.

The host is what follows the first ``://``, A-Z in lower case, up to ``/``,
``?``, ``#`` or the end; the path runs on to ``?``, ``#`` or the end.  Both are
empty for null and for text without ``://``.  Addresses without a rule are
allowed.  Where a rule is listed with both verdicts, it blocks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.blocks import mix

BITS_PER_RULE = 16
# The filter is sent to every task; beyond this size it lets more through, and the join sorts that out.
MAX_FILTER_BYTES = 64 << 20
_BLOCK_WORDS = 8  # a key sets one bit in each 32-bit word of its block
_FACTORS = mix(np.arange(1, _BLOCK_WORDS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _bits(keys: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's block, and its bit in each word of the block."""
    block = ((keys >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)
    places = (keys.astype(np.uint32)[:, None] * _FACTORS) >> np.uint32(27)
    return block.astype(np.int64), np.uint32(1) << places


def _hash(texts: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t.encode()) for t in texts], np.uint64)


def bloom_filter(rules: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the rules' ``host`` and ``path`` put together."""
    limit = MAX_FILTER_BYTES // (4 * _BLOCK_WORDS)
    n_blocks = min(limit, max(1, -(-rules.count() * BITS_PER_RULE // (32 * _BLOCK_WORDS))))
    words = [f"w{i}" for i in range(_BLOCK_WORDS)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(_hash(batch.column("rule").to_pylist()), n_blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *(pa.array(b.astype(np.int64)) for b in bits.T)],
                                             ["block", *words])

    placed = rules.select(F.concat("host", "path").alias("rule")).mapInArrow(
        place, ", ".join(f"{c} long" for c in ["block", *words]))
    out = np.zeros((n_blocks, _BLOCK_WORDS), np.uint32)
    for row in placed.groupBy("block").agg(*(F.bit_or(w).alias(w) for w in words)).toLocalIterator():
        out[row[0]] = row[1:]
    return out


def split_url(url: str) -> tuple[F.Column, F.Column]:
    """Host and path of the address in column ``url``."""
    def part(n: int) -> F.Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """``keep`` columns, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` of each row's ``url``.

    ``rules`` has ``host``, ``path`` (with its leading slash) and ``verdict`` (allow or block).
    """
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    spark = pages.sparkSession
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    shared = spark.sparkContext.broadcast(bloom_filter(rules))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows, hosts, paths = [], [], []
            for row, (host, path) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("host", "path")))):
                labels = host.split(".")
                for i in range(len(labels)):
                    suffix = ".".join(labels[i:])
                    for size in lengths:
                        if size > len(path):
                            break
                        rows.append(row)
                        hosts.append(suffix)
                        paths.append(path[:size])
            block, bits = _bits(_hash([h + p for h, p in zip(hosts, paths)]), len(table))
            hit = np.flatnonzero(((table[block] & bits) == bits).all(axis=1)) if rows else []
            of = pa.array([rows[i] for i in hit], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(of), batch.column("path").take(of),
                 pa.array([hosts[i] for i in hit], pa.string()), pa.array([paths[i] for i in hit], pa.string())],
                ["host", "path", "rule_host", "rule_path"])

    host, path = split_url("url")
    parts = pages.select(*keep, host.alias("host"), path.alias("path"))
    hits = parts.select("host", "path").distinct().mapInArrow(
        possible, "host string, path string, rule_host string, rule_path string")
    listed = rules.toDF("rule_host", "rule_path", "rule_verdict")
    text = F.concat("rule_host", "rule_path")
    decided = (hits.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path")
               .agg(F.max(F.struct(F.length(text).alias("size"), text.alias("rule"), "rule_verdict")).alias("best")))
    return (parts.join(decided, ["host", "path"], "left")
            .select(*keep, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit("allow")).alias("verdict")))
