"""Importance resampling against a plain version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import resampling
from tests.llm.brute_force import ASCII_LOWER


def plain_resampling(rows, items, sizes, buckets, percent, min_words, seed):
    """{row number: (words, features, weight, score)} and the rows drawn, best first."""
    def read(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                       for n in range(sizes[0], sizes[1] + 1) for i in range(len(words) - n + 1)]

    source = Counter(b for _, text in rows for b in read(text)[1])
    target = Counter(b for text in items for b in read(text)[1])
    s_all, t_all = source.total() + buckets, target.total() + buckets
    out = {}
    for k, (i, text) in enumerate(rows):
        words, features = read(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[k] = len(words), len(features), weight, score
    able = sorted((k for k in out if out[k][0] >= min_words and out[k][3] is not None), key=lambda k: (-out[k][3], rows[k][0]))
    return out, able[:percent * len(able) // 100]


@pytest.mark.parametrize("sizes", [(1, 1), (1, 2), (2, 3)])
def test_weights_and_draws_equal_the_plain_version(spark, sizes):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(200)] + ["Ärger", "漢字", "A1b2"]
    texts = [rng.choice([" ", ", ", "\n", "  "]).join(rng.choice(words, rng.integers(1, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (1000, None), (1001, ""), (1002, "w1 " * 9000), (1003, "-- !"), (None, texts[0] + " w1" * 30),
            (7, texts[7]), (7, texts[7])]
    items = [" ".join(rng.choice(words[:40], 50)) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("x").alias("score"), F.lit("x").alias("weight"))
    target = spark.createDataFrame([(t,) for t in items], "text string")
    features = resampling.Features(*sizes, buckets=500)
    got = resampling.resample(docs.repartition(3), target, 10, 20, features, seed=9).collect()
    want, drawn = plain_resampling(rows, items, sizes, 500, 10, 20, 9)
    assert Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got) == Counter(
        (rows[k][0], *w) for k, w in want.items())
    assert [r.doc_id for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == [rows[k][0] for k in drawn]
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))


def test_texts_like_the_target_are_drawn_more_often(spark):
    rows = [(i, ("proof lemma theorem " if i % 2 else "sale price basket ") * 10) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("lemma and proof of a theorem " * 1000,)], "text string")
    drawn = resampling.resample(docs, target).where("rank IS NOT NULL")
    assert drawn.count() == 200 and drawn.where("doc_id % 2 = 1").count() > 190


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs).count() == 0
    one = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    assert [(r.n_words, r["rank"]) for r in resampling.resample(one, docs).collect()] == [(30, None)]
