"""The filter audit against running the filters in every order, on texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import filter_audit


def plain_audit(rows, labels):
    """All output rows, by running the filters one after another in each order."""
    fails = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({f for f, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)}.items() if bad})
    out = Counter()
    for part in {s or "" for _, _, s in rows}:
        mine = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        steps, removed_by = [], Counter()
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, f in enumerate(order, 1):
                removed = {k for k in left if f in fails[k]}
                redundant = sum(f in fails[k] for k in mine) - len(removed)
                left -= removed
                removed_by[f] += len(removed)
                marks = [labels.get(rows[k][0], (0, 0)) for k in removed]
                steps.append((part, "".join(order), step, len(left), len(removed), redundant,
                              sum(fails[k] == {f} for k in mine), sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks)))
        out.update((*s, removed_by[s[1][s[2] - 1]]) for s in steps)
    return out


def test_counts_equal_running_every_order(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)] + ["Word", "CAPS", "é漢"]
    texts = [" ".join(rng.choice(words[:int(rng.choice([60, 403]))], rng.choice([50, 199, 200, 260]))) for _ in range(40)]
    texts += [t + " #" for t in texts[:8]] + [t.upper() for t in texts[8:14]] + [None, "", "same", "x\x0by\x1cz " * 30000]
    rows = [(i, texts[int(rng.integers(len(texts)))], [None, "", "web", "news"][i % 4]) for i in range(150)]
    rows += [(i, "held by many", "web") for i in range(200, 260)] + [(3, rows[3][1], "web"), (None, "same", "web"), (None, "same", None)]
    labels = {i: (int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 260, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", *(F.lit("x").alias(c) for c in ("part", "mask", "n", "good", "quality", "text_key")))
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.failure_counts(docs.repartition(3), marks), "ABCDE")
    assert Counter(tuple(r) for r in got.collect()) == plain_audit(rows, labels)


def test_every_order_is_counted_once():
    edges = filter_audit.lattice_edges(5)
    assert len(edges) == 80
    for k in range(5):
        assert sum(orders for _, f, orders in edges if f == k) == 120


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs, labels), "ABCDE").count() == 0
