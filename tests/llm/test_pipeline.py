"""The corpus pipeline on rows made up for the test: near copies, odd texts, clashing columns, empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.sources.workspace import new_run_dir


def text(seed, lines=20, changed=()):
    return "\n".join(" ".join(f"{'new' if n in changed else 'w'}{seed}x{n}y{k}" for k in range(12)) for n in range(lines))


@pytest.fixture(scope="module")
def write_tables(spark):
    def write(docs, labels=(), items=()):
        folder = new_run_dir(spark, "corpus-tables")
        for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
                                   ("labels", labels, "doc_id long, quality int, toxic int"),
                                   ("benchmark", items, "item_id long, text string")):
            spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return write


def test_near_copies_leave_one_document_and_no_shreds(spark, write_tables):
    rows = [(1, text("a")), (2, text("a", changed=[7])), (3, text("a", changed=[19])), (4, text("a")), (5, text("b")),
            (6, text("a", 2) + "\n" + text("c"))]
    folder = write_tables([(i, t, "en", "web", len(t)) for i, t in rows])
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect()) == [1, 5, 6]


def test_stages_keep_odd_rows_and_clashing_columns(spark, write_tables):
    rows = [(1, None), (2, ""), (3, text("a", 2)), (4, text("b", 9)), (5, "short")]
    folder = write_tables([(i, t, None, None, None) for i, t in rows], items=[(1, "none of this")])
    clash = ["toxicity", "n_words", "n_lines", "n_dropped", "hits", "found_items", "_chars"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *(F.lit(f"own {c}").alias(c) for c in clash))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert sorted(map(tuple, out.collect())) == sorted(map(tuple, docs.collect()))
    assert corpus_pipeline.encode(spark, docs, folder).where("n_tokens = 0").count() == 2


def test_empty_tables(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([])).count() == 0
