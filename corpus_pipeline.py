"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

``run`` applies the stages in order.  Each stage takes the documents that the
one before it kept, and its result is written to the shared folder named by
``spark.checkpoint.dir`` before the next stage starts, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, decontamination, jobs, line_dedup, near_dedup, toxicity
from fleetlens.sources.tables import read_table
from fleetlens.sources.workspace import new_run_dir


def _kept(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], added: tuple[str, ...], keep: str) -> DataFrame:
    """The rows of ``operator(docs)`` for which ``keep`` holds, with the columns of ``docs``.

    Columns of ``docs`` that are named like those that the operator adds are put aside meanwhile.
    """
    aside = {c: f"_own_{c}" for c in added if c in docs.columns}
    judged = operator(docs.withColumnsRenamed(aside)).where(keep)
    return judged.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic; null and empty texts are not."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return _kept(docs, lambda d: toxicity.score(d, model), ("toxicity",), "toxicity < 0.5")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds.

    Documents that keep a tenth of their text or less go: what is left of them is the
    shred of a near copy, too small for the next stage to recognise.  Null and empty texts stay.
    """
    def cut(d: DataFrame) -> DataFrame:
        return line_dedup.drop_repeated_lines(d.withColumn("_chars", F.length("text")))

    left = r"n_dropped = 0 OR 10 * length(regexp_replace(text, '^\\s+|\\s+$', '')) > _chars"
    kept = _kept(docs, cut, ("n_lines", "n_dropped", "_chars"), left)
    return kept.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of documents that overlap by 80 % or more."""
    groups = near_dedup.near_duplicate_groups(docs, percent=80)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark items make up less than a twentieth; null and empty texts have none."""
    items = read_table(spark, sf_dir, "benchmark")
    return _kept(docs, lambda d: decontamination.mark_passages(d, items).withColumn(
        "_contaminated", decontamination.is_contaminated()), ("n_words", "hits", "found_items", "_contaminated"), "NOT _contaminated")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as little-endian unsigned 32-bit integers; null and empty texts have none."""
    keep = tuple(c for c in ("doc_id", "lang", "source") if c in docs.columns)
    return bpe.encode_documents(docs, jobs.tokenizer_path(), keep=keep)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
