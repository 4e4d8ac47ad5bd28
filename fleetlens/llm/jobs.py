"""The corpus operators applied to the tables of a folder; one function for each result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (bpe, decontamination, filter_audit, line_dedup, near_dedup, neighbours, resampling, secrets,
                           sentence_pieces, token_counts, toxicity, url_rules, wrappers)
from fleetlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
WORD_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
# Which parts of the web the corpus takes: host, path and verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def word_file_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names, for its list of common words."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and their decoding, as digests."""
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return (bpe.decode_documents(encoded, tokenizer_path())
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")))


def corpus_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"),
                         F.size("found_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(F.array_sort("found_items"), ","), 256).alias("items_sha256"),
                         decontamination.is_contaminated().alias("contaminated"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's address may be used, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it is the one to keep."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines shared with earlier documents are gone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials, by kind."""
    found = secrets.scan_documents(read_table(spark, tables_dir, "documents"), word_file=word_file_path())

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> F.Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, end id included, and their decoding, as digests."""
    encoded = sentence_pieces.encode_documents(read_table(spark, tables_dir, "documents"), piece_model_path(), end_id=True)
    return sentence_pieces.decode_documents(encoded, piece_model_path()).select(
        "doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and which tenth a resampling towards it draws."""
    drawn = resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in all orders of the filters."""
    counts = filter_audit.failure_counts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return filter_audit.audit_orders(counts, "ABCDE")
