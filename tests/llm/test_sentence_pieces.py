"""SentencePiece ids and decoding against the sentencepiece library, on texts made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from pyspark.sql import functions as F

from fleetlens.llm import jobs, sentence_pieces

ODD = ["", None, " ", "  a ", "▁", "▁ ▁", "a\0b", "\n\n x\t", "é漢字😀�", "<s></s><unk><0x41>", "\r\n", "a" * 3000, " " * 500,
       "x" + " " * 17 + "y", "word " * 5000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=jobs.piece_model_path())


@pytest.fixture(scope="module")
def codec():
    return sentence_pieces.PieceCodec(sentence_pieces.read_model(jobs.piece_model_path()))


def made_up_texts(library):
    """Texts that offer many competing pairs: pieces put together with and without spaces, and runs of few letters."""
    rng = random.Random(11)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))]
    for length in [1, 3, 10, 40] * 150:
        yield "".join(rng.choices(pieces, k=length))
    for _ in range(40):
        yield "".join(p.strip() for p in rng.choices(pieces, k=800))
        yield "".join(rng.choices("abcdehinorst", k=3000))
        yield "".join(chr(rng.choice([rng.randrange(1, 0xD800), rng.randrange(32, 127)])) for _ in range(60))


def test_ids_and_texts_equal_the_librarys(library, codec):
    texts = [*ODD, *made_up_texts(library)]
    ids, ends = codec.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, ends, ends[1:]):
        want = library.encode(text or "")
        assert ids[a:b].tolist() == want and codec.decode(want) == library.decode(want)


def test_any_ids_decode_as_in_the_library(library, codec):
    rng = random.Random(5)
    for _ in range(2000):
        ids = [rng.randrange(rng.choice([300, len(library)])) for _ in range(rng.randrange(12))]
        assert codec.decode(ids) == library.decode(ids)


def test_documents_keep_rows_and_other_columns_apart(spark, library):
    rows = [*enumerate(ODD), (3, "again"), (3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.lit("x").alias("ids")).repartition(3)
    encoded = sentence_pieces.encode_documents(docs, jobs.piece_model_path(), end_id=True)
    want = [(i, library.encode(t or "", add_eos=True)) for i, t in rows]
    assert sorted(((r.doc_id, r.n_tokens, r.ids) for r in encoded.collect()), key=repr) == sorted(
        ((i, len(ids), " ".join(map(str, ids))) for i, ids in want), key=repr)
    back = sentence_pieces.decode_documents(encoded, jobs.piece_model_path())
    assert sorted(((r.doc_id, r.text) for r in back.collect()), key=repr) == sorted(
        ((i, library.decode(ids)) for i, ids in want), key=repr)
    assert sentence_pieces.encode_documents(docs.limit(0), jobs.piece_model_path()).count() == 0


def test_models_with_other_rules_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(sentence_pieces.read_model(jobs.piece_model_path()))
    spec.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        sentence_pieces.PieceCodec(spec.SerializeToString())
