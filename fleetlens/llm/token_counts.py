"""Token counts of whole texts, without keeping the tokens.

A task cuts its texts where a cut cannot change their tokens (see
``blocks.Pieces``), hands each distinct piece once to the tokenizer library,
in batches of about equal bytes, and adds up the lengths that come back.
Long texts are thereby split, and no encoding is kept.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlens.llm.blocks import Memo, Pieces, blocks
from fleetlens.llm.bpe import MEMO_PIECES, read_definition

BATCH_BYTES = 256 << 10


class TokenCounter:
    """Counts tokens with the tokenizer library, remembering the lengths of pieces."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo, self._lengths = Memo(), np.zeros(0, np.int64)

    def _encoded_lengths(self, pieces: list[str]) -> np.ndarray:
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        cuts = np.searchsorted(ends, np.arange(0, ends[-1], BATCH_BYTES), side="right").tolist()
        out: list[int] = []
        for a, b in zip(cuts, [*cuts[1:], len(pieces)]):
            out += map(len, self._tokenizer.encode_batch_fast(pieces[a:b], add_special_tokens=False))
        return np.array(out, np.int64)

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self._memo) > MEMO_PIECES:
            self._memo, self._lengths = Memo(), self._lengths[:0]
        pieces = Pieces(column)
        slots = self._memo.find(pieces.hashes)
        new = np.flatnonzero(slots < 0)
        if len(new):
            slots[new] = np.arange(len(new)) + len(self._memo)
            self._memo.add(pieces.hashes[new])
            self._lengths = np.concatenate([self._lengths, self._encoded_lengths(pieces.texts(new))])
        total = np.append(0, np.cumsum(self._lengths[slots[pieces.which]]))
        return np.diff(total[pieces.bounds])


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for block in blocks(batches):
            text = block.column("text")
            n_bytes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), n_bytes, pa.array(counter.count(text))],
                [*keep, "n_bytes", "n_tokens"])

    source = docs.select(*keep, "text")
    return source.mapInArrow(count, T.StructType([*(source.schema[c] for c in keep),
                                                  T.StructField("n_bytes", T.LongType()),
                                                  T.StructField("n_tokens", T.LongType())]))
