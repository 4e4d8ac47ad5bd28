"""Secrets in texts: assigned credentials, access keys, long hex strings, and strong passwords.

Three patterns find the plain cases.  Further credential contexts (``pwd:``,
``passphrase =``, ``Authorization: Bearer``, ``user:value@host``) are matched
loosely, and a value there counts only if it would be hard to guess.  So does
an assigned value that the plain pattern drops, because a special character
stands near its start.  Its
guess cost is that of the cheapest way to write it as words, dates, repeats,
keyboard walks and brute-force characters, found by dynamic programming over
the whole value in time linear in its length.  A value is a secret if that takes many guesses, and
not much fewer than trying all characters: paths, identifiers and phrases are long, but made of words.

Words are ranked by how common they are; a word-level tokenizer file holds such a list.

Null and empty texts hold no secrets.  Spans count code points, end exclusive.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlens.llm.blocks import blocks

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Looser contexts whose values are judged by their guess cost.
CONTEXT = re.compile(
    r"""(?ai:pwd|passphrase|passcode|credentials?|private_?key|access_?key|auth|bearer|client_?id)"""
    r"""["']?\x20*(?:[:=]\x20*|\x20(?=\S{12}))["']?([^\s"'<>,;]+)|://[^\s:/@]+:([^\s:/@]+)@""")
# The contexts of ASSIGN with any value, for those that it cuts short at a special character and drops.
ASSIGN_ANY = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
    r"""(?:"([^\s"]+)"|'([^\s']+)'|["']?([^\s"'<>,;]+))""")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_CONTEXT_HINTS = ("pwd", "passphrase", "passcode", "credential", "key", "auth", "bearer", "client", "://")

# Stems that people build passwords from, commonest first; a stem's place is its guess cost.
WORDS = ("password", "admin", "welcome", "qwerty", "letmein", "dragon", "monkey", "love", "secret", "test", "user",
         "login", "master", "hello", "summer", "winter", "spring", "autumn", "sunshine", "princess", "football",
         "baseball", "shadow", "superman", "batman", "trustno", "changeme", "default", "example", "sample", "dummy",
         "null", "none", "true", "false", "guest", "root", "server", "database", "company", "office", "internet",
         "computer", "london", "paris", "berlin", "march", "april", "june", "july", "august", "monday", "friday")
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
MIN_GUESSES = 12.0  # log10 of the guesses from which a value counts as a secret
MIN_SHARE = 0.7  # of the brute-force cost, which values made of words fall short of
_SEPARATORS = "_-./:"

_PLAIN = str.maketrans("@430$17!5", "aaeositis")
_BESIDE = {a + b for row in ROWS for x, y in zip(row, row[1:]) for a, b in ((x, y), (y, x))}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])(?:\1(?:0[1-9]|[12]\d|3[01]))?)?(?!\d)", re.ASCII)


def _space(c: str) -> int:
    """How many characters one tries for ``c``."""
    if c in _SEPARATORS:
        return len(_SEPARATORS)
    return 10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 1000


class Guesser:
    """Guess costs under a list of words, the commonest first."""

    def __init__(self, words: Iterable[str] = ()):
        ranked = dict.fromkeys([*WORDS, *words])
        self.cost_of = {w: math.log10(i + 2) for i, w in enumerate(ranked)}
        self.lengths = sorted({len(w) for w in ranked})

    def cost(self, value: str) -> float:
        """log10 of the guesses that the cheapest segmentation of ``value`` takes."""
        n = len(value)
        lower = value.lower() if value.isascii() else "".join(c.lower() if c.isascii() else c for c in value)
        plain = lower.translate(_PLAIN)
        best = [0.0] + [math.inf] * n
        run_end = walk_end = 0
        for i in range(n):
            here, c = best[i], value[i]
            best[i + 1] = min(best[i + 1], here + math.log10(_space(c)))
            for size in self.lengths:
                if i + size <= n and (cost := self.cost_of.get(plain[i:i + size])) is not None:
                    changed = (value[i:i + size] != lower[i:i + size]) + (lower[i:i + size] != plain[i:i + size])
                    best[i + size] = min(best[i + size], here + cost + changed * math.log10(size + 1))
            if c in "12" and (date := _DATE.match(value, i)):
                best[date.end()] = min(best[date.end()], here + (2.1 if date.end() - i == 4 else 4.6))
            if run_end <= i:  # a maximal run of one character
                run_end = i + 1
                while run_end < n and value[run_end] == c:
                    run_end += 1
                if run_end - i > 2:
                    best[run_end] = min(best[run_end], here + math.log10(_space(c) * (run_end - i)))
            if walk_end <= i + 1:  # a maximal walk over neighbouring keys
                walk_end = i + 1
                while walk_end < n and lower[walk_end - 1] + lower[walk_end] in _BESIDE:
                    walk_end += 1
                if walk_end - i > 2:
                    best[walk_end] = min(best[walk_end], here + math.log10(47 * 2 * (walk_end - i)))
        return best[n]

    def is_secret(self, value: str, min_guesses: float = MIN_GUESSES) -> bool:
        """Whether a value takes many guesses, and nearly as many as trying all characters."""
        cost = self.cost(value)
        return cost >= max(min_guesses, MIN_SHARE * sum(math.log10(_space(c)) for c in value))


def ranked_words(path: str) -> list[str]:
    """The whole words of a word-level BPE tokenizer file, the commonest first."""
    with open(path, encoding="utf-8") as f:
        vocab: dict[str, int] = json.load(f)["model"]["vocab"]
    words = (t.removesuffix("</w>") for t in sorted(vocab, key=vocab.__getitem__) if t.endswith("</w>"))
    return [w for w in words if len(w) > 2 and w.isascii() and w.isalpha()]


def find_secrets(text: str, min_guesses: float = MIN_GUESSES, guesser: Guesser = Guesser()) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start, then kind in the order of ``KINDS``."""
    lower = text.lower()  # only to skip the slow patterns where none of their words occurs
    assigned = any(map(lower.__contains__, _ASSIGN_HINTS))
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6] if assigned else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for pattern, possible in ((CONTEXT, any(map(lower.__contains__, _CONTEXT_HINTS))), (ASSIGN_ANY, assigned)):
        known = sorted((a, b) for a, _, b in found)
        at = 0
        for m in pattern.finditer(text) if possible else ():
            start, end = m.span(m.lastindex)
            while at < len(known) and known[at][1] <= start:
                at += 1
            if (at == len(known) or known[at][0] >= end) and guesser.is_secret(text[start:end], min_guesses):
                found.append((start, 3, end))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def scan_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                   min_guesses: float = MIN_GUESSES, word_file: str | None = None) -> DataFrame:
    """``keep`` columns and ``secrets``, an array of (kind, start, end), for each row's ``text``.

    ``word_file`` is a tokenizer file for ``ranked_words``; without one, only the stems of ``WORDS`` are known.
    """
    # Some ten thousand words, whatever the documents.
    shared = docs.sparkSession.sparkContext.broadcast(ranked_words(word_file) if word_file else [])
    secret = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                           T.StructField("end", T.LongType())])
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guesser = Guesser(shared.value)
        for block in blocks(batches):
            rows = [[{"kind": k, "start": a, "end": b} for a, k, b in find_secrets(text or "", min_guesses, guesser)]
                    for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), pa.array(rows, shape)],
                                             [*keep, "secrets"])

    source = docs.select(*keep, "text")
    return source.mapInArrow(scan, T.StructType([*(source.schema[c] for c in keep),
                                                 T.StructField("secrets", T.ArrayType(secret))]))
