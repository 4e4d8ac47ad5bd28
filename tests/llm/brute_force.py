"""Plain, slow versions of the corpus operators, for small tables held in memory."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def line_dedup(rows: list[tuple[int | None, str | None]]) -> list[tuple[int, int, str]]:
    """(lines, dropped lines, digest of the kept text) of each (doc_id, text)."""
    ids = [float("inf") if i is None else i for i, _ in rows]
    lines = [(t or "").split("\n") for _, t in rows]

    def key(line: str) -> str:
        return line.strip(" \t\n\r\x0b\x0c").translate(ASCII_LOWER)

    holders = defaultdict(set)
    for i, own in zip(ids, lines):
        for line in own:
            holders[key(line)].add(i)
    out = []
    for i, own in zip(ids, lines):
        kept = [x for x in own if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        out.append((len(own), len(own) - len(kept), sha("\n".join(kept))))
    return out


def contamination(rows, items, window: int = 13) -> list[tuple[int, int, int, str, bool]]:
    """(words, hit words, items, digest of their ids, contaminated) of each (doc_id, text)."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))

    owners = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            owners[tuple(own[i:i + size])].add(item)
    sizes = sorted({len(w) for w in owners})
    out = []
    for _, text in rows:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (names := owners.get(tuple(own[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= names
        names = sorted(str(x) for x in found if x is not None)
        out.append((len(own), len(hit), len(names), sha(",".join(names)), bool(hit) and 20 * len(hit) >= len(own)))
    return out


def plain_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the plain patterns, by start, then kind."""
    text, found = text or "", []
    either = "".join  # letters of the credential words match in either case
    words = "|".join(either(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w)
                     for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = rf"""({words})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(a, ("assign", "access", "hex")[k], b) for a, k, b in sorted(found)]


def near_duplicates(rows, percent: int = 85) -> list[tuple[int, int | None]]:
    """(shingles, smallest linked id) of each (doc_id, text), comparing all pairs."""
    sets = []
    for _, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    parent = {i: i for i, _ in rows if i is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if rows[a][0] is None or rows[b][0] is None or not sets[a] or not sets[b]:
                continue
            if min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    x, y = sorted((root(rows[a][0]), root(rows[b][0])))
                    parent[y] = x
    return [(len(s), None if i is None else root(i)) for (i, _), s in zip(rows, sets)]


def guess_cost(value: str, words: dict[str, float]) -> float:
    """The cheapest of all ways to cut a value into characters, words, dates, repeats and keyboard walks."""
    n, lower = len(value), value.lower()
    plain = lower.translate(str.maketrans("@430$17!5", "aaeositis"))
    rows = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")

    def space(c):
        return 5 if c in "_-./:" else 10 if c.isdigit() else 26 if c.isalpha() else 33

    def beside(a, b):
        return any(abs(row.find(a) - row.find(b)) == 1 for row in rows if a in row and b in row)

    def maximal(joined):
        """Longest stretches of which each two neighbours are joined."""
        cuts = [0, *(i for i in range(1, n) if not joined(i - 1, i)), n]
        return [(a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 2]

    pieces = [(i, i + 1, math.log10(space(c))) for i, c in enumerate(value)]
    for i in range(n):
        for j in range(i + 1, n + 1):
            if (cost := words.get(plain[i:j])) is not None:
                pieces.append((i, j, cost + ((value[i:j] != lower[i:j]) + (lower[i:j] != plain[i:j])) * math.log10(j - i + 1)))
    pieces += [(m.start(), m.end(), 2.1) for m in re.finditer(r"(?=(?:19|20)\d\d(?!\d))....", value)]
    pieces += [(a, b, math.log10(space(value[a]) * (b - a))) for a, b in maximal(lambda i, j: value[i] == value[j])]
    pieces += [(a, b, math.log10(94 * (b - a))) for a, b in maximal(lambda i, j: beside(lower[i], lower[j]))]

    def cheapest(start):
        return min((cost + cheapest(end) for a, end, cost in pieces if a == start), default=0.0)

    return cheapest(0)
