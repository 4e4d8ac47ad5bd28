"""Main text of web pages, found with a wrapper inferred from the pages of each host.

A wrapper is a regular expression without alternatives over a page's elements:
parts in order, some optional, some repeated, and slots for text that differs between
pages.  It starts as one page and is aligned with the next, again and again.  Where
they don't match, the part at hand either repeats the parts before it or is
optional.  An element with text of its own that differs between pages becomes a slot, and
so does every ``<article>`` and ``<main>``.

A page's text is what stands in ``<article>`` or ``<main>``, all of it, whatever other pages say.
Pages without such elements lose only what their host repeats: elements with the same text on
all pages that have them, at least four different ones, outside all slots.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and reader comments are told by their tags or by the names in ``class``,
``id`` and ``role``.  Names may describe a layout instead, so they never hide
a page's only article, nor all of its text.  Null and empty pages, and pages
without text, give an empty text.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.blocks import blocks
from fleetlens.llm.url_rules import split_url
from fleetlens.sources.workspace import new_run_dir

# Whatever is not closed reaches to the end of the page, so that no character is read twice.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?/][^a-z>][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|([^<]++|<)""", re.I | re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Tags that never hold the article, names that say so, and the tags that mark it.
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
_ASIDE_WORDS = (
    r"(?:ad|ads|advert\w*|banner|promo\w*|sponsor\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|"
    r"comments?|replies|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|social|related)")
ASIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_ASIDE_WORDS}(?:$|[\s_-])", re.I)
# An article is an aside only if a whole name says so: "comment", but not "has-sidebar".
_ASIDE_ARTICLE = re.compile(rf"(?:^|\s){_ASIDE_WORDS}(?:$|\s)", re.I)
MAIN_TAGS = {"article", "main"}
_PAGE_TAGS = {"", "html", "body"}
_NEVER_ASIDE = {"html", "body", "main"}
_REGIONS = ASIDE_TAGS | MAIN_TAGS | {"body", "div", "section", "table", "td", "ul", "ol", "dl"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that end when one of the same kind starts, and the elements in which they may nest.
_ITEMS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "tr": ({"tr", "td", "th"}, {"table"})}
MAX_DEPTH = 100  # elements nested deeper count as part of the one at this depth; their text stays
MIN_PAGES = 4  # different pages that have to agree before an element counts as repeated by the host
_GROUP = 3  # parts that repeat together, at most
_FAN_IN = 64  # wrappers that one task aligns


class Region:
    """An element that holds text, and what it inherits from those around it."""

    __slots__ = ("tag", "key", "around", "hidden", "aside", "inner", "main")

    def __init__(self, tag: str = "", names: str = "", classes: str = "", around: Region | None = None):
        named = bool(names) and tag not in _NEVER_ASIDE and bool(
            (_ASIDE_ARTICLE if tag == "article" else ASIDE_NAMES).search(names))
        self.tag, self.key, self.around = tag, f"{tag}.{re.sub('[0-9]+', '', classes)}" if classes else tag, around
        self.hidden = tag in ASIDE_TAGS or around is not None and around.hidden
        self.aside = named or around is not None and around.aside
        # An aside within the nearest article or main element; names around that element don't count.
        self.inner = tag not in MAIN_TAGS and (named or around is not None and around.inner)
        self.main = tag in MAIN_TAGS or around is not None and around.main


def page_lines(page: str | None) -> list[tuple[Region, str]]:
    """Each line of text outside the tags that never hold the article, with the element that holds it."""
    out: list[tuple[Region, str]] = []
    line: dict[Region, list[str]] = {}
    stack, opened, too_deep = [Region()], Counter(), Counter()

    def end_line() -> None:
        for region, parts in line.items():
            if text := " ".join(html.unescape("".join(parts)).split()):
                out.append((region, text))
        line.clear()

    def leave(at: int) -> None:
        opened.subtract(r.tag for r in stack[at:])
        del stack[at:]

    for m in _TOKEN.finditer(page or ""):
        if m[5] is not None:
            if not stack[-1].hidden:
                line.setdefault(stack[-1], []).append(m[5])
            continue
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br" and not stack[-1].hidden:
            line.setdefault(stack[-1], []).append(" ")
        if tag not in _INLINE:
            end_line()
        if tag in _VOID:
            continue
        if m[2]:
            if too_deep[tag]:
                too_deep[tag] -= 1
            elif opened[tag] > 0:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag not in _INLINE:
            if stack[-1].tag == "p":
                leave(len(stack) - 1)
            same, around = _ITEMS.get(tag, ((), ()))
            if any(opened[s] > 0 for s in same):
                at = next(i for i in range(len(stack) - 1, -1, -1) if not i or stack[i].tag in around or stack[i].tag in same)
                if stack[at].tag in same:
                    leave(at)
        found = _NAMES.findall(m[4]) if m[4] else ()
        region = Region(tag, " ".join(a or b or c for _, a, b, c in found),
                        " ".join(a or b or c for kind, a, b, c in found if kind.lower() == "class"), stack[-1])
        # Inside an aside every element is followed, so that each closing tag ends its own.
        if tag in _REGIONS or region.hidden or region.aside:
            if len(stack) < MAX_DEPTH:
                stack.append(region)
                opened[tag] += 1
            else:
                too_deep[tag] += 1
    end_line()
    return out


def own_lines(page: str | None) -> list[tuple[Region, str]]:
    """The lines among which the article is: those of article or main elements, or else all outside asides."""
    lines = page_lines(page)
    marked = [(r, t) for r, t in lines if r.main and not r.aside] or [(r, t) for r, t in lines if r.main and not r.inner]
    return marked or [(r, t) for r, t in lines if not r.aside] or lines


class Part:
    """A part of a wrapper or page: text (key "#"), or an element with parts of its own.

    ``same`` hashes its text as long as all pages agree on it, else it is 0; ``pages`` are hashes of
    different pages that have the part, four at most; ``mark`` is "?" or "+" as in a regular expression.
    """

    __slots__ = ("key", "same", "slot", "mark", "pages", "parts", "lines")

    def __init__(self, key: str, same: int = 0, slot: bool = False, mark: str = "", pages: list[int] = (), parts: list = ()):
        self.key, self.same, self.slot, self.mark, self.pages = key, same, slot, mark, list(pages)
        self.parts: list[Part] = [Part(*p) for p in parts]
        self.lines: list[int] = []

    def state(self) -> tuple:
        """What ``Part(*state)`` needs to make the part again."""
        return self.key, self.same, self.slot, self.mark, self.pages, [p.state() for p in self.parts]

    def repeated_by_host(self, other: Part) -> bool:
        """Whether ``other``, of a page, has nothing but what the host's pages repeat here."""
        return bool(self.same) and self.same == other.same and len(self.pages) >= MIN_PAGES


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=6).digest(), "little") or 1


def outline(lines: list[tuple[Region, str]]) -> Part:
    """A page as a wrapper without slots, but for its article and main elements."""
    number = _hash("\n".join(text for _, text in lines))
    root = Part("", pages=[number])
    path: list[tuple[Region, Part]] = []
    for n, (region, text) in enumerate(lines):
        chain = []
        while region.around is not None:
            chain.append(region)
            region = region.around
        chain.reverse()
        depth = next((k for k, (a, b) in enumerate(zip(path, chain)) if a[0] is not b), min(len(path), len(chain)))
        del path[depth:]
        for step in chain[depth:]:
            part = Part(step.key, slot=step.tag in MAIN_TAGS, pages=[number])
            (path[-1][1] if path else root).parts.append(part)
            path.append((step, part))
        holder = path[-1][1] if path else root
        if not holder.parts or holder.parts[-1].key != "#":
            holder.parts.append(Part("#", pages=[number]))
        holder.parts[-1].lines.append(n)
    _sum_up(root, lines)
    return root


def _sum_up(part: Part, lines: list[tuple[Region, str]]) -> None:
    """Give each element the lines and hash of all that it holds."""
    for p in part.parts:
        _sum_up(p, lines)
        part.lines.extend(p.lines)
    part.same = _hash("\n".join(lines[n][1] for n in part.lines))


def _repeats(keys: list[str], parts: list[Part], at: int) -> int:
    """How many parts from ``at`` on have the keys of as many places before, in order; 0 if none."""
    return next((k for k in range(1, _GROUP + 1) if [p.key for p in parts[at:at + k]] == keys[-k:] and len(keys) >= k
                 and at + k <= len(parts)), 0)


def pair_up(a: list[Part], b: list[Part]) -> Iterator[tuple[int, Part | None, Part | None]]:
    """Which parts of two lists belong to the same place of their common wrapper, place by place."""
    where: tuple[dict[str, list[int]], ...] = (defaultdict(list), defaultdict(list))
    for found, parts in zip(where, (a, b)):
        for n, part in enumerate(parts):
            found[part.key].append(n)

    def ahead(side: int, key: str, start: int) -> float:
        places = where[side].get(key, ())
        n = bisect_left(places, start)
        return places[n] - start if n < len(places) else float("inf")

    keys: list[str] = []
    i = j = 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].key == b[j].key:
            keys.append(a[i].key)
            yield len(keys) - 1, a[i], b[j]
            i, j = i + 1, j + 1
        elif k := _repeats(keys, a, i):
            yield from ((len(keys) - k + n, a[i + n], None) for n in range(k))
            i += k
        elif k := _repeats(keys, b, j):
            yield from ((len(keys) - k + n, None, b[j + n]) for n in range(k))
            j += k
        elif j == len(b) or i < len(a) and ahead(0, b[j].key, i) <= ahead(1, a[i].key, j):
            keys.append(a[i].key)
            yield len(keys) - 1, a[i], None
            i += 1
        else:
            keys.append(b[j].key)
            yield len(keys) - 1, None, b[j]
            j += 1


def align(a: Part, b: Part) -> Part:
    """The wrapper that fits whatever ``a`` or ``b`` fits."""
    out = Part(a.key, a.same if a.same == b.same else 0, a.slot or b.slot, max(a.mark, b.mark, key="?+".find),
               sorted({*a.pages, *b.pages})[:MIN_PAGES])
    if out.same:
        out.parts = a.parts
    elif not out.slot:
        for place, x, y in pair_up(a.parts, b.parts):
            if place < len(out.parts):
                out.parts[place] = align(out.parts[place], x or y)
                out.parts[place].mark = "+"
            elif x and y:
                out.parts.append(align(x, y))
            else:
                one = Part(*(x or y).state())
                one.mark = one.mark or "?"
                out.parts.append(one)
        # Text that differs, or that only some pages have, makes the element around it a slot.
        if a.key.split(".")[0] not in _PAGE_TAGS and any(p.key == "#" and (not p.same or p.mark) for p in out.parts):
            out.slot = True
    if out.slot:
        out.parts = []
    return out


def _kept(wrapper: Part, page: Part) -> Iterator[int]:
    """Lines of a page that its host's wrapper doesn't show to be repeated."""
    if page.slot or wrapper.slot:
        yield from page.lines
        return
    places: dict[int, Part] = {}
    for place, x, y in pair_up(wrapper.parts, page.parts):
        if x:
            places.setdefault(place, x)
        if not y:
            continue
        known = places.get(place)
        if known is None or y.key == "#" and page.key.split(".")[0] not in _PAGE_TAGS:
            yield from y.lines
        elif not known.repeated_by_host(y):
            yield from _kept(known, y) if y.parts else y.lines


def main_text(page: str | None, wrapper: Part | None) -> str:
    """The page's text by its host's wrapper; all of it if the wrapper would leave none."""
    lines = own_lines(page)
    kept = sorted(_kept(wrapper, outline(lines))) if wrapper and lines else []
    return "\n".join([lines[n][1] for n in kept] or [text for _, text in lines])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): one wrapper for each host, aligned from all of its pages.

    Every task aligns its own pages first; then tasks align the wrappers of 64 others, in
    rounds, so that a host with a large share of all pages is no more work for any of them.
    """
    def of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Part] = {}
        for block in blocks(batches, "html"):
            for host, page in zip(block.column("host").to_pylist(), block.column("html").to_pylist()):
                if lines := own_lines(page):
                    new = outline(lines)
                    found[host] = align(found[host], new) if host in found else new
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), _packed(found.values())], ["host", "wrapper"])

    def of_wrappers(table: pa.Table) -> pa.Table:
        parts = [Part(*json.loads(w)) for w in table.column("wrapper").to_pylist()]
        while len(parts) > 1:
            parts = [align(*parts[n:n + 2]) if n + 1 < len(parts) else parts[n] for n in range(0, len(parts), 2)]
        return pa.table({**{c: table.column(c)[:1] for c in ("host", "part")}, "wrapper": _packed(parts)})

    found = (pages.where("host IS NOT NULL").select("host", "html").mapInArrow(of_pages, "host string, wrapper string")
             .withColumn("part", F.spark_partition_id()))
    for _ in range(3):  # enough for 262,144 tasks; more only make the last groups larger
        found = (found.withColumn("part", F.floor(F.col("part") / _FAN_IN).cast("int")).groupBy("host", "part")
                 .applyInArrow(of_wrappers, "host string, part int, wrapper string"))
    return found.groupBy("host").applyInArrow(of_wrappers, "host string, part int, wrapper string").drop("part")


def _packed(parts: Iterator[Part]) -> pa.Array:
    return pa.array([json.dumps(p.state()) for p in parts], pa.string())


def extract_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns and the main ``text`` of each row's ``html``; ``url`` names the host."""
    source = pages.select(*(F.col(c).alias(f"__{c}") for c in keep), split_url("url")[0].alias("host"), "html")
    names = [f"__{c}" for c in keep]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str | None, Part | None] = {None: None}
        for block in blocks(batches, "html"):
            texts = []
            for page, state in zip(block.column("html").to_pylist(), block.column("wrapper").to_pylist()):
                if state not in wrappers:
                    wrappers = {None: None, state: Part(*json.loads(state))}
                texts.append(main_text(page, wrappers[state]))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), pa.array(texts, pa.string())],
                                             [*keep, "text"])

    folder = new_run_dir(pages.sparkSession, "page-wrappers")
    infer_wrappers(source).write.parquet(folder)
    # The pages of one host are dealt out over several tasks, each with a copy of the wrapper.
    wrappers = pages.sparkSession.read.parquet(folder).withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(_FAN_IN - 1))))
    share = F.pmod(F.xxhash64(*names, "html"), F.lit(_FAN_IN)).cast("int")
    schema = T.StructType([*(T.StructField(c, pages.schema[c].dataType) for c in keep),
                           T.StructField("text", T.StringType())])
    return source.withColumn("_share", share).join(wrappers, ["host", "_share"], "left").select(
        *names, "html", "wrapper").mapInArrow(extract, schema)
