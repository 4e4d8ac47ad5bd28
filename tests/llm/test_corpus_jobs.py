"""Corpus operators against plain versions, on the small tables and on odd rows made for the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import (bpe, decontamination, jobs, line_dedup, near_dedup, neighbours, secrets, token_counts,
                           toxicity, url_rules, wrappers)
from tests.conftest import data_root
from tests.llm import brute_force as plain

LONG = "alpha Beta gamma " * 4000
SHARED = "this line stands in several documents"
BASE = " ".join(f"w{i}" for i in range(60))
# Made-up rows: nulls, empty and very long texts, repeated rows, shared lines, near copies, special tokens.
ROWS = [(1, None), (2, ""), (3, LONG), (4, LONG + "end"), (5, f"{SHARED}\nown line of five"), (5, f"{SHARED}\nown line of five"),
        (6, f"  {SHARED.upper()}\t\nshort"), (None, SHARED), (None, None), (7, BASE), (8, BASE + " more"),
        (9, BASE + " more words here and there and again"), (10, "one two three"), (11, "One  two\nthree"),
        (12, "a<|endoftext|>b \u00a0 \u2003x  漢字 don't 12\r\n"), (13, "\n\n"), (14, "é" * 9 + "\n" + "é" * 10),
        (15, "é" * 9 + "\n" + "é" * 10), (16, " ".join(f"w{i}" for i in range(30, 44)))]
ITEMS = [(1, " ".join(f"w{i}" for i in range(20, 40))), (2, "Two three"), (3, None), (4, ""), (None, "own line of")]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string")
    clash = ["n_tokens", "ids", "hits", "n_lines", "toxicity", "component", "band", "host", "doc", "lines"]
    return table.select("*", *(F.lit("x").alias(c) for c in clash)).repartition(3)


def bag(table, *columns):
    return Counter(tuple(r) for r in table.select(*columns).collect())


def test_token_ids_and_counts_match_the_tokenizer_library(docs):
    path = jobs.tokenizer_path()
    library = Tokenizer.from_file(path)
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t) for i, t in ROWS]
    encoded = bpe.encode_documents(docs, path)
    assert bag(encoded, "doc_id", "n_tokens", "ids") == Counter(
        (i, len(ids), np.array(ids, "<u4").tobytes()) for i, ids, _ in want)
    assert bag(bpe.decode_documents(encoded, path), "doc_id", "text") == Counter((i, t or "") for i, _, t in want)
    assert bag(token_counts.count_tokens(docs, path), "doc_id", "n_bytes", "n_tokens") == Counter(
        (i, len((t or "").encode()), len(ids)) for i, ids, t in want)


def test_shared_lines_stay_in_the_first_document(docs):
    out = line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept"))
    want = Counter((i, *r) for (i, _), r in zip(ROWS, plain.line_dedup(ROWS)))
    assert bag(out, "*") == want


def test_common_lines_are_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    monkeypatch.setattr(line_dedup, "READER_ROWS", 15)
    rows = [(i, f"a very common line\n{SHARED if i % 2 else 'own words of ' + str(i)}\nline of many {i % 20}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    assert bag(out, "*") == Counter((i, *r) for (i, _), r in zip(rows, plain.line_dedup(rows)))


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    marked = decontamination.mark_passages(docs, items)
    out = marked.select("doc_id", "n_words", decontamination.hit_words(), F.size("found_items"),
                        F.sha2(F.array_join("found_items", ","), 256), decontamination.is_contaminated())
    assert bag(out, "*") == Counter((i, *r) for (i, _), r in zip(ROWS, plain.contamination(ROWS, ITEMS)))
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(marked).collect()}
    assert cut[7].split() == [f"w{i}" for i in range(60) if not 20 <= i < 40] and cut[1] is None


def test_near_duplicates_match_all_pairs(docs):
    out = near_dedup.near_duplicate_groups(docs)
    assert bag(out, "*") == Counter((i, *r) for (i, _), r in zip(ROWS, plain.near_duplicates(ROWS)))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 7)
    rows = [(i, " ".join("x" if j == i else f"w{j}" for j in range(90))) for i in range(40)]
    out = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert bag(out, "*") == Counter((i, *r) for (i, _), r in zip(rows, plain.near_duplicates(rows)))


def test_corpus_keeps_one_of_documents_that_overlap_by_80_percent(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words[:100 - n] + [f"x{i}.{j}" for j in range(n)])) for i, n in enumerate((0, 9, 12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")  # 83 % and 78 % of the first
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {root for _, root in plain.near_duplicates(rows, 80)} == {0, 2}


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95])
def test_bands_miss_hardly_any_similar_pair(percent):
    rows = near_dedup.band_rows(percent)
    assert (1 - (percent / 100) ** rows) ** (near_dedup.MINIMA // rows) <= 1e-4


def test_secrets_with_special_characters_after_plain_keywords():
    # Credentials made up for the test.
    for text, value in [('password: "x8!Kq#z3Lp0vTr"', "x8!Kq#z3Lp0vTr"), ("API_KEY=a<", None), ("passwd=ab!12", None),
                        ("'secret': 'q<7;Kq#z3Lp0vTr'", "q<7;Kq#z3Lp0vTr"), ("token = $9v!Kq#z3Lp0,", "$9v!Kq#z3Lp0")]:
        assert [text[a:b] for a, kind, b in secrets.find_secrets(text) if kind == "guess"] == [value] * bool(value)
    bearer = "token: Bearer x8!Kq#z3Lp0vTr"
    assert [(k, bearer[a:b]) for a, k, b in secrets.find_secrets(bearer)] == [
        ("assign", "token: Bearer"), ("guess", "x8!Kq#z3Lp0vTr")]


def test_secrets(spark):
    # Credentials made up for the test.
    texts = ["password=abc; Secret: 'abcdef'", "secret=token: abcdefgh", "AKIA" + "A" * 16 + " AKIA123", "f" * 24 + "g",
             "api_key==xyz.123 paſſword=abcdef", "pwd: x8Kq!z3Lp0vTr", "pwd: summer2024", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in secrets.scan_documents(table).collect()}
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[1] != "guess"] == plain.plain_secrets(text)
    assert [i for i in got if any(s[1] == "guess" for s in got[i])] == [5]
    assert secrets.Guesser().cost("password1") < secrets.Guesser().cost("pqzvxkwm1")


def test_only_values_that_are_hard_to_guess_count():
    # Credentials, paths and phrases made up for the test.
    guesser = secrets.Guesser(secrets.ranked_words(jobs.word_file_path()))
    for value in ["configuration_manager", "/home/user/documents/reports", "correcthorse", "correct-horse-battery-staple",
                  "com.example.server.LoginHandler", "summer2024", "qwertyuiop", "2024-05-17", "aaaaaaaaaaaaaaaaaaaa", "Password123!",
                  "org/project/module/readme.txt", "development-environment"]:
        assert not guesser.is_secret(value), value
    for value in ["x8!Kq#z3Lp0vTr", "q<7;Kq#z3Lp0vTr", "xkwqzvjhpgtbnd", "9f8Gk2LmQx7Tz4Vb", "Zt7-wq2_Xk9.pL4"]:
        assert guesser.is_secret(value), value


def test_guess_costs_equal_an_exhaustive_search():
    import random

    rnd, words = random.Random(4), ["pass", "word", "sword", "horse", "ran", "dom"]
    guesser = secrets.Guesser(words)
    for _ in range(400):
        value = "".join(rnd.choice([*words, "Pass", "qwer", "sdf", "aaa", "77777", "2024", "x", "R", "$", "_", "1", "0"]) for _ in range(3))[:12]
        assert guesser.cost(value) == pytest.approx(plain.guess_cost(value, guesser.cost_of))


def test_url_rules(spark):
    urls = ["https://EXAMPLE.com/en/1?q", "https://www.example.com/en/1", "http://a.net/es/", "http://a.net/ES/",
            "http://net", "badnet://xnet/es/", None, "no address", "http://example.com", "x://a.com#/en/"]
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[i][2:] for i in range(len(urls))] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), *[(None, "allow")] * 7]
    assert got[0][:2] == ("example.com", "/en/1") and got[6][:2] == ("", "") and got[9][:2] == ("a.com", "")


def test_page_text(spark):
    article = ("<html><head><title>t</title><script>x='</p>'</script></head><body><nav><a>menu</a></nav>{}"
               "<footer>&copy; site</footer>")
    body = "<article><h1>A &amp; B</h1><p><b>one\n two.<br><p>three</p><div class='ad'>buy</div><ul><li>x<li>y</ul></article>"
    pages = [(1, article.format(body)), (2, article.format("<div>plain <i>te</i>xt</div><div id=comments>no</div>")),
             (3, None), (4, ""), (5, "bare text"), (6, article.format("<article><p>last</article>"))]
    table = spark.createDataFrame([(i, None if i == 4 else "http://h.org/", h) for i, h in pages],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_text(table).collect()}
    assert got == {1: "A & B\none two.\nthree\nx\ny", 2: "plain text", 3: "", 4: "", 5: "bare text", 6: "last"}


def texts_of(spark, pages):
    table = spark.createDataFrame([(i, f"http://{host}/{i}", page) for i, (host, page) in enumerate(pages)],
                                  "page_id long, url string, html string")
    return [r.text for r in wrappers.extract_text(table).orderBy("page_id").collect()]


def test_text_that_a_hosts_pages_share_is_template(spark):
    page = "<body><div class='top-links'><div>Home</div><div>Prices</div></div><div><p>story {}</p></div><div>Call us</div>"
    pages = [("a.org", page.format(i)) for i in range(6)] + [("b.org", page.format(0))] * 6
    assert texts_of(spark, pages) == [f"story {i}" for i in range(6)] + ["Home\nPrices\nstory 0\nCall us"] * 6


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>", "<div class='text'>{}</div>"])
def test_text_that_articles_share_stays(spark, around):
    menu = "<body><div class='top'><div>Home</div><div>Prices</div></div>"
    summaries = [f"<h2>Summary</h2><p>story {i}</p><h2>Sources</h2><ul><li>none</ul>" for i in range(6)]
    assert texts_of(spark, [("a.org", menu + around.format(page)) for page in summaries]) == [
        f"Summary\nstory {i}\nSources\nnone" for i in range(6)]
    revisions = [f"<p>one</p><p>two</p><p>three</p><p>edit {i}</p>" for i in range(5)]
    assert texts_of(spark, [("a.org", menu + around.format(page)) for page in revisions]) == [
        f"one\ntwo\nthree\nedit {i}" for i in range(5)]


def test_wrappers_have_optional_and_repeated_parts_and_slots():
    pages = ["<div class=menu1>Home</div><ul><li>x</ul>" + f"<div class=item>story {i}</div>" * (1 + i % 3)
             + "<div class=late>Call us</div>" * (i % 2) for i in range(6)]
    outlines = [wrappers.outline(wrappers.own_lines(page)) for page in pages]
    wrapper = outlines[0]
    for other in outlines[1:]:
        wrapper = wrappers.align(wrapper, other)
    assert [(p.key, p.mark, p.slot) for p in wrapper.parts] == [
        ("div.menu", "", False), ("ul", "", False), ("div.item", "+", True), ("div.late", "?", False)]
    # Only three pages have the last part, too few to tell that the host repeats it.
    assert wrappers.main_text(pages[1], wrapper) == "story 1\nstory 1\nCall us"


def test_wrappers_do_not_depend_on_how_pages_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "_FAN_IN", 3)
    page = "<div class=a>Home</div><div class=b>{}</div><div class=c>Call us</div>"
    table = spark.createDataFrame([(i, f"http://{'a' if i % 3 else 'b'}.org/", page.format(f"<p>story {i}</p>" * (1 + i % 4)))
                                   for i in range(60)], "page_id long, url string, html string").repartition(20)
    got = {r.page_id: r.text for r in wrappers.extract_text(table).collect()}
    assert got == {i: "\n".join([f"story {i}"] * (1 + i % 4)) for i in range(60)}


def test_stray_quotes_and_unclosed_tags_lose_no_text(spark):
    pages = [("<p title=Bob's>Hello there</p><p>It's fine</p>", "Hello there\nIt's fine"),
             ("<p title='a > b' class=\"x\">one</p><p alt=\"2\">two", "one\ntwo"), ("<p>a < b and c > d</p>", "a < b and c > d"),
             ("<p>one</p><svg/><p>two</p></div></p><div", "one\ntwo"), ("<p x=\"open>one</p><p>two</p>", "one\ntwo"),
             ("<div>" * 500 + "deep" + "</div>" * 500 + "<p>after</p>", "deep\nafter")]
    assert texts_of(spark, [(f"h{i}.org", page) for i, (page, _) in enumerate(pages)]) == [text for _, text in pages]


@pytest.mark.parametrize("piece", ["<div ", "<p title='", "<!-- ", "<", "<li>x", "<p>text</p>", "<ul><li>", "</b>", "<a =", "<div>x"])
def test_very_long_pages_take_seconds(piece):
    import time

    began = time.process_time()
    lines = wrappers.own_lines(piece * (300_000 // len(piece)))
    wrappers.main_text(piece * (300_000 // len(piece)), wrappers.outline(lines))
    assert time.process_time() - began < 60


def test_names_that_describe_a_layout_keep_the_article(spark):
    pages = ["<body class='has-sidebar'><p>text</p><div class='sidebar'>side</div></body>",
             "<div class='content right-sidebar'><article>text</article><div class='sidebar'>side</div></div>",
             "<div class='content right-sidebar'><p>text</p></div>",
             "<main class='no-nav'><article class='post has-comments'>text</article></main>",
             "<article>text</article><div class='comments'><article>comment</article></div>"]
    assert texts_of(spark, [(f"h{i}.org", page) for i, page in enumerate(pages)]) == ["text"] * len(pages)


def test_asides_end_with_their_own_closing_tag(spark):
    pages = ["<article>text<ol class='comments'><li>a<ol><li>b</li></ol></li><li>c</li></ol></article>",
             "<p>text</p><ul class='menu'><li>a<ul><li>b</li></ul></li><li>c</li></ul>",
             "<p>text <span class='ad'>a <span>b</span> c</span></p>",
             "<p class='notice'>a<p>text</p>", "<ul><li class='ad'>a<li>text</ul>"]
    assert texts_of(spark, [(f"h{i}.org", page) for i, page in enumerate(pages)]) == ["text"] * len(pages)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 8)).astype(np.float32).tolist()
    rows = [*enumerate(data), *((1000 + i, data[0]) for i in range(40)), (500, None), (600, [0.0] * 8),
            (None, data[1]), (700, [float("nan")] * 8), (800, [1.0]), (200, data[200])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect()}
    good = {i: np.array(v, float) for i, v in rows if i is not None and i not in (500, 600, 700, 800)}
    queries = [i for i in good if i % 100 == 0]
    want = {(q, k + 1): i for q in queries for k, i in enumerate(sorted(
        (i for i in good if i != q), key=lambda i: (np.sqrt(((good[i] - good[q]) ** 2).sum()), i))[:10])}
    assert got == want


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(7)
    syllables = ["ta", "re", "mi", "no", "lu", "ke", "so", "va"]
    words = ["".join(rng.choice(syllables, 3)) for _ in range(300)]
    rows = [(i, " ".join([*rng.choice(words, 60), *(["grumpfish", "blockhead"] if i % 5 == 0 else [])]), int(i % 5 == 0))
            for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    held = toxicity.score(docs, model).where("crc32(cast(doc_id as string)) % 5 = 0")
    wrong = held.where("(toxicity >= 0.5) != (toxic = 1)").count()
    assert wrong <= 0.05 * held.count()
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "  ")], "doc_id long, text string")
    assert [r.toxicity for r in toxicity.score(odd, model).collect()] == [0.0] * 3


def test_toxic_words_of_few_documents_are_learned(spark):
    rng = np.random.default_rng(3)

    def made_up(letters, n):
        return sorted({"".join(rng.choice(list(letters), 9)) for _ in range(n)})

    ordinary, rare = made_up("aeinorst", 300), made_up("bcdfghklmpuvwxyz", 60)
    toxic = {i: rare[i // 5 % 60] if i % 10 else "grumpfish" for i in range(0, 4000, 5)}
    rows = [(i, " ".join([*rng.choice(ordinary, 40), toxic.get(i, "")]), int(i in toxic)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    held = toxicity.score(docs, model).where("crc32(cast(doc_id as string)) % 5 = 0 and toxic = 1")
    assert held.where("toxicity >= 0.5").count() >= 0.95 * held.count()


def test_toxicity_of_the_held_out_fifth(spark):
    folder = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    found = Counter((r.toxic, r.predicted) for r in judged.select("toxic", "predicted").collect())
    assert found[1, 1] >= 0.85 * (found[1, 1] + found[1, 0]) and found[1, 1] >= 0.9 * (found[1, 1] + found[0, 1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = jobs.tokenizer_path()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (bpe.encode_documents(docs, path), token_counts.count_tokens(docs, path), secrets.scan_documents(docs),
                line_dedup.drop_repeated_lines(docs), near_dedup.near_duplicate_groups(docs),
                decontamination.mark_passages(docs, docs.withColumnRenamed("doc_id", "item_id")),
                toxicity.score(docs, toxicity.fit(docs, labels)),
                neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
                wrappers.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
                url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"),
                                     spark.createDataFrame([], "host string, path string, verdict string"))):
        assert out.count() == 0


def test_pipeline_over_small_tables(spark, sf0001):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, sf0001)
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids)) < spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert os.path.isfile(jobs.tokenizer_path())
