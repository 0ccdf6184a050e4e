"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadlake.llm import decontamination, html_text, jobs, language, near_dedup, packing, pii, quality, search, token_store
from roadlake.llm.components import connected_components
from roadlake.llm.storage import new_folder, written
from roadlake.llm.tokens import encode
from roadlake.llm.url_rules import Rule, judge_urls, page_links, resolved

TEXT = "doc_id long, text string, source string"


def _words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "   \n", "a"), (4, "word", "a"), (5, "word", "b"), (5, "word", "b"),
            (None, "lonely text here", "c"), (7, "12 34 !!", None), (8, "x " * 30_000, "a")]
    return spark.createDataFrame(rows, TEXT)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], TEXT)


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    parent = {n: n for edge in edges for n in edge}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {(r["node"], r["component"]) for r in found} == {(n, root(n)) for n in linked}


@pytest.mark.parametrize("crowded", [near_dedup.CROWDED, 1])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_dedup, "CROWDED", crowded)
    rng = random.Random(3)
    passage = _words(rng, 90)
    texts = [" ".join(passage + _words(rng, 24)) for _ in range(60)]
    for _ in range(12):
        base = _words(rng, 120)
        for changes in (0, 0, 3, 6, 9, 14):
            copy = list(base)
            for at in rng.sample(range(120), changes):
                copy[at] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    sets = [near_dedup.shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    out = near_dedup.near_duplicates(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], TEXT)).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == dict(enumerate(component))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in out)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    out = near_dedup.near_duplicates(odd_docs).collect()
    assert len(out) == 9
    by_id = {r["doc_id"]: r for r in out}
    assert [by_id[i]["component_id"] for i in (1, 2, 3, 4, 5)] == [1, 2, 3, 4, 4]
    assert by_id[1]["n_shingles"] == 0 and by_id[4]["n_shingles"] == 1
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_pipeline_keeps_different_texts_with_null_or_shared_ids(spark):
    rng = random.Random(12)
    a, b, c, d, e = (" ".join(_words(rng, 60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (3, d + " more"), (7, e), (7, e), (None, e), (None, " "), (None, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], TEXT)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    expected = [(None, a), (None, b), (7, c), (3, d + " more"), (7, e), (None, " "), (None, None)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_pipeline_keeps_large_ids_and_clashing_columns(spark, tmp_path):
    """A whole run over made-up documents: ids above 2^53 beside a null, and columns named like those of the stages."""
    rng = random.Random(6)
    ids = [2**60 + 1, None, 2**60 + 3]
    rows = [(i, " ".join(_words(rng, 30)), "en", "kept", "own", "mine", 7) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, pii string, benchmark_items string, n_chars long")
    benchmark = spark.createDataFrame([(1, " ".join(_words(rng, 30)))], "item_id long, text string")
    for folder, table in (("full", docs), ("none", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        benchmark.write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    staged = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        staged = written(stage(spark, staged, f"{tmp_path}/full"), "stage")
        assert staged.columns == docs.columns
    assert {tuple(r)[:6] for r in staged.collect()} == {r[:6] for r in rows}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, f"{tmp_path}/full").collect()} == set(ids)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_pipeline_keeps_texts_that_share_a_template(spark):
    rng = random.Random(8)
    template = _words(rng, 400)
    filled = [w if i % 20 else "own" + w for i, w in enumerate(template)]
    docs = spark.createDataFrame([(1, " ".join(template), "s"), (2, " ".join(filled), "s")], TEXT)
    assert near_dedup.near_duplicates(docs, width=2).where("kept").count() == 1
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, "").count() == 2


def test_personal_data_spans_and_redaction(spark):
    text = "é mail a.b@c.org, at 10.0.0.255 or 10.0.0.256; card 4539 1488 0343 6467, call +1 (521) 555-2373 now"
    iban = "pay to GB82 WEST 1234 5698 7654 32 today"
    local = "phone (521) 555-2373"
    docs = spark.createDataFrame([(1, text, "a"), (2, iban, "a"), (3, local, "a"), (4, "number (521) 555-2373", "a"),
                                  (5, None, "a"), (6, "", "a")], TEXT)
    found = {r["doc_id"]: r for r in pii.find_personal_data(docs).collect()}
    values = [(s["kind"], text[s["start"] : s["end"]]) for s in found[1]["pii"]]
    assert values == [("email", "a.b@c.org"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"),
                      ("phone", "+1 (521) 555-2373")]
    assert [s["kind"] for s in found[2]["pii"]] == ["iban"]
    assert [s["kind"] for s in found[3]["pii"]] == ["national_phone"]
    assert found[4]["pii"] == found[5]["pii"] == found[6]["pii"] == []
    clean = {r["doc_id"]: r["text"] for r in pii.redact(pii.find_personal_data(docs)).collect()}
    assert clean[1] == "é mail [EMAIL], at [IP] or 10.0.0.256; card [CARD], call [PHONE] now"
    assert clean[5] is None and clean[6] == ""


def test_personal_data_in_long_runs(spark):
    docs = spark.createDataFrame([(1, "1" * 50_000, "a"), (2, "a." * 30_000, "a"), (3, "x@" + "a." * 30_000 + "b", "a")], TEXT)
    kinds = {r["doc_id"]: [s["kind"] for s in r["pii"]] for r in pii.find_personal_data(docs).collect()}
    assert kinds == {1: [], 2: [], 3: ["email"]}


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _plain_spans(text: str) -> list[tuple]:
    """Base kinds by plain patterns, position by position."""
    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items()
            for m in re.finditer(pattern, text) if valid(m[0])]


def test_personal_data_equals_plain_patterns(spark):
    # Made-up numbers and addresses, valid and faulty, run together by random separators.
    rng = random.Random(5)
    parts = ["4539148803436467", "4539 1488 0343 6467", "4539-1488-0343-6468", "12", "7", "10.0.0.1", "300.1.1.1", "a@b.org", "@", "+",
             "+49 (30) 1234567", "0000000000000000000", "x", "é", "\U0001f600", "1.2.3.4.5.6.7.8"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "  ", "-", ".", ",", "\n"]) for _ in range(rng.randrange(60)))
             for _ in range(800)]
    texts.append("a@b.org, 10.0.0.1 é " * 700)
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], TEXT)
    for row in pii.find_personal_data(docs).collect():
        base = [(s["kind"], s["start"], s["end"]) for s in row["pii"] if s["kind"] in pii.BASE_KINDS]
        assert base == _plain_spans(texts[row["doc_id"]])


def test_bins_that_stay_empty_take_no_memory_in_every_merge():
    tracemalloc.start()
    bins = packing.difference(list(range(1, 101)), 100_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(bins) == 100_000 and bins[-100:] == [[i] for i in range(100)]
    assert peak < 50_000_000


def test_packing_is_a_partition_of_all_tokens(spark, odd_docs, no_docs):
    rng = random.Random(1)
    docs = odd_docs.union(spark.createDataFrame([(i, " ".join(_words(rng, i % 300)), "s") for i in range(10, 400)], TEXT))
    pieces = packing.pack(docs.where("doc_id is null or doc_id <> 5"), jobs.tokenizer_path()).toPandas()
    by_doc = pieces.sort_values("start").groupby("doc_id")
    assert (by_doc["length"].sum() == by_doc["doc_tokens"].first()).all()
    windows = pieces.sort_values("offset").groupby("sequence_id")
    assert windows["length"].sum().max() <= 1024
    assert all((g["length"].cumsum() - g["length"]).tolist() == g["offset"].tolist() for _, g in windows)
    assert packing.pack(no_docs, jobs.tokenizer_path()).count() == 0


def test_words_encoded_alone_equal_whole_texts():
    rng = random.Random(2)
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "\u200b", "!", "1", "\u00e9", "\u4e2d", "'s", "'",
             "<|endoftext|>", "\U0001f600", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(5000)]
    path = jobs.tokenizer_path()
    whole = Tokenizer.from_file(path)
    for text, ids in zip(texts, encode(path, texts), strict=True):
        assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]


def test_differencing_gives_near_equal_windows():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 200) for _ in range(400)]
    bins = packing.difference(sizes, 40)
    sums = [sum(sizes[i] for i in b) for b in bins]
    assert sorted(i for b in bins for i in b) == list(range(400))
    assert max(sums) - min(sums) <= 5
    filled = packing.fill_windows(sizes, 1000)
    assert len(filled) == -(-sum(sizes) // 1000) and all(sum(n for *_, n in w) <= 1000 for w in filled)


def _edit_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance_equals_dynamic_programming():
    rng = random.Random(9)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (30, 60))
        assert decontamination.edit_distance_within(item, text)[0] == _edit_distance(item, text)


def test_benchmark_items_with_edits(spark, odd_docs, no_docs):
    rng = random.Random(4)
    items = [" ".join(_words(rng, 40)) for _ in range(5)]
    edited = items[1][:50] + "Z" + items[1][51:120] + items[1][122:]
    other = " ".join(_words(rng, 40))
    docs = spark.createDataFrame([(1, f"before {items[0].upper()} after", "s"), (2, f"{other} {edited} {other}", "s"),
                                  (3, other, "s"), (4, None, "s")], TEXT)
    table = spark.createDataFrame([*enumerate(items), (0, items[0]), (9, None), (10, "short")], "item_id long, text string")
    found = {r["doc_id"]: [tuple(i) for i in r["benchmark_items"]] for r in decontamination.benchmark_overlap(docs, table).collect()}
    assert found == {1: [(0, 0)], 2: [(1, 3)], 3: [], 4: []}
    assert decontamination.benchmark_overlap(odd_docs, table.limit(0)).count() == 9
    assert decontamination.benchmark_overlap(no_docs, table).count() == 0


def test_main_text_leaves_the_frame_out():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on this page for many reasons</div>
    <article><h1>Big&nbsp;news</h1><p>First <b>bo</b>ld &amp; new.<br>Second   line.<p>Third.
    <aside>Read also</aside></article><section id="comments"><p>Nice one</p></section><footer>&copy; us</footer></body>"""
    assert html_text.main_text(page) == "Big news First bold & new. Second line. Third."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


def test_main_text_without_article_tags():
    long, short = "some words of a long paragraph " * 50, "This short paragraph has no more than twelve words in it."
    links = "<ul>" + "<li><a href=/x>Another page of this site</a></li>" * 6 + "</ul>"
    frame = "<nav><a href=/>Home</a></nav>{}<footer>Our address</footer>"
    assert html_text.main_text(frame.format(f"<div><h1>News</h1><p>{long}</p></div>")) == "News " + long.strip()
    assert html_text.main_text(frame.format(f"<div><p>{short}</p><p>{short}</p></div>")) == f"{short} {short}"
    assert html_text.main_text(frame.format(f"<div><p>{long}</p>{links}</div>")) == long.strip()


def test_main_text_keeps_sections_named_like_a_frame():
    long = "some words of a long paragraph " * 8
    page = f"""<article><div class="article-header"><h1>Networks</h1><p>By A. Writer</div>
    <h2 id="social-structure">Social structure</h2><p>{long}</p>
    <section id="related-work"><h2>Related work</h2><p>{long}</p></section>
    <section id="widget-api"><h3>Widget API</h3><p>{long}</p><p>{long}</p></section>
    <div class="share">Share this</div><div class="related"><h3>Related</h3><ul><li><a href=/1>One more article</a><li>
    <a href=/2>Another article</a></ul></div></article>"""
    text = long.strip()
    assert html_text.main_text(page) == (
        f"Networks By A. Writer Social structure {text} Related work {text} Widget API {text} {text}")


@pytest.mark.parametrize("frame", [
    '<div class="comments"><h3>3 comments</h3>{}</div>', '<section id="comments"><h2>Comments</h2>{}</section>',
    '<div id="leave-a-reply"><h3>Leave a reply</h3>{}</div>', "<ol class=commentList><li>{}</li></ol>",
    '<div class="cookie-notice">{}</div>', '<p class="notice">{}</p>', '<div class="box ad-slot"><div>{}</div></div>',
    '<div class="sponsored"><h4>Offer</h4>{}</div>', "<aside>{}</aside>", '<div class="sidebar">{}</div>', "<form>{}</form>",
])
@pytest.mark.parametrize("size", [1, 60])
def test_main_text_without_comments_notices_and_adverts_inside_an_article(frame, size):
    own, other = "some words of a long paragraph " * 8, "what others have to say about it " * size
    page = f"<article><h1>News</h1><p>{own}</p>{frame.format(other)}<p>{own}</p></article>"
    assert html_text.main_text(page) == f"News {own.strip()} {own.strip()}"


def test_main_text_keeps_sections_about_comments_and_notices():
    long = "some words of a long paragraph " * 8
    page = f"""<div class="post has-comments ad-free"><article><section id="notice-periods"><h2>Notice <i>periods</i></h2><p>{long}</p>
    </section><section id="comments-on-the-draft"><h2>2. Comments on the draft</h2><p>{long}</p></section></article></div>"""
    text = long.strip()
    assert html_text.main_text(page) == f"Notice periods {text} 2. Comments on the draft {text}"


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["w" + str(i) for i in range(60)], k=rng.randrange(1, 40))) for _ in range(300)]
    index = search.build_index(list(range(300)), texts, 20.0)
    counts = search.terms_of(texts[0])
    terms = np.array(sorted(counts), np.int64)
    every = search.top_k(index, terms, np.ones(len(terms)), 300)
    assert search.top_k(index, terms, np.ones(len(terms)), 7) == every[:7]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(None, "w1", "s"), (900, None, "s")], TEXT)
    asked = docs.where("doc_id in (0, 900)").withColumnRenamed("doc_id", "query_id")
    found = search.search(docs, asked, 5).collect()
    assert [r["query_id"] for r in found] == [0] * 5 and found[0]["doc_id"] == 0


def test_search_over_many_shards_and_query_blocks_equals_plain_bm25(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 7)
    monkeypatch.setattr(search, "SHARD", 50)
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices(["w" + str(int(n**1.5)) for n in range(80)], range(80, 0, -1), k=rng.randrange(1, 60))) for i in range(400)}
    texts |= {1000 + i: texts[i] for i in range(0, 400, 9)}
    counts = {i: Counter(text.split()) for i, text in texts.items()}
    uses, mean = Counter(w for c in counts.values() for w in c), sum(c.total() for c in counts.values()) / len(counts)

    def score(query, doc):
        length = 1.2 * (0.25 + 0.75 * counts[doc].total() / mean)
        return sum(n * math.log(1 + (len(texts) - uses[w] + 0.5) / (uses[w] + 0.5)) * counts[doc][w] * 2.2 / (counts[doc][w] + length)
                   for w, n in counts[query].items())

    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], TEXT).repartition(5)
    asked = docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    found = {(r["query_id"], r["rank"]): (r["doc_id"], round(r["score"], 6)) for r in search.search(docs, asked, 5).collect()}
    for query in (i for i in texts if i % 20 == 0):
        best = sorted((-round(score(query, doc), 9), doc) for doc in texts)[:5]
        assert [found[query, n] for n in range(1, 6)] == [(doc, round(-s, 6)) for s, doc in best]


def test_blocks_below_the_best_scores_change_no_answer():
    rng = random.Random(9)
    texts = [" ".join(rng.choices([f"{part // 640}w{i}" for i in range(40)] + ["all"], k=30)) for part in range(6400)]
    index = search.build_index(list(range(6400)), texts, 30.0)
    asked = [np.array(sorted(search.terms_of(texts[i])), np.int64) for i in range(0, 6400, 400)]
    first, terms = np.cumsum([0, *map(len, asked)]), np.concatenate(asked)
    together = dict(search.best_documents(index, search.Questions(list(range(len(asked))), first, terms, np.ones(len(terms))), 4))
    for number, mine in enumerate(asked):
        every = search.top_k(index, mine, np.ones(len(mine)), 6400)
        assert together[number] == every[:4]
        better = dict(search.best_documents(index, search.Questions([0], np.array([0, len(mine)]), mine, np.ones(len(mine))), 4, np.array([every[1][0]])))
        assert better[0][:2] == every[:2]


def test_url_rules_and_aliases(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "bad.com", "/x/"), Rule("block", "net", "/es/")]
    pages = spark.createDataFrame([
        (1, "http://A.bad.COM/x/1?q=1", None), (2, "http://bad.com/y", None), (3, "http://notbad.com/x/", None),
        (4, "http://site.org/1", "<link rel='canonical' href='http://bad.com/x/2'>"),
        (5, "http://site.org/2", "<link href=http://site.org/1 rel=canonical>"), (6, None, None), (7, "nothing", ""),
        (8, "http://free.org/", '<meta http-equiv="refresh" content="0; url=http://good.com/">'),
    ], "page_id long, url string, html string")
    out = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, page_links(pages), rules).collect()}
    assert out == {
        1: ("a.bad.com", "/x/1", "bad.com/x/", "block"), 2: ("bad.com", "/y", "com/", "allow"),
        3: ("notbad.com", "/x/", "com/", "allow"), 4: ("site.org", "/1", None, "block"),
        5: ("site.org", "/2", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("free.org", "/", None, "allow"),
    }


def test_link_targets_resolve_like_in_a_browser(spark):
    targets = ["http://x.org/a", "//x.org/a?b", "/r/../s", "new.html", "../x", "./", "..", "../../../g", "?p=2", "#top", "a/./b?c=../d#e"]
    sources = ["https://h.com/d/e/page?id=1#f", "http://h.com"]
    rows = [(s, t, urljoin(s, t).partition("#")[0]) for s in sources for t in targets]
    rows = [(s, t, u) for s, t, u in rows if s != "http://h.com" or not t.startswith(".")]
    found = spark.createDataFrame(rows, "s string, t string, u string").select("s", "t", "u", resolved(F.col("s"), F.col("t")).alias("r"))
    assert [r for r in found.collect() if r["r"] != r["u"]] == []


def test_relative_aliases_and_query_strings(spark):
    link = "<link rel=canonical href='{}'>"
    pages = spark.createDataFrame([
        (1, "http://a.org/d/view?id=1&x=2", link.format("//bad.com/x/1")), (2, "http://a.org/d/view?id=2", ""),
        (3, "http://a.org/d/old", link.format("view?id=1&amp;x=2")), (4, "http://a.org/other/", link.format("../d/old")),
        (5, "http://a.org/d/view", None),
    ], "page_id long, url string, html string")
    judged = judge_urls(pages, page_links(pages), [Rule("block", "bad.com", "/x/")])
    assert {r["page_id"]: r["verdict"] for r in judged.collect()} == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow"}


def test_pipeline_keeps_texts_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "слова", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 4]


def test_languages_of_mixed_and_odd_texts(spark, odd_docs, no_docs):
    english = "the weather was good and they went to the house with their friends that morning"
    german = "das wetter war schön und sie gingen mit ihren freunden zum haus an diesem morgen"
    greek = "ο καιρός ήταν καλός και πήγαν στο σπίτι με τους φίλους τους"
    rows = [(english, "en"), (german, "de"), (greek, "el"), (None, "en"), (english, None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    mixed = f"{english}. {german}"
    out = language.identify(spark.createDataFrame([(1, mixed, "s"), (2, greek, "s")], TEXT), model).collect()
    assert [mixed[s["start"] : s["end"]] for s in out[0]["lang_spans"]] == [english, german]
    assert out[1]["lang_pred"] == "el" and out[1]["score"] == 1.0
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd_docs, model).collect()}
    assert [odd[i] for i in (1, 2, 3, 7)] == ["und"] * 4
    assert language.identify(no_docs, model).count() == 0
    rare = spark.createDataFrame([(1, chr(0x32000 - 0x100), "s"), (2, chr(0x323A0), "s"), (3, "12 ?", "s")], TEXT)
    assert [r["lang_pred"] == "und" for r in language.identify(rare, model).orderBy("doc_id").collect()] == [False, False, True]


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1, 0], None])
def test_token_codes_round_trip(ids):
    values = np.array(np.random.default_rng(1).integers(0, 60_000, 5000) if ids is None else ids, np.uint32)
    levels = token_store.encode_levels(values)
    assert token_store.decode_levels(levels).tolist() == values.tolist()
    assert [token_store.read_id(levels, i) for i in range(len(values))] == values.tolist()


def test_token_files_keep_document_order(spark, odd_docs, no_docs):
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(odd_docs, jobs.tokenizer_path(), folder)
    rows = token_store.read_documents(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 5, 7, 8]
    assert [r["start"] for r in rows[1:]] == np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(no_docs, jobs.tokenizer_path(), folder)
    assert token_store.read_documents(spark, folder).count() == 0


def test_held_out_accuracy_of_language_and_quality(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = jobs.document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = jobs.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.where("predicted = quality").count() >= 0.93 * scored.count()


def test_quality_learns_from_every_unlabelled_text(spark, monkeypatch):
    rng = random.Random(15)
    texts = [" ".join(_words(rng, rng.randrange(5, 80))) + "." for _ in range(60)]
    texts += ["".join(rng.choices("#$ 0123\n", k=rng.randrange(20, 200))) for _ in range(60)] + [texts[0]] * 60
    forms = written(quality.measured(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], TEXT)), "forms")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(40, 80)], "doc_id long, quality int")
    whole = quality.train(forms, labels)
    monkeypatch.setattr(quality, "SAMPLE", 20)
    assert np.allclose(quality.train(forms, labels).weights, whole.weights, atol=1e-3)
    scores = {r["doc_id"]: r["score"] for r in quality.score(forms, whole).collect()}
    assert min(scores[i] for i in range(40)) > 0.5 > max(scores[i] for i in range(80, 120))


def test_personal_data_equals_plain_patterns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    expected = {r["doc_id"]: len(list(mail.finditer(r["text"] or ""))) for r in docs}
    assert {r["doc_id"]: r["n_email"] for r in jobs.personal_data(spark, sf001).collect()} == expected
