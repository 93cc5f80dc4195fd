"""Periodic runs, page texts and the prefix trie against plain restatements."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fleetsurge.llm import page_text, prefix_trie, word_runs


def runs_by_trying_all_periods(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def periodic_words(rng):
    """Made-up words: random stretches and repeated ones, sometimes repeated as a whole."""
    words = []
    for _ in range(rng.randint(0, 6)):
        some = [f"w{rng.randint(0, rng.choice((0, 1, 3, 50)))}" for _ in range(rng.randint(1, 20))]
        words += (some * 90)[:rng.randint(1, 90)]
    return (words * 4)[:rng.randint(1, 4 * len(words))] if words and rng.random() < 0.3 else words


def test_runs_match_all_periods(spark):
    rng = random.Random(5)
    texts = {i: periodic_words(rng) for i in range(400)}
    docs = spark.createDataFrame([(i, " \t".join(w)) for i, w in texts.items()], "doc_id long, text string")
    total = 0
    for row in word_runs.collapse_runs(docs).collect():
        words = texts[row.doc_id]
        runs = runs_by_trying_all_periods(words)
        assert [(r.start, r.period, r.length) for r in row.runs] == runs
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        total += len(runs)
    assert total > 400


def test_runs_of_odd_documents(spark, odd_docs, no_docs):
    long = spark.createDataFrame(  # made-up texts
        [(100, "so " * 50_000, "a"), (101, " ".join(str(i % 9_000) for i in range(60_000)), "a"),
         (None, "A a " * 12, "a")], "doc_id long, text string, id string")
    rows = word_runs.collapse_runs(odd_docs.select("doc_id", "text", "id").unionByName(long)).collect()
    assert len(rows) == odd_docs.count() + 3
    found = {r.doc_id: r for r in rows}
    assert all((found[i].n_words, found[i].runs, found[i].collapsed) == (0, [], "") for i in (4, 5, 6))
    assert [tuple(found[i].runs[0]) for i in (100, 101, None)] == [
        (0, 50_000, 1), (0, 60_000, 9_000), (0, 24, 2)]
    assert found[100].collapsed == "so" and found[None].collapsed == "A a"
    assert word_runs.collapse_runs(no_docs).count() == 0


PAGES = {  # made-up pages
    "<html><head><title>T</title><style>p{}</style><script>var a='</p>x';</script></head><body>"
    "<nav><ul><li>Menu</ul></nav><div class='ad'>Buy this now, it is cheap.</div><article><h1>One &amp; all"
    "</h1><p><b>First\n  line&nbsp;here<br><p>Ok.</p><div class='newsletter-box'>Mail us</div><aside>Box"
    "</aside><p>Last <a href=x>link</a>.</article><section id='comments'><article>Nice text!</article>"
    "</section><footer>&copy; us</footer>": "One & all\nFirst line here\nOk.\nLast link.",
    "<div><a href=/>Home</a> | <a href=/n>News</a></div><h1>A headline</h1><p>" + "Long story. " * 12 +
    "<p>Short.<p class=advert>Buy!<p>" + "More of it. " * 9 + "<ul><li><a>One</a><li><a>Two</a><li>"
    "<a>Three</a><li><a>Four</a></ul>(c) us":
        "A headline\n" + ("Long story. " * 12).strip() + "\nShort.\n" + ("More of it. " * 9).strip(),
    "<nav><ul><li>left open<main>Body <!-- no > text --> text": "Body text",
    "just text &lt;b&gt;": "just text <b>",
    "<p title='never closed>text</p><p>a < b</p>": "text\na < b",
    "": "", None: "", "<div class=menu>only</div>": "", " \n ": "",
}


def test_page_texts(spark):
    rows = [(i, html, "x") for i, html in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = page_text.main_texts(pages).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.text == list(PAGES.values())[row.page_id]
    assert page_text.main_texts(pages.where("false")).count() == 0


@pytest.mark.parametrize("html", ["<" * 200_000, "<b a='" * 50_000, "<!--" * 50_000, "<nav>" * 50_000,
                                  "<nav><article>" * 20_000, "&" * 200_000])
def test_broken_pages_take_linear_time(html):
    page_text.main_text(html)


def test_every_page_gives_its_article(spark, sf0001):
    for row in page_text.page_texts(spark, sf0001).collect():
        assert row.text and row.n_chars == len(row.text) and "<p>" not in row.text


def trie_by_grouping_prefixes(turns, ids):
    rows = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in turns:
        rows[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    rows = {conv: [r[1:] for r in sorted(said)] for conv, said in rows.items()}
    members, children, sums = defaultdict(list), defaultdict(list), {}
    for conv in sorted(rows):
        for depth in range(len(rows[conv]) + 1):
            members[tuple(rows[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums[node] = sum(b[0] for b in below) or 1, sum(b[1] for b in below) + saved
    return {(who[0], len(node)): (
        members[node[:-1]][0] if node else None, len(who), len(children[node]), *sums[node],
        hashlib.sha256(",".join(str(c) for c in who if len(rows[c]) == len(node)).encode()).hexdigest())
        for node, who in members.items()}


@pytest.mark.parametrize("counters", [2 ** 8, 2 ** 25])
def test_trie_matches_grouped_prefixes(spark, monkeypatch, counters):
    monkeypatch.setattr(prefix_trie, "_MOST_COUNTERS", counters)  # few, so that most estimates are wrong
    rng = random.Random(3)
    turns = []  # made-up chat turns: a common opening, few different answers, nulls, long ones
    for conv in range(-40, 400):
        turns += [(conv, None if rng.random() < 0.1 else 0, "system", "Be brief.")]
        turns += [(conv, n, rng.choice(("user", None)), rng.choice(("é", "no", "", None)))
                  for n in range(1, rng.choice((1, 3, 6)))]
    turns += [(500, n, "user", f"turn {n}") for n in range(300)] + [(501, 0, None, None)]
    ids = [c for c, *_ in turns] + [900, -900]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string") \
        .selectExpr("*", "'made up' conv", "1L depth", "2L x")
    more = spark.createDataFrame([(i,) for i in ids] + [(None,)], "conv_id long")
    rows = prefix_trie.prefix_trie(df, more).collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    assert found == trie_by_grouping_prefixes(turns, ids)


def test_trie_without_turns(spark):
    turns = spark.createDataFrame([(None, 0, "user", "made up")], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    ids = spark.createDataFrame([(7,), (5,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()] == [
        (5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())]
