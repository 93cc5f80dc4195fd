from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

from fleetsurge.llm import url_templates, vector_links
from fleetsurge.llm.hnsw import Graph


def test_rules_and_templates(spark):
    # Made-up addresses.
    urls = ["http://A.Example.COM/en/1?x", "https://www.example.com/en/2", "http://b.net/es/3#x",
            "http://c.org", "no address", None, "http://x.com?a", "http://c.org/a/b/c/d/e/f", "://"]
    urls += [f"http://shop.test/ad/{i}" for i in range(20)] + [f"http://shop.test/news/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = url_templates.RULES + tuple(("shop.test", f"/ad/{i}", "block") for i in range(2, 10))
    found = {r.page_id: r for r in url_templates.judge(pages, rules).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(7)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("b.net", "/es/3", "net/es/", "block"), ("c.org", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("x.com", "", None, "allow")]
    assert {found[i].verdict for i in range(9, 29)} == {"block"}
    assert {found[i].verdict for i in range(29, 49)} == {"allow"}
    assert url_templates.judge(pages.where("false")).count() == 0


def test_paths_are_judged_by_other_hosts(spark):
    # Made-up addresses; the third column has the name of one that the method uses.
    urls = [f"http://shop{i % 3}.test/ad/{i}" for i in range(30)] + [f"http://new.test/ad/{i}" for i in range(5)]
    urls += [f"http://new.test/news/{i}" for i in range(5)] + ["http://new.test/ad/1"] * 2
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)],
                                  "page_id long, url string, template string")
    found = {r.page_id: r for r in url_templates.judge(pages, [("shop1.test", "/ad/", "block")]).collect()}
    assert len(found) == len(urls)
    assert {i for i, r in found.items() if r.verdict == "block"} == {*range(35), 40, 41}
    assert {found[i].rule for i in range(30, 42)} == {None}


def plain_verdicts(urls):
    """The verdicts of a table of URLs restated with dictionaries, for paths of two segments at most."""
    def group(keys, values):
        out = defaultdict(list)
        for key, value in zip(keys, values):
            out[key].append(value)
        return out

    def ruled(host, path):
        fits = [(len(h + p), v) for h, p, v in url_templates.RULES
                if ("." + host).endswith("." + h) and path.startswith(p)]
        return max(fits)[1] if fits else None

    rows = []
    for url in urls:
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups() if "://" in (url or "") else ("", "")
        steps = [re.sub(r"^[0-9]+([.][a-z0-9]+)?$", "#", s) for s in path.split("/") if s]
        assert len(steps) <= 2
        rows.append((host.lower(), *(steps + ["", ""])[:2], ruled(host.lower(), path)))
    smooth = lambda labels, expected: (labels.count("block") + 2 * expected) / (
        len(labels) - labels.count(None) + 2)
    by_path = {k: round(1024 * smooth(v, 0.1)) / 1024 for k, v in group(
        [r[1:3] for r in rows], [r[3] for r in rows]).items()}
    share = lambda group: smooth([r[3] for r in group], sum(by_path[r[1:3]] for r in group) / len(group))
    half_up = lambda x: math.floor(x + 0.5)

    names = [""] * len(rows)
    for depth in (1, 2):
        children = group([(r[0], n) for r, n in zip(rows, names)], [r[depth] for r in rows])
        sizes = {k: Counter(v) for k, v in children.items()}
        steps = ["*" if len(sizes[r[0], n]) > 20 and sizes[r[0], n][r[depth]] < 3 else r[depth]
                 for r, n in zip(rows, names)]
        branches = group([(r[0], n, s) for r, n, s in zip(rows, names, steps)], rows)
        first = {}
        looks = {}
        for (host, name, step), members in branches.items():
            after = [m[depth + 1] if depth == 1 else "" for m in members]
            looks[host, name, step] = look = (
                host, name, step if step in ("", "#", "*") else "", half_up(4 * after.count("") / len(after)),
                half_up(4 * after.count("#") / len(after)), half_up(4 * share(members)))
            first[look] = min(first.get(look, step), step)
        names = [n + ("/" + first[looks[r[0], n, s]] if first[looks[r[0], n, s]] else "")
                 for r, n, s in zip(rows, names, steps)]
    shares = {k: share(v) for k, v in group([(r[0], n) for r, n in zip(rows, names)], rows).items()}
    return [r[3] or ("block" if shares[r[0], n] > 0.5 else "allow") for r, n in zip(rows, names)]


def test_verdicts_match_a_plain_restatement(spark, sf001):
    found = url_templates.judge_pages(spark, sf001).toPandas().sort_values("page_id")
    pages = spark.read.parquet(f"{sf001}/pages.parquet").toPandas().sort_values("page_id")
    assert list(found.verdict) == plain_verdicts(list(pages.url))
    assert set(found.verdict[found["rule"].isna()]) == {"allow", "block"}


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(300, 16))
    vectors = [(i, (centres[i % 300] + rng.normal(scale=0.12, size=16)).tolist(), i % 2)
               for i in range(1200)]
    vectors += [(5000 + i, vectors[0][1], 0) for i in range(50)]
    odd = [(9000, None, 0), (9001, [0.0] * 16, 0), (9002, [float("nan")] * 16, 0), (9003, vectors[0][1], None),
           (9004, [1.0, None], 0), (9005, [], 0), (9006, [1.0, 2.0], 0)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_links.link_vectors(table, shard_size=300).collect()}
    assert len(found) == len(vectors) + len(odd)
    values = np.array([v[1] for v in vectors])
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    labels = np.array([v[2] for v in vectors])
    near = (values @ values.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    got = np.array([found[v[0]].n_links for v in vectors])
    assert (got <= near.sum(axis=1)).all() and got.sum() >= 0.99 * near.sum()
    assert {found[5000 + i].component_id for i in range(50)} == {found[0].component_id}
    assert all(found[o[0]].n_links == 0 and found[o[0]].kept for o in odd)
    assert vector_links.link_vectors(table.where("false")).count() == 0


def test_graph_finds_neighbours():
    vectors = np.random.default_rng(5).normal(size=(3000, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = vectors[:200] + 0.01
    ids, _ = Graph.build(vectors).search(asked, 64)
    best = np.argsort(-(asked @ vectors.T), axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(ids, best)]) > 0.9
