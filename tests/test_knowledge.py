import os
import re

import numpy as np
import pandas as pd
import pytest

from fleetsurge.operators.embed import MODEL_ROWS, embed
from fleetsurge.plans import knowledge


def python_prepare(file_name, content):
    """The preparation rules restated in plain Python."""
    parts = content.split("---", 2)
    if content.startswith("---") and len(parts) == 3:
        front, body = parts[1], parts[2].strip()
    else:
        front, body = None, content
    meta = {}
    for line in (front or "").split("\n"):
        line = line.replace("\r", "")
        if ":" in line:
            k, v = line.split(":", 1)
            meta[k.strip()] = v.strip()
    stem = file_name.split("/")[-1]
    stem = stem[:-3] if stem.endswith(".md") else stem
    doc_id = meta.get("document_id") or stem
    title = meta.get("title") or None
    chunk = f"# {title}\n\n{body}" if title else body
    return doc_id, title, chunk


TIME = r"(?<![0-9])(?:0?[1-9]|1[0-2]):[0-5][0-9] *[AaPp][Mm]"
RANGE = re.compile(rf"[Bb]etween +({TIME}) +and +({TIME})|({TIME}) *(?:-|–|—|to) *({TIME})")


def minutes(t):
    h, rest = t.split(":")
    m = int(rest[:2])
    pm = rest.strip()[-2:].lower() == "pm"
    return (int(h) % 12 + (12 if pm else 0)) * 60 + m


def python_ranges(chunk):
    out = []
    for m in RANGE.finditer(chunk):
        a, b = (m.group(1), m.group(2)) if m.group(1) else (m.group(3), m.group(4))
        out.append((minutes(a), minutes(b)))
    return out


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_prepare_matches_python_rules(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    files = pd.read_parquet(os.path.join(d, "kb_documents.parquet"))
    want = {f: python_prepare(f, c) for f, c in zip(files.file_name, files.content)}
    got = knowledge.prepare_documents(spark, d).toPandas()
    assert len(got) == len(files)
    for f, doc_id, title, chunk in zip(got.file_name, got.document_id, got.title, got.chunk):
        assert (doc_id, title, chunk) == want[f], f


def test_time_ranges_match_python_rules(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    docs = knowledge.prepare_documents(spark, d).toPandas()
    want = {(f, i + 1): r for f, c in zip(docs.file_name, docs.chunk)
            for i, r in enumerate(python_ranges(c))}
    got = knowledge.document_time_ranges(spark, d).toPandas()
    have = {(f, n): (s, e) for f, n, s, e in zip(got.file_name, got.range_no,
                                                  got.start_minute, got.end_minute)}
    assert have == want and len(want) > 0
    assert all(c == (e < s) for c, s, e in zip(got.crosses_midnight, got.start_minute,
                                                got.end_minute))


def test_small_documents(spark):
    # Made-up knowledge-base files covering each front-matter form.
    rows = [
        ("kb/a/plain.md", "Just text, 9:00 PM - 2:00 AM.  "),
        ("kb/a/empty-fm.md", "---\n---\n\nBody here"),
        ("kb/a/unclosed.md", "---\ndocument_id: x\ntitle: T\n\nno close"),
        ("kb/a/dashes.md", "---\r\ndocument_id: d1\r\ntitle: Title: with colon\r\n---\r\n\r\nA --- B\r\n"),
        ("kb/a/blank.md", ""),
        ("kb/a/later.md", "---\ndocument_id: first\ndocument_id: \ntitle:\n---\nX between 7:00 pm and 9:30 PM"),
    ]
    files = spark.createDataFrame(rows, "file_name string, content string")
    from fleetsurge.sources.markdown import prepare_documents
    got = {r.file_name: r for r in prepare_documents(files).collect()}
    for f, c in rows:
        assert (got[f].document_id, got[f].title, got[f].chunk) == python_prepare(f, c)
    assert got["kb/a/dashes.md"].chunk == "# Title: with colon\n\nA --- B"
    assert got["kb/a/later.md"].document_id == "later"
    ranges = {r.file_name: (r.start_minute, r.end_minute, r.crosses_midnight)
              for r in knowledge.ranges_of(prepare_documents(files)).collect()}
    assert ranges["kb/a/plain.md"] == (21 * 60, 120, True)
    assert ranges["kb/a/later.md"] == (19 * 60, 21 * 60 + 30, False)


def test_embeddings_laws(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    emb = knowledge.embed_documents(spark, d).toPandas()
    docs = knowledge.prepare_documents(spark, d).toPandas().set_index("file_name")
    ok = emb[emb.error.isna()]
    assert len(ok) > 0
    norms = [np.linalg.norm(np.asarray(v, np.float64)) for v in ok.embedding]
    assert np.allclose(norms, 1.0, atol=1e-5)
    assert all(len(v) == 1024 for v in ok.embedding)
    failed = emb[emb.error.notna()]
    assert all(not re.search(r"[^\W_]", docs.loc[f, "chunk"]) for f in failed.file_name)
    by_chunk = {}
    for f, v in zip(ok.file_name, ok.embedding):
        by_chunk.setdefault(docs.loc[f, "chunk"], []).append(np.asarray(v))
    for vs in by_chunk.values():
        assert all(np.array_equal(vs[0], v) for v in vs)
    report = knowledge.vector_load_report(spark, d).collect()[0]
    assert report.total == len(emb) and report.loaded == len(ok)
    assert report.failed == len(failed)
    shuffled = knowledge.embedded_documents(
        knowledge.prepared(spark, d).repartition(7)).toPandas().set_index("file_name")
    for f, v in zip(ok.file_name, ok.embedding):
        assert np.array_equal(np.asarray(shuffled.loc[f, "embedding"]), np.asarray(v))


def test_rebuild_keeps_old_version_on_failure(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    docs = knowledge.prepared(spark, d)
    target = str(tmp_path / "index")
    table, stats = knowledge.rebuild_index(docs, target)
    assert table.count() == stats["loaded"] and stats["failed"] == stats["total"] - stats["loaded"]

    class Half:  # made-up model: every other vector has the wrong length
        def embed(self, texts):
            return [np.ones(1024 if len(text) % 2 else 3, np.float32) for text in texts]

    class Broken:
        def embed(self, texts):
            return [np.zeros(3, np.float32) for _ in texts]

    odd, counts = knowledge.rebuild_index(docs, target, model_factory=Half)
    assert 0 < odd.count() == counts["loaded"] < stats["loaded"] and counts["wrong_dimension"] > 0
    assert table.count() == stats["loaded"]  # who still reads the version before can go on
    same, counts = knowledge.rebuild_index(docs, target, model_factory=Broken)
    assert counts["loaded"] == 0 and same.count() == odd.count()
    assert knowledge.vector_table(spark, target).read_latest().count() == odd.count()


def test_daily_refresh_embeds_changed_files_once(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/kb_documents.parquet")
    target = str(tmp_path / "log")
    half = knowledge.refresh_index(files.where("modified_at < '2026-08-05'"), target)
    assert 0 < half.count() < files.count()
    asked = spark.sparkContext.accumulator(0)

    class Counting:  # made-up model, which embeds empty texts too
        def embed(self, texts):
            asked.add(len(texts))
            return [np.ones(1024, np.float32) for _ in texts]

    table = knowledge.refresh_index(files, target, model_factory=Counting)
    got = {r.document_id: (r.file_name, r.chunk) for r in table.collect()}
    prepared = knowledge.prepare(files, keep=["modified_at"]).toPandas().sort_values(["modified_at", "file_name"])
    late = prepared.modified_at >= pd.Timestamp("2026-08-05").tz_localize(prepared.modified_at.dt.tz)
    assert 0 < asked.value <= late.sum()
    ok = prepared[late | prepared.chunk.str.contains(r"[^\W_]", regex=True)]
    assert got == {r.document_id: (r.file_name, r.chunk) for r in ok.itertuples()}

    before = asked.value
    assert knowledge.refresh_index(files, target, model_factory=Counting).count() == len(got)
    assert asked.value == before
    report = knowledge.refresh_report(knowledge.file_log(spark, target).read()).toPandas()
    assert (report.embedded + report.failed).sum() == files.count()


def test_an_empty_file_replaces_nothing(spark, tmp_path):
    files = spark.createDataFrame(
        [("kb/a/x.md", "Open late", "2026-01-01 10:00:00"), ("kb/b/x.md", "", "2026-01-02 10:00:00"),
         ("kb/c/x.md", "Open early", "2026-01-01 10:00:00")],
        "file_name string, content string, at string").selectExpr(
        "file_name", "content", "cast(at as timestamp) modified_at")
    rows = knowledge.refresh_index(files, str(tmp_path / "log")).collect()
    assert [(r.document_id, r.file_name) for r in rows] == [("x", "kb/c/x.md")]


def test_a_model_gets_few_texts_at_once(spark):
    class Counter:
        def embed(self, texts):
            return [[len(texts)]] * len(texts)

    texts = spark.range(16 * MODEL_ROWS).selectExpr("string(id) AS text")
    got = embed(texts, "text", model_factory=Counter, dim=1).select("text", "embedding").collect()
    assert len({r.text for r in got}) == 16 * MODEL_ROWS
    assert max(r.embedding[0] for r in got) <= MODEL_ROWS
