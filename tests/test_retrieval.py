import os
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fleetsurge.operators import retrieval
from fleetsurge.operators.retrieval import (ENTRY_BLOCK, QUESTION_BLOCK, _blocks, _group_scorer,
                                            _map_slices, _prober, _scorer, build_cell_index,
                                            exact_search, search)
from fleetsurge.plans import search_jobs


def brute_force(questions: pd.DataFrame, vectors: pd.DataFrame, k=3, dim=1024):
    """Every question scored against every valid entry, in plain numpy."""
    def ok(v):
        return v is not None and len(v) == dim and np.any(np.asarray(v) != 0)
    ents = vectors[vectors.embedding.map(ok)].copy()
    ents["key"] = ents.embedding.map(lambda v: tuple(np.asarray(v, np.float32).tolist()))
    ents = ents.drop_duplicates(["document_id", "chunk", "key"])
    e = np.stack([np.asarray(v, np.float64) for v in ents.embedding])
    en = np.linalg.norm(e, axis=1)
    out = {}
    for qid, qv in zip(questions.question_id, questions.embedding):
        if not ok(qv):
            out[qid] = []
            continue
        q = np.asarray(qv, np.float64)
        s = e @ q / (en * np.linalg.norm(q))
        order = sorted(range(len(s)), key=lambda i: (-s[i], ents.document_id.iloc[i], ents.chunk.iloc[i]))
        out[qid] = [(ents.document_id.iloc[i], ents.chunk.iloc[i], float(s[i])) for i in order[:k]]
    return out


def as_dict(df):
    pdf = df.toPandas()
    return {qid: [(h["document_id"], h["chunk"], h["score"]) for h in hits]
            for qid, hits in zip(pdf.question_id, pdf.search_results)}


def same_hits(got, want):
    assert set(got) == set(want)
    for qid in want:
        g, w = got[qid], want[qid]
        assert len(g) == len(w), qid
        for (gd, gc, gs), (wd, wc, ws) in zip(g, w):
            assert abs(gs - ws) <= 1e-9
            if abs(gs - ws) > 1e-12:
                assert (gd, gc) == (wd, wc)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_exact_search_matches_brute_force(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    got = as_dict(search_jobs.exact_top3_search(spark, d))
    qs = pd.read_parquet(os.path.join(d, "surge_questions.parquet")).drop_duplicates("question_id")
    want = brute_force(qs, pd.read_parquet(os.path.join(d, "kb_vectors.parquet")))
    same_hits(got, want)


def test_exact_search_over_many_cells_matches_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    qs_df = search_jobs.questions(spark, d)
    got = as_dict(exact_search(qs_df, spark.read.parquet(os.path.join(d, "kb_vectors.parquet")),
                               cell_size=20))
    qs = pd.read_parquet(os.path.join(d, "surge_questions.parquet")).drop_duplicates("question_id")
    same_hits(got, brute_force(qs, pd.read_parquet(os.path.join(d, "kb_vectors.parquet"))))


def test_small_index_edge_cases(spark):
    # Made-up vectors: a tie, a zero vector, a short vector and two valid entries.
    dim = 4
    rows = [("b", "B", [1.0, 0.0, 0.0, 0.0]), ("a", "A", [1.0, 0.0, 0.0, 0.0]),
            ("z", "Z", [0.0, 0.0, 0.0, 0.0]), ("s", "S", [1.0, 0.0, 0.0]),
            ("c", "C", [0.0, 1.0, 0.0, 0.0]), ("a", "A", [1.0, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "document_id string, chunk string, embedding array<float>")
    index = build_cell_index(vectors, dim=dim, cells=64)
    qs = spark.createDataFrame([(1, [2.0, 0.0, 0.0, 0.0]), (2, None), (3, [0.0, 0.0, 0.0, 0.0])],
                               "question_id long, embedding array<float>")
    for method in ("exact", "approximate"):
        got = {r.question_id: r.search_results for r in search(qs, index, method=method).collect()}
        assert [h.document_id for h in got[1]] == ["a", "b", "c"]
        assert got[1][0].score == pytest.approx(1.0) and got[1][2].score == pytest.approx(0.0)
        assert got[2] == [] and got[3] == []
    vectors2 = vectors.where("document_id in ('a', 'c')")
    idx2 = build_cell_index(vectors2, dim=dim)
    got = search(qs.where("question_id = 1"), idx2).collect()[0].search_results
    assert len(got) == 2
    flat = search_jobs.flatten(search(qs.where("question_id = 1"), idx2)).collect()[0]
    assert flat.top_document_3 is None and flat.top_document_2 == "c"


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_cell_index_invariants(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    index = build_cell_index(spark.read.parquet(os.path.join(d, "kb_vectors.parquet")),
                             cells=64, settled=True)
    entries = index.entries.toPandas()
    cells = index.cells.toPandas().sort_values("cell")
    k = len(cells)
    assert k == min(64, len(entries))
    c = np.stack([np.asarray(v, np.float64) for v in cells.centroid])
    x = np.stack([np.asarray(v, np.float64) for v in entries.embedding])
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    sims = x @ c.T
    own = sims[np.arange(len(x)), entries.cell.values]
    assert np.all(own >= sims.max(axis=1) - 1e-6)
    for cell in range(k):
        members = x[entries.cell.values == cell]
        assert len(members) > 0
        mean = members.mean(axis=0)
        assert np.allclose(mean / np.linalg.norm(mean), c[cell], atol=1e-4)
    out = search_jobs.ivf_cell_index(spark, d)
    assert out.columns == ["document_id", "chunk", "cell", "centroid"]


def test_approximate_recall(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    row = search_jobs.search_recall_report(spark, d).collect()[0]
    assert row.questions > 0 and row.mean_recall_at_3 >= 0.9


def test_empty_index_gives_empty_hits(spark):
    none = spark.createDataFrame([("z", "Z", [0.0, 0.0])],
                                 "document_id string, chunk string, embedding array<float>")
    asked = spark.createDataFrame([(1, [1.0, 0.0])], "question_id long, embedding array<float>")
    index = build_cell_index(none, dim=2)
    for method in ("exact", "approximate"):
        assert search(asked, index, method=method).collect()[0].search_results == []


def test_candidates_stay_near_the_budget_on_a_large_index(spark):
    # Generated vectors: 50,000 entries around 2,000 centres, and 200 questions near them.
    rng = np.random.default_rng(3)
    dim, n = 16, 50_000
    centres = rng.normal(size=(2_000, dim))
    x = (centres[rng.integers(len(centres), size=n)] + 0.2 * rng.normal(size=(n, dim))).astype("f4")
    q = (centres[:200] + 0.2 * rng.normal(size=(200, dim))).astype("f4")
    vectors = spark.createDataFrame(pd.DataFrame({
        "document_id": [f"d{i:05}" for i in range(n)], "chunk": "", "embedding": list(x)}),
        "document_id string, chunk string, embedding array<float>")
    asked = spark.createDataFrame(pd.DataFrame({"question_id": range(200), "embedding": list(q)}),
                                  "question_id long, embedding array<float>")
    index = build_cell_index(vectors, dim=dim)
    probed = pd.concat(_prober(index, 500)([pd.DataFrame({"qkey": range(200), "embedding": list(q)})]))
    assert 500 <= index.sizes[probed.cell].sum() / 200 <= 800
    got = as_dict(search(asked, index, method="approximate"))
    sims = (q / np.linalg.norm(q, axis=1, keepdims=True)) @ (x / np.linalg.norm(x, axis=1, keepdims=True)).T
    best = np.argsort(-sims, axis=1)[:, :3]
    found = [len({f"d{i:05}" for i in best[j]} & {h[0] for h in got[j]}) for j in range(200)]
    assert np.mean(found) / 3 >= 0.9


def test_a_block_is_scored_without_a_matrix_of_all_its_pairs():
    # Generated vectors: 5,000 questions and 6,000 entries, whose cosines would take 240 MB.
    rng = np.random.default_rng(5)
    q, e = rng.normal(size=(5_000, 8)).astype("f4"), rng.normal(size=(6_000, 8)).astype("f4")
    questions = pa.table({"qkey": np.arange(5_000), "embedding": list(q)})
    entries = pa.table({"entry_id": np.arange(6_000), "embedding": list(e)})
    tracemalloc.start()
    got = _scorer(3, 8)(questions, entries).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    q, e = (x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True) for x in (q, e))
    want = np.argsort(-(q @ e.T), axis=1)[:, :3]
    assert (got.entry_id.to_numpy().reshape(-1, 3) == want).all()


def test_vectors_reach_python_in_small_frames(spark):
    def sizes(frames):
        for frame in frames:
            yield pd.DataFrame({"n": [len(frame)]})

    rows = [r.n for r in _map_slices(spark.range(5_000).coalesce(1), sizes, "n long").collect()]
    assert sum(rows) == 5_000 and max(rows) <= 1024


def test_entries_are_read_past_the_questions_and_not_held():
    # Generated vectors: 2 groups of 50 questions and 40,000 entries, 5 MB of entries in all.
    rng = np.random.default_rng(8)
    dim, n, taken, asked, read = 16, 2_000, [], [], []

    def batch(group, is_entry, ids):
        x = rng.normal(size=(len(ids), dim)).astype("f4")
        (read if is_entry else asked).append((group, x))
        return pa.record_batch({"group": np.full(len(ids), group, np.int32),
                                "is_entry": np.full(len(ids), is_entry), "id": ids,
                                "embedding": pa.array(list(x), pa.list_(pa.float32()))})

    def batches():
        before = pa.total_allocated_bytes()
        for group in range(2):
            yield batch(group, False, np.arange(50) + 50 * group)
            for at in range(0, 20_000, n):
                taken.append(pa.total_allocated_bytes() - before)
                yield batch(group, True, np.arange(at, at + n))

    got = pa.Table.from_batches(_group_scorer(3, dim)(batches())).to_pandas()
    assert max(taken) < 4 * n * dim * 4
    for group in range(2):
        q, e = (np.concatenate([x for g, x in side if g == group]).astype("f8") for side in (asked, read))
        sims = q @ e.T / (np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(e, axis=1))
        own = got[got.qkey // 50 == group]
        assert (own.entry_id.to_numpy().reshape(-1, 3) == np.argsort(-sims, axis=1)[:, :3]).all()


@pytest.mark.parametrize("tasks, blocks", [(8, 2), (200, 8)])
def test_vectors_sent_for_exact_search(tasks, blocks):
    entries, questions = 360_000, 120_000
    [(_, _, e_blocks, q_blocks)] = _blocks([entries], [questions], tasks, ENTRY_BLOCK, QUESTION_BLOCK)
    assert entries * q_blocks + questions * e_blocks <= 2 * entries * q_blocks
    assert q_blocks == blocks and e_blocks * q_blocks >= min(tasks, 64)


def test_vectors_sent_grow_with_the_rows():
    sent = []
    for times in (1, 10, 60):
        entries, questions = 6_200 * times, 2_000 * times
        [(_, _, e_blocks, q_blocks)] = _blocks([entries], [questions], 12, ENTRY_BLOCK, QUESTION_BLOCK)
        sent.append((entries * q_blocks + questions * e_blocks) / times)
    assert sent == [sent[0]] * 3


def test_more_shuffle_partitions_send_no_more_vectors(spark, monkeypatch):
    cut, tasks = retrieval._blocks, []
    monkeypatch.setattr(retrieval, "_blocks", lambda *args: tasks.append(args[2]) or cut(*args))
    vectors = spark.createDataFrame([("d", "", [1.0, 2.0])], "document_id string, chunk string, embedding array<float>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (4, 100):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            exact_search(vectors.selectExpr("1L question_id", "embedding"), vectors, dim=2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tasks == [4, 4]


def test_exact_search_needs_no_cells(spark):
    rows = [(f"d{i}", "", [float(i), 1.0]) for i in range(50)]
    vectors = spark.createDataFrame(rows, "document_id string, chunk string, embedding array<float>")
    index = build_cell_index(vectors, dim=2, cell_size=None)
    assert index.sizes.tolist() == [50] and index.radii.tolist() == [np.pi]
    assert "MapInArrow" not in index.entries._jdf.queryExecution().toString()
