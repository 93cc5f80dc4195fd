from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetsurge.llm import (byte_tokens, components, language, near_duplicates, ngram_scores, packing,
                            quality_model, quality_rules, sharding)
from fleetsurge.llm.words import word_hashes, words_of

from .conftest import made_up_text


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs):
    base = made_up_text(9, 120).split()
    edited = [(100 + k, " ".join(base[:k * 3] + ["new"] + base[k * 3 + 1:])) for k in range(30)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(edited, "doc_id long, text string"))
    rows = docs.collect()
    sets = []
    for row in rows:
        w = words(row.text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = {r.doc_id: r.doc_id for r in rows}
    for (a, s), (b, t) in itertools.combinations(zip(rows, sets), 2):
        if s and t and 100 * len(s & t) >= 75 * len(s | t):
            old, new = sorted((group[a.doc_id], group[b.doc_id]), reverse=True)
            group = {k: new if v == old else v for k, v in group.items()}
    found = near_duplicates.near_duplicates(docs, region=8).collect()  # small, so that regions are cut
    assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter(
        (r.doc_id, len(s)) for r, s in zip(rows, sets))
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_near_copies_among_many_texts_of_one_template(spark):
    # Made-up texts: 170 words of a template and 30 own ones; 40 have a copy that shares 4 of these.
    template = [f"t{k}" for k in range(170)]
    text = lambda i, tail: " ".join(template + [f"w{i}x{k}" for k in range(4)] + [
        f"{tail}{i}x{k}" for k in range(26)])
    rows = [(i, text(i, "a")) for i in range(600)] + [(1000 + i, text(i, "b")) for i in range(40)]
    found = near_duplicates.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), region=4).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}


def test_links_that_need_no_pass_get_none(spark, monkeypatch):
    monkeypatch.setattr(components, "_hang_larger", None)  # a pass would fail
    links = spark.createDataFrame([(1, 2), (3, 1), (7, 8), (8, 8), (None, 1)], "a long, b long")
    found = components.connected_components(links).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)]


def test_one_worker_picks_documents_and_makes_their_shingles(spark, odd_docs, capsys):
    texts = odd_docs.selectExpr("doc_id id", "text")
    shingles = near_duplicates._shingles_of(texts, texts.where("id = 9"))
    shingles.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    w = words(made_up_text(2, 30_000))
    assert [(r.id, len(r.shingles) // 8) for r in shingles.collect()] == [
        (9, len({tuple(w[i:i + 5]) for i in range(len(w) - 4)}))]


def test_shards_are_even_and_few_rows_move(spark, odd_docs, no_docs):
    docs = spark.range(4000).selectExpr("id doc_id", "'made up' text")
    for slack in (0.0, 0.25):
        few, more = (sharding.assign_shards(docs, n, slack).toPandas() for n in (8, 9))
        sizes = few.groupby("shard").size()
        assert len(few) == 4000 and sizes.max() <= math.ceil(500 * (1 + slack))
        assert slack or sizes.min() == 500
        for _, part in few.groupby("shard"):
            assert sorted(part.slot) == list(range(len(part)))
        moved = few.merge(more, on="doc_id")
        assert (moved.shard_x != moved.shard_y).mean() < 0.4
    rows = sharding.assign_shards(odd_docs, 3).toPandas()
    assert sorted(rows.groupby("shard").size()) == [4, 4, 5]
    assert set(rows[rows.doc_id == 4]["size"]) == {8}
    assert sharding.assign_shards(no_docs, 3).count() == 0


def test_quality_rules_count_and_reject(spark, odd_docs, no_docs):
    junk = [(1000 + i, made_up_text(i, 100).replace(" ", "### "), "xx", "s") for i in range(5)]
    clean = [(2000 + i, made_up_text(50 + i, 60 + i), "xx", "s") for i in range(80)]
    made = spark.createDataFrame(junk + clean, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(made).collect()}
    assert not any(kept[j[0]] for j in junk) and all(kept[c[0]] for c in clean)
    found = {r.doc_id: r for r in quality_rules.judge(odd_docs).collect()}
    for row in odd_docs.collect():
        text, own = row.text or "", found[row.doc_id]
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(w, w[1:], w[2:]))
        count = Counter(runs)
        repeated = {i + j for i, run in enumerate(runs) if count[run] > 1 for j in range(3)}
        assert (own.n_words, own.word_chars, own.n_repeat_words) == (
            len(w), sum(map(len, w)), len(repeated))
        assert own.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert quality_rules.judge(no_docs).count() == 0


def test_common_junk_of_a_source_is_rejected(spark):
    # Made-up texts: two of five documents of the source have a symbol after every word.
    rows = [(i, made_up_text(i, 60 + i % 90).replace(" ", "# " if i % 5 < 2 else " "), "xx", "s")
            for i in range(1000)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert all(r.kept == (r.doc_id % 5 >= 2) for r in quality_rules.judge(made).collect())


def test_quality_model_learns(spark, odd_docs, no_docs):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 12))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    trees = quality_model.Trees.fit(x[:1500], y[:1500])
    assert ((trees.predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9
    labels = odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    scored = quality_model.score(odd_docs, quality_model.train(odd_docs, labels)).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality_model.score(no_docs, quality_model.train(no_docs, labels)).count() == 0


def test_languages(spark, odd_docs, no_docs):
    pieces = language.read_pieces()
    models = language.PieceModels(["a", "b"], ["▁", "x", "y", "xy"], np.array(
        [[.4, .1], [.3, .1], [.2, .3], [.1, .5]]))
    # "▁xy" is ▁ x y or ▁ xy; every single letter has a little more for strangers.
    strange = 1e-7
    for k, (u, x, y, xy) in enumerate([(.4, .3, .2, .1), (.1, .1, .3, .5)]):
        whole = (u + strange) * ((x + strange) * (y + strange) + xy)
        assert models.log_chances(["xy"])[0, k] == pytest.approx(math.log(whole))
    assert np.isfinite(models.log_chances(["xy" * 20_000])).all()
    found = {r.doc_id: r for r in language.identify(odd_docs, language.train(odd_docs, pieces)).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (4, 5, 6))
    assert all(0 <= r.score <= 1 for r in found.values())
    unknown = language.identify(odd_docs, language.train(no_docs, pieces))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_ngram_scores_match_plain_counts(odd_docs, no_docs):
    rows = odd_docs.collect()
    tokens = [words(r.text) + [None] for r in rows]
    count = Counter(itertools.chain(*tokens[:8]))
    total, distinct = sum(count.values()), len(count)
    found = ngram_scores.score(odd_docs, odd_docs.where("doc_id <= 8"))
    want = Counter((r.doc_id, len(t), sum(count[w] > 0 for w in t), total, round(sum(
        math.log10((count[w] + 1) / (total + distinct + 1)) for w in t), 4)) for r, t in zip(rows, tokens))
    got = found.collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert {r.n_known for r in ngram_scores.score(odd_docs, no_docs).collect()} == {0}
    assert ngram_scores.score(no_docs, odd_docs).count() == 0


def test_ngram_scores_know_the_pairs_of_all_words(spark):
    # Made-up texts of 20,000 words that are all equally rare.
    names = [f"w{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(0, " ".join(names)), (1, " ".join(names[::-1]))],
                                 "doc_id long, text string")
    learned = docs.where("doc_id = 0")
    size = 2 * 20_001 + 1
    own, trust = 2 / size, 200
    seen = math.log10(own) + 20_000 * math.log10((1 + trust * own) / (1 + trust))
    for limits in ({}, {"room": 9_000}, {"frequent_words": 0, "room": 9_000}):
        found = {r.doc_id: r.score for r in ngram_scores.score(docs, learned, **limits).collect()}
        assert found[0] == pytest.approx(seen, rel=1e-6)
        assert found[1] < 1.3 * seen


def test_byte_tokens_round_trip(odd_docs, no_docs):
    ranks = byte_tokens.read_ranks()
    coded = byte_tokens.decode(byte_tokens.encode(odd_docs, ranks), ranks)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    plain = byte_tokens.Encoder(ranks).plain
    for row in coded.collect():
        assert bytes(row.decoded).decode("utf-8") == texts[row.doc_id]
        assert row.ids == plain.encode_ordinary(texts[row.doc_id])
    assert byte_tokens.encode(no_docs, ranks).count() == 0


def test_packing_holds_every_token_once(odd_docs, no_docs):
    tokenizer = packing.read_tokenizer()
    plain = Tokenizer.from_str(tokenizer.decode("utf-8"))
    plain.encode_special_tokens = True
    packed = packing.packed_pieces(odd_docs, length=256).toPandas()
    for doc_id, text in {r.doc_id: r.text or "" for r in odd_docs.collect()}.items():
        ids = np.array(plain.encode(text, add_special_tokens=False).ids + [0], "<u4")
        own = packed[packed.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert list(own.ids_crc32) == [zlib.crc32(ids[s:s + 256].tobytes()) for s in range(0, len(ids), 256)]
        assert list(own.start) == list(range(0, len(ids), 256))
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 256
    assert packing.packed_pieces(no_docs).count() == 0


def test_word_encoder_equals_the_tokenizer_on_odd_letters():
    encoder = packing.WordEncoder(packing.read_tokenizer())
    for text in ("ΌΣΟΣ. İ. İx", "İ. É. E\u0301. ß ẞ ŉ. x². ١٢.", "H\u0331 ẖ \u0958. ǅ ĳ. Å",
                 "it's IT'S. a\x1cb </w> w</w>. <|endoftext|>", "Über. ÜBER über?! été,"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(
            text, add_special_tokens=False).ids + [0], text


def test_best_fit_closes_the_fullest():
    packer = packing.BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 3, 5, 4, 2)] == [
        (0, 0), (1, 0), (1, 7), (2, 0), (0, 6), (2, 5)]
    packer = packing.BestFit(10, 2)
    # The third bin closes the second, the fullest; 4 still fits into the first.
    assert [packer.place(n) for n in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]


def test_texts_hashed_together_keep_their_words():
    # Made-up texts: null, empty, only white space, and longer than what is hashed at once.
    texts = ["One two", None, "", " \n", "two", "é x", made_up_text(1, 9000), "x" * 5000, " y ", None]
    found, counts = words_of(texts)
    each = [word_hashes(text) for text in texts]
    assert counts.tolist() == [len(x) for x in each]
    assert found.tolist() == [x for words in each for x in words.tolist()]
    assert [len(x) for x in words_of([])] == [0, 0]


def test_later_parts_of_the_filter_give_only_their_terms():
    table = np.zeros((256, 2 ** 18), np.uint8)
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first, second = (ngram_scores.Model(table, part, 2, 10).score(["a b", None], words, counts) for part in (0, 1))
    assert list(second) == ["score"] and set(first) > {"score", "n_tokens", "rare"}
