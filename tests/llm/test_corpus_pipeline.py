from __future__ import annotations

from collections import Counter

import corpus_pipeline

from .conftest import made_up_text


def test_stages_judge_rows_not_ids(spark):
    # Made-up texts: ids that are missing, repeated with the same text and shared by two texts.
    usual = [(i, made_up_text(i, 60 + i), "xx", "s") for i in range(80)]
    junk = made_up_text(500, 100).replace(" ", "### ")
    odd = [(None, made_up_text(501, 90), "xx", "s"), usual[3], (5, junk, "xx", "s"),
           (None, usual[7][1], "xx", "s")]
    docs = spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string")
    clean = corpus_pipeline.keep_usual_texts(spark, docs, "")
    assert clean.columns == docs.columns
    assert Counter(map(tuple, clean.collect())) == Counter(usual + odd) - Counter([odd[2]])
    single = corpus_pipeline.keep_one_of_copies(spark, clean, "")
    assert Counter(map(tuple, single.collect())) == Counter(usual + odd[:1])


def test_whole_run_packs_what_is_kept(spark, odd_docs, no_docs, tmp_path):
    # Made-up texts among odd rows: null, empty and very long texts, copies and a repeated row.
    usual = spark.createDataFrame([(100 + i, made_up_text(100 + i, 60 + i), "xx", "s", 0, "u") for i in range(60)],
                                  odd_docs.schema)
    odd_docs.unionByName(usual).write.parquet(f"{tmp_path}/some/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    packed = {r.doc_id for r in pieces}
    assert {100 + i for i in range(60)} <= packed
    assert not packed & {2, 3, 4, 5, 6}  # copies, and texts without a letter
    assert len({(r.doc_id, r.piece) for r in pieces}) == len(pieces)
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_stored_rows_keep_their_keys(spark, odd_docs, tmp_path, monkeypatch):
    corpus_pipeline.keep_known_languages(spark, odd_docs, "").write.parquet(f"{tmp_path}/known")
    known = spark.read.parquet(f"{tmp_path}/known")
    assert known.drop("_row_key").columns == odd_docs.columns
    assert known.select("_row_key").distinct().count() == known.count() > 0
    monkeypatch.setattr(corpus_pipeline, "new_work_dir", None)  # no second copy of the rows is written
    for stage in (corpus_pipeline.keep_usual_texts, corpus_pipeline.keep_one_of_copies):
        assert stage(spark, known, "").columns == known.columns
