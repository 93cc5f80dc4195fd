"""Jobs that search the knowledge-base vector table for embedded surge questions,
and build what an explainer reads from the hits."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranges import covers, time_ranges
from ..functions.timefns import minute_of_day
from ..operators.retrieval import (DEFAULT_DIM, LISTED_CELLS, CellIndex, build_cell_index,
                                   exact_search, search, validate_vectors)
from ..session import new_work_dir
from ..sources.tables import read_table

PROMPT_INSTRUCTION = ("Explain the scooter dropoff surge using only documents whose event times "
                      "overlap it, in one or two sentences.")
PROMPT_CLOSING = "Answer with the reason only."


def validate_vector_index(spark: SparkSession, data_dir: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Every vector row with its element count and problem (NULL when searchable)."""
    return validate_vectors(read_table(spark, data_dir, "kb_vectors"), dim)


def kb_index(spark: SparkSession, data_dir: str) -> CellIndex:
    return build_cell_index(read_table(spark, data_dir, "kb_vectors"))


def ivf_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index entry with its similarity cell and the cell's centroid."""
    index = build_cell_index(read_table(spark, data_dir, "kb_vectors"), cells=LISTED_CELLS,
                             settled=True)
    return index.entries.join(index.cells.select("cell", "centroid"), "cell").select(
        "document_id", "chunk", "cell", "centroid")


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct surge questions (rows equal in ``question_id`` are copies)."""
    return read_table(spark, data_dir, "surge_questions").dropDuplicates(["question_id"])


def exact_top3_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most similar index entries for each question, exactly."""
    return exact_search(questions(spark, data_dir), read_table(spark, data_dir, "kb_vectors"))


def approximate_top3_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest entries for each question within a 500-candidate budget."""
    return search(questions(spark, data_dir), kb_index(spark, data_dir),
                  method="approximate", num_candidates=500)


def flatten(hits: DataFrame, key: str = "question_id", k: int = 3,
            column: str = "search_results") -> DataFrame:
    """Numbered ``top_document_i``, ``top_chunk_i``, ``top_score_i`` columns (1-based)."""
    cols = [key]
    for i in range(1, k + 1):
        hit = F.try_element_at(F.col(column), F.lit(i))
        cols += [hit["document_id"].alias(f"top_document_{i}"),
                 hit["chunk"].alias(f"top_chunk_{i}"),
                 hit["score"].alias(f"top_score_{i}")]
    return hits.select(*cols)


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hits of each question flattened into numbered columns."""
    return flatten(exact_top3_search(spark, data_dir))


def grounded_prompt(question, hits) -> F.Column:
    """Instruction, question, then score, source and text of each hit."""
    rendered = F.transform(hits, lambda h, i: F.concat(
        F.lit("["), (i + 1).cast("string"), F.lit("] "), h["document_id"],
        F.lit(" (score "), F.format_string("%.4f", F.round(h["score"], 4)), F.lit(")\n"),
        h["chunk"], F.lit("\n\n")))
    return F.concat(F.lit(PROMPT_INSTRUCTION + "\n\nQUESTION: "), question,
                    F.lit("\n\nDOCUMENTS:\n"), F.array_join(rendered, ""), F.lit(PROMPT_CLOSING))


def grounded_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grounded prompt of each question with a question text."""
    asked = questions(spark, data_dir).where(F.col("question").isNotNull())
    hits = exact_top3_search(spark, data_dir)
    return asked.join(hits, "question_id").select(
        "question_id", grounded_prompt(F.col("question"), F.col("search_results")).alias("prompt"))


def covering_hits(hits: DataFrame, when: str = "window_time", key: str = "question_id") -> DataFrame:
    """Hits whose chunk states a time range covering the clock time of ``when``."""
    m = minute_of_day(F.col(when))
    ranked = hits.select(key, when, F.posexplode("search_results").alias("pos", "hit"))
    return (ranked
            .where(F.exists(time_ranges(F.col("hit.chunk")), lambda r: covers(r, m)))
            .select(key, (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("hit.document_id").alias("document_id")))


def active_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieved documents whose stated event times cover the surge's time."""
    asked = questions(spark, data_dir).select("question_id", "window_time")
    hits = exact_top3_search(spark, data_dir).join(asked, "question_id")
    return covering_hits(hits)


def search_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall@3 and wall time of approximate against exact search.

    One row: questions with valid vectors, mean recall (an approximate hit tied
    in score with an exact hit counts as found), and the seconds each search
    took over the same index.
    """
    index = kb_index(spark, data_dir)
    asked = questions(spark, data_dir)
    work = new_work_dir(spark, "recall")
    timings = {}
    for method in ("exact", "approximate"):
        start = time.perf_counter()
        result = search(asked, index, method=method)
        result.write.mode("overwrite").parquet(f"{work}/{method}")
        timings[method] = time.perf_counter() - start
    exact = spark.read.parquet(f"{work}/exact")
    approx = spark.read.parquet(f"{work}/approximate")
    pairs = (exact.where(F.size("search_results") > 0)
             .join(approx.withColumnRenamed("search_results", "approx"), "question_id"))
    found = F.size(F.filter("approx", lambda a: F.exists(
        "search_results", lambda e: (e["document_id"] == a["document_id"])
        | (F.abs(e["score"] - a["score"]) <= F.lit(1e-12)))))
    recall = F.least(found, F.size("search_results")) / F.size("search_results")
    return pairs.agg(
        F.count(F.lit(1)).alias("questions"),
        F.avg(recall).alias("mean_recall_at_3"),
        F.lit(timings["exact"]).alias("exact_seconds"),
        F.lit(timings["approximate"]).alias("approximate_seconds"))


def event_driven(hits: Column, when: Column) -> Column:
    """True when a retrieved chunk states an event time range covering ``when``.

    The default ``event_driven`` input of the dispatch policy when hits are at
    hand: a surge during a stated event gets a swap crew and no move tasks.
    """
    minute = minute_of_day(when)
    return F.exists(hits, lambda h: F.exists(time_ranges(h["chunk"]),
                                             lambda r: covers(r, minute)))
