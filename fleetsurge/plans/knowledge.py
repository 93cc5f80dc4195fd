"""Jobs over the knowledge base: prepare Markdown files, extract the event
times they state, embed them and rebuild the vector table."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.ranges import time_ranges
from ..functions.timefns import utc_date
from ..operators.embed import DEFAULT_DIM, WRONG_DIMENSION, embed, has_letter_or_digit
from ..session import new_work_dir
from ..sources.markdown import file_stem
from ..sources.markdown import prepare_documents as prepare
from ..sources.run_table import RunTable
from ..sources.tables import read_table
from .questions import with_search_text
from .surges import zone_surges

log = logging.getLogger(__name__)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(read_table(spark, data_dir, "kb_documents"))


def prepare_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Markdown file: ``file_name``, ``document_id``, ``title``, ``chunk``."""
    return prepared(spark, data_dir)


def ranges_of(docs: DataFrame, text: str = "chunk", keys=("file_name",)) -> DataFrame:
    """One row per stated clock-time range, numbered left to right from 1."""
    exploded = docs.select(*keys, F.posexplode(time_ranges(F.col(text))).alias("pos", "r"))
    return exploded.select(
        *keys, (F.col("pos") + 1).cast("int").alias("range_no"),
        F.col("r.start_minute").cast("int").alias("start_minute"),
        F.col("r.end_minute").cast("int").alias("end_minute"),
        F.col("r.crosses_midnight").alias("crosses_midnight"))


def document_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clock-time ranges each prepared document states for its events."""
    return ranges_of(prepared(spark, data_dir))


def embedded_documents(docs: DataFrame, model_factory=None, dim: int = DEFAULT_DIM) -> DataFrame:
    return embed(docs, "chunk", model_factory=model_factory, dim=dim)


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared chunk embedded by the default embedder; failures carry an error."""
    return embedded_documents(prepared(spark, data_dir)).select(
        "file_name", "document_id", "embedding", "error")


def vector_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files read, embedded and skipped by a rebuild, and distinct ids loaded."""
    docs = prepared(spark, data_dir)
    ok = has_letter_or_digit(F.col("chunk"))
    return docs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ok).alias("loaded"),
        F.count_if(~ok).alias("failed"),
        F.count_distinct(F.when(ok, F.col("document_id"))).alias("distinct_ids"))


def rebuild_index(docs: DataFrame, target: str, model_factory=None,
                  dim: int = DEFAULT_DIM) -> tuple[DataFrame, dict]:
    """Embed every prepared document, then replace the vector table at ``target``.

    Each rebuild adds a version of its own, and readers see the last complete
    one, so a failure at any step leaves the old version readable. Files that
    fail, or whose vector has the wrong length, are left out and counted. If
    none of them can be embedded, an old version stays. Returns the table and
    the counts ``total``, ``loaded`` and ``failed``.
    """
    spark = docs.sparkSession
    staging = new_work_dir(spark, "vector_staging")
    counts = Observation("rebuild")
    embedded = embedded_documents(docs, model_factory, dim).observe(
        counts,
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("error").isNull()).alias("loaded"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.count_if(F.col("error").startswith(WRONG_DIMENSION)).alias("wrong_dimension"))
    embedded.select("document_id", "chunk", "embedding", "error").write.parquet(staging)
    stats = counts.get
    log.info("vector index rebuild: %s", stats)
    versions = vector_table(spark, target)
    if stats["loaded"] or not versions.runs():
        loaded = spark.read.parquet(staging).where(F.col("error").isNull())
        versions.add(uuid.uuid4().hex, lambda _: loaded.select("document_id", "chunk", "embedding"))
    else:
        log.error("no document could be embedded; the vector table keeps its last version")
    return versions.read_latest(), stats


def vector_table(spark: SparkSession, target: str) -> RunTable:
    """The versions of the vector table at ``target``; ``read_latest`` gives the current one."""
    return RunTable(spark, target, "document_id string, chunk string, embedding array<float>")


def rebuild_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vector table rebuilt from the Markdown knowledge base."""
    table, _ = rebuild_index(prepared(spark, data_dir),
                             new_work_dir(spark, "kb_index") + "/table")
    return table


def file_log(spark: SparkSession, target: str) -> RunTable:
    """Every version of every file that runs of :func:`refresh_index` embedded, or failed to."""
    return RunTable(spark, target, "run_date date, document_id string, file_name string, chunk string, "
                                   "modified_at timestamp, embedding array<float>, error string")


def refresh_index(files: DataFrame, target: str, model_factory=None, dim: int = DEFAULT_DIM) -> DataFrame:
    """Embed the files of each day that the vector table at ``target`` lacks, and return the table.

    Days are those of ``modified_at``, in UTC; those of a backlog are embedded
    together. A day that the table has is never embedded again. New rows are
    only added, and readers take the newest entry of each ``document_id``, so a
    run's cost follows the changed files and a run that breaks off changes nothing.
    """
    spark = files.sparkSession
    table = file_log(spark, target)
    dated = files.withColumn("run_date", utc_date(F.col("modified_at")))

    def lacking(earlier: DataFrame) -> DataFrame:
        days = F.broadcast(earlier.select("run_date").distinct())  # one row per day
        return dated.join(days, "run_date", "left_anti")

    def embedded(earlier: DataFrame) -> DataFrame:
        docs = prepare(lacking(earlier), keep=["modified_at", "run_date"])
        return embedded_documents(docs, model_factory, dim).select(earlier.columns)

    if not lacking(table.read()).isEmpty():
        run = uuid.uuid4().hex
        table.add(run, embedded)
        for row in refresh_report(table.read(run)).orderBy("run_date").collect():
            log.info("vector index, files of %s: %d embedded, %d failed", *row)
    return newest_entries(table.read())


def refresh_report(entries: DataFrame) -> DataFrame:
    """Files embedded and failed per day's run."""
    return entries.groupBy("run_date").agg(F.count_if(F.col("error").isNull()).alias("embedded"),
                                           F.count_if(F.col("error").isNotNull()).alias("failed"))


def newest_entries(entries: DataFrame) -> DataFrame:
    """One row per ``document_id``: the embedded file modified last, at equal times the last by name."""
    newest = F.max(F.struct("modified_at", "file_name", "chunk", "embedding")).alias("newest")
    return entries.where(F.col("error").isNull()).groupBy("document_id").agg(newest).select(
        "document_id", *[f"newest.{c}" for c in ("file_name", "chunk", "modified_at", "embedding")])


def refresh_vector_index(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The vector table after a run for every day on which files changed.

    Name the ``target`` to go on with a table from run to run.
    """
    return refresh_index(read_table(spark, data_dir, "kb_documents"),
                         target or new_work_dir(spark, "vector_log"))


def raw_documents_index(files: DataFrame, model_factory=None, dim: int = DEFAULT_DIM) -> DataFrame:
    """The unparsed load path: id = file stem, chunk = whole content."""
    docs = files.select(file_stem(F.col("file_name")).alias("document_id"),
                        F.col("content").alias("chunk"))
    return embed(docs, "chunk", model_factory=model_factory, dim=dim)


def surge_search_texts(spark: SparkSession, data_dir: str, model_factory=None,
                       dim: int = DEFAULT_DIM) -> DataFrame:
    surges = with_search_text(zone_surges(spark, data_dir))
    return embed(surges, "search_text", model_factory=model_factory, dim=dim)


def embed_surge_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surge's search text embedded with the document embedder."""
    return surge_search_texts(spark, data_dir).select(
        "zone", "window_time", "search_text", "embedding", "error")
