"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept. Stages hand over
Parquet tables under the shared checkpoint folder, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetsurge.llm import language, near_duplicates, packing, quality_rules
from fleetsurge.session import new_work_dir
from fleetsurge.sources.tables import read_table

_KEY = "_row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the models know; ``lang`` of the table teaches them.

    Each row gets a key of its own, which later stages tell rows apart by.
    """
    models = language.train(docs, language.read_pieces())
    # The whole row travels as its own id, so that nothing has to be joined.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)
    return language.identify(rows, models, id_col="row").where(known).select(
        "doc_id.*", F.monotonically_increasing_id().alias(_KEY))


def keep_usual_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose statistics are like those of their language and source."""
    rows = _keyed(spark, docs)
    return _only(rows, quality_rules.judge(rows, id_col=_KEY).where("kept")).select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    rows = _keyed(spark, docs)
    groups = near_duplicates.near_duplicates(rows, id_col=_KEY).select(
        F.col("doc_id").alias(_KEY), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", _KEY))
    chosen = rows.select(_KEY, "doc_id").join(groups, _KEY).groupBy("component_id").agg(
        first.alias("first"))
    return _only(rows, chosen.select(F.col(f"first.{_KEY}").alias("doc_id"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all remaining documents and their places in training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_usual_texts),
    ("near duplicates", keep_one_of_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row, as ids may be missing or repeated.

    Rows that were stored with their keys are taken as they are. Others are
    written here, so that all who read them see the same keys.
    """
    if _KEY in docs.columns:
        return docs
    path = new_work_dir(spark, "keyed")
    docs.withColumn(_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _only(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The keyed rows whose key was found."""
    return rows.join(found.select(F.col("doc_id").alias(_KEY)), _KEY, "left_semi")
