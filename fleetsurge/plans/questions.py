"""Jobs that turn detected surges into text: percentages, the detailed
question for the explainer and the short search text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import retrieval_text as retrieval_text_of
from ..functions.text import surge_percent as surge_percent_of
from ..functions.text import surge_percent_int, surge_question
from .surges import zone_surges


def with_percent(surges: DataFrame) -> DataFrame:
    d, e = F.col("dropoff_count"), F.col("expected_dropoffs")
    return (surges
            .withColumn("surge_percent", surge_percent_of(d, e))
            .withColumn("surge_percent_int", surge_percent_int(d, e)))


def with_question(surges: DataFrame) -> DataFrame:
    return with_percent(surges).withColumn("question", surge_question(
        F.col("zone"), F.col("window_time"), F.col("expected_dropoffs"),
        F.col("dropoff_count"), F.col("surge_percent"), F.col("avg_battery_level")))


def with_search_text(surges: DataFrame) -> DataFrame:
    return surges.withColumn("search_text",
                             retrieval_text_of(F.col("zone"), F.col("window_time")))


def surge_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surge as percent above expected, in true and integer-division form."""
    return with_percent(zone_surges(spark, data_dir)).select(
        "zone", "window_time", "dropoff_count", "expected_dropoffs",
        "surge_percent", "surge_percent_int")


def surge_question_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detailed question for each surge."""
    return with_question(zone_surges(spark, data_dir)).select("zone", "window_time", "question")


def retrieval_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short search text for each surge."""
    return with_search_text(zone_surges(spark, data_dir)).select(
        "zone", "window_time", "search_text")
