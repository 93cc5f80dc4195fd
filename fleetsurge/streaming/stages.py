"""Continuous stages over the ride-event stream and the knowledge base.

Each stage is one checkpointed streaming query; stages are linked by the
tables they write, so each can be restarted on its own. Stateless and
windowed stages use the file sink, which commits each micro-batch exactly
once through its metadata log. Stages that call models or join with batch
tables use ``foreachBatch`` with an idempotent per-batch write.

Watermark: the event-time watermark runs 5 seconds behind the largest event
time of all valid events, of any type. Spark pushes plain filters below the
watermark operator, so filtering dropoffs before grouping would let only
dropoffs advance the watermark; the windowed stage therefore aggregates all
valid events with conditional aggregates and drops windows without a dropoff
afterwards.
"""

from __future__ import annotations

import logging

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arith import truncated_div
from ..operators.anomaly import z_value
from ..schemas import EVENT_FIELDS, WINDOWED_COLUMNS
from ..sources.events import first_missing
from ..sources.jsonl import parse_event_lines
from . import detector as detector_module
from .detector import SURGE_SCHEMA, SurgeDetector
from .replay import batch_sink

WATERMARK = "5 seconds"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"

log = logging.getLogger(__name__)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state with several variables needs the RocksDB state store.

    The provider is recorded in a query's checkpoint when it starts, so it is
    switched on the session before starting when another provider is set.
    """
    if spark.conf.get(PROVIDER, None) != ROCKSDB:
        log.warning("switching %s to RocksDB for the stateful surge detector", PROVIDER)
        spark.conf.set(PROVIDER, ROCKSDB)


def ingest_events(events: DataFrame) -> DataFrame:
    """Valid events (``outcome = 'events'``) and the rest with ``error`` (quarantine)."""
    checked = events.withWatermark("event_ts", WATERMARK).withColumn("error", first_missing())
    return checked.select(*EVENT_FIELDS, "published_at", "error",
                          F.when(F.col("error").isNull(), F.lit("events"))
                          .otherwise(F.lit("quarantine")).alias("outcome"))


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``outcome``: loaded rows and quarantined lines with their reason."""
    parsed = parse_event_lines(lines)
    return parsed.withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("events"))
                             .otherwise(F.lit("quarantine")))


def windowed_dropoffs(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Closed dropoff windows of a stream, each emitted once in append mode."""
    valid = events.where(F.col("error").isNull()) if "error" in events.columns else events
    for c in EVENT_FIELDS:
        valid = valid.where(F.col(c).isNotNull())
    is_drop = F.col("event_type") == "dropoff"
    marked = valid.withWatermark("event_ts", WATERMARK)
    grouped = marked.groupBy(F.window("event_ts", size).alias("window"), "zone").agg(
        F.count_if(is_drop).alias("dropoff_count"),
        F.sum(F.when(is_drop, F.col("battery_level").cast("long"))).alias("_battery"),
        F.count(F.when(is_drop, F.col("battery_level"))).alias("_batteries"),
        F.size(F.collect_set(F.when(is_drop, F.col("vehicle_id")))).cast("long")
        .alias("unique_vehicles"))
    return grouped.where(F.col("dropoff_count") > 0).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.window_time("window").alias("window_time"),
        "zone", "dropoff_count",
        F.when(F.col("_batteries") > 0, truncated_div(F.col("_battery"), F.col("_batteries"))
               .cast("int")).alias("avg_battery_level"),
        "unique_vehicles").select(*WINDOWED_COLUMNS)


def detect_surges(windows: DataFrame, confidence: float = 99.9, min_training: int = 286,
                  max_training: int = 7000) -> DataFrame:
    """Surges of a stream of closed windows, scored with per-zone keyed state.

    The processor's module is serialised by value, so the Python process
    that Spark starts to plan the stateful operator needs no installed copy
    of this package.
    """
    cloudpickle.register_pickle_by_value(detector_module)
    use_rocksdb_state(windows.sparkSession)
    return (windows.select("zone", "window_time", "dropoff_count", "avg_battery_level",
                           "unique_vehicles")
            .groupBy("zone")
            .transformWithStateInPandas(
                SurgeDetector(z_value(confidence), min_training, max_training),
                outputStructType=SURGE_SCHEMA, outputMode="Append", timeMode="None"))


def start_file_sink(df: DataFrame, target: str, checkpoint: str,
                    partition_by: list[str] | None = None, available_now: bool = True):
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_batch_sink(df: DataFrame, target: str, checkpoint: str, transform,
                     partition_by: list[str] | None = None, available_now: bool = True):
    writer = (df.writeStream.foreachBatch(batch_sink(target, transform, partition_by))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_table(spark: SparkSession, path: str, schema, per_batch: int | None = None):
    """A stream over a table that another stage appends to."""
    reader = spark.readStream.schema(schema)
    if per_batch:
        reader = reader.option("maxFilesPerTrigger", per_batch)
    return reader.parquet(path)
