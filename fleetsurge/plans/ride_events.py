"""Event-level jobs over ride events: validation, window numbering, day parts,
incident summaries and zone-list checks."""

from __future__ import annotations

import logging

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import day_part, utc_hour
from ..operators.windows import window_index as window_index_of
from ..operators.windows import window_start_of
from ..schemas import EVENT_FIELDS
from ..session import new_work_dir
from ..sources.events import first_missing, valid_events
from ..sources.tables import read_table

log = logging.getLogger(__name__)

WINDOW_ORIGIN = dt.datetime(2026, 9, 7, tzinfo=dt.timezone.utc)
INCIDENT_ZONE = "Arena Quarter"
INCIDENT_START = dt.datetime(2026, 9, 10, 17, 0, tzinfo=dt.timezone.utc)
INCIDENT_END = dt.datetime(2026, 9, 10, 20, 0, tzinfo=dt.timezone.utc)


def split_valid(events: DataFrame, target: str) -> tuple[DataFrame, dict]:
    """Write valid rows and quarantined rows (with ``error``) in one pass.

    The rows land in ``target/status=valid`` and ``target/status=quarantine``;
    the counts are gathered with ``observe`` during that same write, so the
    input is scanned once.
    """
    checked = events.withColumn("error", first_missing())
    counts = Observation("validation")
    observed = checked.observe(
        counts,
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("error").isNull()).alias("valid"),
        F.count_if(F.col("error").isNotNull()).alias("invalid"))
    (observed
     .withColumn("status", F.when(F.col("error").isNull(), F.lit("valid"))
                 .otherwise(F.lit("quarantine")))
     .write.mode("overwrite").partitionBy("status").parquet(target))
    written = events.sparkSession.read.parquet(target)
    log.info("validated ride events: %s", counts.get)
    return written, counts.get


def validate_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input row with ``error``: NULL when valid, else the first missing field.

    Valid rows go onward and invalid rows to the quarantine partition of the
    same table; the counts are reported by :func:`split_valid`.
    """
    events = read_table(spark, data_dir, "ride_events")
    written, _ = split_valid(events, new_work_dir(spark, "validated_events") + "/table")
    return written.select("event_id", "published_at", "error")


def window_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event's 5-minute window, numbered from 2026-09-07 00:00 UTC."""
    events = valid_events(read_table(spark, data_dir, "ride_events"))
    origin = F.lit(WINDOW_ORIGIN).cast("timestamp")
    idx = window_index_of(F.col("event_ts"), origin, 300)
    return events.select(
        "event_id", "event_ts",
        window_start_of(idx, origin, 300).alias("window_start"),
        idx.alias("window_index"))


def day_part_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid event times with their UTC hour and day part."""
    events = valid_events(read_table(spark, data_dir, "ride_events"))
    times = events.select("event_ts").distinct()
    return times.select("event_ts", utc_hour(F.col("event_ts")).alias("hour"),
                        day_part(F.col("event_ts")).alias("day_part"))


def incident_summary(spark: SparkSession, data_dir: str, zone: str = INCIDENT_ZONE,
                     start: dt.datetime = INCIDENT_START,
                     end: dt.datetime = INCIDENT_END) -> DataFrame:
    """One row: all valid events, events and dropoffs in the zone and range, and
    the mean dropoff battery (0.0 if none). One scan, conditional aggregates."""
    events = valid_events(read_table(spark, data_dir, "ride_events"))
    in_zone = ((F.col("zone") == zone) & (F.col("event_ts") >= F.lit(start).cast("timestamp"))
               & (F.col("event_ts") < F.lit(end).cast("timestamp")))
    dropoff = in_zone & (F.col("event_type") == "dropoff")
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(in_zone).alias("zone_events"),
        F.count_if(dropoff).alias("zone_dropoffs"),
        F.coalesce(F.avg(F.when(dropoff, F.col("battery_level"))), F.lit(0.0))
         .alias("avg_dropoff_battery"))


ZONE_FIELDS = ["zone", "origin_zone", "destination_zone"]


def unknown_zone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events naming a zone, origin or destination missing from the active
    zone list (compared exactly). The event fields are unpivoted and anti-joined
    with the active zones; the zone list is a small dimension table, which the
    planner broadcasts when its measured size allows."""
    events = valid_events(read_table(spark, data_dir, "ride_events"))
    active = (read_table(spark, data_dir, "zones").where(F.col("active"))
              .select(F.col("zone").alias("value")))
    fields = events.select(
        "event_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                            for f in ZONE_FIELDS])).alias("f"))
    named = fields.select("event_id", "f.field", "f.value")
    return named.join(active, on="value", how="left_anti").select("event_id", "field", "value")


def collapse_resent(events: DataFrame) -> DataFrame:
    """Valid events with exact repeats and re-sent copies collapsed to the first arrival.

    Rows equal in all eleven event fields are one event; the earliest
    ``published_at`` is kept and the number of deliveries counted. A plain
    aggregation, so each hot key is combined map-side before the shuffle.
    """
    return (valid_events(events)
            .groupBy(*EVENT_FIELDS)
            .agg(F.min("published_at").alias("published_at"),
                 F.count(F.lit(1)).alias("deliveries")))


def collapsed_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct valid ride event once, with its first arrival and delivery count."""
    return collapse_resent(read_table(spark, data_dir, "ride_events"))
