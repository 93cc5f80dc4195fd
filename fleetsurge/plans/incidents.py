"""Jobs that follow up on surges: incidents, swap worklists, document-driven responses,
and how late events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.arith import truncated_div
from ..operators.actions import dispatch_policy
from ..sources.events import valid_events
from ..sources.tables import read_table
from .explain import explain_surges
from .operations import policy_of
from .surges import DROPOFF, zone_surge_detection

CRITICAL_BATTERY = 30


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_table(spark, data_dir, "ride_events"))


def _five_minutes():
    return F.expr("INTERVAL 5 MINUTES")


def _start_of(window_time):
    """A window's start from its time, which is one microsecond before its end."""
    return F.col(window_time) + F.expr("INTERVAL 1 MICROSECOND") - _five_minutes()


def _window_start(time: str = "event_ts"):
    return F.window(time, "5 minutes")["start"]


def incidents_of(surges: DataFrame, events: DataFrame) -> DataFrame:
    """Surges of a zone in adjacent windows joined into one incident each.

    Vehicles are counted once per incident, so a crowd that lasts for several
    windows is not sized several times.
    """
    order = Window.partitionBy("zone").orderBy("window_start")
    opens = F.coalesce(F.lag("window_start").over(order) + _five_minutes()
                       != F.col("window_start"), F.lit(True))
    windows = (surges.withColumn("window_start", _start_of("window_time"))
               .withColumn("_opened", F.when(opens, F.col("window_start")))
               .withColumn("incident_start", F.max("_opened").over(order)))
    incidents = windows.groupBy("zone", "incident_start").agg(
        (F.max("window_start") + _five_minutes()).alias("incident_end"),
        F.count(F.lit(1)).alias("surge_windows"),
        F.sum("expected_dropoffs").alias("expected_dropoffs"),
        F.max("dropoff_count").alias("peak_dropoffs"))
    crowd = (events.where(F.col("event_type") == DROPOFF)
             .select("zone", _window_start().alias("window_start"), "battery_level", "vehicle_id")
             .join(windows.select("zone", "window_start", "incident_start"), ["zone", "window_start"])
             .groupBy("zone", "incident_start")
             .agg(F.count(F.lit(1)).alias("dropoff_count"),
                  F.sum(F.col("battery_level").cast("long")).alias("_battery"),
                  F.count_distinct("vehicle_id").alias("unique_vehicles"))
             .withColumn("avg_battery_level",
                         truncated_div(F.col("_battery"), F.col("dropoff_count")).cast("int")))
    return dispatch_policy(incidents.join(crowd, ["zone", "incident_start"])).select(
        "zone", "incident_start", "incident_end", "surge_windows", "dropoff_count",
        "expected_dropoffs", "peak_dropoffs", "avg_battery_level", "unique_vehicles",
        "estimated_swaps_needed")


def surge_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crowd once: consecutive surge windows with the battery swaps they need together."""
    return incidents_of(zone_surge_detection(spark, data_dir), _events(spark, data_dir))


def worklist_of(surges: DataFrame, events: DataFrame) -> DataFrame:
    """Vehicles left in a surge's zone and window with a battery below 30 percent.

    A vehicle counts where its last event of the window, in any zone, is a
    dropoff in the surge's zone. Events are combined per vehicle and zone
    before vehicles are compared across zones.
    """
    found = surges.select("zone", "window_time",
                          _start_of("window_time").alias("window_start"))
    dropoff = F.col("event_type") == DROPOFF
    seen = (events.withColumn("window_start", _window_start())
            .join(found.select("window_start").distinct(), "window_start", "left_semi")
            .groupBy("window_start", "vehicle_id", "zone")
            .agg(F.max("event_ts").alias("_any"),
                 F.max(F.when(dropoff, F.struct("event_ts", (-F.col("battery_level")).alias("low"))))
                 .alias("_last")))
    last = F.max("_any").over(Window.partitionBy("window_start", "vehicle_id"))
    parked = seen.withColumn("_any", last).where(
        (F.col("_last.event_ts") == F.col("_any")) & (-F.col("_last.low") < CRITICAL_BATTERY))
    return found.join(parked, ["zone", "window_start"]).select(
        "zone", "window_time", "vehicle_id", (-F.col("_last.low")).alias("battery_level"),
        F.col("_last.event_ts").alias("parked_at"))


def battery_swap_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vehicles a crew should swap in each surge."""
    return worklist_of(zone_surge_detection(spark, data_dir), _events(spark, data_dir))


def responses_of(explained: DataFrame) -> DataFrame:
    """Dispatch where a retrieved document states an event at that time, or the battery is critical."""
    return policy_of(explained).select(
        "zone", "window_time", "avg_battery_level", "top_chunk_1", "top_chunk_2", "top_chunk_3",
        "event_driven", "critical", "action", "estimated_swaps_needed", "move_tasks_suppressed")


def event_driven_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response to each surge as its retrieved event documents decide it."""
    return responses_of(explain_surges(spark, data_dir))


def lateness_of(events: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Per zone and hour, the events a watermark ``delay_seconds`` behind would find late.

    An event is compared with the latest event time published strictly before
    it. That running maximum is taken within each minute of arrival and carried
    over from the minutes before, of which there are few, so no task orders all
    events.
    """
    arrived = F.unix_micros("published_at")
    rows = events.select("zone", "event_ts", F.unix_micros("event_ts").alias("_event"),
                         arrived.alias("_arrived"),
                         F.floor(arrived / 60_000_000).alias("_minute"))
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy("_minute").agg(F.max("_event").alias("_latest"))
               .select("_minute", F.max("_latest").over(before).alias("_carried")))
    within = (Window.partitionBy("_minute").orderBy("_arrived")
              .rangeBetween(Window.unboundedPreceding, -1))
    latest = F.greatest("_carried", F.max("_event").over(within))
    size = 300_000_000
    window_end = F.floor(F.col("_event") / size) * size + size
    delay = (F.col("_latest") - F.col("_event")) / 1e6
    return (rows.join(minutes, "_minute").withColumn("_latest", latest)
            .withColumn("_delay", delay).where(F.col("_delay") > delay_seconds)
            .groupBy("zone", F.window("event_ts", "1 hour")["start"].alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("late_events"),
                 F.count_if(window_end <= F.col("_latest") - delay_seconds * 1_000_000)
                 .alias("dropped_events"),
                 F.avg("_delay").alias("mean_delay_seconds"),
                 F.max("_delay").alias("max_delay_seconds")))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid events arrive late, and by how much, to size the watermark."""
    return lateness_of(_events(spark, data_dir))
