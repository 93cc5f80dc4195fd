"""Reports on parked vehicles and on how soon surges become known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefns import utc_date
from ..session import new_work_dir
from ..sources.events import valid_events
from ..sources.sinks import materialize
from ..sources.tables import read_table
from .incidents import CRITICAL_BATTERY, worklist_of
from .surges import DROPOFF, PICKUP, zone_surge_detection


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_table(spark, data_dir, "ride_events"))


def parking_of(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Vehicles standing in each active zone at the end of every window with an event there.

    Of a vehicle's events in a window only the last matters. A parked vehicle
    adds one to its zone at the end of that window, and takes it back at the end
    of the next window in which the vehicle is seen, so no vehicle is counted
    window by window.
    """
    rows = events.withColumn("window_end", F.window("event_ts", "5 minutes")["end"])
    dropped = F.col("event_type") == DROPOFF
    moved = rows.where(F.col("event_type").isin(DROPOFF, PICKUP)).groupBy("vehicle_id", "window_end").agg(
        F.max(F.struct("event_ts", dropped.alias("parked"), "zone",
                       (-F.col("battery_level")).alias("used"))).alias("last"))
    until = F.lead("window_end").over(Window.partitionBy("vehicle_id").orderBy("window_end"))
    low = (-F.col("last.used") < CRITICAL_BATTERY).cast("long")
    changes = moved.withColumn("until", until).where("last.parked").select(
        F.col("last.zone").alias("zone"), F.inline(F.array(
            F.struct("window_end", F.lit(1).cast("long").alias("vehicles"), low.alias("low")),
            F.struct(F.col("until").alias("window_end"), F.lit(-1).cast("long").alias("vehicles"),
                     (-low).alias("low"))))).where("window_end is not null")
    seen = rows.groupBy("zone", "window_end").agg(F.lit(True).alias("seen"))
    steps = changes.groupBy("zone", "window_end").agg(
        F.sum("vehicles").alias("vehicles"), F.sum("low").alias("low")).join(
        seen, ["zone", "window_end"], "full")
    so_far = Window.partitionBy("zone").orderBy("window_end")
    active = zones.where("active").select("zone", "dock_count")
    return (steps.join(active, "zone")
            .withColumns({"parked_vehicles": F.coalesce(F.sum("vehicles").over(so_far), F.lit(0)),
                          "low_battery": F.coalesce(F.sum("low").over(so_far), F.lit(0))})
            .where("seen")
            .select("zone", "window_end", "parked_vehicles", "low_battery", "dock_count",
                    F.greatest(F.col("parked_vehicles") - F.col("dock_count"), F.lit(0)).alias("over_docks")))


def zone_parking_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where vehicles outnumber the docks, and how many of them need a battery."""
    return parking_of(_events(spark, data_dir), read_table(spark, data_dir, "zones"))


def outcomes_of(surges: DataFrame, listed: DataFrame, events: DataFrame) -> DataFrame:
    """Per surge, how many listed vehicles began their next ride charged, and after what time.

    The next pickup is looked for within the day first and then among the first
    pickups of later days, so a vehicle with very many rides is not gathered in
    one task.
    """
    pickups = events.where(F.col("event_type") == PICKUP).join(
        listed.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
    ride = F.struct(F.col("event_ts").alias("at"), "battery_level")
    rows = listed.select("vehicle_id", "zone", "window_time", F.col("parked_at").alias("time"),
                         F.lit(None).cast("struct<at: timestamp, battery_level: int>").alias("ride")).unionByName(
        pickups.select("vehicle_id", F.col("event_ts").alias("time"), ride.alias("ride")),
        allowMissingColumns=True).withColumn("day", utc_date(F.col("time")))
    # Latest first; a pickup at the very time of parking comes behind it, and so does not count.
    back = Window.partitionBy("vehicle_id", "day").orderBy(F.desc("time"), F.col("ride").isNotNull())
    same_day = F.min("ride").over(back.rowsBetween(Window.unboundedPreceding, 0))
    days = rows.groupBy("vehicle_id", "day").agg(F.min("ride").alias("first"))
    later = F.min("first").over(Window.partitionBy("vehicle_id").orderBy(F.desc("day"))
                                .rowsBetween(Window.unboundedPreceding, -1))
    found = rows.withColumn("same_day", same_day).where("ride is null").join(
        days.select("vehicle_id", "day", later.alias("later")), ["vehicle_id", "day"])
    next_ride = F.coalesce("same_day", "later")
    waited = F.unix_micros(next_ride["at"]) - F.unix_micros("time")
    counts = found.groupBy("zone", "window_time").agg(
        F.count("*").alias("listed"),
        F.count_if(next_ride["battery_level"] >= CRITICAL_BATTERY).alias("charged"),
        F.count_if(next_ride["battery_level"] < CRITICAL_BATTERY).alias("still_low"),
        F.count_if(next_ride.isNull()).alias("not_ridden"),
        (F.sum(waited) / F.count(waited) / 60e6).alias("mean_wait_minutes"))
    numbers = ["listed", "charged", "still_low", "not_ridden"]
    return surges.select("zone", "window_time").join(counts, ["zone", "window_time"], "left").select(
        "zone", "window_time", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], "mean_wait_minutes")


def swap_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether drained vehicles were charged before riders left with them."""
    surges, events = zone_surge_detection(spark, data_dir), _events(spark, data_dir)
    listed = materialize(worklist_of(surges, events), new_work_dir(spark, "swap_worklist"))
    return outcomes_of(surges, listed, events)


def timing_of(surges: DataFrame, events: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Per surge, when a watermark ``delay_seconds`` behind could close its window, and what it showed then.

    The event that closes a window is the first one published among all later
    ones. It is found among the first ones of each five minutes, of which there
    are few, in one pass from the latest to the earliest.
    """
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    end = F.col("window_time") + F.expr("INTERVAL 1 MICROSECOND")
    found = surges.select("zone", "window_time", end.alias("window_end"), "dropoff_count", "upper_bound")
    start = F.window(F.col("event_ts") - delay, "5 minutes")["start"]
    first = events.groupBy(start.alias("window_end")).agg(F.min("published_at").alias("first")).unionByName(
        found.select("window_end").distinct(), allowMissingColumns=True)
    closing = first.groupBy("window_end").agg(F.min("first").alias("first")).select(
        "window_end", F.min("first").over(Window.orderBy(F.desc("window_end"))).alias("closed_at"))
    timed = found.join(closing, "window_end")
    dropoffs = events.where(F.col("event_type") == DROPOFF).select(
        "zone", F.window("event_ts", "5 minutes")["end"].alias("window_end"), "published_at")
    counted = dropoffs.join(timed.select("zone", "window_end", "closed_at"), ["zone", "window_end"]).groupBy(
        "zone", "window_end").agg(F.count_if(F.col("published_at") <= F.col("closed_at")).alias("counted"))
    seen = F.when(F.col("closed_at").isNotNull(), F.col("counted"))
    return timed.join(counted, ["zone", "window_end"]).select(
        "zone", "window_time", "closed_at",
        ((F.unix_micros("closed_at") - F.unix_micros("window_end")) / 1e6).alias("delay_seconds"),
        seen.alias("counted_dropoffs"), (F.col("dropoff_count") - seen).alias("missed_dropoffs"),
        (seen > F.col("upper_bound")).alias("seen_in_time"))


def surge_alert_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether surges can be reported within seconds of their window's end."""
    return timing_of(zone_surge_detection(spark, data_dir), _events(spark, data_dir))
