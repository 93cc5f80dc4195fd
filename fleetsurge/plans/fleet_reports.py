"""Reports on how surges were handled: crews' days, riders clearing a crowd, the agent's replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefns import utc_date
from ..operators.actions import DISPATCH
from ..operators.crews import state_intervals
from ..sources.events import valid_events
from ..sources.jsonl import parse_object
from ..sources.tables import read_table
from .incidents import incidents_of
from .operations import assignments_of, dispatch_requests, policy_of, replies, sections_of
from .surges import DROPOFF, PICKUP, zone_surge_detection

SWAPS_PER_CREW = 20
_WINDOW, _DAY = 300_000_000, 86_400_000_000  # microseconds


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_table(spark, data_dir, "ride_events"))


def availability_by_day(log: DataFrame, days: DataFrame) -> DataFrame:
    """``crew_id``, ``day`` and for how many 5-minute windows of the day the crew was available.

    A window counts by its time, one microsecond before its end. The windows of
    each stretch of availability are counted by arithmetic, not one by one.
    """
    span = days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))  # one row
    start, end = F.unix_micros("valid_from"), F.unix_micros("valid_to")
    day_no = F.unix_date("day").cast("long")
    stretches = state_intervals(log).where("available").join(F.broadcast(span)).withColumns({
        "_from": F.greatest(start, F.unix_date("first_day") * F.lit(_DAY)),
        "_to": F.least(F.coalesce(end, F.lit(2 ** 62)), (F.unix_date("last_day") + 1) * F.lit(_DAY))})
    by_day = stretches.where("_from < _to").select(
        "crew_id", "_from", "_to", F.explode(F.expr(
            f"sequence(_from div {_DAY}, (_to - 1) div {_DAY})")).alias("n")).withColumn(
        "day", F.date_from_unix_date(F.col("n").cast("int")))

    def windows_before(time: Column) -> Column:
        return F.call_function("div", time, F.lit(_WINDOW))  # window times below it

    lo, hi = F.greatest("_from", day_no * _DAY), F.least("_to", (day_no + 1) * _DAY)
    return by_day.groupBy("crew_id", "day").agg(
        F.sum(windows_before(hi) - windows_before(lo)).alias("windows_available"))


def utilisation_of(log: DataFrame, days: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per crew and day: windows available and assigned, and battery swaps covered."""
    order = Window.partitionBy("zone", "window_time").orderBy("crew_id")
    left = F.col("estimated_swaps_needed") - SWAPS_PER_CREW * (F.row_number().over(order) - 1)
    work = (assignments_of(policy, log).where("crew_id is not null")
            .join(policy.select("zone", "window_time", "estimated_swaps_needed"), ["zone", "window_time"])
            .select("crew_id", utc_date(F.col("window_time")).alias("day"),
                    F.greatest(F.least(left, F.lit(SWAPS_PER_CREW)), F.lit(0)).alias("share"))
            .groupBy("crew_id", "day").agg(F.count("*").alias("windows_assigned"),
                                           F.sum("share").alias("swaps_covered")))
    everyone = log.select("crew_id").distinct().join(F.broadcast(days))  # the rows of the report
    rows = everyone.join(availability_by_day(log, days), ["crew_id", "day"], "left").join(
        work, ["crew_id", "day"], "left")
    return rows.select("crew_id", "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "windows_available", "windows_assigned", "swaps_covered")])


def crew_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each crew's day was available, assigned and spent on swaps."""
    days = _events(spark, data_dir).select(utc_date(F.col("event_ts")).alias("day")).distinct()
    return utilisation_of(read_table(spark, data_dir, "crews"), days,
                          policy_of(zone_surge_detection(spark, data_dir)))


def redistribution_of(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Per incident, how many vehicles riders took away later, and when half were gone.

    The pickup that follows a vehicle's last dropoff is found by passing once
    over the vehicle's pickups and dropoffs in the zone, latest first.
    """
    in_zone = events.select("zone", "vehicle_id", "event_type", "event_ts")
    spans = F.broadcast(incidents.select("zone", "incident_start", "incident_end"))  # few per zone and day
    parked = (in_zone.where(F.col("event_type") == DROPOFF)
              .join(spans, (in_zone["zone"] == spans["zone"])
                    & (in_zone["event_ts"] >= spans["incident_start"])
                    & (in_zone["event_ts"] < spans["incident_end"]))
              .groupBy(in_zone["zone"], "incident_start", "vehicle_id")
              .agg(F.max("event_ts").alias("event_ts")))
    pickups = in_zone.where(F.col("event_type") == PICKUP).join(
        parked.select("zone", "vehicle_id").distinct(), ["zone", "vehicle_id"], "left_semi")
    moves = parked.unionByName(pickups.select(
        "zone", F.lit(None).cast("timestamp").alias("incident_start"), "vehicle_id", "event_ts"))
    # A pickup at the very time of the dropoff comes behind it, and so does not count.
    back = Window.partitionBy("zone", "vehicle_id").orderBy(
        F.desc("event_ts"), F.col("incident_start").desc_nulls_last())
    picked = F.when(F.col("incident_start").isNull(), F.col("event_ts"))
    left = moves.withColumn("left_at", F.last(picked, ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, 0))).where("incident_start is not null")

    times = left.groupBy("zone", "incident_start", "left_at").agg(F.count("*").alias("n"))
    incident = Window.partitionBy("zone", "incident_start")
    gone = F.sum(F.when(F.col("left_at").isNotNull(), F.col("n"))).over(
        incident.orderBy(F.col("left_at").asc_nulls_last()))
    half = (F.col("left_at").isNotNull()) & (2 * F.col("gone") >= F.col("vehicles"))
    found = times.withColumns({"gone": gone, "vehicles": F.sum("n").over(incident)}).groupBy(
        "zone", "incident_start").agg(
        F.max("vehicles").alias("vehicles"),
        F.coalesce(F.sum(F.when(F.col("left_at").isNotNull(), F.col("n"))), F.lit(0)).alias("vehicles_left"),
        F.min(F.when(half, F.col("left_at"))).alias("half_left_at"))
    return found.withColumns({"saved_low": 15 * F.col("vehicles_left"), "saved_high": 25 * F.col("vehicles_left")})


def surge_redistribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether riders clear a surge themselves, and the moves that this saves."""
    events = _events(spark, data_dir)
    return redistribution_of(incidents_of(zone_surge_detection(spark, data_dir), events), events)


def audit_of(sections: DataFrame, log: DataFrame) -> DataFrame:
    """One row per reply and rule that it breaks."""
    whole = parse_object(F.col("dispatch_json")).isNotNull()
    parts = F.array("ops_summary", "dispatch_json", "api_response")
    plain = sections.select("reply_id", F.array_compact(F.array(
        F.when(F.exists(parts, lambda p: p.isNull()), "missing_section"),
        F.when(F.col("dispatch_json").isNotNull() & ~whole, "invalid_dispatch"))).alias("rules"))

    crews = dispatch_requests(sections).join(
        sections.select("reply_id", F.col("zone").alias("own_zone"), "window_time"), "reply_id")
    states = state_intervals(log).where("available").select(
        F.col("crew_id").alias("_crew"), "valid_from", "valid_to")
    free = (crews.join(states, (F.col("crew_id") == F.col("_crew")) & (F.col("valid_from") <= F.col("window_time"))
                       & (F.col("valid_to").isNull() | (F.col("window_time") < F.col("valid_to"))))
            .select("reply_id", "crew_no", F.lit(True).alias("free")))  # one state at a time
    listed, dispatches = F.col("crew_no") > 0, F.coalesce(F.col("action") == DISPATCH, F.lit(False))

    def other(zone: str) -> Column:
        return ~F.col(zone).eqNullSafe(F.col("own_zone"))

    by_crew = crews.join(free, ["reply_id", "crew_no"], "left").select("reply_id", F.array_compact(F.array(
        F.when(other("zone") | (listed & other("assigned_zone")), "wrong_zone"),
        F.when(dispatches & ~F.coalesce("move_tasks_suppressed", F.lit(False)), "moves_not_suppressed"),
        F.when(dispatches & ~listed, "no_crew"),
        F.when(listed & F.col("free").isNull(), "unavailable_crew"))).alias("rules"))
    return plain.unionByName(by_crew).select("reply_id", F.explode("rules").alias("rule")).distinct()


def agent_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which recorded replies of the operations agent break which of its instructions."""
    return audit_of(sections_of(replies(spark, data_dir)), read_table(spark, data_dir, "crews"))
