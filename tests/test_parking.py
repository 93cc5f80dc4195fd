from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetsurge.plans import parking
from fleetsurge.plans import reference_sql as ref
from tests.oracle import assert_same

CASES = [("zone_parking_load", ref.ZONE_PARKING_LOAD_SQL), ("swap_outcome_report", ref.SWAP_OUTCOME_REPORT_SQL),
         ("surge_alert_timing", ref.SURGE_ALERT_TIMING_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(parking, name)(spark, sf001), sql, sf001, min_rows=1)


def made_up(spark, rows):
    """Made-up events on one day: type, zone, vehicle, battery, time, time of arrival."""
    return spark.createDataFrame([(*r[:4], f"2026-01-05 {r[4]}", f"2026-01-05 {r[-1]}") for r in rows],
                                 "event_type string, zone string, vehicle_id string, battery_level int, a string, "
                                 "b string").selectExpr("*", "cast(a as timestamp) event_ts",
                                                        "cast(b as timestamp) published_at")


def test_a_vehicle_stands_in_one_zone(spark):
    events = made_up(spark, [("dropoff", "A", "v", 20, "12:01:00"), ("dropoff", "B", "v", 50, "12:07:00"),
                             ("relocate", "A", "w", 50, "12:08:00"), ("pickup", "B", "v", 50, "12:15:00"),
                             ("pickup", "B", "w", 50, "12:11:00")])
    zones = spark.createDataFrame([("A", 0, True), ("B", 5, True), ("C", 5, False)],
                                  "zone string, dock_count int, active boolean")
    found = parking.parking_of(events, zones).withColumn("at", F.date_format("window_end", "HH:mm")).collect()
    assert {(r.zone, r.at): (r.parked_vehicles, r.low_battery, r.over_docks) for r in found} == {
        ("A", "12:05"): (1, 1, 1), ("A", "12:10"): (0, 0, 0), ("B", "12:10"): (1, 0, 0),
        ("B", "12:15"): (1, 0, 0), ("B", "12:20"): (0, 0, 0)}


def test_late_dropoffs_hide_a_surge(spark):
    times = [("dropoff", "A", "v", 20, f"19:01:{i:02d}", "19:02:00" if i else "19:20:00") for i in range(11)]
    events = made_up(spark, times + [("pickup", "B", "w", 50, "19:05:06", "19:05:09")])
    surges = spark.sql("select 'A' zone, timestamp'2026-01-05 19:04:59.999999' window_time, 11L dropoff_count, "
                       "10.4D upper_bound")
    row = parking.timing_of(surges, events).first()
    assert (row.delay_seconds, row.counted_dropoffs, row.missed_dropoffs, row.seen_in_time) == (9.0, 10, 1, False)
    row = parking.timing_of(surges, events.where("zone = 'A'")).first()
    assert row[:2] != (None, None) and row[2:] == (None,) * 5
