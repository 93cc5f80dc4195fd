import datetime as dt
import os

import pandas as pd

from fleetsurge.plans import incidents
from fleetsurge.schemas import EVENT_FIELDS

DAY = dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc)
EVENTS = ("zone string, event_type string, vehicle_id string, battery_level int, "
          "event_ts timestamp, published_at timestamp")
SURGES = ("zone string, window_time timestamp, dropoff_count long, expected_dropoffs long, "
          "avg_battery_level int, unique_vehicles long")


def at(hour, minute, second=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute, seconds=second)


def surge(hour, minute, count=2):
    return ("A", at(hour, minute + 5) - dt.timedelta(microseconds=1), count, 1, 40, 2)


def event(kind, vehicle, battery, when, zone="A"):
    return (zone, kind, vehicle, battery, when, when)


def test_adjacent_surges_form_one_incident_with_vehicles_counted_once(spark):
    surges = spark.createDataFrame([surge(19, 0), surge(19, 5, 3), surge(19, 15)], SURGES)
    events = spark.createDataFrame(
        [event("dropoff", "v1", 20, at(19, 1)), event("dropoff", "v1", 11, at(19, 6)),
         event("dropoff", "v2", 20, at(19, 7)), event("pickup", "v3", 20, at(19, 7)),
         event("dropoff", "v4", 90, at(19, 16)), event("dropoff", "v5", 90, at(19, 11))], EVENTS)
    first, second = incidents.incidents_of(surges, events).orderBy("incident_start").collect()
    assert (first.surge_windows, first.dropoff_count, first.unique_vehicles) == (2, 3, 2)
    assert (first.expected_dropoffs, first.peak_dropoffs, first.avg_battery_level) == (2, 3, 17)
    assert first.estimated_swaps_needed == 2
    assert (first.incident_end - first.incident_start) == dt.timedelta(minutes=10)
    assert (second.surge_windows, second.dropoff_count) == (1, 1)


def test_worklist_holds_vehicles_left_with_low_battery(spark):
    surges = spark.createDataFrame([surge(19, 0)], SURGES)
    events = spark.createDataFrame(
        [event("dropoff", "gone", 12, at(19, 1)), event("pickup", "gone", 12, at(19, 3)),
         event("dropoff", "back", 12, at(19, 1)), event("pickup", "back", 12, at(19, 3)),
         event("dropoff", "back", 11, at(19, 4)), event("dropoff", "back", 11, at(19, 4)),
         event("dropoff", "full", 30, at(19, 1)), event("dropoff", "tie", 25, at(19, 2)),
         event("dropoff", "tie", -1, at(19, 2)), event("pickup", "tie", 25, at(19, 2), "B"),
         event("dropoff", "moved", 5, at(19, 2)), event("dropoff", "moved", 5, at(19, 3), "B")],
        EVENTS)
    rows = incidents.worklist_of(surges, events).collect()
    assert sorted((r.vehicle_id, r.battery_level) for r in rows) == [("back", 11), ("tie", -1)]


def test_documents_decide_between_dispatch_and_monitoring(spark):
    chunk = "Doors open between 9:00 PM and 2:00 AM."
    rows = [("A", at(1, 5) - dt.timedelta(microseconds=1), 40, 10, chunk, None, None),
            ("B", at(3, 5) - dt.timedelta(microseconds=1), 40, 10, chunk, None, None),
            ("C", at(3, 5) - dt.timedelta(microseconds=1), 29, 10, None, None, None)]
    explained = spark.createDataFrame(
        rows, "zone string, window_time timestamp, avg_battery_level int, unique_vehicles long, "
              "top_chunk_1 string, top_chunk_2 string, top_chunk_3 string")
    got = {r.zone: (r.action, r.event_driven, r.move_tasks_suppressed)
           for r in incidents.responses_of(explained).collect()}
    assert got == {"A": ("dispatch_battery_crew", True, True), "B": ("monitor", False, False),
                   "C": ("dispatch_battery_crew", False, False)}


def test_late_events_match_a_plain_restatement(spark, sf001):
    events = pd.read_parquet(os.path.join(sf001, "ride_events.parquet")).dropna(subset=EVENT_FIELDS)
    by_arrival = events.groupby("published_at").event_ts.max().sort_index().cummax().shift()
    events["latest"] = events.published_at.map(by_arrival)
    events["delay"] = (events.latest - events.event_ts).dt.total_seconds()
    late = events[events.delay > 5].copy()
    closed = late.event_ts.dt.floor("5min") + pd.Timedelta("5min")
    late["dropped"] = closed <= late.latest - pd.Timedelta("5s")
    want = late.groupby(["zone", late.event_ts.dt.floor("h").rename("hour")]).agg(
        n=("delay", "size"), dropped=("dropped", "sum"), top=("delay", "max"))
    got = incidents.late_event_report(spark, sf001).collect()
    assert len(got) == len(want) > 0
    assert sum(r.late_events for r in got) == want.n.sum()
    assert sum(r.dropped_events for r in got) == want.dropped.sum() > 0
    assert abs(sum(r.max_delay_seconds for r in got) - want.top.sum()) < 1e-3
