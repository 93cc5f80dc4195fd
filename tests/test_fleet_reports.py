"""Crew, redistribution and reply reports against plain restatements of their rules."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from fleetsurge.plans import fleet_reports, incidents, operations, surges
from test_operations import python_roster, read_crews

START = dt.datetime(2026, 1, 5)


def at(minutes, micros=0):
    return START + dt.timedelta(minutes=minutes, microseconds=micros)


def available(crews, when, known={}):
    """Crews available at a time; the answer only changes where the log has a new row."""
    rows = crews[crews.updated_at <= when]
    if len(rows) not in known:
        known[len(rows)] = {crew for crew, state in python_roster(rows).items()
                            if not pd.isna(state.available) and state.available}
    return known[len(rows)]


def test_crew_days_match_window_by_window(spark, sf001):
    got = {(r.crew_id, r.day): tuple(r)[2:] for r in fleet_reports.crew_utilisation(spark, sf001).collect()}
    crews = read_crews(sf001)
    events = pd.read_parquet(os.path.join(sf001, "ride_events.parquet"))
    need = [c for c in events.columns if c != "published_at"]
    days = sorted(set(events.dropna(subset=need).event_ts.dt.date))
    assert set(got) == {(c, d) for c in set(crews.crew_id) for d in days}
    windows, swaps = defaultdict(int), defaultdict(int)
    for day in days:
        for k in range(1, 289):
            when = pd.Timestamp(day) + pd.Timedelta(minutes=5 * k) - pd.Timedelta(microseconds=1)
            for crew in available(crews, when):
                windows[crew, day] += 1
    policy = {(r.zone, r.window_time): r for r in operations.dispatch_policy_job(spark, sf001).collect()}
    surge_crews = defaultdict(list)
    for r in operations.assign_crews_job(spark, sf001).collect():
        surge_crews[r.zone, r.window_time].append(r.crew_id)
    assigned = defaultdict(int)
    for key, members in surge_crews.items():
        needed = policy[key].estimated_swaps_needed
        for i, crew in enumerate(sorted(members)):
            assigned[crew, key[1].date()] += 1
            swaps[crew, key[1].date()] += max(0, min(20, needed - 20 * i))
    assert got == {k: (windows[k], assigned[k], swaps[k]) for k in got}
    assert all(a >= b for a, b, _ in got.values()) and sum(assigned.values()) > 0


def test_redistribution_rules(spark):
    drop, pick = "dropoff", "pickup"
    rows = [  # made-up rides around an incident in zone a from minute 0 to 10
        ("a", "v1", drop, at(1)), ("a", "v1", pick, at(2)), ("a", "v1", drop, at(9)), ("a", "v1", pick, at(70)),
        ("a", "v1", pick, at(70)), ("a", "v2", drop, at(3)), ("a", "v2", pick, at(3)), ("a", "v2", pick, at(160)),
        ("a", "v2", pick, at(500)), ("a", "v3", drop, at(4)), ("b", "v3", pick, at(5)), ("a", "v3", "PICKUP", at(6)),
        ("a", "v4", drop, at(10)), ("b", "v5", drop, at(1)), ("b", "v5", pick, at(0))]
    events = spark.createDataFrame(rows, "zone string, vehicle_id string, event_type string, event_ts timestamp")
    found = spark.createDataFrame([("a", at(0), at(10)), ("b", at(0), at(5))],
                                  "zone string, incident_start timestamp, incident_end timestamp")
    got = {r.zone: tuple(r)[1:] for r in fleet_reports.redistribution_of(found, events).collect()}
    assert got == {"a": (at(0), 3, 2, at(160), 30, 50), "b": (at(0), 1, 0, None, 0, 0)}


def test_redistribution_matches_plain_search(spark, sf001):
    got = {(r.zone, r.incident_start): tuple(r)[2:] for r in
           fleet_reports.surge_redistribution_report(spark, sf001).collect()}
    events = surges._valid(spark, sf001).select("zone", "vehicle_id", "event_type", "event_ts").toPandas()
    want = {}
    for r in incidents.surge_incidents(spark, sf001).collect():
        here = events[events.zone == r.zone]
        inside = here[(here.event_type == "dropoff") & (here.event_ts >= r.incident_start) & (here.event_ts < r.incident_end)]
        last = inside.groupby("vehicle_id").event_ts.max()
        gone = []
        for vehicle, when in last.items():
            later = here[(here.vehicle_id == vehicle) & (here.event_type == "pickup") & (here.event_ts > when)].event_ts
            gone += [later.min()] if len(later) else []
        need = (len(last) + 1) // 2
        half = sorted(gone)[need - 1].to_pydatetime() if len(gone) >= need else None
        want[r.zone, r.incident_start] = (len(last), len(gone), half, 15 * len(gone), 25 * len(gone))
    assert got == want and len(want) > 0


def test_audit_rules(spark):
    crew = lambda c, zone="a": {"crew_id": c, "assigned_zone": zone, "priority": "high"}
    good = {"action": "dispatch_battery_crew", "zone": "a", "move_tasks_suppressed": True, "crews": [crew("c1")]}
    replies = {  # made-up replies of an agent
        1: (json.dumps(good), set()),
        2: (None, {"missing_section"}),
        3: ("[1]", {"invalid_dispatch"}),
        4: (json.dumps(good | {"zone": "b"}), {"wrong_zone"}),
        5: (json.dumps(good | {"crews": [crew("c1"), crew("c1", None)]}), {"wrong_zone"}),
        6: (json.dumps(good | {"move_tasks_suppressed": "true"}), {"moves_not_suppressed"}),
        7: (json.dumps(good | {"crews": []}), {"no_crew"}),
        8: (json.dumps(good | {"crews": "c1"}), {"no_crew"}),
        9: (json.dumps(good | {"crews": [crew("c2"), crew("c3"), crew(None)]}), {"unavailable_crew"}),
        10: (json.dumps({"action": "monitor", "zone": "a"}), set()),
        11: (json.dumps(good) + " {}", {"invalid_dispatch"}),
        12: ("{}", {"wrong_zone"})}
    rows = [(i, "a", at(5), "done", text, "ok") for i, (text, _) in replies.items()]
    sections = spark.createDataFrame(rows, "reply_id long, zone string, window_time timestamp, ops_summary string, "
                                           "dispatch_json string, api_response string")
    log = spark.createDataFrame(
        [("c1", "z", True, 5, at(5)), ("c1", "z", True, 5, at(5)), ("c1", "z", False, 5, at(5, 1)),
         ("c2", "z", True, 5, at(1)), ("c2", "z", None, 5, at(4))],
        "crew_id string, home_zone string, available boolean, swaps_per_shift int, updated_at timestamp")
    found = defaultdict(set)
    for r in fleet_reports.audit_of(sections, log).collect():
        assert r.rule not in found[r.reply_id]
        found[r.reply_id].add(r.rule)
    assert {i: found.get(i, set()) for i in replies} == {i: rules for i, (_, rules) in replies.items()}


def test_audit_of_recorded_replies(spark, sf001):
    rows = fleet_reports.agent_reply_audit(spark, sf001)
    assert rows.count() == rows.distinct().count() > 0
    missing = operations.extract_reply_sections(spark, sf001).where(
        F.col("ops_summary").isNull() | F.col("dispatch_json").isNull() | F.col("api_response").isNull())
    assert rows.where("rule = 'missing_section'").count() == missing.count()
