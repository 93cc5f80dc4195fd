import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetsurge.operators.actions import deliver, dispatch_policy
from fleetsurge.operators.crews import assign_crews
from fleetsurge.plans import explain, operations


def test_policy_examples(spark):
    rows = [("a", 40, 19), ("b", 10, 29), ("c", 10, 30), ("d", 10, 255)]
    df = spark.createDataFrame(rows, "zone string, unique_vehicles long, avg_battery_level int")
    got = {r.zone: r for r in dispatch_policy(df, event_driven=F.lit(False)).collect()}
    assert got["a"].estimated_swaps_needed == 33 and got["a"].critical
    assert got["b"].critical and got["b"].action == "dispatch_battery_crew"
    assert not got["c"].critical and got["c"].action == "monitor"
    assert got["d"].estimated_swaps_needed == 0
    assert all(r.move_tasks_suppressed for r in dispatch_policy(df).collect())


def read_crews(d):
    crews = pd.read_parquet(os.path.join(d, "crews.parquet"))
    crews["updated_at"] = crews.updated_at.dt.tz_convert(None)
    return crews


def python_roster(crews: pd.DataFrame):
    """Latest state per crew; ties broken by the greatest state, NULL lowest."""
    out = {}
    for cid, g in crews[crews.updated_at.notna()].groupby("crew_id"):
        top = g[g.updated_at == g.updated_at.max()]
        key = lambda r: tuple((v is not None and not pd.isna(v), v if v is not None and not pd.isna(v) else 0)
                              for v in (r.available, r.home_zone, r.swaps_per_shift))
        best = max(top.itertuples(), key=key)
        out[cid] = best
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_roster_matches_python(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    want = python_roster(read_crews(d))
    got = operations.current_crew_roster(spark, d).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[r.crew_id]
        assert (r.available if not pd.isna(r.available) else None) == \
               (w.available if not pd.isna(w.available) else None)
        assert r.updated_at == w.updated_at


def python_assign(policy: pd.DataFrame, crews: pd.DataFrame, per_crew=20):
    """The assignment rules restated: as-of crew state, lowest battery first."""
    crews = crews[crews.updated_at.notna()]
    out = []
    disp = policy[policy.action == "dispatch_battery_crew"]
    for wt, g in disp.groupby("window_time"):
        state = python_roster(crews[crews.updated_at <= wt])
        avail = sorted(c for c, r in state.items() if r.available is True or r.available == 1.0)
        pos = 0
        for r in g.sort_values(["avg_battery_level", "zone"]).itertuples():
            need = -(-r.estimated_swaps_needed // per_crew) if r.estimated_swaps_needed > 0 else 0
            take = avail[pos:pos + need]
            pos += len(take)
            out += [(r.zone, wt, c) for c in take]
    return sorted(out)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_assign_matches_python(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    policy = operations.dispatch_policy_job(spark, d).toPandas()
    want = python_assign(policy, read_crews(d))
    got = operations.assign_crews_job(spark, d).toPandas()
    assert sorted(zip(got.zone, got.window_time, got.crew_id)) == want
    short = operations.crew_shortfall(spark, d).toPandas()
    assert len(short) == (policy.action == "dispatch_battery_crew").sum()
    assert (short.shortfall == (short.crews_needed - short.crews_assigned).clip(lower=0)).all()


def test_payloads_and_outbox(spark, sf001, tmp_path):
    payloads = operations.dispatch_payloads(spark, sf001).toPandas()
    assigned = operations.assign_crews_job(spark, sf001).toPandas()
    for r in payloads.itertuples():
        obj = json.loads(r.dispatch_json)
        assert set(obj) == {"action", "zone", "reason", "estimated_swaps_needed", "crews",
                            "move_tasks_suppressed", "suppression_reason"}
        mine = sorted(assigned[(assigned.zone == r.zone) & (assigned.window_time == r.window_time)].crew_id)
        assert [c["crew_id"] for c in obj["crews"]] == mine
        assert all(c["assigned_zone"] == r.zone for c in obj["crews"])
    frame = spark.createDataFrame(payloads)
    outbox = str(tmp_path / "outbox")
    first = deliver(frame, outbox).count()
    again = deliver(frame, outbox).count()
    assert first == again == len(payloads)

    class Flaky:
        def send(self, key, payload):
            raise RuntimeError("endpoint down")

    out2 = deliver(frame, str(tmp_path / "outbox2"), sender_factory=Flaky).toPandas()
    assert out2.api_response.isna().all() and out2.error.notna().all()


def test_crews_found_block_by_block(spark):
    """The first crews by id of each window, searched two at a time."""
    crews = [(f"c{i:02d}", f"2026-01-0{1 + i % 3} 10:00:00", i % 4 != 0) for i in range(23)]
    crews += [("c01", "2026-01-02 00:00:00", False), ("c01", "2026-01-04 00:00:00", True), ("c99", None, True)]
    log = spark.createDataFrame(crews, "crew_id string, at string, available boolean").selectExpr(
        "crew_id", "cast(at as timestamp) updated_at", "available", "'z' home_zone", "20 swaps_per_shift")
    surges = spark.createDataFrame(
        [("a", "2026-01-02 12:00:00", 20, 45), ("b", "2026-01-02 12:00:00", 10, 41), ("c", "2026-01-05 00:00:00", 5, 900),
         ("d", "2026-01-05 00:00:00", 6, 20), ("e", "2025-12-01 00:00:00", 6, 20), ("f", "2026-01-05 00:05:00", 6, 0)],
        "zone string, at string, avg_battery_level int, estimated_swaps_needed long").selectExpr(
        "zone", "cast(at as timestamp) window_time", "avg_battery_level", "estimated_swaps_needed",
        "'dispatch_battery_crew' action")
    want = python_assign(surges.toPandas(), log.toPandas())
    assert len(want) > 20
    for block in (2, 256):
        slots = assign_crews(surges, log, block=block).toPandas()
        got = slots[slots.crew_id.notna()]
        assert sorted(zip(got.zone, got.window_time, got.crew_id)) == want
        assert set(slots.zone) == set("abcdef")
    assert {r.crew_id for r in assign_crews(surges, log.where("false")).collect()} == {None}


def test_native_actions(spark, sf0001):
    actions = explain.plan_ops_actions_native(spark, sf0001).toPandas()
    assert len(actions) == operations.zone_surge_detection(spark, sf0001).count()


def test_documents_decide_native_actions(spark, sf001, tmp_path):
    """Surges are monitored unless a document covers them or the battery is critical."""
    found = operations.zone_surge_detection(spark, sf001)
    late = F.concat(F.lit("Open between 12:00 PM and 11:59 PM in "), "zone")
    surges = found.withColumns({"top_chunk_1": F.when(F.crc32("zone") % 2 == 0, late),
                                "top_chunk_2": F.lit("Starting at 8:00 AM"),
                                "top_chunk_3": F.lit(None).cast("string")})
    policy, slots, payloads = operations.payloads_of(spark, sf001, surges)
    actions = operations.native_actions(policy, slots, payloads, str(tmp_path / "outbox")).toPandas()
    assert len(actions) == found.count()
    chunk = {(r.zone, r.window_time): r.top_chunk_1 for r in surges.toPandas().itertuples()}
    kinds = set()
    for r in actions.itertuples():
        driven = chunk[r.zone, r.window_time] is not None and r.window_time.hour >= 12
        lines = r.ops_summary.split("\n")
        kinds.add((driven, r.avg_battery_level < 30))
        if driven or r.avg_battery_level < 30:
            assert lines[0].startswith(f"Dropoff surge in {r.zone}: dispatching ") and len(lines) == 3
            assert lines[1] == ("Move tasks suppressed." if driven else "Move tasks allowed.")
            assert r.api_response == '{"status": "queued"}'
        else:
            assert lines == [f"Dropoff surge in {r.zone}: monitoring only."]
            assert r.api_response is None and r.dispatch_json is None
    assert len(kinds) > 1


LABELS = ["Operations Summary:", "Dispatch JSON:", "API Response:"]


def python_sections(text):
    """Reply sections restated in Python: label to next blank-line label, fences removed."""
    if text is None:
        return (None, None, None)
    text = text.replace("\r\n", "\n")
    out = []
    for i, label in enumerate(LABELS):
        at = text.find(label)
        if at < 0:
            out.append(None)
            continue
        rest = text[at + len(label):]
        m = re.search(r"\n[ \t]*\n(?:[ \t]*\n)*(?:" + "|".join(LABELS) + ")", rest)
        body = (rest[:m.start()] if m else rest).strip()
        if i > 0:
            body = re.sub(r"^```(?:json)?", "", body)
            body = re.sub(r"```$", "", body).strip()
        out.append(body or None)
    return tuple(out)


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_reply_sections_match_python(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    raw = pd.read_parquet(os.path.join(d, "agent_replies.parquet")).drop_duplicates("reply_id")
    want = {r: python_sections(t) for r, t in zip(raw.reply_id, raw.response)}
    got = operations.extract_reply_sections(spark, d).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert (r.ops_summary, r.dispatch_json, r.api_response) == want[r.reply_id], r.reply_id


def python_requests(reply_id, text):
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return []
    if not isinstance(obj, dict):
        return []
    s = lambda o, k: o.get(k) if isinstance(o.get(k), str) else None
    n = obj.get("estimated_swaps_needed")
    n = n if isinstance(n, int) and not isinstance(n, bool) else None
    b = obj.get("move_tasks_suppressed")
    b = b if isinstance(b, bool) else None
    head = (reply_id, s(obj, "action"), s(obj, "zone"), s(obj, "reason"), n, b)
    crews = obj.get("crews")
    if not isinstance(crews, list) or not crews:
        return [(head[0], 0, *head[1:], None, None, None)]
    rows = []
    for i, c in enumerate(crews, 1):
        c = c if isinstance(c, dict) else {}
        rows.append((head[0], i, *head[1:], s(c, "crew_id"), s(c, "assigned_zone"), s(c, "priority")))
    return rows


def test_dispatch_requests_match_python(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    sections = operations.sections_of(operations.replies(spark, d)).toPandas()
    want = sorted(r for rid, t in zip(sections.reply_id, sections.dispatch_json)
                  for r in python_requests(rid, t))
    got = operations.parse_dispatch_requests(spark, d).toPandas()
    norm = lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else v
    have = sorted(tuple(norm(v) if not hasattr(v, "item") else v.item() for v in row)
                  for row in got.itertuples(index=False))
    assert len(have) == len(want) and len(want) > 0
    assert have == [tuple(norm(v) for v in w) for w in want]
