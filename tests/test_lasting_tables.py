"""Tables that runs keep adding to: surges by day, deliveries, versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetsurge.operators import actions
from fleetsurge.operators.windows import closed_windows
from fleetsurge.plans import surges
from fleetsurge.sources.events import valid_events
from fleetsurge.sources.run_table import RunTable

from oracle import spark_rows


def test_runs_are_added_once_and_whole(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "t"), "id long")
    assert table.runs() == [] and table.read().count() == 0
    assert table.add("a/1 = x", lambda now: spark.range(3))
    assert not table.add("a/1 = x", lambda now: spark.range(9))

    def broken(now):
        return spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        table.add("b", broken)
    assert table.runs() == ["a/1 = x"] and table.read().count() == 3
    assert table.add("b", lambda now: now.selectExpr("id + 10 as id"))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 10, 11, 12]
    assert sorted(r.id for r in table.read_latest().collect()) == [10, 11, 12]


def test_two_runs_at_once_keep_their_own_numbers(spark, tmp_path):
    path, inner = str(tmp_path / "t"), []

    def meanwhile(now):
        if not inner:  # another run enters while this one writes
            inner.append(RunTable(spark, path, "id long").add("other", lambda now: spark.range(1)))
        return now.unionByName(spark.range(100, 101))
    assert RunTable(spark, path, "id long").add("this", meanwhile) and inner == [True]
    rows = sorted(r.id for r in RunTable(spark, path, "id long").read().collect())
    assert rows == [0, 0, 100]  # the second try saw the other run's row


def surges_by_running_every_day(events):
    """Each day's run over all events that had arrived, as one run of the detector per day."""
    out, before = [], None
    days = [r[0] for r in events.select(F.to_date("published_at")).distinct().orderBy(F.to_date("published_at")).collect()]
    for day in days:
        seen = valid_events(events.where(F.to_date("published_at") <= F.lit(day)))
        closed = closed_windows(surges.dropoff_windows(seen), seen).select("zone", "window_time")
        found = surges.surges_from_windows(surges.dropoff_windows(seen)).join(
            closed, ["zone", "window_time"], "left_semi")
        latest = seen.select(F.max("event_ts")).first()[0]
        if before is not None:
            found = found.where(F.col("window_time") + F.expr("INTERVAL 1 MICROSECOND 5 SECONDS") > F.lit(before))
        out += spark_rows(found.withColumn("run_date", F.lit(day)))
        before = latest
    return sorted(out, key=str)


def test_daily_surges_match_separate_runs(spark, sf001, tmp_path):
    events = spark.read.parquet(os.path.join(sf001, "ride_events.parquet")).where("published_at < '2026-09-14'").cache()
    target = str(tmp_path / "surges")
    part = events.where("published_at < '2026-09-12'")
    half = surges.append_daily_surges(part, target).count()
    table = surges.append_daily_surges(events, target)
    assert half <= table.count() > 0
    assert sorted(spark_rows(table), key=str) == surges_by_running_every_day(events)
    runs = RunTable(spark, target, surges.DAILY_SURGES).runs()
    assert surges.append_daily_surges(events, target).count() == table.count()
    assert RunTable(spark, target, surges.DAILY_SURGES).runs() == runs


def test_late_rows_change_no_closed_window(spark, tmp_path):
    # Made-up events: 300 usual windows, then on day 3 a window with few dropoffs that late rows
    # of day 4 would turn into a surge.
    start, step = dt.datetime(2026, 1, 1), dt.timedelta(minutes=5)
    rows = []

    def add(window, times, published):
        at = start + window * step
        rows.extend((f"v{len(rows) + i}", at, published or at) for i in range(times))
    for window in range(1200):
        add(window, 2 + window % 2, None)
    add(700, 60, start + dt.timedelta(days=3, hours=1))
    events = spark.createDataFrame(rows, "vehicle_id string, event_ts timestamp, published_at timestamp").selectExpr(
        "vehicle_id event_id", "'a' rider_email", "'dropoff' event_type", "'z' zone", "'z' origin_zone",
        "'z' destination_zone", "vehicle_id", "50 battery_level", "1D ride_duration_minutes", "1D ride_cost",
        "event_ts", "published_at")
    assert surges.surges_from_windows(surges.dropoff_windows(events)).count() == 1
    assert surges.append_daily_surges(events, str(tmp_path / "late")).count() == 0


PAYLOADS = "zone string, window_time timestamp, dispatch_json string"


def test_each_request_is_sent_once(spark, tmp_path):
    calls = str(tmp_path / "calls")  # made-up endpoint that notes every call
    os.mkdir(calls)

    class Counting:
        def send(self, key, payload):
            with open(os.path.join(calls, key.split("|")[0]), "a") as file:
                file.write("x")
            if payload == "bad":
                raise RuntimeError("refused")
            return "ok"

    at, outbox = dt.datetime(2026, 1, 1), str(tmp_path / "outbox")
    first = spark.createDataFrame([("a", at, "{}"), ("b", at, "bad"), ("a", at, "{}")], PAYLOADS)
    more = spark.createDataFrame([("c", at, "{}")], PAYLOADS)
    for _ in range(2):
        actions.deliver(first, outbox, Counting)
    rows = {r.zone: r for r in actions.deliver(first.union(more), outbox, Counting).collect()}
    assert {z: (r.api_response, r.error) for z, r in rows.items()} == {
        "a": ("ok", None), "b": (None, "RuntimeError: refused"), "c": ("ok", None)}
    assert {name: os.path.getsize(os.path.join(calls, name)) for name in os.listdir(calls)} == {
        "a": 1, "b": 1, "c": 1}


def test_broken_run_and_repeated_task_send_nothing_again(spark, tmp_path, monkeypatch):
    at, outbox = dt.datetime(2026, 1, 1), str(tmp_path / "outbox")
    payloads = spark.createDataFrame([("a", at, "{}")], PAYLOADS)

    def breaks():
        raise RuntimeError("no connection")
    with pytest.raises(Exception, match="no connection"):
        actions.deliver(payloads, outbox, breaks)
    row = actions.deliver(payloads, outbox, breaks).first()
    assert (row.api_response, row.error) == (None, actions.UNKNOWN)

    class Second:
        @staticmethod
        def get():
            return Second

        @staticmethod
        def attemptNumber():
            return 1
    monkeypatch.setattr(actions, "TaskContext", Second)
    sent, = actions._sending(breaks)(iter([payloads.selectExpr("zone idempotency_key", "'{}' payload").toPandas()]))
    assert list(sent.error) == [actions.UNKNOWN]
