import os

import pandas as pd
from pyspark.sql import functions as F

from fleetsurge.operators.actions import read_outbox
from fleetsurge.plans import ingest, search_jobs, streams, surges
from fleetsurge.schemas import EVENT_FIELDS
from fleetsurge.sources.tables import read_table
from fleetsurge.streaming.replay import land, stage_in_order
from tests.test_retrieval import as_dict, same_hits


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def micros(series: pd.Series) -> pd.Series:
    epoch = pd.Timestamp("1970-01-01", tz="UTC") if series.dt.tz is not None \
        else pd.Timestamp("1970-01-01")
    return (series - epoch) // pd.Timedelta(microseconds=1)


def on_time_windows(events_pdf: pd.DataFrame, delay_s: int = 5) -> dict:
    """Brute force: windows holding an on-time valid dropoff, with on-time and full counts.

    A valid row is late when its window end is at or before the largest valid
    event time published strictly before it, minus the delay.
    """
    valid = events_pdf.dropna(subset=EVENT_FIELDS).sort_values("published_at")
    ts = micros(valid.event_ts)
    prior = []
    best = None
    last_pub = None
    pending = None
    for pub, t in zip(valid.published_at, ts):
        if pub != last_pub:
            best = pending if best is None else (best if pending is None else max(best, pending))
            last_pub = pub
        prior.append(best)
        pending = t if pending is None else max(pending, t)
    valid = valid.assign(prior=prior, ts=ts)
    size = 300_000_000
    valid["start"] = valid.ts // size * size
    end = valid.start + size
    late = valid.prior.notna() & (end <= valid.prior.fillna(0) - delay_s * 1_000_000)
    drops = valid[valid.event_type == "dropoff"].assign(late=late)
    top = ts.max() - delay_s * 1_000_000
    out = {}
    for (zone, start), g in drops.groupby(["zone", "start"]):
        if start + size <= top and (~g.late).any():
            out[(zone, start)] = ((~g.late).sum(), len(g))
    return out


def check_windows(spark, path, expected):
    got = spark.read.parquet(path).toPandas()
    keys = list(zip(got.zone, micros(got.window_start)))
    assert len(keys) == len(set(keys))
    counts = dict(zip(keys, got.dropoff_count))
    for key, (on_time, full) in expected.items():
        assert key in counts, key
        assert on_time <= counts[key] <= full, key


def test_event_streams_restart(spark, sf001):
    events = read_table(spark, sf001, "ride_events")
    expected = on_time_windows(pd.read_parquet(os.path.join(sf001, "ride_events.parquet")))
    parts = stage_in_order(events, "published_at", 8)
    whole = streams.new_run(spark, "whole")
    land(spark, parts, whole.path("landing"))
    for stage in (streams.windowed_stream, streams.surge_stream, streams.ingest_event_stream):
        stage(spark, whole, events.schema)

    parts = stage_in_order(events, "published_at", 8)
    split = streams.new_run(spark, "split")
    land(spark, parts, split.path("landing"), 0, 3)
    for stage in (streams.windowed_stream, streams.surge_stream, streams.ingest_event_stream):
        stage(spark, split, events.schema)
    land(spark, parts, split.path("landing"), 3)
    for stage in (streams.windowed_stream, streams.surge_stream, streams.ingest_event_stream):
        stage(spark, split, events.schema)

    for run in (whole, split):
        check_windows(spark, run.path("windows"), expected)
        windows = spark.read.parquet(run.path("windows"))
        detected = spark.read.parquet(run.path("surges"))
        batch = surges.surges_from_windows(windows)
        assert same(detected.select(*batch.columns), batch)
        full = surges.windowed_dropoffs(spark, sf001).select(
            "zone", "window_start", F.col("dropoff_count").alias("full"))
        assert windows.join(full, ["zone", "window_start"]).where(
            F.col("dropoff_count") > F.col("full")).count() == 0

    valid = events.dropna(subset=EVENT_FIELDS).select(*EVENT_FIELDS)
    for run in (whole, split):
        ingested = spark.read.parquet(run.path("ingested"))
        assert same(ingested.where("outcome = 'events'").select(*EVENT_FIELDS), valid)
        assert ingested.where("outcome = 'quarantine'").count() == events.count() - valid.count()


def test_landing_moves_ordered_files(spark):
    rows = spark.range(100).selectExpr("99 - id as at")
    parts = stage_in_order(rows, "at", 2, rows_per_file=30)
    landing = streams.new_run(spark, "moved").path("landing")
    landed = land(spark, parts, landing)
    assert len(landed) == 4 and not any(os.path.exists(p.removeprefix("file:")) for p in parts)
    times = [os.path.getmtime(p.removeprefix("file:")) for p in landed]
    assert times == sorted(set(times))
    assert [r.at for p in landed for r in spark.read.parquet(p).collect()] == list(range(100))


def test_line_stream_equals_batch_load(spark, sf001):
    got = streams.ride_event_lines_stream_ingest(spark, sf001, slices=3)
    want = ingest.ingest_ride_event_lines(spark, sf001)
    assert same(got, want.select(*got.columns))


def test_question_stream_equals_exact_search(spark, sf001):
    got = streams.question_search_stream(spark, sf001, slices=2)
    rows = read_table(spark, sf001, "surge_questions").count()
    assert got.count() == rows
    exact = search_jobs.exact_top3_search(spark, sf001)
    same_hits(as_dict(got), as_dict(exact))


def test_document_stream_appends_raw_chunks(spark, sf001):
    got = streams.index_documents_stream(spark, sf001, slices=2)
    files = read_table(spark, sf001, "kb_documents")
    ok = files.where(F.col("content").rlike(r"[\p{L}\p{N}]"))
    assert got.count() == ok.count()
    assert same(got.select("chunk"), ok.select(F.col("content").alias("chunk")))
    assert os.path.sep not in "".join(r.document_id for r in got.select("document_id").collect())


def test_action_stream_restart_delivers_once(spark, sf001):
    from fleetsurge.plans.streams import action_stream, surge_stream
    events = read_table(spark, sf001, "ride_events")
    crews = read_table(spark, sf001, "crews")
    parts = stage_in_order(events, "published_at", 8)
    run = streams.new_run(spark, "actions-restart")
    land(spark, parts, run.path("landing"), 0, 5)
    surge_stream(spark, run, events.schema)
    action_stream(spark, run, "surges", crews)
    land(spark, parts, run.path("landing"), 5)
    surge_stream(spark, run, events.schema)
    action_stream(spark, run, "surges", crews)
    found = spark.read.parquet(run.path("surges"))
    actions = spark.read.parquet(run.path("actions")).drop("batch_id")
    assert actions.count() == found.count()
    assert same(actions.select("zone", "window_time"), found.select("zone", "window_time"))
    outbox = read_outbox(spark, run.path("outbox"))
    assert outbox.count() == outbox.select("idempotency_key").distinct().count() == found.count()


def test_approximate_stream_equals_exact_on_small_index(spark, sf001):
    # The sf0.01 vector table has fewer than 500 valid entries, so the
    # candidate budget covers the whole index.
    got = streams.approximate_question_search_stream(spark, sf001, slices=2)
    assert got.count() == read_table(spark, sf001, "surge_questions").count()
    same_hits(as_dict(got), as_dict(search_jobs.exact_top3_search(spark, sf001)))


def test_explain_stage_keeps_each_surge_once(spark, sf001):
    from fleetsurge.plans.streams import explain_stream, knowledge_index, surge_stream
    events = read_table(spark, sf001, "ride_events")
    run = streams.new_run(spark, "explain-once")
    land(spark, stage_in_order(events, "published_at", 4), run.path("landing"))
    surge_stream(spark, run, events.schema)
    explain_stream(spark, run, knowledge_index(spark, sf001, run))
    found = spark.read.parquet(run.path("surges"))
    enriched = spark.read.parquet(run.path("enriched"))
    cols = ["zone", "window_time", "dropoff_count", "expected_dropoffs", "avg_battery_level",
            "unique_vehicles"]
    assert enriched.count() == found.count()
    assert same(enriched.select(*cols), found.select(*cols))
    assert enriched.where(F.col("anomaly_reason").isNull()).count() == 0
