import json
import os

import pandas as pd
from pyspark.sql import functions as F

from fleetsurge.plans import ingest
from fleetsurge.schemas import EVENT_FIELDS, STRING_FIELDS
from fleetsurge.sources.jsonl import load_report, parse_event_lines
from fleetsurge.sources.records import decoded_rows, publish


def python_reason(line):
    """The loading rules restated in plain Python, as a brute-force check."""
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    for f in EVENT_FIELDS:
        if obj.get(f) is None:
            return f"missing:{f}"
        v = obj[f]
        if f in STRING_FIELDS:
            ok = isinstance(v, str)
        elif f == "battery_level":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** 31 <= v < 2 ** 31
        elif f == "event_ts":
            ok = isinstance(v, int) and not isinstance(v, bool)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        if not ok:
            return f"type:{f}"
    return None


GOOD = ('{"event_id": "EVT-000000000001", "rider_email": "a.b@example.test", "event_type": "dropoff",'
        ' "zone": "Caf\\u00e9 Row", "origin_zone": "X", "destination_zone": "Café Row",'
        ' "vehicle_id": "SC-1", "battery_level": 19, "ride_duration_minutes": 4,'
        ' "ride_cost": 2.5, "event_ts": 1788740046389, "extra": [1]}')


def small_lines(spark):
    # Made-up lines for the test: good, blank, truncated, incomplete, wrong types, null.
    rows = [
        ("f1", 1, GOOD),
        ("f1", 2, "   \t"),
        ("f1", 3, GOOD[:40]),
        ("f1", 4, GOOD.replace('"vehicle_id": "SC-1", ', "")),
        ("f2", 1, GOOD.replace('"battery_level": 19', '"battery_level": "19"')),
        ("f2", 2, GOOD.replace('"event_ts": 1788740046389', '"event_ts": "2026-09-07T00:00:00Z"')),
        ("f2", 3, GOOD.replace('"zone": "Caf\\u00e9 Row"', '"zone": null')),
        ("f2", 4, "[1, 2, 3]"),
        ("f2", 5, GOOD),
    ]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_reasons_on_small_rows(spark):
    parsed = parse_event_lines(small_lines(spark)).toPandas()
    got = dict(zip(zip(parsed.source_file, parsed.line_no), parsed.reason))
    assert ("f1", 2) not in got
    assert got[("f1", 1)] is None
    assert got[("f1", 3)] == "malformed"
    assert got[("f1", 4)] == "missing:vehicle_id"
    assert got[("f2", 1)] == "type:battery_level"
    assert got[("f2", 2)] == "type:event_ts"
    assert got[("f2", 3)] == "missing:zone"
    assert got[("f2", 4)] == "malformed"
    good = parsed[parsed.reason.isna()].iloc[0]
    assert good.zone == "Café Row" and good.battery_level == 19
    assert good.ride_duration_minutes == 4.0
    assert good.event_ts == pd.Timestamp(1788740046389, unit="ms", tz="UTC").tz_convert(None) \
        or str(good.event_ts).startswith("2026-09-07")


def test_load_report_example(spark):
    from fleetsurge.sources.jsonl import file_load_report

    lines = small_lines(spark).where(F.col("source_file") == "f1")
    row = load_report(parse_event_lines(lines)).collect()[0]
    assert (row.total, row.succeeded, row.failed) == (3, 1, 2)
    blank_only = spark.createDataFrame([("f3", 1, "  ")], "source_file string, line_no bigint, line string")
    rows = {r.source_file: (r.total, r.succeeded, r.failed)
            for r in file_load_report(lines.unionByName(blank_only)).collect()}
    assert rows == {"f1": (3, 1, 2), "f3": (0, 0, 0)}


def test_file_report_matches_loaded_rows(spark, sf001):
    report = ingest.ride_event_load_report(spark, sf001)
    totals = report.agg(F.sum("succeeded").alias("s"), F.sum("failed").alias("f")).first()
    assert totals.s == ingest.ingest_ride_event_lines(spark, sf001).count()
    assert totals.f == ingest.ride_event_quarantine(spark, sf001).count()


def test_quarantine_matches_python_rules(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "ride_event_lines.parquet"))
    pdf = pdf[~pdf.line.str.fullmatch(r"\s*")]
    want = {(f, n): python_reason(line) for f, n, line in
            zip(pdf.source_file, pdf.line_no, pdf.line)}
    got = ingest.ride_event_quarantine(spark, sf001).toPandas()
    failed = {(f, n): r for f, n, r in zip(got.source_file, got.line_no, got.reason)}
    assert failed == {k: v for k, v in want.items() if v is not None}
    loaded = ingest.ingest_ride_event_lines(spark, sf001)
    assert loaded.count() == sum(v is None for v in want.values())


def test_export_orders_and_round_trips(spark, sf001):
    out = ingest.export_ride_events_jsonl(spark, sf001).toPandas().sort_values("line_no")
    assert list(out.line_no) == list(range(1, len(out) + 1))
    keys = [(json.loads(s)["event_ts"], json.loads(s)["event_id"]) for s in out.line]
    assert keys == sorted(keys)
    assert list(json.loads(out.line.iloc[0]).keys()) == EVENT_FIELDS
    lines = spark.createDataFrame(out.assign(source_file="x")[["source_file", "line_no", "line"]])
    parsed = parse_event_lines(lines)
    assert parsed.where(F.col("reason").isNotNull()).count() == 0
    valid = spark.read.parquet(os.path.join(sf001, "ride_events.parquet")).dropna(subset=EVENT_FIELDS)
    assert parsed.select(*EVENT_FIELDS).exceptAll(valid.select(*EVENT_FIELDS)).count() == 0
    assert valid.select(*EVENT_FIELDS).exceptAll(parsed.select(*EVENT_FIELDS)).count() == 0


def test_publish_decode_round_trip(spark, sf001, tmp_path):
    events = spark.read.parquet(os.path.join(sf001, "ride_events.parquet"))
    counts = publish(events, str(tmp_path / "records"), replace=True)
    valid = events.dropna(subset=EVENT_FIELDS).select(*EVENT_FIELDS)
    assert counts["published"] == valid.count()
    assert counts["total"] == events.count()
    assert counts["failed"] == counts["total"] - counts["published"]
    records = spark.read.parquet(str(tmp_path / "records"))
    rows, decode_counts = decoded_rows(records)
    assert rows.exceptAll(valid).count() == 0 and valid.exceptAll(rows).count() == 0
    assert decode_counts.get["failed"] == 0
    again = publish(events, str(tmp_path / "records"), replace=True)
    assert spark.read.parquet(str(tmp_path / "records")).count() == again["published"]
    dry = publish(events, str(tmp_path / "dry"), dry_run=True)
    assert dry == counts and not (tmp_path / "dry").exists()


def test_records_keep_key_order(spark, sf001, tmp_path):
    events = spark.read.parquet(os.path.join(sf001, "ride_events.parquet"))
    publish(events, str(tmp_path / "records"), replace=True)
    files = sorted(p for p in os.listdir(tmp_path / "records") if p.endswith(".parquet"))
    frames = [pd.read_parquet(tmp_path / "records" / f) for f in files]
    allrec = pd.concat(frames, ignore_index=True)
    ts = allrec.value.map(lambda b: json.loads(b.decode())["event_ts"])
    for _, group in ts.groupby(allrec.key):
        assert list(group) == sorted(group)


def test_jsonl_files_round_trip(spark, sf001, tmp_path):
    from fleetsurge.plans.ingest import export_jsonl
    from fleetsurge.sources.jsonl import read_jsonl_files

    events = spark.read.parquet(os.path.join(sf001, "ride_events.parquet"))
    export_jsonl(events, str(tmp_path / "jsonl"), str(tmp_path / "work"))
    lines = read_jsonl_files(spark, str(tmp_path / "jsonl"), glob="*.txt")
    parsed = parse_event_lines(lines)
    assert parsed.where(F.col("reason").isNotNull()).count() == 0
    valid = events.dropna(subset=EVENT_FIELDS).select(*EVENT_FIELDS)
    loaded = parsed.select(*EVENT_FIELDS)
    assert loaded.exceptAll(valid).count() == 0 and valid.exceptAll(loaded).count() == 0
    files = [p for p in os.listdir(tmp_path / "jsonl") if p.endswith(".txt")]
    assert lines.where("line_no = 1").count() == len(files)


def test_markdown_folder_reader(spark, tmp_path):
    from fleetsurge.sources.markdown import prepare_documents, read_markdown

    # Made-up knowledge-base files for the test.
    folder = tmp_path / "kb" / "zone-a"
    folder.mkdir(parents=True)
    (folder / "night-market.md").write_text(
        "---\ndocument_id: nm-1\ntitle: Night Market\n---\n\nOpen 9:00 PM - 2:00 AM.\n")
    (folder / "notes.txt").write_text("not markdown")
    files = read_markdown(spark, str(tmp_path / "kb"))
    rows = prepare_documents(files).collect()
    assert len(rows) == 1
    assert rows[0].document_id == "nm-1"
    assert rows[0].chunk == "# Night Market\n\nOpen 9:00 PM - 2:00 AM."


def test_jsonl_file_stream_loads_every_line_once(spark, sf001, tmp_path):
    from fleetsurge.plans.ingest import export_jsonl
    from fleetsurge.sources.jsonl import read_jsonl_files, stream_jsonl_files
    from fleetsurge.streaming.stages import ingest_lines, start_file_sink

    events = spark.read.parquet(os.path.join(sf001, "ride_events.parquet"))
    export_jsonl(events.repartition(3), str(tmp_path / "jsonl"), str(tmp_path / "work"))
    stream = stream_jsonl_files(spark, str(tmp_path / "jsonl"), glob="*.txt", files_per_batch=1)
    query = start_file_sink(ingest_lines(stream), str(tmp_path / "out"), str(tmp_path / "ck"),
                            ["outcome"])
    query.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).select("source_file", "line_no", "line")
    want = read_jsonl_files(spark, str(tmp_path / "jsonl"), glob="*.txt").where("line != ''")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_only_whole_objects_load(spark):
    # Made-up lines with faults behind or inside the object.
    import json

    good = {"event_id": "EVT-0", "rider_email": "a@example.com", "event_type": "dropoff", "zone": "Z",
            "origin_zone": "Z", "destination_zone": "Z", "vehicle_id": "SC-1", "battery_level": 5,
            "ride_duration_minutes": 1.5, "ride_cost": 2, "event_ts": 1788739200000}
    text = json.dumps(good)
    late = json.dumps(good | {"event_ts": 1788739200000 * 10 ** 6})
    lines = [text, f" {text} ", f"{text} {text}", f"{text},{text}", f"{text} note", f"{text}] [1", "[1]", late]
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)],
                                  "source_file string, line_no long, line string")
    from fleetsurge.sources.jsonl import parse_event_lines

    reasons = {r.line_no: r.reason for r in parse_event_lines(table).collect()}
    assert reasons == {0: None, 1: None, **{i: "malformed" for i in range(2, 7)}, 7: "type:event_ts"}


def test_records_with_broken_text_are_set_aside(spark):
    from fleetsurge.sources.records import decode_records

    table = spark.createDataFrame([(b"k", b"{\"event_id\": \"\xff\"}")], "key binary, value binary")
    assert decode_records(table).first().decode_error == "malformed"
