import contextlib
import io
import re

from pyspark.sql import functions as F

from fleetsurge.operators.anomaly import detect_anomalies
from fleetsurge.plans import surges


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_batch_detector_stays_in_the_jvm(spark, sf001):
    text = plan_text(surges.zone_surges(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text and "MapInPandas" not in text
    assert "EqualTo(event_type,dropoff)" in text
    assert "IsNotNull(event_ts)" in text
    # Three shuffles: distinct vehicles, the (window, zone) aggregate, and one
    # to the zone shared by all of the detector's window functions.
    assert len(re.findall(r"hashpartitioning\(zone#\d+, \d+\)", text)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 3


def test_projection_is_pruned(spark, sf001):
    text = plan_text(surges.event_type_surges(spark, sf001))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("value" not in s and "props" not in s for s in read_schema)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    windows = surges.windowed_dropoffs(spark, sf001)
    a = detect_anomalies(windows)
    b = detect_anomalies(windows.repartition(13, "window_start"))
    cols = ["zone", "window_time", F.col("anomaly_result").alias("r")]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0


def test_future_points_do_not_change_earlier_verdicts(spark, sf001):
    windows = surges.windowed_dropoffs(spark, sf001)
    cut = F.lit("2026-09-17 00:00:00").cast("timestamp")
    early = detect_anomalies(windows.where(F.col("window_time") <= cut))
    full = detect_anomalies(windows).where(F.col("window_time") <= cut)
    cols = ["zone", "window_time", F.col("anomaly_result").alias("r")]
    assert early.select(*cols).exceptAll(full.select(*cols)).count() == 0


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from fleetsurge.plans import operations, questions, ride_events

    jobs = [questions.surge_question_text, ride_events.day_part_labels, surges.event_type_surges,
            surges.zone_surge_daily_summary, questions.retrieval_text]
    before = [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs]
    keys_before = sorted(r.idempotency_key for r in
                         operations.deliver_dispatch(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs]
        keys_after = sorted(r.idempotency_key for r in
                            operations.deliver_dispatch(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert keys_before == keys_after and keys_before
