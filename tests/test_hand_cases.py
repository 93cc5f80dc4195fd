import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetsurge.functions.text import surge_percent, surge_percent_int
from fleetsurge.functions.timefns import day_part_of_hour
from fleetsurge.operators.anomaly import detect_anomalies, select_surges, z_value
from fleetsurge.operators.windows import closed_windows, fill_gaps, window_metrics

T0 = dt.datetime(2026, 9, 7, 0, 0)


def series(spark, values, zone="z"):
    rows = [(zone, T0 + dt.timedelta(minutes=5 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "zone string, window_time timestamp, dropoff_count long")


def verdicts(df):
    return {r.window_time: r for r in df.orderBy("window_time").collect()}


def test_z_values():
    assert z_value(99.9) == pytest.approx(3.290527, abs=1e-6)
    assert z_value(99.999) == pytest.approx(4.417173, abs=1e-6)


@pytest.mark.parametrize("last,surge", [(11, True), (10, False)])
def test_history_two_four_six(spark, last, surge):
    scored = detect_anomalies(series(spark, [2, 4, 6, last]), min_training=3)
    row = scored.orderBy(F.desc("window_time")).first().anomaly_result
    assert row.forecast_value == pytest.approx(4.0)
    assert row.upper_bound == pytest.approx(10.581, abs=1e-3)
    assert row.lower_bound == pytest.approx(-2.581, abs=1e-3)
    found = select_surges(detect_anomalies(series(spark, [2, 4, 6, last]), min_training=3))
    assert found.count() == (1 if surge else 0)


@pytest.mark.parametrize("last,anomaly,surge", [(5, False, False), (6, True, True),
                                               (4, True, False)])
def test_constant_history(spark, last, anomaly, surge):
    scored = detect_anomalies(series(spark, [5] * 10 + [last]), min_training=10)
    row = scored.orderBy(F.desc("window_time")).first().anomaly_result
    assert row.is_anomaly == anomaly
    assert select_surges(scored).count() == (1 if surge else 0)


def test_warm_up_and_cap(spark):
    scored = verdicts(detect_anomalies(series(spark, [1, 2, 3, 4, 100]), min_training=3,
                                       max_training=3))
    rows = list(scored.values())
    assert all(r.anomaly_result is None for r in rows[:3])
    # History capped at the 3 previous points (2, 3, 4) for the last point.
    assert rows[4].anomaly_result.forecast_value == pytest.approx(3.0)


def test_gap_filling_gives_a_verdict(spark):
    # 287 windows with 12 empty ones in the middle, then a spike.
    values = [3] * 287 + [40]
    rows = [("z", T0 + dt.timedelta(minutes=5 * i), v) for i, v in enumerate(values)
            if not 140 <= i < 152]
    windows = spark.createDataFrame(rows, "zone string, window_time timestamp, dropoff_count long")
    windows = windows.withColumn("window_start",
                                 F.col("window_time") - F.expr("INTERVAL 4 MINUTES 59.999999 SECONDS"))
    windows = windows.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 5 MINUTES"))
    windows = windows.withColumn("avg_battery_level", F.lit(20)).withColumn(
        "unique_vehicles", F.col("dropoff_count"))
    plain = detect_anomalies(windows, min_training=286)
    assert plain.where(F.col("anomaly_result").isNotNull()).count() == 0
    filled = fill_gaps(windows)
    assert filled.count() == 288
    scored = detect_anomalies(filled, min_training=286)
    assert select_surges(scored).count() == 1


def test_percent_examples(spark):
    df = spark.createDataFrame([(41, 3), (5, 0)], "a long, e long")
    got = df.select(surge_percent(F.col("a"), F.col("e")).alias("p"),
                    surge_percent_int(F.col("a"), F.col("e")).alias("q")).collect()
    assert (got[0].p, got[0].q) == (1266.7, 1200)
    assert (got[1].p, got[1].q) == (None, None)


def test_day_parts(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    got = {r.h: r.p for r in df.select("h", day_part_of_hour(F.col("h")).alias("p")).collect()}
    assert [got[h] for h in (17, 20, 23, 0, 1, 7, 11, 2, 10, 14)] == [
        "evening", "nightlife", "late_night", "late_night", "late_night", "morning_commute",
        "midday", "off_peak", "off_peak", "off_peak"]


def test_window_edges_and_metrics(spark):
    rows = [("z", "dropoff", "v1", 19, dt.datetime(2026, 9, 7, 0, 4, 59, 999000)),
            ("z", "dropoff", "v1", 20, dt.datetime(2026, 9, 7, 0, 4, 0)),
            ("z", "dropoff", "v2", 30, dt.datetime(2026, 9, 7, 0, 5, 0))]
    df = spark.createDataFrame(
        rows, "zone string, event_type string, vehicle_id string, battery_level int, event_ts timestamp")
    got = window_metrics(df, where=F.col("event_type") == "dropoff").orderBy("window_start").collect()
    assert len(got) == 2
    assert (got[0].dropoff_count, got[0].avg_battery_level, got[0].unique_vehicles) == (2, 19, 1)


def test_pickups_close_dropoff_windows(spark):
    rows = [("z", "dropoff", "v1", 10, dt.datetime(2026, 9, 7, 0, 1)),
            ("z", "pickup", "v2", 90, dt.datetime(2026, 9, 7, 0, 7))]
    df = spark.createDataFrame(
        rows, "zone string, event_type string, vehicle_id string, battery_level int, event_ts timestamp")
    windows = window_metrics(df, where=F.col("event_type") == "dropoff")
    assert closed_windows(windows, df).count() == 1
    assert closed_windows(windows, df.where("event_type = 'dropoff'")).count() == 0


def test_cosine_and_event_driven(spark):
    from fleetsurge.functions.vectors import cosine
    from fleetsurge.plans.search_jobs import event_driven

    df = spark.createDataFrame([([1.0, 0.0], [1.0, 1.0]), ([0.0, 0.0], [1.0, 0.0]),
                                ([1.0], [1.0, 0.0])], "a array<double>, b array<double>")
    got = [r.c for r in df.select(cosine("a", "b").alias("c")).collect()]
    assert got[0] == pytest.approx(2 ** -0.5) and got[1] is None and got[2] is None
    # Made-up retrieved chunk for the test: a range from 9:00 PM to 2:00 AM.
    hits = "array(named_struct('document_id', 'd', 'chunk', 'Open 9:00 PM - 2:00 AM', 'score', 0.9D))"
    times = spark.createDataFrame([(dt.datetime(2026, 9, 8, 1, 0),), (dt.datetime(2026, 9, 8, 3, 0),)],
                                  "t timestamp")
    flags = [r.e for r in times.select(event_driven(F.expr(hits), F.col("t")).alias("e"))
             .orderBy("t").collect()]
    assert flags == [True, False]
