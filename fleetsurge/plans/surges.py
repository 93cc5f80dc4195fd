"""Jobs from ride events to windowed counts, anomaly scores and surges.

Each job takes ``(spark, data_dir)`` and reads the tables it needs from
``data_dir``. The plan is: scan (only the needed columns, validity filter
pushed into the scan) -> partial + final aggregation per (window, zone) ->
one ordered window per zone for the detector -> filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefns import utc_date, utc_instant
from ..operators.anomaly import (detect_anomalies, flatten_result, season_phase,
                                 select_surges)
from ..operators.windows import closed_windows, fill_gaps, integer_mean, window_metrics
from ..schemas import SURGE_COLUMNS, WINDOWED_COLUMNS
from ..session import new_work_dir
from ..sources.events import valid_events
from ..sources.run_table import RunTable
from ..sources.sinks import materialize
from ..sources.tables import read_table

DROPOFF = "dropoff"
PICKUP = "pickup"


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(read_table(spark, data_dir, "ride_events"))


def dropoff_windows(events: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Dropoffs per zone and window: count, integer mean battery, distinct vehicles.

    ``event_type`` and ``zone`` are compared exactly, as stored.
    """
    return window_metrics(events, size=size, where=F.col("event_type") == DROPOFF).select(
        *WINDOWED_COLUMNS)


def surges_from_windows(windows: DataFrame, min_training: int = 286, max_training: int = 7000,
                        confidence: float = 99.9, keys=("zone",), where: Column | None = None) -> DataFrame:
    scored = detect_anomalies(windows, value="dropoff_count", time="window_time", keys=list(keys),
                              confidence=confidence, min_training=min_training,
                              max_training=max_training)
    found = select_surges(scored if where is None else scored.where(where))
    return found.select(*[k for k in keys if k not in SURGE_COLUMNS], *SURGE_COLUMNS)


def scores_from_windows(windows: DataFrame, keys=("zone",), min_training: int = 286,
                        max_training: int = 7000, confidence: float = 99.999) -> DataFrame:
    scored = detect_anomalies(windows, keys=list(keys), confidence=confidence,
                              min_training=min_training, max_training=max_training)
    return flatten_result(scored).select(
        "zone", "window_time", "dropoff_count",
        "forecast_value", "upper_bound", "lower_bound", "is_anomaly")


# ---------------------------------------------------------------- jobs


def windowed_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoffs per zone and 5-minute window over valid ride events."""
    return dropoff_windows(_valid(spark, data_dir))


def zone_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, pickup, dropoff and other valid events per zone and 5-minute window."""
    events = _valid(spark, data_dir)
    et = F.col("event_type")
    grouped = events.groupBy(F.window("event_ts", "5 minutes").alias("w"), "zone").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(et == PICKUP).alias("pickups"),
        F.count_if(et == DROPOFF).alias("dropoffs"),
    )
    return grouped.select(
        "zone", F.col("w.start").alias("window_start"), "events", "pickups", "dropoffs",
        (F.col("events") - F.col("pickups") - F.col("dropoffs")).alias("other"))


def closed_windowed_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoff windows that a 5-second watermark over all valid events has closed."""
    events = _valid(spark, data_dir)
    return closed_windows(dropoff_windows(events), events, delay="5 seconds")


def zone_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone window scored at 99.999% confidence, all rows kept."""
    return scores_from_windows(windowed_dropoffs(spark, data_dir), confidence=99.999)


def zone_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upward dropoff surges per zone and 5-minute window (not stored)."""
    return surges_from_windows(windowed_dropoffs(spark, data_dir))


def zone_surge_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect surges and append them to the ``zone_anomalies`` table.

    The table is created on first write and read back, so the returned frame is
    what was stored.
    """
    target = new_work_dir(spark, "zone_anomalies") + "/table"
    return materialize(zone_surges(spark, data_dir), target, mode="append")


def arrivals_by_day(events: DataFrame) -> DataFrame:
    """What each day's arrivals add to every zone and 5-minute dropoff window.

    Summed up to a day, the columns give the counts over all events that had
    arrived by then. A vehicle is counted on the day that first brought one of
    its dropoffs in the window.
    """
    window = F.window("event_ts", "5 minutes")
    per_vehicle = (events.where(F.col("event_type") == DROPOFF)
                   .groupBy("zone", window.alias("w"), "vehicle_id",
                            utc_date(F.col("published_at")).alias("day"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("battery_level").cast("long")).alias("b")))
    first = F.row_number().over(Window.partitionBy("zone", "w", "vehicle_id").orderBy("day")) == 1
    return per_vehicle.withColumn("first", first).groupBy("zone", "w", "day").agg(
        F.sum("n").alias("dropoffs"), F.sum("b").alias("battery"), F.count_if("first").alias("vehicles"))


def surges_by_run(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """The surges that each run adds: those in windows that closed since the run before.

    ``runs`` has a row for each ``run_date`` with the times (microseconds)
    between which windows closed. A window closed earlier stays as it was judged;
    late events only count in the history of later windows.
    """
    windows = (arrivals.join(F.broadcast(runs), F.col("day") <= F.col("run_date"))
               .groupBy("run_date", "closed_after", "closed_until", "zone", "w")
               .agg(*[F.sum(c).alias(c) for c in ("dropoffs", "battery", "vehicles")])
               .select("run_date", "closed_after", "closed_until", "zone",
                       F.unix_micros("w.end").alias("end"), F.window_time("w").alias("window_time"),
                       F.col("dropoffs").alias("dropoff_count"),
                       integer_mean(F.col("battery"), F.col("dropoffs")).alias("avg_battery_level"),
                       F.col("vehicles").alias("unique_vehicles")))
    closed = (F.col("end") > F.col("closed_after")) & (F.col("end") <= F.col("closed_until"))
    return surges_from_windows(windows, keys=["run_date", "zone"], where=closed).select(
        *SURGE_COLUMNS, "run_date")


# Days of a backlog that go through the detector together.
_DAYS_AT_ONCE = 20
DAILY_SURGES = ("zone string, window_time timestamp, dropoff_count bigint, avg_battery_level int, "
                "unique_vehicles bigint, expected_dropoffs bigint, upper_bound double, "
                "lower_bound double, is_surge boolean, run_date date")


def append_daily_surges(events: DataFrame, target: str) -> DataFrame:
    """Bring the surge table at ``target`` up to date: one run for each day of arrivals it lacks.

    ``events`` are all ride events, valid or not. The table is created if it
    does not exist; rows that it has never change.
    """
    spark = events.sparkSession
    valid = valid_events(events)
    arrivals = materialize(arrivals_by_day(valid), new_work_dir(spark, "arrivals"))
    reached = valid.groupBy(utc_date(F.col("published_at")).alias("day")).agg(
        F.max(F.unix_micros("event_ts")).alias("latest"))
    days = events.select(utc_date(F.col("published_at")).alias("day")).distinct().join(
        reached, "day", "left").orderBy("day").collect()  # one row per day
    table = RunTable(spark, target, DAILY_SURGES)
    done, missing, before = set(table.runs()), [], -2 ** 62
    for day, latest in days:
        until = before if latest is None else max(before, latest - 5_000_000)
        if day.isoformat() not in done:
            missing.append((day, before, until))
        before = until
    for start in range(0, len(missing), _DAYS_AT_ONCE):
        some = missing[start:start + _DAYS_AT_ONCE]
        runs = spark.createDataFrame(some, "run_date date, closed_after long, closed_until long")
        found = materialize(surges_by_run(arrivals, runs), new_work_dir(spark, "daily_surges"))
        for day, *_ in some:
            table.add(day.isoformat(), lambda _: found.where(F.col("run_date") == F.lit(day)))
    return table.read()


def daily_surge_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The lasting surge table after a run for every day of arrivals.

    Name the ``target`` to go on with a table from run to run.
    """
    return append_daily_surges(read_table(spark, data_dir, "ride_events"),
                               target or new_work_dir(spark, "daily_surges"))


def capped_history_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surges against the last day (288 windows) of history, warm-up 100."""
    return surges_from_windows(windowed_dropoffs(spark, data_dir), min_training=100,
                               max_training=288)


def seasonal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores against the same 5-minute slot of earlier UTC days (warm-up 7)."""
    windows = windowed_dropoffs(spark, data_dir).withColumn(
        "_phase", season_phase(F.col("window_start"), 300, 288))
    return scores_from_windows(windows, keys=("zone", "_phase"), min_training=7,
                               max_training=7000, confidence=99.9)


def gap_filled_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed dropoffs with zero rows for each zone's empty windows."""
    return fill_gaps(windowed_dropoffs(spark, data_dir)).select(*WINDOWED_COLUMNS)


def gap_filled_surge_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surges with empty windows counted as zero in each zone's history."""
    return surges_from_windows(gap_filled_dropoffs(spark, data_dir))


def hourly_zone_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone surges in one-hour windows with a 20-point warm-up."""
    windows = dropoff_windows(_valid(spark, data_dir), size="1 hour")
    return surges_from_windows(windows, min_training=20)


def event_type_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per event type of the shared ``events`` table, scored per type."""
    events = (read_table(spark, data_dir, "events")
              .where(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
              .select("event_type", utc_instant(F.col("ts")).alias("event_ts")))
    counts = window_metrics(events, keys=["event_type"], size="1 hour", count_name="event_count",
                            avg_of=None, distinct_of=None)
    scored = detect_anomalies(counts, value="event_count", keys=["event_type"],
                              min_training=20, max_training=7000, confidence=99.9)
    return select_surges(scored, value="event_count", expected_name="expected_count").select(
        "event_type", "window_time", "event_count", "expected_count", "upper_bound", "lower_bound")


def ride_view(events: DataFrame) -> DataFrame:
    """The shared ``events`` table seen as rides.

    zone = 'z' || user_id mod 8; 'click' and 'view' are dropoffs; the vehicle is
    the user; the battery is the integer key ``k`` of the JSON ``props``.
    """
    return (events
            .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()
                   & F.col("event_type").isNotNull())
            .select(
                F.concat(F.lit("z"), F.pmod(F.col("user_id"), F.lit(8)).cast("string")).alias("zone"),
                F.when(F.col("event_type").isin("click", "view"), F.lit(DROPOFF))
                 .otherwise(F.lit(PICKUP)).alias("event_type"),
                F.col("user_id").cast("string").alias("vehicle_id"),
                F.get_json_object("props", "$.k").try_cast("int").alias("battery_level"),
                utc_instant(F.col("ts")).alias("event_ts")))


def ride_view_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone surge detection over the shared ``events`` table seen as rides."""
    rides = ride_view(read_table(spark, data_dir, "events"))
    return surges_from_windows(dropoff_windows(rides))


def daily_summary(found: DataFrame) -> DataFrame:
    """Per zone and UTC day: surges, total dropoffs above expected, lowest mean battery."""
    return (found.groupBy("zone", utc_date(F.col("window_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("surges"),
                 F.sum(F.col("dropoff_count") - F.col("expected_dropoffs")).alias("excess_dropoffs"),
                 F.min("avg_battery_level").alias("lowest_battery")))


def zone_surge_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily operations review of zone surges."""
    return daily_summary(zone_surges(spark, data_dir))
