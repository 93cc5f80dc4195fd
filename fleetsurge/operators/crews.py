"""The crew change log: current roster, state as of a time, and crew assignment.

A crew's state at a time is its latest log row with ``updated_at`` at or
before that time. Rows tied at the same ``updated_at`` that differ are
resolved by taking the greatest ``(available, home_zone, swaps_per_shift)``
with NULL lowest. The resolution is a ``max(struct(...))`` aggregation, which
Spark combines partially before the shuffle, so a crew with a very long log
does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .ordering import number_in_order

STATE = ["available", "home_zone", "swaps_per_shift"]
DAY = 86400
BLOCK = 256  # crews searched together


def _resolved_log(log: DataFrame) -> DataFrame:
    """One row per (crew_id, updated_at), ties resolved."""
    return (log.where(F.col("updated_at").isNotNull())
            .groupBy("crew_id", "updated_at")
            .agg(F.max(F.struct(*STATE)).alias("s"))
            .select("crew_id", "updated_at", *[F.col(f"s.{c}").alias(c) for c in STATE]))


def current_roster(log: DataFrame) -> DataFrame:
    """One row per crew with the state of its latest log row."""
    latest = (log.where(F.col("updated_at").isNotNull())
              .groupBy("crew_id")
              .agg(F.max(F.struct("updated_at", *STATE)).alias("s")))
    return latest.select("crew_id", F.col("s.home_zone").alias("home_zone"),
                         F.col("s.available").alias("available"),
                         F.col("s.swaps_per_shift").alias("swaps_per_shift"),
                         F.col("s.updated_at").alias("updated_at"))


def upsert_roster(roster: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge new log rows into an existing roster by ``crew_id``."""
    cols = ["crew_id", "home_zone", "available", "swaps_per_shift", "updated_at"]
    merged = changes.select(*cols) if roster is None else roster.select(*cols).unionByName(
        changes.select(*cols))
    return current_roster(merged)


def state_intervals(log: DataFrame) -> DataFrame:
    """Each crew state with the half-open time interval ``[valid_from, valid_to)`` it holds."""
    resolved = _resolved_log(log)
    w = Window.partitionBy("crew_id").orderBy("updated_at")
    return resolved.select(
        "crew_id", *STATE, F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"))


def _day(ts):
    return F.call_function("div", F.unix_seconds(ts), F.lit(DAY))


def first_available(log: DataFrame, wanted: DataFrame, time: str = "window_time",
                    block: int = BLOCK) -> DataFrame:
    """``(time, crew_id, _pos)``: the first ``_wanted`` crews, by id, available at each time.

    Crews are numbered by id and searched in stretches that grow fourfold, from
    ``block`` crews on. Only times that still lack crews go on to the next
    stretch, so the rows formed follow the crews that are taken, not all times
    and all crews. A crew's state at a time is found by an equi-join on the day
    and the block of crews, filtered to the state's interval.
    """
    spark = log.sparkSession
    work = new_work_dir(spark, "crew_search")
    intervals = state_intervals(log).where(F.col("available"))
    crews = number_in_order(intervals.select("crew_id").distinct(), ["crew_id"], work + "/crews")
    blocks = F.call_function("div", F.col("line_no") - 1, F.lit(block))
    intervals.join(crews.select("crew_id", blocks.alias("_block")), "crew_id") \
        .select("crew_id", "_block", "valid_from", "valid_to").write.parquet(work + "/states")
    states = spark.read.parquet(work + "/states")
    last = states.agg(F.max("_block")).first()[0]
    lacking = wanted.where("_wanted > 0").select(F.col(time).alias("_t"), "_wanted",
                                                  F.lit(0).cast("long").alias("_had"))
    lacking.write.parquet(work + "/lacking/0")
    found, start, size = [], 0, 1
    while last is not None and start <= last:
        lacking = spark.read.parquet(f"{work}/lacking/{start}")
        if lacking.isEmpty():
            break
        end = min(start + size - 1, last)
        asked = lacking.select("*", _day(F.col("_t")).alias("_day"),
                               F.explode(F.sequence(F.lit(start), F.lit(end)).cast("array<long>")).alias("_block"))
        hits = _covering(states.where(F.col("_block").between(start, end)), asked)
        place = F.row_number().over(Window.partitionBy("_t").orderBy("crew_id")) - 1
        found.append(f"{work}/found/{start}")
        hits.withColumn("_pos", F.col("_had") + place).where("_pos < _wanted").select(
            F.col("_t").alias(time), "crew_id", "_pos").write.parquet(found[-1])
        got = spark.read.parquet(found[-1]).groupBy(F.col(time).alias("_t")).agg(F.count("*").alias("_got"))
        start, size = end + 1, 4 * size
        lacking.join(got, "_t", "left").select(
            "_t", "_wanted", (F.col("_had") + F.coalesce("_got", F.lit(0))).alias("_had")) \
            .where("_had < _wanted").write.parquet(f"{work}/lacking/{start}")
    if not found:
        return wanted.select(time, F.lit("").alias("crew_id"), F.lit(0).cast("long").alias("_pos")).where("false")
    return spark.read.parquet(*found)


def _covering(states: DataFrame, asked: DataFrame) -> DataFrame:
    """Each asked time with the states of its block that hold then.

    A state is listed under each day that it spans, up to the last one asked for.
    """
    last_day = asked.select(F.max("_day")).scalar()
    first = _day(F.col("valid_from"))
    until = F.least(F.coalesce(_day(F.col("valid_to")), last_day), last_day)
    by_day = states.where(first <= last_day).withColumn(
        "_day", F.explode(F.sequence(first, F.greatest(first, until))))
    return by_day.join(asked, ["_day", "_block"]).where(
        (F.col("valid_from") <= F.col("_t"))
        & (F.col("valid_to").isNull() | (F.col("_t") < F.col("valid_to"))))


def assign_crews(dispatched: DataFrame, log: DataFrame, swaps_per_crew: int = 20,
                 time: str = "window_time", block: int = BLOCK) -> DataFrame:
    """Give each dispatched surge its crews, lowest battery first, each crew once per window.

    The surges of a window, ordered by battery then zone, claim consecutive
    ranges of its available crews in ``crew_id`` order: a surge's range starts
    after the crews claimed by the surges before it. Each surge is expanded only
    into crews that were found, then joined to them on ``(window, position)``.
    Returns ``zone, window_time, crews_needed, crew_id`` (NULL crew for none).
    """
    need = F.when(F.col("estimated_swaps_needed") > 0,
                  F.call_function("div", F.col("estimated_swaps_needed") + swaps_per_crew - 1,
                                  F.lit(swaps_per_crew))).otherwise(F.lit(0)).cast("long")
    surges = dispatched.select("zone", time, "avg_battery_level",
                               need.alias("crews_needed"))
    order = Window.partitionBy(time).orderBy(F.col("avg_battery_level").asc_nulls_last(), "zone")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    surges = surges.withColumn("_start", F.coalesce(F.sum("crews_needed").over(before), F.lit(0)))
    wanted = surges.groupBy(time).agg(F.sum("crews_needed").alias("_wanted"))
    numbered = first_available(log, wanted, time, block)
    counts = numbered.groupBy(time).agg(F.count(F.lit(1)).alias("_n"))
    sized = surges.join(counts, time, "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    end = F.least(F.col("_start") + F.col("crews_needed"), F.col("_n"))
    slots = sized.withColumn("_pos", F.explode_outer(F.when(
        end > F.col("_start"), F.sequence(F.col("_start"), end - 1))))
    return (slots.join(numbered, [time, "_pos"], "left")
            .select("zone", time, "crews_needed", "crew_id", "_pos"))
