"""Event-time window aggregation, closed-window selection and gap filling.

Windows are tumbling, half-open ``[start, end)`` and aligned to the epoch;
``window_time`` is the window end minus one microsecond. The same functions
serve batch and streaming inputs: on a stream, exact distinct counts are not
supported by Spark, so the distinct count is taken as the size of the
collected set, which is exact as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import floor_div, truncated_div


def _duration_seconds(size: str) -> int:
    amount, unit = size.split()
    unit = unit.rstrip("s").lower()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * factor


def window_metrics(df: DataFrame, time: str = "event_ts", keys: Sequence[str] = ("zone",),
                   size: str = "5 minutes", where: Column | None = None,
                   count_name: str = "dropoff_count",
                   avg_of: str | None = "battery_level", avg_name: str = "avg_battery_level",
                   distinct_of: str | None = "vehicle_id",
                   distinct_name: str = "unique_vehicles") -> DataFrame:
    """Count rows per key and window, with an integer mean and a distinct count.

    ``where`` filters rows before grouping, so a window without matching rows
    has no output row. The mean is ``sum div count`` (truncated toward zero)
    and is NULL when no row carries the averaged value. Spark aggregates
    partially before the shuffle on ``(window, keys)``, so a hot key is
    combined map-side.
    """
    rows = df if where is None else df.where(where)
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if avg_of is not None:
        aggs.append(F.sum(F.col(avg_of).cast("long")).alias("_avg_sum"))
        aggs.append(F.count(avg_of).alias("_avg_n"))
    if distinct_of is not None:
        if df.isStreaming:
            aggs.append(F.size(F.collect_set(distinct_of)).cast("long").alias(distinct_name))
        else:
            aggs.append(F.count_distinct(distinct_of).alias(distinct_name))
    grouped = rows.groupBy(F.window(time, size).alias("window"), *keys).agg(*aggs)
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.window_time("window").alias("window_time"),
        *keys,
        count_name,
        *([integer_mean(F.col("_avg_sum"), F.col("_avg_n")).alias(avg_name)]
          if avg_of is not None else []),
        *([distinct_name] if distinct_of is not None else []),
    )


def integer_mean(total: Column, count: Column) -> Column:
    """``total div count`` truncated toward zero, as an int; NULL for no values."""
    return F.when(count > 0, truncated_div(total, count).cast("int"))


def closed_windows(metrics: DataFrame, events: DataFrame, time: str = "event_ts",
                   delay: str = "5 seconds") -> DataFrame:
    """Windows a watermark ``delay`` behind the latest event has closed.

    The watermark follows the largest event time over all given events, of any
    type, so rows that do not count toward a window still advance it. The
    maximum is a scalar subquery, evaluated once; no join is planned.
    """
    latest = events.select(F.max(time)).scalar()
    seconds = _duration_seconds(delay)
    return metrics.where(F.col("window_end") <= latest - F.make_dt_interval(secs=F.lit(seconds)))


def fill_gaps(metrics: DataFrame, keys: Sequence[str] = ("zone",), size: str = "5 minutes",
              zero_cols: Sequence[str] = ("dropoff_count", "unique_vehicles"),
              null_cols: Sequence[str] = ("avg_battery_level",)) -> DataFrame:
    """Add zero rows for empty windows between each key's first and last window.

    Each present window is exploded into itself and the empty windows up to the
    key's next present one. The input is read once, without a join or a global
    calendar, and the work is partitioned by key like the detector that follows.
    """
    step = F.make_dt_interval(secs=F.lit(_duration_seconds(size)))
    following = F.lead("window_start").over(Window.partitionBy(*keys).orderBy("window_start"))
    last = F.greatest(F.col("window_start"), F.coalesce(F.col("_next") - step, F.col("window_start")))
    filled = metrics.withColumn("_next", following).withColumn(
        "_start", F.explode(F.sequence(F.col("window_start"), last, step)))
    present = F.col("_start") == F.col("window_start")
    times = {"window_start": F.col("_start"), "window_end": F.col("_start") + step,
             "window_time": F.col("_start") + step - F.expr("INTERVAL 1 MICROSECOND")}

    def value(name: str) -> Column:
        if name in times or name in keys:
            return times.get(name, F.col(name))
        empty = F.lit(0 if name in zero_cols else None).cast(metrics.schema[name].dataType)
        return F.when(present, F.col(name)).otherwise(empty)

    return filled.select(*[value(name).alias(name) for name in metrics.columns])


def window_index(ts: Column, origin: Column, size_seconds: int) -> Column:
    """``floor((ts - origin) / size)``, negative before the origin."""
    micros = F.unix_micros(ts) - F.unix_micros(origin)
    return floor_div(micros, size_seconds * 1_000_000)


def window_start_of(index: Column, origin: Column, size_seconds: int) -> Column:
    """Start of window ``index`` counted from ``origin``."""
    return F.timestamp_micros(F.unix_micros(origin) + index * F.lit(size_seconds * 1_000_000))
