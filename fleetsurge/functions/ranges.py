"""Clock-time ranges stated in prose, and whether they cover a time of day.

A time is ``h:mm`` (hour 1-12, optional leading zero) followed by optional
spaces and AM or PM in any case; 12 AM is midnight. A range is
``between T1 and T2`` or ``T1`` and ``T2`` joined by a hyphen, an en dash, an
em dash or ``to``. Single times are not ranges. Matches are found left to
right without overlap by one regular expression, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME = r"(?<![0-9])(?:0?[1-9]|1[0-2]):[0-5][0-9] *(?i:[ap]m)"
RANGE = rf"(?:(?i:between) +{TIME} +(?i:and) +{TIME})|(?:{TIME} *(?:-|–|—|(?i:to)) *{TIME})"


def _minutes(t: Column) -> Column:
    hour = F.regexp_extract(t, r"([0-9]+):", 1).cast("int")
    minute = F.regexp_extract(t, r":([0-9]{2})", 1).cast("int")
    pm = F.lower(F.regexp_extract(t, r"([AaPp])[Mm]", 1)) == "p"
    return (F.pmod(hour, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))) * 60 + minute


def time_ranges(text: Column) -> Column:
    """Array of struct(start_minute, end_minute, crosses_midnight), left to right."""
    matches = F.regexp_extract_all(text, F.lit(RANGE), 0)

    def to_range(m):
        times = F.regexp_extract_all(m, F.lit(TIME), 0)
        start = _minutes(times[0])
        end = _minutes(times[1])
        return F.struct(start.alias("start_minute"), end.alias("end_minute"),
                        (end < start).alias("crosses_midnight"))

    return F.transform(matches, to_range)


def covers(r: Column, minute: Column) -> Column:
    """Whether a range covers a minute of the day, wrapping past midnight."""
    start, end = r["start_minute"], r["end_minute"]
    return F.when(r["crosses_midnight"], (minute >= start) | (minute <= end)).otherwise(
        (minute >= start) & (minute <= end))
