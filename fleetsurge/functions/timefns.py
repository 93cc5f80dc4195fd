"""Time-of-day helpers in UTC.

They work from epoch seconds, so the result does not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts by hour of day, as used in surge questions:
# 17-19 evening, 20-22 nightlife, 23-1 late night, 7-9 morning commute,
# 11-13 midday; every other hour (2-6, 10, 14-16) is off-peak.
DAY_PARTS = [
    ((17, 18, 19), "evening"),
    ((20, 21, 22), "nightlife"),
    ((23, 0, 1), "late_night"),
    ((7, 8, 9), "morning_commute"),
    ((11, 12, 13), "midday"),
]
OFF_PEAK = "off_peak"


def day_part_of_hour(hour: Column) -> Column:
    expr = None
    for hours, label in DAY_PARTS:
        cond = hour.isin(*hours)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OFF_PEAK))


def _seconds_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(86400))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) in UTC."""
    return F.call_function("div", _seconds_of_day(ts), F.lit(3600)).cast("int")


def minute_of_day(ts: Column) -> Column:
    """Minutes after midnight in UTC, seconds dropped."""
    return F.call_function("div", _seconds_of_day(ts), F.lit(60)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.call_function("div", F.unix_seconds(ts), F.lit(86400)))


def day_part(ts: Column) -> Column:
    """Day part of a timestamp by its hour in UTC."""
    return day_part_of_hour(utc_hour(ts))


def _minutes(ts: Column) -> Column:
    return F.lpad(F.pmod(minute_of_day(ts), F.lit(60)).cast("string"), 2, "0")


def clock12(ts: Column) -> Column:
    """``h:mm a`` in UTC: hour 1-12 without padding, two-digit minutes, AM or PM."""
    hour = utc_hour(ts)
    h12 = F.pmod(hour + 11, F.lit(12)) + 1
    return F.concat(h12.cast("string"), F.lit(":"), _minutes(ts),
                    F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")))


def clock24(ts: Column) -> Column:
    """``HH:mm`` in UTC."""
    return F.concat(F.lpad(utc_hour(ts).cast("string"), 2, "0"), F.lit(":"), _minutes(ts))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    seconds = F.pmod(_seconds_of_day(ts), F.lit(60))
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), clock24(ts),
                    F.lit(":"), F.lpad(seconds.cast("string"), 2, "0"), F.lit("."),
                    F.lpad(micros.cast("string"), 6, "0"))


def utc_instant(local: Column) -> Column:
    """A timestamp without time zone read as UTC wall-clock time."""
    return F.make_timestamp(F.year(local), F.month(local), F.dayofmonth(local), F.hour(local),
                            F.minute(local), F.date_part(F.lit("SECOND"), local), F.lit("UTC"))
