"""Text built from surges: percentages, the detailed question and the search text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .arith import truncated_div
from .timefns import clock12, clock24, day_part


def surge_percent(actual: Column, expected: Column) -> Column:
    """Percent above expected, rounded half up to one decimal; NULL for 0 or NULL."""
    ratio = (actual - expected).cast("double") / expected.cast("double") * F.lit(100.0)
    return F.when(expected != 0, F.round(ratio, 1))


def surge_percent_int(actual: Column, expected: Column) -> Column:
    """The same in integer division, truncated toward zero, times 100."""
    return F.when(expected != 0, truncated_div(actual - expected, expected) * F.lit(100))


def signed_percent(percent: Column) -> Column:
    """``+12.5%`` / ``-3.0%``, or ``n/a`` for NULL."""
    sign = F.when(percent < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.coalesce(
        F.concat(sign, F.format_string("%.1f", F.abs(percent)), F.lit("%")), F.lit("n/a"))


def surge_question(zone: Column, window_time: Column, expected: Column, actual: Column,
                   percent: Column, battery: Column) -> Column:
    """The detailed question shown to the explainer."""
    part = F.regexp_replace(day_part(window_time), "_", " ")
    return F.concat(
        F.lit("Dropoff surge in "), zone, F.lit(" at "), clock12(window_time),
        F.lit(" ("), clock24(window_time), F.lit(" UTC) during "), part,
        F.lit(" hours. Expected "), expected.cast("string"), F.lit(" dropoffs, saw "),
        actual.cast("string"), F.lit(" ("), signed_percent(percent),
        F.lit("). Mean battery of parked scooters: "), battery.cast("string"),
        F.lit("%. Which events or gatherings in "), zone, F.lit(" could draw a crowd now?"))


def retrieval_text(zone: Column, window_time: Column) -> Column:
    """The short text embedded to search the knowledge base: zone and time only."""
    return F.concat(F.lit("Dropoff surge in "), zone, F.lit(" at "), clock12(window_time),
                    F.lit(". Which events in "), zone, F.lit(" could draw a crowd?"))
