"""Exact integer arithmetic on long columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_div(a: Column, b: Column) -> Column:
    """Integer division of longs truncated toward zero, exact at any magnitude."""
    magnitude = floor_div(F.abs(a), F.abs(b))
    return F.when((a < 0) != (b < 0), -magnitude).otherwise(magnitude)


def floor_div(a: Column, b) -> Column:
    """Floor division of a long by a positive long, without floating point."""
    b = b if isinstance(b, Column) else F.lit(b)
    return _sql_div(a - F.pmod(a, b), b)


def _sql_div(a: Column, b: Column) -> Column:
    # ``div`` is integral division in Spark SQL; an exact multiple divides exactly.
    return F.call_function("div", a, b)
