"""Typed ride-event scans and their validation.

The eleven event fields are declared NOT NULL, but neither Parquet nor the
JSON reader enforces a declared nullability, so validity is an explicit
predicate: a row is a valid event when every one of the fields is present.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import EVENT_FIELDS, EVENT_SCHEMA


def is_valid_event(fields: list[str] = EVENT_FIELDS) -> Column:
    """True when all required fields are non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fields])


def first_missing(fields: list[str] = EVENT_FIELDS) -> Column:
    """``'missing:<field>'`` for the first NULL field in declared order, else NULL."""
    expr = None
    for name in fields:
        branch = (F.when(F.col(name).isNull(), F.lit(f"missing:{name}")) if expr is None
                  else expr.when(F.col(name).isNull(), F.lit(f"missing:{name}")))
        expr = branch
    return expr


def valid_events(df: DataFrame) -> DataFrame:
    """Keep valid events only. Values are not range-checked or normalised."""
    return df.where(is_valid_event())


def validate_events(df: DataFrame) -> DataFrame:
    """Add an ``error`` column: NULL for a valid event, else the first missing field."""
    return df.withColumn("error", first_missing())


def read_events(spark: SparkSession, path: str, format: str = "parquet",
                options: dict | None = None, streaming: bool = False,
                schema=None) -> DataFrame:
    """Scan an event table or stream with the declared event schema.

    A stream reads files as they land in ``path``; the message-broker source of
    a deployment plugs in the same way through ``format`` and ``options``.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(format).options(**(options or {}))
    if streaming or format != "parquet":
        reader = reader.schema(schema or EVENT_SCHEMA)
    return reader.load(path)


def event_columns(df: DataFrame) -> DataFrame:
    """Project the eleven event fields in declared order."""
    return df.select(*EVENT_FIELDS)


def validation_counts(validated: DataFrame) -> DataFrame:
    """One row: total, valid and invalid rows of a validated table."""
    return validated.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("error").isNull()).alias("valid"),
        F.count_if(F.col("error").isNotNull()).alias("invalid"),
    )


__all__ = [
    "EVENT_SCHEMA", "is_valid_event", "first_missing", "valid_events",
    "validate_events", "read_events", "event_columns", "validation_counts",
]
