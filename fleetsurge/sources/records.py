"""Keyed ride-event records: encode, publish and decode.

A record is ``(key binary, value binary)``: the key is the rider e-mail as
UTF-8 bytes, unchanged; the value is the event as UTF-8 JSON with
``event_ts`` in epoch milliseconds. Decoding applies the same strict field
checks as the JSON-lines loader, so a record that does not decode is counted
rather than loaded with NULLs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..schemas import EVENT_FIELDS
from ..sources.events import is_valid_event
from .jsonl import event_json, line_reason, parse_object, typed_fields

log = logging.getLogger(__name__)


def to_records(events: DataFrame, key: str = "rider_email",
               keep: list[str] = ()) -> DataFrame:
    """Encode events as keyed records, keeping the time column for ordering."""
    return events.select(
        F.encode(F.col(key), "UTF-8").alias("key"),
        F.encode(event_json(events), "UTF-8").alias("value"),
        F.col("event_ts").alias("_order"), *keep)


def publish(events: DataFrame, target: str, format: str = "parquet", replace: bool = False,
            dry_run: bool = False, options: dict | None = None) -> dict:
    """Publish valid events as records; return total, published and failed counts.

    Records are range-partitioned by ``(key, event_ts)`` and sorted, so each
    key's records are written in event-time order and in consecutive files,
    while a hot key is still spread over several tasks. ``replace`` overwrites
    the target (file and table targets); a dry run validates and counts but
    writes nothing. A message-broker sink takes ``format`` and ``options``.
    """
    counts = Observation("publish")
    valid = is_valid_event()
    staged = (to_records(events.withColumn("_valid", valid), keep=["_valid"])
              .repartitionByRange("key", "_order")
              .sortWithinPartitions("key", "_order"))
    # Observed above the range exchange, so the partitioner's sampling pass
    # does not count rows a second time.
    observed = staged.observe(
        counts,
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_valid")).alias("published"),
        F.count_if(~F.col("_valid")).alias("failed"))
    records = observed.where(F.col("_valid")).drop("_order", "_valid")
    if dry_run:
        records.write.format("noop").mode("overwrite").save()
    else:
        writer = records.write.format(format).options(**(options or {}))
        writer.mode("overwrite" if replace else "append").save(target)
    log.info("published ride records%s: %s", " (dry run)" if dry_run else "", counts.get)
    return counts.get


def decode_records(records: DataFrame) -> DataFrame:
    """Typed events from records; adds ``decode_error`` (NULL when the value decoded)."""
    v = parse_object(F.try_validate_utf8(F.col("value").cast("string")))
    staged = records.withColumn("_v", v)
    return staged.select(
        line_reason(F.col("_v")).alias("decode_error"), *typed_fields(F.col("_v")))


def decoded_rows(records: DataFrame) -> tuple[DataFrame, Observation]:
    """Rows that decoded, and an observation counting ``decoded`` and ``failed``.

    The counts are available once an action has run over the returned frame.
    """
    counts = Observation("decode")
    decoded = decode_records(records).observe(
        counts,
        F.count_if(F.col("decode_error").isNull()).alias("decoded"),
        F.count_if(F.col("decode_error").isNotNull()).alias("failed"))
    return decoded.where(F.col("decode_error").isNull()).select(*EVENT_FIELDS), counts
