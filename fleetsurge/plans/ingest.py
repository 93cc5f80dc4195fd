"""Jobs that load, export, publish and decode ride events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import number_in_order
from ..schemas import EVENT_FIELDS
from ..session import new_work_dir
from ..sources.events import valid_events
from ..sources.jsonl import (event_json, file_load_report, ingest_lines, parse_event_lines,
                             quarantined_rows)
from ..sources.records import decoded_rows, publish
from ..sources.tables import read_table

LOADED_COLUMNS = [*EVENT_FIELDS, "source_file", "line_no"]


def ingest_ride_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON lines into the typed event table; failed lines are quarantined."""
    lines = read_table(spark, data_dir, "ride_event_lines")
    written, _ = ingest_lines(lines, new_work_dir(spark, "ride_event_load") + "/table")
    return written.where(F.col("outcome") == "events").select(*LOADED_COLUMNS)


def ride_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail parsing or validation, with the first reason."""
    lines = read_table(spark, data_dir, "ride_event_lines")
    return quarantined_rows(parse_event_lines(lines))


def ride_event_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: non-blank lines, loaded and failed."""
    return file_load_report(read_table(spark, data_dir, "ride_event_lines"))


def export_jsonl(events: DataFrame, target: str, work: str) -> DataFrame:
    """Write valid events as JSON lines ordered by (event_ts, event_id).

    Returns ``(line_no, line)``. Text files land in ``target`` in line order,
    one ordered range per file.
    """
    lines = valid_events(events).select(
        event_json(events).alias("line"), "event_ts", "event_id")
    numbered = number_in_order(lines, ["event_ts", "event_id"], work).select("line_no", "line")
    (numbered.repartitionByRange("line_no").sortWithinPartitions("line_no")
     .select("line").write.mode("overwrite").text(target))
    return numbered


def export_ride_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride events as time-ordered JSON lines with epoch-millisecond times."""
    events = read_table(spark, data_dir, "ride_events")
    work = new_work_dir(spark, "ride_events_jsonl")
    return export_jsonl(events, work + "/jsonl", work + "/numbered")


def publish_ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride events as keyed records, published (replacing) to a record table."""
    events = read_table(spark, data_dir, "ride_events")
    target = new_work_dir(spark, "ride_records") + "/table"
    publish(events, target, replace=True)
    return spark.read.parquet(target)


def decode_ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records published from ride events, decoded back into typed rows."""
    events = read_table(spark, data_dir, "ride_events")
    target = new_work_dir(spark, "ride_records") + "/table"
    publish(events, target, replace=True)
    rows, _ = decoded_rows(spark.read.parquet(target))
    return rows
