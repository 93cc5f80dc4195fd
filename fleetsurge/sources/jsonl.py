"""Ride events as JSON lines: strict parsing with quarantine, and export.

A line is parsed into Spark's VARIANT type, which keeps each value's JSON
type, so the checks run as JVM expressions without a Python parser: a string
field must be a JSON string, ``battery_level`` a JSON integer, the two
doubles JSON numbers and ``event_ts`` a JSON integer of epoch milliseconds.
Unknown extra fields are ignored; a JSON null counts as missing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..schemas import EVENT_FIELDS, EVENT_SCHEMA, STRING_FIELDS
from .markdown import WHITESPACE_CLASS

log = logging.getLogger(__name__)

INTEGER_FIELDS = ["battery_level"]
NUMBER_FIELDS = ["ride_duration_minutes", "ride_cost"]
MILLIS_FIELDS = ["event_ts"]

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
_MILLIS_MAX = (2 ** 63 - 1) // 1000


def is_blank(line: Column) -> Column:
    """True for a line holding only white space (or nothing)."""
    return line.rlike(rf"\A{WHITESPACE_CLASS}*\z")


def parse_object(text: Column) -> Column:
    """The text's JSON object as a VARIANT; NULL unless the whole text is one JSON object.

    The parser stops behind the first complete value. Read as the first element
    of an array of two, a text with anything behind its object does not parse
    or has more elements.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n,0]")))
    first = F.try_variant_get(both, "$[0]", "variant")
    alone = (F.try_variant_get(both, "$[1]", "variant").isNotNull()
             & F.try_variant_get(both, "$[2]", "variant").isNull())
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def file_name(path: Column) -> Column:
    """The plain name of a file, from a path in which Spark has percent-encoded it."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _missing(v: Column, name: str) -> Column:
    f = _field(v, name)
    return f.isNull() | F.is_variant_null(f)


def _type_ok(v: Column, name: str) -> Column:
    kind = F.schema_of_variant(_field(v, name))
    if name in STRING_FIELDS:
        return kind == "STRING"
    if name in INTEGER_FIELDS:
        as_long = F.try_variant_get(v, f"$.{name}", "bigint")
        return (kind == "BIGINT") & as_long.between(_INT_MIN, _INT_MAX)
    if name in NUMBER_FIELDS:
        return (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")
    if name in MILLIS_FIELDS:
        return (kind == "BIGINT") & _millis(v, name).isNotNull()
    raise ValueError(name)


def _millis(v: Column, name: str) -> Column:
    """Epoch milliseconds, NULL if a timestamp cannot hold them."""
    value = F.try_variant_get(v, f"$.{name}", "bigint")
    return F.when(value.between(-_MILLIS_MAX, _MILLIS_MAX), value)


def line_reason(v: Column) -> Column:
    """NULL for a good line, else 'malformed', 'missing:<f>' or 'type:<f>' (first failure)."""
    expr = F.when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), F.lit("malformed"))
    for name in EVENT_FIELDS:
        expr = expr.when(_missing(v, name), F.lit(f"missing:{name}"))
        expr = expr.when(~_type_ok(v, name), F.lit(f"type:{name}"))
    return expr


def typed_fields(v: Column) -> list[Column]:
    """The eleven fields typed as declared; ``event_ts`` from epoch milliseconds."""
    cols = []
    for field in EVENT_SCHEMA.fields:
        if field.name in MILLIS_FIELDS:
            col = F.timestamp_millis(_millis(v, field.name))
        else:
            col = F.try_variant_get(v, f"$.{field.name}", field.dataType.simpleString())
        cols.append(col.alias(field.name))
    return cols


def parse_event_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classify non-blank lines: adds ``reason`` (NULL when the line loads) and the
    typed event fields. Blank lines are dropped and not counted."""
    v = parse_object(F.col(line))
    staged = lines.where(~is_blank(F.col(line))).withColumn("_v", v)
    return staged.select("*", line_reason(F.col("_v")).alias("reason"),
                         *typed_fields(F.col("_v"))).drop("_v")


def loaded_rows(parsed: DataFrame, keep: list[str] = ("source_file", "line_no")) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*EVENT_FIELDS, *keep)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason")


def load_report(parsed: DataFrame) -> DataFrame:
    """Per file: non-blank lines, how many loaded and how many failed."""
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("reason").isNull()).alias("succeeded"),
        F.count_if(F.col("reason").isNotNull()).alias("failed"))


def ingest_lines(lines: DataFrame, target: str, dry_run: bool = False) -> tuple[DataFrame, dict]:
    """Load lines into ``target/events`` and ``target/quarantine`` in one pass.

    Parsed rows are written once, partitioned by outcome, while an
    ``observe`` gathers total, succeeded and failed counts. A dry run
    computes the counts and writes nothing.
    """
    parsed = parse_event_lines(lines)
    counts = Observation("ingest")
    observed = parsed.observe(
        counts,
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("reason").isNull()).alias("succeeded"),
        F.count_if(F.col("reason").isNotNull()).alias("failed"))
    if dry_run:
        observed.write.format("noop").mode("overwrite").save()
        return parsed.limit(0), counts.get
    (observed
     .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("events"))
                 .otherwise(F.lit("quarantine")))
     .write.mode("overwrite").partitionBy("outcome").parquet(target))
    written = lines.sparkSession.read.parquet(target)
    log.info("loaded ride event lines: %s", counts.get)
    return written, counts.get


def event_json(df: DataFrame) -> Column:
    """One JSON object with the eleven fields in declared order, ``event_ts`` in epoch ms."""
    return F.to_json(F.struct(*[
        (F.unix_millis(F.col(c)) if c in MILLIS_FIELDS else F.col(c)).alias(c)
        for c in EVENT_FIELDS]))


def read_jsonl_files(spark, path: str, glob: str | None = None) -> DataFrame:
    """JSON-lines files as ``(source_file, line_no, line)`` rows, one per line.

    Each file is read whole and split into lines (numbered from 1), so line
    numbers are exact; a file is one task, which bounds the work per task by
    the file size. CRLF line ends are read as LF. The empty string after a
    final newline is a blank line, which loading skips.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True,
                            pathGlobFilter=glob).select(
        file_name(F.col("_metadata.file_path")).alias("source_file"),
        F.col("value").alias("text"))
    lines = files.select("source_file", F.posexplode(
        F.split(F.regexp_replace("text", "\r\n", "\n"), "\n")).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def stream_jsonl_files(spark, path: str, glob: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """JSON-lines files arriving in ``path`` as a stream of numbered lines.

    Each new file is read whole, so its lines keep their numbers; the same
    rows as :func:`read_jsonl_files`, one micro-batch per group of files.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.text(path, wholetext=True, pathGlobFilter=glob).select(
        file_name(F.input_file_name()).alias("source_file"),
        F.col("value").alias("text"))
    lines = files.select("source_file", F.posexplode(
        F.split(F.regexp_replace("text", "\\r\\n", "\\n"), "\\n")).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def file_load_report(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per file in ``lines``: non-blank lines, loaded and failed.

    Counts from the raw lines, so a file holding only blank lines is listed
    with zeros. One aggregation, combined per task before the shuffle.
    """
    blank = is_blank(F.col(line))
    reason = line_reason(parse_object(F.col(line)))
    return lines.groupBy("source_file").agg(
        F.count_if(~blank).alias("total"),
        F.count_if(~blank & reason.isNull()).alias("succeeded"),
        F.count_if(~blank & reason.isNotNull()).alias("failed"))
