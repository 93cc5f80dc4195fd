"""Streaming jobs, each run to completion over a replay of the stored tables.

Every job lands its input table in arrival order (see
:mod:`fleetsurge.streaming.replay`), runs its checkpointed streaming queries
with an available-now trigger and returns the table they wrote. Calling a
stage again with the same ``work`` folder after more data has landed
resumes from the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.actions import dispatch_payload
from ..operators.retrieval import ExactSearcher, build_cell_index, search
from ..schemas import EVENT_FIELDS, SEARCH_RESULTS, WINDOWED_COLUMNS
from ..session import new_work_dir
from ..sources.jsonl import load_report
from ..sources.tables import read_table
from ..streaming.detector import SURGE_SCHEMA
from ..streaming.replay import land_in_order, read_batches, run_available, stream_files
from ..streaming.stages import (detect_surges, ingest_events, ingest_lines, read_stream_table,
                                start_batch_sink, start_file_sink, windowed_dropoffs)
from .explain import enrich
from .knowledge import prepared, raw_documents_index, rebuild_index
from .operations import ACTION_COLUMNS, assignments_of, native_actions, policy_of

SLICES = 8
LOOKUP_SLICES = 4
ENRICHED_SCHEMA = ("zone string, window_time timestamp, dropoff_count long, "
                   "expected_dropoffs long, avg_battery_level int, unique_vehicles long, "
                   "anomaly_reason string, top_chunk_1 string, top_chunk_2 string, "
                   "top_chunk_3 string, reason_error string, batch_id int")
STAGE_SCHEMAS = {"surges": SURGE_SCHEMA, "enriched": ENRICHED_SCHEMA}
LINE_COLUMNS = [*EVENT_FIELDS, "source_file", "line_no"]


@dataclass
class StreamRun:
    """Folders of one streaming job: landing input, checkpoints and outputs."""

    work: str

    def path(self, name: str) -> str:
        return f"{self.work}/{name}"


def new_run(spark: SparkSession, name: str) -> StreamRun:
    return StreamRun(new_work_dir(spark, name))


# ----------------------------------------------------------------- event streams


def ingest_event_stream(spark: SparkSession, run: StreamRun, schema) -> None:
    stream = stream_files(spark, run.path("landing"), schema)
    run_available(lambda: start_file_sink(ingest_events(stream), run.path("ingested"),
                                          run.path("ingest-checkpoint"), ["outcome"]))


def ride_events_stream_ingest(spark: SparkSession, data_dir: str, slices: int = SLICES) -> DataFrame:
    """Valid ride events appended from the stream; invalid rows quarantined."""
    events = read_table(spark, data_dir, "ride_events")
    run = new_run(spark, "events-stream")
    land_in_order(events, "published_at", run.path("landing"), slices)
    ingest_event_stream(spark, run, events.schema)
    return spark.read.parquet(run.path("ingested")).where(F.col("outcome") == "events").select(
        *EVENT_FIELDS)


def windowed_stream(spark: SparkSession, run: StreamRun, schema) -> None:
    stream = stream_files(spark, run.path("landing"), schema)
    run_available(lambda: start_file_sink(windowed_dropoffs(stream), run.path("windows"),
                                          run.path("windows-checkpoint")))


def windowed_dropoffs_stream(spark: SparkSession, data_dir: str, slices: int = SLICES) -> DataFrame:
    """Dropoff windows emitted once each by the watermark over the event stream."""
    events = read_table(spark, data_dir, "ride_events")
    run = new_run(spark, "windows-stream")
    land_in_order(events, "published_at", run.path("landing"), slices)
    windowed_stream(spark, run, events.schema)
    return spark.read.parquet(run.path("windows")).select(*WINDOWED_COLUMNS)


def surge_stream(spark: SparkSession, run: StreamRun, schema) -> None:
    """Stage 1: events -> closed windows -> stateful detector -> surges table."""
    stream = stream_files(spark, run.path("landing"), schema)
    surges = detect_surges(windowed_dropoffs(stream))
    run_available(lambda: start_file_sink(surges, run.path("surges"),
                                          run.path("surges-checkpoint")))


def zone_surge_detection_stream(spark: SparkSession, data_dir: str,
                                slices: int = SLICES) -> DataFrame:
    """Surges appended as the streaming detector emits them, history kept as state."""
    events = read_table(spark, data_dir, "ride_events")
    run = new_run(spark, "surge-stream")
    land_in_order(events, "published_at", run.path("landing"), slices)
    surge_stream(spark, run, events.schema)
    return spark.read.parquet(run.path("surges"))


def lines_stream(spark: SparkSession, run: StreamRun, schema) -> None:
    stream = stream_files(spark, run.path("landing"), schema)
    run_available(lambda: start_file_sink(ingest_lines(stream), run.path("loaded"),
                                          run.path("lines-checkpoint"), ["outcome"]))


def ride_event_lines_stream_ingest(spark: SparkSession, data_dir: str,
                                   slices: int = SLICES) -> DataFrame:
    """Raw JSON-lines files loaded as they arrive, failed lines quarantined."""
    lines = read_table(spark, data_dir, "ride_event_lines")
    run = new_run(spark, "lines-stream")
    land_in_order(lines, "source_file", run.path("landing"), slices)
    lines_stream(spark, run, lines.schema)
    return spark.read.parquet(run.path("loaded")).where(F.col("outcome") == "events").select(
        *LINE_COLUMNS)


def stream_load_report(loaded: DataFrame) -> DataFrame:
    """Per-file counts over everything a line stream has loaded or quarantined."""
    return load_report(loaded)


# ----------------------------------------------------------------- lookups


def _search_batch(searcher, run: StreamRun):
    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        hits = searcher(batch, run.path(f"search-{batch_id}"))
        return batch.select("question_id").join(hits, "question_id")
    return transform


def question_stream(spark: SparkSession, run: StreamRun, schema, searcher) -> None:
    """``searcher(questions, work)`` returns ``(question_id, search_results)``."""
    stream = stream_files(spark, run.path("landing"), schema)
    run_available(lambda: start_batch_sink(stream, run.path("hits"), run.path("hits-checkpoint"),
                                           _search_batch(searcher, run)))


def _question_search(spark: SparkSession, data_dir: str, method: str, slices: int) -> DataFrame:
    asked = read_table(spark, data_dir, "surge_questions")
    run = new_run(spark, f"{method}-search-stream")
    vectors = read_table(spark, data_dir, "kb_vectors")
    if method == "exact":
        exact = ExactSearcher(vectors, work=run.path("index"))

        def searcher(questions, work):
            return exact(questions, work=work)
    else:
        index = build_cell_index(vectors, work=run.path("index"))

        def searcher(questions, work):
            return search(questions, index, method=method, work=work)
    land_in_order(asked, "asked_at", run.path("landing"), slices)
    question_stream(spark, run, asked.schema, searcher)
    return read_batches(spark, run.path("hits"),
                        f"question_id long, search_results {SEARCH_RESULTS.simpleString()}")


def question_search_stream(spark: SparkSession, data_dir: str,
                           slices: int = LOOKUP_SLICES) -> DataFrame:
    """Exact top-3 hits for each arriving question, against the index at start."""
    return _question_search(spark, data_dir, "exact", slices)


def approximate_question_search_stream(spark: SparkSession, data_dir: str,
                                       slices: int = LOOKUP_SLICES) -> DataFrame:
    """Approximate top-3 hits (500-candidate budget) for each arriving question."""
    return _question_search(spark, data_dir, "approximate", slices)


def _index_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    embedded = raw_documents_index(batch)
    return embedded.withColumn("outcome", F.when(F.col("error").isNull(), F.lit("loaded"))
                               .otherwise(F.lit("failed")))


def documents_stream(spark: SparkSession, run: StreamRun, schema) -> None:
    stream = stream_files(spark, run.path("landing"), schema)
    run_available(lambda: start_batch_sink(stream, run.path("vectors"),
                                           run.path("vectors-checkpoint"), _index_batch,
                                           ["outcome"]))


def index_documents_stream(spark: SparkSession, data_dir: str,
                           slices: int = LOOKUP_SLICES) -> DataFrame:
    """Arriving raw documents embedded and appended to the vector table."""
    files = read_table(spark, data_dir, "kb_documents")
    run = new_run(spark, "documents-stream")
    land_in_order(files, "modified_at", run.path("landing"), slices)
    documents_stream(spark, run, files.schema)
    return (read_batches(spark, run.path("vectors")).where(F.col("outcome") == "loaded")
            .select("document_id", "chunk", "embedding"))


# ----------------------------------------------------------------- chained stages


def knowledge_index(spark: SparkSession, data_dir: str, run: StreamRun) -> ExactSearcher:
    table, _ = rebuild_index(prepared(spark, data_dir), run.path("kb-vectors"))
    return ExactSearcher(table, work=run.path("kb-index"))


def explain_stream(spark: SparkSession, run: StreamRun, index: ExactSearcher) -> None:
    """Stage 2: surges table -> explained surges table, model outputs stored per batch."""
    surges = read_stream_table(spark, run.path("surges"), SURGE_SCHEMA)

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        return enrich(batch, index, run.path(f"explain-{batch_id}"))

    run_available(lambda: start_batch_sink(surges, run.path("enriched"),
                                           run.path("enriched-checkpoint"), transform))


def action_stream(spark: SparkSession, run: StreamRun, source: str, crews: DataFrame) -> None:
    """Stage 3: surges (explained or not) -> action rows, delivered once per key."""
    surges = read_stream_table(spark, run.path(source), STAGE_SCHEMAS[source])

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        batch = batch.drop("batch_id")
        policy = policy_of(batch)
        slots = assignments_of(policy, crews)
        slots.write.mode("overwrite").parquet(run.path(f"slots-{batch_id}"))
        slots = spark.read.parquet(run.path(f"slots-{batch_id}"))
        payloads = dispatch_payload(policy, slots)
        reasons = (batch.select("zone", "window_time", "anomaly_reason")
                   if "anomaly_reason" in batch.columns else None)
        return native_actions(policy, slots, payloads, run.path("outbox"), reasons=reasons)

    run_available(lambda: start_batch_sink(surges, run.path("actions"),
                                           run.path("actions-checkpoint"), transform))


def _surges_run(spark: SparkSession, data_dir: str, name: str, slices: int) -> StreamRun:
    events = read_table(spark, data_dir, "ride_events")
    run = new_run(spark, name)
    land_in_order(events, "published_at", run.path("landing"), slices)
    surge_stream(spark, run, events.schema)
    return run


def explain_surges_stream(spark: SparkSession, data_dir: str, slices: int = SLICES) -> DataFrame:
    """Surges of the streaming detector explained as they are emitted."""
    run = _surges_run(spark, data_dir, "explain-stream", slices)
    explain_stream(spark, run, knowledge_index(spark, data_dir, run))
    return read_batches(spark, run.path("enriched")).drop("reason_error")


def ops_actions_stream(spark: SparkSession, data_dir: str, slices: int = SLICES) -> DataFrame:
    """Action rows appended as the streaming detector emits surges."""
    run = _surges_run(spark, data_dir, "actions-stream", slices)
    action_stream(spark, run, "surges", read_table(spark, data_dir, "crews"))
    return read_batches(spark, run.path("actions")).select(*ACTION_COLUMNS)


def surge_to_action_chain_stream(spark: SparkSession, data_dir: str,
                                 slices: int = SLICES) -> DataFrame:
    """Detection, explanation and action as three continuous stages linked by tables."""
    run = _surges_run(spark, data_dir, "chain-stream", slices)
    explain_stream(spark, run, knowledge_index(spark, data_dir, run))
    action_stream(spark, run, "enriched", read_table(spark, data_dir, "crews"))
    return read_batches(spark, run.path("actions")).select(*ACTION_COLUMNS)
