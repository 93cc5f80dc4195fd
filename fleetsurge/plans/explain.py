"""Jobs that explain surges from the knowledge base and act on them with an agent.

``explain_surges``: surge -> short search text -> embedding -> exact top-3
search over the rebuilt vector table -> grounded prompt -> generated reason.
Model outputs are stored before they are reused, so each call happens once
per surge even when later stages read them several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.actions import idempotency_key
from ..operators.embed import embed
from ..operators.models import OutboxTool, PlaybookAgent, generate, run_agent
from ..operators.retrieval import ExactSearcher, exact_search
from ..session import new_work_dir
from ..sources.markdown import strip
from ..sources.sinks import materialize
from ..sources.tables import read_table
from .knowledge import prepared, rebuild_index
from .operations import (ACTION_COLUMNS, assignments_of, native_actions, payloads_of, policy_of,
                         sections_of)
from .questions import with_question, with_search_text
from .search_jobs import grounded_prompt, questions
from .surges import zone_surge_detection

ENRICHED_COLUMNS = ["zone", "window_time", "dropoff_count", "expected_dropoffs",
                    "avg_battery_level", "unique_vehicles", "anomaly_reason",
                    "top_chunk_1", "top_chunk_2", "top_chunk_3"]


def keyed(surges: DataFrame, work: str) -> DataFrame:
    """Surges with a numeric ``surge_key``, written so the key is stable."""
    numbered = surges.withColumn("surge_key", F.monotonically_increasing_id())
    return materialize(numbered, work, mode="overwrite")


def top_chunks(hits: str = "search_results", k: int = 3) -> list:
    """``top_chunk_1..k``: the chunks of the ranked hits, NULL past the available hits."""
    return [F.try_element_at(F.col(hits), F.lit(i))["chunk"].alias(f"top_chunk_{i}")
            for i in range(1, k + 1)]


def enrich(surges: DataFrame, searcher: ExactSearcher, work: str, embedder=None,
           generator=None) -> DataFrame:
    """Explain each surge; returns the enriched columns plus ``reason_error``.

    The question vectors and the generated answers are written before they
    are reused, so each model call runs once per surge.
    """
    asked = keyed(with_question(with_search_text(surges)), work + "/surges")
    vectors = embed(asked.select("surge_key", "search_text"), "search_text",
                    model_factory=embedder, dim=searcher.dim)
    vectors = materialize(vectors, work + "/question_vectors", mode="overwrite")
    hits = materialize(searcher(vectors, key="surge_key", work=work + "/search"),
                       work + "/hits", mode="overwrite")
    prompts = asked.join(hits, "surge_key").withColumn(
        "prompt", grounded_prompt(F.col("question"), F.col("search_results")))
    answered = materialize(generate(prompts, "prompt", model_factory=generator),
                           work + "/answered", mode="overwrite")
    return answered.select(
        "zone", "window_time", "dropoff_count", "expected_dropoffs", "avg_battery_level",
        "unique_vehicles",
        F.when(F.col("error").isNull(), strip(F.col("response"))).alias("anomaly_reason"),
        *top_chunks(), F.col("error").alias("reason_error"))


def explain_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detected surge with a generated reason and its three retrieved chunks,
    appended to the enriched surges table."""
    work = new_work_dir(spark, "explain")
    table, _ = rebuild_index(prepared(spark, data_dir), work + "/vectors")
    enriched = enrich(zone_surge_detection(spark, data_dir), ExactSearcher(table, work=work), work)
    return materialize(enriched, work + "/enriched", mode="append").select(*ENRICHED_COLUMNS)


def generate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one- or two-sentence explanation for each grounded surge-question prompt,
    with the failure recorded per row. The default model is the extractive
    stand-in; a caller passes its own model factory to :func:`generate`."""
    asked = questions(spark, data_dir).where(F.col("question").isNotNull())
    hits = exact_search(asked, read_table(spark, data_dir, "kb_vectors"))
    prompts = asked.join(hits, "question_id").select(
        "question_id", grounded_prompt(F.col("question"), F.col("search_results")).alias("prompt"))
    return generate(prompts, "prompt").select("question_id", "response", "error")


def agent_inputs(enriched: DataFrame, crews: DataFrame, work: str) -> DataFrame:
    """Each explained surge with its policy numbers, assigned crews and delivery key."""
    policy = policy_of(enriched)
    slots = materialize(assignments_of(policy, crews), work + "/slots", mode="overwrite")
    crew_json = (slots.where(F.col("crew_id").isNotNull())
                 .groupBy("zone", "window_time")
                 .agg(F.sort_array(F.collect_list(F.struct("_pos", "crew_id", "priority")))
                      .alias("_crews"))
                 .select("zone", "window_time", F.to_json(F.transform(
                     "_crews", lambda c: F.struct(
                         c["crew_id"].alias("crew_id"), F.col("zone").alias("assigned_zone"),
                         c["priority"].alias("priority")))).alias("_crews")))
    return (policy.join(crew_json, ["zone", "window_time"], "left")
            .withColumn("crews_json", F.coalesce(F.col("_crews"), F.lit("[]")))
            .withColumn("idempotency_key", idempotency_key(F.col("zone"), F.col("window_time")))
            .drop("_crews"))


AGENT_FIELDS = ["zone", "window_time", "dropoff_count", "avg_battery_level", "unique_vehicles",
                "anomaly_reason", "action", "estimated_swaps_needed", "move_tasks_suppressed",
                "crews_json", "idempotency_key"]


def agent_replies_for(enriched: DataFrame, crews: DataFrame, work: str,
                      agent_factory=PlaybookAgent, tool_factories=None) -> DataFrame:
    """The agent's reply for each explained surge (stored once)."""
    inputs = agent_inputs(enriched, crews, work)
    tools = tool_factories or {"send_dispatch": OutboxTool}
    replied = run_agent(inputs, agent_factory, AGENT_FIELDS,
                        tool_factories=tools)
    return materialize(replied, work + "/replies", mode="overwrite")


def _agent_reply(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    table, _ = rebuild_index(prepared(spark, data_dir), work + "/vectors")
    searcher = ExactSearcher(table, work=work)
    enriched = materialize(enrich(zone_surge_detection(spark, data_dir), searcher, work),
                           work + "/enriched", mode="overwrite")
    return agent_replies_for(enriched, read_table(spark, data_dir, "crews"), work)


def run_fleet_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operations agent applied to each explained surge, with its allowed tool,
    a 30-second call timeout and at most ten iterations; the reply or the
    failure is recorded per row."""
    work = new_work_dir(spark, "fleet_agent")
    return _agent_reply(spark, data_dir, work).select(
        "zone", "window_time", "anomaly_reason", "response", "error")


def plan_ops_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action table from the agent's three-section replies, appended to the
    ops actions table (repeated zones kept)."""
    work = new_work_dir(spark, "ops_agent")
    replied = _agent_reply(spark, data_dir, work)
    parsed = sections_of(replied.withColumn("reply_id", F.lit(None).cast("long")))
    rows = replied.select("zone", "window_time", "dropoff_count", "avg_battery_level",
                          "anomaly_reason").join(
        parsed.drop("reply_id"), ["zone", "window_time"])
    return materialize(rows.select(*ACTION_COLUMNS), work + "/actions", mode="append")


def plan_ops_actions_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operations action table by fixed rules, appended to the actions table.

    The documents retrieved for a surge decide whether it is event-driven.
    """
    policy, slots, payloads = payloads_of(spark, data_dir, explain_surges(spark, data_dir))
    work = new_work_dir(spark, "ops_actions")
    actions = native_actions(policy, slots, payloads, work + "/outbox")
    return materialize(actions, work + "/actions", mode="append")
