"""Jobs from detected surges to operational actions, and over agent replies.

The native path needs no model: policy, crew assignment from the crew change
log, the dispatch request, delivery through an outbox and a three-line
summary. The agent path parses the replies of an operations agent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.replies import reply_sections
from ..operators.actions import (DISPATCH, deliver, dispatch_payload, dispatch_policy,
                                 ops_summary)
from ..operators.crews import assign_crews as assign
from ..operators.crews import upsert_roster
from ..session import new_work_dir
from ..sources.jsonl import parse_object
from ..sources.sinks import materialize
from ..sources.tables import read_table
from .search_jobs import event_driven
from .surges import zone_surge_detection

POLICY_COLUMNS = ["zone", "window_time", "unique_vehicles", "avg_battery_level", "critical",
                  "action", "estimated_swaps_needed", "move_tasks_suppressed"]
ACTION_COLUMNS = ["zone", "window_time", "dropoff_count", "avg_battery_level", "anomaly_reason",
                  "ops_summary", "dispatch_json", "api_response"]


def _crews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crews")


def current_crew_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per crew with its latest state, upserted into a roster table."""
    target = new_work_dir(spark, "crew_roster") + "/table"
    roster = upsert_roster(None, _crews(spark, data_dir))
    return materialize(roster, target, mode="overwrite").select(
        "crew_id", "home_zone", "available", "swaps_per_shift", "updated_at")


def policy_of(surges: DataFrame) -> DataFrame:
    """The response to each surge.

    Where the surges carry the event documents retrieved for them, these decide
    which are event-driven; without documents every surge counts as such.
    """
    if "top_chunk_1" not in surges.columns:
        return dispatch_policy(surges)
    chunks = F.array(*[F.struct(F.col(f"top_chunk_{i}").alias("chunk")) for i in (1, 2, 3)])
    driven = surges.withColumn(
        "event_driven", F.coalesce(event_driven(chunks, F.col("window_time")), F.lit(False)))
    return dispatch_policy(driven, F.col("event_driven"))


def dispatch_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response decided for each surge."""
    return policy_of(zone_surge_detection(spark, data_dir)).select(*POLICY_COLUMNS)


def assignments_of(policy: DataFrame, crews: DataFrame) -> DataFrame:
    dispatched = policy.where(F.col("action") == DISPATCH)
    return assign(dispatched, crews).withColumn(
        "priority", F.when(F.col("crew_id").isNotNull(), F.lit("high")))


def assign_crews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available crews assigned to dispatched surges, lowest battery first."""
    policy = policy_of(zone_surge_detection(spark, data_dir))
    slots = assignments_of(policy, _crews(spark, data_dir))
    return slots.where(F.col("crew_id").isNotNull()).select(
        "zone", "window_time", "crew_id", "priority")


def shortfall_of(slots: DataFrame) -> DataFrame:
    return slots.groupBy("zone", "window_time").agg(
        F.max("crews_needed").alias("crews_needed"),
        F.count("crew_id").alias("crews_assigned")).withColumn(
        "shortfall", F.greatest(F.col("crews_needed") - F.col("crews_assigned"), F.lit(0)))


def crew_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crews needed, assigned and missing for each dispatched surge."""
    policy = policy_of(zone_surge_detection(spark, data_dir))
    return shortfall_of(assignments_of(policy, _crews(spark, data_dir))).select(
        "zone", "window_time", "crews_needed", "crews_assigned", "shortfall")


def payloads_of(spark: SparkSession, data_dir: str,
                surges: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    policy = policy_of(zone_surge_detection(spark, data_dir) if surges is None else surges)
    slots = assignments_of(policy, _crews(spark, data_dir))
    work = new_work_dir(spark, "assignments")
    slots = materialize(slots, work + "/slots", mode="overwrite")
    return policy, slots, dispatch_payload(policy, slots)


def dispatch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested JSON dispatch request of each dispatched surge."""
    _, _, payloads = payloads_of(spark, data_dir)
    return payloads.select("zone", "window_time", "dispatch_json")


def deliver_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dispatch request delivered once per key into the outbox table."""
    _, _, payloads = payloads_of(spark, data_dir)
    outbox = new_work_dir(spark, "outbox") + "/table"
    return deliver(payloads, outbox).select(
        "idempotency_key", "zone", "window_time", "payload", "api_response")


def native_actions(policy: DataFrame, slots: DataFrame, payloads: DataFrame, outbox: str,
                   sender_factory=None, reasons: DataFrame | None = None) -> DataFrame:
    """One action row per surge: summary, dispatch request and delivery reply."""
    delivered = deliver(payloads, outbox, sender_factory).select(
        "zone", "window_time", "api_response")
    assigned = slots.groupBy("zone", "window_time").agg(
        F.count("crew_id").alias("crews_assigned"))
    rows = (policy
            .join(assigned, ["zone", "window_time"], "left")
            .join(payloads.select("zone", "window_time", "dispatch_json"),
                  ["zone", "window_time"], "left")
            .join(delivered, ["zone", "window_time"], "left")
            .withColumn("crews_assigned", F.coalesce("crews_assigned", F.lit(0))))
    if reasons is not None:
        rows = rows.drop("anomaly_reason").join(reasons, ["zone", "window_time"], "left")
    elif "anomaly_reason" not in rows.columns:
        rows = rows.withColumn("anomaly_reason", F.lit(None).cast("string"))
    return rows.withColumn("ops_summary", ops_summary(rows)).select(*ACTION_COLUMNS)


def replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct agent replies (rows equal in ``reply_id`` are copies)."""
    return read_table(spark, data_dir, "agent_replies").dropDuplicates(["reply_id"])


def sections_of(replies_df: DataFrame) -> DataFrame:
    summary, dispatch, api = reply_sections(F.col("response"))
    return replies_df.select("reply_id", "zone", "window_time", summary.alias("ops_summary"),
                             dispatch.alias("dispatch_json"), api.alias("api_response"))


def extract_reply_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent reply split into summary, dispatch JSON and API response,
    appended to the parsed actions table."""
    target = new_work_dir(spark, "parsed_actions") + "/table"
    return materialize(sections_of(replies(spark, data_dir)), target, mode="append")


def _typed(v, path: str, kind: str, spark_type: str):
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == kind, F.try_variant_get(v, path, spark_type))


def dispatch_requests(sections: DataFrame) -> DataFrame:
    """One row per crew of each parsable dispatch request (crew_no 0 when none)."""
    parsed = sections.select("reply_id", parse_object(F.col("dispatch_json")).alias("v")).where(
        F.col("v").isNotNull())
    v = F.col("v")
    crews_field = F.try_variant_get(v, "$.crews", "variant")
    crews = F.when(F.schema_of_variant(crews_field).startswith("ARRAY"),
                   F.try_variant_get(v, "$.crews", "array<variant>"))
    staged = parsed.select(
        "reply_id",
        _typed(v, "$.action", "STRING", "string").alias("action"),
        _typed(v, "$.zone", "STRING", "string").alias("zone"),
        _typed(v, "$.reason", "STRING", "string").alias("reason"),
        _typed(v, "$.estimated_swaps_needed", "BIGINT", "bigint").alias("estimated_swaps_needed"),
        _typed(v, "$.move_tasks_suppressed", "BOOLEAN", "boolean").alias("move_tasks_suppressed"),
        F.when(F.size(crews) > 0, crews).alias("crews"))
    exploded = staged.select("*", F.posexplode_outer("crews").alias("pos", "crew"))
    c = F.col("crew")
    return exploded.select(
        "reply_id",
        F.when(F.col("pos").isNull(), F.lit(0)).otherwise(F.col("pos") + 1).cast("int")
         .alias("crew_no"),
        "action", "zone", "reason", "estimated_swaps_needed", "move_tasks_suppressed",
        _typed(c, "$.crew_id", "STRING", "string").alias("crew_id"),
        _typed(c, "$.assigned_zone", "STRING", "string").alias("assigned_zone"),
        _typed(c, "$.priority", "STRING", "string").alias("priority"))


def parse_dispatch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispatch request of each reply, one row per assigned crew."""
    return dispatch_requests(sections_of(replies(spark, data_dir)))
