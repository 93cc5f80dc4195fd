"""Turning surges into operational actions: policy, dispatch requests and delivery.

Policy: a surge is critical when its mean battery is strictly below
``critical_below``. An event-driven or critical surge gets a battery-swap
crew dispatch, otherwise it is monitored. Swaps needed are
``ceil(unique_vehicles * (100 - avg_battery_level) / 100)`` in integer
arithmetic (0 if negative). Move tasks are suppressed for event-driven
surges, since the crowd will spread the scooters out after the event.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefns import utc_text
from ..session import ship_package
from ..sources.run_table import RunTable

DISPATCH = "dispatch_battery_crew"
MONITOR = "monitor"
SUPPRESSION_REASON = "Event-driven surge: scooters will spread out after the event"
QUEUED = '{"status": "queued"}'


def dispatch_policy(surges: DataFrame, event_driven: Column | None = None,
                    critical_below: int = 30) -> DataFrame:
    """Add ``critical``, ``action``, ``estimated_swaps_needed`` and ``move_tasks_suppressed``.

    ``event_driven`` is the caller's boolean per surge (for instance, whether a
    retrieved document states an event covering the surge); by default every
    surge is treated as event-driven.
    """
    driven = F.lit(True) if event_driven is None else F.coalesce(event_driven, F.lit(False))
    critical = F.col("avg_battery_level") < critical_below
    depleted = F.col("unique_vehicles") * (F.lit(100) - F.col("avg_battery_level"))
    swaps = F.when(depleted > 0, F.call_function("div", depleted + 99, F.lit(100))).otherwise(
        F.lit(0)).cast("long")
    return (surges
            .withColumn("critical", critical)
            .withColumn("action", F.when(driven | critical, F.lit(DISPATCH)).otherwise(F.lit(MONITOR)))
            .withColumn("estimated_swaps_needed", swaps)
            .withColumn("move_tasks_suppressed", driven))


def dispatch_payload(policy: DataFrame, assignments: DataFrame,
                     time: str = "window_time") -> DataFrame:
    """The nested JSON dispatch request of each dispatched surge.

    Crews are listed in assignment order; ``suppression_reason`` is an
    explicit JSON null when moves are allowed.
    """
    crews = (assignments.where(F.col("crew_id").isNotNull())
             .groupBy("zone", time)
             .agg(F.sort_array(F.collect_list(F.struct("_pos", "crew_id", "priority")))
                  .alias("_crews")))
    dispatched = policy.where(F.col("action") == DISPATCH).join(crews, ["zone", time], "left")
    crew_list = F.transform(
        F.coalesce(F.col("_crews"), F.array().cast("array<struct<_pos:int,crew_id:string,"
                                                    "priority:string>>")),
        lambda c: F.struct(c["crew_id"].alias("crew_id"), F.col("zone").alias("assigned_zone"),
                           c["priority"].alias("priority")))
    request = F.struct(
        F.col("action").alias("action"),
        F.col("zone").alias("zone"),
        F.concat(F.lit("Dropoff surge: "), F.col("dropoff_count").cast("string"),
                 F.lit(" against "), F.col("expected_dropoffs").cast("string"),
                 F.lit(" expected")).alias("reason"),
        F.col("estimated_swaps_needed").alias("estimated_swaps_needed"),
        crew_list.alias("crews"),
        F.col("move_tasks_suppressed").alias("move_tasks_suppressed"),
        F.when(F.col("move_tasks_suppressed"), F.lit(SUPPRESSION_REASON))
         .alias("suppression_reason"))
    return dispatched.withColumn(
        "dispatch_json", F.to_json(request, {"ignoreNullFields": "false"})).drop("_crews")


def idempotency_key(zone: Column, when: Column) -> Column:
    """``zone|yyyy-MM-dd HH:mm:ss.SSSSSS`` (UTC), one delivery per key."""
    return F.concat(zone, F.lit("|"), utc_text(when))


DELIVERY = ("idempotency_key string, zone string, window_time timestamp, payload string, "
            "api_response string, error string")
UNKNOWN = "no reply recorded; the request may have been sent"


def _sending(sender_factory: Callable[[], object]):
    def send(batches):
        # A repeated task can't know which requests its first attempt sent.
        context = TaskContext.get()
        repeated = context is not None and context.attemptNumber() > 0
        sender = None
        for pdf in batches:
            sender = sender or (None if repeated else sender_factory())
            replies, errors = [], []
            for key, payload in zip(pdf["idempotency_key"], pdf["payload"]):
                reply, error = None, UNKNOWN
                if not repeated:
                    try:
                        reply, error = str(sender.send(key, payload)), None
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                replies.append(reply)
                errors.append(error)
            yield pdf.assign(api_response=replies, error=errors)
    return send


def _outbox(spark: SparkSession, outbox: str) -> tuple[RunTable, RunTable]:
    return RunTable(spark, outbox + "/requests", DELIVERY), RunTable(spark, outbox + "/replies", DELIVERY)


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """One row per request ever claimed, with its reply or error."""
    requests, replies = (table.read() for table in _outbox(spark, outbox))
    answers = replies.select("idempotency_key", F.struct("api_response", "error").alias("_said"))
    said = F.coalesce("_said", F.struct("api_response", "error"))
    return requests.join(answers, "idempotency_key", "left").select(
        "idempotency_key", "zone", "window_time", "payload", said["api_response"].alias("api_response"),
        said["error"].alias("error"))


def deliver(payloads: DataFrame, outbox: str, sender_factory: Callable[[], object] | None = None,
            time: str = "window_time") -> DataFrame:
    """Deliver each request at most once per idempotency key, over all runs with this ``outbox``.

    A run first claims the keys that no earlier run has, in one step that is
    complete or did not happen, and only then sends. So neither a rerun nor a
    run that broke off midway nor a repeated task sends a request again; where
    it is not known whether one went out, the outbox says so in ``error``.
    Without a sender the outbox itself is the queue, and claimed requests are
    queued. With one (built once per task), its reply is recorded, or NULL with
    the error when the call fails.
    """
    spark = payloads.sparkSession
    ship_package(spark)
    response, error = (QUEUED, None) if sender_factory is None else (None, UNKNOWN)
    requests = (payloads
                .select(idempotency_key(F.col("zone"), F.col(time)).alias("idempotency_key"),
                        "zone", F.col(time).alias("window_time"),
                        F.col("dispatch_json").alias("payload"),
                        F.lit(response).cast("string").alias("api_response"),
                        F.lit(error).cast("string").alias("error"))
                .dropDuplicates(["idempotency_key"]))
    claimed, replies = _outbox(spark, outbox)
    run = uuid.uuid4().hex
    claimed.add(run, lambda earlier: requests.join(
        earlier.select("idempotency_key"), "idempotency_key", "left_anti"))
    if sender_factory is not None:
        replies.add(run, lambda _: claimed.read(run).mapInPandas(_sending(sender_factory), DELIVERY))
    return read_outbox(spark, outbox)


def ops_summary(policy_and_crews: DataFrame) -> Column:
    """Three lines for a dispatch, one line for monitoring."""
    c = F.col
    dispatched = F.concat_ws(
        "\n",
        F.concat(F.lit("Dropoff surge in "), c("zone"), F.lit(": dispatching "),
                 c("crews_assigned").cast("string"), F.lit(" battery swap crews.")),
        F.when(c("move_tasks_suppressed"), F.lit("Move tasks suppressed.")).otherwise(
            F.lit("Move tasks allowed.")),
        F.concat(F.lit("About "), c("estimated_swaps_needed").cast("string"),
                 F.lit(" battery swaps needed (mean battery "),
                 c("avg_battery_level").cast("string"), F.lit("%).")))
    monitoring = F.concat(F.lit("Dropoff surge in "), c("zone"), F.lit(": monitoring only."))
    return F.when(c("action") == DISPATCH, dispatched).otherwise(monitoring)
