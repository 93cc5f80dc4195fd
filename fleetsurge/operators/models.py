"""Applying supplied text models and agents to table rows.

Models and agents are plain Python objects built by a factory once per task
(one client per partition) and fed Arrow batches. Every call has a timeout;
a failure is recorded in the row's ``error`` column and never fails the job.

Deterministic stand-ins are included so the jobs run offline: an extractive
explainer that answers from the best retrieved document, and a playbook agent
that applies the dispatch rules and uses its allowed tools. They are not
language models.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from concurrent.futures import TimeoutError as CallTimeout

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package, spread

DEFAULT_TIMEOUT = 30.0
DEFAULT_MAX_ITERATIONS = 10

GENERATED = T.StructType([
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])


class TimedCalls:
    """Runs calls one by one, each with a time limit.

    A call that overruns is left behind with its thread; the next one gets a
    fresh thread, and nothing ever waits for the stalled one.
    """

    def __init__(self, timeout: float):
        self.timeout = timeout
        self.pool = ThreadPoolExecutor(max_workers=1)

    def __call__(self, fn, *args):
        try:
            return self.pool.submit(fn, *args).result(timeout=self.timeout)
        except CallTimeout:
            self.close()
            self.pool = ThreadPoolExecutor(max_workers=1)
            raise

    def close(self) -> None:
        self.pool.shutdown(wait=False)


def _describe(exc: BaseException) -> str:
    if isinstance(exc, CallTimeout):
        return "timeout"
    return f"{type(exc).__name__}: {exc}"


class ExtractiveExplainer:
    """Answers a grounded prompt with the first sentence of its best document."""

    _FIRST_HIT = re.compile(r"\[1\] (?P<doc>[^\n]*) \(score [^)]*\)\n(?P<chunk>.*?)(?:\n\n\[2\]|\n\nAnswer|\Z)",
                            re.S)

    def generate(self, prompt: str) -> str:
        m = self._FIRST_HIT.search(prompt)
        if not m:
            return "No retrieved document describes an event that explains this surge."
        body = [line for line in m.group("chunk").split("\n") if line and not line.startswith("#")]
        text = " ".join(body).strip()
        sentence = re.split(r"(?<=[.!?])\s", text, maxsplit=1)[0] if text else ""
        if not sentence:
            return f"The surge may relate to {m.group('doc')}."
        return f"Likely cause: {sentence}"


def generate(df: DataFrame, prompt: str, model_factory: Callable[[], object] | None = None,
             timeout: float = DEFAULT_TIMEOUT, out: str = "response",
             error: str = "error") -> DataFrame:
    """Add ``out`` (generated text) and ``error`` for each row's ``prompt``."""
    factory = model_factory or ExtractiveExplainer
    ship_package(df.sparkSession)

    @F.pandas_udf(GENERATED)
    def _generate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory()
        call = TimedCalls(timeout)
        for prompts in batches:
            responses, errors = [], []
            for p in prompts:
                if p is None:
                    responses.append(None)
                    errors.append("prompt is NULL")
                    continue
                try:
                    responses.append(str(call(model.generate, p)))
                    errors.append(None)
                except Exception as exc:
                    responses.append(None)
                    errors.append(_describe(exc))
            yield pd.DataFrame({"response": responses, "error": errors})
        call.close()

    staged = spread(df).withColumn("_generated", _generate.asNondeterministic()(F.col(prompt)))
    return (staged.withColumn(out, F.col("_generated.response"))
            .withColumn(error, F.col("_generated.error")).drop("_generated"))


# ----------------------------------------------------------------- agents

def run_agent_row(agent, inputs: dict, tools: dict[str, Callable], call: TimedCalls,
                  max_iterations: int) -> tuple[str | None, str | None]:
    """Drive one agent conversation: the agent asks for tools until it answers.

    ``agent.step(inputs, history)`` returns ``("tool", name, arguments)`` or
    ``("final", text)``. Only tools in ``tools`` may be called; ``call``
    limits the time of each step and tool call; at most ``max_iterations`` steps.
    """
    history: list[tuple[str, object, object]] = []
    for _ in range(max_iterations):
        kind, *rest = call(agent.step, inputs, list(history))
        if kind == "final":
            return str(rest[0]), None
        if kind != "tool":
            return None, f"unknown step {kind!r}"
        name, arguments = rest
        if name not in tools:
            return None, f"tool not allowed: {name}"
        result = call(tools[name], arguments)
        history.append((name, arguments, result))
    return None, f"no answer after {max_iterations} iterations"


def run_agent(df: DataFrame, agent_factory: Callable[[], object], inputs: list[str],
              tool_factories: dict[str, Callable[[], Callable]] | None = None,
              timeout: float = DEFAULT_TIMEOUT, max_iterations: int = DEFAULT_MAX_ITERATIONS,
              out: str = "response", error: str = "error") -> DataFrame:
    """Apply an agent to each row with its allowed tools; add ``out`` and ``error``."""
    tool_factories = dict(tool_factories or {})
    ship_package(df.sparkSession)
    fields = df.select(*inputs).schema

    @F.pandas_udf(GENERATED)
    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        agent = agent_factory()
        tools = {name: make() for name, make in tool_factories.items()}
        call = TimedCalls(timeout)
        for pdf in batches:
            responses, errors = [], []
            for record in pdf.to_dict("records"):
                try:
                    response, err = run_agent_row(agent, record, tools, call, max_iterations)
                except Exception as exc:
                    response, err = None, _describe(exc)
                responses.append(response)
                errors.append(err)
            yield pd.DataFrame({"response": responses, "error": errors})
        call.close()

    packed = F.struct(*[F.col(f.name) for f in fields.fields])
    staged = spread(df).withColumn("_agent", _run.asNondeterministic()(packed))
    return (staged.withColumn(out, F.col("_agent.response"))
            .withColumn(error, F.col("_agent.error")).drop("_agent"))


class OutboxTool:
    """Allowed tool ``send_dispatch``: records the request and answers queued.

    The outbox job writes the request table; inside the agent the tool only
    acknowledges, so a retried task cannot deliver twice.
    """

    def __call__(self, arguments):
        return {"status": "queued", "idempotency_key": arguments.get("idempotency_key")}


class PlaybookAgent:
    """A deterministic operations agent following the dispatch rules.

    Step 1 asks the ``send_dispatch`` tool to queue the request built from the
    row (policy numbers and assigned crews are inputs); step 2 answers with the
    three-section reply. A surge that is only monitored gets a summary alone.
    """

    critical_below = 30

    def _request(self, row: dict) -> dict:
        battery = row.get("avg_battery_level")
        crews = json.loads(row.get("crews_json") or "[]")
        return {
            "action": row.get("action"),
            "zone": row.get("zone"),
            "reason": row.get("anomaly_reason") or "Dropoff surge",
            "estimated_swaps_needed": row.get("estimated_swaps_needed"),
            "crews": crews,
            "move_tasks_suppressed": bool(row.get("move_tasks_suppressed")),
            "suppression_reason": ("Event-driven surge: scooters will spread out after the event"
                                   if row.get("move_tasks_suppressed") else None),
            "critical": battery is not None and battery < self.critical_below,
        }

    def step(self, row: dict, history: list):
        if row.get("action") == "monitor":
            return ("final", f"Operations Summary:\nDropoff surge in {row.get('zone')}: monitoring only.")
        request = self._request(row)
        if not history:
            return ("tool", "send_dispatch",
                    {"idempotency_key": row.get("idempotency_key"), "request": request})
        reply = history[-1][2]
        lines = [f"Dropoff surge in {row.get('zone')}: dispatching {len(request['crews'])} "
                 f"battery swap crews."]
        lines.append("Move tasks suppressed." if request["move_tasks_suppressed"]
                     else "Move tasks allowed.")
        lines.append(f"About {request['estimated_swaps_needed']} battery swaps needed "
                     f"(mean battery {row.get('avg_battery_level')}%).")
        body = {k: v for k, v in request.items() if k != "critical"}
        text = ("Operations Summary:\n" + "\n".join(lines) + "\n\nDispatch JSON:\n```json\n"
                + json.dumps(body, indent=2) + "\n```\n\nAPI Response:\n" + json.dumps(reply))
        return ("final", text)
