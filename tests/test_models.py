import sys
import time

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F

from fleetsurge.operators.embed import embed
from fleetsurge.operators.models import generate, run_agent


# The fake models below travel to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailingModel:
    # A made-up model for the test: it fails on one input.
    def generate(self, prompt):
        if "bad" in prompt:
            raise RuntimeError("model refused")
        return f"  reason for {prompt}  "

    def embed(self, texts):
        if any("bad" in t for t in texts):
            raise RuntimeError("model refused")
        return [np.ones(4, np.float32) / 2 for _ in texts]


class StallingModel:
    def generate(self, prompt):
        time.sleep(5)
        return "late"


class Agent:
    # A made-up agent for the test: its steps depend on the row's mode.
    def step(self, row, history):
        mode = row["mode"]
        if mode == "forbidden":
            return ("tool", "delete_everything", {})
        if mode == "loop":
            return ("tool", "lookup", {"n": len(history)})
        if mode == "stall":
            time.sleep(5)
        if not history:
            return ("tool", "lookup", {"zone": row["zone"]})
        return ("final", f"done {history[-1][2]}")


class Lookup:
    def __call__(self, arguments):
        return "ok"


def test_generate_records_failures_and_timeouts(spark):
    df = spark.createDataFrame([(1, "good"), (2, "bad"), (3, None)], "id int, prompt string")
    got = {r.id: r for r in generate(df, "prompt", model_factory=FailingModel).collect()}
    assert got[1].response.strip() == "reason for good" and got[1].error is None
    assert got[2].response is None and "model refused" in got[2].error
    assert got[3].error == "prompt is NULL"
    slow = generate(df.where("id = 1"), "prompt", model_factory=StallingModel, timeout=0.5)
    row = slow.collect()[0]
    assert row.response is None and row.error == "timeout"


def test_embed_failures_do_not_fail_the_job(spark):
    df = spark.createDataFrame([(1, "fine text"), (2, "bad text")], "id int, text string")
    got = {r.id: r for r in embed(df, "text", model_factory=FailingModel, dim=4).collect()}
    assert got[1].error is None and len(got[1].embedding) == 4
    assert got[2].embedding is None and "refused" in got[2].error
    wrong = {r.id: r for r in embed(df.where("id = 1"), "text", model_factory=FailingModel,
                                     dim=8).collect()}
    assert wrong[1].embedding is None and wrong[1].error.startswith("wrong dimension")


def test_agent_tools_iterations_and_timeouts(spark):
    rows = [(1, "z1", "normal"), (2, "z2", "forbidden"), (3, "z3", "loop"), (4, "z4", "stall")]
    df = spark.createDataFrame(rows, "id int, zone string, mode string")
    out = run_agent(df, Agent, ["zone", "mode"], tool_factories={"lookup": Lookup},
                    timeout=1.0, max_iterations=3)
    got = {r.id: r for r in out.collect()}
    assert got[1].response == "done ok" and got[1].error is None
    assert got[2].error == "tool not allowed: delete_everything"
    assert got[3].error == "no answer after 3 iterations"
    assert got[4].error == "timeout"
    assert out.where(F.col("error").isNotNull()).count() == 3
