"""Per-key anomaly detection on a time series, and selection of upward surges.

The detector is a rolling control chart. For each point, the history is the
key's previous ``max_training`` points (the current one excluded). With at
least ``min_training`` history points, the forecast is the history mean, the
bounds are ``mean ± z·s`` with ``s`` the sample standard deviation, and the
point is an anomaly when it lies strictly outside the bounds. Anomalies stay
in the history. ``z`` is the standard normal quantile at
``0.5 + confidence / 200``.

The batch form runs fully inside the JVM: running sums of ``x`` and ``x²``
over one ordered window per key, differenced with ``lag`` to get the capped
history. This is O(n) per key, unlike a sliding frame that re-aggregates up
to ``max_training`` rows for every point, and the sums are exact integers
(decimal), so the variance carries no cancellation error.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CONFIDENCE = 99.9
DEFAULT_MIN_TRAINING = 286
DEFAULT_MAX_TRAINING = 7000

_EXACT = "decimal(38,0)"


def z_value(confidence: float) -> float:
    """Two-sided normal quantile: 3.2905 at 99.9, 4.4172 at 99.999."""
    return NormalDist().inv_cdf(0.5 + confidence / 200.0)


def season_phase(window_start: Column, size_seconds: int, season_length: int) -> Column:
    """Phase of a window within a season: ``floor(epoch_s / size) mod length``."""
    epoch_s = F.unix_seconds(window_start)
    return F.pmod(F.call_function("div", epoch_s, F.lit(size_seconds)), F.lit(season_length))


def detect_anomalies(df: DataFrame, value: str = "dropoff_count", time: str = "window_time",
                     keys: Sequence[str] = ("zone",), confidence: float = DEFAULT_CONFIDENCE,
                     min_training: int = DEFAULT_MIN_TRAINING,
                     max_training: int = DEFAULT_MAX_TRAINING,
                     result: str = "anomaly_result") -> DataFrame:
    """Add ``result`` = struct(forecast_value, upper_bound, lower_bound, is_anomaly).

    Every input row is kept. ``(keys, time)`` must be unique, as windowed
    counts are. Rows whose value is NULL get a NULL verdict and do not enter
    any history. For seasonal detection, include the phase in ``keys``.
    """
    if min_training < 2:
        raise ValueError("min_training must be at least 2 for a sample deviation")
    if max_training < min_training:
        raise ValueError("max_training must be at least min_training")
    z = z_value(confidence)
    keys = list(keys)
    present = df.where(F.col(value).isNotNull())
    absent = df.where(F.col(value).isNull()).withColumn(
        result, F.lit(None).cast("struct<forecast_value:double,upper_bound:double,"
                                 "lower_bound:double,is_anomaly:boolean>"))

    ordered = Window.partitionBy(*keys).orderBy(time)
    running = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    x = F.col(value).cast(_EXACT)
    staged = (present
              .withColumn("_rn", F.row_number().over(ordered))
              .withColumn("_c1", F.sum(x).over(running))
              .withColumn("_c2", F.sum(x * x).over(running)))
    zero = F.lit(0).cast(_EXACT)
    prev1 = F.coalesce(F.lag("_c1", 1).over(ordered), zero)
    prev2 = F.coalesce(F.lag("_c2", 1).over(ordered), zero)
    old1 = F.coalesce(F.lag("_c1", max_training + 1).over(ordered), zero)
    old2 = F.coalesce(F.lag("_c2", max_training + 1).over(ordered), zero)
    staged = (staged
              .withColumn("_n", F.least(F.col("_rn") - 1, F.lit(max_training)).cast("long"))
              .withColumn("_s1", prev1 - old1)
              .withColumn("_s2", prev2 - old2))
    n = F.col("_n")
    n_exact = n.cast(_EXACT)
    mean = F.col("_s1").cast("double") / n.cast("double")
    spread = (n_exact * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    variance = spread / (n.cast("double") * (n - 1).cast("double"))
    sd = F.sqrt(F.greatest(variance, F.lit(0.0)))
    upper = mean + F.lit(z) * sd
    lower = mean - F.lit(z) * sd
    v = F.col(value).cast("double")
    verdict = F.struct(
        mean.alias("forecast_value"),
        upper.alias("upper_bound"),
        lower.alias("lower_bound"),
        ((v > upper) | (v < lower)).alias("is_anomaly"),
    )
    scored = staged.withColumn(result, F.when(n >= min_training, verdict)).drop(
        "_rn", "_c1", "_c2", "_n", "_s1", "_s2")
    return scored.unionByName(absent)


def flatten_result(scored: DataFrame, result: str = "anomaly_result") -> DataFrame:
    """Replace the result struct with its four fields as columns."""
    return scored.select(
        *[c for c in scored.columns if c != result],
        F.col(f"{result}.forecast_value").alias("forecast_value"),
        F.col(f"{result}.upper_bound").alias("upper_bound"),
        F.col(f"{result}.lower_bound").alias("lower_bound"),
        F.col(f"{result}.is_anomaly").alias("is_anomaly"),
    )


def select_surges(scored: DataFrame, value: str = "dropoff_count",
                  expected_name: str = "expected_dropoffs",
                  result: str = "anomaly_result") -> DataFrame:
    """Keep upward anomalies (``is_anomaly`` and value above the upper bound).

    Adds the forecast rounded half up as ``expected_name``, both bounds and
    ``is_surge``. Rows with a NULL verdict drop out.
    """
    r = F.col(result)
    return (scored
            .where(r["is_anomaly"] & (F.col(value) > r["upper_bound"]))
            .withColumn(expected_name, F.round(r["forecast_value"], 0).cast("long"))
            .withColumn("upper_bound", r["upper_bound"])
            .withColumn("lower_bound", r["lower_bound"])
            .withColumn("is_surge", F.lit(True))
            .drop(result))
