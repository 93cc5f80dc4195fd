"""Global ordering operators that stay distributed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order: Sequence[Column | str], work: str,
                    name: str = "line_no") -> DataFrame:
    """Number rows 1..N in the given global order without a single-partition window.

    Rows are range-partitioned and sorted within partitions; each row gets its
    position inside its partition, and the sorted rows are written to ``work``
    so the positions are fixed. The per-partition row counts (one row per
    partition, a bounded size) give each partition's offset; the offsets are
    broadcast and added.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    pid = F.spark_partition_id().cast("long")
    staged = (ranged
              .withColumn("_pid", pid)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33)))
    staged.write.mode("overwrite").parquet(work)
    pinned = df.sparkSession.read.parquet(work)
    sizes = pinned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = pinned.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop(
        "_pid", "_pos", "_offset")
