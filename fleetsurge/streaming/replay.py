"""Replaying a table as a stream of files in arrival order, and idempotent batch sinks.

A deployment reads ride events from a message stream. To run the same
streaming jobs over a stored table (a backfill, or a test of restart
behaviour), the table is range-partitioned by its arrival column, executors
write each range as one file, and the files are renamed into a landing folder
one after the other; a file stream with ``maxFilesPerTrigger=1`` then takes
one range per micro-batch, in arrival order. No data passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def stage_in_order(df: DataFrame, order: str, slices: int = 8,
                   rows_per_file: int = 5_000_000) -> list[str]:
    """Write ``df`` as files that hold one range of ``order`` each; return them in order.

    There are ``slices`` ranges, or more if a file would hold over about ``rows_per_file`` rows.
    """
    spark = df.sparkSession
    staging = new_work_dir(spark, "landing-staging")
    slices = max(slices, -(-df.count() // rows_per_file))
    (df.repartitionByRange(slices, order).sortWithinPartitions(order)
     .write.mode("overwrite").parquet(staging))
    fs, base, _ = _fs(spark, staging)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(base)
                  if s.getPath().getName().startswith("part-"))


def land(spark: SparkSession, parts: list[str], landing: str, first: int = 0,
         count: int | None = None) -> list[str]:
    """Move staged files ``first .. first+count`` into ``landing`` as arrivals.

    A file stream takes files by modification time. File systems that keep a
    renamed file's time let it be set; object stores stamp it on arrival.
    """
    chosen = parts[first:] if count is None else parts[first:first + count]
    fs, target, jvm = _fs(spark, landing)
    fs.mkdirs(target)
    clock = jvm.java.lang.System.currentTimeMillis()
    landed = []
    for i, part in enumerate(chosen, start=first):
        arrival = jvm.org.apache.hadoop.fs.Path(f"{landing.rstrip('/')}/arrival-{i:06d}.parquet")
        staged = jvm.org.apache.hadoop.fs.Path(part)
        fs.setTimes(staged, clock + i * 1000, -1)  # before the stream can see the file
        if not fs.rename(staged, arrival):
            raise OSError(f"could not move {part} to {arrival.toString()}")
        landed.append(str(arrival.toString()))
    return landed


def land_in_order(df: DataFrame, order: str, landing: str, slices: int = 8) -> list[str]:
    """Stage ``df`` in ``slices`` ranges of ``order`` and land them all in ``landing``."""
    return land(df.sparkSession, stage_in_order(df, order, slices), landing)


def stream_files(spark: SparkSession, landing: str, schema, per_batch: int = 1) -> DataFrame:
    """A stream over the landing folder, ``per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch)
            .parquet(landing))


def batch_sink(target: str, transform: Callable[[DataFrame, int], DataFrame],
               partition_by: list[str] | None = None):
    """A ``foreachBatch`` writer that is idempotent per micro-batch.

    Batch ``n`` is written to ``target/batch_id=n`` in overwrite mode, so a
    batch replayed after a failure or restart replaces its own output instead
    of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{target.rstrip('/')}/batch_id={batch_id}")
    return write


def run_available(query_builder: Callable[[], object]) -> None:
    """Start a query with an available-now trigger and wait for it to finish."""
    query = query_builder()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """All committed batches of a ``batch_sink`` table, without the batch column."""
    reader = spark.read
    try:
        df = reader.parquet(target)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")
