"""Writing derived tables.

Tables are path-based Parquet folders, so the same code runs against any
shared file system or object store without a catalog service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame, target: str, mode: str = "append",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the table at ``target`` (created if absent) and read it back.

    Append keeps every row, including repeated keys, like a changelog table.
    Reading the written table back cuts the lineage, so later stages do not
    recompute the query.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_back(spark: SparkSession, target: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target)
