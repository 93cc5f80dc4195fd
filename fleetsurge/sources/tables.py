"""Reading the workload's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table ``<data_dir>/<name>.parquet``.

    Only a lazy scan is built; Catalyst prunes columns and pushes filters into
    it, so callers select what they need afterwards.
    """
    return spark.read.parquet(table_path(data_dir, name))
