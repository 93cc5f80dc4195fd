"""Lasting tables that jobs keep adding to, one run after the other.

A run first writes its rows to a folder of its own and then enters itself in
the table's list. Readers see listed runs only, so a run that breaks off leaves
no rows behind, and one that is repeated finds its entry and adds nothing.
Entries are empty files whose names say everything, so they appear at once or
not at all, on any file system that Spark can reach.
"""

from __future__ import annotations

import random
import time
import uuid
from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession


class RunTable:
    """The table at ``path``, which need not exist yet, with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def _entries(self) -> list[list[str]]:
        """Number, run and data folder of each entry, in order."""
        listed = self._path(f"{self.path}/runs")
        if not self._files.exists(listed):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(listed)]
        return sorted(name.split("=") for name in names if name.count("=") == 2)

    def runs(self) -> list[str]:
        """The names of all runs that the table holds, oldest first."""
        return [unquote(run) for _, run, _ in self._entries()]

    def read(self, *runs: str) -> DataFrame:
        """The rows of all runs, or of the given ones."""
        folders = [f"{self.path}/data/{folder}" for _, run, folder in self._entries()
                   if not runs or unquote(run) in runs]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_latest(self) -> DataFrame:
        """The rows of the last run: the current version of a table that runs replace."""
        return self.read(*self.runs()[-1:])

    def add(self, run: str, rows: Callable[[DataFrame], DataFrame]) -> bool:
        """Add a run's rows unless the table holds that run; tells whether it did.

        ``rows`` gets the table as it stands and returns what to add. Should
        another run enter the same number meanwhile, both withdraw and try again.
        """
        while True:
            entries = self._entries()
            if quote(run, safe="") in {name for _, name, _ in entries}:
                return False
            number = f"{int(entries[-1][0]) + 1 if entries else 0:010d}"
            folder = uuid.uuid4().hex
            rows(self.read()).write.parquet(f"{self.path}/data/{folder}")
            entry = self._path(f"{self.path}/runs/{number}={quote(run, safe='')}={folder}")
            self._files.create(entry, False).close()
            if sum(other[0] == number for other in self._entries()) == 1:
                return True
            self._files.delete(entry, False)
            time.sleep(random.random())
