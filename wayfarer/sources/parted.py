"""Stored tables that are changed part by part.

The rows of a part (a month, a hash bucket) lie in one folder per version.  A
log names the current version of each part; a change adds one small file to it
after all of its rows are written.  A change that stops midway therefore leaves
the table as it was, and one whose name is in the log can be skipped on replay.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "change string, version int, part string, filled boolean"


class PartedTable:
    """A table under ``root`` whose rows belong to the part that ``part`` names.

    ``part`` is a string expression over the columns of ``schema`` with few
    distinct values, which must be valid folder names.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, part: Column):
        self.spark, self.root, self.schema, self.part = spark, root.rstrip("/"), schema, part
        self._made: dict[str, str] = {}
        self._replaced: list[str] = []

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/_log")
        except AnalysisException:  # no change yet
            return self.spark.createDataFrame([], LOG)

    def version(self) -> int | None:
        """Number of the latest change, None before the first."""
        return self._log().agg(F.max("version")).first()[0]

    def applied(self, change: str) -> bool:
        return not self._log().where(F.col("change") == change).isEmpty()

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The current rows, of all parts or of the named ones."""
        latest = self._log().groupBy("part").agg(F.max(F.struct("version", "filled")).alias("last"))
        folders = [f"{self.root}/v={r.last.version}/part={r.part}" for r in latest.collect()
                   if r.last.filled and (parts is None or r.part in parts)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def parts_of(self, rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.select(self.part).distinct().collect()}

    def replace(self, parts: Iterable[str], rows: DataFrame, change: str) -> None:
        """Make ``rows`` the whole content of ``parts`` and record the change.

        Every part that ``rows`` belong to must be among ``parts``.
        """
        last = self.version()
        version = 0 if last is None else last + 1
        path = f"{self.root}/v={version}"
        (rows.withColumn("part", self.part).hint("rebalance", F.col("part"))
         .write.mode("overwrite").partitionBy("part").parquet(path))
        filled = {r[0] for r in self.spark.read.schema("part string").parquet(path)
                  .distinct().collect()}
        self.spark.createDataFrame([(change, version, p, p in filled) for p in sorted(parts)], LOG) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        self._forget(parts, {p: f"{path}/part={p}" for p in filled})

    def _forget(self, parts: Iterable[str], made: dict[str, str]) -> None:
        """Remove folders that this object wrote and that were replaced one change ago.

        Queries that began before the latest change can still read its predecessor.
        """
        for folder in self._replaced:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._replaced = [self._made.pop(p) for p in parts if p in self._made]
        self._made |= made
