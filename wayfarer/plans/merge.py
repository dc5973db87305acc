"""Upsert a batch of sessions into a stored sessions table by session_id.

The table is stored by month of ``session_start``.  A batch rewrites only its
own months and those that hold a session it replaces; all others stay as they
are.  A merge that stops midway leaves the table unchanged, and a batch that
was applied before is skipped, so replaying it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.parted import PartedTable
from wayfarer.sources.tables import SESSIONS

FIELDS = [f.name for f in SESSIONS.fields]


def merge_sessions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per session_id of either side; the batch's row wins.

    A max over (source, row) per session_id picks a batch row when there is
    one, else a stored row; the row comes through unchanged.  Partial
    aggregation keeps a session_id repeated many times to one row per task.
    """
    tagged = (stored.select(F.lit(0).alias("_src"), *FIELDS)
              .unionByName(batch.select(F.lit(1).alias("_src"), *FIELDS)))
    others = [c for c in FIELDS if c != "session_id"]
    best = tagged.groupBy("session_id").agg(
        F.max(F.struct("_src", *[F.col(c) for c in others])).alias("_row"))
    return best.select("session_id", *[F.col(f"_row.{c}").alias(c) for c in others]).select(*FIELDS)


def stored_sessions(spark: SparkSession, root: str) -> PartedTable:
    """The sessions table under ``root``, one part per month ('none' without a start)."""
    month = F.col("session_start").cast("string").substr(1, 7)
    return PartedTable(spark, root, SESSIONS, F.coalesce(month, F.lit("none")))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of a table managed by ``apply_batch``."""
    table = stored_sessions(spark, root)
    if table.version() is None:
        raise FileNotFoundError(f"no sessions stored under {root}")
    return table.read()


def apply_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str,
                initial: DataFrame | None = None) -> int:
    """Merge ``batch`` into the table at ``root`` unless ``batch_id`` was applied.

    ``initial`` seeds an empty table.  Returns the number of the latest change.
    """
    table = stored_sessions(spark, root)
    if table.version() is None:
        if initial is None:
            raise FileNotFoundError(f"no table under {root} and no initial rows")
        table.replace(table.parts_of(initial), initial.select(*FIELDS), "initial")
    if not table.applied(batch_id):
        ids = batch.select(F.col("session_id").alias("_id"))
        replaced = table.read().join(ids, F.col("session_id").eqNullSafe(F.col("_id")), "left_semi")
        months = table.parts_of(replaced) | table.parts_of(batch)
        table.replace(months, merge_sessions(table.read(months), batch), batch_id)
    return table.version()
