"""Show each incoming session the perk its user held at the last month end before it.

Snapshots are a stored table that grows while the stream runs: every micro-batch
looks at the months written by then, so a new month is used without a restart.
A late session gets the month that fits its own start.  Each batch writes a
folder named after it, which a replay after a failure replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wayfarer.operators.joins import skew_safe_left_join
from wayfarer.operators.small import materialize_small
from wayfarer.streaming.sessions import batch_path, run_batches

SNAPSHOTS = "user_id bigint, segment_perk_assigned string, month date"
PERKS = "session_id bigint, user_id bigint, session_start timestamp_ntz, snapshot_month date, segment_perk_assigned string"
MAX_MONTHS = 1200


def _snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot rows written so far; none if there is no table yet."""
    try:
        return spark.read.schema(SNAPSHOTS).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SNAPSHOTS)


def with_last_perk(sessions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``snapshot_month`` and the user's ``segment_perk_assigned`` in it.

    The month is the latest one with rows that lies before the month of ``session_start``.
    Both are NULL if there is none; the perk is NULL too for users not in that snapshot.
    """
    months = sorted(r[0] for r in materialize_small(snapshots.select("month").distinct(), MAX_MONTHS, "months").collect())
    known = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    month = F.array_max(F.filter(known, lambda m: m < F.trunc("session_start", "month")))
    holder = lambda m: F.concat(F.col(m).cast("string"), F.lit("/"), F.col("user_id").cast("string")).alias("_holder")
    rows = sessions.select("session_id", "user_id", "session_start", month.alias("snapshot_month"))
    perks = snapshots.select(holder("month"), "segment_perk_assigned").where("_holder IS NOT NULL")
    return skew_safe_left_join(rows.select("*", holder("snapshot_month")), perks, "_holder", ["segment_perk_assigned"],
                               spread_cols=["session_id"]).drop("_holder")


def run_session_perks(stream: DataFrame, snapshots_path: str, out_root: str, checkpoint: str,
                      available_now: bool = True):
    """Append every session of ``stream`` with its perk to the table under ``out_root``.

    ``snapshots_path`` is the table of month-end snapshots, one folder per month.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        with_last_perk(batch, _snapshots(batch.sparkSession, snapshots_path)).write.mode("overwrite") \
            .parquet(batch_path(f"{out_root.rstrip('/')}/perks", batch_id))
        batch.unpersist()

    return run_batches(stream.select("session_id", "user_id", "session_start"), "append", write, checkpoint, available_now)


def session_perks_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Every session seen so far with the perk it was shown."""
    return spark.read.schema(PERKS + ", batch long").parquet(f"{out_root.rstrip('/')}/perks").drop("batch")
