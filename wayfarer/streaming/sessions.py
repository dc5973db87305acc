"""Streaming jobs over the session stream.

Sessions arrive as Parquet files in a folder.  Each job is one streaming
query with a checkpoint folder, so a restart after a stop resumes from the
last committed micro-batch.  Sinks are written from ``foreachBatch`` into a
folder per micro-batch id, overwritten if the batch is replayed, so a replay
after a failure never duplicates rows.

* ``ingest``: exact repeats are dropped with streaming de-duplication over
  all columns (state holds one key per distinct row; with the RocksDB state
  store this lives on local disk and in the checkpoint, not in memory), and
  no watermark is used, because a repeat may arrive arbitrarily late.
* ``user_activity``: de-duplicated rows since the cutoff feed a streaming
  aggregation per user in update mode; each batch merges the users it changed
  into one stored table with a row per user, kept in hash buckets so that only
  the buckets of changed users are rewritten.
* ``daily_activity``: each batch writes its per-(day, user) partial counts,
  then recomputes only the days it touched from all partials of those days,
  replacing those day partitions.  Late rows reopen their day; no state is
  kept in memory, and exact distinct users per day stay exact.
* ``active_cohort``: sessions are left-joined to the static booking tables,
  counted per user in a streaming aggregation; each batch records users
  whose count first passed the threshold, and the current counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wayfarer.config import DEFAULT, SegmentConfig
from wayfarer.functions.rules import broken_rules, session_rules
from wayfarer.operators.joins import join_bookings, skew_safe_left_join
from wayfarer.plans.features import since_cutoff
from wayfarer.sources.parted import PartedTable
from wayfarer.sources.tables import SESSIONS

FIELDS = [f.name for f in SESSIONS.fields]


def session_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of ``folder`` as a stream with the sessions schema."""
    reader = spark.readStream.schema(SESSIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_batches(df: DataFrame, mode: str, batch_fn, checkpoint: str, available_now: bool = True):
    writer = (df.writeStream.outputMode(mode).foreachBatch(batch_fn)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch long")


# --- ingest -----------------------------------------------------------------------

def run_ingest(stream: DataFrame, users: DataFrame, out_root: str, checkpoint: str,
               available_now: bool = True):
    """Stream sessions into ``<out>/sessions`` and ``<out>/quarantine``.

    Users are looked up batch by batch, where an account with a large share of the
    sessions and missing ids can be spread over tasks.
    """
    known = users.select("user_id", F.lit(True).alias("_known")).where(F.col("user_id").isNotNull())
    out = out_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        rows = skew_safe_left_join(fresh, known, "user_id", ["_known"], spread_cols=["session_id"])
        batch = rows.select(
            *FIELDS, broken_rules(session_rules(F.col("_known"))).alias("_rules")).persist()
        batch.where(F.size("_rules") == 0).select(*FIELDS).write.mode("overwrite") \
            .parquet(batch_path(f"{out}/sessions", batch_id))
        batch.where(F.size("_rules") > 0).select(
            "session_id", "user_id", "session_start", F.explode("_rules").alias("rule")) \
            .write.mode("overwrite").parquet(batch_path(f"{out}/quarantine", batch_id))
        batch.unpersist()
        fresh.unpersist()

    return run_batches(stream.dropDuplicates(FIELDS), "append", write, checkpoint, available_now)


def ingested_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    """The clean sessions table written by ``run_ingest``."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/sessions").select(*FIELDS)


# --- per-user activity ----------------------------------------------------------------

ACTIVITY = ("user_id bigint, sessions bigint, flight_bookings bigint, hotel_bookings bigint, "
            "cancellations bigint, last_session_start timestamp_ntz")
USER_BUCKETS = 64


def _stored_activity(spark: SparkSession, out_root: str) -> PartedTable:
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("string")
    return PartedTable(spark, f"{out_root.rstrip('/')}/activity", ACTIVITY, bucket)


def run_user_activity(stream: DataFrame, out_root: str, checkpoint: str,
                      cfg: SegmentConfig = DEFAULT, available_now: bool = True):
    """Keep per-user sessions, bookings, cancellations and last start since the cutoff.

    ``out_root`` and ``checkpoint`` belong together: a restart needs both.
    """
    def flag(c):
        return F.sum(F.coalesce(F.col(c), F.lit(False)).cast("int")).cast("long")

    agg = (since_cutoff(stream, cfg).dropDuplicates(FIELDS).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), flag("flight_booked").alias("flight_bookings"),
        flag("hotel_booked").alias("hotel_bookings"), flag("cancellation").alias("cancellations"),
        F.max("session_start").alias("last_session_start")))
    table = _stored_activity(stream.sparkSession, out_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        if table.applied(str(batch_id)):
            return
        batch = batch.persist()
        buckets = table.parts_of(batch)
        changed = batch.select(F.col("user_id").alias("_changed"))
        others = table.read(buckets).join(
            changed, F.col("user_id").eqNullSafe(F.col("_changed")), "left_anti")
        table.replace(buckets, others.unionByName(batch), str(batch_id))
        batch.unpersist()

    return run_batches(agg, "update", write, checkpoint, available_now)


def user_activity_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The stored activity table, one row per user."""
    return _stored_activity(spark, out_root).read()


# --- daily activity -------------------------------------------------------------------

def _true(c: str):
    return F.coalesce(F.col(c), F.lit(False))


def run_daily_activity(stream: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = True):
    """Maintain per-day sessions, distinct users, bookings and cancellations."""
    out = out_root.rstrip("/")
    parts_root, daily_root = f"{out}/parts", f"{out}/daily"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = (batch.select(
            F.to_date("session_start").alias("day"), "user_id",
            (((_true("flight_booked") | _true("hotel_booked")) & ~_true("cancellation")).cast("int")).alias("b"),
            _true("cancellation").cast("int").alias("c"))
            .groupBy("day", "user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("b"), F.sum("c").alias("c"))
            .withColumn("d", F.date_format("day", "yyyy-MM-dd")))
        partial.write.mode("overwrite").partitionBy("d").parquet(batch_path(parts_root, batch_id))
        days = [r[0] for r in partial.select("d").distinct().collect()]
        if not days:
            return
        parts = spark.read.parquet(parts_root).where(
            F.col("d").isin(days) & (F.col("batch") <= batch_id))
        per_user = parts.groupBy("day", "user_id").agg(
            F.sum("n").alias("n"), F.sum("b").alias("b"), F.sum("c").alias("c"))
        daily = per_user.groupBy("day").agg(
            F.sum("n").cast("long").alias("sessions"), F.count("user_id").alias("users"),
            F.sum("b").cast("long").alias("bookings"), F.sum("c").cast("long").alias("cancellations"))
        daily.withColumn("d", F.date_format("day", "yyyy-MM-dd")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("d").parquet(daily_root)

    return run_batches(stream, "append", write, checkpoint, available_now)


def daily_activity_table(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/daily").select(
        "day", "sessions", "users", "bookings", "cancellations")


# --- active cohort ----------------------------------------------------------------------

def run_active_cohort(stream: DataFrame, hotels: DataFrame, flights: DataFrame, out_root: str,
                      checkpoint: str, cfg: SegmentConfig = DEFAULT, available_now: bool = True):
    """Count joined rows per user since the cutoff; record users as they become active."""
    s = since_cutoff(stream.select("session_id", "user_id", "trip_id", "session_start"), cfg)
    joined = join_bookings(s, hotels.select("trip_id", F.lit(1).alias("_h")),
                           flights.select("trip_id", F.lit(1).alias("_f")))
    counts = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = out_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(batch_path(f"{out}/counts", batch_id))
        before = (_read_batches(spark, f"{out}/activations", "user_id bigint, n_rows bigint")
                  .where(F.col("batch") < batch_id)
                  .select(F.col("user_id").alias("_seen_user"), F.lit(True).alias("_seen")))
        fresh = (batch.where(F.col("n_rows") > cfg.more_than)
                 .join(before, F.col("user_id").eqNullSafe(F.col("_seen_user")), "left")
                 .where(F.col("_seen").isNull()).select("user_id", "n_rows"))
        fresh.write.mode("overwrite").parquet(batch_path(f"{out}/activations", batch_id))
        batch.unpersist()

    return run_batches(counts, "update", write, checkpoint, available_now)


def active_cohort_table(spark: SparkSession, out_root: str, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Current joined-row counts of the users that have become active."""
    counts = spark.read.parquet(f"{out_root.rstrip('/')}/counts")
    latest = counts.groupBy("user_id").agg(F.max_by("n_rows", "batch").alias("n_rows"))
    return latest.where(F.col("n_rows") > cfg.more_than)


def activations(spark: SparkSession, out_root: str) -> DataFrame:
    """Each user once, with the count at the batch in which they became active."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/activations").select("user_id", "n_rows", "batch")
