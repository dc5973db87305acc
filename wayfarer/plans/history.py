"""Monthly perk snapshots and the history derived from them.

A snapshot reruns the whole segmentation as of a month end: sessions
starting before the first day of the next month (and at or after the cohort
cutoff), with hotels, flights and users whole.  Every statistic the run
derives (bounds, quartiles, ranks) is recomputed on that input.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wayfarer.config import DEFAULT, RANK_COLUMNS, SCORE_COLUMNS, SegmentConfig
from wayfarer.operators.ordstats import exact_quantiles
from wayfarer.operators.small import local_table, materialize_small
from wayfarer.plans.features import feature_columns, joined_rows, per_user_sums, scaling_bounds, ts
from wayfarer.plans.segmentation import Segmentation, affinity_long
from wayfarer.sources.sinks import write_table
from wayfarer.sources.tables import Tables

FIRST_MONTH = dt.date(2023, 1, 1)
# Snapshots are monthly, so a century of them is far beyond any real history.
MAX_MONTHS = 1200


class SnapshotFailed(RuntimeError):
    """Some months have no snapshot because a feature has a single value to scale by."""


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def snapshot_months(tables: Tables, first: dt.date = FIRST_MONTH) -> list[dt.date]:
    """First days of the months from ``first`` to the month of the latest session."""
    latest = tables.sessions.agg(F.max("session_start")).first()[0]
    months = []
    if latest is None:
        return months
    m = first
    while m <= dt.date(latest.year, latest.month, 1):
        months.append(m)
        m = _next_month(m)
    return months


def tables_until(tables: Tables, until: str) -> Tables:
    """The tables as of an instant: only sessions that start before it."""
    return tables.with_sessions(tables.sessions.where(F.col("session_start") < ts(until)))


def _month_end(month: dt.date) -> str:
    return f"{_next_month(month).isoformat()} 00:00:00"


def month_snapshot(tables: Tables, month: dt.date, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """The segmentation as of the end of one ``month``, tagged with the month."""
    seg = Segmentation(tables_until(tables, _month_end(month)), cfg)
    return seg.segments.select(F.lit(month).alias("month"), "user_id", "segment_perk_assigned")


def click_ranges(tables: Tables, months: list[dt.date]) -> DataFrame:
    """Smallest and largest page clicks of the sessions before each month end.

    Sessions are first reduced to one row per month of their start (those
    before the first snapshot count there), so at most ``MAX_MONTHS`` rows are read back.
    """
    start = F.greatest(F.trunc("session_start", "month").cast("date"), F.lit(min(months)))
    per_month = materialize_small(
        tables_until(tables, _month_end(max(months))).sessions.groupBy(start.alias("month")).agg(
            F.min("page_clicks").alias("page_clicks_lo"), F.max("page_clicks").alias("page_clicks_hi")),
        MAX_MONTHS, "click ranges")
    seen = [r for r in per_month.collect() if r.page_clicks_lo is not None]
    return local_table(tables.sessions.sparkSession, [
        (m, min((r.page_clicks_lo for r in seen if r.month <= m), default=None),
         max((r.page_clicks_hi for r in seen if r.month <= m), default=None))
        for m in months], per_month.schema)


def snapshot_features(tables: Tables, months: list[dt.date], cfg: SegmentConfig = DEFAULT,
                      clicks: DataFrame | None = None) -> DataFrame:
    """Cohort features of every snapshot month, from one pass over the joined rows.

    Joined rows are summed per (user, month of session start).  A running sum
    over a user's months gives the state as of each month end; it holds until
    the user's next month with sessions, so it is repeated for the snapshot
    months in between, and only while the user is in the cohort.  All sums are
    additive and the longest distance is a running maximum, so the features
    equal those of a separate run per month.
    """
    rows = joined_rows(tables, cfg.with_(until=_month_end(max(months)))).withColumn(
        "_sm", F.trunc("session_start", "month").cast("date"))
    sums = per_user_sums(rows, keys=("user_id", "_sm"))
    by_month = Window.partitionBy("user_id").orderBy("_sm")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    running = sums.select(
        "user_id", "_sm", F.lead("_sm").over(by_month).alias("_next"),
        *[(F.max(c) if c == "dist_max_mm" else F.sum(c)).over(so_far).alias(c)
          for c in sums.columns if c not in ("user_id", "_sm")])
    held = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: (m >= F.col("_sm"))
                    & (F.col("_next").isNull() | (m < F.col("_next"))))
    cohort = running.where(F.col("n_rows") > cfg.more_than).withColumn("month", F.explode(held))
    if clicks is None:
        clicks = click_ranges(tables, months)
    return feature_columns(cohort.join(F.broadcast(clicks), "month"),
                           scaling_bounds(tables, clicks=False), keys=("month", "user_id"))


def snapshot_segmentation(tables: Tables, months: list[dt.date],
                          cfg: SegmentConfig = DEFAULT) -> Segmentation:
    """The grouped segmentation run behind the month-end snapshots.

    A month in which a feature has a single value to scale by has no scores; after
    ``scores`` is read, ``failed_groups`` lists such months.
    """
    if cfg.empty_range == "fail":
        cfg = cfg.with_(empty_range="skip")
    clicks = click_ranges(tables, months)
    constant = F.coalesce(F.col("page_clicks_lo") == F.col("page_clicks_hi"), F.lit(False))
    seg = Segmentation(tables, cfg, group_cols=("month",), features=snapshot_features(
        tables, months, cfg, clicks.where(~constant)))
    seg.failed_groups = [tuple(r) for r in clicks.where(constant).select("month").collect()]
    return seg


def _failure(seg: Segmentation) -> str | None:
    """A message naming the months without a snapshot, if there are any."""
    names = ", ".join(f"{month:%Y-%m}" for month, in sorted(seg.failed_groups))
    return f"no snapshot for {names}: empty scaling range" if names else None


def perk_score_drift(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Per snapshot month and perk: cohort users, NULL scores and exact score quartiles.

    Shows how the score distributions behind the ranks move from one month
    end to the next; quartiles are exact, computed per (month, perk) group.
    """
    months = snapshot_months(tables)
    if not months:
        return local_table(tables.sessions.sparkSession, [],
                           "month date, perk string, users bigint, null_scores bigint, "
                           "q1 double, median double, q3 double")
    seg = snapshot_segmentation(tables, months, cfg)
    long = affinity_long(seg.scores.select("month", "user_id", *SCORE_COLUMNS, *RANK_COLUMNS),
                         keys=("month",))
    q = exact_quantiles(long, ["month", "perk"], "score",
                        {"q1": 0.25, "median": 0.5, "q3": 0.75},
                        rows_per_group=seg.cohort_size)
    sizes = long.groupBy("month", "perk").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.when(F.col("score").isNull(), 1).otherwise(0)).cast("long").alias("null_scores"))
    return sizes.join(q.drop("non_null"), ["month", "perk"], "left").select(
        "month", "perk", "users", "null_scores", "q1", "median", "q3")


def monthly_segment_snapshots(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """All month-end snapshots as one table (month, user_id, segment_perk_assigned).

    Months that fail on an empty scaling range have no rows; a warning names them.
    """
    months = snapshot_months(tables)
    if not months:
        return local_table(tables.sessions.sparkSession, [],
                           "month date, user_id bigint, segment_perk_assigned string")
    seg = snapshot_segmentation(tables, months, cfg)
    segments = seg.segments
    if _failure(seg):
        warnings.warn(_failure(seg))
    return segments


def written_months(spark: SparkSession, path: str) -> set[dt.date]:
    """Months already present as partitions of the snapshot table at ``path``."""
    try:
        rows = spark.read.parquet(path).select("month").distinct().collect()
    except AnalysisException:
        return set()
    return {r[0] for r in rows}


def write_monthly_snapshots(tables: Tables, path: str, cfg: SegmentConfig = DEFAULT,
                            months: list[dt.date] | None = None, rerun: bool = False) -> list[dt.date]:
    """Write each month as its own partition of the snapshot table at ``path``.

    The missing months are computed together in one pass and only their
    partitions are replaced (dynamic partition overwrite).  Months already
    written are skipped unless ``rerun``, so a restart after a stop redoes
    only what is missing.  A rerun month that no longer has rows is emptied.
    Returns the months written.  Raises ``SnapshotFailed``, naming the months
    that can't be computed, once all others are written.
    """
    spark = tables.sessions.sparkSession
    months = months if months is not None else snapshot_months(tables)
    done = written_months(spark, path)
    todo = [m for m in months if rerun or m not in done]
    if not todo:
        return []
    seg = snapshot_segmentation(tables, todo, cfg)
    segments = seg.segments
    write_table(segments, path, partition_by=["month"], dynamic_partitions=True)
    filled = {r[0] for r in seg.scores.select("month").distinct().collect()}
    for month in done.intersection(todo) - filled:
        write_table(segments.where("false").drop("month"), f"{path}/month={month}")
    if _failure(seg):
        raise SnapshotFailed(_failure(seg))
    return todo


def _indexed(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    months = materialize_small(snapshots.select("month").distinct(), MAX_MONTHS, "snapshot months")
    idx = materialize_small(
        months.withColumn("_i", F.row_number().over(Window.orderBy("month")) - 1),
        MAX_MONTHS, "snapshot month numbers")
    return snapshots.join(F.broadcast(idx), "month"), idx


def segment_history(snapshots: DataFrame) -> DataFrame:
    """One row per user and unbroken run of the same perk over consecutive snapshots.

    The snapshot months are numbered (a handful of rows, ranked in one small
    window); a user's run breaks where the month number jumps or the perk
    changes.  Each user's window holds at most one row per snapshot month.
    """
    rows, idx = _indexed(snapshots)
    w = Window.partitionBy("user_id").orderBy("_i")
    prev_i = F.lag("_i").over(w)
    prev_p = F.lag("segment_perk_assigned").over(w)
    brk = (prev_i.isNull() | (prev_i != F.col("_i") - 1)
           | ~prev_p.eqNullSafe(F.col("segment_perk_assigned"))).cast("int")
    runs = rows.withColumn("_brk", brk).withColumn(
        "_run", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy("user_id", "_run", "segment_perk_assigned").agg(
        F.min("month").alias("valid_from"), F.max("_i").alias("_last"))
    ends = idx.select(F.col("_i").alias("_end_i"), F.col("month").alias("valid_to"))
    return (spans.withColumn("_end_i", F.col("_last") + 1)
            .join(F.broadcast(ends), "_end_i", "left")
            .select("user_id", "segment_perk_assigned", "valid_from", "valid_to"))


def segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Users moving from one perk (or absence) to another between consecutive snapshots."""
    rows, idx = _indexed(snapshots)
    last = idx.agg(F.max("_i")).first()[0]
    if last is None:
        last = -1
    as_from = rows.where(F.col("_i") < last).select(
        "user_id", F.col("_i").alias("_pair"), F.col("segment_perk_assigned").alias("_from"),
        F.lit(None).cast("string").alias("_to"))
    as_to = rows.where(F.col("_i") > 0).select(
        "user_id", (F.col("_i") - 1).alias("_pair"), F.lit(None).cast("string").alias("_from"),
        F.col("segment_perk_assigned").alias("_to"))
    pairs = as_from.unionByName(as_to).groupBy("user_id", "_pair").agg(
        F.max("_from").alias("from_perk"), F.max("_to").alias("to_perk"))
    counts = pairs.groupBy("_pair", "from_perk", "to_perk").agg(F.count(F.lit(1)).alias("users"))
    return (counts.join(F.broadcast(idx.select(F.col("_i").alias("_pair"),
                                               F.col("month").alias("from_month"))), "_pair")
            .select("from_month", "from_perk", "to_perk", "users"))


def advance_history(history: DataFrame, month_rows: DataFrame, month: dt.date) -> DataFrame:
    """Merge one new snapshot month into a stored validity history.

    Open runs (valid_to NULL) whose user keeps the same perk stay open; other
    open runs close at ``month``; users starting a new perk open a run.
    """
    m = F.lit(month)
    open_runs = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    cur = month_rows.select("user_id", F.col("segment_perk_assigned").alias("_perk"))
    j = open_runs.join(cur, open_runs["user_id"].eqNullSafe(cur["user_id"]), "full")
    uid = F.coalesce(open_runs["user_id"], cur["user_id"])
    same = F.col("segment_perk_assigned").eqNullSafe(F.col("_perk"))
    kept = j.where(F.col("segment_perk_assigned").isNotNull()).select(
        open_runs["user_id"].alias("user_id"), "segment_perk_assigned", "valid_from",
        F.when(same, F.lit(None).cast("date")).otherwise(m).alias("valid_to"))
    opened = j.where(F.col("_perk").isNotNull() & ~same).select(
        uid.alias("user_id"), F.col("_perk").alias("segment_perk_assigned"),
        m.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return closed.unionByName(kept).unionByName(opened)


def _merged_months(spark: SparkSession, history_path: str) -> list:
    """Latest log row of each merged month, oldest month first."""
    try:
        log = spark.read.parquet(f"{history_path}/_months")
    except AnalysisException:
        return []
    return log.groupBy("month").agg(F.max_by(F.struct("version", "users", "checksum"), "version")
                                    .alias("last")).select("month", "last.*").orderBy("month").collect()


def update_history(spark: SparkSession, history_path: str, snapshots_path: str) -> list[dt.date]:
    """Bring the stored history up to date with the stored snapshots.

    The history folder keeps a version per merged month and a log with each
    month's row count and checksum.  Merging starts again at the earliest month
    that is new, changed or gone, from the version stored before it, so months
    may arrive late or be rewritten; replaying unchanged months does nothing.
    The newest version is the current history.  Returns the months merged.
    """
    snaps = spark.read.parquet(snapshots_path)
    found = snaps.groupBy("month").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.xxhash64("user_id", "segment_perk_assigned").cast("decimal(38,0)")).cast("string")
        .alias("checksum")).orderBy("month").collect()
    merged = _merged_months(spark, history_path)
    newest = max((m["version"] for m in merged), default=-1)
    same, base = 0, -1
    for stored, month in zip(merged, found):
        # a version older than the one before it was built on months that have changed since
        if tuple(month) != (stored["month"], stored["users"], stored["checksum"]) \
                or stored["version"] < base:
            break
        same, base = same + 1, stored["version"]
    if same == len(found) and base == newest:
        return []
    todo = found[same:]
    if not todo:  # only the last months are gone: the version before them is current again
        todo, same = found[-1:], same - 1
        base = merged[same - 1]["version"] if same else -1
    for month in todo:
        current = spark.read.parquet(f"{history_path}/v={base}") if base >= 0 else spark.createDataFrame(
            [], "user_id bigint, segment_perk_assigned string, valid_from date, valid_to date")
        newest += 1
        advance_history(current, snaps.where(F.col("month") == F.lit(month["month"])), month["month"]) \
            .write.mode("overwrite").parquet(f"{history_path}/v={newest}")
        spark.createDataFrame([(*month, newest)],
                              "month date, users long, checksum string, version int") \
            .write.mode("append").parquet(f"{history_path}/_months")
        base = newest
    return [month["month"] for month in todo]


def segment_stability(snapshots: DataFrame) -> DataFrame:
    """Per perk and snapshot month: members, members keeping the perk next month, and the share.

    Built on the transition counts, so it reads each snapshot row once; the
    last snapshot month has no following month and so no row.
    """
    t = segment_transitions(snapshots).where(F.col("from_perk").isNotNull())
    return (t.groupBy(F.col("from_month").alias("month"), F.col("from_perk").alias("perk"))
            .agg(F.sum("users").cast("long").alias("members"),
                 F.sum(F.when(F.col("to_perk") == F.col("from_perk"), F.col("users")).otherwise(0))
                 .cast("long").alias("kept"))
            .withColumn("share", F.col("kept").cast("double") / F.col("members").cast("double")))
