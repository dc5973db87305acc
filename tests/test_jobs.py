"""Ingest, merge, history, streaming and approximate jobs: round trips and laws."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, session, tables, user
from wayfarer import queries
from wayfarer.plans import approx, history, ingest, merge, quality
from wayfarer.plans.segmentation import Segmentation
from wayfarer.sources.tables import SESSIONS, SchemaMismatch, check_schema, read_table
from wayfarer.streaming import sessions as streams


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_schema_check_rejects_mistyped_column(spark):
    df = spark.createDataFrame([(1, "x")], "session_id long, user_id string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, SESSIONS, "sessions")


def test_ingest_users_blanks_coordinates_and_fails_on_conflicts(spark):
    users = frame(spark, [user(1, lat="95", lon="10"), user(2, lat=None, lon="10"), user(3),
                          user(3)], __import__("wayfarer.sources.tables", fromlist=["x"]).USERS)
    out = {r.user_id: r for r in ingest.clean_users(users).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].home_airport_lat is None and out[1].home_airport_lon is None
    assert out[2].home_airport_lon is None and out[3].home_airport_lat == Decimal("0.000000")
    bad = frame(spark, [user(4), user(4, home_city="Elsewhere")],
                __import__("wayfarer.sources.tables", fromlist=["x"]).USERS)
    with pytest.raises(Exception, match="several different rows"):
        ingest.clean_users(bad).collect()


def test_session_rules_and_clean_rows_partition_the_table(spark):
    # made-up sessions, some deliberately broken for the test
    s = [session(1, 1, "T1", flight_booked=True), session(1, 1, "T1", flight_booked=True),
         session(2, None), session(3, 99), session(4, 1, seconds=-5), session(5, 1, seconds=None),
         session(6, 1, page_clicks=None), session(7, 1, flight_discount_amount=Decimal("0.10")),
         session(8, 1, flight_discount=True), session(9, 1, None, hotel_booked=True)]
    t = tables(spark, s, users=[user(1)])
    rules = {(r.session_id, r.rule) for r in quality.session_quarantine(t).collect()}
    assert rules == {(2, "null_user"), (3, "unknown_user"), (4, "end_before_start"), (5, "null_end"),
                     (6, "bad_clicks"), (7, "amount_without_flag"), (8, "flag_without_amount"),
                     (9, "booked_without_trip")}
    assert [r.session_id for r in quality.clean_sessions(t).collect()] == [1]


def test_run_ingest_writes_and_reruns_identically(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="ingest-")
    ingest.run_ingest(spark, folder, out)
    first = _rows(spark.read.parquet(f"{out}/sessions"))
    ingest.run_ingest(spark, folder, out)
    assert _rows(spark.read.parquet(f"{out}/sessions")) == first
    want = _rows(queries.ingest_sessions(spark, folder))
    assert first == want


def test_merge_batch_wins_and_replay_is_a_no_op(spark):
    stored = frame(spark, [session(1, 1, page_clicks=5), session(2, 1, page_clicks=6)], SESSIONS)
    batch = frame(spark, [session(2, 1, page_clicks=60), session(3, 1, page_clicks=7)], SESSIONS)
    merged = {r.session_id: r.page_clicks for r in merge.merge_sessions(stored, batch).collect()}
    assert merged == {1: 5, 2: 60, 3: 7}
    root = tempfile.mkdtemp(prefix="merge-")
    v1 = merge.apply_batch(spark, root, batch, "b1", initial=stored)
    snapshot = _rows(merge.read_current(spark, root))
    assert merge.apply_batch(spark, root, batch, "b1") == v1
    assert _rows(merge.read_current(spark, root)) == snapshot


def test_merge_rewrites_only_the_months_it_changes(spark):
    at = lambda month: dt.datetime(2023, month, 5)
    stored = frame(spark, [session(1, 1, start=at(1)), session(2, 1, start=at(2)),
                           session(3, 1, start=at(3)),
                           session(0, 2, start=None, seconds=None) | {"session_id": None}], SESSIONS)
    # session 2 was moved from February to April, session 9 is new
    batch = frame(spark, [session(2, 1, start=at(4)), session(9, 1, start=at(3))], SESSIONS)
    root = tempfile.mkdtemp(prefix="merge-months-")
    merge.apply_batch(spark, root, batch, "b1", initial=stored)
    assert {p for p in os.listdir(f"{root}/v=1") if p.startswith("part=")} == \
        {"part=2023-03", "part=2023-04"}
    got = {r.session_id: r.session_start for r in merge.read_current(spark, root).collect()}
    assert got == {1: at(1), 2: at(4), 3: at(3), 9: at(3), None: None}
    # rows of a change that stopped before it was recorded are not read
    stored.write.partitionBy("user_id").parquet(f"{root}/v=2")
    assert merge.read_current(spark, root).count() == 5


SNAPSHOTS = [
    (dt.date(2023, 1, 1), 1, "free_meal"), (dt.date(2023, 2, 1), 1, "free_meal"),
    (dt.date(2023, 3, 1), 1, "free_checkedbag"), (dt.date(2023, 1, 1), 2, "free_meal"),
    (dt.date(2023, 3, 1), 2, "free_meal"), (dt.date(2023, 2, 1), None, "exclusive_discounts"),
    (dt.date(2023, 3, 1), None, "exclusive_discounts"),
]


def test_history_runs_and_transitions(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, "month date, user_id long, segment_perk_assigned string")
    runs = _rows(history.segment_history(snaps))
    d = dt.date
    assert runs == sorted([
        (1, "free_meal", d(2023, 1, 1), d(2023, 3, 1)), (1, "free_checkedbag", d(2023, 3, 1), None),
        (2, "free_meal", d(2023, 1, 1), d(2023, 2, 1)), (2, "free_meal", d(2023, 3, 1), None),
        (None, "exclusive_discounts", d(2023, 2, 1), None)], key=_key)
    moves = {(r.from_month, r.from_perk, r.to_perk): r.users
             for r in history.segment_transitions(snaps).collect()}
    assert moves[(d(2023, 1, 1), "free_meal", "free_meal")] == 1
    assert moves[(d(2023, 1, 1), "free_meal", None)] == 1
    assert moves[(d(2023, 1, 1), None, "exclusive_discounts")] == 1
    assert moves[(d(2023, 2, 1), "free_meal", "free_checkedbag")] == 1


def test_incremental_history_equals_batch_history(spark):
    snaps = spark.createDataFrame(SNAPSHOTS, "month date, user_id long, segment_perk_assigned string")
    snap_path = tempfile.mkdtemp(prefix="snaps-") + "/t"
    snaps.write.partitionBy("month").parquet(snap_path)
    hist = tempfile.mkdtemp(prefix="hist-")
    assert len(history.update_history(spark, hist, snap_path)) == 3
    assert history.update_history(spark, hist, snap_path) == []
    version = spark.read.parquet(f"{hist}/_months").agg(F.max("version")).first()[0]
    stored = _rows(spark.read.parquet(f"{hist}/v={version}"),
                   ["user_id", "segment_perk_assigned", "valid_from", "valid_to"])
    assert stored == _rows(history.segment_history(snaps),
                           ["user_id", "segment_perk_assigned", "valid_from", "valid_to"])


def test_history_takes_late_and_rewritten_months(spark):
    columns = ["user_id", "segment_perk_assigned", "valid_from", "valid_to"]
    root, hist = tempfile.mkdtemp(prefix="snaps-"), tempfile.mkdtemp(prefix="hist-")
    month = {m: [r[1:] for r in SNAPSHOTS if r[0].month == m] for m in (1, 2, 3)}
    changed = [(1, "free_meal"), (5, "free_meal")]  # made up: March computed anew
    for step, (m, rows, merges) in enumerate([(1, month[1], 1), (3, month[3], 1), (2, month[2], 2),
                                              (3, changed, 1), (3, changed, 0)]):
        spark.createDataFrame(rows, "user_id long, segment_perk_assigned string").coalesce(1) \
            .write.mode("overwrite").parquet(f"{root}/month=2023-{m:02d}-01")
        assert len(history.update_history(spark, hist, root)) == merges, step
        version = spark.read.parquet(f"{hist}/_months").agg(F.max("version")).first()[0]
        want = history.segment_history(spark.read.parquet(root))
        assert _rows(spark.read.parquet(f"{hist}/v={version}"), columns) == _rows(want, columns), step


def _split_sessions(spark, folder, parts=4):
    """The sessions table written as several files, late rows first, for micro-batches."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    s = read_table(spark, folder, "sessions")
    shuffled = s.withColumn("_k", F.pmod(F.xxhash64("session_id", "page_clicks"), F.lit(parts)))
    for k in range(parts):
        shuffled.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{src}/part{k}")
    return src


def test_stream_ingest_survives_batches_and_restart(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    src = _split_sessions(spark, folder)
    out = tempfile.mkdtemp(prefix="stream-out-")
    users = read_table(spark, folder, "users")
    stream = streams.session_stream(spark, src + "/*", max_files_per_trigger=1)
    streams.run_ingest(stream, users, out, f"{out}/_ck")
    # a restart with the same checkpoint finds nothing new and repeats nothing
    streams.run_ingest(streams.session_stream(spark, src + "/*", max_files_per_trigger=1),
                       users, out, f"{out}/_ck")
    got = _rows(streams.ingested_sessions(spark, out))
    assert got == _rows(queries.ingest_sessions(spark, folder))


def test_approx_quartiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    seg = Segmentation.__new__(Segmentation)
    seg = Segmentation(__import__("wayfarer.sources.tables", fromlist=["x"]).load_tables(spark, folder))
    exact = {r.feature: r for r in seg.fences.collect()}
    for r in approx.approx_feature_quartiles(seg).collect():
        vals = sorted(v[0] for v in seg.features.select(r.feature).collect() if v[0] is not None)
        n = len(vals)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            lo = min(i for i, v in enumerate(vals) if v == q)
            hi = max(i for i, v in enumerate(vals) if v == q)
            target = p * (n - 1)
            assert lo - 0.001 * n <= target <= hi + 0.001 * n + 1, (r.feature, q)
        assert r.iqr == pytest.approx(r.q3 - r.q1)
        assert exact[r.feature].non_null == n


def test_small_and_distributed_paths_agree(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from wayfarer.sources.tables import load_tables
    t = load_tables(spark, folder)
    fast = Segmentation(t)
    slow = Segmentation(t)
    slow.cohort_size = None
    assert _rows(fast.perk_scores) == _rows(slow.perk_scores)
    assert _rows(fast.fences.drop("_ord")) == _rows(slow.fences.drop("_ord"))


def test_run_segmentation_writes_tables_and_reruns_identically(spark, data_root):
    from wayfarer.plans.runs import run_segmentation
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    run_segmentation(spark, folder, out)
    first = _rows(spark.read.parquet(f"{out}/segments"))
    run_segmentation(spark, folder, out)
    assert _rows(spark.read.parquet(f"{out}/segments")) == first
    assert first == _rows(queries.segment_users(spark, folder))
    perks = {p.name.split("=")[1] for p in __import__("pathlib").Path(f"{out}/campaign_audience").iterdir()
             if p.name.startswith("segment_perk_assigned=")}
    assert perks == {r[1] for r in first}
    report = {r.stage: r.rows for r in spark.read.parquet(f"{out}/segment_run_report").collect()}
    assert report["assigned_users"] == report["active_users"] == len(first)


def test_snapshot_writer_skips_written_months_and_reruns_one(spark, data_root):
    from wayfarer.sources.tables import load_tables
    folder = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, folder)
    path = tempfile.mkdtemp(prefix="snapshots-") + "/segments"
    feb, mar = dt.date(2023, 2, 1), dt.date(2023, 3, 1)
    assert history.write_monthly_snapshots(t, path, months=[feb, mar]) == [feb, mar]
    assert history.write_monthly_snapshots(t, path, months=[feb, mar]) == []
    before = _rows(spark.read.parquet(path))
    assert history.write_monthly_snapshots(t, path, months=[mar], rerun=True) == [mar]
    assert _rows(spark.read.parquet(path)) == before
    want = _rows(history.monthly_segment_snapshots(t).where(F.col("month").isin(feb, mar))
                 .select("user_id", "segment_perk_assigned", "month"))
    assert _rows(spark.read.parquet(path).select("user_id", "segment_perk_assigned", "month")) == want
    single = _rows(history.month_snapshot(t, mar).select("user_id", "segment_perk_assigned"))
    assert single == _rows(spark.read.parquet(path).where(F.col("month") == mar)
                           .select("user_id", "segment_perk_assigned"))


def test_grouped_snapshots_agree_on_both_paths(spark, data_root):
    from wayfarer.sources.tables import load_tables
    folder = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, folder)
    months = history.snapshot_months(t)[2:5]
    feats = history.snapshot_features(t, months)
    fast = Segmentation(t, features=feats, group_cols=("month",))
    slow = Segmentation(t, features=feats, group_cols=("month",))
    slow.cohort_size = None
    assert _rows(fast.segments) == _rows(slow.segments)
    assert _rows(fast.fences.drop("_ord")) == _rows(slow.fences.drop("_ord"))


def test_stream_user_activity_equals_batch_over_micro_batches(spark, data_root):
    from tests.compare import compare
    from wayfarer.plans.activity_sql import STREAM_USER_ACTIVITY
    folder = os.path.join(data_root, "sf0.001")
    src = _split_sessions(spark, folder, parts=3)
    out = tempfile.mkdtemp(prefix="stream-users-")
    streams.run_user_activity(streams.session_stream(spark, src + "/*", max_files_per_trigger=1),
                              out, f"{out}/_ck")
    # a restart finds nothing new; the stored table itself has one row per user
    streams.run_user_activity(streams.session_stream(spark, src + "/*", max_files_per_trigger=1),
                              out, f"{out}/_ck")
    stored = streams.user_activity_table(spark, out)
    assert stored.count() == stored.select("user_id").distinct().count()
    problems = compare(stored, folder, STREAM_USER_ACTIVITY)
    assert not problems, problems


def test_empty_range_policy_zero_lets_a_degenerate_month_run(spark, data_root):
    from wayfarer.config import SegmentConfig
    from wayfarer.sources.tables import load_tables
    folder = os.path.join(data_root, "odd")
    t = load_tables(spark, folder)
    january = dt.date(2023, 1, 1)
    with pytest.raises(Exception, match="empty scaling range"):
        history.month_snapshot(t, january).collect()
    rows = history.month_snapshot(t, january, SegmentConfig(empty_range="zero")).collect()
    assert rows and all(r.segment_perk_assigned for r in rows)
    february = dt.date(2023, 2, 1)
    assert _rows(history.month_snapshot(t, february, SegmentConfig(empty_range="zero"))) == \
        _rows(history.month_snapshot(t, february))


def test_snapshot_writer_stores_other_months_before_it_names_failed_ones(spark, data_root):
    from wayfarer.sources.tables import load_tables
    t = load_tables(spark, os.path.join(data_root, "odd"))
    path = tempfile.mkdtemp(prefix="snapshots-") + "/segments"
    months = history.snapshot_months(t)[:3]
    with pytest.raises(history.SnapshotFailed, match="2023-01"):
        history.write_monthly_snapshots(t, path, months=months)
    assert history.written_months(spark, path) == set(months[1:])
    plan = history.snapshot_features(t, months)._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan


def test_backtest_weighs_each_returning_member_once(spark, data_root):
    from wayfarer.plans.reports import segment_backtest
    from wayfarer.sources.tables import load_tables
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    cut = dt.datetime(2023, 6, 1)
    early = t.with_sessions(t.sessions.where(F.col("session_start") < F.lit("2023-06-01").cast("timestamp_ntz")))
    labels = {r.user_id: r.segment_perk_assigned for r in Segmentation(early).segments.collect()}
    trips = {}
    for r in t.sessions.select("user_id", "session_start", "trip_id").collect():
        if r.session_start >= cut and r.user_id in labels:
            trips.setdefault(r.user_id, []).append(r.trip_id is not None)
    for row in segment_backtest(t).collect():
        members = [u for u, perk in labels.items() if perk == row.segment_perk_assigned]
        back = [trips[u] for u in members if u in trips]
        assert (row.users, row.returned_users) == (len(members), len(back))
        assert row.mean_trips >= sum(map(sum, back)) / len(back) > 0  # repeated bookings multiply
