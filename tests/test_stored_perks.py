"""Perks taken from stored runs: light users among an earlier cohort, and incoming sessions."""

import datetime as dt
import os

from tests.builders import frame, session
from wayfarer.plans import light_users
from wayfarer.plans.light_users import assign_light_users, positions_among, store_run
from wayfarer.plans.segmentation import Segmentation
from wayfarer.sources.tables import SESSIONS, load_tables
from wayfarer.streaming.perks import run_session_perks, session_perks_table


def test_positions_of_outside_values(spark, monkeypatch):
    # 10 stored users: scores 5 (four of them), 7 (three), 9 (one), and two without a score
    scores = [("p", 0, 5, 6), ("p", 1, 5, 6), ("p", 1, 7, 3), ("p", 2, 7, 3), ("p", 2, 9, 2)]
    perks = spark.createDataFrame([("p", 10, 2, [5, 7])], "perk string, users long, nulls long, bounds array<long>")
    stored = spark.createDataFrame(scores, "perk string, bucket int, key long, above long")
    asked = spark.createDataFrame([("p", k) for k in (-3, 5, 6, 7, 8, 9, 40)], "perk string, key long")
    want = {-3: 10, 5: 6, 6: 6, 7: 3, 8: 3, 9: 2, 40: 2}
    for rows in (1_000_000, 1):  # one share per bucket, then one per key
        monkeypatch.setattr(light_users, "SHARE_ROWS", rows)
        assert {r.key: r.above for r in positions_among(asked, stored, perks).collect()} == want


def test_light_users_do_not_depend_on_each_other(spark, data_root, tmp_path):
    tables = load_tables(spark, os.path.join(data_root, "sf0.001"))
    seg = Segmentation(tables)
    store_run(seg, str(tmp_path / "run"))
    found = {r.user_id: tuple(r) for r in assign_light_users(tables, str(tmp_path / "run")).collect()}
    assert len(found) > 20 and not found.keys() & {r.user_id for r in seg.segments.collect()}
    some = [u for u in found if u is not None][::9]
    few = tables.with_sessions(tables.sessions.where(tables.sessions.user_id.isin(some)
                                                     | (tables.sessions.session_start < dt.datetime(2023, 1, 1))))
    assert {r.user_id: tuple(r) for r in assign_light_users(few, str(tmp_path / "run")).collect()} == {u: found[u] for u in some}


def test_a_run_without_active_users_places_nobody(spark, data_root, tmp_path):
    tables = load_tables(spark, os.path.join(data_root, "sf0.001"))
    nobody = Segmentation(tables, features=Segmentation(tables).features.where("false"))
    store_run(nobody, str(tmp_path / "run"))
    assert assign_light_users(tables, str(tmp_path / "run")).count() == 0


def test_session_perks_use_new_months_and_repeat_nothing(spark, tmp_path):
    snapshots, out, inbox = (str(tmp_path / n) for n in ("snapshots", "out", "inbox"))
    day = lambda m, d: dt.datetime(2023, m, d, 12)

    def arrive(*rows):
        frame(spark, [session(i, u, start=t) for i, u, t in rows], SESSIONS).coalesce(1).write.mode("append").parquet(inbox)
        run_session_perks(spark.readStream.schema(SESSIONS).parquet(inbox), snapshots, out, f"{out}/_checkpoint")

    def snapshot(month, *rows):
        spark.createDataFrame(rows, "user_id long, segment_perk_assigned string").write.parquet(f"{snapshots}/month={month}")

    arrive((1, 7, day(3, 1)))
    snapshot("2023-01-01", (7, "free_meal"), (8, "free_checkedbag"))
    snapshot("2023-02-01", (7, "free_cancellation"))
    arrive((2, 7, day(3, 31)), (2, 7, day(3, 31)), (3, 8, day(3, 1)), (4, 7, day(2, 28)), (5, None, day(4, 1)), (6, 7, day(1, 9)))
    snapshot("2023-03-01", (8, "free_meal"))
    arrive((7, 8, day(4, 1)), (8, 8, day(2, 1)))  # the second one is late
    run_session_perks(spark.readStream.schema(SESSIONS).parquet(inbox), snapshots, out, f"{out}/_checkpoint")
    month = lambda m: dt.date(2023, m, 1)
    assert sorted((r.session_id, r.snapshot_month, r.segment_perk_assigned)
                  for r in session_perks_table(spark, out).collect()) == [
        (1, None, None), (2, month(2), "free_cancellation"), (2, month(2), "free_cancellation"), (3, month(2), None),
        (4, month(1), "free_meal"), (5, month(2), None), (6, None, None), (7, month(3), "free_meal"),
        (8, month(1), "free_checkedbag")]
