"""Activity and data-quality jobs on one small folder of made-up tables, with rows worked out by hand."""

import datetime as dt
import os

import pytest

from tests.builders import T0, flight, hotel, session, tables, user
from wayfarer import __main__ as command
from wayfarer import queries
from wayfarer.plans import merge

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    booked = dict(flight_booked=True, hotel_booked=True)
    first = session(1, 1, "T1", flight_discount=True, **booked)
    quiet = session(4, 2, start=T0 + 2 * DAY, flight_discount=None)
    made = tables(
        spark,
        [first, first, session(2, 1, "T1", start=T0 + 40 * DAY, cancellation=True, **booked),
         session(3, 2, "T2", start=T0 + DAY, hotel_booked=True), quiet, {**quiet, "page_clicks": 99},
         session(5, 9, "T3", start=T0 + 3 * DAY, flight_booked=True), session(6, None, start=T0 + 4 * DAY),
         session(7, 1, start=T0 + 40 * DAY)],
        [hotel("T1", hotel_name=" Harbor  Inn"), hotel("T1", hotel_name=" Harbor  Inn"),
         hotel("T2", nights=4, price=None, hotel_name="harbor inn"),
         hotel("T2", nights=-1, price="300.00", hotel_name="HARBOR\tINN "),
         hotel("T8", nights=None, rooms=None, hotel_name="Other")],
        [flight("T1"), flight("T9"), flight("T9")], [user(1), user(2)])
    path = str(tmp_path_factory.mktemp("made"))
    for name in ("sessions", "hotels", "flights", "users"):
        getattr(made, name).write.parquet(f"{path}/{name}.parquet")
    return path


def test_command_line_merges_a_batch_once(spark, folder, tmp_path):
    out = str(tmp_path / "sessions")
    for _ in range(2):
        command.JOBS["merge"](spark, folder, out)
    assert sorted(r.session_id for r in merge.read_current(spark, out).collect()) == list(range(1, 8))


def test_command_line_writes_the_error_beside_predictions(spark, data_root, tmp_path):
    command.JOBS["returns"](spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    error = spark.read.parquet(str(tmp_path / "error")).first()
    predictions = spark.read.parquet(str(tmp_path / "predictions"))
    assert error.test_users == predictions.where("is_test").count() > 0 and error.constant_error > 0


def test_command_line_streams_only_new_sessions(spark, folder, tmp_path):
    out = str(tmp_path)
    for _ in range(2):
        command.JOBS["stream-activity"](spark, folder, out)
    rows = queries.streams.user_activity_table(spark, out).select("user_id", "sessions").collect()
    # the session that was sent twice counts once
    assert {r.user_id: r.sessions for r in rows if r.user_id} == {1: 3, 2: 3, 9: 1}
