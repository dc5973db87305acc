"""Return prediction and behaviour clusters: laws, and quality on the given tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import session, tables, user
from wayfarer import queries
from wayfarer.plans import clusters, returning
from wayfarer.sources.tables import load_tables


def test_behaviour_looks_only_at_sessions_before_the_cut(spark):
    early, late = dt.datetime(2023, 5, 31, 12), dt.datetime(2023, 6, 1)
    t = tables(spark, [session(1, 1, start=early, page_clicks=None), session(2, 1, start=late),
                       session(3, 2, start=early), session(3, 2, start=early),
                       session(4, 3, start=late), session(5, None, start=early),
                       session(6, 99, start=early)],
               users=[user(1, birthdate=None), user(2), user(3), user(4)])
    rows = {r.user_id: r for r in returning.past_behaviour(t.sessions, t.users).collect()}
    assert {u: r.returned for u, r in rows.items()} == {1: True, 2: False}
    assert rows[1].clicks == 0 and rows[1].age == 0 and rows[1].quiet_days == 1


def test_return_prediction_beats_a_constant_and_ignores_later_sessions_of_test_users(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    behaviour = returning.past_behaviour(t.sessions, t.users)
    predictions = returning.predict_returns(behaviour)
    error = returning.prediction_error(predictions).first()
    assert error.test_users >= 400 and error.error < 0.95 * error.constant_error
    swapped = behaviour.withColumn("returned", F.col("returned") != F.col("is_test"))
    chances = lambda df: {r.user_id: r.p_return for r in df.collect()}
    assert chances(returning.predict_returns(swapped)) == chances(predictions)


def test_return_prediction_without_users(spark):
    t = tables(spark, [])
    assert returning.predict_returns(returning.past_behaviour(t.sessions, t.users)).count() == 0


def test_scores_are_scaled_with_missing_ones_on_top(spark):
    rows = [(1, 0.0, 5.0, None, 1.0, 2.0), (None, 4.0, 5.0, None, None, 1.0), (3, 1.0, 5.0, None, 3.0, 0.0)]
    scores = spark.createDataFrame(rows, "user_id long, " + ", ".join(f"{c} double" for c in clusters.SCORES))
    got = {r.user_id: tuple(r)[1:] for r in clusters.score_points(scores).collect()}
    assert got == {1: (0, 0, 0, 0, 1), None: (1, 0, 0, 1, 0.5), 3: (0.25, 0, 0, 1, 0)}


def test_clusters_are_tighter_than_segments(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = queries.behaviour_clusters(spark, folder).collect()
    points = {r.user_id: tuple(r)[1:] for r in clusters.score_points(
        queries.perk_scores(spark, folder)).collect()}
    assert len(out) == len(points) and {r.cluster for r in out} == set(range(5))

    def centres(label):
        groups = {}
        for r in out:
            groups.setdefault(r[label], []).append(points[r.user_id])
        return {g: [sum(x) / len(x) for x in zip(*members)] for g, members in groups.items()}

    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    own, perks = centres("cluster"), centres("segment_perk_assigned")
    for r in out:
        assert r.distance ** 2 == pytest.approx(far(points[r.user_id], own[r.cluster]), abs=1e-9)
        assert r.distance ** 2 <= min(far(points[r.user_id], c) for c in own.values()) + 1e-9
    assert sum(r.distance ** 2 for r in out) <= sum(
        far(points[r.user_id], perks[r.segment_perk_assigned]) for r in out)
