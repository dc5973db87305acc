"""Single-operator cases, and distributed operators against their plain forms."""

import datetime as dt
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import flight, hotel, session, tables, user
from wayfarer.config import SegmentConfig
from wayfarer.functions.geo import haversine_km
from wayfarer.functions.numeric import round_mean_half_away
from wayfarer.operators.joins import join_bookings, skew_safe_left_join, split_hot_lookup_join
from wayfarer.operators.masking import iqr_mask
from wayfarer.operators.ordstats import bucket_count, exact_quantiles, rank_desc
from wayfarer.operators.small import SummaryTooLarge, with_constants
from wayfarer.operators.whole_rows import distinct_rows, row_copies
from wayfarer.plans import metrics, quality
from wayfarer.plans.features import all_user_features, since_cutoff, user_features
from wayfarer.plans.segmentation import Segmentation
from wayfarer.sources.tables import load_tables


def test_cutoff_is_inclusive_at_midnight(spark):
    rows = [session(1, 1, start=dt.datetime(2023, 1, 3, 23, 59, 59)),
            session(2, 1, start=dt.datetime(2023, 1, 4, 0, 0, 0))]
    t = tables(spark, rows)
    assert [r.session_id for r in since_cutoff(t.sessions).collect()] == [2]


def test_cohort_counts_joined_rows(spark):
    s = [session(i, 7) for i in range(7)] + [session(100 + i, 8) for i in range(8)]
    s += [session(200 + i, 9, trip_id="T9" if i == 0 else None) for i in range(7)]
    h = [hotel("T9"), hotel("T9", price="120.00")]
    t = tables(spark, s, h, [flight("X")], [user(7), user(8), user(9)])
    got = {r.user_id: r.n_rows for r in metrics.active_cohort(t).collect()}
    assert got == {8: 8, 9: 8}


def test_counts_shares_and_session_time(spark):
    s = [session(1, 1, "T1", seconds=60, cancellation=True), session(2, 1, "T1", seconds=120),
         session(3, 1, None, seconds=None, cancellation=None), session(4, 1, None)]
    t = tables(spark, s, [], [], [user(1)])
    r = all_user_features(t).collect()[0]
    assert r.num_of_trips == 2.0
    assert r.cancellation_proportion == 0.25
    assert r.mean_session_time == pytest.approx(-80.0)  # (-60 - 120 - 60) / 3


def test_dollars_per_km_uses_different_rows(spark):
    s = [session(1, 1, "T1", flight_discount=True, flight_discount_amount=__import__("decimal").Decimal("0.10")),
         session(2, 1, "T2")]
    f = [flight("T1", fare="200.00", lat="0", lon="8.993216"), flight("T2", fare="300.00", lat="0", lon="26.979648")]
    t = tables(spark, s, [], f, [user(1, lat="0", lon="0")])
    r = metrics.user_dollars_saved_per_km(t).collect()[0]
    assert r.dollars_saved == pytest.approx(20.0)
    assert r.km == pytest.approx(4000.0, rel=1e-6)
    assert r.ads_per_km == pytest.approx(0.005, rel=1e-6)


def test_zero_distance_gives_null_dollars_per_km(spark):
    s = [session(1, 1, "T1", flight_discount=True, flight_discount_amount=__import__("decimal").Decimal("0.10"))]
    t = tables(spark, s, [], [flight("T1", lat="0", lon="0")], [user(1, lat="0", lon="0")])
    assert metrics.user_dollars_saved_per_km(t).collect()[0].ads_per_km is None


def test_scaled_mean_and_sum_use_whole_table_bounds(spark):
    s = [session(1, 1, "T1"), session(2, 1, "T2"), session(3, 1, "T3")]
    f = [flight("T1", bags=1, fare="200.00"), flight("T2", bags=3, fare="300.00"),
         flight("T3", bags=None, fare=None), flight("ORPHAN", bags=8, fare="500.00"),
         flight("ORPHAN2", bags=0, fare="100.00")]
    t = tables(spark, s, [], f, [user(1)])
    r = all_user_features(t).collect()[0]
    assert r.avg_luggage_pieces == pytest.approx(0.25)
    assert r.total_prediscount_spent_flight == pytest.approx(0.75)


def test_empty_scaling_range_fails(spark):
    s = [session(1, 1, "T1"), session(2, 1, "T2"), session(3, 1, "T3")]
    f = [flight(t, bags=5) for t in ("T1", "T2", "T3")]
    t = tables(spark, s, [], f, [user(1)])
    with pytest.raises(Exception, match="empty scaling range"):
        all_user_features(t).collect()


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 4.0, 10.0, None)], "g string, v double")
    r = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()[0]
    assert (r.q1, r.q3, r.non_null) == (1.75, 5.5, 4)


@pytest.mark.parametrize("values,masked", [
    ((1, 2, 3, 4, 7), []), ((1, 2, 3, 4, 8), [8]), ((1, 1, 1, 1, 2), [2])])
def test_iqr_mask_cases(spark, values, masked):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x double")
    out = iqr_mask(df, ["x"], {"x": "x_kept"}).collect()
    assert len(out) == len(values)
    assert sorted(values[r.id] for r in out if r.x_kept is None) == masked


def test_round_mean_half_away(spark):
    df = spark.createDataFrame([(12345 // 1, 1000), (1, 201), (-1, 2), (0, 0)], "cents long, n long")
    got = [r[0] for r in df.select(round_mean_half_away(F.col("cents"), F.col("n"), 4)).collect()]
    dec = __import__("decimal").Decimal
    assert got == [dec("0.1235"), dec("0.0000"), dec("-0.0050"), None]


def test_haversine_checks(spark):
    df = spark.createDataFrame([(0.0, 90.0), (0.0, 180.0), (0.0, 0.0), (None, 0.0)], "la double, lo double")
    got = [r[0] for r in df.select(haversine_km(F.lit(0.0), F.lit(0.0), F.col("la"), F.col("lo"))).collect()]
    assert got[0] == pytest.approx(10007.543, abs=1e-3)
    assert got[1] == pytest.approx(20015.087, abs=1e-3)
    assert got[2] == 0.0 and got[3] is None


def _random_scores(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(["a", "b", "c"])
        r = rng.random()
        if r < 0.35:
            v = 0  # a hot value holding about a third of the rows
        elif r < 0.45:
            v = None
        else:
            v = rng.randint(-50, 400)
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g string, v long")


@pytest.mark.parametrize("nulls_first", [True, False])
def test_distributed_rank_equals_window_rank(spark, nulls_first):
    df = _random_scores(spark)
    order = F.col("v").desc_nulls_first() if nulls_first else F.col("v").desc_nulls_last()
    want = {r.id: r.rk for r in df.select("id", F.rank().over(
        Window.partitionBy("g").orderBy(order)).alias("rk")).collect()}
    got = {r.id: r.rk for r in rank_desc(df, ["g"], "v", "rk", spread_cols=["id"],
                                         nulls_first=nulls_first, buckets=8).collect()}
    assert got == want


def test_bucket_count_grows_with_rows_and_stays_bounded():
    assert bucket_count(None) == 256
    assert bucket_count(3_000_000) == 256
    assert bucket_count(1_000_000_000) == 1000
    assert bucket_count(10**12) == 8192


def test_distributed_rank_with_many_buckets_equals_window_rank(spark):
    df = _random_scores(spark)
    want = {r.id: r.rk for r in df.select("id", F.rank().over(
        Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())).alias("rk")).collect()}
    # a size hint of 300M rows per group asks for 300 buckets over these few hundred values
    got = {r.id: r.rk for r in rank_desc(df, ["g"], "v", "rk", spread_cols=["id"], buckets=8,
                                         rows_per_group=300_000_000).collect()}
    assert got == want


def test_distributed_quartiles_equal_numpy(spark):
    df = _random_scores(spark, n=2000, seed=3)
    got = {r.g: (r.q1, r.q3) for r in exact_quantiles(
        df.withColumn("v", F.col("v").cast("double")), ["g"], "v",
        {"q1": 0.25, "q3": 0.75}, buckets=8).collect()}
    for g, (q1, q3) in got.items():
        vals = np.array([r.v for r in df.where((F.col("g") == g) & F.col("v").isNotNull()).collect()],
                        dtype=float)
        assert q1 == pytest.approx(np.percentile(vals, 25)) and q3 == pytest.approx(np.percentile(vals, 75))


def test_hot_split_join_equals_plain_join(spark):
    big = _random_scores(spark, n=1500, seed=11)
    lookup = big.where(F.col("v").isNotNull()).groupBy("g", "v").agg(F.count(F.lit(1)).alias("cnt"))
    totals = big.groupBy("g").agg(F.count("v").alias("n"))
    lookup = lookup.join(totals, "g").withColumn("val", F.col("v") * 10)
    got = sorted(split_hot_lookup_join(big, lookup, ["g", "v"], "val", ["id"], hot_share=8)
                 .select("id", "val").collect())
    want = sorted(big.join(lookup.select("g", "v", "val"), ["g", "v"], "left").select("id", "val").collect())
    assert got == want


def test_skew_safe_left_join_keeps_every_row(spark):
    big = spark.createDataFrame([(i, 1 if i % 3 else i, ) for i in range(600)] + [(999, None)],
                                "id long, user_id long")
    dim = spark.createDataFrame([(1, "one"), (3, "three")], "user_id long, name string")
    got = sorted(skew_safe_left_join(big, dim, "user_id", ["name"], ["id"]).select("id", "name").collect())
    want = sorted(big.join(dim, "user_id", "left").select("id", "name").collect())
    assert got == want


def test_skew_safe_left_join_with_a_hot_key_equals_plain_join(spark):
    # user 7 holds half of the rows, user 8 a few, user 9 none; one row has no user
    rows = [(i, 7) for i in range(400)] + [(400 + i, 8) for i in range(5)] + [(500, None)]
    rows += [(600 + i, 100 + i) for i in range(395)]
    big = spark.createDataFrame(rows, "id long, user_id long")
    dim = spark.createDataFrame([(7, "hot"), (8, "warm"), (9, "idle")] +
                                [(100 + i, f"u{i}") for i in range(0, 395, 2)],
                                "user_id long, name string")
    got = sorted(skew_safe_left_join(big, dim, "user_id", ["name"], ["id"], hot_share=4)
                 .select("id", "user_id", "name").collect())
    want = sorted(big.join(dim, "user_id", "left").select("id", "user_id", "name").collect())
    assert got == want


def test_salted_lookups_shuffle_on_key_and_salt(spark):
    big = spark.createDataFrame([(i, i % 3) for i in range(300)], "id long, user_id long")
    dim = spark.createDataFrame([(k, str(k)) for k in range(3)], "user_id long, name string")
    lookup = big.groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt")).withColumn(
        "n", F.lit(300).cast("long")).withColumn("val", F.col("user_id") * 2)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [skew_safe_left_join(big, dim, "user_id", ["name"], ["id"]),
                 split_hot_lookup_join(big, lookup, ["user_id"], "val", ["id"])]
        for df in plans:
            text = df._jdf.queryExecution().executedPlan().toString()
            keys = re.findall(r"(?:SortMergeJoin|ShuffledHashJoin) \[([^\]]*)\]", text)
            assert keys and all("_salt" in k for k in keys), text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_small_dimension_is_broadcast(spark):
    big = spark.createDataFrame([(i, i % 4) for i in range(100)] + [(100, None)], "id long, user_id long")
    dim = spark.createDataFrame([(k, str(k)) for k in range(3)], "user_id long, name string")
    out = skew_safe_left_join(big, dim, "user_id", ["name"], ["id"])
    want = sorted(big.join(dim, "user_id", "left").select("id", "name").collect(), key=str)
    assert sorted(out.select("id", "name").collect(), key=str) == want


def test_repeated_dimension_keys_multiply_rows_for_hot_and_rare_keys(spark):
    big = spark.createDataFrame([(i, 7) for i in range(50)] + [(50, 8)], "id long, user_id long")
    dim = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c"), (8, "d")], "user_id long, name string")
    out = skew_safe_left_join(big, dim, "user_id", ["name"], ["id"], hot_share=2)
    assert sorted(map(tuple, out.select("id", "name").collect())) == sorted(
        [(i, n) for i in range(50) for n in "ab"] + [(50, "c"), (50, "d")])


def test_join_bookings_multiplies_and_keeps_unbooked(spark):
    s = [session(1, 1, "T1"), session(2, 1, None), session(3, 1, "T3")]
    h = [hotel("T1"), hotel("T1", price="150.00"), hotel("ORPHAN")]
    f = [flight("T1"), flight("T1", fare="250.00")]
    t = tables(spark, s, h, f)
    out = join_bookings(t.sessions, t.hotels.select("trip_id", "nights"),
                        t.flights.select("trip_id", "checked_bags")).collect()
    assert sorted(r.session_id for r in out) == [1, 1, 1, 1, 2, 3]


def test_empty_cohort_gives_empty_result(spark):
    t = tables(spark, [session(1, 1)], [hotel("A"), hotel("B", nights=3, rooms=2, price="90.00")],
               [flight("A"), flight("B", bags=2, fare="10.00")], [user(1)])
    seg = Segmentation(t, SegmentConfig())
    out = seg.segments
    assert out.collect() == []
    assert [f.name for f in out.schema.fields] == ["user_id", "segment_perk_assigned"]


def test_with_constants_keeps_types_and_nulls(spark):
    import decimal
    df = spark.createDataFrame([(1,), (2,)], "x int")
    row = spark.createDataFrame([(decimal.Decimal("1.50"), None, 2.5)],
                                "lo decimal(10,2), hi bigint, f double")
    out = with_constants(df, row)
    assert out.schema["lo"].dataType.simpleString() == "decimal(10,2)"
    assert out.schema["hi"].dataType.simpleString() == "bigint"
    assert [tuple(r) for r in out.orderBy("x").collect()] == [
        (1, decimal.Decimal("1.50"), None, 2.5), (2, decimal.Decimal("1.50"), None, 2.5)]
    two = spark.createDataFrame([(1,), (2,)], "lo int")
    with pytest.raises(SummaryTooLarge):
        with_constants(df, two)


def test_threshold_sweep_counts_users_above_each_threshold(spark):
    s = [session(i, 1) for i in range(3)] + [session(10 + i, 2) for i in range(5)]
    s += [session(100 + i, 3) for i in range(40)]
    t = tables(spark, s, [], [], [user(1), user(2), user(3)])
    got = {r.threshold: (r.users, r.joined_rows)
           for r in metrics.cohort_threshold_sweep(t, SegmentConfig(), range(0, 6)).collect()}
    assert got == {0: (3, 48), 1: (3, 48), 2: (3, 48), 3: (2, 45), 4: (2, 45), 5: (1, 40)}


def test_distinct_rows_hold_few_rows_per_task_and_spread_common_ones(spark):
    # made-up rows: 4,000 different ones, some twice, one with 3,000 copies, one of NULLs with 2
    rows = [(i, f"v{i % 7}") for i in range(4000)] + [(i, f"v{i % 7}") for i in range(0, 4000, 5)]
    rows += [(-1, "common")] * 3000 + [(None, None)] * 2
    df = spark.createDataFrame(rows, "k long, v string").repartition(6)
    want = {r: rows.count(r) for r in [(-1, "common"), (None, None), (5, "v5"), (6, "v6")]}
    copies = row_copies(df, "n", task_rows=500).collect()
    assert len(copies) == 4002 and sum(r.n for r in copies) == len(rows)
    assert {(r.k, r.v): r.n for r in copies if (r.k, r.v) in want} == want
    found = distinct_rows(df, task_rows=500)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)
    assert max(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()) <= 500
    assert distinct_rows(df.limit(0)).collect() == []


def test_clean_sessions_are_not_collected_per_file_split(spark):
    t = tables(spark, [session(i, 1) for i in range(20)], users=[user(1)])
    plan = quality.clean_sessions(t)._jdf.queryExecution().executedPlan().toString()
    above, below = re.split(r"\bExchange ", plan, maxsplit=1)
    # equal rows meet in a shuffle before any aggregate holds them
    assert "HashAggregate" in above and "HashAggregate" not in below, plan
