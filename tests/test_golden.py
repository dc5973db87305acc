"""Hand-derived scores, ranks and labels for seven masked users."""

from pyspark.sql import types as T

from wayfarer.plans.segmentation import assign_best_rank, perk_score_columns, rank_scores

MASKED = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("avg_luggage_per_user", T.DoubleType()),
    T.StructField("avg_rooms_booked_per_user", T.DoubleType()),
    T.StructField("avg_nights_per_user", T.DoubleType()),
    T.StructField("max_distance_per_user", T.DoubleType()),
    T.StructField("num_of_trips_per_user", T.DoubleType()),
    T.StructField("cancellation_proportion", T.DoubleType()),
    T.StructField("avg_discount_flight_r4", T.DecimalType(10, 4)),
    T.StructField("discount_flight_proportion", T.DoubleType()),
    T.StructField("ads_per_km_user", T.DoubleType()),
])

D = __import__("decimal").Decimal
ROWS = [
    (1, 0.5, 0.0, 0.125, 1000.0, 1.0, 0.0, None, 0.25, None),
    (2, 0.25, 0.5, 0.25, 2000.0, 2.0, 0.0, D("0.125"), 0.125, 0.25),
    (3, 0.25, 0.0, 0.25, 5000.0, 3.0, 0.0, D("0.125"), 0.25, None),
    (4, 0.0, 0.25, 0.25, 3000.0, None, 0.0, D("0.25"), 0.5, 0.75),
    (5, None, None, None, None, 0.0, 0.0, D("0.25"), 0.25, None),
    (6, None, None, None, None, 0.0, 0.0, None, 0.0, None),
    (7, 0.0, None, 0.125, 1000.0, 4.0, 0.25, None, 0.0, None),
]

# user: (bag, meal, night, cancellation, bargain), (ranks), label
EXPECTED = {
    1: ((0.5, 0.125, 0.0, 0.25, 0.0), (1, 4, 4, 5, 5), "free_checkedbag"),
    2: ((0.25, 0.75, 0.25, 0.5, 0.25), (2, 1, 3, 4, 4), "free_meal"),
    3: ((0.25, 0.25, 1.0, 0.75, 0.375), (2, 3, 1, 3, 3), "free_hotel_night_with_flight"),
    4: ((0.0, 0.5, 0.5, None, 1.75), (4, 2, 2, 1, 1), "free_cancellation"),
    5: ((0.0, 0.0, 0.0, 0.0, 0.5), (4, 6, 4, 6, 2), "exclusive_discounts"),
    6: ((0.0, 0.0, 0.0, 0.0, 0.0), (4, 6, 4, 6, 5), "free_checkedbag"),
    7: ((0.0, 0.125, 0.0, 1.25, 0.0), (4, 4, 4, 2, 5), "free_cancellation"),
}


def test_golden_scores_ranks_labels(spark):
    masked = spark.createDataFrame(ROWS, MASKED)
    out = assign_best_rank(rank_scores(perk_score_columns(masked))).collect()
    assert len(out) == 7
    for r in out:
        scores, ranks, label = EXPECTED[r.user_id]
        got = (r.avg_luggage_per_user, r.long_crowdy_index, r.scaled_max_distance,
               r.free_cancel_index, r.bargain_hunter_index)
        for g, e in zip(got, scores):
            assert (g is None and e is None) or abs(g - e) < 1e-12, (r.user_id, got, scores)
        assert (r.free_checkedbag_rank, r.free_meal_rank, r.free_hotel_night_rank,
                r.free_cancel_rank, r.exclusive_discount_rank) == ranks, r.user_id
        assert r.segment_perk_assigned == label, r.user_id


def test_nulls_last_changes_the_cancellation_winner(spark):
    masked = spark.createDataFrame(ROWS, MASKED)
    out = {r.user_id: r for r in assign_best_rank(
        rank_scores(perk_score_columns(masked), nulls_first=False)).collect()}
    assert out[4].segment_perk_assigned == "exclusive_discounts"
