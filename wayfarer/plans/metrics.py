"""Per-user metrics over the joined rows since the cutoff, and table-level views.

These jobs expose, one by one, the ingredients of the user features for every
user with at least one joined row (no activity threshold), plus the raw joins,
whole-table bounds and per-booking scalings they are built from.  Each reuses
the same single per-user aggregation as the feature job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.config import DEFAULT, SegmentConfig
from wayfarer.functions.geo import haversine_km, km_to_mm
from wayfarer.functions.numeric import round_mean_half_away
from wayfarer.operators.bounds import column_bounds
from wayfarer.operators.joins import join_bookings, skew_safe_left_join
from wayfarer.operators.masking import iqr_mask
from wayfarer.operators.ordstats import rank_desc
from wayfarer.operators.small import local_table, with_constants
from wayfarer.plans.features import (
    FLIGHT_COLUMNS,
    HOTEL_COLUMNS,
    SCALED_RAW,
    feature_columns,
    joined_rows,
    per_user_sums,
    scaling_bounds,
    since_cutoff,
)
from wayfarer.session import stage
from wayfarer.sources.tables import Tables


def sessions_since_cutoff(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Every session row starting at or after the cutoff, all columns unchanged."""
    return since_cutoff(tables.sessions, cfg)


def session_bookings(tables: Tables) -> DataFrame:
    """Every session with each hotel row and then each flight row of its trip."""
    rows = join_bookings(
        tables.sessions.select("session_id", "user_id", "trip_id", "session_start"),
        tables.hotels.select(*HOTEL_COLUMNS), tables.flights.select(*FLIGHT_COLUMNS))
    return rows.select("session_id", "user_id", "trip_id", "session_start", "hotel_per_room_usd",
                       "rooms", "nights", "base_fare_usd", "checked_bags",
                       "destination_airport_lat", "destination_airport_lon")


def sessions_with_home(tables: Tables) -> DataFrame:
    """Every session with its user's home airport and coordinates (NULL if unknown)."""
    home = ["home_airport", "home_airport_lat", "home_airport_lon"]
    rows = skew_safe_left_join(tables.sessions.select("session_id", "user_id"), tables.users,
                               "user_id", home, spread_cols=["session_id"])
    return rows.select("session_id", "user_id", *home)


def active_cohort(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Users with more than ``cfg.more_than`` joined rows since the cutoff."""
    sums = per_user_sums(joined_rows(tables, cfg, distances=False))
    return sums.where(F.col("n_rows") > cfg.more_than).select(
        "user_id", F.col("n_rows").cast("long").alias("n_rows"))


def user_trip_counts(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Joined rows and trip-bearing joined rows per user (not distinct trips)."""
    sums = per_user_sums(joined_rows(tables, cfg, distances=False))
    return sums.select("user_id", F.col("n_rows").cast("long").alias("n_rows"),
                       F.col("trips").cast("long").alias("num_of_trips"))


def user_booking_counts(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Flight bookings, hotel bookings and cancellations per user over joined rows."""
    sums = per_user_sums(joined_rows(tables, cfg, distances=False))
    return sums.select("user_id", F.col("flights_booked").alias("total_booked_flights"),
                       F.col("hotels_booked").alias("total_booked_hotels"), "cancellations")


def _plain_features(tables: Tables, cfg: SegmentConfig, distances: bool) -> DataFrame:
    """The features that need no whole-table extremes, of every user with a joined row."""
    return feature_columns(per_user_sums(joined_rows(tables, cfg, distances)))


def user_behaviour_shares(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Shares of a user's joined rows with a cancellation, flight discount, hotel discount."""
    return _plain_features(tables, cfg, distances=False).select(
        "user_id", "cancellation_proportion", "discount_flight_proportion",
        "discount_hotel_proportion")


def user_mean_discounts(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Mean offered flight and hotel discount per user, exact and rounded to 4 places."""
    f = _plain_features(tables, cfg, distances=False)
    return f.select(
        "user_id", "avg_flight_discount", "avg_hotel_discount",
        round_mean_half_away(F.col("fd_cents"), F.col("fd_n"), 4).alias("avg_flight_discount_r4"),
        round_mean_half_away(F.col("hd_cents"), F.col("hd_n"), 4).alias("avg_hotel_discount_r4"))


def user_mean_session_time(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Mean of session start minus end in seconds, over rows with both times."""
    f = _plain_features(tables, cfg, distances=False)
    return f.select("user_id", "mean_session_time", F.col("st_n").cast("long").alias("timed_rows"))


def user_max_distance(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Longest great-circle km from home to a booked destination per user."""
    return _plain_features(tables, cfg, distances=True).select("user_id", "max_distance")


def user_dollars_saved_per_km(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Flight dollars saved, km flown and their ratio per user."""
    f = _plain_features(tables, cfg, distances=True)
    return f.select("user_id", F.col("saved_sum").cast("double").alias("dollars_saved"),
                    (F.col("dist_sum_mm").cast("double") / 1_000_000.0).alias("km"),
                    "ads_per_km")


def user_mean_scaled_usage(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Mean min-max scaled clicks, bags, rooms and nights per user."""
    return feature_columns(per_user_sums(joined_rows(tables, cfg, distances=False)),
                           scaling_bounds(tables)).select(
        "user_id", "avg_clicks", "avg_luggage_pieces", "avg_rooms_booked", "avg_nights")


def user_scaled_spend(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Sum of min-max scaled hotel room prices and flight fares per user."""
    return feature_columns(per_user_sums(joined_rows(tables, cfg, distances=False)),
                           scaling_bounds(tables)).select(
        "user_id", "total_prediscount_spent_hotel", "total_prediscount_spent_flight")


def trip_count_rank(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Rank every user with joined rows by trip-bearing rows, most first."""
    counts = stage(user_trip_counts(tables, cfg).withColumn("_all", F.lit(0)))
    ranked = rank_desc(counts, ["_all"], "num_of_trips", "trip_rank", spread_cols=["user_id"],
                       rows_per_group=counts.count())
    return ranked.select("user_id", "num_of_trips", "trip_rank")


def cohort_threshold_sweep(tables: Tables, cfg: SegmentConfig = DEFAULT,
                           thresholds: range = range(0, 31)) -> DataFrame:
    """Cohort size and joined rows for each minimum session count.

    Users are first reduced to a histogram of joined-row counts (capped just
    above the largest threshold), so the sweep itself touches a few dozen rows.
    """
    cap = max(thresholds) + 1
    sums = per_user_sums(joined_rows(tables, cfg, distances=False))
    hist = (sums.withColumn("_n", F.least(F.col("n_rows"), F.lit(cap)))
            .groupBy("_n").agg(F.count(F.lit(1)).alias("_users"),
                               F.sum("n_rows").alias("_rows")))
    spark = tables.sessions.sparkSession
    ts = local_table(spark, [(t,) for t in thresholds], "threshold int")
    # a histogram bin of n joined rows counts towards every threshold below n
    lo = min(thresholds)
    steps = F.sequence(F.lit(lo).cast("long"), F.col("_n").cast("long") - 1)
    swept = (hist.where(F.col("_n") > lo)
             .withColumn("threshold", F.explode(steps))
             .withColumn("threshold", F.col("threshold").cast("int"))
             .where(F.col("threshold").isin(list(thresholds)))
             .groupBy("threshold").agg(F.sum("_users").alias("users"),
                                       F.sum("_rows").alias("joined_rows")))
    return (ts.join(swept, "threshold", "left")
            .select("threshold", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                    F.coalesce("joined_rows", F.lit(0)).cast("long").alias("joined_rows"))
            .orderBy("threshold"))


def table_bounds(tables: Tables) -> DataFrame:
    """Whole-table minimum, maximum and non-NULL count of the six scaled columns."""
    frames = {"sessions": tables.sessions, "flights": tables.flights, "hotels": tables.hotels}
    parts = []
    for table in ("sessions", "flights", "hotels"):
        cols = [c for t, c in SCALED_RAW if t == table]
        b = column_bounds(frames[table], cols)
        for c in cols:
            parts.append(b.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(f"{c}_lo").cast("double").alias("lo"),
                                  F.col(f"{c}_hi").cast("double").alias("hi"),
                                  F.col(f"{c}_nonnull").cast("long").alias("non_null")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trip_distance(tables: Tables) -> DataFrame:
    """Great-circle km from home to destination for every session-flight pair."""
    s = tables.sessions.select("session_id", "user_id", "trip_id").where(F.col("trip_id").isNotNull())
    f = tables.flights.select("trip_id", "destination_airport_lat", "destination_airport_lon")
    pairs = skew_safe_left_join(s, tables.users, "user_id", ["home_airport_lat", "home_airport_lon"],
                                spread_cols=["session_id"]).join(f, "trip_id")
    km = haversine_km(F.col("home_airport_lat"), F.col("home_airport_lon"),
                      F.col("destination_airport_lat"), F.col("destination_airport_lon"))
    return pairs.select("session_id", "user_id", "trip_id",
                        (km_to_mm(km).cast("double") / 1_000_000.0).alias("distance_km"))


def scaled_flight_values(tables: Tables) -> DataFrame:
    """Every flight's fare and checked bags min-max scaled against the whole table."""
    flights = tables.flights
    b = column_bounds(flights, ["base_fare_usd", "checked_bags"])
    d = with_constants(flights.select("trip_id", "base_fare_usd", "checked_bags"), b,
                       what="flight bounds")

    def scaled(c: str):
        lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
        value = (F.col(c) - lo).cast("double") / (hi - lo).cast("double")
        return F.when(hi == lo, F.raise_error(F.lit(f"empty scaling range for {c}"))).otherwise(value)

    return d.select("trip_id", "base_fare_usd", scaled("base_fare_usd").alias("fare_scaled"),
                    "checked_bags", scaled("checked_bags").alias("bags_scaled"))


def hotel_price_outliers(tables: Tables, factor: float = 1.5) -> DataFrame:
    """Every hotel row with its room price, NULL where outside the IQR fences."""
    h = tables.hotels.select("trip_id", "hotel_per_room_usd",
                             F.col("hotel_per_room_usd").cast("double").alias("price_kept"))
    return iqr_mask(h, ["price_kept"], factor=factor)
