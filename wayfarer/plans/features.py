"""Per-user behaviour features from sessions, their bookings and home airports.

The unit of counting is the *joined row*: every session since the cutoff,
left-joined to each hotel row and then each flight row of its trip and to its
user.  Repeated booking rows multiply a session; nothing is deduplicated.

All features are computed in one ``groupBy(user_id)`` over the joined rows,
with partial aggregation, from exact integer and decimal sums; each feature is
then one division.  Min-max scaling by whole-table bounds is applied to the
per-user sums, so the bounds never have to travel with the joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.config import DEFAULT, SegmentConfig
from wayfarer.functions.geo import haversine_km, km_to_mm
from wayfarer.functions.numeric import exact_mean
from wayfarer.operators.bounds import column_bounds
from wayfarer.operators.joins import skew_safe_left_join
from wayfarer.operators.small import merged_row, with_constants
from wayfarer.sources.tables import Tables

SESSION_COLUMNS = [
    "session_id", "user_id", "trip_id", "session_start", "session_end", "flight_discount",
    "hotel_discount", "flight_discount_amount", "hotel_discount_amount", "flight_booked",
    "hotel_booked", "page_clicks", "cancellation",
]
HOTEL_COLUMNS = ["trip_id", "hotel_per_room_usd", "rooms", "nights"]
FLIGHT_COLUMNS = ["trip_id", "base_fare_usd", "checked_bags", "destination_airport_lat",
                  "destination_airport_lon"]

# The raw columns scaled by their whole-table extremes, with their table.
SCALED_RAW = (
    ("sessions", "page_clicks"),
    ("flights", "checked_bags"),
    ("flights", "base_fare_usd"),
    ("hotels", "rooms"),
    ("hotels", "nights"),
    ("hotels", "hotel_per_room_usd"),
)

# Exact per-user sums kept next to the features for the finer-grained reports.
RAW_SUMS = ["trips", "flights_booked", "hotels_booked", "cancellations", "st_n", "saved_sum",
            "dist_sum_mm", "fd_cents", "fd_n", "hd_cents", "hd_n"]

FEATURES = [
    "num_of_trips", "max_distance", "ads_per_km", "avg_luggage_pieces", "avg_clicks",
    "total_prediscount_spent_hotel", "avg_hotel_discount", "total_prediscount_spent_flight",
    "avg_flight_discount", "avg_rooms_booked", "avg_nights", "total_booked_flights",
    "total_booked_hotels", "discount_flight_proportion", "discount_hotel_proportion",
    "mean_session_time", "cancellation_proportion",
]


def ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def since_cutoff(sessions: DataFrame, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Sessions starting at or after the cutoff (and before ``until``, if set)."""
    cond = F.col("session_start") >= ts(cfg.cutoff)
    if cfg.until:
        cond = cond & (F.col("session_start") < ts(cfg.until))
    return sessions.where(cond)


def scaling_bounds(tables: Tables, clicks: bool = True) -> DataFrame:
    """One row with the whole-table extremes of the six scaled raw columns.

    Every row of each table counts: sessions before the cutoff, orphan
    bookings, repeats.  Three small aggregates computed in one job, as one local row.
    Without ``clicks`` the sessions are not read; the sums then bring their own click range.
    """
    s = [column_bounds(tables.sessions, ["page_clicks"])] if clicks else []
    f = column_bounds(tables.flights, ["checked_bags", "base_fare_usd"])
    h = column_bounds(tables.hotels, ["rooms", "nights", "hotel_per_room_usd"])
    return merged_row(*s, f, h, what="scaling bounds")


def joined_rows(tables: Tables, cfg: SegmentConfig = DEFAULT, distances: bool = True) -> DataFrame:
    """The joined rows since the cutoff, with the per-row distance in km.

    Sessions without a trip cannot match a booking, so they skip every join
    (a shuffle would send all their NULL keys to one task) and get NULL
    booking and home columns.  Home coordinates only matter for the distance
    of a booked flight, so only sessions with a trip are joined to users;
    user_id is unique there, so no row is multiplied, and a user holding a
    large share of the sessions is looked up by broadcast, not in one task.
    Without ``distances`` users are not read and the distance is NULL.
    """
    sessions = since_cutoff(tables.sessions.select(*SESSION_COLUMNS), cfg)
    keyed = sessions.where(F.col("trip_id").isNotNull())
    if distances:
        keyed = skew_safe_left_join(keyed, tables.users, "user_id",
                                    ["home_airport_lat", "home_airport_lon"],
                                    spread_cols=["trip_id"])
    unkeyed = sessions.where(F.col("trip_id").isNull())
    h = tables.hotels.select(*HOTEL_COLUMNS).where(F.col("trip_id").isNotNull())
    f = tables.flights.select(*FLIGHT_COLUMNS).where(F.col("trip_id").isNotNull())
    joined = keyed.join(h, "trip_id", "left").join(f, "trip_id", "left")
    extra = [c for c in joined.columns if c not in sessions.columns]
    rows = joined.select(*sessions.columns, *extra).unionByName(unkeyed.select(
        "*", *[F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in extra]))
    if not distances:
        return rows.withColumn("distance_km", F.lit(None).cast("double"))
    return rows.withColumn("distance_km", haversine_km(
        F.col("home_airport_lat"), F.col("home_airport_lon"),
        F.col("destination_airport_lat"), F.col("destination_airport_lon")))


def _count_true(flag: str) -> Column:
    return F.sum(F.when(F.col(flag), 1).otherwise(0)).cast("long")


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("long")


def per_user_sums(rows: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Exact per-user sums and counts over joined rows; one row per key (user_id)."""
    dist_mm = km_to_mm(F.col("distance_km"))
    timed = F.col("session_start").isNotNull() & F.col("session_end").isNotNull()
    saved = F.col("flight_discount_amount") * F.col("base_fare_usd")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("trip_id").alias("trips"),
        _count_true("flight_booked").alias("flights_booked"),
        _count_true("hotel_booked").alias("hotels_booked"),
        _count_true("cancellation").alias("cancellations"),
        _count_true("flight_discount").alias("flight_discounts"),
        _count_true("hotel_discount").alias("hotel_discounts"),
        F.sum("page_clicks").cast("long").alias("clicks_sum"),
        F.count("page_clicks").alias("clicks_n"),
        F.sum("checked_bags").cast("long").alias("bags_sum"),
        F.count("checked_bags").alias("bags_n"),
        F.sum("rooms").cast("long").alias("rooms_sum"),
        F.count("rooms").alias("rooms_n"),
        F.sum("nights").cast("long").alias("nights_sum"),
        F.count("nights").alias("nights_n"),
        F.sum("hotel_per_room_usd").alias("price_sum"),
        F.count("hotel_per_room_usd").alias("price_n"),
        F.sum("base_fare_usd").alias("fare_sum"),
        F.count("base_fare_usd").alias("fare_n"),
        F.sum("flight_discount_amount").alias("fd_sum"),
        F.sum(_cents("flight_discount_amount")).alias("fd_cents"),
        F.count("flight_discount_amount").alias("fd_n"),
        F.sum("hotel_discount_amount").alias("hd_sum"),
        F.sum(_cents("hotel_discount_amount")).alias("hd_cents"),
        F.count("hotel_discount_amount").alias("hd_n"),
        F.sum(F.when(timed, F.timestamp_diff("MICROSECOND", F.col("session_end"),
                                             F.col("session_start")))).alias("st_us"),
        F.count(F.when(timed, F.lit(1))).alias("st_n"),
        F.max(dist_mm).alias("dist_max_mm"),
        F.sum(dist_mm).alias("dist_sum_mm"),
        F.count(dist_mm).alias("dist_n"),
        F.sum(saved).alias("saved_sum"),
    )


def _checked(lo: Column, hi: Column, what: str, value: Column) -> Column:
    return F.when(hi == lo, F.raise_error(F.lit(f"empty scaling range for {what}: max equals min"))
                  ).otherwise(value)


def scaled_mean(total: Column, n: Column, lo: Column, hi: Column, what: str) -> Column:
    """Mean of (x - lo) / (hi - lo) from the exact sum and count of x."""
    value = F.when(n > 0, (total - n * lo).cast("double") / (n * (hi - lo)).cast("double"))
    return _checked(lo, hi, what, value)


def scaled_sum(total: Column, n: Column, lo: Column, hi: Column, what: str) -> Column:
    """Sum of (x - lo) / (hi - lo) from the exact sum and count of x."""
    value = F.when(n > 0, (total - n * lo).cast("double") / (hi - lo).cast("double"))
    return _checked(lo, hi, what, value)


def _scaled_columns() -> list[Column]:
    """The features that need the whole-table extremes of ``scaling_bounds``."""
    shapes = (("avg_luggage_pieces", scaled_mean, "bags", "checked_bags"),
              ("avg_clicks", scaled_mean, "clicks", "page_clicks"),
              ("avg_rooms_booked", scaled_mean, "rooms", "rooms"),
              ("avg_nights", scaled_mean, "nights", "nights"),
              ("total_prediscount_spent_hotel", scaled_sum, "price", "hotel_per_room_usd"),
              ("total_prediscount_spent_flight", scaled_sum, "fare", "base_fare_usd"))
    return [scale(F.col(f"{short}_sum"), F.col(f"{short}_n"), F.col(f"{raw}_lo"),
                  F.col(f"{raw}_hi"), raw).alias(name) for name, scale, short, raw in shapes]


def feature_columns(sums: DataFrame, bounds: DataFrame | None = None,
                    keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """The seventeen features (plus exact helper sums) from per-user sums.

    Without ``bounds`` the six that are scaled by whole-table extremes are left out.
    """
    b = F.col
    d = sums if bounds is None else with_constants(sums, bounds, what="scaling bounds")
    scaled = [] if bounds is None else _scaled_columns()
    n = b("n_rows").cast("double")
    km = b("dist_sum_mm").cast("double") / 1_000_000.0
    return d.select(
        *keys, "n_rows",
        b("trips").cast("double").alias("num_of_trips"),
        (b("dist_max_mm").cast("double") / 1_000_000.0).alias("max_distance"),
        F.when(b("saved_sum").isNotNull() & (b("dist_sum_mm") > 0),
               b("saved_sum").cast("double") / km).alias("ads_per_km"),
        exact_mean(b("hd_sum"), b("hd_n")).alias("avg_hotel_discount"),
        exact_mean(b("fd_sum"), b("fd_n")).alias("avg_flight_discount"),
        b("flights_booked").cast("double").alias("total_booked_flights"),
        b("hotels_booked").cast("double").alias("total_booked_hotels"),
        (b("flight_discounts").cast("double") / n).alias("discount_flight_proportion"),
        (b("hotel_discounts").cast("double") / n).alias("discount_hotel_proportion"),
        F.when(b("st_n") > 0, b("st_us").cast("double") / (b("st_n").cast("double") * 1_000_000.0))
        .alias("mean_session_time"),
        (b("cancellations").cast("double") / n).alias("cancellation_proportion"),
        *scaled, *RAW_SUMS,
    )


def all_user_features(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Features of every user with at least one joined row (no threshold)."""
    return feature_columns(per_user_sums(joined_rows(tables, cfg)), scaling_bounds(tables))


def cohort_features(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """Features of the active cohort, with the exact helper sums kept."""
    return all_user_features(tables, cfg).where(F.col("n_rows") > cfg.more_than)


def user_features(tables: Tables, cfg: SegmentConfig = DEFAULT) -> DataFrame:
    """The seventeen behaviour features of every active user."""
    return cohort_features(tables, cfg).select("user_id", *FEATURES)
