"""Data-quality checks of the raw tables: rule breaks, repeats, orphans, mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.joins import skew_safe_left_join
from wayfarer.operators.whole_rows import distinct_rows, row_copies
from wayfarer.functions.rules import broken_rules, flight_rules, hotel_rules, session_rules
from wayfarer.sources.tables import SESSIONS, Tables

SESSION_FIELDS = [f.name for f in SESSIONS.fields]


def _flag(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(False))


def with_session_rules(tables: Tables) -> DataFrame:
    """Sessions with ``_rules``: the names of the input rules each row breaks.

    The user check is a lookup of user_id in users (unique there, so no row
    is multiplied) that broadcasts the very common ids, such as a shared
    account, instead of shuffling them into one task.
    """
    known = tables.users.select("user_id", F.lit(True).alias("_known"))
    s = skew_safe_left_join(tables.sessions, known, "user_id", ["_known"],
                            spread_cols=["session_id"])
    return s.select(*SESSION_FIELDS, broken_rules(session_rules(F.col("_known"))).alias("_rules"))


def session_quarantine(tables: Tables) -> DataFrame:
    """One row per session row and input rule it breaks."""
    r = with_session_rules(tables)
    return r.select("session_id", "user_id", "session_start", F.explode("_rules").alias("rule"))


def clean_sessions(tables: Tables) -> DataFrame:
    """Distinct session rows that break no input rule."""
    r = with_session_rules(tables)
    return distinct_rows(r.where(F.size("_rules") == 0).select(*SESSION_FIELDS), source=tables.sessions)


def hotel_stay_anomalies(hotels: DataFrame) -> DataFrame:
    """One row per hotel row and booking rule it breaks."""
    return hotels.select("trip_id", F.explode(broken_rules(hotel_rules())).alias("rule"))


def flight_anomalies(flights: DataFrame) -> DataFrame:
    """One row per flight row and booking rule it breaks."""
    return flights.select("trip_id", F.explode(broken_rules(flight_rules())).alias("rule"))


def session_duplicates(sessions: DataFrame) -> DataFrame:
    """Groups of fully identical session rows occurring at least twice."""
    return (row_copies(sessions.select(*SESSION_FIELDS), "copies")
            .where(F.col("copies") >= 2).select("session_id", "session_start", "copies"))


def conflicting_session_ids(sessions: DataFrame) -> DataFrame:
    """Session ids carried by two or more distinct row versions."""
    versions = row_copies(sessions.select(*SESSION_FIELDS), "_rows")
    return (versions.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_rows").cast("long").alias("rows"))
            .where(F.col("versions") >= 2))


def dedup_sessions(sessions: DataFrame) -> DataFrame:
    """Each distinct session row once; conflicting versions of an id all stay."""
    return distinct_rows(sessions.select(*SESSION_FIELDS))


def _session_trips(sessions: DataFrame) -> DataFrame:
    return sessions.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()


def orphan_bookings(tables: Tables) -> DataFrame:
    """Hotel and flight rows whose trip no session carries."""
    trips = _session_trips(tables.sessions)
    h = tables.hotels.select("trip_id").join(trips, "trip_id", "left_anti") \
        .select(F.lit("hotel").alias("kind"), "trip_id")
    f = tables.flights.select("trip_id").join(trips, "trip_id", "left_anti") \
        .select(F.lit("flight").alias("kind"), "trip_id")
    return h.unionByName(f)


def duplicate_trip_bookings(tables: Tables) -> DataFrame:
    """Trips with two or more hotel rows, or two or more flight rows."""
    parts = []
    for kind, df in (("hotel", tables.hotels), ("flight", tables.flights)):
        versions = row_copies(df, "_n")
        parts.append(versions.groupBy("trip_id")
                     .agg(F.sum("_n").cast("long").alias("rows"),
                          F.count(F.lit(1)).alias("versions"))
                     .where(F.col("rows") >= 2)
                     .select(F.lit(kind).alias("kind"), "trip_id", "rows", "versions"))
    return parts[0].unionByName(parts[1])


def sessions_unknown_user(tables: Tables) -> DataFrame:
    """Per user id absent from users: its sessions and first and last start."""
    per_user = (tables.sessions.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("sessions"),
                     F.min("session_start").alias("first_start"),
                     F.max("session_start").alias("last_start")))
    return per_user.join(tables.users.select("user_id"), "user_id", "left_anti")


def trips_without_booking(tables: Tables) -> DataFrame:
    """Trips referenced by sessions with neither a hotel row nor a flight row."""
    per_trip = (tables.sessions.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
                .agg(F.count(F.lit(1)).alias("sessions"),
                     F.max(_flag("cancellation")).alias("cancelled")))
    booked = tables.hotels.select("trip_id").unionByName(tables.flights.select("trip_id"))
    return per_trip.join(booked, "trip_id", "left_anti")


def booking_flag_mismatch(tables: Tables) -> DataFrame:
    """Sessions whose booking flags disagree with the booking rows of their trip."""
    hotel_trips = tables.hotels.select("trip_id").distinct().withColumn("has_hotel", F.lit(True))
    flight_trips = tables.flights.select("trip_id").distinct().withColumn("has_flight", F.lit(True))
    s = tables.sessions.select("session_id", "trip_id", "flight_booked", "hotel_booked")
    keyed = s.where(F.col("trip_id").isNotNull()).join(hotel_trips, "trip_id", "left") \
        .join(flight_trips, "trip_id", "left")
    unkeyed = s.where(F.col("trip_id").isNull()).select(
        "*", F.lit(None).cast("boolean").alias("has_hotel"),
        F.lit(None).cast("boolean").alias("has_flight"))
    rows = keyed.unionByName(unkeyed).select(
        "session_id", "trip_id", "flight_booked",
        F.coalesce("has_flight", F.lit(False)).alias("has_flight"), "hotel_booked",
        F.coalesce("has_hotel", F.lit(False)).alias("has_hotel"))
    return rows.where((_flag("flight_booked") != F.col("has_flight"))
                      | (_flag("hotel_booked") != F.col("has_hotel")))
