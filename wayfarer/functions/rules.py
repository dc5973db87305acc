"""Input rules of the raw tables, as named boolean Columns.

A rule is true when a row breaks it.  NULL results count as not broken, so
each rule states its NULL case explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _true(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def session_rules(known_user: Column) -> list[tuple[str, Column]]:
    """Rules of the sessions table; ``known_user`` is true when users has the user_id."""
    c = F.col
    return [
        ("null_user", c("user_id").isNull()),
        ("unknown_user", c("user_id").isNotNull() & ~F.coalesce(known_user, F.lit(False))),
        ("end_before_start", F.coalesce(c("session_end") < c("session_start"), F.lit(False))),
        ("null_end", c("session_end").isNull()),
        ("bad_clicks", c("page_clicks").isNull() | F.coalesce(c("page_clicks") < 0, F.lit(False))),
        ("amount_without_flag",
         (c("flight_discount_amount").isNotNull() & ~_true("flight_discount"))
         | (c("hotel_discount_amount").isNotNull() & ~_true("hotel_discount"))),
        ("flag_without_amount", _true("flight_discount") & c("flight_discount_amount").isNull()),
        ("booked_without_trip", (_true("flight_booked") | _true("hotel_booked")) & c("trip_id").isNull()),
    ]


def hotel_rules() -> list[tuple[str, Column]]:
    """Rules of the hotels table."""
    c = F.col
    return [
        ("nights_missing", c("nights").isNull()),
        ("nights_not_positive", F.coalesce(c("nights") <= 0, F.lit(False))),
        ("rooms_missing", c("rooms").isNull()),
        ("rooms_not_positive", F.coalesce(c("rooms") <= 0, F.lit(False))),
        ("checkout_before_checkin", F.coalesce(c("check_out_time") < c("check_in_time"), F.lit(False))),
        ("checkout_missing", c("check_out_time").isNull()),
        ("price_missing", c("hotel_per_room_usd").isNull()),
    ]


def flight_rules() -> list[tuple[str, Column]]:
    """Rules of the flights table."""
    c = F.col
    lat, lon = c("destination_airport_lat"), c("destination_airport_lon")
    return [
        ("fare_missing", c("base_fare_usd").isNull()),
        ("fare_negative", F.coalesce(c("base_fare_usd") < 0, F.lit(False))),
        ("bags_negative", F.coalesce(c("checked_bags") < 0, F.lit(False))),
        ("seats_not_positive", c("seats").isNull() | F.coalesce(c("seats") <= 0, F.lit(False))),
        ("coords_missing", lat.isNull() | lon.isNull()),
        ("coords_out_of_range", F.coalesce((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180),
                                           F.lit(False))),
        ("return_before_departure", F.coalesce(c("return_time") < c("departure_time"), F.lit(False))),
    ]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks (empty when clean)."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                    lambda x: x.isNotNull())
