"""Small hand-built tables for the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wayfarer.sources.tables import FLIGHTS, HOTELS, SESSIONS, USERS, Tables

T0 = dt.datetime(2023, 2, 1, 10, 0, 0)


def session(session_id, user_id, trip_id=None, start=T0, seconds=60, **kw):
    row = dict(session_id=session_id, user_id=user_id, trip_id=trip_id, session_start=start,
               session_end=None if seconds is None else start + dt.timedelta(seconds=seconds),
               flight_discount=False, hotel_discount=False, flight_discount_amount=None,
               hotel_discount_amount=None, flight_booked=False, hotel_booked=False,
               page_clicks=10 + session_id % 7, cancellation=False)
    row.update(kw)
    return row


def hotel(trip_id, nights=2, rooms=1, price="100.00", **kw):
    row = dict(trip_id=trip_id, hotel_name="Harbor - Testville", nights=nights, rooms=rooms,
               check_in_time=T0, check_out_time=T0 + dt.timedelta(days=nights or 1),
               hotel_per_room_usd=None if price is None else Decimal(price))
    row.update(kw)
    return row


def flight(trip_id, fare="200.00", bags=1, lat="0", lon="90", **kw):
    row = dict(trip_id=trip_id, origin_airport="AAA", destination_airport="BBB",
               destination="Testville", seats=1, return_flight_booked=False, departure_time=T0,
               return_time=None, checked_bags=bags, trip_airline="Test Air",
               destination_airport_lat=None if lat is None else Decimal(lat),
               destination_airport_lon=None if lon is None else Decimal(lon),
               base_fare_usd=None if fare is None else Decimal(fare))
    row.update(kw)
    return row


def user(user_id, lat="0", lon="0", **kw):
    row = dict(user_id=user_id, birthdate=dt.date(1990, 1, 1), gender="F", married=False,
               has_children=False, home_country="Testland", home_city="Testville",
               home_airport="AAA", home_airport_lat=None if lat is None else Decimal(lat),
               home_airport_lon=None if lon is None else Decimal(lon),
               sign_up_date=dt.date(2022, 1, 1))
    row.update(kw)
    return row


def frame(spark, rows, schema):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def tables(spark, sessions, hotels=(), flights=(), users=()):
    return Tables(sessions=frame(spark, sessions, SESSIONS), hotels=frame(spark, list(hotels), HOTELS),
                  flights=frame(spark, list(flights), FLIGHTS), users=frame(spark, list(users), USERS))
