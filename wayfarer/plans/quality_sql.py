"""The data-quality jobs stated independently in DuckDB SQL (see segmentation_sql)."""

_ALL = ("session_id, user_id, trip_id, session_start, session_end, flight_discount, hotel_discount, "
        "flight_discount_amount, hotel_discount_amount, flight_booked, hotel_booked, page_clicks, "
        "cancellation")

_SESSION_RULES = [
    ("null_user", "user_id IS NULL"),
    ("unknown_user", "user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users "
                     "WHERE user_id IS NOT NULL)"),
    ("end_before_start", "session_end < session_start"),
    ("null_end", "session_end IS NULL"),
    ("bad_clicks", "page_clicks IS NULL OR page_clicks < 0"),
    ("amount_without_flag",
     "(flight_discount_amount IS NOT NULL AND NOT coalesce(flight_discount, false)) OR "
     "(hotel_discount_amount IS NOT NULL AND NOT coalesce(hotel_discount, false))"),
    ("flag_without_amount", "coalesce(flight_discount, false) AND flight_discount_amount IS NULL"),
    ("booked_without_trip",
     "(coalesce(flight_booked, false) OR coalesce(hotel_booked, false)) AND trip_id IS NULL"),
]

SESSION_QUARANTINE = " UNION ALL ".join(
    f"SELECT session_id, user_id, session_start, '{name}' AS rule FROM sessions WHERE coalesce({cond}, false)"
    for name, cond in _SESSION_RULES)

SESSION_DUPLICATES = f"""
SELECT session_id, session_start, count(*) AS copies FROM sessions
GROUP BY {_ALL} HAVING count(*) >= 2"""

CONFLICTING_SESSION_IDS = f"""
SELECT session_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT {_ALL}, count(*) AS n FROM sessions GROUP BY ALL)
GROUP BY session_id HAVING count(*) >= 2"""

DEDUP_SESSIONS = f"SELECT DISTINCT {_ALL} FROM sessions"

ORPHAN_BOOKINGS = """
SELECT 'hotel' AS kind, trip_id FROM hotels
WHERE trip_id NOT IN (SELECT trip_id FROM sessions WHERE trip_id IS NOT NULL)
UNION ALL
SELECT 'flight', trip_id FROM flights
WHERE trip_id NOT IN (SELECT trip_id FROM sessions WHERE trip_id IS NOT NULL)"""

DUPLICATE_TRIP_BOOKINGS = """
SELECT 'hotel' AS kind, trip_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM hotels GROUP BY ALL) GROUP BY trip_id HAVING sum(n) >= 2
UNION ALL
SELECT 'flight', trip_id, CAST(sum(n) AS BIGINT), count(*)
FROM (SELECT *, count(*) AS n FROM flights GROUP BY ALL) GROUP BY trip_id HAVING sum(n) >= 2"""

SESSIONS_UNKNOWN_USER = """
SELECT user_id, count(*) AS sessions, min(session_start) AS first_start, max(session_start) AS last_start
FROM sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY user_id"""

TRIPS_WITHOUT_BOOKING = """
SELECT trip_id, count(*) AS sessions, bool_or(coalesce(cancellation, false)) AS cancelled
FROM sessions
WHERE trip_id IS NOT NULL
  AND trip_id NOT IN (SELECT trip_id FROM hotels WHERE trip_id IS NOT NULL)
  AND trip_id NOT IN (SELECT trip_id FROM flights WHERE trip_id IS NOT NULL)
GROUP BY trip_id"""

BOOKING_FLAG_MISMATCH = """
SELECT session_id, trip_id, flight_booked, has_flight, hotel_booked, has_hotel FROM (
    SELECT s.session_id, s.trip_id, s.flight_booked, s.hotel_booked,
           coalesce(s.trip_id IN (SELECT trip_id FROM flights WHERE trip_id IS NOT NULL), false) AS has_flight,
           coalesce(s.trip_id IN (SELECT trip_id FROM hotels WHERE trip_id IS NOT NULL), false) AS has_hotel
    FROM sessions s)
WHERE coalesce(flight_booked, false) <> has_flight OR coalesce(hotel_booked, false) <> has_hotel"""

_HOTEL_RULES = [
    ("nights_missing", "nights IS NULL"),
    ("nights_not_positive", "nights <= 0"),
    ("rooms_missing", "rooms IS NULL"),
    ("rooms_not_positive", "rooms <= 0"),
    ("checkout_before_checkin", "check_out_time < check_in_time"),
    ("checkout_missing", "check_out_time IS NULL"),
    ("price_missing", "hotel_per_room_usd IS NULL"),
]

HOTEL_STAY_ANOMALIES = " UNION ALL ".join(
    f"SELECT trip_id, '{name}' AS rule FROM hotels WHERE coalesce({cond}, false)"
    for name, cond in _HOTEL_RULES)

_SESSION_CLEAN = " AND ".join(f"NOT coalesce({cond}, false)" for _, cond in _SESSION_RULES)
INGEST_SESSIONS = f"SELECT DISTINCT {_ALL} FROM sessions WHERE {_SESSION_CLEAN}"

_HOTEL_CLEAN = " AND ".join(f"NOT coalesce({cond}, false)" for _, cond in _HOTEL_RULES)
INGEST_HOTELS = ("SELECT DISTINCT trip_id, hotel_name, nights, rooms, check_in_time, check_out_time, "
                 f"hotel_per_room_usd FROM hotels WHERE {_HOTEL_CLEAN}")

_FLIGHT_RULES = [
    ("fare_missing", "base_fare_usd IS NULL"),
    ("fare_negative", "base_fare_usd < 0"),
    ("bags_negative", "checked_bags < 0"),
    ("seats_not_positive", "seats IS NULL OR seats <= 0"),
    ("coords_missing", "destination_airport_lat IS NULL OR destination_airport_lon IS NULL"),
    ("coords_out_of_range", "destination_airport_lat < -90 OR destination_airport_lat > 90 "
                            "OR destination_airport_lon < -180 OR destination_airport_lon > 180"),
    ("return_before_departure", "return_time < departure_time"),
]
_FLIGHT_CLEAN = " AND ".join(f"NOT coalesce({cond}, false)" for _, cond in _FLIGHT_RULES)
INGEST_FLIGHTS = ("SELECT DISTINCT trip_id, origin_airport, destination_airport, destination, seats, "
                  "return_flight_booked, departure_time, return_time, checked_bags, trip_airline, "
                  "destination_airport_lat, destination_airport_lon, base_fare_usd "
                  f"FROM flights WHERE {_FLIGHT_CLEAN}")

INGEST_USERS = """
SELECT DISTINCT user_id, birthdate, gender, married, has_children, home_country, home_city, home_airport,
       CASE WHEN bad THEN NULL ELSE home_airport_lat END AS home_airport_lat,
       CASE WHEN bad THEN NULL ELSE home_airport_lon END AS home_airport_lon, sign_up_date
FROM (SELECT *, coalesce(home_airport_lat IS NULL OR home_airport_lon IS NULL OR home_airport_lat < -90
                         OR home_airport_lat > 90 OR home_airport_lon < -180 OR home_airport_lon > 180,
                         true) AS bad
      FROM users)"""

# The stream ingest's final table equals the batch ingest.
STREAM_SESSION_INGEST = INGEST_SESSIONS
