"""Table-level jobs of ``metrics`` stated independently in DuckDB SQL (see segmentation_sql)."""

from wayfarer.plans.segmentation_sql import HAVERSINE_HOME_TO_DEST

SESSIONS_SINCE_CUTOFF = "SELECT * FROM sessions WHERE session_start >= TIMESTAMP '2023-01-04 00:00:00'"

SESSION_BOOKINGS = """
SELECT s.session_id, s.user_id, s.trip_id, s.session_start, h.hotel_per_room_usd, h.rooms, h.nights,
       f.base_fare_usd, f.checked_bags, f.destination_airport_lat, f.destination_airport_lon
FROM sessions s LEFT JOIN hotels h ON h.trip_id = s.trip_id LEFT JOIN flights f ON f.trip_id = s.trip_id"""

SESSIONS_WITH_HOME = """
SELECT s.session_id, s.user_id, u.home_airport, u.home_airport_lat, u.home_airport_lon
FROM sessions s LEFT JOIN users u ON u.user_id = s.user_id"""

TABLE_BOUNDS = """
SELECT 'sessions' AS table_name, 'page_clicks' AS column_name, CAST(min(page_clicks) AS DOUBLE) AS lo,
       CAST(max(page_clicks) AS DOUBLE) AS hi, count(page_clicks) AS non_null FROM sessions
UNION ALL SELECT 'flights', 'checked_bags', min(checked_bags), max(checked_bags), count(checked_bags) FROM flights
UNION ALL SELECT 'flights', 'base_fare_usd', min(base_fare_usd), max(base_fare_usd), count(base_fare_usd) FROM flights
UNION ALL SELECT 'hotels', 'rooms', min(rooms), max(rooms), count(rooms) FROM hotels
UNION ALL SELECT 'hotels', 'nights', min(nights), max(nights), count(nights) FROM hotels
UNION ALL SELECT 'hotels', 'hotel_per_room_usd', min(hotel_per_room_usd), max(hotel_per_room_usd),
                 count(hotel_per_room_usd) FROM hotels"""

TRIP_DISTANCE = f"""
SELECT s.session_id, s.user_id, s.trip_id,
       CAST(round({HAVERSINE_HOME_TO_DEST} * 1000000.0) AS DOUBLE) / 1000000.0 AS distance_km
FROM sessions s JOIN flights f ON f.trip_id = s.trip_id LEFT JOIN users u ON u.user_id = s.user_id"""

SCALED_FLIGHT_VALUES = """
SELECT trip_id, base_fare_usd,
       CAST(base_fare_usd - (SELECT min(base_fare_usd) FROM flights) AS DOUBLE)
         / CAST((SELECT max(base_fare_usd) FROM flights) - (SELECT min(base_fare_usd) FROM flights) AS DOUBLE)
         AS fare_scaled,
       checked_bags,
       CAST(checked_bags - (SELECT min(checked_bags) FROM flights) AS DOUBLE)
         / CAST((SELECT max(checked_bags) FROM flights) - (SELECT min(checked_bags) FROM flights) AS DOUBLE)
         AS bags_scaled
FROM flights"""

HOTEL_PRICE_OUTLIERS = """
WITH q AS (SELECT quantile_cont(CAST(hotel_per_room_usd AS DOUBLE), 0.25) AS q1,
                  quantile_cont(CAST(hotel_per_room_usd AS DOUBLE), 0.75) AS q3 FROM hotels)
SELECT trip_id, hotel_per_room_usd,
       CASE WHEN CAST(hotel_per_room_usd AS DOUBLE) >= q1 - 1.5 * (q3 - q1)
             AND CAST(hotel_per_room_usd AS DOUBLE) <= q3 + 1.5 * (q3 - q1)
            THEN CAST(hotel_per_room_usd AS DOUBLE) END AS price_kept
FROM hotels CROSS JOIN q"""
