"""The activity jobs stated independently in DuckDB SQL (see segmentation_sql)."""

from wayfarer.plans.segmentation_sql import HAVERSINE_HOME_TO_DEST

DAILY_SESSIONS = """
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS users,
       CAST(sum(CASE WHEN (coalesce(flight_booked, false) OR coalesce(hotel_booked, false))
                      AND NOT coalesce(cancellation, false) THEN 1 ELSE 0 END) AS BIGINT) AS bookings,
       CAST(sum(CASE WHEN cancellation THEN 1 ELSE 0 END) AS BIGINT) AS cancellations
FROM sessions GROUP BY 1"""

MONTHLY_ACTIVE_USERS = """
SELECT month, count(*) AS users, CAST(sum(CASE WHEN n > 7 THEN 1 ELSE 0 END) AS BIGINT) AS heavy_users
FROM (SELECT CAST(date_trunc('month', session_start) AS DATE) AS month, user_id, count(*) AS n
      FROM sessions WHERE user_id IS NOT NULL GROUP BY 1, 2)
GROUP BY month"""

_TRIP_STATUS = """
SELECT trip_id, min(user_id) AS user_id,
       min(CASE WHEN NOT coalesce(cancellation, false) THEN session_start END) AS booked_at,
       min(CASE WHEN cancellation THEN session_start END) AS cancelled_at,
       bool_or(coalesce(flight_booked, false)) AS has_flight,
       bool_or(coalesce(hotel_booked, false)) AS has_hotel
FROM sessions WHERE trip_id IS NOT NULL GROUP BY trip_id"""

TRIP_STATUS = _TRIP_STATUS

MONTHLY_CANCELLATION_RATE = f"""
SELECT CAST(date_trunc('month', booked_at) AS DATE) AS month, count(*) AS trips,
       count(cancelled_at) AS cancelled, CAST(count(cancelled_at) AS DOUBLE) / count(*) AS rate
FROM ({_TRIP_STATUS}) WHERE booked_at IS NOT NULL GROUP BY 1"""

DISCOUNT_UPTAKE = """
SELECT kind, offered, sessions, booked, CAST(booked AS DOUBLE) / sessions AS share FROM (
    SELECT 'flight' AS kind, flight_discount AS offered, count(*) AS sessions,
           CAST(sum(CASE WHEN flight_booked THEN 1 ELSE 0 END) AS BIGINT) AS booked
    FROM sessions WHERE NOT coalesce(cancellation, false) GROUP BY flight_discount
    UNION ALL
    SELECT 'hotel', hotel_discount, count(*), CAST(sum(CASE WHEN hotel_booked THEN 1 ELSE 0 END) AS BIGINT)
    FROM sessions WHERE NOT coalesce(cancellation, false) GROUP BY hotel_discount)"""

HOTEL_STAY_STATS = """
SELECT lower(regexp_replace(regexp_replace(hotel_name, '[ \\t]+', ' ', 'g'), '^[ \\t]+|[ \\t]+$', '', 'g'))
         AS hotel,
       count(*) AS bookings,
       CAST(sum(nights) AS DOUBLE) / count(nights) AS mean_nights,
       CAST(sum(hotel_per_room_usd) AS DOUBLE) / count(hotel_per_room_usd) AS mean_price
FROM hotels GROUP BY 1"""

DESTINATION_POPULARITY = f"""
WITH p AS (
    SELECT f.destination_airport, s.user_id,
           CAST(round({HAVERSINE_HOME_TO_DEST} * 1000000.0) AS BIGINT) AS mm
    FROM sessions s JOIN flights f ON f.trip_id = s.trip_id LEFT JOIN users u ON u.user_id = s.user_id
), a AS (
    SELECT destination_airport, count(*) AS bookings, count(DISTINCT user_id) AS travellers,
           CASE WHEN count(mm) > 0 THEN (CAST(sum(mm) AS DOUBLE) / 1000000.0) / count(mm) END AS mean_km
    FROM p GROUP BY destination_airport
)
SELECT *, CAST(rank() OVER (ORDER BY bookings DESC) AS BIGINT) AS popularity_rank FROM a"""

USER_LATEST_SESSION = """
SELECT user_id, last_start, session_id, sessions FROM (
    SELECT user_id, session_start AS last_start, session_id,
           count(*) OVER (PARTITION BY user_id) AS sessions,
           row_number() OVER (PARTITION BY user_id ORDER BY session_start DESC, session_id DESC) AS rn
    FROM sessions WHERE user_id IS NOT NULL)
WHERE rn = 1"""

# The streamed daily table equals the batch daily summary once the stream is read.
STREAM_DAILY_ACTIVITY = DAILY_SESSIONS

STREAM_USER_ACTIVITY = """
SELECT user_id, count(*) AS sessions,
       CAST(sum(CASE WHEN flight_booked THEN 1 ELSE 0 END) AS BIGINT) AS flight_bookings,
       CAST(sum(CASE WHEN hotel_booked THEN 1 ELSE 0 END) AS BIGINT) AS hotel_bookings,
       CAST(sum(CASE WHEN cancellation THEN 1 ELSE 0 END) AS BIGINT) AS cancellations,
       max(session_start) AS last_session_start
FROM (SELECT DISTINCT * FROM sessions WHERE session_start >= TIMESTAMP '2023-01-04 00:00:00')
GROUP BY user_id"""

APPROX_TOP_DESTINATIONS = """
WITH per AS (SELECT CAST(date_trunc('month', departure_time) AS DATE) AS month, destination_airport,
                    count(*) AS bookings FROM flights GROUP BY 1, 2),
tot AS (SELECT month, sum(bookings) AS n FROM per GROUP BY month)
SELECT per.month, destination_airport, bookings FROM per JOIN tot USING (month)
WHERE bookings >= n * 0.01"""

TRIP_REVENUE = """
WITH s AS (SELECT trip_id, min(user_id) AS user_id, bool_or(coalesce(cancellation, false)) AS cancelled,
                  coalesce(CAST(max(hotel_discount_amount) FILTER (cancellation IS NOT TRUE) AS DOUBLE), 0) AS hd,
                  coalesce(CAST(max(flight_discount_amount) FILTER (cancellation IS NOT TRUE) AS DOUBLE), 0) AS fd
           FROM sessions GROUP BY trip_id),
h AS (SELECT trip_id, CAST(min(hotel_per_room_usd * rooms * nights) AS DOUBLE) AS hotel_usd FROM hotels
      WHERE hotel_per_room_usd >= 0 AND rooms >= 1 AND nights >= 1 GROUP BY trip_id),
f AS (SELECT trip_id, CAST(min(base_fare_usd) AS DOUBLE) AS flight_usd FROM flights
      WHERE base_fare_usd >= 0 GROUP BY trip_id)
SELECT trip_id, user_id, hotel_usd, hotel_usd * (1 - hd) AS hotel_net_usd,
       flight_usd, flight_usd * (1 - fd) AS flight_net_usd, cancelled
FROM s LEFT JOIN h USING (trip_id) LEFT JOIN f USING (trip_id)
WHERE coalesce(hotel_usd, flight_usd) IS NOT NULL"""

SIGNUP_RETENTION = """
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(session_start)), max(session_start),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM sessions),
u AS (SELECT user_id, CAST(date_trunc('month', sign_up_date) AS DATE) AS signup_month FROM users),
c AS (SELECT signup_month, count(*) AS cohort_users FROM u GROUP BY 1),
a AS (SELECT signup_month, CAST(date_trunc('month', session_start) AS DATE) AS month,
             count(DISTINCT user_id) AS n FROM sessions JOIN u USING (user_id) GROUP BY 1, 2)
SELECT signup_month, month, CAST(date_diff('month', signup_month, month) AS INTEGER) AS months_since,
       cohort_users, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS share
FROM c JOIN m ON month >= signup_month LEFT JOIN a USING (signup_month, month)"""
