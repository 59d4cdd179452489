"""DuckDB reference queries that define the expected report results."""

from lakeloom.silver.expected_sql import USUAL_ROUTES
from lakeloom.sources.expected_sql import EPOCH, query

_ROUTED = "origin IS NOT NULL AND destination IS NOT NULL"
_BOOKED = "passenger_id IS NOT NULL AND flight_id IS NOT NULL"

ROUTE_DAILY_TRAFFIC = query(
    """
    SELECT *, (SELECT sum(e.checkins) FROM daily e
               WHERE e.origin = d.origin AND e.destination = d.destination
                 AND d.checkin_day - e.checkin_day BETWEEN 0 AND 6)::BIGINT AS checkins_7d
    FROM daily d""",
    f"""
    daily AS (
        SELECT origin, destination, created_at::DATE AS checkin_day,
               count(DISTINCT (passenger_id, flight_id, created_at)) AS checkins,
               count(DISTINCT passenger_id) AS passengers, count(DISTINCT flight_id) AS flights
        FROM checkin WHERE {_ROUTED} AND created_at IS NOT NULL GROUP BY ALL)""",
)

TOP_ROUTES_MONTHLY = query(
    """
    SELECT m.month_start,
           (row_number() OVER (PARTITION BY m.month_start ORDER BY m.bookings DESC, m.origin, m.destination))::INT
               AS route_rank,
           m.origin, m.destination, m.bookings, m.bookings / sum(m.bookings) OVER (PARTITION BY m.month_start) AS share,
           coalesce(p.bookings, 0) AS previous_bookings
    FROM monthly m LEFT JOIN monthly p
      ON p.origin = m.origin AND p.destination = m.destination AND p.month_start = m.month_start - INTERVAL 1 MONTH
    QUALIFY route_rank <= 10""",
    f"""
    monthly AS (
        SELECT date_trunc('month', created_at)::DATE AS month_start, origin, destination,
               count(DISTINCT (passenger_id, flight_id)) AS bookings
        FROM checkin WHERE {_ROUTED} AND {_BOOKED} AND created_at IS NOT NULL GROUP BY ALL)""",
)

ROUTE_REVENUE_ROLLUP = query(
    """
    SELECT (3 - bit_count(grouping(origin, destination, fare_class)))::INT AS depth, origin, destination, fare_class,
           count(*) AS tickets, sum(ticket_price)::DECIMAL(20, 2) AS revenue, avg(ticket_price) AS average_price
    FROM live_ticket LEFT JOIN route USING (flight_id) GROUP BY ROLLUP (origin, destination, fare_class)""",
    f"""
    route AS (
        SELECT flight_id, origin, destination FROM checkin WHERE {_ROUTED}
        QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY origin DESC, destination DESC) = 1)""",
)

ROUTE_PUNCTUALITY = query(
    """
    SELECT usual_origin AS origin, usual_destination AS destination, count(*) AS flights,
           sum(boarded)::BIGINT AS passengers, avg((delay <= 15)::INT) AS on_time_share, avg(delay) AS mean_delay,
           sum(greatest(delay, 0) * boarded) / 60 AS passenger_delay_hours
    FROM usual JOIN (SELECT flight_id, count(DISTINCT person) AS boarded FROM people GROUP BY ALL) USING (flight_id)
    JOIN (SELECT flight_id, avg(delay_minutes) AS delay FROM flight_delays GROUP BY ALL) USING (flight_id)
    WHERE delay IS NOT NULL GROUP BY ALL""",
    USUAL_ROUTES,
    r"""
    people AS (
        SELECT flight_id, regexp_replace(passenger_id, '^ *0*([0-9]+)(\.0)? *$', '\1') AS id,
               CASE WHEN id NOT IN ('', 'N/A', '9999999999') THEN ['id', id] ELSE ['name', name] END AS person
        FROM checkins)""",
)

AIRPORT_CHECKIN_PEAKS = query(
    """
    SELECT origin, created_at::DATE AS checkin_day, count(*) AS checkins, max(load) AS peak_checkins,
           first(created_at ORDER BY load DESC, created_at) AS peak_end
    FROM loaded GROUP BY ALL""",
    """
    loaded AS (
        SELECT *, count(*) OVER (
            PARTITION BY origin ORDER BY epoch_us(created_at)
            RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS load
        FROM (SELECT DISTINCT origin, passenger_id, flight_id, created_at FROM checkin
              WHERE origin IS NOT NULL AND created_at IS NOT NULL))""",
)

AIRPORT_FEWEST_LEGS = """
WITH RECURSIVE route AS (SELECT DISTINCT origin, destination FROM checkins WHERE origin <> destination),
path (origin, destination, legs, first_stop) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1, destination FROM route
    UNION ALL
    SELECT p.origin, r.destination, min(p.legs) + 1, min(p.first_stop)
    FROM path p JOIN route r ON r.origin = p.destination AND r.destination <> p.origin
    ANTI JOIN recurring.path known ON known.origin = p.origin AND known.destination = r.destination
    GROUP BY p.origin, r.destination)
FROM path"""

FLIGHT_NO_SHOWS = query(f"""
SELECT flight_id, count(t.passenger_id) AS ticketed, count(c.passenger_id) AS checked_in,
       count(*) - checked_in AS no_shows, count(*) - ticketed AS unticketed,
       no_shows / nullif(ticketed, 0) AS no_show_rate
FROM (SELECT DISTINCT passenger_id::VARCHAR AS passenger_id, flight_id FROM live_ticket WHERE {_BOOKED}) t
FULL JOIN (SELECT DISTINCT passenger_id, flight_id FROM checkin WHERE {_BOOKED}) c USING (passenger_id, flight_id)
GROUP BY flight_id""")

DELAY_BY_WEATHER = query("""
SELECT translate(trim(weather_conditions, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS conditions,
       count(*) AS flights, avg(delay) AS mean_delay, median(delay) AS median_delay,
       avg((delay > 15)::INT) AS delayed_share
FROM (SELECT flight_id, avg(delay_minutes) AS delay FROM flight_delays GROUP BY ALL)
LEFT JOIN last_weather USING (flight_id)
WHERE flight_id IS NOT NULL AND delay IS NOT NULL GROUP BY ALL""")

WEATHER_ALERT_EXPOSURE = query(
    """
    SELECT alert, count(DISTINCT flight_id) AS flights, count(passenger_id) AS bookings,
           count(*) FILTER (created_at < raised_at) AS checked_in_before
    FROM raised LEFT JOIN booking USING (flight_id) GROUP BY alert""",
    f"""
    raised AS (
        SELECT flight_id, alert, min(updated_at) AS raised_at
        FROM (SELECT flight_id, updated_at, unnest(alerts) AS alert FROM weather_update)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL),
    booking AS (
        SELECT passenger_id, flight_id, min(created_at) AS created_at
        FROM checkin WHERE {_BOOKED} AND checkin.created_at IS NOT NULL GROUP BY ALL)""",
)

# Rebuild the ledger snapshot at the end of each day. Versions without a timestamp sort before all days.
TICKET_SALES_LEDGER = query(
    """
    SELECT nullif(day, '-infinity') AS sales_day, count(*) FILTER (is_live AND NOT was_live) AS sold,
           count(*) FILTER (was_live AND NOT is_live) AS cancelled,
           (sum(worth) - lag(sum(worth), 1, 0) OVER (ORDER BY day))::DECIMAL(20, 2) AS revenue_change,
           count(*) FILTER (is_live) AS live_tickets, sum(worth)::DECIMAL(20, 2) AS live_revenue
    FROM (SELECT *, lag(is_live, 1, false) OVER (PARTITION BY ticket_id ORDER BY day) AS was_live FROM books)
    GROUP BY day""",
    """
    dated AS (SELECT *, coalesce(fecha_actualizacion::DATE, '-infinity') AS day FROM ticket),
    books AS (
        SELECT d.day, ticket_id, status IS DISTINCT FROM 'cancelled' AS is_live,
               CASE WHEN is_live THEN coalesce(ticket_price, 0) ELSE 0 END AS worth
        FROM (SELECT DISTINCT day FROM dated) d JOIN dated v ON v.day <= d.day
        QUALIFY row_number() OVER (
            PARTITION BY d.day, ticket_id ORDER BY fecha_actualizacion DESC NULLS LAST, version_id DESC) = 1)""",
)

FARE_BY_BOOKING_LEAD = query("""
SELECT fare_class, (date_sub('hour', sold_at, checked_in_at) // 168)::INT AS lead_weeks, count(*) AS tickets,
       avg(ticket_price) AS mean_price, median(ticket_price::DOUBLE) AS median_price
FROM (SELECT *, (SELECT min(created_at) FROM checkin c
                 WHERE c.passenger_id = t.passenger_id::VARCHAR AND c.flight_id = t.flight_id AND created_at >= sold_at)
             AS checked_in_at
      FROM live_ticket t)
WHERE checked_in_at IS NOT NULL AND ticket_price > 0 GROUP BY ALL""")

TOP_PASSENGERS_BY_SPEND = query("""
SELECT (row_number() OVER (ORDER BY spend DESC, passenger_id))::INT AS spend_rank, *,
       (SELECT count(DISTINCT flight_id) FROM checkins c WHERE c.passenger_id = s.passenger_id::VARCHAR)
           AS flights_checked_in
FROM (SELECT passenger_id, sum(ticket_price)::DECIMAL(20, 2) AS spend, count(*) AS tickets FROM live_ticket
      WHERE passenger_id IS NOT NULL AND ticket_price IS NOT NULL GROUP BY ALL) s
QUALIFY spend_rank <= 100""")

PASSENGER_RETENTION_COHORTS = query(
    """
    SELECT *, active_passengers / cohort_size AS retention
    FROM (SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
                 count(DISTINCT passenger_id) AS active_passengers
          FROM member GROUP BY ALL)
    JOIN (SELECT cohort_week, count(DISTINCT passenger_id) AS cohort_size FROM member GROUP BY ALL)
    USING (cohort_week)""",
    f"""
    member AS (
        SELECT *, min(week) OVER (PARTITION BY passenger_id) AS cohort_week
        FROM (SELECT passenger_id, flight_id, date_trunc('week', min(created_at))::DATE AS week FROM checkin
              WHERE {_BOOKED} AND created_at > {EPOCH} GROUP BY ALL))""",
)

PASSENGER_JOURNEYS = query(
    """
    SELECT passenger_id, journey_no, first(origin ORDER BY created_at, flight_id) AS origin,
           last(destination ORDER BY created_at, flight_id) AS destination, min(created_at) AS started_at,
           max(created_at) AS last_checkin_at, list(flight_id ORDER BY created_at, flight_id) AS flight_ids
    FROM numbered GROUP BY passenger_id, journey_no""",
    f"""
    leg AS (
        FROM checkin WHERE {_BOOKED} AND {_ROUTED} AND created_at > {EPOCH}
        QUALIFY row_number() OVER (PARTITION BY passenger_id, flight_id ORDER BY created_at, origin, destination) = 1),
    linked AS (
        SELECT *, origin = lag(destination) OVER w AND created_at <= lag(created_at) OVER w + INTERVAL 24 HOUR
               AS connects
        FROM leg WINDOW w AS (PARTITION BY passenger_id ORDER BY created_at, flight_id)),
    numbered AS (
        SELECT *, count(*) FILTER (connects IS NOT TRUE) OVER (PARTITION BY passenger_id ORDER BY created_at, flight_id)
               AS journey_no
        FROM linked)""",
)

# Exact baselines for validating the approximate reports.

ROUTE_PASSENGERS = query(f"""
SELECT origin, destination, date_trunc('month', created_at)::DATE AS month_start, count(*) AS checkin_rows,
       count(DISTINCT passenger_id) AS passengers
FROM checkin WHERE {_ROUTED} AND passenger_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY origin, destination, ROLLUP (month_start)""")

MONTHLY_PRICES = query("""
SELECT fare_class, date_trunc('month', fecha_actualizacion)::DATE AS month_start,
       list(ticket_price::DOUBLE ORDER BY ticket_price) AS prices
FROM live_ticket WHERE ticket_price IS NOT NULL GROUP BY ALL""")

ROUTE_WEIGHTS = f"""
SELECT origin, destination, count(DISTINCT (passenger_id, flight_id)) AS weight
FROM checkins WHERE {_BOOKED} AND origin <> destination GROUP BY ALL"""
