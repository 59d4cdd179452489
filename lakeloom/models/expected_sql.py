"""DuckDB SQL queries that compute the ground truth for model evaluation."""

from lakeloom.sources.expected_sql import query

FLIGHT_DELAYS = """
SELECT flight_id, avg(delay_minutes) AS actual_delay, timezone('UTC', min(reported_at)) < '2024-03-01' AS is_training
FROM flight_delays WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""

TICKET_PRICES = query(
    """
SELECT ticket_id, ticket_price, sold_at < '2024-03-01' AS is_training FROM live_ticket WHERE sold_at IS NOT NULL"""
)

TICKET_NO_SHOWS = query(
    """
SELECT ticket_id, sold_at < '2024-03-01' AS is_training,
       NOT EXISTS (FROM checkins c WHERE c.passenger_id = t.passenger_id::VARCHAR AND c.flight_id = t.flight_id)
           AS no_show
FROM live_ticket t WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND sold_at IS NOT NULL"""
)

DAILY_CHECKINS = query("""
SELECT origin, created_at::DATE AS day, count(*) AS checkins
FROM checkin WHERE origin IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL""")

BUYERS = query("""
SELECT passenger_id, count(*) AS tickets, avg(ticket_price) AS mean_price,
       count(*) FILTER (fare_class IN ('flex', 'business')) / count(*) AS premium_share
FROM live_ticket WHERE passenger_id IS NOT NULL AND ticket_price > 0 GROUP BY ALL""")
