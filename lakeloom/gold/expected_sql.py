"""DuckDB SQL defining the expected results of the gold queries."""

from lakeloom.silver.expected_sql import merged, silver
from lakeloom.sources.expected_sql import query


def gold(silver_rows: str) -> str:
    """Build a subquery that adds the ``fecha`` date column to silver rows."""
    return f"(SELECT *, created_at::DATE AS fecha FROM {silver_rows})"


def _gold_sql_as_of(day: str) -> str:
    return gold(
        silver(
            *[
                f"(FROM {t} WHERE delivered_at < '{day}')"
                for t in ("checkin", "ticket", "weather_update")
            ]
        )
    )


GOLD_EXPORT_PASSENGER_SUMMARY = query(f"FROM {gold(silver())}")

GOLD_DECLARED_TABLES = query(f"""
SELECT passenger_id, name, flight_id, origin, destination, created_at::DATE AS flight_date, ticket_price,
       weather_conditions, created_at
FROM {silver()}""")

GOLD_FLIGHT_STATS = query(f"""
SELECT flight_id, route.origin, route.destination,
       (SELECT avg(delay_minutes) FROM flight_delays d WHERE d.flight_id = f.flight_id) AS average_delay_minutes,
       num_passengers, TIMESTAMP '2024-04-15' AS processed_at
FROM (SELECT flight_id, count(DISTINCT passenger_id) AS num_passengers,
             max(struct_pack(origin, destination)) FILTER (origin IS NOT NULL AND destination IS NOT NULL) AS route
      FROM {merged()} WHERE flight_id IS NOT NULL GROUP BY flight_id) f""")

GOLD_APPEND_NEW_DAYS = query(
    f"""
FROM {_gold_sql_as_of("2024-02-01")} WHERE fecha < '2024-02-01'
UNION ALL FROM {_gold_sql_as_of("2024-03-01")} WHERE fecha >= '2024-02-01' AND fecha < '2024-03-01'
UNION ALL FROM {_gold_sql_as_of("2024-04-01")} WHERE fecha >= '2024-03-01' AND fecha < '2024-04-01'"""
)

GOLD_REFRESH_CHANGED_DAYS = query(
    """
    SELECT fecha,
           CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed'
                WHEN bool_and(old = new) THEN 'kept' ELSE 'replaced' END AS action,
           sum(old)::BIGINT AS rows_before, sum(new)::BIGINT AS rows_after
    FROM repeats GROUP BY fecha""",
    f"""
    repeats AS (
        SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
        FROM (SELECT *, false AS is_new FROM {_gold_sql_as_of("2024-03-25")} UNION ALL SELECT *, true FROM {gold(silver())})
        GROUP BY ALL)""",
)

GOLD_DAILY_SUMMARY = query(f"""
SELECT fecha, count(*) AS row_count, count(DISTINCT passenger_id) AS passengers, count(DISTINCT flight_id) AS flights,
       count(DISTINCT booking) AS bookings,
       count(DISTINCT booking) FILTER (ticket_price IS NOT NULL) AS priced_bookings,
       count(DISTINCT booking) FILTER (weather_conditions IS NOT NULL) AS weather_bookings
FROM (SELECT *,
             CASE WHEN passenger_id IS NOT NULL AND flight_id IS NOT NULL THEN [passenger_id, flight_id] END AS booking
      FROM {gold(silver())})
GROUP BY fecha""")

LAKE_APPLY_TICKET_CORRECTIONS = query(
    f"""
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after
    FROM (SELECT *, false AS is_new FROM {gold(silver())} UNION ALL SELECT *, true FROM {gold(silver(tickets="later"))})
    GROUP BY ALL HAVING rows_before <> rows_after""",
    "later AS (SELECT * REPLACE (timezone('UTC', fecha_actualizacion) AS fecha_actualizacion) FROM tickets_snapshot)",
)

LAKE_ERASE_PASSENGERS = query(
    """
    SELECT passenger_id, count(*) FILTER (layer = 'checkins') AS checkin_rows,
           count(*) FILTER (layer = 'tickets') AS ticket_rows, count(*) FILTER (layer = 'gold') AS silver_rows,
           count(*) FILTER (layer = 'gold') AS gold_rows, count(DISTINCT [fecha]) FILTER (layer = 'gold') AS gold_days
    FROM (SELECT passenger_id FROM tickets EXCEPT SELECT passenger_id FROM tickets_snapshot)
    LEFT JOIN owned ON owner = passenger_id::VARCHAR
    WHERE passenger_id IS NOT NULL GROUP BY passenger_id""",
    rf"""
    owned AS (
        SELECT regexp_replace(passenger_id, '^ *0*([0-9]+)(\.0)? *$', '\1') AS owner, layer, fecha
        FROM (SELECT passenger_id, 'gold' AS layer, fecha FROM {gold(silver())}
              UNION ALL SELECT passenger_id, 'checkins', NULL FROM checkins
              UNION ALL SELECT passenger_id::VARCHAR, 'tickets', NULL FROM tickets))""",
)
