"""DuckDB reference queries that define the expected results of the data quality checks."""

from lakeloom.silver.expected_sql import silver
from lakeloom.sources.expected_sql import RESPONSE_CTES, EPOCH, FILE_CTES, query

_LOADS = f"""
delivered AS (
    SELECT *, delivered_at::DATE AS load_day FROM (
        SELECT 'csv' AS source, passenger_id, flight_id, created_at AS row_time, delivered_at FROM checkin
        UNION ALL SELECT 'sql', passenger_id::VARCHAR, flight_id, fecha_actualizacion, delivered_at FROM ticket
        UNION ALL SELECT 'api', NULL, flight_id, updated_at, delivered_at FROM weather_update)),
daily AS (SELECT source, load_day, max(row_time) AS newest, count(*) AS size FROM delivered GROUP BY ALL),
marks AS (
    SELECT source, load_day,
           greatest({EPOCH}, (SELECT max(newest) FROM daily e WHERE e.source = d.source AND e.load_day < d.load_day))
               AS mark_before,
           greatest({EPOCH}, (SELECT max(newest) FROM daily e WHERE e.source = d.source AND e.load_day <= d.load_day))
               AS mark_after
    FROM daily d)"""

DAILY_LOAD_HISTORY = query(
    """
    SELECT source, load_day, mark_before, mark_after, count(*) AS delivered_rows,
           count(*) FILTER (row_time > mark_before) AS loaded_rows,
           count(*) FILTER (row_time <= mark_before) AS late_rows,
           count(*) FILTER (row_time IS NULL) AS untimed_rows
    FROM delivered JOIN marks USING (source, load_day) GROUP BY ALL""",
    _LOADS,
)

LATE_ROWS_LOST = query(
    """
    SELECT source, passenger_id, flight_id, row_time, delivered_at, mark_before AS mark
    FROM delivered JOIN marks USING (source, load_day) WHERE row_time <= mark_before""",
    _LOADS,
)

LATE_ROW_LOOKBACK = query(
    """
    SELECT source, lookback_hours,
           count(*) FILTER (row_time > mark_before - to_hours(lookback_hours)) AS recovered_rows,
           count(*) AS late_rows, recovered_rows / late_rows AS recovered_share
    FROM delivered JOIN marks USING (source, load_day), unnest([1, 6, 24, 72, 168, 720]) choice(lookback_hours)
    WHERE row_time <= mark_before GROUP BY source, lookback_hours""",
    _LOADS,
)

LOAD_VOLUME_ANOMALIES = query(
    """
    SELECT *, CASE WHEN delivered_rows = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'unknown'
                   WHEN delivered_rows < usual_rows / 2 THEN 'low' WHEN delivered_rows > usual_rows * 2 THEN 'high'
                   ELSE 'normal' END AS verdict
    FROM (SELECT *, (SELECT CASE WHEN count(*) = 4 THEN median(e.delivered_rows) END FROM volume e
                     WHERE e.source = v.source AND v.load_day - e.load_day IN (7, 14, 21, 28)) AS usual_rows
          FROM volume v)""",
    _LOADS,
    """
    calendar AS (
        SELECT source, unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
        FROM daily GROUP BY source),
    volume AS (
        SELECT source, load_day, coalesce(size, 0) AS delivered_rows
        FROM calendar LEFT JOIN daily USING (source, load_day))""",
)

_ON_PASSENGER = "ON c.passenger_id = t.passenger_id::VARCHAR"
LAYER_ROW_RECONCILIATION = query(
    " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, count(*) AS row_count FROM {relation}"
        for stage, relation in {
            "source_csv": "checkins",
            "source_sql": "tickets",
            "source_api": "weather",
            "bronze_csv": "c",
            "bronze_sql": "t",
            "bronze_api": "w",
            "merged_both": f"c JOIN t {_ON_PASSENGER}",
            "merged_checkin_only": f"c ANTI JOIN t {_ON_PASSENGER}",
            "merged_ticket_only": f"t ANTI JOIN c {_ON_PASSENGER}",
            "silver": "s",
            "gold": "s",
            "silver_without_weather": "s ANTI JOIN w USING (flight_id)",
        }.items()
    ),
    f"""
    c AS (FROM checkin WHERE created_at > {EPOCH}),
    t AS (FROM ticket WHERE fecha_actualizacion > {EPOCH}),
    w AS (FROM weather_update WHERE updated_at > {EPOCH}),
    s AS {silver("c", "t", "w")}""",
)

BRONZE_SOURCE_AUDIT = query(
    f"""
    SELECT fecha_actualizacion::DATE AS day, count(*) AS source_rows,
           count(*) FILTER (fecha_actualizacion > CASE WHEN delivered_at < '2024-03-01' THEN {EPOCH} ELSE mark END)
               AS bronze_rows,
           CASE WHEN bronze_rows = source_rows THEN 'complete' ELSE 'short' END AS verdict
    FROM ticket, first_load GROUP BY day""",
    f"""
    first_load AS (
        SELECT greatest(max(fecha_actualizacion), {EPOCH}) AS mark FROM ticket WHERE delivered_at < '2024-03-01')""",
)

_EXPECTED_HEADER = (
    "['passenger_id', 'name', 'flight_id', 'origin', 'destination', 'created_at']"
)
CSV_FILE_VALIDATION = query(
    f"""
    SELECT file_name,
           CASE WHEN header IS NULL THEN 'empty' WHEN len(missing_columns) > 0 THEN 'missing_columns'
                WHEN header[:6] <> {_EXPECTED_HEADER} THEN 'reordered' WHEN len(header) > 6 THEN 'extra_columns'
                ELSE 'ok' END AS verdict,
           missing_columns, len(lines[2:]) AS data_lines,
           len([l FOR l IN lines IF len(l) <> len(header)]) AS ragged_lines,
           nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
    FROM (SELECT *, lines[1] AS header,
                 [c FOR c IN {_EXPECTED_HEADER} IF NOT list_contains(coalesce(lines[1], []), c)] AS missing_columns
          FROM file_fields)""",
    FILE_CTES,
)

API_RESPONSE_VALIDATION = query(
    """
    SELECT r.response_id,
           CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
                WHEN g.response_id IS NULL THEN 'bad_body' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
           count(a.response_id) AS records, count(a.response_id) - count(updated_at) AS untimed_records,
           count(a.response_id) - count(flight_id) AS unkeyed_records, max(updated_at) AS newest
    FROM weather_responses r LEFT JOIN good_answer g ON g.response_id = r.response_id
    LEFT JOIN answer_record a ON a.response_id = r.response_id GROUP BY ALL""",
    RESPONSE_CTES,
)

API_SCHEMA_DRIFT = query(
    """
    SELECT key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS records, count(DISTINCT response_id) AS responses,
           min(delivered_at) AS first_seen, max(delivered_at) AS last_seen
    FROM answer_object, json_each(item) GROUP BY ALL""",
    RESPONSE_CTES,
)

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
           (max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR'))::INT AS max_length
    FROM {table}"""
    for table, columns in {
        "checkins": (
            "passenger_id",
            "name",
            "flight_id",
            "origin",
            "destination",
            "created_at",
        ),
        "tickets": (
            "passenger_id",
            "name",
            "flight_id",
            "ticket_price",
            "fecha_actualizacion",
        ),
        "weather": ("flight_id", "weather_conditions", "updated_at"),
    }.items()
    for column in columns
)

FLIGHT_SOURCE_GAPS = """
FROM (
    SELECT flight_id,
           (SELECT count(*) FROM checkins x WHERE x.flight_id = f.flight_id) AS checkin_rows,
           (SELECT count(*) FROM tickets x WHERE x.flight_id = f.flight_id) AS ticket_rows,
           (SELECT count(*) FROM weather x WHERE x.flight_id = f.flight_id) AS weather_rows,
           (SELECT count(*) FROM flight_delays x WHERE x.flight_id = f.flight_id) AS delay_rows,
           (SELECT count(DISTINCT (origin, destination)) FROM checkins x
            WHERE x.flight_id = f.flight_id AND origin IS NOT NULL AND destination IS NOT NULL) AS routes
    FROM (SELECT flight_id FROM checkins UNION SELECT flight_id FROM tickets
          UNION SELECT flight_id FROM weather UNION SELECT flight_id FROM flight_delays) f)
WHERE flight_id IS NOT NULL AND (0 IN (checkin_rows, ticket_rows, weather_rows, delay_rows) OR routes <> 1)"""

SOURCE_MATCH_COVERAGE = query(
    """
    SELECT source, load_day, count(*) FILTER (fate = 0) AS no_id, count(*) FILTER (fate = 1) AS same_flight,
           count(*) FILTER (fate = 2) AS passenger_only, count(*) FILTER (fate = 3) AS unmatched
    FROM (SELECT *, CASE
              WHEN passenger_id IS NULL THEN 0
              WHEN EXISTS (FROM either o WHERE o.source <> r.source AND o.passenger_id = r.passenger_id
                                           AND o.flight_id = r.flight_id) THEN 1
              WHEN EXISTS (FROM either o WHERE o.source <> r.source AND o.passenger_id = r.passenger_id) THEN 2
              ELSE 3 END AS fate
          FROM either r)
    GROUP BY ALL""",
    """
    either AS (
        SELECT 'csv' AS source, passenger_id, flight_id, delivered_at::DATE AS load_day FROM checkin
        UNION ALL SELECT 'sql', passenger_id::VARCHAR, flight_id, delivered_at::DATE FROM ticket)""",
)

SILVER_FANOUT_BY_PASSENGER = """
SELECT coalesce(c.passenger_id, t.passenger_id::VARCHAR) AS passenger_id,
       count(DISTINCT c.row_no) AS checkin_rows, count(DISTINCT t.row_no) AS ticket_rows, count(*) AS merged_rows,
       sum(coalesce(w.updates, 1))::BIGINT AS silver_rows,
       count(*) FILTER (c.flight_id <> t.flight_id) AS cross_flight_rows
FROM (SELECT *, row_number() OVER () AS row_no FROM checkins) c
FULL JOIN (SELECT *, row_number() OVER () AS row_no FROM tickets) t ON c.passenger_id = t.passenger_id::VARCHAR
LEFT JOIN (SELECT flight_id, count(*) AS updates FROM weather GROUP BY ALL) w
  ON w.flight_id = coalesce(c.flight_id, t.flight_id)
GROUP BY 1"""

_TIDY = "regexp_replace(trim(upper(replace(nfc_normalize({}), 'ß', 'SS')), ' '), ' +', ' ', 'g')"
PASSENGER_NAME_CONFLICTS = f"""
SELECT DISTINCT c.passenger_id, c.flight_id, c.name AS checkin_name, t.name AS ticket_name,
       CASE WHEN {_TIDY.format("c.name")} = {_TIDY.format("t.name")} THEN 'format' ELSE 'different' END AS kind
FROM checkins c JOIN tickets t ON c.passenger_id = t.passenger_id::VARCHAR AND c.flight_id = t.flight_id
WHERE c.name <> t.name"""

SOURCE_DELIVERY_LAG = query(
    f"""
    SELECT source, date_trunc('week', load_day)::DATE AS load_week, count(*) AS timed_rows,
           avg(minutes) AS mean_minutes, median(minutes::DOUBLE) AS median_minutes,
           avg((minutes < 60)::INT) AS within_hour, avg((minutes < 1440)::INT) AS within_day
    FROM (SELECT *, date_sub('minute', row_time, delivered_at) AS minutes FROM delivered)
    WHERE row_time > {EPOCH} AND row_time <= delivered_at GROUP BY ALL""",
    _LOADS,
)

TICKET_PRICE_OUTLIERS = query("""
SELECT ticket_id, fare_class, ticket_price, usual_price,
       CASE WHEN ticket_price <= 0 THEN 'not_positive' WHEN ticket_price > usual_price * 10 THEN 'too_high'
            WHEN ticket_price * 10 < usual_price THEN 'too_low' END AS verdict
FROM live_ticket LEFT JOIN (
    SELECT fare_class, median(ticket_price::DOUBLE) AS usual_price FROM live_ticket WHERE ticket_price > 0 GROUP BY ALL)
USING (fare_class)
WHERE verdict IS NOT NULL""")

TICKET_DOUBLE_SALES = query("""
SELECT ticket_id, passenger_id, flight_id, ticket_price,
       CASE WHEN heir IS NOT NULL THEN 'exchanged' ELSE 'same_booking' END AS reason,
       coalesce(heir, twin) AS superseded_by
FROM (SELECT *, (SELECT max(o.ticket_id) FROM current_ticket o
                 WHERE o.replaces_ticket_id = t.ticket_id AND o.ticket_id <> t.ticket_id) AS heir,
                (SELECT max(o.ticket_id) FROM live_ticket o WHERE o.passenger_id = t.passenger_id
                 AND o.flight_id = t.flight_id AND o.ticket_id > t.ticket_id) AS twin
      FROM live_ticket t)
WHERE superseded_by IS NOT NULL""")

# Exact results used to validate the approximate checks.

KEY_FREQUENCIES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS key_value, count(*) AS key_rows,
           (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, columns in {
        "checkins": ("passenger_id", "flight_id", "origin"),
        "tickets": ("passenger_id", "flight_id"),
        "weather": ("flight_id",),
    }.items()
    for column in columns
)

PASSENGERS_SO_FAR = query(
    """
    SELECT m.month_start, count(DISTINCT id) FILTER (is_checkin) AS checkin_passengers,
           count(DISTINCT id) FILTER (NOT is_checkin) AS ticket_passengers, count(DISTINCT id) AS all_passengers
    FROM (SELECT DISTINCT month_start FROM seen) m JOIN seen s ON s.month_start <= m.month_start GROUP BY ALL""",
    """
    seen AS (
        SELECT date_trunc('month', delivered_at)::DATE AS month_start, passenger_id AS id, true AS is_checkin
        FROM checkin
        UNION ALL SELECT date_trunc('month', delivered_at)::DATE, passenger_id::VARCHAR, false FROM ticket)""",
)
