"""DuckDB SQL definitions of the sources, shared by every package's ``expected_sql`` module.

Those modules provide a simple reference implementation of each query, not optimized for scale. The tests
compare Spark job output against them. All timestamps are timezone-naive UTC.
"""

EPOCH = "TIMESTAMP '1970-01-01'"


def parse_timestamp_sql(column: str) -> str:
    """Return a SQL expression that parses a string column as a timestamp."""
    trimmed = f"trim({column}, ' ')"
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d)?)?"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND NOT starts_with({trimmed}, '0000') THEN
        try_cast(regexp_replace({trimmed}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(ltrim(regexp_extract({trimmed}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY)
        END"""


def mark(source: str) -> str:
    """Return a SQL subquery for a source's latest watermark, defaulting to the epoch."""
    return f"(SELECT coalesce(timezone('UTC', max(ultima_fecha)), {EPOCH}) FROM control_log WHERE fuente = '{source}')"


_TYPED_SOURCE_CTES = f"""
checkin AS (
    SELECT * REPLACE ({parse_timestamp_sql("created_at")} AS created_at, timezone('UTC', delivered_at) AS delivered_at)
    FROM checkins),
ticket AS (
    SELECT * REPLACE (timezone('UTC', fecha_actualizacion) AS fecha_actualizacion,
                      timezone('UTC', delivered_at) AS delivered_at)
    FROM tickets),
weather_update AS (
    SELECT * REPLACE ({parse_timestamp_sql("updated_at")} AS updated_at, timezone('UTC', delivered_at) AS delivered_at)
    FROM weather),
current_ticket AS (
    SELECT *, min(fecha_actualizacion) OVER (PARTITION BY ticket_id) AS sold_at FROM ticket
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY fecha_actualizacion DESC NULLS LAST, version_id DESC) = 1),
live_ticket AS (SELECT * FROM current_ticket WHERE status IS DISTINCT FROM 'cancelled'),
last_weather AS (
    SELECT * FROM weather_update
    QUALIFY row_number() OVER (
        PARTITION BY flight_id ORDER BY updated_at DESC NULLS LAST, weather_conditions DESC NULLS LAST) = 1)"""

# CTEs that extract the JSON objects from valid API responses and parse them into weather records.
RESPONSE_CTES = f"""
answer_array AS (
    SELECT response_id, timezone('UTC', delivered_at) AS delivered_at,
           CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END AS items
    FROM weather_responses WHERE http_status = 200),
good_answer AS (
    SELECT * FROM answer_array WHERE len([i FOR i IN items IF json_type(i) IS DISTINCT FROM 'OBJECT']) = 0),
answer_object AS (
    SELECT response_id, delivered_at, unnest(items) AS item, generate_subscripts(items, 1)::INT AS record_no
    FROM good_answer),
answer_text AS (
    SELECT response_id, record_no, delivered_at, item ->> 'flight_id' AS flight_id,
           item ->> 'weather_conditions' AS weather_conditions, item ->> 'updated_at' AS updated_text,
           from_json(item -> 'readings', '{{"wind_knots": "DOUBLE", "visibility_m": "BIGINT"}}') AS readings,
           from_json(item -> 'alerts', '["VARCHAR"]') AS alerts, try_cast(item ->> 'forecast' AS BOOLEAN) AS forecast
    FROM answer_object),
answer_record AS (SELECT *, {parse_timestamp_sql("updated_text")} AS updated_at FROM answer_text)"""

# CTEs that split each check-in file into lines, and each line into unquoted fields.
FILE_CTES = """
file_text AS (
    SELECT *, [l FOR l IN regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n') IF l <> '']
           AS lines
    FROM checkin_files),
file_fields AS (
    SELECT file_name, content,
           [[CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
             FOR f IN regexp_extract_all(l || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] FOR l IN lines] AS lines
    FROM file_text)"""


def query(select: str, *ctes: str) -> str:
    """Build a complete statement from the typed source CTEs, any additional ``ctes`` and the final ``select``."""
    return f"WITH RECURSIVE {','.join([_TYPED_SOURCE_CTES, *ctes])}\n{select}"
