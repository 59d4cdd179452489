"""DuckDB reference queries that define the expected results for the silver layer."""

from string import ascii_lowercase, ascii_uppercase

from lakeloom.sources.expected_sql import mark, query


def merged(checkins: str = "checkin", tickets: str = "ticket") -> str:
    """Return a subquery that full outer joins check-ins and tickets on passenger id."""
    return f"""(
    SELECT coalesce(c.passenger_id, t.passenger_id::VARCHAR) AS passenger_id, coalesce(c.name, t.name) AS name,
           coalesce(c.flight_id, t.flight_id) AS flight_id, origin, destination, ticket_price::DOUBLE AS ticket_price,
           coalesce(c.created_at, t.fecha_actualizacion) AS created_at
    FROM {checkins} c FULL JOIN {tickets} t ON c.passenger_id = t.passenger_id::VARCHAR)"""


def silver(
    checkins: str = "checkin", tickets: str = "ticket", weather: str = "weather_update"
) -> str:
    """Return a subquery for the silver passenger table."""
    return f"""(
    SELECT m.flight_id, passenger_id, name, origin, destination, ticket_price, created_at,
           weather_conditions, updated_at
    FROM {merged(checkins, tickets)} m LEFT JOIN {weather} w ON m.flight_id = w.flight_id)"""


SILVER_BUILD_PASSENGERS = query(f"FROM {silver()}")

SILVER_INCREMENTAL_REFRESH = SILVER_BUILD_PASSENGERS

_EARLIER = [
    f"(FROM {table} WHERE delivered_at < '2024-03-25')"
    for table in ("checkin", "ticket", "weather_update")
]
_PUBLISHED = {
    ("passengers_csv", "created_at"): (_EARLIER[0], "checkin", "checkin"),
    ("passengers_sql", "fecha_actualizacion"): (_EARLIER[1], "ticket", "ticket"),
    ("passengers_api", "updated_at"): (_EARLIER[2], "weather_update", "weather_update"),
    ("passengers_cleaned", "created_at"): (
        silver(*_EARLIER),
        silver(*_EARLIER),
        silver(),
    ),
}
LAKE_CATALOG_TABLES = query(
    " UNION ALL ".join(
        f"""SELECT {stage} AS stage, '{table_name}' AS table_name, {time_column}::DATE AS row_day, count(*) AS row_count,
                   count(DISTINCT flight_id) AS flights FROM {relation} GROUP BY row_day"""
        for (table_name, time_column), stages in _PUBLISHED.items()
        for stage, relation in enumerate(stages, start=1)
    )
)

SILVER_ONE_ROW_PER_BOOKING = query(
    """
    SELECT passenger_id, flight_id, coalesce(c.name, t.name) AS name, origin, destination, ticket_id,
           ticket_price::DOUBLE AS ticket_price, status, coalesce(c.created_at, t.fecha_actualizacion) AS created_at,
           weather_conditions, updated_at
    FROM last_checkin c FULL JOIN last_ticket t USING (passenger_id, flight_id) LEFT JOIN last_weather USING (flight_id)
    WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL""",
    """
    last_checkin AS (
        FROM checkin QUALIFY row_number() OVER (
            PARTITION BY passenger_id, flight_id
            ORDER BY created_at DESC NULLS LAST, name DESC NULLS LAST, origin DESC NULLS LAST,
                     destination DESC NULLS LAST) = 1),
    last_ticket AS (
        SELECT * REPLACE (passenger_id::VARCHAR AS passenger_id) FROM current_ticket
        QUALIFY row_number() OVER (
            PARTITION BY passenger_id, flight_id ORDER BY fecha_actualizacion DESC NULLS LAST, version_id DESC) = 1)""",
)

_NUMBERED_CHECKINS = "(SELECT *, row_number() OVER () AS row_no FROM checkin)"

CHECKIN_WEATHER_AS_OF = query(
    f"""
SELECT passenger_id, c.flight_id, created_at, weather_conditions, updated_at
FROM {_NUMBERED_CHECKINS} c LEFT JOIN weather_update w ON c.flight_id = w.flight_id AND updated_at <= created_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY updated_at DESC, weather_conditions DESC NULLS LAST) = 1"""
)

CHECKIN_FARE_AS_OF = query(
    f"""
SELECT c.passenger_id, c.flight_id, created_at, ticket_id, version_id, ticket_price, status
FROM {_NUMBERED_CHECKINS} c LEFT JOIN ticket t
  ON c.passenger_id = t.passenger_id::VARCHAR AND c.flight_id = t.flight_id AND fecha_actualizacion <= created_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY fecha_actualizacion DESC, version_id DESC) = 1"""
)

TICKETS_UPSERT_CURRENT = query("SELECT * EXCLUDE (sold_at) FROM current_ticket")

TICKET_HISTORY_INTERVALS = query(
    """
    SELECT ticket_id, valid_from, lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY valid_from) AS valid_to,
           valid_to IS NULL AS is_current, unnest(state)
    FROM opening""",
    """
    standing AS (
        SELECT ticket_id, fecha_actualizacion AS valid_from,
               arg_max(struct_pack(passenger_id, name, flight_id, ticket_price, status), version_id) AS state
        FROM ticket WHERE fecha_actualizacion IS NOT NULL GROUP BY ALL),
    opening AS (
        FROM standing QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticket_id ORDER BY valid_from))""",
)

_DIFFERENCES = ", ".join(
    f"CASE WHEN o.ticket_id IS NOT NULL AND o.{column} IS DISTINCT FROM n.{column} THEN '{column}' END"
    for column in ("passenger_id", "name", "flight_id", "ticket_price", "status")
)
TICKET_CHANGES_SINCE_MARK = query(
    f"""
    FROM (SELECT n.ticket_id, CASE WHEN o.ticket_id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
                 [c FOR c IN [{_DIFFERENCES}] IF c IS NOT NULL] AS changed_columns, n.version_id,
                 o.status AS old_status, n.status AS new_status,
                 o.ticket_price AS old_price, n.ticket_price AS new_price
          FROM current_ticket n LEFT JOIN at_mark o ON n.ticket_id = o.ticket_id)
    WHERE change_type = 'insert' OR len(changed_columns) > 0""",
    f"""
    at_mark AS (
        FROM ticket WHERE fecha_actualizacion IS NULL OR fecha_actualizacion <= {mark("sql")}
        QUALIFY row_number() OVER (
            PARTITION BY ticket_id ORDER BY fecha_actualizacion DESC NULLS LAST, version_id DESC) = 1)""",
)

TICKET_EXCHANGE_CHAINS = query(
    """
    SELECT ticket_id, original_ticket_id, exchanges, (ticket_price - first_price)::DECIMAL(11, 2) AS price_change
    FROM current_ticket LEFT JOIN descendant USING (ticket_id)""",
    """
    descendant AS (
        SELECT ticket_id, ticket_id AS original_ticket_id, 0 AS exchanges, ticket_price AS first_price
        FROM current_ticket t ANTI JOIN current_ticket p ON t.replaces_ticket_id = p.ticket_id
        UNION ALL
        SELECT t.ticket_id, original_ticket_id, exchanges + 1, first_price
        FROM descendant d JOIN current_ticket t ON t.replaces_ticket_id = d.ticket_id)""",
)

PASSENGER_MASTER_MERGE = query(
    """
    SELECT passenger_id,
           first(name ORDER BY source, seen DESC NULLS LAST, name DESC) FILTER (name IS NOT NULL) AS name,
           min(source) FILTER (name IS NOT NULL) AS name_source, min(seen) AS first_seen, max(seen) AS last_seen,
           bool_or(source = 'csv') AS in_checkins, bool_or(source = 'sql') AS in_tickets
    FROM sighting WHERE passenger_id IS NOT NULL GROUP BY passenger_id""",
    """
    sighting AS (
        SELECT passenger_id, name, created_at AS seen, 'csv' AS source FROM checkin
        UNION ALL SELECT passenger_id::VARCHAR, name, fecha_actualizacion, 'sql' FROM ticket)""",
)

PASSENGER_KEY_REPAIR = r"""
WITH written AS (
    SELECT passenger_id, regexp_replace(trim(passenger_id, ' '), '\.0$', '') AS bare, count(*) AS checkin_rows
    FROM checkins WHERE passenger_id IS NOT NULL GROUP BY ALL),
repaired AS (
    SELECT *, CASE WHEN regexp_full_match(bare, '[0-9]+') THEN coalesce(nullif(ltrim(bare, '0'), ''), '0') END
           AS repaired_id
    FROM written)
SELECT passenger_id, repaired_id, checkin_rows,
       (SELECT count(*) FROM tickets t WHERE t.passenger_id::VARCHAR = repaired_id) AS ticket_rows
FROM repaired WHERE repaired_id IS DISTINCT FROM passenger_id"""

# DuckDB measures edit distance in bytes, so each pair of names is first mapped to single-byte characters.
CHECKIN_TICKET_FUZZY_MATCH = """
WITH named AS (
    SELECT *, coalesce(array_to_string(list_sort(
               [w FOR w IN regexp_split_to_array(upper(replace(nfc_normalize(name), 'ß', 'SS')), '[ ,]') IF w <> '']),
               ' '), '') AS spelling
    FROM (SELECT flight_id, name, NULL AS passenger_id FROM checkins WHERE passenger_id IS NULL
          UNION SELECT flight_id, name, passenger_id FROM tickets WHERE passenger_id IS NOT NULL)
    WHERE flight_id IS NOT NULL AND name IS NOT NULL),
compared AS (
    SELECT c.flight_id, c.name, t.passenger_id, c.spelling AS a, t.spelling AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS letters,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes
    FROM named c JOIN named t ON c.flight_id = t.flight_id AND c.passenger_id IS NULL AND t.passenger_id IS NOT NULL),
closest AS (
    FROM (SELECT *, levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS distance
          FROM compared)
    WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY flight_id, name))
SELECT flight_id, name,
       CASE WHEN count(DISTINCT m.passenger_id) = 1 THEN min(m.passenger_id) END AS matched_passenger_id,
       min(distance) AS distance, count(DISTINCT m.passenger_id) AS candidates
FROM named n LEFT JOIN closest m USING (flight_id, name) WHERE n.passenger_id IS NULL GROUP BY flight_id, name"""

PASSENGER_IDENTITY_CLUSTERS = """
WITH RECURSIVE held AS (
    SELECT DISTINCT passenger_id, document_no FROM checkins WHERE passenger_id NOT IN ('N/A', '9999999999')),
reach AS (
    SELECT DISTINCT passenger_id, passenger_id AS other FROM held
    UNION
    SELECT r.passenger_id, b.passenger_id
    FROM reach r JOIN held a ON a.passenger_id = r.other JOIN held b ON a.document_no = b.document_no)
SELECT r.passenger_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size,
       count(DISTINCT document_no) AS documents
FROM reach r JOIN held h ON h.passenger_id = r.other GROUP BY r.passenger_id"""

_CODE = f"translate(trim({{}}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
USUAL_ROUTES = f"""
    routed AS (
        SELECT *, {_CODE.format("origin")} AS starts, {_CODE.format("destination")} AS ends
        FROM checkins WHERE origin IS NOT NULL AND destination IS NOT NULL),
    usual AS (
        SELECT flight_id, starts AS usual_origin, ends AS usual_destination FROM routed GROUP BY flight_id, starts, ends
        QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY count(*) DESC, starts DESC, ends DESC) = 1)"""

FLIGHT_ROUTE_REPAIR = query(
    """
    SELECT flight_id, origin, destination, usual_origin, usual_destination,
           CASE WHEN starts = usual_origin AND ends = usual_destination THEN 'spelling'
                WHEN ends = usual_origin AND starts = usual_destination THEN 'swapped' ELSE 'other' END AS fault,
           count(*) AS checkin_rows
    FROM routed JOIN usual USING (flight_id)
    WHERE origin <> usual_origin OR destination <> usual_destination GROUP BY ALL""",
    USUAL_ROUTES,
)
