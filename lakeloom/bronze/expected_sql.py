"""DuckDB reference SQL for the expected results of the bronze queries."""

from lakeloom.schemas import CHECKIN_HEADER, OPTIONAL_CHECKIN_COLUMNS
from lakeloom.sources.expected_sql import (
    RESPONSE_CTES,
    EPOCH,
    FILE_CTES,
    parse_timestamp_sql,
    mark,
    query,
)

SOURCE_READINESS = query(
    " UNION ALL ".join(
        f"""SELECT '{source}' AS source, true AS readable, {mark(source)} AS mark,
                   count(*) FILTER ({cursor} > {mark(source)}) AS pending_rows, max({cursor}) AS newest FROM {table}"""
        for source, table, cursor in [
            ("csv", "checkin", "created_at"),
            ("sql", "ticket", "fecha_actualizacion"),
            ("api", "answer_record", "updated_at"),
        ]
    ),
    RESPONSE_CTES,
)

BRONZE_RESTART_AFTER_STOP = query(
    "SELECT *, max(fecha_actualizacion) OVER (PARTITION BY load_no) AS load_mark FROM after_3",
    f"""
    after_1 AS (SELECT *, 1 AS load_no FROM ticket WHERE delivered_at < '2024-02-01' AND fecha_actualizacion > {EPOCH}),
    after_2 AS (
        FROM after_1 UNION ALL SELECT *, 2 FROM ticket WHERE delivered_at < '2024-03-01'
        AND fecha_actualizacion > (SELECT coalesce(max(fecha_actualizacion), {EPOCH}) FROM after_1)),
    after_3 AS (
        FROM after_2 UNION ALL SELECT *, 3 FROM ticket
        WHERE fecha_actualizacion > (SELECT coalesce(max(fecha_actualizacion), {EPOCH}) FROM after_2))""",
)

BRONZE_BACKFILL_LATE_TICKETS = query(
    "FROM after_3",
    "after_0 AS (SELECT *, 0 AS load_no, false AS recovered FROM ticket WHERE false)",
    *[
        f"""
        after_{load_no} AS (
            FROM after_{load_no - 1} UNION ALL
            SELECT DISTINCT ticket.*, {load_no}, fecha_actualizacion <= mark
            FROM ticket, (SELECT greatest(max(fecha_actualizacion), {EPOCH}) AS mark FROM after_{load_no - 1})
            WHERE delivered_at < '{cutoff}' AND fecha_actualizacion > mark - INTERVAL 72 HOUR
              AND version_id NOT IN (SELECT version_id FROM after_{load_no - 1}))"""
        for load_no, cutoff in [(1, "2024-02-01"), (2, "2024-03-01"), (3, "infinity")]
    ],
)

BRONZE_REWIND_AND_RELOAD = query(
    f"""
SELECT passenger_id, name, flight_id, origin, destination, created_at, delivered_at,
       CASE WHEN created_at <= '2024-02-27' THEN 1 ELSE 2 END AS load_no
FROM checkin WHERE created_at > '2024-02-27' OR (created_at > {EPOCH} AND delivered_at < '2024-03-01')"""
)

BRONZE_COMPACT_CHECKINS = """
SELECT * EXCLUDE (delivered_at), timezone('UTC', min(delivered_at)) AS first_delivered_at,
       timezone('UTC', max(delivered_at)) AS last_delivered_at, count(*) AS copies
FROM checkins GROUP BY ALL"""

CHECKIN_QUARANTINE = f"""
SELECT * EXCLUDE (made) FROM (
    SELECT *, CASE WHEN coalesce(trim(created_at, ' '), '') = '' THEN 'missing_time'
                   WHEN made IS NULL THEN 'unreadable_time'
                   WHEN made <= {EPOCH} THEN 'not_after_epoch'
                   WHEN made > delivered_at THEN 'future_time' END AS reason
    FROM (SELECT * REPLACE (timezone('UTC', delivered_at) AS delivered_at), {parse_timestamp_sql("created_at")} AS made
          FROM checkins))
WHERE reason IS NOT NULL"""

_BY_HEADER = ", ".join(
    f"nullif(line[list_position(header, '{name}')], '') AS {name}"
    for name in CHECKIN_HEADER + OPTIONAL_CHECKIN_COLUMNS
)
BRONZE_LOAD_MIXED_HEADERS = query(
    f"FROM (SELECT * REPLACE ({parse_timestamp_sql('created_at')} AS created_at) FROM record) WHERE created_at > {EPOCH}",
    FILE_CTES,
    f"""record AS (
        SELECT file_name, {_BY_HEADER}
        FROM (SELECT file_name, lines[1] AS header, unnest(lines[2:]) AS line FROM file_fields))""",
)

BRONZE_TICKET_DELETIONS = query(
    """
SELECT *, ticket_id NOT IN (SELECT ticket_id FROM tickets_snapshot) AS ticket_gone,
       version_id IN (SELECT version_id FROM current_ticket) AS was_current
FROM (SELECT *, count(*) AS bronze_rows FROM ticket ANTI JOIN tickets_snapshot USING (version_id) GROUP BY ALL)"""
)

CSV_DROP_EXPECTED_FILES = """
SELECT file_name, content IS NOT NULL AS present, strlen(content) AS size_bytes
FROM (SELECT file_name FROM checkin_files UNION SELECT 'passengers.csv')
LEFT JOIN (FROM checkin_files WHERE timezone('UTC', delivered_at) <= '2024-02-15 00:05:00') USING (file_name)"""
