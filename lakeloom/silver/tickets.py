"""Derive current state, SCD Type 2 history and net changes from ticket versions that arrive out of order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.frames import union_all
from lakeloom.operators.aggregates import max_row_per_key
from lakeloom.operators.conform import conform_to_schema
from lakeloom.operators.joins import lookup
from lakeloom.operators.timeline import Timeline
from lakeloom.schemas import BOOLEAN, TIMESTAMP, LONG, PRICE, STRING, make_schema
from lakeloom.storage.versioned_table import VersionedTable

# Versions are ordered by update time (nulls first), with the version id as the tiebreaker.
VERSION_ORDER = ("fecha_actualizacion", "version_id")

# A version only counts as a change if at least one of these columns differs.
TRACKED_COLUMNS = ("passenger_id", "name", "flight_id", "ticket_price", "status")

HISTORY_KEYS = ("ticket_id", "valid_from")
_VERSION_SCHEMA = make_schema(
    ticket_id=LONG,
    valid_from=TIMESTAMP,
    version_id=LONG,
    passenger_id=LONG,
    name=STRING,
    flight_id=STRING,
    ticket_price=PRICE,
    status=STRING,
)
HISTORY_SCHEMA = StructType(
    [*_VERSION_SCHEMA, *make_schema(valid_to=TIMESTAMP, opens_interval=BOOLEAN)]
)


def is_active(status: Column) -> Column:
    """Return true unless the ticket is explicitly cancelled. A null status counts as active."""
    return ~status.eqNullSafe("cancelled")


def first_sale_time() -> Column:
    """Return an aggregate expression for a ticket's first sale time: the earliest update among its versions."""
    return F.min("fecha_actualizacion")


def with_string_passenger_id(tickets: DataFrame) -> DataFrame:
    """Cast ``passenger_id`` to string to match the join key type in check-ins."""
    return tickets.withColumn("passenger_id", F.col("passenger_id").cast("string"))


def get_current_versions(
    tickets: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return each ticket's latest version with ``columns`` (default: all), plus ``aggregates`` over its versions."""
    selected_columns = (
        dict.fromkeys(("ticket_id", *VERSION_ORDER, *columns))
        if columns
        else tickets.columns
    )
    return max_row_per_key(
        tickets.select(*selected_columns), ["ticket_id"], VERSION_ORDER, **aggregates
    )


def get_active_tickets(
    tickets: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return the result of ``get_current_versions``, excluding cancelled tickets."""
    return get_current_versions(tickets, "status", *columns, **aggregates).where(
        is_active(F.col("status"))
    )


def get_newer_versions(stored_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each ticket's latest version if it is new or supersedes the stored row, which is added as ``replaced``."""
    existing_df = stored_df.select(
        "ticket_id", F.struct(*stored_df.columns).alias("replaced")
    )
    candidates_df = get_current_versions(versions.select(*stored_df.columns)).join(
        existing_df, "ticket_id", "left"
    )
    stored_sort_key = F.struct(
        *[F.col("replaced")[name].alias(name) for name in VERSION_ORDER]
    )
    return candidates_df.where(
        F.col("replaced").isNull() | (F.struct(*VERSION_ORDER) > stored_sort_key)
    )


def upsert_current(current_table: VersionedTable, versions: DataFrame) -> None:
    """Upsert a batch into the current tickets table. An older version never overwrites a newer one."""
    versions = conform_to_schema(versions, current_table.schema)
    current_table.upsert(
        get_newer_versions(current_table.read(near=versions), versions)
    )


def merge_history(history_table: VersionedTable, versions: DataFrame) -> None:
    """Merge a batch into the history table, recomputing only affected tickets and writing only changed rows.

    No-op versions are stored too, although they do not open an interval: a late-arriving version
    that sorts before one of them can turn it into a real change.
    """
    valid_from = F.col("valid_from")
    state = F.struct(*TRACKED_COLUMNS)
    interval = F.struct("valid_to", "opens_interval")
    batch_df = conform_to_schema(
        versions, _VERSION_SCHEMA, {"valid_from": "fecha_actualizacion"}
    ).where(valid_from.isNotNull())
    batch_keys = batch_df.select("ticket_id")
    stored_df = history_table.read(near=batch_keys).select(
        *batch_df.columns, interval.alias("as_stored")
    )
    df = union_all(
        [lookup(stored_df, batch_keys.distinct(), ["ticket_id"], "left_semi"), batch_df]
    )

    # Deduplicate per ticket and timestamp: keep the highest version id, preferring the stored row on a tie.
    df = df.withColumn(
        "precedence", F.struct(F.bitwise_not("version_id"), F.isnull("as_stored"))
    )
    is_first_at_timestamp = ~valid_from.eqNullSafe(F.col("previous_time"))
    opens_interval = is_first_at_timestamp & ~state.eqNullSafe(F.col("previous_state"))
    timeline = (
        Timeline.of(
            df,
            ["ticket_id"],
            ["valid_from", "precedence"],
            like=batch_keys.union(stored_df.select("ticket_id")),
        )
        .with_previous("previous_time", valid_from)
        .with_previous("previous_state", F.when(is_first_at_timestamp, state))
        .with_next("valid_to", F.when(opens_interval, valid_from))
    )
    recomputed_df = (
        timeline.rows()
        .where(is_first_at_timestamp)
        .withColumn("opens_interval", opens_interval)
    )
    history_table.upsert(recomputed_df.where(~interval.eqNullSafe(F.col("as_stored"))))


def get_validity_intervals(history_df: DataFrame) -> DataFrame:
    """Return the history as contiguous intervals. ``valid_to`` is exclusive, and null for the current interval."""
    is_current = F.col("valid_to").isNull().alias("is_current")
    return history_df.where("opens_interval").select(
        *HISTORY_KEYS, "valid_to", is_current, *TRACKED_COLUMNS
    )


def compute_net_changes(tickets: DataFrame, watermark: datetime) -> DataFrame:
    """Return the tickets inserted or updated relative to their state at ``watermark``.

    The old and new states are computed in a single aggregation. A reverted change produces no row.
    """
    state = F.struct(*VERSION_ORDER, *TRACKED_COLUMNS)
    old = F.col("old")
    new = F.col("new")
    existed_at_watermark = F.coalesce(
        F.col("fecha_actualizacion") <= F.lit(watermark), F.lit(True)
    )
    changed_columns = [
        F.when(old.isNotNull() & ~old[name].eqNullSafe(new[name]), name)
        for name in TRACKED_COLUMNS
    ]
    return (
        tickets.groupBy("ticket_id")
        .agg(
            F.max(F.when(existed_at_watermark, state)).alias("old"),
            F.max(state).alias("new"),
        )
        .where(old.isNull() | F.coalesce(*changed_columns).isNotNull())
        .select(
            "ticket_id",
            F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
            new["version_id"].alias("version_id"),
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
            old["ticket_price"].alias("old_price"),
            new["ticket_price"].alias("new_price"),
        )
    )
