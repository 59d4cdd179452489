"""Streaming jobs that maintain one row per flight. Each writes to a ``StreamSink`` and returns its table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import null_safe_join_condition
from lakeloom.operators.aggregates import max_row_per_key
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.schemas import TIMESTAMP, LONG, PRICE, PRICE_TOTAL, STRING, make_schema
from lakeloom.silver.flights import WEATHER_ORDER
from lakeloom.silver.passengers import CONFORMED_WEATHER_SCHEMA
from lakeloom.silver.tickets import get_newer_versions, is_active
from lakeloom.streaming.running import OUTPUT_TABLE, StreamSink

_SALES_SCHEMA = make_schema(
    ticket_id=LONG,
    fecha_actualizacion=TIMESTAMP,
    version_id=LONG,
    flight_id=STRING,
    ticket_price=PRICE,
    status=STRING,
)
_TOTALS_SCHEMA = make_schema(flight_id=STRING, tickets=LONG, revenue=PRICE_TOTAL)


def keep_latest_weather(weather: DataFrame, sink: StreamSink) -> DataFrame:
    """Maintain each flight's latest weather and update count. Stale updates only increment the count."""
    updates_df = filter_valid_timestamps(
        weather.select(*CONFORMED_WEATHER_SCHEMA.names).where(F.isnotnull("flight_id")),
        "updated_at",
    )
    latest_df = max_row_per_key(
        updates_df, ["flight_id"], WEATHER_ORDER, updates=F.count("*")
    )
    return sink.store_changes(latest_df, ["flight_id"])


def _totals_delta(version: Column, sign: int) -> Column:
    """Return a ticket version's signed contribution to its flight's ticket count and revenue."""
    ticket_delta = F.when(
        version.isNotNull() & is_active(version["status"]), sign
    ).otherwise(0)
    revenue_delta = F.zeroifnull(version["ticket_price"]) * ticket_delta
    return F.struct(
        version["flight_id"].alias("flight_id"),
        ticket_delta.alias("tickets"),
        revenue_delta.alias("revenue"),
    )


def _compute_updated_totals(
    totals_df: DataFrame, newer_versions_df: DataFrame
) -> DataFrame:
    """Return the affected flights' totals after adding new ticket versions and retracting superseded ones."""
    deltas = F.array(
        _totals_delta(F.struct(*_SALES_SCHEMA.names), 1),
        _totals_delta(F.col("replaced"), -1),
    )
    changes_df = (
        newer_versions_df.select(F.inline(deltas))
        .where(F.col("tickets") != 0)
        .groupBy("flight_id")
        .agg(F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
    )
    joined_df = changes_df.alias("change").join(
        totals_df.alias("total"),
        null_safe_join_condition("change", "total", ["flight_id"]),
        "left",
    )
    total_cols = [
        (F.col(f"change.{name}") + F.zeroifnull(f"total.{name}")).alias(name)
        for name in ("tickets", "revenue")
    ]
    return joined_df.select("change.flight_id", *total_cols)


def keep_flight_revenue(tickets: DataFrame, sink: StreamSink) -> DataFrame:
    """Maintain each flight's active ticket count and revenue, applying retractions for updates and cancellations.

    Only the tickets and flights affected by a micro-batch are written. Both tables are read at their
    version before the batch, so a batch replayed after a restart computes the same changes.
    """
    sales_table = sink.table(
        tickets.sparkSession, "tickets", _SALES_SCHEMA, ["ticket_id"]
    )
    totals_table = sink.table(
        tickets.sparkSession, OUTPUT_TABLE, _TOTALS_SCHEMA, ["flight_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        newer_versions_df = get_newer_versions(
            sales_table.read(before=batch_id, near=batch_df), batch_df
        ).persist()
        try:
            sales_table.upsert(newer_versions_df, batch_id)
            totals_table.upsert(
                _compute_updated_totals(
                    totals_table.read(before=batch_id), newer_versions_df
                ),
                batch_id,
            )
        finally:
            newer_versions_df.unpersist()

    sink.for_each_batch(tickets.select(*_SALES_SCHEMA.names), process_batch)
    return totals_table.read().where(F.col("tickets") > 0)
