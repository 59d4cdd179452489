"""Aggregates of the passenger table, computed directly from the sources to avoid join fan-out.

Silver has check-ins x ticket rows x weather updates for each passenger. Both summaries match the
result of aggregating silver, but pre-aggregate each source and multiply counts instead of expanding rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null, union_all, with_column_computed_once
from lakeloom.functions.times import utc_day
from lakeloom.gold.publishing import with_day
from lakeloom.gold.tables import DAY
from lakeloom.operators.joins import lookup, reconcile
from lakeloom.schemas import BOOKING_KEYS, ROUTE_KEYS
from lakeloom.silver.flights import compute_mean_delays
from lakeloom.silver.passengers import (
    conform_checkins,
    conform_tickets,
    conform_weather,
)
from lakeloom.storage.scratch import materialize

# Bitmask of a check-in's null fields; 0 means both flight and day are present.
_NO_FLIGHT, _NO_DAY, _NEITHER = 1, 2, 3


def flight_stats(
    checkins: DataFrame, tickets: DataFrame, delays: DataFrame, processed_at: datetime
) -> DataFrame:
    """Compute the route, mean delay and distinct passenger count for each flight in the merged data.

    A ticket's flight appears in the merged data only if its passenger has no check-in, or has one
    with a null ``flight_id``. In the latter case, that check-in supplies the route.
    """
    checkins = conform_checkins(checkins).select(
        *BOOKING_KEYS,
        F.when(all_not_null(ROUTE_KEYS), F.struct(*ROUTE_KEYS)).alias("route")
    )
    has_flight = F.col("flight_id").isNotNull()
    passengers = (
        checkins.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.bool_and(has_flight).alias("hides_tickets"),
            F.max(F.when(~has_flight, F.col("route"))).alias("route"),
        )
    )
    enriched_tickets = lookup(
        conform_tickets(tickets).select(*BOOKING_KEYS).where(has_flight),
        passengers,
        ["passenger_id"],
    )
    eligible_tickets = enriched_tickets.where(
        ~F.col("hides_tickets").eqNullSafe(True)
    ).drop("hides_tickets")
    flights = (
        union_all([checkins.where(has_flight), eligible_tickets])
        .groupBy("flight_id")
        .agg(
            F.max("route").alias("route"),
            F.count_distinct("passenger_id").alias("num_passengers"),
        )
    )
    return flights.join(compute_mean_delays(delays), "flight_id", "left").select(
        "flight_id",
        "route.*",
        F.col("delay").alias("average_delay_minutes"),
        "num_passengers",
        F.lit(processed_at).alias("processed_at"),
    )


def _count_merged_rows(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return merged row counts as ``(passenger_id, flight_id, fecha, rows, priced)``. Keys may repeat.

    A ticket fills in only a check-in's null fields: the flight, the day, both or neither. Each
    passenger's tickets are therefore aggregated once per distinct null mask (``gap``) in their check-ins.
    An unmatched ticket is treated as if it matched a check-in with both fields null.
    """
    null_mask = F.col("gap")
    checkins = with_column_computed_once(
        conform_checkins(checkins), DAY, utc_day("created_at")
    ).select(*BOOKING_KEYS, DAY)
    null_mask_expr = (
        F.isnull("flight_id").cast("int") * _NO_FLIGHT
        + F.isnull(DAY).cast("int") * _NO_DAY
    )
    checkins = checkins.withColumn("gap", null_mask_expr)
    incomplete_checkins = materialize(
        checkins.where(null_mask > 0).groupBy(*checkins.columns).count(), "incomplete"
    )

    passenger_null_masks = checkins.groupBy("passenger_id").agg(
        F.array_compact(
            F.array(
                *[
                    F.max(F.when(null_mask == mask, mask))
                    for mask in range(_NEITHER + 1)
                ]
            )
        ).alias("gaps")
    )
    tickets = with_day(conform_tickets(tickets)).select(
        *BOOKING_KEYS, DAY, F.isnotnull("ticket_price").alias("priced")
    )
    tickets = materialize(
        lookup(tickets, passenger_null_masks, ["passenger_id"])
        .withColumn("gap", F.explode_outer("gaps"))
        .fillna({"gap": _NEITHER})
        .groupBy(
            "passenger_id",
            null_mask,
            F.when(null_mask.isin(_NO_FLIGHT, _NEITHER), F.col("flight_id")).alias(
                "flight_id"
            ),
            F.when(null_mask.isin(_NO_DAY, _NEITHER), F.col(DAY)).alias(DAY),
        )
        .agg(F.count("*").alias("ticket_rows"), F.bool_or("priced").alias("priced")),
        "tickets",
    )
    merged = reconcile(
        union_all([checkins.where(null_mask == 0), incomplete_checkins]),
        tickets,
        ["passenger_id", "gap"],
    )
    row_count = F.coalesce("count", F.lit(1)) * F.coalesce("ticket_rows", F.lit(1))
    return merged.select(*BOOKING_KEYS, DAY, row_count.alias("rows"), "priced")


def daily_summary(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count the rows and the distinct passengers, flights and bookings per day in ``passenger_summary``."""
    weather_counts = (
        conform_weather(weather)
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("updates"),
            (F.count("weather_conditions") > 0).alias("has_weather"),
        )
    )
    bookings = materialize(
        _count_merged_rows(checkins, tickets)
        .groupBy(DAY, *BOOKING_KEYS)
        .agg(F.sum("rows").alias("rows"), F.bool_or("priced").alias("priced")),
        "bookings",
    )
    is_booking = all_not_null(BOOKING_KEYS)
    flights = (
        bookings.groupBy(DAY, "flight_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.count_if(is_booking).alias("bookings"),
            F.count_if(is_booking & F.col("priced")).alias("priced"),
        )
        .join(weather_counts, "flight_id", "left")
    )
    return (
        union_all([flights, bookings.select(DAY, "passenger_id").distinct()])
        .groupBy(DAY)
        .agg(
            F.sum(F.col("rows") * F.coalesce("updates", F.lit(1))).alias("row_count"),
            F.count("passenger_id").alias("passengers"),
            F.count("flight_id").alias("flights"),
            F.sum("bookings").alias("bookings"),
            F.sum("priced").alias("priced_bookings"),
            F.sum(F.when(F.col("has_weather"), F.col("bookings")).otherwise(0)).alias(
                "weather_bookings"
            ),
        )
    )
