"""Checks for active tickets that distort revenue: price outliers and duplicate sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null
from lakeloom.operators.aggregates import summarise_values
from lakeloom.operators.joins import lookup
from lakeloom.schemas import BOOKING_KEYS
from lakeloom.silver.tickets import get_current_versions, is_active, get_active_tickets
from lakeloom.storage.scratch import materialize


def price_outliers(tickets: DataFrame, factor: int = 10) -> DataFrame:
    """Return active tickets whose price is ``not_positive``, ``too_high`` or ``too_low``.

    A price is too high above ``usual_price * factor`` and too low below ``usual_price / factor``, where
    ``usual_price`` is the exact median of the positive prices in its fare class. Tickets without a
    fare class have a null ``usual_price``.
    """
    price = F.col("ticket_price")
    median_price = F.col("usual_price")
    columns = ("ticket_id", "fare_class", "ticket_price")
    prices = materialize(
        get_active_tickets(tickets, *columns).where(price.isNotNull()).select(*columns),
        "prices",
    )
    price_stats = summarise_values(
        prices.where(price > 0), ["fare_class"], "ticket_price"
    )
    class_medians = materialize(
        price_stats.select("fare_class", F.col("median").alias("usual_price")),
        "medians",
    )
    verdict = (
        F.when(price <= 0, "not_positive")
        .when(price > median_price * factor, "too_high")
        .when(price * factor < median_price, "too_low")
    )
    classified = lookup(prices, class_medians, ["fare_class"]).select(
        *columns, median_price, verdict.alias("verdict")
    )
    return classified.where(F.isnotnull("verdict"))


def double_sales(tickets: DataFrame) -> DataFrame:
    """Return active tickets that should have been cancelled, with the replacement ID in ``superseded_by``.

    The ``reason`` is ``exchanged`` if another ticket replaces it. Otherwise it is ``same_booking``:
    the passenger has an active ticket with a higher ID for the same flight. If several tickets
    qualify, the highest ID is reported.
    """
    ticket_id = F.col("ticket_id")
    replaced_id = F.col("replaces_ticket_id")
    columns = (
        "ticket_id",
        *BOOKING_KEYS,
        "ticket_price",
        "status",
        "replaces_ticket_id",
    )
    current_tickets = materialize(
        get_current_versions(tickets, *columns).select(*columns), "tickets"
    )
    active_tickets = current_tickets.where(is_active(F.col("status")))

    replacements = (
        current_tickets.where(replaced_id != ticket_id)
        .groupBy(replaced_id.alias("ticket_id"))
        .agg(F.max(ticket_id).alias("heir"))
    )
    bookings = active_tickets.where(all_not_null(BOOKING_KEYS)).groupBy(*BOOKING_KEYS)
    duplicates = materialize(
        bookings.agg(F.max(ticket_id).alias("twin"), F.count("*").alias("n")).where(
            "n > 1"
        ),
        "twins",
    )
    reason = F.when(F.isnotnull("heir"), "exchanged").when(
        F.col("twin") > ticket_id, "same_booking"
    )
    return (
        lookup(active_tickets, duplicates, BOOKING_KEYS)
        .join(replacements, "ticket_id", "left")
        .where(reason.isNotNull())
        .withColumns({"reason": reason, "superseded_by": F.coalesce("heir", "twin")})
        .select("ticket_id", *BOOKING_KEYS, "ticket_price", "reason", "superseded_by")
    )
