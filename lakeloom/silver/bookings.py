"""Joins without fan-out, returning one row per booking or per check-in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null
from lakeloom.operators.aggregates import max_row_per_key
from lakeloom.operators.as_of import as_of_join
from lakeloom.operators.joins import lookup
from lakeloom.schemas import (
    BOOKING_KEYS,
    DOUBLE,
    TIMESTAMP,
    LONG,
    ROUTE_KEYS,
    STRING,
    make_schema,
)
from lakeloom.silver.flights import latest_weather
from lakeloom.silver.passengers import conform_checkins, conform_weather
from lakeloom.silver.tickets import (
    TRACKED_COLUMNS,
    VERSION_ORDER,
    get_current_versions,
    with_string_passenger_id,
)

BOOKINGS_SCHEMA = make_schema(
    passenger_id=STRING,
    flight_id=STRING,
    name=STRING,
    origin=STRING,
    destination=STRING,
    ticket_id=LONG,
    ticket_price=DOUBLE,
    status=STRING,
    created_at=TIMESTAMP,
    weather_conditions=STRING,
    updated_at=TIMESTAMP,
)


def build_bookings(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row per passenger and flight with the latest check-in, current ticket and latest weather.

    Each side is deduplicated on its join key first to avoid fan-out.
    """
    has_booking_keys = all_not_null(BOOKING_KEYS)
    latest_checkins = max_row_per_key(
        conform_checkins(checkins).where(has_booking_keys),
        BOOKING_KEYS,
        ["created_at", "name", *ROUTE_KEYS],
    )
    current_tickets = max_row_per_key(
        with_string_passenger_id(get_current_versions(tickets, *TRACKED_COLUMNS)).where(
            has_booking_keys
        ),
        BOOKING_KEYS,
        VERSION_ORDER,
    )
    merged = latest_checkins.join(
        current_tickets.withColumnRenamed("name", "ticket_name"),
        list(BOOKING_KEYS),
        "full",
    ).withColumns(
        {
            "name": F.coalesce("name", "ticket_name"),
            "created_at": F.coalesce("created_at", "fecha_actualizacion"),
            "ticket_price": F.col("ticket_price").cast("double"),
        }
    )
    flight_ids = checkins.select("flight_id").union(tickets.select("flight_id"))
    return lookup(
        merged, latest_weather(weather), ["flight_id"], like=flight_ids
    ).select(*BOOKINGS_SCHEMA.names)


def _select_checkin_times(checkins: DataFrame) -> DataFrame:
    return conform_checkins(checkins).select(*BOOKING_KEYS, "created_at")


def weather_at_checkin(checkins: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each check-in to its flight's latest weather update as of the check-in time."""
    return as_of_join(
        _select_checkin_times(checkins),
        conform_weather(weather),
        ["flight_id"],
        row_time="created_at",
        update_time="updated_at",
        tie_break=["weather_conditions"],
    )


def fare_at_checkin(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    """Join each check-in to the latest ticket version for its passenger and flight as of the check-in time."""
    versions = with_string_passenger_id(tickets).select(
        *BOOKING_KEYS, "ticket_id", *VERSION_ORDER, "ticket_price", "status"
    )
    matched = as_of_join(
        _select_checkin_times(checkins),
        versions,
        BOOKING_KEYS,
        row_time="created_at",
        update_time="fecha_actualizacion",
        tie_break=["version_id"],
    )
    return matched.drop("fecha_actualizacion")
