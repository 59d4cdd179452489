"""Derive per-flight attributes from repeated and sometimes conflicting source records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null
from lakeloom.functions.text import normalise_airport_code
from lakeloom.operators.aggregates import max_row_per_key
from lakeloom.operators.joins import lookup
from lakeloom.schemas import ROUTE_KEYS
from lakeloom.silver.passengers import conform_weather
from lakeloom.storage.scratch import materialize

# Timestamp ties are broken by the greatest ``weather_conditions`` value.
WEATHER_ORDER = ("updated_at", "weather_conditions")


def latest_weather(weather: DataFrame) -> DataFrame:
    """Return the latest weather update per flight, ranking missing or unparseable timestamps lowest."""
    updates = conform_weather(weather).where(F.col("flight_id").isNotNull())
    return max_row_per_key(updates, ["flight_id"], WEATHER_ORDER)


def get_flight_routes(checkins: DataFrame) -> DataFrame:
    """Return each flight's greatest (origin, destination) pair among check-ins where both are non-null."""
    columns = ["flight_id", *ROUTE_KEYS]
    return max_row_per_key(
        checkins.select(*columns).where(all_not_null(columns)).distinct(),
        ["flight_id"],
        ROUTE_KEYS,
    )


def _count_raw_routes(checkins: DataFrame) -> DataFrame:
    """Count ``checkin_rows`` per flight and raw route, adding the trimmed, upper-case codes as ``meant``."""
    group_keys = ["flight_id", *ROUTE_KEYS]
    raw_route_counts = (
        checkins.where(all_not_null(group_keys))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("checkin_rows"))
    )
    return raw_route_counts.withColumn(
        "meant",
        F.array(*[normalise_airport_code(F.col(column)) for column in ROUTE_KEYS]),
    )


def _select_most_common_route(raw_route_counts: DataFrame) -> DataFrame:
    route_counts = raw_route_counts.groupBy(
        "flight_id", F.col("meant").alias("usual")
    ).agg(F.sum("checkin_rows").alias("votes"))
    return max_row_per_key(route_counts, ["flight_id"], ["votes", "usual"])


def get_most_common_routes(checkins: DataFrame) -> DataFrame:
    """Return each flight's most common normalised route, breaking ties by the route that sorts last."""
    route_columns = [
        F.col("usual")[i].alias(column) for i, column in enumerate(ROUTE_KEYS)
    ]
    return _select_most_common_route(_count_raw_routes(checkins)).select(
        "flight_id", *route_columns
    )


def route_repairs(checkins: DataFrame) -> DataFrame:
    """Return the raw routes that differ from their flight's route in ``get_most_common_routes``.

    Each row includes the most common route and a ``fault`` of ``spelling``, ``swapped`` or ``other``.
    """
    raw_route_counts = materialize(_count_raw_routes(checkins), "routes")
    normalised_route = F.col("meant")
    most_common_route = F.col("usual")
    mismatch_type = (
        F.when(normalised_route == most_common_route, "spelling")
        .when(F.reverse(normalised_route) == most_common_route, "swapped")
        .otherwise("other")
    )
    return (
        lookup(
            raw_route_counts,
            _select_most_common_route(raw_route_counts),
            ["flight_id"],
            "inner",
        )
        .where(F.array(*ROUTE_KEYS) != most_common_route)
        .withColumns(
            {
                "usual_origin": most_common_route[0],
                "usual_destination": most_common_route[1],
                "fault": mismatch_type,
            }
        )
        .select(
            "flight_id",
            *ROUTE_KEYS,
            "usual_origin",
            "usual_destination",
            "fault",
            "checkin_rows"
        )
    )


def compute_mean_delays(delays: DataFrame) -> DataFrame:
    """Return ``(flight_id, delay)`` with the mean delay in minutes for each flight that has a reported delay."""
    valid_delays = delays.where(all_not_null(["flight_id", "delay_minutes"]))
    return valid_delays.groupBy("flight_id").agg(F.avg("delay_minutes").alias("delay"))
