"""The silver passenger table: check-ins merged with tickets and enriched with flight weather."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.concurrency import run_concurrently
from lakeloom.frames import union_all
from lakeloom.operators.conform import conform_to_schema, with_timestamp
from lakeloom.operators.joins import enrich, lookup, reconcile
from lakeloom.operators.key_filter import narrow, semi_join
from lakeloom.schemas import BOOKING_KEYS, DOUBLE, TIMESTAMP, STRING, make_schema
from lakeloom.storage.scratch import materialize
from lakeloom.storage.versioned_table import VersionedTable

CONFORMED_CHECKINS_SCHEMA = make_schema(
    passenger_id=STRING,
    name=STRING,
    flight_id=STRING,
    origin=STRING,
    destination=STRING,
    created_at=TIMESTAMP,
)
CONFORMED_TICKETS_SCHEMA = make_schema(
    passenger_id=STRING,
    name=STRING,
    flight_id=STRING,
    ticket_price=DOUBLE,
    created_at=TIMESTAMP,
)
CONFORMED_WEATHER_SCHEMA = make_schema(
    flight_id=STRING, weather_conditions=STRING, updated_at=TIMESTAMP
)

MERGED_SCHEMA = make_schema(
    passenger_id=STRING,
    name=STRING,
    flight_id=STRING,
    origin=STRING,
    destination=STRING,
    ticket_price=DOUBLE,
    created_at=TIMESTAMP,
)
SILVER_SCHEMA = make_schema(
    flight_id=STRING,
    passenger_id=STRING,
    name=STRING,
    origin=STRING,
    destination=STRING,
    ticket_price=DOUBLE,
    created_at=TIMESTAMP,
    weather_conditions=STRING,
    updated_at=TIMESTAMP,
)

# The smallest group of silver rows that can be rebuilt independently is one passenger or, since null
# join keys never match, one flight's rows with a null passenger id.
SILVER_GROUP_KEYS = ("passenger_id", "if(passenger_id IS NULL, flight_id, NULL)")

Sources = tuple[DataFrame, DataFrame, DataFrame]


def conform_checkins(checkins: DataFrame) -> DataFrame:
    return conform_to_schema(checkins, CONFORMED_CHECKINS_SCHEMA)


def conform_tickets(tickets: DataFrame) -> DataFrame:
    """Conform tickets to ``CONFORMED_TICKETS_SCHEMA``, using the update timestamp as ``created_at``."""
    return conform_to_schema(
        tickets, CONFORMED_TICKETS_SCHEMA, {"created_at": "fecha_actualizacion"}
    )


def conform_weather(weather: DataFrame) -> DataFrame:
    return conform_to_schema(weather, CONFORMED_WEATHER_SCHEMA)


def merge_by_passenger(
    checkins: DataFrame,
    tickets: DataFrame,
    how: str = "full",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join conformed check-ins and tickets on ``passenger_id``, preferring check-in values for shared columns.

    ``flight_id`` is not part of the join key, so a price can be attached to another flight of the same
    passenger. These prices must not be summed as revenue.
    """
    return reconcile(checkins, tickets, ["passenger_id"], how, like).select(
        *MERGED_SCHEMA.names
    )


def _conform_sources(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame
) -> Sources:
    return (
        conform_checkins(checkins),
        conform_tickets(tickets),
        conform_weather(weather),
    )


def _union_booking_keys(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    return checkins.select(*BOOKING_KEYS).union(tickets.select(*BOOKING_KEYS))


def _join_sources(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame
) -> DataFrame:
    merged = merge_by_passenger(checkins, tickets)
    return enrich(
        merged, weather, ["flight_id"], like=_union_booking_keys(checkins, tickets)
    ).select(*SILVER_SCHEMA.names)


def build_silver(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame
) -> DataFrame:
    """Merge check-ins with tickets, then left join each row to every weather update for its flight.

    Nothing is deduplicated or trimmed, and no check-in or ticket is dropped.
    """
    return _join_sources(*_conform_sources(checkins, tickets, weather))


@dataclass(frozen=True)
class LazySilver:
    """A lazy view over bronze that builds silver rows only for a requested time range."""

    checkins: DataFrame
    tickets: DataFrame
    weather: DataFrame

    def where(self, predicate: Column) -> DataFrame:
        """Return ``build_silver(...).where(predicate)``, pushing a ``created_at`` predicate down below the joins.

        A joined row uses the check-in timestamp, falling back to the ticket's. A ticket is unmatched only if
        its passenger has no check-in at any time, which can be determined from the ids alone.
        """
        candidate_checkins = with_timestamp(self.checkins, "created_at").where(
            predicate | F.isnull("created_at")
        )
        checkins, tickets, weather = _conform_sources(
            candidate_checkins, self.tickets, self.weather
        )
        # Bitmap filters and hot key detection need only these keys, and would otherwise each re-parse every timestamp.
        checkin_keys = materialize(checkins.select(*BOOKING_KEYS), "booked")
        candidate_tickets = narrow(tickets, checkin_keys, ["passenger_id"])
        joined_checkins = merge_by_passenger(
            checkins, candidate_tickets, "left", like=checkin_keys
        ).where(predicate)

        filtered_tickets = tickets.where(predicate)
        checked_in_ids = narrow(
            conform_checkins(self.checkins).select("passenger_id"),
            filtered_tickets,
            ["passenger_id"],
        ).distinct()
        merged = union_all(
            [
                joined_checkins,
                lookup(filtered_tickets, checked_in_ids, ["passenger_id"], "left_anti"),
            ]
        )
        return enrich(
            merged,
            weather,
            ["flight_id"],
            like=_union_booking_keys(checkin_keys, filtered_tickets),
        ).select(*SILVER_SCHEMA.names)


def refresh_silver(silver: VersionedTable, bronze: Sources, increment: Sources) -> None:
    """Incrementally refresh the silver table by rebuilding only the affected groups.

    A passenger is affected by a new check-in or ticket row, or by new weather for one of their flights.
    Their rows are rebuilt from bronze and replaced, so the refresh is idempotent. Only those rows are
    written, and the existing silver data is not read.

    Args:
        bronze: all check-ins, tickets and weather, including the increment.
        increment: the rows from each source that may not be in the silver table yet.
    """
    checkins, tickets, weather = _conform_sources(*bronze)
    new_checkins, new_tickets, new_weather = _conform_sources(*increment)
    updated_flight_ids = new_weather.select("flight_id").dropna()
    keys_with_new_weather = semi_join(
        _union_booking_keys(checkins, tickets), updated_flight_ids, ["flight_id"]
    )
    changed_keys = _union_booking_keys(new_checkins, new_tickets).union(
        keys_with_new_weather
    )

    group_keys = ["passenger_id", "_flight"]

    def with_group_key(df: DataFrame) -> DataFrame:
        return df.withColumn("_flight", F.expr(SILVER_GROUP_KEYS[1]))

    affected_groups = materialize(
        with_group_key(changed_keys).select(*group_keys).distinct(), "touched"
    )
    affected_dfs = [
        semi_join(with_group_key(df), affected_groups, group_keys).drop("_flight")
        for df in (checkins, tickets)
    ]
    # Each join runs hot key detection first, which would otherwise rescan all of bronze for these rows.
    materialized_dfs = run_concurrently(
        silver.spark, [partial(materialize, df, "touched-rows") for df in affected_dfs]
    )
    silver.replace_groups(
        affected_groups.toDF(*BOOKING_KEYS), _join_sources(*materialized_dfs, weather)
    )
