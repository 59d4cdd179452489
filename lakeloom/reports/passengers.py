"""Passenger reports: spend, cohort retention and end-to-end journeys."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null, union_all
from lakeloom.functions.times import EPOCH, shift_timestamp, utc_week
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.operators.timeline import Timeline
from lakeloom.schemas import BOOKING_KEYS, PRICE_TOTAL, ROUTE_KEYS
from lakeloom.silver.tickets import get_active_tickets, with_string_passenger_id
from lakeloom.storage.scratch import materialize


def biggest_spenders(
    tickets: DataFrame, checkins: DataFrame, top: int = 100
) -> DataFrame:
    """Return the ``top`` passengers by active ticket spend, with the number of flights they checked in for."""
    sort_order = [F.desc("spend"), "passenger_id"]
    top_spenders = materialize(
        get_active_tickets(tickets, "passenger_id", "ticket_price")
        .where(all_not_null(["passenger_id", "ticket_price"]))
        .groupBy("passenger_id")
        .agg(
            F.sum("ticket_price").cast(PRICE_TOTAL).alias("spend"),
            F.count("*").alias("tickets"),
        )
        .orderBy(*sort_order)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("spend_rank"), "*"
        ),
        "leaders",
    )
    flight_counts = (
        checkins.join(
            F.broadcast(with_string_passenger_id(top_spenders)), "passenger_id"
        )
        .groupBy("spend_rank")
        .agg(F.count_distinct("flight_id").alias("flights_checked_in"))
    )
    return top_spenders.join(flight_counts, "spend_rank", "left").fillna(
        {"flights_checked_in": 0}
    )


def _filter_valid_checkins(checkins: DataFrame, *required_columns: str) -> DataFrame:
    """Keep check-ins with non-null required columns and a timestamp after the epoch (the missing-value sentinel)."""
    df = filter_valid_timestamps(
        checkins.where(all_not_null(required_columns)).select(
            *required_columns, "created_at"
        ),
        "created_at",
    )
    return df.where(F.col("created_at") > F.lit(EPOCH))


def retention_cohorts(checkins: DataFrame) -> DataFrame:
    """Compute weekly retention for passenger cohorts defined by first check-in week."""
    # Each passenger's collect_set is bounded by the number of calendar weeks, regardless of flight count.
    active_weeks = (
        _filter_valid_checkins(checkins, *BOOKING_KEYS)
        .groupBy(*BOOKING_KEYS)
        .agg(utc_week(F.min("created_at")).alias("week"))
        .groupBy("passenger_id")
        .agg(F.collect_set("week").alias("weeks"))
        .select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
    )
    return (
        active_weeks.groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_passengers"))
        .withColumn(
            "cohort_size",
            F.max("active_passengers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_passengers") / F.col("cohort_size"))
    )


def journeys(
    checkins: DataFrame, max_layover: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Sessionize each passenger's flights into journeys.

    A leg continues a journey if its origin is the previous leg's destination and their check-ins
    are at most ``max_layover`` apart.
    """
    valid_checkins = _filter_valid_checkins(checkins, *BOOKING_KEYS, *ROUTE_KEYS)
    legs = (
        valid_checkins.groupBy(*BOOKING_KEYS)
        .agg(F.min(F.struct("created_at", *ROUTE_KEYS)).alias("leg"))
        .select(*BOOKING_KEYS, "leg.*")
    )
    is_within_layover = F.col("created_at") <= shift_timestamp(
        "before.created_at", max_layover
    )
    is_connection = (
        F.col("origin").eqNullSafe(F.col("before.destination")) & is_within_layover
    )
    sessionized_legs = (
        Timeline.of(
            legs,
            ["passenger_id"],
            ["created_at", "flight_id"],
            like=checkins.where(all_not_null(BOOKING_KEYS)),
        )
        .with_previous("before", F.struct("created_at", "destination"))
        .with_running_count("journey_no", ~is_connection)
    )
    return union_all(map(_aggregate_journeys, sessionized_legs.parts()))


def _aggregate_journeys(legs: DataFrame) -> DataFrame:
    """Aggregate legs into one row per journey, collecting only the per-journey list needed for the output."""
    first_leg = F.element_at("legs", 1)
    last_leg = F.element_at("legs", -1)
    return (
        legs.groupBy("passenger_id", "journey_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("created_at", "flight_id", *ROUTE_KEYS))
            ).alias("legs")
        )
        .select(
            "passenger_id",
            "journey_no",
            first_leg["origin"].alias("origin"),
            last_leg["destination"].alias("destination"),
            first_leg["created_at"].alias("started_at"),
            last_leg["created_at"].alias("last_checkin_at"),
            F.col("legs.flight_id").alias("flight_ids"),
        )
    )
