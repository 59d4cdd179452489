"""Flight reports: no-shows, delays by weather condition and weather alert exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null, union_all
from lakeloom.functions.text import plain_word
from lakeloom.operators.aggregates import summarise_values
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.operators.joins import skew_join
from lakeloom.quality.matching import union_sources
from lakeloom.schemas import BOOKING_KEYS
from lakeloom.silver.flights import latest_weather, compute_mean_delays
from lakeloom.silver.tickets import get_active_tickets

# A flight counts as delayed beyond this many minutes.
DELAY_GRACE_MINUTES = 15


def no_shows(tickets: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count passengers per flight with an active ticket, with a check-in, and with only one of the two."""
    has_ticket = F.col("has_ticket")
    has_checkin = F.col("has_checkin")
    return (
        union_sources(
            checkins, get_active_tickets(tickets, *BOOKING_KEYS), *BOOKING_KEYS
        )
        .where(all_not_null(BOOKING_KEYS))
        .groupBy(*BOOKING_KEYS)
        .agg(
            F.bool_or(~F.col("is_checkin")).alias("has_ticket"),
            F.bool_or("is_checkin").alias("has_checkin"),
        )
        .groupBy("flight_id")
        .agg(
            F.count_if(has_ticket).alias("ticketed"),
            F.count_if(has_checkin).alias("checked_in"),
            F.count_if(~has_checkin).alias("no_shows"),
            F.count_if(~has_ticket).alias("unticketed"),
        )
        .withColumn("no_show_rate", F.try_divide("no_shows", "ticketed"))
    )


def delays_by_conditions(delays: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean delay, median delay and the share of delayed flights by latest weather condition."""
    flights = compute_mean_delays(delays).join(
        latest_weather(weather), "flight_id", "left"
    )
    summary = summarise_values(
        flights.withColumn("conditions", plain_word(F.col("weather_conditions"))),
        ["conditions"],
        "delay",
        delayed_share=F.col("delay") > DELAY_GRACE_MINUTES,
    )
    return summary.withColumnsRenamed(
        {"count": "flights", "mean": "mean_delay", "median": "median_delay"}
    )


def alert_exposure(weather: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count the affected flights and their checked-in bookings per alert code.

    ``checked_in_before`` counts the bookings whose first check-in came before the alert was first
    raised for their flight. Those passengers could not have been notified at check-in.
    """
    flight_alerts = (
        filter_valid_timestamps(
            weather.select(
                "flight_id", "updated_at", F.explode("alerts").alias("alert")
            ),
            "updated_at",
        )
        .where(all_not_null(["flight_id", "alert"]))
        .groupBy("flight_id", "alert")
        .agg(F.min("updated_at").alias("raised_at"))
    )
    bookings = (
        filter_valid_timestamps(
            checkins.where(all_not_null(BOOKING_KEYS)), "created_at"
        )
        .groupBy(*BOOKING_KEYS)
        .agg(F.min("created_at").alias("created_at"))
    )
    affected_bookings = skew_join(
        bookings, flight_alerts, ["flight_id"], like=checkins, right_like=weather
    )
    return (
        union_all([flight_alerts, affected_bookings])
        .groupBy("alert")
        .agg(
            F.count_if(F.isnull("passenger_id")).alias("flights"),
            F.count("passenger_id").alias("bookings"),
            F.count_if(F.col("created_at") < F.col("raised_at")).alias(
                "checked_in_before"
            ),
        )
    )
