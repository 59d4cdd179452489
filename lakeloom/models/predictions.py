"""Train on data before a cutoff, and predict delays, fares and no-shows from the cutoff onwards.

Each model's target is masked outside the training rows to prevent target leakage.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null
from lakeloom.functions.text import plain_word
from lakeloom.models.effects import PREDICTION, predict_by_effects, typical
from lakeloom.operators.aggregates import max_row_per_key
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.operators.joins import lookup
from lakeloom.schemas import BOOKING_KEYS, ROUTE_KEYS
from lakeloom.silver.flights import get_flight_routes
from lakeloom.silver.tickets import (
    get_active_tickets,
    first_sale_time,
    with_string_passenger_id,
)
from lakeloom.storage.scratch import materialize

_WIND_BUCKET_KNOTS = 5
_VISIBILITY_BUCKET_METRES = 2000


def predict_delays(
    delays: DataFrame, weather: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the delay of each flight first reported at or after ``cutoff``.

    Features come from the flight's latest weather update before that report. Delays are long-tailed,
    so the model fits medians.
    """
    flights = (
        delays.where(all_not_null(["flight_id", "delay_minutes", "reported_at"]))
        .groupBy("flight_id")
        .agg(
            F.avg("delay_minutes").alias("actual_delay"),
            F.min("reported_at").alias("reported_at"),
        )
    )
    features = {
        # Extract only the first word, because bulletins have more text after the condition.
        "conditions": F.regexp_extract(
            plain_word(F.col("weather_conditions")), r"\A\p{L}*", 0
        ),
        "wind": F.floor(F.col("readings.wind_knots") / _WIND_BUCKET_KNOTS),
        "visibility": F.floor(
            F.col("readings.visibility_m") / _VISIBILITY_BUCKET_METRES
        ),
    }
    updates = (
        filter_valid_timestamps(weather, "updated_at")
        .withColumns(features)
        .select("flight_id", "updated_at", *features)
    )
    prior_updates = lookup(
        updates, flights, ["flight_id"], "inner", like=weather
    ).where("updated_at < reported_at")
    latest_weather = max_row_per_key(
        prior_updates.select(*updates.columns), ["flight_id"], ["updated_at"]
    )

    is_training = F.col("reported_at") < F.lit(cutoff)
    features_df = materialize(
        flights.join(latest_weather, "flight_id", "left"), "flights"
    )
    scored = predict_by_effects(
        features_df, F.when(is_training, F.col("actual_delay")), list(features), typical
    )
    return scored.where(~is_training).select(
        "flight_id", "actual_delay", F.col(PREDICTION).alias("predicted_delay")
    )


def predict_fares(
    tickets: DataFrame, checkins: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the price of each active ticket sold at or after ``cutoff``, for imputation and anomaly detection.

    Fare class, route and status have multiplicative effects on the price. Fitting medians of log prices
    makes the model robust to outliers that are 100 times too high.
    """
    active_tickets = get_active_tickets(
        tickets, "flight_id", "fare_class", "ticket_price", sold_at=first_sale_time()
    )
    routes = get_flight_routes(checkins).select(
        "flight_id", F.concat_ws(">", *ROUTE_KEYS).alias("route")
    )
    features = ["fare_class", "route", "status"]
    features_df = lookup(active_tickets, routes, ["flight_id"], like=tickets).select(
        "ticket_id", "ticket_price", "sold_at", *features
    )

    is_training = F.col("sold_at") < F.lit(cutoff)
    log_price = F.when(is_training & (F.col("ticket_price") > 0), F.log("ticket_price"))
    scored = predict_by_effects(
        materialize(features_df, "tickets"), log_price, features, typical
    )
    return scored.where(~is_training).select(
        "ticket_id", "ticket_price", F.exp(PREDICTION).alias("expected_price")
    )


def predict_no_shows(
    tickets: DataFrame, checkins: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the no-show probability of each active ticket sold at or after ``cutoff``.

    A no-show is a ticket holder who does not check in. The features are fare class, price bucket and
    whether the ticket was changed.
    """
    active_tickets = with_string_passenger_id(
        get_active_tickets(
            tickets,
            *BOOKING_KEYS,
            "fare_class",
            "ticket_price",
            sold_at=first_sale_time()
        )
    )
    checked_in_bookings = checkins.select(
        *BOOKING_KEYS, F.lit(True).alias("came")
    ).distinct()
    labelled = lookup(
        active_tickets.where(all_not_null([*BOOKING_KEYS, "sold_at"])),
        checked_in_bookings,
        BOOKING_KEYS,
        like=with_string_passenger_id(tickets),
    )
    features_df = labelled.select(
        "ticket_id",
        "sold_at",
        F.isnull("came").alias("no_show"),
        "fare_class",
        F.floor(2 * F.log2("ticket_price")).alias("price_level"),
        "status",
    )

    is_training = F.col("sold_at") < F.lit(cutoff)
    label = F.when(is_training, F.col("no_show").cast("double"))
    features = ["fare_class", "price_level", "status"]
    scored = predict_by_effects(
        materialize(features_df, "tickets"), label, features, prior_rows=50
    )
    probability = F.least(F.greatest(F.col(PREDICTION), F.lit(0.0)), F.lit(1.0))
    return scored.where(~is_training).select(
        "ticket_id", "no_show", probability.alias("probability")
    )
