"""Build reports and predictions from a lake's bronze data and publish them as warehouse tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lakeloom.functions.times import start_of_day
from lakeloom.gold.summaries import daily_summary
from lakeloom.models import predictions
from lakeloom.models.demand import forecast_checkins
from lakeloom.models.segments import segment_passengers
from lakeloom.plans.lake import Lake
from lakeloom.quality import matching, profiles, tickets
from lakeloom.reports import airports, flights, passengers, routes, sales
from lakeloom.schemas import API, CSV, SQL
from lakeloom.silver import bookings, identity
from lakeloom.silver.exchanges import exchange_chains
from lakeloom.silver.flights import route_repairs
from lakeloom.storage.warehouse import TableSpec

_DELAYS = "delays"

# Maps each output table name to its report function and input sources.
REPORTS = {
    "gold_daily_summary": (daily_summary, [CSV, SQL, API]),
    "route_daily_traffic": (routes.daily_traffic, [CSV]),
    "top_routes_monthly": (routes.busiest_by_month, [CSV]),
    "route_revenue_rollup": (routes.revenue_rollup, [SQL, CSV]),
    "route_punctuality": (routes.punctuality, [CSV, _DELAYS]),
    "airport_checkin_peaks": (airports.checkin_peaks, [CSV]),
    "airport_fewest_legs": (airports.fewest_legs, [CSV]),
    "airport_hub_rank": (airports.hub_rank, [CSV]),
    "flight_no_shows": (flights.no_shows, [SQL, CSV]),
    "delay_by_weather": (flights.delays_by_conditions, [_DELAYS, API]),
    "weather_alert_exposure": (flights.alert_exposure, [API, CSV]),
    "ticket_sales_ledger": (sales.ledger, [SQL]),
    "fare_by_booking_lead": (sales.fares_by_lead, [SQL, CSV]),
    "approx_fare_quantiles": (sales.fare_quantiles, [SQL]),
    "top_passengers_by_spend": (passengers.biggest_spenders, [SQL, CSV]),
    "passenger_retention_cohorts": (passengers.retention_cohorts, [CSV]),
    "passenger_journeys": (passengers.journeys, [CSV]),
    "passenger_segments": (segment_passengers, [SQL]),
    "checkin_weather_as_of": (bookings.weather_at_checkin, [CSV, API]),
    "checkin_fare_as_of": (bookings.fare_at_checkin, [CSV, SQL]),
    "ticket_exchange_chains": (exchange_chains, [SQL]),
    "passenger_key_repair": (identity.id_repairs, [CSV, SQL]),
    "flight_route_repair": (route_repairs, [CSV]),
    "checkin_ticket_fuzzy_match": (identity.match_by_name, [CSV, SQL]),
    "passenger_identity_clusters": (identity.identity_clusters, [CSV]),
    "source_column_profile": (profiles.profile_sources, [CSV, SQL, API]),
    "approx_hot_keys": (profiles.frequent_keys, [CSV, SQL, API]),
    "approx_source_overlap": (matching.source_overlap, [CSV, SQL]),
    "source_match_coverage": (matching.match_coverage, [CSV, SQL]),
    "flight_source_gaps": (matching.flight_gaps, [CSV, SQL, API, _DELAYS]),
    "silver_fanout_by_passenger": (matching.fanout_by_passenger, [CSV, SQL, API]),
    "passenger_name_conflicts": (matching.name_conflicts, [CSV, SQL]),
    "ticket_price_outliers": (tickets.price_outliers, [SQL]),
    "ticket_double_sales": (tickets.double_sales, [SQL]),
}

# Same structure as REPORTS. Each model takes its training cutoff time after its inputs.
MODELS = {
    "flight_delay_model": (predictions.predict_delays, [_DELAYS, API]),
    "ticket_fare_model": (predictions.predict_fares, [SQL, CSV]),
    "no_show_model": (predictions.predict_no_shows, [SQL, CSV]),
    "airport_demand_forecast": (
        lambda checkins, cutoff: forecast_checkins(checkins, cutoff.date()),
        [CSV],
    ),
}


def publish_report(lake: Lake, name: str) -> None:
    """Compute a report from all bronze data and overwrite the warehouse table of the same name."""
    report, inputs = REPORTS[name]
    _publish(lake, name, report(*_read(lake, inputs)))


def publish_prediction(lake: Lake, name: str, first_day: date) -> None:
    """Train a model on data before ``first_day`` and publish its predictions from that day onward."""
    model, inputs = MODELS[name]
    _publish(lake, name, model(*_read(lake, inputs), start_of_day(first_day)))


def publish_route_passengers(lake: Lake) -> None:
    """Publish estimated distinct passengers per route from the stored daily sketches, without reading bronze."""
    _publish(
        lake,
        "approx_route_passengers",
        routes.estimate_distinct_passengers(lake.route_sketches.read()),
    )


def _read(lake: Lake, inputs: Sequence[str]) -> list[DataFrame]:
    return [
        lake.delay_reports() if source == _DELAYS else lake.bronze(source).read()
        for source in inputs
    ]


def _publish(lake: Lake, name: str, df: DataFrame) -> None:
    lake.destination.replace(TableSpec(name, df.schema), df)
