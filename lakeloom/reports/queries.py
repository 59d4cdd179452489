"""Report queries over a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession
from lakeloom.plans.trials import create_scratch_lake
from lakeloom.reports import airports, flights, passengers, routes, sales
from lakeloom.sources.extracts import Extracts


def route_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins, passengers and flights per route and day."""
    return routes.daily_traffic(Extracts(spark, data_dir).checkins())


def top_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 routes by bookings."""
    return routes.busiest_by_month(Extracts(spark, data_dir).checkins())


def route_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ticket revenue by origin, route and fare class, with subtotals."""
    extracts = Extracts(spark, data_dir)
    return routes.revenue_rollup(extracts.tickets(), extracts.checkins())


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time share and passenger delay hours per route."""
    extracts = Extracts(spark, data_dir)
    return routes.punctuality(extracts.checkins(), extracts.flight_delays())


def airport_checkin_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak 60-minute check-in window per airport and day."""
    return airports.checkin_peaks(Extracts(spark, data_dir).checkins())


def airport_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs for each reachable airport pair."""
    return airports.fewest_legs(Extracts(spark, data_dir).checkins())


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality, weighted by bookings."""
    return airports.hub_rank(Extracts(spark, data_dir).checkins())


def flight_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each flight's ticket holders with its check-ins."""
    extracts = Extracts(spark, data_dir)
    return flights.no_shows(extracts.tickets(), extracts.checkins())


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight delays by latest weather condition."""
    extracts = Extracts(spark, data_dir)
    return flights.delays_by_conditions(extracts.flight_delays(), extracts.weather())


def weather_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights and checked-in bookings affected by each weather alert."""
    extracts = Extracts(spark, data_dir)
    return flights.alert_exposure(extracts.weather(), extracts.checkins())


def ticket_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, cancellations and the running total of active ticket revenue."""
    return sales.ledger(Extracts(spark, data_dir).tickets())


def fare_by_booking_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket prices by lead time in weeks from purchase to check-in."""
    extracts = Extracts(spark, data_dir)
    return sales.fares_by_lead(extracts.tickets(), extracts.checkins())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of prices per fare class and month."""
    return sales.fare_quantiles(Extracts(spark, data_dir).tickets())


def top_passengers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 passengers by spend."""
    extracts = Extracts(spark, data_dir)
    return passengers.biggest_spenders(extracts.tickets(), extracts.checkins())


def passenger_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for passenger cohorts defined by first check-in week."""
    return passengers.retention_cohorts(Extracts(spark, data_dir).checkins())


def passenger_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize check-ins for connecting flights into journeys."""
    return passengers.journeys(Extracts(spark, data_dir).checkins())
