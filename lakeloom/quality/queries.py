"""Data quality queries over a directory of source extracts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeloom.bronze.loading import load
from lakeloom.concurrency import run_concurrently
from lakeloom.functions.times import utc
from lakeloom.plans import jobs
from lakeloom.plans.trials import create_scratch_lake
from lakeloom.quality import deliveries, matching, profiles, raw_inputs, tickets
from lakeloom.quality.reconciliation import audit_days, reconcile_layers
from lakeloom.schemas import API, CSV, SQL
from lakeloom.sources.base import FrameSource
from lakeloom.sources.extracts import Extracts


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.union_deliveries(*Extracts(spark, data_dir).sources())


def daily_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's daily loads with their watermarks and row outcomes."""
    return deliveries.build_load_history(_read_deliveries(spark, data_dir))


def late_rows_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving rows that daily loads skip because the watermark has already passed them."""
    return deliveries.find_late_rows(_read_deliveries(spark, data_dir))


def late_row_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped rows per source that lookback windows from one hour to one month would recover."""
    return deliveries.compute_lookback_recovery(_read_deliveries(spark, data_dir))


def source_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery lag per source and week."""
    return deliveries.compute_delivery_lag(_read_deliveries(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's daily volume, flagged if missing, low or high."""
    return deliveries.detect_volume_anomalies(_read_deliveries(spark, data_dir))


def bronze_source_audit(
    spark: SparkSession, data_dir: str, first_load: datetime = utc(2024, 3, 1)
) -> DataFrame:
    """Run an initial and an incremental ticket load, then reconcile bronze with the source by day."""
    extracts = Extracts(spark, data_dir)
    bronze = create_scratch_lake(spark).bronze(SQL)
    for cutoff in (first_load, None):
        load(FrameSource(extracts.before(cutoff).tickets), bronze)
    return audit_days(extracts.tickets(), bronze.read(), bronze.cursor)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming check-in CSV file."""
    return raw_inputs.validate_files(Extracts(spark, data_dir).checkin_files())


def api_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each weather API response."""
    return raw_inputs.validate_responses(Extracts(spark, data_dir).weather_responses())


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in weather API responses."""
    return raw_inputs.detect_schema_drift(Extracts(spark, data_dir).weather_responses())


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source columns used by the silver layer."""
    return profiles.profile_sources(*Extracts(spark, data_dir).sources())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values of the sources' join and grouping keys."""
    return profiles.frequent_keys(*Extracts(spark, data_dir).sources())


def flight_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that are missing from a source or have an ambiguous route."""
    extracts = Extracts(spark, data_dir)
    return matching.flight_gaps(*extracts.sources(), extracts.flight_delays())


def source_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the check-in and ticket rows per day that have a match in the other source."""
    extracts = Extracts(spark, data_dir)
    return matching.match_coverage(extracts.checkins(), extracts.tickets())


def silver_fanout_by_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the join fan-out per passenger in the silver layer."""
    return matching.fanout_by_passenger(*Extracts(spark, data_dir).sources())


def passenger_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose check-in and ticket names differ."""
    extracts = Extracts(spark, data_dir)
    return matching.name_conflicts(extracts.checkins(), extracts.tickets())


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly passenger overlap between check-ins and tickets."""
    extracts = Extracts(spark, data_dir)
    return matching.source_overlap(extracts.checkins(), extracts.tickets())


def ticket_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active tickets whose price is an outlier for their fare class."""
    return tickets.price_outliers(Extracts(spark, data_dir).tickets())


def ticket_double_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find superseded tickets that are still active."""
    return tickets.double_sales(Extracts(spark, data_dir).tickets())
