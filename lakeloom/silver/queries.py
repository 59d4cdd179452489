"""Run the silver jobs on a folder of extracts, which stands in for the bronze layer."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.bronze.loading import load_all
from lakeloom.concurrency import run_concurrently
from lakeloom.frames import union_all
from lakeloom.functions.times import utc
from lakeloom.plans import jobs
from lakeloom.plans.lake import SOURCE_NAMES
from lakeloom.plans.trials import create_scratch_lake, write_scratch_config
from lakeloom.schemas import SQL
from lakeloom.silver import bookings, flights, identity, master, tickets
from lakeloom.silver.exchanges import exchange_chains
from lakeloom.silver.passengers import build_silver, refresh_silver
from lakeloom.sources.extracts import Extracts
from lakeloom.storage.control_table import get_latest_watermark
from lakeloom.storage.scratch import materialize

MID_FEBRUARY = utc(2024, 2, 15)


def silver_build_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild and return the stored silver passenger table."""
    config_path = write_scratch_config(
        spark, inherited=Extracts(spark, data_dir).source_paths()
    )
    return jobs.run(spark, jobs.rebuild_silver, config_path).silver.read()


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, built_at: datetime = utc(2024, 3, 25)
) -> DataFrame:
    """Build silver as of ``built_at``, then refresh it incrementally with all rows delivered since."""
    extracts = Extracts(spark, data_dir)
    silver = create_scratch_lake(spark).silver
    history, increment = extracts.deliveries(built_at)
    silver.overwrite(build_silver(*history.sources()))
    refresh_silver(silver, extracts.sources(), increment.sources())
    return silver.read()


def lake_catalog_tables(
    spark: SparkSession, data_dir: str, built_at: datetime = utc(2024, 3, 25)
) -> DataFrame:
    """Count catalog table rows after a build, after more loads and an uncommitted rebuild, and after a full rebuild."""
    lake = create_scratch_lake(spark, catalog=f"layers_{uuid4().hex}")
    stage_counts = []

    def load_delivery(delivery: Extracts) -> None:
        loads = [
            partial(load_all, df, lake.bronze(name))
            for name, df in zip(SOURCE_NAMES, delivery.sources())
        ]
        run_concurrently(spark, loads)

    def record_counts() -> None:
        stage = F.lit(len(stage_counts) + 1).alias("stage")
        stage_counts.append(
            materialize(jobs.count_published(lake).select(stage, "*"), "stage")
        )

    history, increment = Extracts(spark, data_dir).deliveries(built_at)
    load_delivery(history)
    jobs.rebuild_silver(lake)
    record_counts()
    load_delivery(increment)
    lake.silver.stage(build_silver(*lake.bronze_rows()))
    record_counts()
    jobs.rebuild_silver(lake)
    record_counts()
    return union_all(stage_counts)


def silver_one_row_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the bookings table, with one row per passenger and flight."""
    config_path = write_scratch_config(
        spark, inherited=Extracts(spark, data_dir).source_paths()
    )
    return jobs.run(spark, jobs.rebuild_bookings, config_path).bookings.read()


def checkin_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each check-in to its flight's weather as of the check-in time."""
    extracts = Extracts(spark, data_dir)
    return bookings.weather_at_checkin(extracts.checkins(), extracts.weather())


def checkin_fare_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each check-in to the last price recorded for its booking before the check-in time."""
    extracts = Extracts(spark, data_dir)
    return bookings.fare_at_checkin(extracts.checkins(), extracts.tickets())


def tickets_upsert_current(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (utc(2024, 2, 1), utc(2024, 3, 1)),
) -> DataFrame:
    """Upsert each delivery into the current tickets table and return the result."""
    current_table = create_scratch_lake(spark).current_tickets
    for delivery in Extracts(spark, data_dir).deliveries(*cutoffs):
        tickets.upsert_current(current_table, delivery.tickets())
    return current_table.read()


def ticket_history_intervals(
    spark: SparkSession, data_dir: str, built_at: datetime = MID_FEBRUARY
) -> DataFrame:
    """Build ticket history as of ``built_at``, merge the remaining versions and return the validity intervals."""
    history_table = create_scratch_lake(spark).ticket_history
    for delivery in Extracts(spark, data_dir).deliveries(built_at):
        tickets.merge_history(history_table, delivery.tickets())
    return tickets.get_validity_intervals(history_table.read())


def ticket_changes_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets inserted or updated since the latest watermark."""
    extracts = Extracts(spark, data_dir)
    return tickets.compute_net_changes(
        extracts.tickets(), get_latest_watermark(extracts.control_log(), SQL)
    )


def ticket_exchange_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each ticket through its exchanges back to the original ticket."""
    return exchange_chains(Extracts(spark, data_dir).tickets())


def passenger_master_merge(
    spark: SparkSession, data_dir: str, built_at: datetime = MID_FEBRUARY
) -> DataFrame:
    """Build the passenger master as of ``built_at``, then upsert the remaining rows."""
    master_table = create_scratch_lake(spark).passenger_master
    for delivery in Extracts(spark, data_dir).deliveries(built_at):
        master.upsert_master(master_table, delivery.checkins(), delivery.tickets())
    return master.select_master_columns(master_table.read())


def passenger_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed passenger ids from check-ins with their normalized form."""
    extracts = Extracts(spark, data_dir)
    return identity.id_repairs(extracts.checkins(), extracts.tickets())


def flight_route_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misspelled and swapped check-in routes with their flight's most common route."""
    return flights.route_repairs(Extracts(spark, data_dir).checkins())


def checkin_ticket_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each check-in without a passenger id to the most likely passenger."""
    extracts = Extracts(spark, data_dir)
    return identity.match_by_name(extracts.checkins(), extracts.tickets())


def passenger_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the passenger ids that belong to the same person."""
    return identity.identity_clusters(Extracts(spark, data_dir).checkins())
