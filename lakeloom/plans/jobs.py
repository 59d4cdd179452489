"""Idempotent lake jobs. Each can be rerun at any time without creating duplicate rows."""

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.bronze.compaction import compact
from lakeloom.bronze.corrections import reconcile_with_snapshot, find_deleted_versions
from lakeloom.bronze.loading import load, load_new_files, load_with_lookback
from lakeloom.bronze.quarantine import load_with_quarantine
from lakeloom.bronze.raw_answers import load_answers, replay
from lakeloom.bronze.readiness import check_readiness
from lakeloom.concurrency import run_concurrently
from lakeloom.frames import union_all
from lakeloom.functions.times import utc_day
from lakeloom.gold import publishing
from lakeloom.gold.summaries import flight_stats
from lakeloom.gold.tables import DECLARED_PASSENGER_SUMMARY, FLIGHT_STATS
from lakeloom.operators.conform import coerce_to_timestamp
from lakeloom.plans.lake import SOURCE_NAMES, Lake
from lakeloom.plans.upkeep import rebuild_silver, refresh_silver
from lakeloom.quality.raw_inputs import validate_files
from lakeloom.quality.reconciliation import audit_days
from lakeloom.schemas import API, CSV, CURSOR_COLUMNS, SQL
from lakeloom.silver.bookings import build_bookings
from lakeloom.silver.passengers import LazySilver
from lakeloom.sources.csv_drop import CsvDrop
from lakeloom.sources.web_service import WebService
from lakeloom.storage import files, versioned_table
from lakeloom.storage.control_log import CORRECTION, LogEntry

logger = logging.getLogger(__name__)

# Loaders for the source types that record a receipt of the input to each load.
_LOADERS = {CsvDrop: load_new_files, WebService: load_answers}


def check_sources(lake: Lake) -> None:
    """Fail unless all three sources are reachable and the landing zone contains the expected files."""
    run_concurrently(
        lake.spark,
        [partial(lake.source(name).check, lake.spark) for name in SOURCE_NAMES],
    )


def report_readiness(lake: Lake) -> DataFrame:
    """Report whether each source is readable, along with its watermark and backlog."""
    sources = {name: lake.source(name) for name in SOURCE_NAMES}
    if isinstance(sources[API], WebService):
        sources[API] = replace(
            sources[API], tolerate_failures=True, failures_folder=None
        )
    return check_readiness(sources, lake.log)


def list_expected_files(lake: Lake) -> DataFrame:
    """Report which expected files are present in the CSV landing zone."""
    return lake.source(CSV).presence(lake.spark)


def list_faulty_files(lake: Lake) -> DataFrame:
    """List the CSV landing zone files that have an unexpected header, ragged rows or duplicate content."""
    validation_df = validate_files(lake.source(CSV).whole_files(lake.spark))
    return validation_df.where(
        "verdict != 'ok' OR ragged_lines > 0 OR copy_of IS NOT NULL"
    )


def load_checkins(lake: Lake) -> None:
    """Load new check-ins from the CSV landing zone into bronze."""
    _load_source(lake, CSV)


def load_screened_checkins(lake: Lake) -> None:
    """Load new check-ins, quarantining those with an invalid or future timestamp."""
    load_with_quarantine(
        lake.source(CSV).read_as_written(lake.spark), lake.bronze(CSV), lake.quarantine
    )


def load_tickets(lake: Lake) -> None:
    """Load changed ticket versions from the database into bronze."""
    _load_source(lake, SQL)


def backfill_tickets(lake: Lake, lookback_hours: float) -> None:
    """Load changed ticket versions, including late arrivals in the lookback window before the watermark."""
    load_with_lookback(
        lake.source(SQL),
        lake.bronze(SQL),
        ["version_id"],
        timedelta(hours=lookback_hours),
    )


def load_weather(lake: Lake) -> None:
    """Load new weather updates from the web service into bronze and store the raw responses."""
    _load_source(lake, API)


def replay_weather(lake: Lake) -> None:
    """Rebuild bronze weather from the stored raw responses using the current schema."""
    replay(lake.bronze(API), lake.source(API).schema)


def list_deleted_tickets(lake: Lake) -> DataFrame:
    """List the ticket versions that exist in bronze but have been deleted from the database."""
    return find_deleted_versions(
        lake.bronze(SQL).read(), lake.source(SQL).read(lake.spark)
    )


def correct_tickets(lake: Lake) -> DataFrame:
    """Propagate the database's hard deletes and in-place updates through bronze, silver and gold.

    Returns the gold rows whose count changed. Each layer syncs with its upstream layer, so
    rerunning an interrupted correction completes it.
    """
    warehouse = lake.warehouse
    refresh_silver(lake)
    reconcile_with_snapshot(
        lake.bronze(SQL), lake.source(SQL).read(lake.spark), "version_id"
    )
    refresh_silver(lake)
    changes_df = publishing.pending_changes(warehouse, _require_silver(lake))
    refresh_gold(lake)
    return changes_df


def audit_bronze(lake: Lake, source: str) -> DataFrame:
    """List the days on which bronze differs from its source, ignoring erased passengers."""
    bronze = lake.bronze(source)
    audit_df = audit_days(
        bronze.admitted(lake.source(source).read(lake.spark)),
        bronze.read(),
        CURSOR_COLUMNS[source],
    )
    return audit_df.where("verdict != 'complete'").orderBy("day")


def rewind(lake: Lake, source: str, to: datetime) -> None:
    """Remove a source's bronze rows after the given timestamp, so the next load resumes from there."""
    lake.bronze(source).rewind(to)


def compact_checkins(lake: Lake) -> None:
    """Compact the bronze check-ins into one dataset, deduplicating redelivered rows."""
    compact(lake.bronze(CSV).read(), lake.compacted_folder)


def publish_layers(lake: Lake) -> None:
    """Publish bronze and silver as views. Subsequent loads and rebuilds republish them automatically."""
    if lake.catalog is None:
        raise ValueError("The configuration names no catalog database for the views.")
    for table in (*map(lake.bronze, SOURCE_NAMES), lake.silver):
        table.publish()


def count_published(lake: Lake) -> DataFrame:
    """Count the rows and distinct flights per day in the published bronze and silver views."""
    if lake.catalog is None:
        raise ValueError("The configuration names no catalog database for the views.")
    ts_cols = {
        lake.bronze(name).view: CURSOR_COLUMNS[name] for name in SOURCE_NAMES
    } | {lake.silver.view: "created_at"}

    def read_with_day(view: str) -> DataFrame:
        df = lake.spark.table(view)
        table_name = F.lit(view.rpartition(".")[2]).alias("table_name")
        return df.select(
            table_name,
            utc_day(coerce_to_timestamp(df, ts_cols[view])).alias("row_day"),
            "flight_id",
        )

    daily_groups = union_all(map(read_with_day, ts_cols)).groupBy(
        "table_name", "row_day"
    )
    return daily_groups.agg(
        F.count("*").alias("row_count"), F.count_distinct("flight_id").alias("flights")
    )


def rebuild_bookings(lake: Lake) -> None:
    """Overwrite the silver bookings table, which has one row per passenger and flight."""
    lake.bookings.overwrite(build_bookings(*lake.bronze_rows()))


def export_gold(lake: Lake, first_open_day: date | None = None) -> None:
    """Overwrite passenger_summary from the stored silver table, partitioned by day.

    Args:
        first_open_day: export only the days before this one, so incremental appends can continue from it.
    """
    publishing.export(
        lake.destination, _require_silver(lake), lake.gold_progress, first_open_day
    )


def append_gold(lake: Lake, first_open_day: date, from_bronze: bool = False) -> None:
    """Append the days that have closed since the last run to passenger_summary.

    Args:
        from_bronze: derive silver from bronze on the fly, so only those days are joined and silver need not be stored.
    """
    silver = LazySilver(*lake.bronze_rows()) if from_bronze else _require_silver(lake)
    publishing.append_closed_days(
        lake.destination, lake.gold_progress, silver, first_open_day
    )


def refresh_gold(lake: Lake) -> DataFrame:
    """Rewrite only the day partitions of passenger_summary that differ from the stored silver table."""
    return publishing.refresh_changed_days(
        lake.warehouse, _require_silver(lake), lake.gold_progress
    )


def declare_gold(lake: Lake) -> None:
    """Create or replace the two declared tables and populate passenger_summary from the stored silver table.

    The existing passenger_summary remains available until its replacement is complete.
    """
    lake.destination.replace(
        DECLARED_PASSENGER_SUMMARY,
        publishing.with_day(_require_silver(lake), "flight_date"),
    )
    lake.destination.define(FLIGHT_STATS)


def fill_flight_stats(lake: Lake, processed_at: datetime | None = None) -> None:
    """Overwrite the rows of flight_stats. Mean delays are null if there are no delay reports."""
    checkins_df = lake.bronze(CSV).read()
    tickets_df = lake.bronze(SQL).read()
    stats_df = flight_stats(
        checkins_df, tickets_df, lake.delay_reports(), processed_at or datetime.now(UTC)
    )
    lake.destination.fill(FLIGHT_STATS, stats_df)


def list_unused(lake: Lake, idle: bool = False) -> list[str]:
    """List the folders that readers no longer need, for cleanup by the retention policy.

    Args:
        idle: assume no reads or writes until the folders are deleted, so none are retained for concurrent access.
    """
    list_dir = partial(files.children, lake.spark)
    find_unused = partial(versioned_table.unused_folders, lake.spark)
    tables = [
        lake.quarantine.folder,
        lake.erasures.folder,
        lake.compacted_folder,
        *list_dir(lake.folders["silver"]),
    ]
    unused = [folder for table in tables for folder in find_unused(table, idle)]
    # A stream may replay its last micro-batch on restart, so its tables are never treated as idle.
    streaming_tables = [
        table for stream in list_dir(lake.streams_folder) for table in list_dir(stream)
    ]
    unused += [folder for table in streaming_tables for folder in find_unused(table)]
    unused += [] if lake.connector else lake.warehouse.unused_folders(idle)
    unused += [
        folder
        for name in SOURCE_NAMES
        for folder in lake.bronze(name).unused_folders(idle)
    ]
    silver_entry_no = lake.progress_of(lake.silver.folder).last_entry(SQL).entry_no
    return unused + [
        e.receipt
        for e in lake.log.history(SQL)
        if _is_processed_correction(lake, e, silver_entry_no)
    ]


def daily_run(lake: Lake, incremental: bool = False) -> None:
    """Check the sources, load all three concurrently, then rebuild silver and export gold.

    A failed step is retried once. If the retry also fails, no downstream steps run.

    Args:
        incremental: produce the same tables by reprocessing only the passengers and days that changed.
            A table written through a connector is still exported in full.
    """
    _with_one_retry(check_sources, lake)
    loads = [
        partial(_with_one_retry, job, lake)
        for job in (load_checkins, load_tickets, load_weather)
    ]
    run_concurrently(lake.spark, loads)
    _with_one_retry(refresh_silver if incremental else rebuild_silver, lake)
    _with_one_retry(
        refresh_gold if incremental and not lake.connector else export_gold, lake
    )


def run(
    spark: SparkSession,
    job: Callable[[Lake], object],
    config_path: str,
    **overrides: Any,
) -> Lake:
    """Run a job on the lake defined by a configuration file and return the lake."""
    lake = Lake.from_config(spark, config_path, **overrides)
    job(lake)
    return lake


def _load_source(lake: Lake, name: str) -> None:
    source = lake.source(name)
    _LOADERS.get(type(source), load)(source, lake.bronze(name))


def _is_processed_correction(lake: Lake, entry: LogEntry, silver_entry_no: int) -> bool:
    """Return whether the entry is a correction that silver has processed and whose receipt still exists."""
    return (
        entry.step == CORRECTION
        and entry.entry_no <= silver_entry_no
        and files.exists(lake.spark, entry.receipt)
    )


def _require_silver(lake: Lake) -> DataFrame:
    """Read the stored silver table. Raise if it is missing, since treating it as empty would wipe gold."""
    if lake.silver.latest_version() < 0:
        raise FileNotFoundError(
            f"No silver dataset has been built in {lake.silver.folder}."
        )
    return lake.silver.read()


def _with_one_retry(job: Callable[[Lake], object], lake: Lake) -> None:
    try:
        job(lake)
    except Exception:
        logger.exception(
            "Step %s failed; trying again in %s seconds.",
            job.__name__,
            lake.retry_delay_seconds,
        )
        time.sleep(lake.retry_delay_seconds)
        job(lake)
