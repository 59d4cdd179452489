"""Run the bronze jobs on a directory of extracts in a scratch lake. Each query returns the data it wrote."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.bronze.compaction import compact
from lakeloom.bronze.corrections import find_deleted_versions
from lakeloom.bronze.loading import load, load_with_lookback, stage, with_load_marks
from lakeloom.bronze.quarantine import load_with_quarantine
from lakeloom.bronze.readiness import check_readiness
from lakeloom.bronze.table import LOAD_NO
from lakeloom.frames import create_literal_df
from lakeloom.functions.times import utc
from lakeloom.operators.conform import with_timestamp
from lakeloom.plans.trials import create_scratch_lake
from lakeloom.schemas import (
    API,
    CHECKIN_HEADER,
    CSV,
    BOOLEAN,
    INT,
    OPTIONAL_CHECKIN_COLUMNS,
    SQL,
    STRING,
    TICKETS_SCHEMA,
    WEATHER_RECORD_SCHEMA,
    make_schema,
)
from lakeloom.sources.base import FrameSource
from lakeloom.sources.csv_drop import check_file_presence
from lakeloom.sources.extracts import Extracts
from lakeloom.sources.mixed_headers import OTHER_FIELDS, parse_csv_files
from lakeloom.sources.web_service import parse_response_records
from lakeloom.storage.scratch import new_scratch_path

# Default cutoffs for replaying deliveries: one load per cutoff, then a final load once everything has arrived.
LOAD_TIMES = (utc(2024, 2, 1), utc(2024, 3, 1))


def source_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source is readable, along with its watermark, backlog and latest timestamp."""
    extracts = Extracts(spark, data_dir)
    sources = {
        CSV: FrameSource(extracts.checkins),
        SQL: FrameSource(extracts.tickets),
        API: FrameSource(
            lambda: parse_response_records(
                extracts.weather_responses(), WEATHER_RECORD_SCHEMA
            )
        ),
    }
    return check_readiness(
        sources,
        create_scratch_lake(
            spark, inherited={"control_log": extracts.path("control_log")}
        ).log,
    )


def bronze_restart_after_stop(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Run successive ticket loads, interrupting the second between write and commit and then rerunning it."""
    extracts = Extracts(spark, data_dir)
    bronze = create_scratch_lake(spark).bronze(SQL)
    for load_no, cutoff in enumerate((*times, None), start=1):
        source = FrameSource(extracts.before(cutoff).tickets)
        if load_no == 2:
            stage(source, bronze, load_no)
        load(source, bronze, load_no)
    return with_load_marks(bronze)


def bronze_backfill_late_tickets(
    spark: SparkSession,
    data_dir: str,
    times: Sequence[datetime] = LOAD_TIMES,
    lookback_hours: float = 72,
) -> DataFrame:
    """Run successive ticket loads with a lookback window to backfill late-arriving rows."""
    extracts = Extracts(spark, data_dir)
    bronze = create_scratch_lake(spark).bronze(SQL)
    for load_no, cutoff in enumerate((*times, None), start=1):
        source = FrameSource(extracts.before(cutoff).tickets)
        load_with_lookback(
            source, bronze, ["version_id"], timedelta(hours=lookback_hours), load_no
        )
    return bronze.read().to(
        StructType([*TICKETS_SCHEMA, *make_schema(load_no=INT, recovered=BOOLEAN)])
    )


def bronze_rewind_and_reload(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = utc(2024, 3, 1),
    rewind_to: datetime = utc(2024, 2, 27),
) -> DataFrame:
    """Load check-ins delivered before ``first_load``, rewind to ``rewind_to``, then reload from the full extract."""
    extracts = Extracts(spark, data_dir)
    bronze = create_scratch_lake(spark).bronze(CSV)
    load(
        FrameSource(
            lambda: with_timestamp(extracts.before(first_load).checkins(), "created_at")
        ),
        bronze,
        load_no=1,
    )
    bronze.rewind(rewind_to)
    load(
        FrameSource(lambda: with_timestamp(extracts.checkins(), "created_at")),
        bronze,
        load_no=2,
    )
    return bronze.read().select(*CHECKIN_HEADER, "delivered_at", LOAD_NO)


def bronze_compact_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the check-ins, deduplicating repeated deliveries."""
    return compact(
        Extracts(spark, data_dir).checkins(), new_scratch_path(spark, "compacted")
    )


def checkin_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check-ins with validation and return the quarantined rows with their rejection reasons."""
    lake = create_scratch_lake(spark)
    load_with_quarantine(
        Extracts(spark, data_dir).checkins(), lake.bronze(CSV), lake.quarantine
    )
    return lake.quarantine.read()


def bronze_load_mixed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of raw check-in files, parsing each file with its own header."""
    files_df = Extracts(spark, data_dir).checkin_files()
    bronze = create_scratch_lake(spark).bronze(CSV)
    checkins_df = with_timestamp(
        parse_csv_files(files_df, CHECKIN_HEADER + OPTIONAL_CHECKIN_COLUMNS),
        "created_at",
    )
    load(FrameSource(lambda: checkins_df), bronze)
    return bronze.read().to(checkins_df.drop("delivered_at", OTHER_FIELDS).schema)


def bronze_ticket_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket versions that were loaded but are missing from a later database snapshot."""
    extracts = Extracts(spark, data_dir)
    return find_deleted_versions(extracts.tickets(), extracts.tickets_snapshot())


def csv_drop_expected_files(
    spark: SparkSession,
    data_dir: str,
    run_start: datetime = utc(2024, 2, 15),
    grace_seconds: float = 300,
    also_expected: str = "passengers.csv",
) -> DataFrame:
    """Report which of the extract's files, plus ``also_expected``, have landed by the end of a run's grace period."""
    files_df = Extracts(spark, data_dir).checkin_files()
    landed_df = files_df.where(
        F.col("delivered_at") <= F.lit(run_start + timedelta(seconds=grace_seconds))
    )
    extra_df = create_literal_df(
        spark, make_schema(file_name=STRING), [{"file_name": also_expected}]
    )
    size = F.octet_length("content").cast("long")
    return check_file_presence(
        files_df.select("file_name").union(extra_df),
        landed_df.withColumn("size_bytes", size),
    )
