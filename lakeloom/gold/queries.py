"""Run the gold jobs on a directory of extracts, publishing to a new warehouse dataset."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeloom.concurrency import run_concurrently
from lakeloom.functions.times import utc
from lakeloom.gold.summaries import daily_summary
from lakeloom.plans import jobs
from lakeloom.plans.erasure import erase_passengers
from lakeloom.plans.lake import Lake
from lakeloom.plans.trials import create_scratch_lake, write_scratch_config
from lakeloom.schemas import SQL
from lakeloom.silver.passengers import LazySilver, build_silver
from lakeloom.sources.base import FrameSource
from lakeloom.sources.extracts import Extracts

MONTH_ENDS = (utc(2024, 2, 1), utc(2024, 3, 1), utc(2024, 4, 1))


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, passengers, flights and bookings per day in ``passenger_summary``."""
    return daily_summary(*Extracts(spark, data_dir).sources())


def lake_apply_ticket_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a newer ticket snapshot to the stored bronze, silver and gold layers and return the gold diff."""
    extracts = Extracts(spark, data_dir)
    config_path = write_scratch_config(spark, inherited=extracts.source_paths())
    lake = Lake.from_config(
        spark, config_path, given_sources={SQL: FrameSource(extracts.tickets_snapshot)}
    )
    jobs.rebuild_silver(lake)
    jobs.export_gold(lake)
    return jobs.correct_tickets(lake)
