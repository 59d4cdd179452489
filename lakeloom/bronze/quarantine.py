"""Quarantine check-ins with invalid timestamps outside bronze so they can be inspected and fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.bronze.loading import load
from lakeloom.bronze.table import BronzeTable
from lakeloom.concurrency import run_concurrently
from lakeloom.functions.times import EPOCH
from lakeloom.operators.conform import with_timestamp
from lakeloom.schemas import CHECKINS_SCHEMA, STRING, make_schema
from lakeloom.sources.base import FrameSource
from lakeloom.storage.control_log import LogEntry
from lakeloom.storage.versioned_table import VersionedTable

QUARANTINE_SCHEMA = StructType([*CHECKINS_SCHEMA, *make_schema(reason=STRING)])


def validate_checkins(checkins_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split check-ins into valid rows with a parsed timestamp and rejected rows with a ``reason``.

    A regular load silently drops rows without a usable timestamp, and a single future-dated row
    advances the watermark so far that later loads pick up nothing.
    """
    timestamp = F.col("_instant")
    reason = (
        F.when(F.coalesce(F.trim("created_at"), F.lit("")) == "", "missing_time")
        .when(timestamp.isNull(), "unreadable_time")
        .when(timestamp <= F.lit(EPOCH), "not_after_epoch")
        .when(timestamp > F.col("delivered_at"), "future_time")
    )
    flagged_df = with_timestamp(checkins_df, "created_at", "_instant").withColumn(
        "reason", reason
    )
    valid_df = (
        flagged_df.where(F.col("reason").isNull())
        .withColumn("created_at", timestamp)
        .drop("_instant", "reason")
    )
    return valid_df, flagged_df.where(F.col("reason").isNotNull()).drop("_instant")


def load_with_quarantine(
    checkins_df: DataFrame, bronze: BronzeTable, quarantine: VersionedTable
) -> LogEntry | None:
    """Load the valid rows and overwrite the quarantine with the rejected ones. Only valid rows set the watermark.

    Pass all check-ins in the landing zone, so that fixed or withdrawn rows are removed from the quarantine.
    """
    valid_df, rejected_df = validate_checkins(bronze.admitted(checkins_df))
    writes = [
        lambda: load(FrameSource(lambda: valid_df), bronze),
        lambda: quarantine.overwrite(rejected_df),
    ]
    return run_concurrently(bronze.spark, writes)[0]
