"""Incremental loads: append rows newer than the watermark, then log the new watermark."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.bronze.table import LOAD_NO, BronzeTable
from lakeloom.operators.conform import coerce_to_timestamp, newer_than
from lakeloom.sources.base import Source
from lakeloom.sources.csv_drop import CsvDrop
from lakeloom.storage.control_log import LogEntry

logger = logging.getLogger(__name__)

RECOVERED = "recovered"


def write_load(
    rows: DataFrame, bronze: BronzeTable, last_entry: LogEntry, load_no: int | None
) -> LogEntry | None:
    """Write the rows with their load number. Return the uncommitted log entry, or None if there are no rows."""
    load_no = last_entry.entry_no + 1 if load_no is None else load_no
    entry = bronze.write_batch(rows.withColumn(LOAD_NO, F.lit(load_no)), last_entry)
    return entry and replace(entry, load_no=load_no)


def commit_load(
    bronze: BronzeTable, entry: LogEntry | None, **entry_fields: object
) -> LogEntry | None:
    """Commit the batch from ``write_load``, if any, setting ``entry_fields`` on its log entry."""
    if entry is None:
        logger.info("Source %s has no new rows.", bronze.source)
    else:
        bronze.commit(entry := replace(entry, **entry_fields))
        logger.info(
            "Loaded %d rows of source %s, up to %s.",
            entry.row_count,
            bronze.source,
            entry.mark,
        )
    return entry


def stage(
    source: Source, bronze: BronzeTable, load_no: int | None = None
) -> LogEntry | None:
    """Run the write phase of ``load``. The new rows are not visible to readers until ``bronze.commit``."""
    last_entry = bronze.resume()
    new_df = newer_than(
        source.read(bronze.spark, last_entry.mark), bronze.cursor, last_entry.mark
    )
    return write_load(new_df, bronze, last_entry, load_no)


def load(
    source: Source, bronze: BronzeTable, load_no: int | None = None
) -> LogEntry | None:
    """Append the rows strictly after the watermark and log their latest timestamp as the new watermark.

    The source is read once. A load without new rows is a no-op that returns None, so it is always
    safe to rerun.

    Args:
        load_no: the load number to tag the rows with, such as the scheduler's run number. Defaults
            to the log entry number.
    """
    return commit_load(bronze, stage(source, bronze, load_no))


def load_all(rows: DataFrame, bronze: BronzeTable) -> LogEntry | None:
    """Append the rows regardless of the watermark, for example when a delivery is known to be new."""
    return commit_load(bronze, write_load(rows, bronze, bronze.resume(), load_no=None))


def load_new_files(drop: CsvDrop, bronze: BronzeTable) -> LogEntry | None:
    """Load incrementally like ``load``, skipping files that cannot contain rows after the watermark.

    Each load saves a listing of the landing zone. All rows in those files are at or before that load's
    watermark, so the files are skipped unless they change or the watermark is rewound.
    """
    spark, last_entry = bronze.spark, bronze.resume()
    history = (
        [last_entry]
        if last_entry.receipt and not last_entry.step
        else bronze.log.history(bronze.source)
    )
    receipts = [
        entry.receipt
        for entry in history
        if entry.receipt and not entry.step and entry.mark <= last_entry.mark
    ]
    # Spark lists the directory once, when the DataFrame is created, so the receipt excludes files that arrive later.
    listing_df = pending_df = drop.listing(spark)
    if receipts:
        pending_df = listing_df.join(
            spark.read.schema(listing_df.schema).parquet(receipts[-1]),
            listing_df.columns,
            "left_anti",
        )
    paths = [file.path for file in pending_df.select("path").collect()]
    if not paths:
        return commit_load(bronze, None)
    new_df = newer_than(drop.read(spark, only=paths), bronze.cursor, last_entry.mark)
    entry = write_load(new_df, bronze, last_entry, load_no=None)
    return commit_load(
        bronze, entry, receipt=entry and bronze.keep_receipt(listing_df.coalesce(1))[0]
    )


def load_with_lookback(
    source: Source,
    bronze: BronzeTable,
    key_columns: Sequence[str],
    lookback: timedelta,
    load_no: int | None = None,
) -> LogEntry | None:
    """Load incrementally like ``load``, also backfilling late-arriving rows up to ``lookback`` before the watermark.

    Rows are deduplicated on ``key_columns``; rows that share a key must be duplicates. Rows that a regular
    load would have missed are flagged ``recovered``. The watermark never moves backwards.
    """
    last_entry = bronze.resume()
    lookback_start = last_entry.mark - lookback
    recent_df = newer_than(
        source.read(bronze.spark, lookback_start), bronze.cursor, lookback_start
    )
    existing_keys = bronze.newer_than(lookback_start).select(*key_columns)
    new_df = (
        recent_df.dropDuplicates(list(key_columns))
        .join(existing_keys, list(key_columns), "left_anti")
        .select(*recent_df.columns)
    )
    flagged_df = new_df.withColumn(
        RECOVERED, coerce_to_timestamp(new_df, bronze.cursor) <= F.lit(last_entry.mark)
    )
    return commit_load(bronze, write_load(flagged_df, bronze, last_entry, load_no))


def load_stream_batch(
    rows: DataFrame, batch_id: int, bronze: BronzeTable, stream_id: str
) -> LogEntry | None:
    """Append a streaming micro-batch regardless of the watermark, unless it has already been committed.

    A stream with a new checkpoint gets a new id and reprocesses all files. It is rejected while bronze
    contains rows from another stream, because it would duplicate them.
    """
    last_entry = bronze.resume()
    history = (
        [last_entry]
        if last_entry.stream_id == stream_id
        else bronze.log.history(bronze.source)
    )
    stream_entries = [entry for entry in history if entry.stream_batch is not None]
    if any(
        (entry.stream_id, entry.stream_batch) == (stream_id, batch_id)
        for entry in stream_entries
    ):
        return None
    if (
        stream_entries
        and stream_entries[-1].stream_id != stream_id
        and bronze.live_entries()
    ):
        raise RuntimeError(
            f"Source {bronze.source} was streamed with another checkpoint. Restore it, or rewind to 1970-01-01."
        )
    return commit_load(
        bronze,
        write_load(rows, bronze, last_entry, None),
        stream_batch=batch_id,
        stream_id=stream_id,
    )


def with_load_marks(bronze: BronzeTable) -> DataFrame:
    """Read bronze and add ``load_mark``, the watermark logged by each row's load. The log has one row per load."""
    log_df = bronze.log.read().where(
        (F.col("fuente") == bronze.source) & F.col(LOAD_NO).isNotNull()
    )
    watermarks_df = log_df.groupBy(LOAD_NO).agg(
        F.max("ultima_fecha").alias("load_mark")
    )
    bronze_df = bronze.read()
    return bronze_df.join(F.broadcast(watermarks_df), LOAD_NO, "left").select(
        *bronze_df.columns, "load_mark"
    )
