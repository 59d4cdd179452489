"""Check-in streaming jobs. Each runs with a ``StreamSink`` and returns its cumulative output."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.bronze.loading import load_stream_batch
from lakeloom.bronze.table import BronzeTable
from lakeloom.functions.times import EPOCH, shift_timestamp, utc_hour
from lakeloom.operators.conform import newer_than, filter_valid_timestamps
from lakeloom.schemas import CHECKIN_HEADER
from lakeloom.sources.csv_drop import CsvDrop
from lakeloom.streaming.running import StreamSink

# A check-in is late if it is delivered more than this long after it was created.
LATENESS_THRESHOLD = timedelta(hours=2)


def stream_to_bronze(
    landing_zone: CsvDrop,
    bronze: BronzeTable,
    sink: StreamSink,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Append every check-in with a valid timestamp to bronze, logging one load per micro-batch.

    Progress is tracked per file, not by high-water mark, so old files are not reread and late rows are still loaded.
    """

    def load_batch(new_files_df: DataFrame, batch_id: int) -> None:
        batch_df = landing_zone.read(
            bronze.spark, only=[file.path for file in new_files_df.collect()]
        )
        load_stream_batch(
            newer_than(batch_df, landing_zone.cursor, EPOCH),
            batch_id,
            bronze,
            sink.stream_id(bronze.spark),
        )

    sink.for_each_batch(
        landing_zone.arrivals(bronze.spark, files_per_batch), load_batch
    )
    return bronze.read()


def pass_on_once(checkins: DataFrame, sink: StreamSink) -> DataFrame:
    """Deduplicate and append check-ins, regardless of when duplicates arrive or how their timestamps are formatted.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. A check-in is new if all its occurrences come from the same micro-batch.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    deduplicated_df = (
        filter_valid_timestamps(checkins.select(*CHECKIN_HEADER), "created_at")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*CHECKIN_HEADER)
        .agg(is_new.alias("is_new"))
    )
    return sink.store_changes(deduplicated_df.where("is_new").drop("is_new"))


def count_by_airport_and_hour(checkins: DataFrame, sink: StreamSink) -> DataFrame:
    """Maintain total and late check-in counts per airport and event-time hour."""
    is_late = F.col("delivered_at") > shift_timestamp("created_at", LATENESS_THRESHOLD)
    counts_df = (
        filter_valid_timestamps(
            checkins.select("origin", "created_at", "delivered_at"), "created_at"
        )
        .groupBy("origin", utc_hour("created_at").alias("hour_start"))
        .agg(F.count("*").alias("checkins"), F.count_if(is_late).alias("late_checkins"))
    )
    return sink.store_changes(counts_df, ["origin", "hour_start"])
