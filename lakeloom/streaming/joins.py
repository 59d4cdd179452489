"""Stream-stream outer joins where matching rows may arrive arbitrarily far apart.

Spark's built-in stream-stream outer join needs a watermark to emit unmatched rows, and keeps a key's
state in one task. Here each micro-batch is joined with the stored history using the skew-tolerant
batch joins. Only new results are written, along with a list of the unmatched rows they retract.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.concurrency import run_concurrently
from lakeloom.frames import union_all
from lakeloom.functions.times import period_number, shift_timestamp
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.operators.joins import lookup, skew_join, reconcile
from lakeloom.operators.key_filter import narrow
from lakeloom.schemas import BOOKING_KEYS, TIMESTAMP, STRING, make_schema
from lakeloom.silver.passengers import (
    MERGED_SCHEMA,
    CONFORMED_WEATHER_SCHEMA,
    conform_checkins,
    conform_tickets,
)
from lakeloom.storage.versioned_table import VersionedTable
from lakeloom.streaming.running import OUTPUT_TABLE, StreamSink

_NOTIFICATIONS_SCHEMA = make_schema(
    passenger_id=STRING,
    flight_id=STRING,
    created_at=TIMESTAMP,
    weather_conditions=STRING,
    updated_at=TIMESTAMP,
)


@dataclass(frozen=True)
class _JoinSide:
    """One stream's rows in a micro-batch, and at least those earlier rows that share a join key with the batch."""

    new: DataFrame
    old: DataFrame

    @property
    def all(self) -> DataFrame:
        return self.new.union(self.old)


# Takes the left and right sides; returns the groups of stored rows to retract and the rows to insert.
_JoinStep = Callable[[_JoinSide, _JoinSide], tuple[DataFrame, DataFrame]]


def _run_incremental_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    join_step: _JoinStep,
    output_table: VersionedTable,
    sink: StreamSink,
) -> DataFrame:
    """Join the two streams incrementally and return the full result.

    Input rows are stored clustered by side and the first join key. A key named ``period`` identifies a
    time bucket. A micro-batch spans few buckets, so the stored rows of all others are pruned from the scan.
    """
    combined_df = union_all(
        [
            left.withColumn("is_left", F.lit(True)),
            right.withColumn("is_left", F.lit(False)),
        ]
    )
    history_table = replace(
        sink.table(left.sparkSession, "arrivals", combined_df.schema),
        cluster_by=["is_left", join_keys[0]],
    )

    def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.where("is_left").select(*left.columns), df.where(
            ~F.col("is_left")
        ).select(*right.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(batch_df, batch_id)
        new_df = history_table.written_in(batch_id)
        history_df = history_table.read(before=batch_id)
        if batch_id and "period" in join_keys:
            # Safe to collect: the calendar range bounds the number of periods.
            (periods,) = new_df.agg(F.collect_set("period")).first()
            history_df = history_df.where(
                f"period IN ({', '.join(map(str, periods)) or 'NULL'})"
            )
        output_table.replace_groups(
            *join_step(
                *map(
                    _JoinSide,
                    split_sides(new_df),
                    split_sides(narrow(history_df, new_df, join_keys)),
                )
            ),
            batch_id,
        )

    sink.for_each_batch(combined_df, process_batch)
    return output_table.read()


def get_merged_table(spark: SparkSession, sink: StreamSink) -> VersionedTable:
    """Return the output table of ``merge_by_passenger``."""
    return replace(
        sink.table(spark, OUTPUT_TABLE, MERGED_SCHEMA), groups=["passenger_id"]
    )


def merge_by_passenger(
    checkins: DataFrame, tickets: DataFrame, sink: StreamSink
) -> DataFrame:
    """Maintain and return the full outer join of check-ins and tickets by passenger.

    Uses the same rule as the silver layer. A row stays unmatched until its passenger appears in the other stream.
    """
    spark = checkins.sparkSession
    join_keys = ["passenger_id"]

    def join_batch(left: _JoinSide, right: _JoinSide) -> tuple[DataFrame, DataFrame]:
        joins = [
            partial(reconcile, left.new, right.all, join_keys, "left"),
            partial(reconcile, left.old, right.new, join_keys, "inner"),
            partial(
                lookup,
                right.new,
                left.all.select(*join_keys).distinct(),
                join_keys,
                "left_anti",
            ),
        ]
        inputs_by_flag = {
            "had_left": left.old,
            "had_right": right.old,
            "gets_left": left.new,
            "gets_right": right.new,
        }
        newly_matched_df = (
            union_all(
                df.select(*join_keys, F.lit(1).alias(flag)).dropna()
                for flag, df in inputs_by_flag.items()
            )
            .groupBy(*join_keys)
            .agg(*[(F.count(flag) > 0).alias(flag) for flag in inputs_by_flag])
            .where(
                "had_left != had_right AND (had_left OR gets_left) AND (had_right OR gets_right)"
            )
        )
        return newly_matched_df, union_all(run_concurrently(spark, joins))

    return _run_incremental_join(
        conform_checkins(checkins),
        conform_tickets(tickets),
        join_keys,
        join_batch,
        get_merged_table(spark, sink),
        sink,
    )


def weather_after_checkin(
    checkins: DataFrame,
    weather: DataFrame,
    sink: StreamSink,
    within: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Maintain a left join of each check-in to its flight's weather updates up to ``within`` after it.

    A check-in with no matching update appears once, with null weather columns.
    """
    spark = checkins.sparkSession
    has_flight = F.isnotnull("flight_id")
    join_keys = ["period", "flight_id"]
    flight_time_keys = ["flight_id", "created_at"]
    checkins = filter_valid_timestamps(
        checkins.where(has_flight).select(*BOOKING_KEYS, "created_at"), "created_at"
    )
    weather = filter_valid_timestamps(
        weather.where(has_flight).select(*CONFORMED_WEATHER_SCHEMA.names), "updated_at"
    )

    def interval_join(left: DataFrame, right: DataFrame) -> DataFrame:
        in_interval = F.col("updated_at").between(
            F.col("created_at"), shift_timestamp("created_at", within)
        )
        return skew_join(left, right, join_keys).where(in_interval)

    def join_batch(left: _JoinSide, right: _JoinSide) -> tuple[DataFrame, DataFrame]:
        matched_new_df, matched_old_df = run_concurrently(
            spark,
            [
                partial(interval_join, left.new, right.all),
                partial(interval_join, left.old, right.new),
            ],
        )
        unmatched_df = lookup(
            left.new,
            matched_new_df.select(*flight_time_keys).distinct(),
            flight_time_keys,
            "left_anti",
        )
        return matched_old_df.withColumn(
            "updated_at", F.lit(None).cast(TIMESTAMP)
        ), union_all([matched_new_df, matched_old_df, unmatched_df])

    # An update can only match check-ins from the same period or the previous one.
    period = period_number("updated_at", within)
    return _run_incremental_join(
        checkins.withColumn("period", period_number("created_at", within)),
        weather.withColumn("period", F.explode(F.array(period - 1, period))),
        join_keys,
        join_batch,
        replace(
            sink.table(spark, OUTPUT_TABLE, _NOTIFICATIONS_SCHEMA),
            groups=[*flight_time_keys, "updated_at"],
        ),
        sink,
    )
