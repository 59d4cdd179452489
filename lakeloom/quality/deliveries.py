"""Metrics on the rows each daily load received, ingested and silently dropped."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeloom.frames import union_all, with_column_computed_once
from lakeloom.functions.times import (
    EPOCH,
    shift_timestamp,
    utc_day,
    count_complete_periods,
)
from lakeloom.operators.aggregates import summarise_values
from lakeloom.operators.conform import coerce_to_timestamp
from lakeloom.schemas import API, BOOKING_KEYS, CSV, CURSOR_COLUMNS, SQL

_LOAD_KEYS = ["source", "load_day"]
_BASELINE_WEEKS = 4


def _load_day_window() -> WindowSpec:
    return Window.partitionBy("source").orderBy("load_day")


def union_deliveries(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame
) -> DataFrame:
    """Union all sources into a common schema that includes each row's event time and load day."""
    sources = {
        CSV: checkins,
        SQL: tickets,
        API: weather.withColumn("passenger_id", F.lit(None)),
    }
    return union_all(
        df.select(
            F.lit(source).alias("source"),
            F.col("passenger_id").cast("string"),
            "flight_id",
            coerce_to_timestamp(df, CURSOR_COLUMNS[source]).alias("row_time"),
            "delivered_at",
            utc_day("delivered_at").alias("load_day"),
        )
        for source, df in sources.items()
    )


def _with_watermarks(deliveries: DataFrame) -> DataFrame:
    """Add the watermarks before and after each row's load.

    The watermark table has only one row per source and day, so it is broadcast to avoid
    shuffling the delivered rows.
    """
    watermarks = (
        deliveries.groupBy(*_LOAD_KEYS)
        .agg(F.greatest(F.max("row_time"), F.lit(EPOCH)).alias("mark_after"))
        .withColumn("mark_after", F.max("mark_after").over(_load_day_window()))
        .withColumn(
            "mark_before",
            F.coalesce(F.lag("mark_after").over(_load_day_window()), F.lit(EPOCH)),
        )
    )
    return deliveries.join(F.broadcast(watermarks), _LOAD_KEYS, "left")


def build_load_history(deliveries: DataFrame) -> DataFrame:
    """Return the watermarks and counts of loaded, late and null-timestamp rows per source and load day."""
    event_time = F.col("row_time")
    watermark = F.col("mark_before")
    return (
        _with_watermarks(deliveries)
        .groupBy(*_LOAD_KEYS, "mark_before", "mark_after")
        .agg(
            F.count("*").alias("delivered_rows"),
            F.count_if(event_time > watermark).alias("loaded_rows"),
            F.count_if(event_time <= watermark).alias("late_rows"),
            F.count_if(event_time.isNull()).alias("untimed_rows"),
        )
    )


def find_late_rows(deliveries: DataFrame) -> DataFrame:
    """Return the rows that daily loads skip because their event time is at or before the watermark on arrival."""
    late_rows = _with_watermarks(deliveries).where(
        F.col("row_time") <= F.col("mark_before")
    )
    return late_rows.select(
        "source",
        *BOOKING_KEYS,
        "row_time",
        "delivered_at",
        F.col("mark_before").alias("mark")
    )


def compute_lookback_recovery(
    deliveries: DataFrame, hours: Sequence[int] = (1, 6, 24, 72, 168, 720)
) -> DataFrame:
    """Count the rows that each lookback window would recover, for each source with late rows.

    The lookback window is re-read on every daily load, so this helps weigh recovery against that cost.
    """
    recovery_aggs = [
        F.struct(
            F.lit(lookback).alias("lookback_hours"),
            F.count_if(
                F.col("row_time") > shift_timestamp("mark", -timedelta(hours=lookback))
            ).alias("recovered_rows"),
        )
        for lookback in hours
    ]
    return (
        find_late_rows(deliveries)
        .groupBy("source")
        .agg(F.count("*").alias("late_rows"), F.array(*recovery_aggs).alias("choices"))
        .select("source", F.inline("choices"), "late_rows")
        .withColumn("recovered_share", F.col("recovered_rows") / F.col("late_rows"))
    )


def compute_delivery_lag(deliveries: DataFrame) -> DataFrame:
    """Summarise the lag from event time to delivery, in whole minutes, per source and week.

    Rows are excluded if their event time is null, at or before the epoch, or after their delivery.
    """
    event_time, lag = F.col("row_time"), F.col("lag")
    lags = (
        with_column_computed_once(deliveries, "row_time", event_time)
        .where((event_time > F.lit(EPOCH)) & (event_time <= F.col("delivered_at")))
        .withColumn("load_week", F.trunc("load_day", "week"))
        .withColumn(
            "lag",
            count_complete_periods(event_time, "delivered_at", timedelta(minutes=1)),
        )
    )
    summary = summarise_values(
        lags,
        ["source", "load_week"],
        "lag",
        within_hour=lag < 60,
        within_day=lag < 24 * 60,
    )
    return summary.withColumnsRenamed(
        {"count": "timed_rows", "mean": "mean_minutes", "median": "median_minutes"}
    )


def detect_volume_anomalies(deliveries: DataFrame) -> DataFrame:
    """Compare each source's daily row count with the median for the same weekday in recent weeks.

    Days between deliveries are included with a count of zero.
    """
    gap_end_day = F.coalesce(
        F.date_sub(F.lead("load_day").over(_load_day_window()), 1), F.col("load_day")
    )
    daily_counts = (
        deliveries.groupBy(*_LOAD_KEYS)
        .count()
        .withColumn("until", gap_end_day)
        .withColumn("day", F.explode(F.sequence("load_day", "until")))
        .select(
            "source",
            F.col("day").alias("load_day"),
            F.when(F.col("day") == F.col("load_day"), F.col("count"))
            .otherwise(0)
            .alias("delivered_rows"),
        )
    )
    row_count = F.col("delivered_rows")
    baseline = F.col("usual_rows")
    prior_counts = F.col("earlier")
    weekday_counts = [
        F.lag(row_count, 7 * (week + 1)).over(_load_day_window())
        for week in range(_BASELINE_WEEKS)
    ]
    median = (
        prior_counts[(_BASELINE_WEEKS - 1) // 2] + prior_counts[_BASELINE_WEEKS // 2]
    ) / 2
    volume_status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn("earlier", F.sort_array(F.array(*weekday_counts)))
        .withColumn("usual_rows", F.when(F.forall(prior_counts, F.isnotnull), median))
        .select(*_LOAD_KEYS, row_count, baseline, volume_status.alias("verdict"))
    )
