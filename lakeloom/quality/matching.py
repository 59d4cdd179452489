"""Cross-source consistency checks, including match coverage and fan-out of the passenger join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null, union_all
from lakeloom.functions.text import name_without_formatting
from lakeloom.functions.times import utc_day, utc_month
from lakeloom.operators.aggregates import merge_salt
from lakeloom.operators.joins import lookup, skew_join
from lakeloom.schemas import BOOKING_KEYS, CSV, ROUTE_KEYS, SQL
from lakeloom.silver.tickets import with_string_passenger_id

# 2^14 hashes per sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14


def union_sources(checkins: DataFrame, tickets: DataFrame, *columns: str) -> DataFrame:
    """Union the given columns of check-ins and tickets, adding an ``is_checkin`` flag."""
    return union_all(
        df.select(*columns, F.lit(is_checkin).alias("is_checkin"))
        for df, is_checkin in (
            (checkins, True),
            (with_string_passenger_id(tickets), False),
        )
    )


def source_row_counts() -> list[Column]:
    """Return the ``checkin_rows`` and ``ticket_rows`` aggregates for the output of ``union_sources``."""
    return [
        F.count_if("is_checkin").alias("checkin_rows"),
        F.count_if(~F.col("is_checkin")).alias("ticket_rows"),
    ]


def flight_gaps(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame, delays: DataFrame
) -> DataFrame:
    """Return flights that are missing from a source or whose check-ins do not have exactly one route."""
    sources = {
        "checkin_rows": checkins.select("flight_id", *ROUTE_KEYS),
        "ticket_rows": tickets.select("flight_id"),
        "weather_rows": weather.select("flight_id"),
        "delay_rows": delays.select("flight_id"),
    }
    return (
        union_all(df.withColumn(name, F.lit(True)) for name, df in sources.items())
        .where(F.col("flight_id").isNotNull())
        .groupBy("flight_id", *ROUTE_KEYS)
        .agg(*[F.count(name).alias(name) for name in sources])
        .groupBy("flight_id")
        .agg(
            *[F.sum(name).alias(name) for name in sources],
            F.count_if(all_not_null(ROUTE_KEYS)).alias("routes")
        )
        .where((F.least(*sources) == 0) | (F.col("routes") != 1))
    )


def match_coverage(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count rows per source and load day that match the other source by booking, by passenger only, or not at all.

    Rows are pre-aggregated by key and day, so each window partition has at most two rows per calendar day.
    """

    def is_in_both_sources(*keys: str) -> Column:
        window = Window.partitionBy(*keys)
        return all_not_null(keys) & (
            F.min("is_checkin").over(window) != F.max("is_checkin").over(window)
        )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    row_count = F.col("count")
    remaining_count = F.col("count") - F.col("same_flight")
    has_id = F.isnotnull("passenger_id")
    return (
        union_sources(checkins, tickets, *BOOKING_KEYS, "delivered_at")
        .groupBy(*BOOKING_KEYS, "is_checkin", utc_day("delivered_at").alias("load_day"))
        .count()
        .withColumn("matches", is_in_both_sources(*BOOKING_KEYS))
        .groupBy("passenger_id", "is_checkin", "load_day")
        .agg(
            F.sum(row_count).alias("count"),
            sum_if(row_count, F.col("matches")).alias("same_flight"),
        )
        .withColumn("matches", is_in_both_sources("passenger_id"))
        .groupBy(
            F.when(F.col("is_checkin"), CSV).otherwise(SQL).alias("source"), "load_day"
        )
        .agg(
            sum_if(row_count, ~has_id).alias("no_id"),
            F.sum("same_flight").alias("same_flight"),
            sum_if(remaining_count, F.col("matches")).alias("passenger_only"),
            sum_if(row_count, has_id & ~F.col("matches")).alias("unmatched"),
        )
    )


def fanout_by_passenger(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count each passenger's silver rows and the check-in/ticket pairs whose flights differ.

    The fan-out is computed by multiplying per-booking counts, without materialising the joined rows.
    """
    combined = union_sources(checkins, tickets, *BOOKING_KEYS)
    weather_counts = weather.groupBy("flight_id").agg(F.count("*").alias("updates"))
    bookings = lookup(
        combined.groupBy(*BOOKING_KEYS).agg(*source_row_counts()),
        weather_counts,
        ["flight_id"],
        like=combined,
    )

    checkin_count = F.col("checkin_rows")
    ticket_count = F.col("ticket_rows")
    weather_fanout = F.coalesce("updates", F.lit(1))
    has_flight = F.isnotnull("flight_id").cast("int")
    total_checkins = F.sum(checkin_count)
    total_tickets = F.sum(ticket_count)
    is_matched = (
        F.isnotnull("passenger_id") & (total_checkins > 0) & (total_tickets > 0)
    )
    checkin_flight_rows = (
        F.sum(checkin_count * has_flight * weather_fanout) * total_tickets
    )
    ticket_flight_rows = F.sum(checkin_count * (1 - has_flight)) * F.sum(
        ticket_count * weather_fanout
    )
    unmatched_rows = F.sum((checkin_count + ticket_count) * weather_fanout)
    cross_flight_rows = F.sum(checkin_count * has_flight) * F.sum(
        ticket_count * has_flight
    ) - F.sum(checkin_count * has_flight * ticket_count)
    return bookings.groupBy("passenger_id").agg(
        total_checkins.alias("checkin_rows"),
        total_tickets.alias("ticket_rows"),
        F.when(is_matched, total_checkins * total_tickets)
        .otherwise(total_checkins + total_tickets)
        .alias("merged_rows"),
        F.when(is_matched, checkin_flight_rows + ticket_flight_rows)
        .otherwise(unmatched_rows)
        .alias("silver_rows"),
        F.when(is_matched, cross_flight_rows).otherwise(0).alias("cross_flight_rows"),
    )


def name_conflicts(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return bookings whose check-in and ticket names differ, classified as ``format`` or ``different``."""

    def select_names(df: DataFrame, alias: str) -> DataFrame:
        return df.where(all_not_null([*BOOKING_KEYS, "name"])).select(
            *BOOKING_KEYS, F.col("name").alias(alias)
        )

    checkin_names = select_names(checkins, "checkin_name")
    ticket_names = select_names(with_string_passenger_id(tickets), "ticket_name")
    checkin_name = F.col("checkin_name")
    ticket_name = F.col("ticket_name")
    conflicts = skew_join(
        checkin_names.distinct(),
        ticket_names.distinct(),
        BOOKING_KEYS,
        like=checkin_names,
        right_like=ticket_names,
    ).where(checkin_name != ticket_name)
    is_format_only = name_without_formatting(checkin_name) == name_without_formatting(
        ticket_name
    )
    return conflicts.withColumn(
        "kind", F.when(is_format_only, "format").otherwise("different")
    )


def source_overlap(checkins: DataFrame, tickets: DataFrame) -> DataFrame:
    """Estimate cumulative distinct passengers at each month end for each source, their union and intersection.

    Builds one theta sketch per source and month, then takes a running union over the months.
    """
    passenger_hash = F.when(F.isnotnull("passenger_id"), F.xxhash64("passenger_id"))
    running_window = Window.orderBy("month_start")
    sketches = (
        union_sources(checkins, tickets, "passenger_id", "delivered_at")
        .groupBy(utc_month("delivered_at").alias("month_start"), merge_salt())
        .agg(
            F.theta_sketch_agg(
                F.when(F.col("is_checkin"), passenger_hash), _SKETCH_BITS
            ).alias("checked_in"),
            F.theta_sketch_agg(
                F.when(~F.col("is_checkin"), passenger_hash), _SKETCH_BITS
            ).alias("ticketed"),
        )
        .groupBy("month_start")
        .agg(
            *[
                F.theta_union_agg(name, _SKETCH_BITS).alias(name)
                for name in ("checked_in", "ticketed")
            ]
        )
        .withColumns(
            {
                name: F.theta_union_agg(name, _SKETCH_BITS).over(running_window)
                for name in ("checked_in", "ticketed")
            }
        )
    )
    checkin_estimate = F.theta_sketch_estimate("checked_in")
    ticket_estimate = F.theta_sketch_estimate("ticketed")
    overlap_estimate = F.theta_sketch_estimate(
        F.theta_intersection("checked_in", "ticketed")
    )
    return sketches.select(
        "month_start",
        checkin_estimate.alias("checkin_passengers"),
        ticket_estimate.alias("ticket_passengers"),
        F.theta_sketch_estimate(
            F.theta_union("checked_in", "ticketed", _SKETCH_BITS)
        ).alias("all_passengers"),
        F.least(overlap_estimate, checkin_estimate, ticket_estimate).alias(
            "shared_passengers"
        ),
    )
