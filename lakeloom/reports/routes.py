"""Traffic and revenue by route. Routes are directed, and airport codes are compared without normalization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lakeloom.frames import all_not_null, create_literal_df, union_all
from lakeloom.functions.text import repaired_id
from lakeloom.functions.times import utc_day, utc_month
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.reports.flights import DELAY_GRACE_MINUTES
from lakeloom.schemas import (
    BOOKING_KEYS,
    DATE,
    LONG,
    PRICE_TOTAL,
    ROUTE_KEYS,
    STRING,
    make_schema,
)
from lakeloom.silver.flights import (
    get_flight_routes,
    compute_mean_delays,
    get_most_common_routes,
)
from lakeloom.silver.identity import PLACEHOLDER_IDS
from lakeloom.silver.tickets import get_active_tickets
from lakeloom.storage.scratch import materialize

ROUTE_DAY_SKETCHES_SCHEMA = make_schema(
    origin=STRING,
    destination=STRING,
    checkin_day=DATE,
    checkin_rows=LONG,
    passengers=BinaryType(),
)

# 2^13 HyperLogLog registers take at most 4 KB and give a standard error of about 1.2%.
_SKETCH_BITS = 13


def daily_traffic(checkins: DataFrame) -> DataFrame:
    """Count distinct check-ins, passengers and flights per route and day, with a rolling 7-day check-in total."""
    rolling_7d_window = (
        Window.partitionBy(*ROUTE_KEYS)
        .orderBy(F.unix_date("checkin_day"))
        .rangeBetween(-6, 0)
    )
    return (
        filter_valid_timestamps(
            checkins.where(all_not_null(ROUTE_KEYS)).select(
                *BOOKING_KEYS, *ROUTE_KEYS, "created_at"
            ),
            "created_at",
        )
        .distinct()
        .groupBy(*ROUTE_KEYS, utc_day("created_at").alias("checkin_day"))
        .agg(
            F.count("*").alias("checkins"),
            F.count_distinct("passenger_id").alias("passengers"),
            F.count_distinct("flight_id").alias("flights"),
        )
        .withColumn("checkins_7d", F.sum("checkins").over(rolling_7d_window))
    )


def busiest_by_month(checkins: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's ``top`` routes by bookings, with their share and previous month's bookings."""
    required_columns = [*BOOKING_KEYS, *ROUTE_KEYS]
    traffic = materialize(
        filter_valid_timestamps(
            checkins.where(all_not_null(required_columns)), "created_at"
        )
        .groupBy(utc_month("created_at").alias("month_start"), *ROUTE_KEYS)
        .agg(F.count_distinct(*BOOKING_KEYS).alias("bookings")),
        "traffic",
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy(*ROUTE_KEYS).orderBy(month_index).rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("bookings"), *ROUTE_KEYS
    )
    return (
        traffic.withColumn(
            "previous_bookings",
            F.zeroifnull(F.sum("bookings").over(previous_month_window)),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .where(F.col("route_rank") <= top)
        .join(
            traffic.groupBy("month_start").agg(F.sum("bookings").alias("total")),
            "month_start",
        )
        .withColumn("share", F.col("bookings") / F.col("total"))
        .select(
            "month_start",
            "route_rank",
            *ROUTE_KEYS,
            "bookings",
            "share",
            "previous_bookings"
        )
    )


def revenue_rollup(tickets: DataFrame, checkins: DataFrame) -> DataFrame:
    """Roll up active tickets and revenue by origin, route and fare class, with ``depth`` as the grouping level.

    Unlike the prices in silver, each ticket is counted once, using its current version.
    """
    dimensions = [*ROUTE_KEYS, "fare_class"]
    price = F.col("ticket_price")
    sales = (
        get_active_tickets(tickets, "flight_id", "fare_class", "ticket_price")
        .groupBy("flight_id", "fare_class")
        .agg(
            F.count("*").alias("tickets"),
            F.count(price).alias("priced"),
            F.sum(price).alias("paid"),
        )
    )
    # Spark's rollup emits no grand total for empty input, so always include a row with zero tickets.
    placeholder_row = create_literal_df(
        tickets.sparkSession, make_schema(tickets=LONG), [{"tickets": 0}]
    )
    return (
        union_all(
            [
                sales.join(get_flight_routes(checkins), "flight_id", "left"),
                placeholder_row,
            ]
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("tickets").alias("tickets"),
            F.sum("paid").cast(PRICE_TOTAL).alias("revenue"),
            F.try_divide(F.sum("paid").cast("double"), F.sum("priced")).alias(
                "average_price"
            ),
        )
        .where("tickets > 0 OR depth = 0")
        .select("depth", *dimensions, "tickets", "revenue", "average_price")
    )


def punctuality(checkins: DataFrame, delays: DataFrame) -> DataFrame:
    """Compute on-time performance and passenger counts per route, for flights with a delay report.

    Each flight is assigned its most common route. Its passengers are deduplicated by normalized ID, or
    by name if the ID is missing or a placeholder (e.g. walk-ups). ``passenger_delay_hours`` weights each
    delay by passenger count, so full flights contribute more than empty ones. Early flights contribute zero.
    """
    delay = F.col("delay")
    passengers = F.col("passengers")
    normalized_id = F.col("person")
    has_valid_id = normalized_id.isNotNull() & ~normalized_id.isin("", *PLACEHOLDER_IDS)
    passenger_counts = (
        checkins.withColumn(
            "person", F.coalesce(repaired_id(F.col("passenger_id")), "passenger_id")
        )
        .select(
            "flight_id",
            has_valid_id,
            F.when(has_valid_id, normalized_id).otherwise(F.col("name")),
        )
        .distinct()
        .groupBy("flight_id")
        .agg(F.count("*").alias("passengers"))
    )
    return (
        get_most_common_routes(checkins)
        .join(passenger_counts, "flight_id")
        .join(compute_mean_delays(delays), "flight_id")
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("flights"),
            F.sum(passengers).alias("passengers"),
            (F.count_if(delay <= DELAY_GRACE_MINUTES) / F.count("*")).alias(
                "on_time_share"
            ),
            F.avg(delay).alias("mean_delay"),
            (F.sum(F.greatest(delay, F.lit(0.0)) * passengers) / 60).alias(
                "passenger_delay_hours"
            ),
        )
    )


def sketch_route_days(checkins: DataFrame) -> DataFrame:
    """Return the check-in row count and a mergeable HyperLogLog sketch of passengers per route and day."""
    return (
        filter_valid_timestamps(
            checkins.where(all_not_null(["passenger_id", *ROUTE_KEYS])), "created_at"
        )
        .groupBy(*ROUTE_KEYS, utc_day("created_at").alias("checkin_day"))
        .agg(
            F.count("*").alias("checkin_rows"),
            # Hash IDs first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("passenger_id"), _SKETCH_BITS).alias(
                "passengers"
            ),
        )
    )


def estimate_distinct_passengers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct passengers per route and month, plus all-time totals with a null ``month_start``."""
    return (
        sketches.withColumn("month_start", F.trunc("checkin_day", "month"))
        .groupingSets(
            [[*ROUTE_KEYS, "month_start"], [*ROUTE_KEYS]], *ROUTE_KEYS, "month_start"
        )
        .agg(
            F.sum("checkin_rows").alias("checkin_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("passengers")).alias("passengers"),
        )
    )
