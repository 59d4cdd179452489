"""Ticket sales reports: the daily sales ledger and fare statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null
from lakeloom.functions.times import utc_day, utc_month, count_complete_periods
from lakeloom.operators.aggregates import max_row_per_key, summarise_values
from lakeloom.operators.as_of import as_of_join
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.schemas import BOOKING_KEYS, PRICE_TOTAL
from lakeloom.silver.tickets import (
    VERSION_ORDER,
    is_active,
    get_active_tickets,
    first_sale_time,
    with_string_passenger_id,
)
from lakeloom.storage.scratch import materialize


def ledger(tickets: DataFrame) -> DataFrame:
    """Return daily counts of sold and cancelled tickets, the revenue change and running totals.

    Each ticket's last version of the day is compared with its previous end-of-day version, so a price
    change contributes only the delta. Versions without a timestamp form the opening balance, under a
    null day. The final totals match the active tickets. Both windows hold one row per calendar day.
    """
    active_flag = is_active(F.col("status")).cast("int")
    active_revenue = F.zeroifnull("ticket_price") * active_flag
    ticket_window = Window.partitionBy("ticket_id").orderBy("sales_day")
    versions = tickets.select("ticket_id", *VERSION_ORDER, "status", "ticket_price")
    end_of_day_versions = max_row_per_key(
        versions.withColumn("sales_day", utc_day("fecha_actualizacion")),
        ["ticket_id", "sales_day"],
        VERSION_ORDER,
    )
    deltas = end_of_day_versions.select(
        "sales_day",
        (active_flag - F.zeroifnull(F.lag(active_flag).over(ticket_window))).alias(
            "tickets"
        ),
        (
            active_revenue - F.zeroifnull(F.lag(active_revenue).over(ticket_window))
        ).alias("revenue"),
    )
    cumulative_window = Window.orderBy("sales_day")
    return (
        deltas.groupBy("sales_day")
        .agg(
            F.count_if(F.col("tickets") > 0).alias("sold"),
            F.count_if(F.col("tickets") < 0).alias("cancelled"),
            F.sum("revenue").cast(PRICE_TOTAL).alias("revenue_change"),
        )
        .withColumn(
            "live_tickets",
            F.sum(F.col("sold") - F.col("cancelled")).over(cumulative_window),
        )
        .withColumn(
            "live_revenue",
            F.sum("revenue_change").over(cumulative_window).cast(PRICE_TOTAL),
        )
    )


def fares_by_lead(tickets: DataFrame, checkins: DataFrame) -> DataFrame:
    """Return the mean and median price by fare class and lead time (whole weeks from sale to next check-in)."""
    active_tickets = with_string_passenger_id(
        get_active_tickets(
            tickets,
            *BOOKING_KEYS,
            "fare_class",
            "ticket_price",
            sold_at=first_sale_time()
        )
    )
    columns = [*BOOKING_KEYS, "fare_class", "ticket_price", "sold_at"]
    sales = materialize(
        active_tickets.where(
            (F.col("ticket_price") > 0) & all_not_null(BOOKING_KEYS)
        ).select(*columns),
        "sales",
    )
    checkin_times = filter_valid_timestamps(
        checkins.select(*BOOKING_KEYS, "created_at"), "created_at"
    )
    sales_with_checkin = as_of_join(
        sales,
        checkin_times,
        BOOKING_KEYS,
        row_time="sold_at",
        update_time="created_at",
        forward=True,
    )

    lead_weeks = count_complete_periods(
        "sold_at", "created_at", timedelta(weeks=1)
    ).cast("int")
    sales_with_lead_time = sales_with_checkin.where(
        F.isnotnull("created_at")
    ).withColumn("lead_weeks", lead_weeks)
    summary = summarise_values(
        sales_with_lead_time, ["fare_class", "lead_weeks"], "ticket_price"
    )
    return summary.withColumnsRenamed(
        {"count": "tickets", "mean": "mean_price", "median": "median_price"}
    )


def fare_quantiles(tickets: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 of active ticket prices per fare class and month.

    Each estimate is an observed price within 0.1% of the target rank.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.approx_percentile(
        F.col("ticket_price").cast("double"), list(quantiles.values()), 1000
    )
    return (
        get_active_tickets(tickets, "fare_class", "ticket_price")
        .where(F.isnotnull("ticket_price"))
        .groupBy("fare_class", utc_month("fecha_actualizacion").alias("month_start"))
        .agg(
            F.count("*").alias("tickets"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)]
        )
    )
