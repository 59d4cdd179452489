"""Tests of reports and data quality checks on inputs small enough to verify by hand. All people are fictional."""

from datetime import date
from decimal import Decimal

from lakeloom.quality.deliveries import (
    union_deliveries,
    compute_delivery_lag,
    compute_lookback_recovery,
)
from lakeloom.quality.reconciliation import audit_days
from lakeloom.quality.tickets import double_sales, price_outliers
from lakeloom.reports.flights import alert_exposure
from lakeloom.reports.routes import punctuality
from lakeloom.reports.sales import ledger
from lakeloom.schemas import (
    CHECKINS_SCHEMA,
    FLIGHT_DELAYS_SCHEMA,
    TICKETS_SCHEMA,
    WEATHER_SCHEMA,
)
from lakeloom.silver.flights import route_repairs
from tests.support import assert_rows, utc_timestamp, table


def make_ticket_version(version_id, ticket_id, price="100", day=1, **extra_fields):
    updated_at = day and utc_timestamp(f"2024-01-{day:02}")
    return (
        dict(
            version_id=version_id,
            ticket_id=ticket_id,
            ticket_price=Decimal(price),
            fecha_actualizacion=updated_at,
        )
        | extra_fields
    )


def deliveries(spark, *timestamp_pairs):
    """Build a DataFrame of ticket deliveries from ``(updated_at, delivered_at)`` pairs."""
    rows = [
        {
            "fecha_actualizacion": updated_at and utc_timestamp(updated_at),
            "delivered_at": utc_timestamp(delivered_at),
        }
        for updated_at, delivered_at in timestamp_pairs
    ]
    return union_deliveries(
        table(spark, CHECKINS_SCHEMA),
        table(spark, TICKETS_SCHEMA, *rows),
        table(spark, WEATHER_SCHEMA),
    )


def test_punctuality_uses_most_common_route_and_counts_each_walk_up_passenger(spark):
    checkins_df = table(
        spark,
        CHECKINS_SCHEMA,
        ("7", "Ana", "FL1", "AAA", "BBB"),
        ("007", "ANA", "FL1", "aaa", "bbb"),
        ("9999999999", "Bo", "FL1", "BBB", "AAA"),
        ("9999999999", "Cy", "FL1", "AAA", "BBB"),
        ("9999999999", "Cy", "FL1", "AAA", "BBB"),
        ("9999999999", "Di", "FL1", None, None),
        ("8", "Eli", "FL2", "AAA", "BBB"),
        ("9", "Flo", "FL3", "AAA", "CCC"),
    )
    delays_df = table(
        spark,
        FLIGHT_DELAYS_SCHEMA,
        ("FL1", 20),
        ("FL1", 40),
        ("FL2", -10),
        ("FL3", None),
    )
    assert_rows(
        punctuality(checkins_df, delays_df), [("AAA", "BBB", 2, 5, 0.5, 10.0, 2.0)]
    )


def test_route_repairs_use_most_common_checkin_route(spark):
    routes = [
        ("AAA", "BBB"),
        ("aaa ", "bbb"),
        ("aaa ", "bbb"),
        ("BBB", "AAA"),
        ("BBB", "AAA"),
        ("AAA", "ZZZ"),
        ("AAA", None),
    ]
    repairs_df = route_repairs(
        table(
            spark, CHECKINS_SCHEMA, *[(None, None, "FL1", *route) for route in routes]
        )
    )
    expected = [
        ("aaa ", "bbb", "spelling", 2),
        ("BBB", "AAA", "swapped", 2),
        ("AAA", "ZZZ", "other", 1),
    ]
    assert_rows(
        repairs_df, [("FL1", *row[:2], "AAA", "BBB", *row[2:]) for row in expected]
    )


def test_longer_lookback_recovers_more_late_rows(spark):
    late_arrivals = [
        (updated_at, "2024-01-11")
        for updated_at in (
            "2024-01-10 11:30",
            "2024-01-10 11:00",
            "2024-01-09 13:00",
            "2024-01-01",
        )
    ]
    recovery_df = compute_lookback_recovery(
        deliveries(spark, ("2024-01-10 12:00", "2024-01-10 13:00"), *late_arrivals),
        hours=(1, 24),
    )
    assert_rows(recovery_df, [("sql", 1, 1, 4, 0.25), ("sql", 24, 3, 4, 0.75)])


def test_delivery_lag_excludes_invalid_timestamps(spark):
    update_times = [
        "2024-01-10 11:50",
        "2024-01-10 11:00",
        "2024-01-09 10:20",
        None,
        "1970-01-01",
        "2042-01-01",
    ]
    lag_df = compute_delivery_lag(
        deliveries(
            spark, *[(updated_at, "2024-01-10 12:00") for updated_at in update_times]
        )
    )
    columns = (
        "source",
        "load_week",
        "timed_rows",
        "mean_minutes",
        "median_minutes",
        "within_hour",
        "within_day",
    )
    assert_rows(
        lag_df.select(*columns),
        [("sql", date(2024, 1, 8), 3, 1610 / 3, 60.0, 1 / 3, 2 / 3)],
    )


def test_audit_distinguishes_missing_extra_and_modified_rows_per_day(spark):
    source_df = table(
        spark,
        TICKETS_SCHEMA,
        make_ticket_version(1, 1),
        make_ticket_version(2, 2, day=2),
        make_ticket_version(4, 4, "99.99", day=4),
    )
    bronze_df = table(
        spark,
        TICKETS_SCHEMA,
        make_ticket_version(1, 1),
        make_ticket_version(3, 3, day=3),
        make_ticket_version(4, 4, day=4),
    )
    expected = [
        (1, 1, 1, "complete"),
        (2, 1, 0, "short"),
        (3, 0, 1, "surplus"),
        (4, 1, 1, "altered"),
    ]
    assert_rows(
        audit_days(source_df, bronze_df, "fecha_actualizacion"),
        [(date(2024, 1, day), *rest) for day, *rest in expected],
    )


def test_price_outliers_flags_prices_far_from_fare_class_median(spark):
    prices = ["100", "100", "100", "1000", "1000.01", "10", "9.99", "0"]
    tickets = [
        make_ticket_version(i, i, price, fare_class="flex")
        for i, price in enumerate(prices)
    ]
    tickets += [
        make_ticket_version(20, 20, "-5", fare_class="flex", status="cancelled"),
        make_ticket_version(21, 21, "99999"),
    ]
    outliers_df = price_outliers(table(spark, TICKETS_SCHEMA, *tickets)).select(
        "ticket_id", "usual_price", "verdict"
    )
    assert_rows(
        outliers_df,
        [(4, 100.0, "too_high"), (6, 100.0, "too_low"), (7, 100.0, "not_positive")],
    )


def test_double_sales_flags_active_tickets_that_were_exchanged_or_resold(spark):
    booking = {"passenger_id": 7, "flight_id": "FL1"}
    exchanges = [
        make_ticket_version(1, 1),
        make_ticket_version(2, 2, replaces_ticket_id=1, status="cancelled"),
        make_ticket_version(3, 3, replaces_ticket_id=2),
    ]
    resales = [
        make_ticket_version(4, 4, **booking),
        make_ticket_version(5, 5, **booking),
        make_ticket_version(6, 6, **booking, status="cancelled"),
    ]
    flagged_df = double_sales(
        table(spark, TICKETS_SCHEMA, *exchanges, *resales)
    ).select("ticket_id", "reason", "superseded_by")
    assert_rows(flagged_df, [(1, "exchanged", 2), (4, "same_booking", 5)])


def test_ledger_records_sales_price_changes_and_cancellations(spark):
    first_ticket_versions = [
        make_ticket_version(1, 1, "80"),
        make_ticket_version(2, 1, "100"),
        make_ticket_version(3, 1, "130", 2),
        make_ticket_version(4, 1, "130", 3, status="cancelled"),
    ]
    assert_rows(
        ledger(
            table(
                spark,
                TICKETS_SCHEMA,
                *first_ticket_versions,
                make_ticket_version(5, 2, "50", day=None),
            )
        ),
        [
            (None, 1, 0, Decimal("50.00"), 1, Decimal("50.00")),
            (date(2024, 1, 1), 1, 0, Decimal("100.00"), 2, Decimal("150.00")),
            (date(2024, 1, 2), 0, 0, Decimal("30.00"), 2, Decimal("180.00")),
            (date(2024, 1, 3), 0, 1, Decimal("-130.00"), 1, Decimal("50.00")),
        ],
    )


def test_alert_exposure_counts_each_booking_once_per_alert(spark):
    updates = [
        ("FL1", "2024-01-02", ["ICE"]),
        ("FL1", "2024-01-04", ["ICE", "WIND"]),
        ("FL2", "2024-01-02", ["ICE"]),
    ]
    weather_df = table(
        spark,
        WEATHER_SCHEMA,
        *[
            (flight_id, None, updated_at, None, alerts)
            for flight_id, updated_at, alerts in updates
        ],
    )
    checkin_events = [("7", "2024-01-01"), ("7", "2024-01-05"), ("8", "2024-01-03")]
    checkins_df = table(
        spark,
        CHECKINS_SCHEMA,
        *[
            (passenger_id, None, "FL1", None, None, created_at)
            for passenger_id, created_at in checkin_events
        ],
    )
    assert_rows(
        alert_exposure(weather_df, checkins_df), [("ICE", 2, 2, 1), ("WIND", 1, 2, 2)]
    )
