"""Tests of the silver-layer business rules on inputs small enough to verify by hand. All people are fictional."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import key_filter
from lakeloom.plans.trials import create_scratch_lake
from lakeloom.schemas import CHECKINS_SCHEMA, TICKETS_SCHEMA, WEATHER_SCHEMA
from lakeloom.silver.identity import match_by_name
from lakeloom.silver.master import select_master_columns, upsert_master
from lakeloom.silver.passengers import LazySilver, build_silver, refresh_silver
from lakeloom.silver.tickets import (
    merge_history,
    upsert_current,
    get_validity_intervals,
)
from lakeloom.sources.extracts import Extracts
from tests.support import (
    assert_rows,
    utc_timestamp,
    list_parquet_files,
    get_physical_plan,
    sample_dir,
    table,
)

MON = utc_timestamp("2024-01-01")
TUE = utc_timestamp("2024-01-02")
WED = utc_timestamp("2024-01-03")


@pytest.fixture
def lake(spark):
    return create_scratch_lake(spark)


def make_ticket_version(
    version_id,
    updated_at,
    price=100,
    ticket_id=1,
    passenger_id=7,
    name="Ana",
    flight_id="FL1",
):
    return (
        version_id,
        ticket_id,
        passenger_id,
        name,
        flight_id,
        Decimal(price),
        updated_at,
    )


def test_silver_joins_on_passenger_id_and_prefers_checkin_values(spark):
    checkins_df = table(
        spark,
        CHECKINS_SCHEMA,
        ("7", "ANA", "FL2", "AAA", "BBB", "2024-01-01T19:00:00-05:00"),
        ("7", None, None, "BBB", "AAA", "soon"),
        ("007", "Bo", "fl1", None, None, None),
        (None, "Cy", None, None, None, None),
    )
    tickets_df = table(
        spark,
        TICKETS_SCHEMA,
        make_ticket_version(1, MON),
        make_ticket_version(2, WED, 50, passenger_id=None, name="Di", flight_id="FL3"),
    )
    weather_df = table(
        spark,
        WEATHER_SCHEMA,
        ("FL1", "fog", "2024-01-02"),
        ("FL1", "rain", "?"),
        ("FL9", "snow"),
        (None, "hail"),
    )
    assert_rows(
        build_silver(checkins_df, tickets_df, weather_df),
        [
            ("FL2", "7", "ANA", "AAA", "BBB", 100.0, TUE, None, None),
            ("FL1", "7", "Ana", "BBB", "AAA", 100.0, MON, "fog", TUE),
            ("FL1", "7", "Ana", "BBB", "AAA", 100.0, MON, "rain", None),
            ("fl1", "007", "Bo", None, None, None, None, None, None),
            (None, None, "Cy", None, None, None, None, None, None),
            ("FL3", None, "Di", None, None, 50.0, WED, None, None),
        ],
    )


def test_silver_prunes_columns_and_avoids_python_udfs_and_cross_joins(spark):
    plan = get_physical_plan(
        build_silver(*Extracts(spark, sample_dir("sf0.001")).sources())
    )
    assert not [
        term
        for term in ("remarks", "fare_class", "readings", "Python", "Cartesian")
        if term in plan
    ]


def test_refresh_replaces_newly_matched_rows_and_is_idempotent(spark, lake):
    schemas = (CHECKINS_SCHEMA, TICKETS_SCHEMA, WEATHER_SCHEMA)
    old_batches = (
        [(None, "Cy", "FL2"), (None, "Di", "FL3"), ("8", "Bo", "FL2")],
        [make_ticket_version(1, MON)],
        [],
    )
    new_batches = (
        [("7", "ANA", "FL4"), (None, "Eli", None)],
        [],
        [("FL2", "fog", "2024-01-02")],
    )
    bronze_dfs = [
        table(spark, schema, *old_rows, *new_rows)
        for schema, old_rows, new_rows in zip(schemas, old_batches, new_batches)
    ]
    lake.silver.overwrite(
        build_silver(
            *[table(spark, schema, *rows) for schema, rows in zip(schemas, old_batches)]
        )
    )
    for _ in range(2):
        refresh_silver(
            lake.silver,
            bronze_dfs,
            [table(spark, schema, *rows) for schema, rows in zip(schemas, new_batches)],
        )
        assert_rows(
            lake.silver.read().select("name", "ticket_price", "weather_conditions"),
            [
                ("ANA", 100.0, None),
                ("Bo", None, "fog"),
                ("Cy", None, "fog"),
                ("Di", None, None),
                ("Eli", None, None),
            ],
        )


def test_refresh_does_not_recompute_unaffected_passengers(spark, lake):
    empty_dfs = table(spark, TICKETS_SCHEMA), table(spark, WEATHER_SCHEMA)
    lake.silver.overwrite(
        build_silver(table(spark, CHECKINS_SCHEMA, ("8", "as stored")), *empty_dfs)
    )
    bronze_df = table(spark, CHECKINS_SCHEMA, ("8", "as in bronze"), ("9", "new"))
    refresh_silver(
        lake.silver,
        (bronze_df, *empty_dfs),
        (bronze_df.where("name = 'new'"), *empty_dfs),
    )
    assert_rows(lake.silver.read().select("name"), [("as stored",), ("new",)])


def test_refresh_does_not_rewrite_unaffected_rows_when_bitmap_is_saturated(
    spark, lake, as_if_large, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    empty_dfs = table(spark, TICKETS_SCHEMA), table(spark, WEATHER_SCHEMA)
    bronze_df = table(
        spark,
        CHECKINS_SCHEMA,
        *[(str(i), "old" if i < 500 else "new") for i in range(1000)]
    )
    lake.silver.overwrite(build_silver(bronze_df.where("name = 'old'"), *empty_dfs))
    existing_files = list_parquet_files(lake.silver.folder)
    refresh_silver(
        lake.silver,
        (bronze_df, *empty_dfs),
        (bronze_df.where("name = 'new'"), *empty_dfs),
    )
    new_files = [
        str(path) for path in list_parquet_files(lake.silver.folder) - existing_files
    ]
    assert_rows(
        spark.read.schema("name string").parquet(*new_files).dropna(), [("new",)] * 500
    )
    assert_rows(lake.silver.read(), build_silver(bronze_df, *empty_dfs))


def test_lazy_silver_pushes_time_filter_below_join(spark):
    checkins_df = table(
        spark,
        CHECKINS_SCHEMA,
        ("1", "inside", "FL1", None, None, "2024-01-02"),
        ("2", "untimed", "FL1", None, None, "soon"),
        ("3", "outside", "FL1", None, None, "2024-01-03"),
    )
    sales = [(1, MON), (2, MON), (2, TUE), (3, TUE), (4, TUE), (4, WED), (None, TUE)]
    tickets_df = table(
        spark,
        TICKETS_SCHEMA,
        *[
            make_ticket_version(n, updated_at, n, passenger_id=passenger_id)
            for n, (passenger_id, updated_at) in enumerate(sales)
        ]
    )
    filtered_df = LazySilver(
        checkins_df, tickets_df, table(spark, WEATHER_SCHEMA)
    ).where(F.col("created_at") == TUE)
    assert_rows(
        filtered_df.select("name", "ticket_price"),
        [("inside", 0.0), ("untimed", 2.0), ("Ana", 4.0), ("Ana", 6.0)],
    )

    sample_df = LazySilver(*Extracts(spark, sample_dir("sf0.001")).sources()).where(
        F.col("created_at") == TUE
    )
    plan = sample_df._jdf.queryExecution().optimizedPlan().toString()
    checkins_subplan = plan.partition("Join LeftOuter, (passenger_id")[2].partition(
        "Relation"
    )[0]
    assert "FullOuter" not in plan
    assert "Filter ((created_at" in checkins_subplan


def test_upsert_ignores_late_arriving_older_version(spark, lake):
    current_table = lake.current_tickets
    upsert_current(
        current_table,
        table(
            spark,
            TICKETS_SCHEMA,
            make_ticket_version(2, TUE),
            make_ticket_version(1, TUE),
            make_ticket_version(5, None, ticket_id=2),
        ),
    )
    upsert_current(
        current_table,
        table(
            spark,
            TICKETS_SCHEMA,
            make_ticket_version(9, MON),
            make_ticket_version(2, TUE),
            make_ticket_version(4, MON, ticket_id=2),
        ),
    )
    assert_rows(
        current_table.read().select("ticket_id", "version_id"), [(1, 2), (2, 4)]
    )
    assert_rows(current_table.written_in(1).select("version_id"), [(4,)])


def test_merge_history_splits_interval_on_late_version_and_is_idempotent(spark, lake):
    history_table = lake.ticket_history

    def read_intervals():
        return get_validity_intervals(history_table.read()).select(
            "valid_from", "valid_to", "is_current", "ticket_price"
        )

    merge_history(
        history_table,
        table(
            spark,
            TICKETS_SCHEMA,
            make_ticket_version(1, MON),
            make_ticket_version(3, WED),
            make_ticket_version(8, None),
        ),
    )
    assert_rows(read_intervals(), [(MON, None, True, Decimal(100))])

    late_df = table(
        spark,
        TICKETS_SCHEMA,
        make_ticket_version(5, TUE, 80),
        make_ticket_version(5, TUE, 80),
        make_ticket_version(4, TUE, 70),
        make_ticket_version(2, WED, 60),
    )
    merge_history(history_table, late_df)
    expected = [
        (MON, TUE, False, Decimal(100)),
        (TUE, WED, False, Decimal(80)),
        (WED, None, True, Decimal(100)),
    ]
    assert_rows(read_intervals(), expected)

    merge_history(history_table, late_df)
    assert_rows(history_table.written_in(2), [])


def test_master_prefers_checkin_name_over_later_ticket_name(spark, lake):
    master_table = lake.passenger_master
    checkins_df = table(
        spark,
        CHECKINS_SCHEMA,
        {"passenger_id": "7", "name": "ANA", "created_at": "2024-01-01"},
        ("8",),
    )
    upsert_master(master_table, checkins_df, table(spark, TICKETS_SCHEMA))
    tickets_df = table(
        spark,
        TICKETS_SCHEMA,
        make_ticket_version(1, WED),
        make_ticket_version(2, TUE, passenger_id=8, name="Bo"),
    )
    upsert_master(master_table, table(spark, CHECKINS_SCHEMA), tickets_df)
    expected = [
        ("7", "ANA", "csv", MON, WED, True, True),
        ("8", "Bo", "sql", TUE, TUE, True, True),
    ]
    assert_rows(select_master_columns(master_table.read()), expected)


def test_match_by_name_counts_distinct_passengers_among_tied_candidates(
    spark, either_size
):
    ticket_holders = [
        (1, "Ana Ruis"),
        (1, "Ana Ruix"),
        (2, "Bo Lind"),
        (3, "Bo Lint"),
        (4, "Cy Paz"),
        (5, "paz, cy"),
    ]
    tickets_df = table(
        spark,
        TICKETS_SCHEMA,
        *[
            make_ticket_version(1, MON, passenger_id=id_, name=name)
            for id_, name in ticket_holders
        ]
    )
    checkins_to_match = [
        ("Ruiz, Ana", "FL1"),
        ("Bo Linn", "FL1"),
        ("CY  PAZ", "FL1"),
        ("Cy Paz", "FL2"),
        ("Ana Rxxxx", "FL1"),
    ]
    assert_rows(
        match_by_name(
            table(spark, CHECKINS_SCHEMA, *[(None, *row) for row in checkins_to_match]),
            tickets_df,
        ).drop("flight_id"),
        [
            ("Ruiz, Ana", 1, 1, 1),
            ("Bo Linn", None, 1, 2),
            ("CY  PAZ", None, 0, 2),
            ("Cy Paz", None, None, 0),
            ("Ana Rxxxx", None, None, 0),
        ],
    )


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_refresh_scans_bronze_once_for_affected_rows(spark, lake):
    new_dfs = (
        table(spark, CHECKINS_SCHEMA, ("7", "ANA", "FL1")),
        table(spark, TICKETS_SCHEMA),
        table(spark, WEATHER_SCHEMA),
    )
    checkins_df, rows_read = with_read_counter(new_dfs[0])
    refresh_silver(
        lake.silver,
        (
            checkins_df,
            table(spark, TICKETS_SCHEMA, make_ticket_version(1, MON)),
            new_dfs[2],
        ),
        new_dfs,
    )
    assert_rows(lake.silver.read().select("name", "ticket_price"), [("ANA", 100.0)])
    assert rows_read.value == 1


def test_lazy_silver_filter_scans_checkins_once_each_for_keys_rows_and_all_ids(
    spark, as_if_large
):
    checkins_df, rows_read = with_read_counter(
        table(spark, CHECKINS_SCHEMA, ("7", "ANA", "FL1", None, None, "2024-01-02"))
    )
    tickets_df = table(spark, TICKETS_SCHEMA, make_ticket_version(1, TUE))
    weather_df = table(spark, WEATHER_SCHEMA, ("FL1", "fog"))
    filtered_df = LazySilver(checkins_df, tickets_df, weather_df).where(
        F.col("created_at") == TUE
    )
    assert_rows(
        filtered_df.select("name", "ticket_price", "weather_conditions"),
        [("ANA", 100.0, "fog")],
    )
    assert rows_read.value == 3
