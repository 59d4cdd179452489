"""End-to-end tests of the configured jobs, from CSV, database and API sources to gold. All people are fictional."""

import json
import os
import subprocess
import sys
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from lakeloom import cli
from lakeloom.bronze.loading import load
from lakeloom.plans import jobs, reporting, streams
from lakeloom.plans.lake import SOURCE_NAMES, Lake
from lakeloom.plans.trials import create_scratch_lake
from lakeloom.quality.raw_inputs import detect_schema_drift, validate_responses
from lakeloom.schemas import API, CHECKIN_HEADER, CSV, SQL, TICKETS_SCHEMA
from lakeloom.session import apply_default_conf
from lakeloom.sources.base import SourceUnavailable
from lakeloom.sources.extracts import Extracts
from lakeloom.storage.control_table import CONTROL_TABLE, ControlTable
from tests.stand_ins import SERVICE_CONFIG, insert, new_database, make_fake_transport
from tests.support import (
    assert_rows,
    utc_timestamp,
    list_parquet_files,
    sample_dir,
    table,
)

PROJECT_ROOT = Path(__file__).parent.parent
FOG_RESPONSE = '[{"flight_id": "FL1", "weather_conditions": "fog", "updated_at": "2024-01-02T01:00:00+02:00"}]'


def write_checkin_file(folder, file_name, *lines):
    (Path(folder) / file_name).write_text("\n".join([",".join(CHECKIN_HEADER), *lines]))


def make_ticket_df(spark, version_id, passenger_id, updated_at):
    return table(
        spark,
        TICKETS_SCHEMA,
        (
            version_id,
            passenger_id,
            passenger_id,
            None,
            "FL1",
            Decimal(version_id),
            utc_timestamp(updated_at),
        ),
    )


@pytest.fixture
def lake(spark, tmp_path):
    """Return a lake whose sources contain two check-ins, one ticket and one weather update."""
    database = new_database(spark)
    insert(database, make_ticket_df(spark, 100, 7, "2024-01-01"))
    write_checkin_file(
        tmp_path,
        "monday.csv",
        "7,Ana,FL1,AAA,BBB,2024-01-02",
        "8,Bo,FL2,BBB,AAA,2024-01-03",
    )
    sources = {
        CSV: {"folder": str(tmp_path), "columns": CHECKIN_HEADER},
        SQL: database,
        API: SERVICE_CONFIG,
    }
    return replace(
        create_scratch_lake(spark, sources=sources),
        transport=make_fake_transport({None: FOG_RESPONSE}),
    )


def test_daily_run_loads_nothing_when_a_source_is_unavailable(lake):
    with pytest.raises(SourceUnavailable):
        jobs.daily_run(replace(lake, transport=make_fake_transport({None: 503})))
    assert not list_parquet_files(lake.folders["bronze"])


def test_silver_is_not_built_when_a_bronze_load_fails(lake):
    with pytest.raises(SourceUnavailable):
        jobs.daily_run(
            replace(lake, transport=make_fake_transport({None: "<html>busy</html>"}))
        )
    assert_rows(lake.log.read().select("fuente"), [(CSV,), (SQL,)])
    with pytest.raises(FileNotFoundError):
        jobs.export_gold(lake)


def test_readiness_report_tolerates_failed_shard_and_does_not_write_bronze(lake):
    sharded_sources = {
        **lake.sources,
        API: {**SERVICE_CONFIG, "shards": [{"page": "1"}, {"page": "2"}]},
    }
    report_df = jobs.report_readiness(
        replace(
            lake,
            sources=sharded_sources,
            transport=make_fake_transport({"1": FOG_RESPONSE, "2": 500}),
        )
    )
    assert_rows(
        report_df.select("source", "readable", "pending_rows"),
        [(CSV, True, 2), (SQL, True, 1), (API, True, 1)],
    )
    assert not list_parquet_files(lake.folders["bronze"])


def test_files_with_mixed_headers_are_loaded_audited_and_compacted(lake, tmp_path):
    lake = replace(
        lake, sources={CSV: {"folder": str(tmp_path), "mixed_headers": True}}
    )
    for file_name in ("sent.csv", "resent.csv"):
        (tmp_path / file_name).write_text("gate,created_at,name\nA1,2024-01-04,Cy\n")
    jobs.load_checkins(lake)
    assert_rows(jobs.audit_bronze(lake, CSV), [])

    for _ in range(3):
        jobs.compact_checkins(lake)
    (unused_path,) = jobs.list_unused(lake)
    assert_rows(
        lake.spark.read.parquet(unused_path).select("name", "copies"),
        [("Ana", 1), ("Bo", 1), ("Cy", 2)],
    )


def test_daily_run_loads_nothing_when_an_expected_file_is_missing(lake):
    csv_config = {
        **lake.sources[CSV],
        "expected_files": ["monday.csv", "tuesday.csv"],
        "grace_seconds": 0,
    }
    with pytest.raises(SourceUnavailable, match="lacks tuesday.csv"):
        jobs.daily_run(replace(lake, sources={**lake.sources, CSV: csv_config}))
    assert not list_parquet_files(lake.folders["bronze"])


@pytest.mark.parametrize("mixed_headers", [False, True])
def test_incremental_load_skips_only_committed_files(lake, tmp_path, mixed_headers):
    lake = replace(
        lake, sources={CSV: {**lake.sources[CSV], "mixed_headers": mixed_headers}}
    )
    write_checkin_file(tmp_path, "future.csv", "9,Cy,FL1,AAA,BBB,2042-01-01")
    jobs.load_checkins(lake)
    # Edit the file without changing its size or mtime to detect whether it is read again.
    mtime_ns = os.stat(tmp_path / "future.csv").st_mtime_ns
    write_checkin_file(tmp_path, "future.csv", "9,CY,FL1,AAA,BBB,2044-01-01")
    os.utime(tmp_path / "future.csv", ns=(mtime_ns, mtime_ns))
    write_checkin_file(
        tmp_path, "a later, 100% [new] file é.csv", "5,Di,FL1,AAA,BBB,2043-01-01"
    )
    jobs.load_checkins(lake)
    assert_rows(
        lake.bronze(CSV).read().select("name"), [("Ana",), ("Bo",), ("Cy",), ("Di",)]
    )

    jobs.rewind(lake, CSV, utc_timestamp("2024-01-02"))
    jobs.load_checkins(lake)
    assert_rows(
        lake.bronze(CSV).read().select("name"), [("Ana",), ("Bo",), ("CY",), ("Di",)]
    )


@pytest.mark.parametrize("through_connector", [False, True])
def test_control_table_watermarks_recover_from_crash_and_reflect_rewind(
    lake, tmp_path, monkeypatch, through_connector
):
    connector = {
        "format": "parquet",
        "options": {"path": f"{tmp_path}/_warehouse/{{table}}"},
    }
    lake = replace(
        lake, control_table=True, connector=connector if through_connector else None
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ControlTable, "add_once", lambda *_: 1 / 0)
        jobs.load_checkins(lake)
    for _ in range(2):
        jobs.load_checkins(lake)
    assert_rows(
        lake.destination.read(CONTROL_TABLE), [(CSV, utc_timestamp("2024-01-03"), 2)]
    )

    jobs.rewind(lake, CSV, utc_timestamp("2024-01-02"))
    jobs.load_checkins(lake)
    assert_rows(
        lake.destination.read(CONTROL_TABLE),
        [
            (CSV, utc_timestamp("2024-01-02"), None),
            (CSV, utc_timestamp("2024-01-03"), 1),
        ],
    )
    assert_rows(lake.bronze(CSV).read().select("name"), [("Ana",), ("Bo",)])


def test_never_loaded_source_is_treated_as_empty(lake):
    jobs.load_tickets(lake)
    jobs.rebuild_silver(lake)
    assert_rows(
        lake.silver.read().select("passenger_id", "origin", "updated_at"),
        [("7", None, None)],
    )


def test_malformed_files_are_reported_quarantined_and_audited(lake, tmp_path):
    write_checkin_file(tmp_path, "faulty.csv", "9,Cy,FL1,AAA,BBB,9999-01-01,surplus")
    assert_rows(
        jobs.list_faulty_files(lake).select("file_name", "ragged_lines"),
        [("faulty.csv", 1)],
    )

    jobs.load_screened_checkins(lake)
    assert_rows(
        lake.quarantine.read().select("name", "channel", "reason"),
        [("Cy", None, "future_time")],
    )
    assert_rows(jobs.audit_bronze(lake, CSV).drop("day"), [(1, 0, "short")])


def test_reading_a_stream_does_not_run_it(lake):
    assert_rows(streams.read_stream(lake, "checkin_dedup"), [])
    streams.run_stream(lake, "checkin_dedup")
    assert_rows(
        streams.read_stream(lake, "checkin_dedup").select("name"), [("Ana",), ("Bo",)]
    )


@pytest.fixture(scope="class")
def publications(spark, side_by_side):
    extracts = Extracts(spark, sample_dir("sf0.001"))

    def publish_and_verify(name):
        lake = create_scratch_lake(
            spark,
            inherited=extracts.source_paths(),
            flight_delays=extracts.path("flight_delays"),
        )
        if name in reporting.MODELS:
            reporting.publish_prediction(
                lake,
                name,
                date(2024, 3, 11 if name == "airport_demand_forecast" else 1),
            )
        else:
            reporting.publish_report(lake, name)
        assert_rows(
            spark.table(f"{lake.dataset}.{name}"),
            cli.QUERIES[name](spark, extracts.folder),
        )

    return side_by_side(publish_and_verify)


@pytest.mark.parametrize("name", [*reporting.REPORTS, *reporting.MODELS])
class TestReport:
    def test_published_table_matches_query_name_and_rows(self, publications, name):
        assert name in cli.QUERIES
        publications[name].result()


def test_example_config_reads_secrets_from_environment(spark, monkeypatch):
    monkeypatch.setenv("SALES_DB_PASSWORD", "made-up-password")
    monkeypatch.setenv("WEATHER_TOKEN", "made-up-token")
    lake = Lake.from_config(spark, f"{PROJECT_ROOT}/examples/lake.json")
    csv_source, sql_source, api_source = map(lake.source, SOURCE_NAMES)
    assert (sql_source.password, api_source.token) == (
        "made-up-password",
        "made-up-token",
    )
    assert "made-up" not in repr(
        [lake, csv_source, sql_source, api_source, lake.destination]
    )


def test_default_conf_does_not_override_explicit_settings(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    unset_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(explicit_key, "false")
    apply_default_conf(session)
    assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
        "false",
        "TIMESTAMP_MICROS",
    )


def test_config_rejects_unknown_source(spark, tmp_path):
    config = {
        "folders": dict.fromkeys(["bronze", "silver", "gold"], str(tmp_path)),
        "sources": {"CSV": {}},
    }
    (tmp_path / "lake.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="Unknown sources: CSV"):
        Lake.from_config(spark, f"{tmp_path}/lake.json")


def run_cli(*args):
    cli.main(args)


def test_cli_starts_without_spark_session():
    usage = subprocess.check_output(
        [sys.executable, "-m", "lakeloom", "--help"],
        cwd=PROJECT_ROOT,
        text=True,
        timeout=120,
    )
    assert "daily-run" in usage


def test_cli_writes_query_result(spark, tmp_path):
    run_cli(
        "query",
        "flight_source_gaps",
        sample_dir("sf0.001"),
        "--output",
        f"{tmp_path}/gaps",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/gaps"),
        cli.QUERIES["flight_source_gaps"](spark, sample_dir("sf0.001")),
    )
