"""Tests for the CSV, database and web service sources. All malformed input is synthetic."""

import csv
import os
from datetime import timedelta
from decimal import Decimal
from random import Random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lakeloom.plans.trials import create_scratch_lake
from lakeloom.schemas import CHECKIN_HEADER, CSV, TICKETS_SCHEMA
from lakeloom.sources import csv_drop
from lakeloom.sources.base import SourceUnavailable
from lakeloom.sources.csv_drop import CsvDrop
from lakeloom.sources.database import DatabaseTable
from lakeloom.sources.mixed_headers import parse_csv_files
from lakeloom.sources.web_service import WebService
from lakeloom.streaming.checkins import stream_to_bronze
from lakeloom.streaming.running import StreamSink
from tests.odd_tables import FILE_CONTENTS
from tests.stand_ins import SERVICE_CONFIG, insert, new_database, make_fake_transport
from tests.support import assert_rows, utc_timestamp, get_physical_plan, settings, table


def test_csv_read_preserves_raw_values(spark, tmp_path):
    content = '\ufeffid,note,created_at\n007," a, ""b""\nc\\ ",2024-01-05 10:00:00.000001\n#8,"",soon\n'
    (tmp_path / "a.csv").write_text(content)
    os.utime(tmp_path / "a.csv", (0, utc_timestamp("2024-01-06").timestamp()))
    expected = [
        ("007", ' a, "b"\nc\\ ', utc_timestamp("2024-01-05 10:00:00.000001")),
        ("#8", None, None),
    ]
    assert_rows(
        CsvDrop(str(tmp_path)).read(spark),
        [(*row, utc_timestamp("2024-01-06")) for row in expected],
    )


def test_preserves_quoted_line_endings_in_lf_and_crlf_files(spark, tmp_path):
    rng = Random(0)
    header = ["first", "created_at", "last"]
    expected = []
    (tmp_path / "drop").mkdir()
    for file_index, line_ending in enumerate(["\n", "\r\n"] * 2):
        values = [
            "".join(
                rng.choices(
                    ["A", " ", ",", '"', "\n", "\r\n", "\r"], k=rng.randrange(5)
                )
            )
            for _ in range(8000)
        ]
        rows = [
            (first, "2024-01-05", last)
            for first, last in zip(values[::2], values[1::2])
        ]
        with open(tmp_path / "drop" / f"{file_index}.csv", "w", newline="") as file:
            quoting = csv.QUOTE_ALL if file_index < 2 else csv.QUOTE_MINIMAL
            csv.writer(file, lineterminator=line_ending, quoting=quoting).writerows(
                [header, *rows]
            )
        expected += [(first or None, last or None) for first, _, last in rows]
    source = CsvDrop(f"{tmp_path}/drop", header)
    assert_rows(source.read(spark).select("first", "last"), expected)
    streamed_df = stream_to_bronze(
        source, create_scratch_lake(spark).bronze(CSV), StreamSink(f"{tmp_path}/sink")
    )
    assert_rows(streamed_df.select("first", "last"), expected)


def test_reads_custom_csv_dialect(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'note;created_at\r\n"é\r\n\0";2024-01-05\r\n'.encode("latin-1")
    )
    dialect = {"sep": ";", "encoding": "ISO-8859-1", "lineSep": "\r\n"}
    df = CsvDrop(str(tmp_path), ["note", "created_at"], options=dialect).read(spark)
    assert_rows(df.drop("delivered_at"), [("é\r\n\0", utc_timestamp("2024-01-05"))])


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize(
    "header", ["name,id,created_at", "id,name,created_at,gate", "id,created_at"]
)
def test_rejects_file_with_mismatched_header(spark, tmp_path, header, line_breaks):
    (tmp_path / "a.csv").write_text("id,name,created_at\n1,Ada,2024-01-05\n")
    (tmp_path / "b.csv").write_text(f"{header}\nBo,2,2024-01-05\n")
    with pytest.raises(Exception, match="CSV header"):
        CsvDrop(
            str(tmp_path), ["id", "name", "created_at"], line_breaks=line_breaks
        ).read(spark).collect()


def test_mixed_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,created_at\n1,Ada,2024-01-05\n")
    (tmp_path / "b.csv").write_text('gate,name,id\nA1,"Paz, Bo",2\n')
    df = CsvDrop(str(tmp_path), ["id", "name", "created_at"], mixed_headers=True).read(
        spark
    )
    expected = [
        ("a.csv", "1", "Ada", utc_timestamp("2024-01-05"), None),
        ("b.csv", "2", "Paz, Bo", None, [("gate", "A1")]),
    ]
    assert_rows(df.drop("delivered_at"), expected)


def test_split_file_reads_match_whole_file_reads(spark, tmp_path, either_size):
    for file_index, content in enumerate(FILE_CONTENTS):
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())
    source = CsvDrop(str(tmp_path), CHECKIN_HEADER, mixed_headers=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        assert_rows(
            source.read_as_written(spark),
            parse_csv_files(source.whole_files(spark), CHECKIN_HEADER),
        )


def test_expected_files_are_matched_by_literal_name(spark, tmp_path):
    (tmp_path / "a b[1].csv").write_text("é")
    (tmp_path / "empty.csv").touch()
    source = CsvDrop(
        str(tmp_path),
        expected_files=["a b[1].csv", "empty.csv", "*.csv", "EMPTY.csv"],
        grace_seconds=0,
    )
    missing_files = [("*.csv", False, None), ("EMPTY.csv", False, None)]
    assert_rows(
        source.presence(spark),
        [("a b[1].csv", True, 2), ("empty.csv", True, 0), *missing_files],
    )
    with pytest.raises(SourceUnavailable, match=r"lacks \*.csv, EMPTY.csv"):
        source.check(spark)


def test_check_passes_when_file_arrives_during_grace_period(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_drop,
        "time",
        SimpleNamespace(sleep=lambda _: (tmp_path / "late.csv").touch()),
    )
    CsvDrop(str(tmp_path), expected_files=["late.csv"]).check(spark)


def test_landing_zone_has_no_rows_when_empty_and_is_unavailable_when_missing(
    spark, tmp_path
):
    assert_rows(CsvDrop(str(tmp_path)).read(spark), [])
    (tmp_path / "empty.csv").touch()
    assert_rows(CsvDrop(str(tmp_path)).read(spark), [])
    with pytest.raises(SourceUnavailable):
        CsvDrop(f"{tmp_path}/elsewhere").check(spark)


@pytest.fixture(scope="module")
def versions(spark):
    timestamps = [
        None,
        utc_timestamp("2042-01-01"),
        *[
            utc_timestamp("2024-01-01") + timedelta(days=n, microseconds=n)
            for n in range(40)
        ],
    ]
    rows = [
        {
            "version_id": version_id,
            "name": "Σοφία",
            "ticket_price": Decimal("10.05"),
            "fecha_actualizacion": updated_at,
        }
        for version_id, updated_at in enumerate(timestamps)
    ]
    return table(
        spark,
        TICKETS_SCHEMA,
        *rows,
        rows[-1],
        {"fecha_actualizacion": utc_timestamp("2024-03-01")},
    )


@pytest.fixture(scope="module")
def database(spark, versions):
    db_config = new_database(spark)
    insert(db_config, versions)
    return db_config


@pytest.mark.parametrize(
    "division", [{"connections": 1}, {"connections": 5}, {"split_column": "version_id"}]
)
def test_jdbc_partitioning_does_not_affect_results(spark, versions, database, division):
    source = DatabaseTable(**database, **division)
    watermark = utc_timestamp("2024-01-11 00:00:00.000010")
    assert_rows(source.read(spark), versions)
    assert_rows(
        source.read(spark, watermark),
        versions.where(F.col("fecha_actualizacion") > F.lit(watermark)),
    )
    assert_rows(source.read(spark, utc_timestamp("2050-01-01")), [])


def test_jdbc_read_pushes_down_filter_and_is_partitioned(spark, database):
    df = DatabaseTable(**database, connections=4, split_column="version_id").read(
        spark, utc_timestamp("2024-01-11")
    )
    assert "*GreaterThan(fecha_actualizacion" in get_physical_plan(df)
    assert df.select(F.spark_partition_id()).distinct().count() == 4


def test_far_future_timestamp_does_not_skew_partitions(spark, database):
    source = DatabaseTable(**database, connections=4)
    partition_sizes = [
        row["count"]
        for row in source.read(spark).groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 4
        and max(partition_sizes) <= 1.5 * sum(partition_sizes) / 4
    )
    assert source.newest(spark) == utc_timestamp("2042-01-01")


def test_excludes_rows_inserted_during_extraction(spark, versions):
    db_config = new_database(spark)
    insert(db_config, versions.where("version_id IN (2, 3)"))
    df = DatabaseTable(**db_config, split_column="version_id").read(
        spark, utc_timestamp("2023-01-01")
    )
    insert(db_config, versions.where("version_id = 4"))
    assert_rows(df.select("version_id"), [(2,), (3,)])


def test_check_fails_for_missing_database(spark):
    with pytest.raises(Py4JJavaError, match="not found"):
        DatabaseTable("jdbc:derby:memory:nowhere", "passenger_data").check(spark)


def test_each_shard_request_includes_token_and_watermark(spark):
    pages = {
        "1": '[{"flight_id": 7, "updated_at": "$after"}, {}]',
        "2": "[]",
        "3": '[{"flight_id": "FL3"}]',
    }
    source = WebService(
        **SERVICE_CONFIG,
        shards=[{"page": page} for page in pages],
        transport=make_fake_transport(pages),
    )
    df = source.read(spark, utc_timestamp("2024-01-02 09:00:00.5")).select(
        "flight_id", "updated_at"
    )
    assert_rows(
        df, [("7", "2024-01-02T09:00:00.500000+00:00"), (None, None), ("FL3", None)]
    )


def test_fetches_all_pages_in_parallel_when_page_count_is_unknown(spark):
    pages = {str(page): f'[{{"flight_id": {page}}}]' for page in range(1, 10)} | {
        "10": "[]",
        "11": 404,
        "12": 404,
    }
    source = WebService(
        **SERVICE_CONFIG,
        page_parameter="page",
        pages_at_once=4,
        transport=make_fake_transport(pages),
    )
    responses_df = source.fetch(spark, utc_timestamp("2024-01-01"))
    assert len([path for path in responses_df.inputFiles() if "/pages-" in path]) == 12
    assert_rows(
        source.records(responses_df).select("flight_id", "response_id"),
        [(str(page), page - 1) for page in range(1, 10)],
    )


def test_persistent_page_failures_abort_read(spark):
    pagination_options = {
        "page_parameter": "page",
        "pages_at_once": 2,
        "tolerate_failures": True,
    }
    with pytest.raises(SourceUnavailable, match="last page is unknown"):
        WebService(
            **SERVICE_CONFIG,
            **pagination_options,
            transport=make_fake_transport({"1": 403, "2": 403}),
        ).read(spark)


def test_failed_requests_are_recorded_and_abort_read_unless_tolerated(spark, tmp_path):
    pages = {
        "0": '[{"flight_id": "FL1"}]',
        "1": 503,
        "2": None,
        "3": '[{"flight_id": "FL2"}, {"fli',
    }
    sharded_config = {
        **SERVICE_CONFIG,
        "shards": [{"page": page} for page in pages],
        "transport": make_fake_transport(pages),
    }
    with pytest.raises(SourceUnavailable, match="3 answers"):
        WebService(**sharded_config, failures_folder=str(tmp_path)).read(spark)
    failures_df = spark.read.parquet(f"{tmp_path}/*").drop("asked_at")
    assert_rows(
        failures_df,
        [(1, 503, "http_error"), (2, None, "no_answer"), (3, 200, "bad_body")],
    )
    assert_rows(
        WebService(**sharded_config, tolerate_failures=True)
        .read(spark)
        .select("flight_id"),
        [("FL1",)],
    )


def test_retries_transient_errors_but_not_forbidden_responses(spark):
    pages = {"0": [429, None, "[]"], "1": [503, 503, 500, "[]"], "2": [403, "[]"]}
    source = WebService(
        **SERVICE_CONFIG,
        shards=[{"page": page} for page in pages],
        transport=make_fake_transport(pages),
    )
    responses_df = source.transport(spark, source.requests(utc_timestamp("2024-01-01")))
    assert_rows(responses_df, [(0, 200, "[]"), (1, 500, None), (2, 403, None)])


def test_check_fails_for_invalid_token(spark):
    WebService(**SERVICE_CONFIG, transport=make_fake_transport({None: "[]"})).check(
        spark
    )
    with pytest.raises(SourceUnavailable):
        WebService(
            SERVICE_CONFIG["url"],
            "another-made-up-token",
            transport=make_fake_transport({None: "[]"}),
        ).check(spark)


def test_secrets_are_not_exposed_in_repr_or_physical_plan(spark, database):
    for source in (
        DatabaseTable(**database),
        WebService(**SERVICE_CONFIG, transport=make_fake_transport({None: "[]"})),
    ):
        assert "made-up" not in repr(source) + get_physical_plan(source.read(spark))
