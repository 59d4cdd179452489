"""Tests for incremental loads: watermarks, reruns, failures, lookback, rewinds and quarantine. All data is synthetic."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakeloom.bronze.compaction import compact
from lakeloom.bronze.loading import load, load_with_lookback, stage
from lakeloom.bronze.quarantine import load_with_quarantine
from lakeloom.bronze.readiness import check_readiness
from lakeloom.functions.times import EPOCH
from lakeloom.plans.trials import create_scratch_lake
from lakeloom.schemas import CHECKINS_SCHEMA, CSV, SQL
from lakeloom.sources.base import FrameSource
from lakeloom.sources.csv_drop import CsvDrop
from tests.support import assert_rows, utc_timestamp, list_parquet_files, table

VERSIONS_SCHEMA = "version_id long, fecha_actualizacion timestamp"


@pytest.fixture
def lake(spark):
    return create_scratch_lake(spark)


@pytest.fixture
def bronze(lake):
    return lake.bronze(SQL)


def day(offset):
    return utc_timestamp("2024-01-01") + timedelta(days=offset)


@pytest.fixture
def source(spark):
    """Return a factory for sources in which version n was updated on day n."""
    return lambda *version_ids: FrameSource(
        lambda: table(spark, VERSIONS_SCHEMA, *[(n, day(n)) for n in version_ids])
    )


def read_loaded_versions(bronze):
    return bronze.read().select("version_id", "load_no")


def test_loads_only_rows_strictly_after_watermark(spark, bronze, source):
    assert load(source(1, 3, 3), bronze).mark == day(3)
    just_after_watermark = day(3) + timedelta(microseconds=1)
    next_batch_df = table(
        spark,
        VERSIONS_SCHEMA,
        (2, day(2)),
        (4, day(3)),
        (5, just_after_watermark),
        (6, None),
    )
    assert load(FrameSource(lambda: next_batch_df), bronze).mark == just_after_watermark
    assert_rows(read_loaded_versions(bronze), [(1, 1), (3, 1), (3, 1), (5, 2)])


def test_load_without_new_rows_writes_no_data_or_watermark(lake, bronze, source):
    assert load(source(), bronze) is None
    assert not list_parquet_files(lake.folders["bronze"])

    load(source(1), bronze)
    files_before = list_parquet_files(lake.folders["bronze"])
    assert load(source(1), bronze) is None
    assert list_parquet_files(lake.folders["bronze"]) == files_before


def test_uncommitted_load_is_not_visible_and_can_be_retried(lake, bronze, source):
    load(source(1), bronze)
    uncommitted_entry = stage(source(1, 2), bronze)
    assert_rows(read_loaded_versions(bronze), [(1, 1)])

    load(source(1, 2), bronze)
    assert_rows(read_loaded_versions(bronze), [(1, 1), (2, 2)])
    assert_rows(
        lake.log.read().select("fuente", "ultima_fecha", "row_count"),
        [(SQL, day(1), 1), (SQL, day(2), 1)],
    )
    assert bronze.unused_folders() == [f"{bronze.folder}/{uncommitted_entry.batch}"]


def test_source_failure_mid_load_does_not_advance_watermark(
    spark, lake, bronze, source
):
    df = source(1, 2, 3).read(spark)
    failing_df = df.withColumn(
        "name",
        F.when(F.col("version_id") == 3, F.raise_error("cut off")).otherwise("Ana"),
    )
    with pytest.raises(Exception, match="cut off"):
        load(FrameSource(lambda: failing_df), bronze)
    assert lake.log.mark(SQL) == EPOCH
    assert_rows(bronze.read(), [])


def test_task_retries_do_not_double_count_rows(spark, bronze):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost.")

    df = spark.range(1, 101, numPartitions=2).select(
        "id", F.timestamp_seconds("id").alias("fecha_actualizacion")
    )
    entry = load(
        FrameSource(lambda: df.mapInArrow(fail_on_first_attempt, df.schema)), bronze
    )
    assert (entry.row_count, entry.mark) == (100, EPOCH + timedelta(seconds=100))
    assert_rows(bronze.read().drop("load_no"), df)


def test_schema_evolution_allows_new_columns_of_any_type(spark, bronze, source):
    load(source(1), bronze)
    evolved_schema = f"{VERSIONS_SCHEMA}, price decimal(10,2), seats array<string>, bags map<string,int>, gate struct<number:int>"
    extra_values = (Decimal("10.05"), ["1A", None], [("hold", 2)], {"number": 7})
    load(
        FrameSource(lambda: table(spark, evolved_schema, (2, day(2), *extra_values))),
        bronze,
    )
    assert_rows(
        bronze.read().drop("load_no"),
        [(1, day(1), None, None, None, None), (2, day(2), *extra_values)],
    )


def test_schema_evolution_allows_widening_to_string(spark, bronze, source):
    load(source(1), bronze)
    string_df = table(
        spark, "version_id string, fecha_actualizacion string", ("V-2", "2024-01-03")
    )
    load(FrameSource(lambda: string_df), bronze)
    assert_rows(bronze.read().drop("load_no"), [("1", day(1)), ("V-2", day(2))])


def test_lookback_loads_late_rows_once_and_preserves_watermark(lake, bronze, source):
    def run_lookback_load(*version_ids):
        return load_with_lookback(
            source(*version_ids), bronze, ["version_id"], timedelta(days=3)
        )

    run_lookback_load(8, 10)
    run_lookback_load(7, 8, 9, 9, 10)
    assert run_lookback_load(7, 8, 9, 9, 10) is None
    assert_rows(
        bronze.read().select("version_id", "recovered"),
        [(8, False), (10, False), (9, True)],
    )
    assert lake.log.mark(SQL) == day(10)


def test_rewind_rewrites_only_batches_past_target_watermark(lake, bronze, source):
    first_entry = load(source(1), bronze)
    load(source(2, 3, 5000), bronze)
    for _ in range(2):
        bronze.rewind(day(2))
        assert lake.log.mark(SQL) == day(2)
        load(source(0, 1, 2, 3, 4), bronze, load_no=9)
        assert_rows(read_loaded_versions(bronze), [(1, 1), (2, 2), (3, 9), (4, 9)])
    assert f"{bronze.folder}/{first_entry.batch}" not in bronze.unused_folders()


def test_rewind_does_not_modify_legacy_files(spark, bronze, source, tmp_path):
    source(1, 3).read(spark).write.parquet(f"{tmp_path}/old")
    legacy_files = list_parquet_files(tmp_path)
    bronze = replace(bronze, inherited=f"{tmp_path}/old")
    bronze.rewind(day(2))
    assert_rows(read_loaded_versions(bronze), [(1, 0)])
    assert list_parquet_files(tmp_path) == legacy_files


def test_quarantined_rows_are_excluded_from_bronze_and_watermark(spark, lake):
    timestamps = ["2024-01-02", "  ", "soon", "1970-01-01", "2042-01-01"]
    checkins_df = table(
        spark,
        CHECKINS_SCHEMA,
        *[
            {"created_at": timestamp, "delivered_at": day(1)}
            for timestamp in timestamps
        ],
    )
    assert load_with_quarantine(
        checkins_df, lake.bronze(CSV), lake.quarantine
    ).mark == day(1)
    assert_rows(lake.bronze(CSV).read().select("created_at"), [(day(1),)])
    reasons = ["missing_time", "unreadable_time", "not_after_epoch", "future_time"]
    assert_rows(
        lake.quarantine.read().select("created_at", "reason"),
        zip(timestamps[1:], reasons),
    )


def test_previous_compaction_output_remains_readable(spark, tmp_path):
    schema = "name string, delivered_at timestamp, load_no int"
    first_df = compact(table(spark, schema, (None, day(1), 1)), str(tmp_path))
    second_df = compact(
        table(spark, schema, (None, day(1), 1), (None, day(2), 2)), str(tmp_path)
    )
    assert_rows(first_df, [(None, day(1), day(1), 1)])
    assert_rows(second_df, [(None, day(1), day(2), 2)])


def test_readiness_reports_all_sources_when_one_is_unreachable(
    lake, bronze, source, tmp_path
):
    load(source(1), bronze)
    files_before = list_parquet_files(lake.folders["bronze"])
    report_df = check_readiness(
        {CSV: CsvDrop(f"{tmp_path}/nowhere"), SQL: source(1, 2, 2)}, lake.log
    )
    assert_rows(
        report_df, [(CSV, False, EPOCH, None, None), (SQL, True, day(1), 2, day(2))]
    )
    assert list_parquet_files(lake.folders["bronze"]) == files_before
