"""Tests for versioned tables, the control log and the scratch directory."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakeloom.bronze.loading import load_all
from lakeloom.functions.times import EPOCH
from lakeloom.plans.trials import create_scratch_lake
from lakeloom.schemas import (
    CHECKINS_SCHEMA,
    CSV,
    INT,
    WATERMARKS_SCHEMA,
    STRING,
    make_schema,
)
from lakeloom.storage.control_log import ControlLog, LogEntry
from lakeloom.storage.control_table import get_latest_watermark
from lakeloom.storage.scratch import materialize_with_metrics, new_scratch_path
from lakeloom.storage.versioned_table import VersionedTable
from tests.support import (
    assert_rows,
    utc_timestamp,
    get_parquet_codecs,
    settings,
    table,
)

SCHEMA = make_schema(key=INT, value=STRING)


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=3)


def test_unwritten_table_is_empty_with_declared_schema(stored):
    assert stored.read().dtypes == [("key", "int"), ("value", "string")]
    assert_rows(stored.read(), [])


def test_upserts_replace_by_key_and_are_periodically_compacted(spark, stored):
    expected = {}
    for batch in [
        {1: "a", 2: "a", None: "a"},
        {2: "b"},
        {None: "c", 3: "c"},
        {2: None},
        {3: "e"},
    ]:
        stored.upsert(table(spark, SCHEMA, *batch.items()))
        expected |= batch
        assert_rows(stored.read(), expected.items())
    input_folders = {Path(path).parent.name for path in stored.read().inputFiles()}
    assert len(input_folders) == 2
    assert len(stored.unused_folders()) == 4
    assert input_folders.isdisjoint(
        Path(folder).name for folder in stored.unused_folders()
    )


def test_upsert_writes_only_incoming_rows(spark, stored):
    stored.overwrite(table(spark, SCHEMA, (1, "a"), (2, "a")))
    stored.upsert(table(spark, SCHEMA, (2, "b")))
    assert_rows(stored.written_in(1), [(2, "b")])
    assert_rows(stored.read(before=1), [(1, "a"), (2, "a")])


def test_replace_groups_updates_table_and_view_and_compaction_skips_large_base(
    spark, stored, as_if_large
):
    grouped_table = replace(stored, keys=(), groups=["key % 1000"], view="grouped.rows")
    grouped_table.overwrite(
        spark.range(30_000).selectExpr(
            "int(1000 * id) AS key", "sha2(string(id), 256) AS value"
        )
    )
    expected = []
    for step, (deleted_keys, added_keys) in enumerate(
        [([], [1, 1001, 2, None]), ([2001], [1]), ([None], []), ([2], [3]), ([], [3])]
    ):
        new_rows = [(key, str(step)) for key in added_keys]
        grouped_table.replace_groups(
            table(spark, SCHEMA, *[(key,) for key in deleted_keys]),
            table(spark, SCHEMA, *new_rows),
        )
        expected = [
            row
            for row in expected
            if (row[0] and row[0] % 1000)
            not in [key and key % 1000 for key in deleted_keys]
        ] + new_rows
        for df in (grouped_table.read(), spark.table(grouped_table.view)):
            assert_rows(df.where("length(value) = 1"), expected)
    assert grouped_table.read().count() == 30_003
    assert [path.name[:11] for path in Path(grouped_table.folder).glob("*-full-*")] == [
        "v0000000000"
    ]


def test_large_table_read_is_filtered_to_batch_keys(spark, stored, as_if_large):
    stored.overwrite(table(spark, SCHEMA, (1, "a"), (2, "a"), (None, "a")))
    stored.upsert(table(spark, SCHEMA, (2, "b"), (3, "b")))
    assert_rows(
        stored.read(near=table(spark, SCHEMA, (2,), (None,), (9,))),
        [(2, "b"), (None, "a")],
    )


def test_failed_write_preserves_previous_version(spark, stored):
    stored.overwrite(table(spark, SCHEMA, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        stored.overwrite(
            stored.read().withColumn("value", F.raise_error("stopped").cast("string"))
        )
    assert_rows(stored.read(), [(1, "a")])

    stored.overwrite(stored.read().withColumn("value", F.upper("value")))
    assert_rows(stored.read(), [(1, "A")])


def test_read_ignores_files_without_success_marker(spark, stored):
    stored.overwrite(table(spark, SCHEMA, (1, "a")))
    writer_without_marker = table(spark, SCHEMA, (1, "b")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{stored.folder}/v0000000001-full-ffff")
    assert_rows(stored.read(), [(1, "a")])


def test_append_is_idempotent_per_version(spark, tmp_path):
    log = VersionedTable(spark, str(tmp_path), SCHEMA)
    df = table(spark, SCHEMA, (1, "a"))
    assert [log.append(df, version) for version in (0, 0, 1)] == [True, False, True]
    assert_rows(log.read(), [(1, "a")] * 2)
    with pytest.raises(ValueError, match="no keys"):
        log.upsert(df)


def test_latest_watermark_is_max_for_exact_source_name(spark):
    source_dates = [
        ("csv", "01-20"),
        ("csv", "01-25"),
        ("csv", "01-03"),
        ("CSV", "03-01"),
        ("sql ", "03-01"),
    ]
    watermarks_df = table(
        spark,
        WATERMARKS_SCHEMA,
        *[(name, utc_timestamp(f"2024-{day}")) for name, day in source_dates],
        ("csv", None),
        ("api", None),
    )
    assert [
        get_latest_watermark(watermarks_df, source) for source in ("csv", "sql", "api")
    ] == [utc_timestamp("2024-01-25"), EPOCH, EPOCH]


def test_inherited_watermark_applies_until_source_has_log_entry(spark, tmp_path):
    table(
        spark,
        WATERMARKS_SCHEMA,
        ("csv", utc_timestamp("2042-01-01")),
        ("sql", utc_timestamp("2024-01-02")),
    ).write.parquet(f"{tmp_path}/old")
    log = ControlLog(spark, f"{tmp_path}/log", inherited=f"{tmp_path}/old")
    assert log.mark("csv") == utc_timestamp("2042-01-01")

    entry = LogEntry(
        utc_timestamp("2024-01-01 00:00:00.000001"), entry_no=1, replaces=(0,)
    )
    log.record("csv", entry)
    assert log.history("csv") == [entry]
    assert log.mark("sql") == utc_timestamp("2024-01-02")


def test_scratch_tables_are_materialized_in_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    df, total = materialize_with_metrics(spark.range(5), "numbers", F.sum("id"))
    assert total == 10
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "numbers")


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_layers_use_zstd_unless_session_overrides_codec(spark, stored, chosen, codec):
    bronze = create_scratch_lake(spark).bronze(CSV)
    with settings(spark, chosen):
        stored.overwrite(table(spark, SCHEMA, (1, "a")))
        load_all(table(spark, CHECKINS_SCHEMA, ("7",)), bronze)
    assert (
        get_parquet_codecs(stored.folder)
        == get_parquet_codecs(bronze.folder)
        == {codec}
    )
