"""Compare each streaming job with an equivalent batch query, given out-of-order input and a mid-run failure."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql.pandas.types import to_arrow_schema

from lakeloom.functions.times import EPOCH
from lakeloom.operators.conform import with_timestamp
from lakeloom.plans.trials import create_scratch_lake
from lakeloom.schemas import CSV
from lakeloom.silver import passengers
from lakeloom.sources.csv_drop import CsvDrop
from lakeloom.sources.extracts import Extracts
from lakeloom.storage.versioned_table import VersionedTable
from lakeloom.streaming import checkins, flights, joins
from lakeloom.streaming.running import StreamSink
from tests import odd_tables
from tests.support import assert_rows, utc_timestamp

# Maps each stream name to (job, input tables, Spark SQL query for the expected result).
STREAMS = {
    "dedup": (
        checkins.pass_on_once,
        ["checkins"],
        """SELECT DISTINCT passenger_id, name, flight_id, origin, destination, created_at
           FROM {checkins} WHERE created_at IS NOT NULL""",
    ),
    "hourly_counts": (
        checkins.count_by_airport_and_hour,
        ["checkins"],
        """SELECT origin, timestamp_seconds(floor(unix_seconds(created_at) / 3600) * 3600), count(*),
                  count_if(delivered_at > created_at + INTERVAL 2 HOURS)
           FROM {checkins} WHERE created_at IS NOT NULL GROUP BY 1, 2""",
    ),
    "latest_weather": (
        flights.keep_latest_weather,
        ["weather"],
        """SELECT flight_id, max_by(weather_conditions, (updated_at, weather_conditions)), max(updated_at), count(*)
           FROM {weather} WHERE flight_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1""",
    ),
    "flight_revenue": (
        flights.keep_flight_revenue,
        ["tickets"],
        """SELECT flight_id, count(*), zeroifnull(sum(ticket_price))
           FROM (SELECT *, row_number() OVER (
                     PARTITION BY ticket_id ORDER BY fecha_actualizacion DESC, version_id DESC) AS age FROM {tickets})
           WHERE age = 1 AND status IS DISTINCT FROM 'cancelled' GROUP BY 1""",
    ),
    "weather_join": (
        joins.weather_after_checkin,
        ["checkins", "weather"],
        """SELECT passenger_id, c.flight_id, created_at, weather_conditions, updated_at
           FROM {checkins} c LEFT JOIN {weather} w
             ON c.flight_id = w.flight_id AND updated_at BETWEEN created_at AND created_at + INTERVAL 6 HOURS
           WHERE c.flight_id IS NOT NULL AND created_at IS NOT NULL""",
    ),
    "merge": (
        joins.merge_by_passenger,
        ["checkins", "tickets"],
        """SELECT coalesce(c.passenger_id, string(t.passenger_id)), coalesce(c.name, t.name),
                  coalesce(c.flight_id, t.flight_id), origin, destination, double(ticket_price),
                  coalesce(created_at, fecha_actualizacion)
           FROM {checkins} c FULL JOIN {tickets} t ON c.passenger_id = string(t.passenger_id)""",
    ),
}


class CrashBeforeCommitSink(StreamSink):
    """Sink that fails after writing a micro-batch but before Spark commits it to the checkpoint."""

    def for_each_batch(self, stream, handle):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        super().for_each_batch(stream, handle_then_fail)


@pytest.fixture(scope="class")
def interrupted_runs(spark, side_by_side, odd_dir, tmp_path_factory):
    shuffled_rows = {
        name: Random(0).sample(rows, len(rows))
        for name, rows in odd_tables.build_tables().items()
    }
    extracts = Extracts(spark, odd_dir)
    root = tmp_path_factory.mktemp("streams")
    batch_readers = {
        "checkins": lambda: with_timestamp(extracts.checkins(), "created_at"),
        "tickets": extracts.tickets,
        "weather": lambda: with_timestamp(extracts.weather(), "updated_at"),
    }

    def check_recovery(name):
        job, tables, expected_sql = STREAMS[name]

        def stage_inputs(chunk_index):
            for table in tables:
                (root / name / table).mkdir(parents=True, exist_ok=True)
                chunk = pa.Table.from_pylist(
                    shuffled_rows[table][chunk_index::3],
                    to_arrow_schema(odd_tables.TABLE_SCHEMAS[table]),
                )
                pq.write_table(chunk, root / name / table / f"{chunk_index}.parquet")
            return [
                spark.readStream.schema(odd_tables.TABLE_SCHEMAS[t]).parquet(
                    f"{root}/{name}/{t}"
                )
                for t in tables
            ]

        sink_dir = f"{root}/{name}/sink"
        job(*stage_inputs(0), StreamSink(sink_dir))
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(*stage_inputs(1), CrashBeforeCommitSink(sink_dir))
        assert_rows(
            job(*stage_inputs(2), StreamSink(sink_dir)),
            spark.sql(
                expected_sql, **{table: batch_readers[table]() for table in tables}
            ),
        )

    return side_by_side(check_recovery)


@pytest.mark.parametrize("name", STREAMS)
class TestStream:
    def test_resumes_without_data_loss_or_duplicates(self, interrupted_runs, name):
        interrupted_runs[name].result()


def test_files_are_loaded_once_and_late_rows_are_kept(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    bronze = create_scratch_lake(spark).bronze(CSV)
    landing_dir.mkdir()

    def load(sink_cls=StreamSink):
        source = CsvDrop(str(landing_dir), ["name", "created_at"])
        return checkins.stream_to_bronze(
            source, bronze, sink_cls(f"{tmp_path}/sink")
        ).select("name", "load_no")

    assert_rows(load(), [])
    (landing_dir / "a.csv").write_text("name,created_at\nAna,2042-01-01\nBo,soon\n")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        load(CrashBeforeCommitSink)
    assert_rows(load(), [("Ana", 1)])

    (landing_dir / "a.csv").write_text("name,created_at\nRead again,2043-01-01\n")
    (landing_dir / "b.csv").write_text("name,created_at\nCy,2024-01-01\n")
    assert_rows(load(), [("Ana", 1), ("Cy", 2)])
    assert bronze.last_entry().mark == utc_timestamp("2042-01-01")


def test_new_checkpoint_fails_until_rewind_then_reloads_all_files(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    bronze = create_scratch_lake(spark).bronze(CSV)
    landing_dir.mkdir()

    def load(name, checkpoint):
        (landing_dir / f"{name}.csv").write_text(
            f"name,created_at\n{name},2024-01-01\n"
        )
        source = CsvDrop(str(landing_dir), ["name", "created_at"])
        return checkins.stream_to_bronze(
            source, bronze, StreamSink(f"{tmp_path}/{checkpoint}")
        ).select("name")

    load("Ana", "first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        load("Bo", "second")
    bronze.rewind(EPOCH)
    assert_rows(load("Cy", "third"), [("Ana",), ("Bo",), ("Cy",)])


def test_state_store_uses_rocksdb_unless_session_overrides_provider(spark, tmp_path):
    (tmp_path / "a.csv").write_text("origin,created_at\nAAA,2024-01-01\n")
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    for extension, provider in (("changelog", None), ("delta", hdfs_provider)):
        session = spark.newSession()
        if provider:
            session.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
        stream = CsvDrop(f"{tmp_path}/*.csv", ["origin", "created_at"]).stream(session)
        checkins.count_by_airport_and_hour(
            stream, StreamSink(f"{tmp_path}/{extension}")
        )
        assert list(
            (tmp_path / extension / "checkpoint" / "state").rglob(f"*.{extension}")
        )


@pytest.fixture
def folders_read(monkeypatch):
    """Record the Parquet folders read by each micro-batch."""
    folders_per_batch = [set()]
    original_parquet = DataFrameReader.parquet
    original_for_each_batch = StreamSink.for_each_batch

    def spy_parquet(reader, *folders, **options):
        folders_per_batch[-1].update(folders)
        return original_parquet(reader, *folders, **options)

    def spy_for_each_batch(sink, stream, handle):
        original_for_each_batch(
            sink, stream, lambda *args: (handle(*args), folders_per_batch.append(set()))
        )

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    monkeypatch.setattr(StreamSink, "for_each_batch", spy_for_each_batch)
    return folders_per_batch


def test_bronze_stream_bounds_control_log_reads_per_batch(
    spark, tmp_path, folders_read
):
    for file_index in range(30):
        (tmp_path / f"{file_index}.csv").write_text(
            f"name,created_at\n{file_index},2024-01-01\n"
        )
    source = CsvDrop(f"{tmp_path}/*.csv", ["name", "created_at"])
    sink = StreamSink(f"{tmp_path}/sink")
    loaded_df = checkins.stream_to_bronze(
        source, create_scratch_lake(spark).bronze(CSV), sink, files_per_batch=1
    )
    assert_rows(
        loaded_df.select("name"), [(str(file_index),) for file_index in range(30)]
    )
    folder_counts = [
        sum("control_log" in folder for folder in batch_folders)
        for batch_folders in folders_read
    ]
    assert (
        len(folder_counts) == 31
        and max(folder_counts) <= 17
        and sum(folder_counts) < 70
    )


def test_streaming_merge_bounds_reads_per_batch_and_stores_no_stale_rows(
    spark, odd_dir, tmp_path, folders_read
):
    rows_by_table = odd_tables.build_tables()
    streams = []
    for name in ("checkins", "tickets"):
        (tmp_path / name).mkdir()
        for chunk_index in range(30):
            chunk = pa.Table.from_pylist(
                rows_by_table[name][chunk_index::30],
                to_arrow_schema(odd_tables.TABLE_SCHEMAS[name]),
            )
            pq.write_table(chunk, tmp_path / name / f"{chunk_index}.parquet")
        reader = spark.readStream.schema(odd_tables.TABLE_SCHEMAS[name]).option(
            "maxFilesPerTrigger", 1
        )
        streams.append(reader.parquet(f"{tmp_path}/{name}"))
    sink = StreamSink(f"{tmp_path}/sink")
    extracts = Extracts(spark, odd_dir)
    joins.merge_by_passenger(*streams, sink)

    folder_counts = [
        sum("/arrivals/" in folder for folder in batch_folders)
        for batch_folders in folders_read[:-1]
    ]
    assert (
        len(folder_counts) == 30
        and max(folder_counts) <= VersionedTable.max_changes + 1
    )
    conformed_dfs = passengers.conform_checkins(
        extracts.checkins()
    ), passengers.conform_tickets(extracts.tickets())
    assert_rows(
        joins.get_merged_table(spark, sink).read(),
        passengers.merge_by_passenger(*conformed_dfs),
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    batch_sizes = []
    spark.range(1).write.parquet(landing_dir)

    def process_batch(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        if batch_id:
            raise RuntimeError("stopped on purpose")
        spark.range(0, 2, numPartitions=1).write.parquet(landing_dir, "append")

    sink = StreamSink(f"{tmp_path}/sink", every_seconds=1)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        sink.for_each_batch(
            spark.readStream.schema("id long").parquet(landing_dir), process_batch
        )
    assert batch_sizes == [1, 2]
