"""Write streams to a sink with exactly-once semantics."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeloom.session import STATE_STORE_CONF, apply_default_conf
from lakeloom.storage import files
from lakeloom.storage.versioned_table import VersionedTable

OUTPUT_TABLE = "rows"


@dataclass(frozen=True)
class StreamSink:
    """The location of a stream's checkpoint and tables, and its trigger settings.

    Attributes:
        every_seconds: processing-time trigger interval; the stream runs until stopped. By default a
            stream processes the available input and terminates, which suits scheduled runs.
    """

    folder: str
    every_seconds: int | None = None

    def table(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ) -> VersionedTable:
        """Return one of the stream's tables, versioned by batch ID."""
        return VersionedTable(spark, f"{self.folder}/{name}", schema.toNullable(), keys)

    def stream_id(self, spark: SparkSession) -> str:
        """Return the query ID, which exists once the stream has started and lasts as long as its checkpoint."""
        return json.loads(files.read_text(spark, f"{self.folder}/checkpoint/metadata"))[
            "id"
        ]

    def for_each_batch(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its ID to ``batch_handler``, which must tolerate a replay of the last batch.

        State is stored in RocksDB unless the session configures its own state store.
        """
        apply_default_conf(stream_df.sparkSession, STATE_STORE_CONF)
        trigger = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        writer.start(checkpointLocation=f"{self.folder}/checkpoint").awaitTermination()

    def store_changes(
        self, aggregated_df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert each micro-batch's changed groups by ``keys`` (append if there are no keys) and return the table."""
        table = self.table(
            aggregated_df.sparkSession, OUTPUT_TABLE, aggregated_df.schema, keys
        )
        write = table.upsert if keys else table.append

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not write(batch_df, batch_id):
                # The rows are already stored, but Spark only commits a batch's state once the batch is consumed.
                batch_df.write.format("noop").mode("overwrite").save()

        self.for_each_batch(aggregated_df, write_batch)
        return table.read()


class ReadOnlySink(StreamSink):
    """A sink that never starts the stream, so a job only returns its previously stored output."""

    def for_each_batch(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> None:
        pass
