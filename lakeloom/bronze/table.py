"""Raw storage for one source: a directory of Parquet batches, each committed through the control log."""

import json
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from lakeloom.frames import create_empty_df
from lakeloom.functions.times import from_micros, parse_time_sql
from lakeloom.operators.conform import (
    coerce_to_timestamp,
    newer_than,
    union_with_schema_evolution,
)
from lakeloom.storage import files
from lakeloom.storage.control_log import (
    CORRECTION,
    ERASURE,
    REWIND,
    ControlLog,
    LogEntry,
)
from lakeloom.storage.views import parquet_relation, publish_view, quote_identifier

LOAD_NO = "load_no"

_INHERITED_ENTRY = 0


@dataclass(frozen=True)
class BronzeTable:
    """A source's bronze table. Each load writes a batch to its own directory, then logs it with its watermark.

    Readers see only committed batches. The data and watermark are therefore updated atomically, and a
    load that is interrupted before committing can simply be rerun.

    Attributes:
        source: the source's name in the control log.
        cursor: the source's change-time column, either a timestamp or a timestamp string.
        empty_schema: the schema to use until the source has delivered data.
        inherited: a read-only plain Parquet dataset that predates this lake.
        view: the name of a catalog view that exposes the committed rows to SQL readers.
        admitted: a filter applied to every batch, returning the rows that may be stored.
    """

    spark: SparkSession
    folder: str
    log: ControlLog
    source: str
    cursor: str
    empty_schema: StructType
    inherited: str | None = None
    view: str | None = None
    admitted: Callable[[DataFrame], DataFrame] = field(
        default=lambda df: df, compare=False
    )

    @property
    def receipts_folder(self) -> str:
        return f"{self.folder}_receipts"

    def last_entry(self) -> LogEntry:
        """Return the log entry that holds the current watermark."""
        return self.log.last_entry(self.source)

    def resume(self) -> LogEntry:
        """Complete any interrupted ``commit``, then return ``last_entry``. Intended for writers."""
        self.log.share(self.source)
        self.publish()
        return self.last_entry()

    def read(self, entry_column: str | None = None) -> DataFrame:
        """Return all committed rows, each with the ``load_no`` that added it.

        Batches may have different schemas; see ``union_with_schema_evolution``.

        Args:
            entry_column: the name of an extra column for the log entry number of each row's batch.
        """
        return self._scan(*self._live(self.log.history(self.source)), entry_column)

    def live_entries(self) -> list[LogEntry]:
        """Return the log entries whose batches have not been replaced."""
        return self._live(self.log.history(self.source))[0]

    def loaded_between(self, after: int, up_to: int) -> DataFrame:
        """Return the rows added by log entries in the range ``(after, up_to]``. Inherited rows are entry 0."""
        batches, has_inherited = self._live(
            [e for e in self.log.history(self.source) if e.entry_no <= up_to]
        )
        return self._scan(
            [e for e in batches if e.entry_no > after],
            has_inherited and _INHERITED_ENTRY > after,
        )

    def touched_between(self, after: int, up_to: int) -> DataFrame | None:
        """Return the ``loaded_between`` rows plus those removed by corrections, or None if the changes are unknown."""
        entries = [
            entry
            for entry in self.log.history(self.source)
            if after < entry.entry_no <= up_to
        ]
        corrections = [entry for entry in entries if entry.step or entry.replaces]
        if any(
            e.step not in (CORRECTION, ERASURE) or max(e.replaces, default=0) > after
            for e in corrections
        ):
            return None
        loaded_df = self._scan(
            [entry for entry in entries if entry not in corrections],
            with_inherited=False,
        )
        return union_with_schema_evolution(
            [
                loaded_df,
                *[self.spark.read.parquet(entry.receipt) for entry in corrections],
            ]
        )

    def newer_than(self, cutoff: datetime) -> DataFrame:
        """Return the rows strictly after ``cutoff``, skipping batches whose watermark is at or before it."""
        batches, has_inherited = self._live(self.log.history(self.source))
        df = self._scan(
            [entry for entry in batches if entry.mark > cutoff], has_inherited
        )
        return newer_than(df, self.cursor, cutoff)

    def was_rewound_after(self, entry_no: int) -> bool:
        """Return whether rows may have been removed since the given log entry."""
        return any(
            entry.replaces
            for entry in self.log.history(self.source)
            if entry.entry_no > entry_no
        )

    def write_batch(self, df: DataFrame, last_entry: LogEntry) -> LogEntry | None:
        """Write an uncommitted batch and return the log entry to pass to ``commit``.

        The row count and watermark are observed during the write, so they match exactly what was written.
        If there are no rows, the batch directory is removed and None is returned.
        """
        df = self.admitted(df)
        entry_no = last_entry.entry_no + 1
        folder = files.OwnedFolder(self.spark, self.folder, f"batch-{entry_no:08d}")
        observation = Observation()
        latest_micros = F.unix_micros(F.max(coerce_to_timestamp(df, self.cursor)))
        observed_df = df.observe(
            observation, F.count("*").alias("rows"), latest_micros.alias("newest")
        )
        observed_df.write.mode("append").parquet(
            folder.path, compression=files.get_parquet_codec(self.spark)
        )
        metrics = observation.get
        if not metrics["rows"]:
            folder.remove()
            return None
        watermark = max(
            last_entry.mark, from_micros(metrics["newest"]) or last_entry.mark
        )
        return LogEntry(
            watermark,
            entry_no,
            row_count=metrics["rows"],
            batch=folder.name,
            batch_schema=df.schema.json(),
        )

    def keep_receipt(self, df: DataFrame) -> tuple[str, DataFrame]:
        """Save a step's input as a receipt alongside bronze. Return its path, for the log, and the rows read back."""
        folder = files.OwnedFolder(self.spark, self.receipts_folder, "receipt").path
        df.write.mode("append").parquet(folder)
        return folder, self.spark.read.schema(df.schema).parquet(folder)

    def commit(self, entry: LogEntry) -> None:
        """Make a written batch visible to readers and update the watermark."""
        self.log.record(self.source, entry)
        self.publish()

    def publish(self) -> None:
        """Point the ``view``, if configured, at the live batches."""
        if not self.view:
            return
        batches, has_inherited = self._live(self.log.history(self.source))
        schema = self._scan(batches, has_inherited).schema
        schema_groups = self._by_layout(batches)
        if has_inherited:
            schema_groups.append(
                (
                    self.spark.read.parquet(self.inherited).drop(LOAD_NO).schema,
                    [self.inherited.rstrip("/")],
                )
            )
        queries = [
            f"SELECT {', '.join(_column_sql(column, batch_schema) for column in schema)} FROM {parquet_relation(folders)}"
            for batch_schema, folders in schema_groups
        ]
        publish_view(self.spark, self.view, self.folder, schema, queries)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        step: str,
        entries: Collection[int] | None = None,
        mark: datetime | None = None,
        receipt: str | None = None,
    ) -> None:
        """Atomically replace the selected batches with the result of applying ``transform`` to their rows.

        Args:
            entries: the log entry numbers of the batches, with 0 for the inherited rows. Defaults to all.
            mark: the new watermark. Unchanged by default.
        """
        last_entry = self.resume()
        batches, has_inherited = self._live(self.log.history(self.source))
        entries = (
            [_INHERITED_ENTRY, *(e.entry_no for e in batches)]
            if entries is None
            else entries
        )
        df = self._scan(
            [e for e in batches if e.entry_no in entries],
            has_inherited and _INHERITED_ENTRY in entries,
        )
        entry = self.write_batch(transform(df), last_entry) or LogEntry(
            last_entry.mark, last_entry.entry_no + 1
        )
        self.commit(
            replace(
                entry,
                mark=mark or last_entry.mark,
                replaces=tuple(entries),
                step=step,
                receipt=receipt,
            )
        )

    def rewind(self, cutoff: datetime) -> None:
        """Atomically remove the rows after ``cutoff`` and reset the watermark to it.

        Only batches that extend past ``cutoff`` are rewritten.
        """

        def drop_after_cutoff(df: DataFrame) -> DataFrame:
            return df.where(
                F.coalesce(
                    coerce_to_timestamp(df, self.cursor) <= F.lit(cutoff), F.lit(True)
                )
            )

        affected_entries = [
            entry.entry_no for entry in self.live_entries() if entry.mark > cutoff
        ]
        self.rewrite(
            drop_after_cutoff,
            REWIND,
            [_INHERITED_ENTRY, *affected_entries],
            mark=cutoff,
        )

    def unused_folders(self, idle: bool = False) -> list[str]:
        """List the orphaned batch directories left by interrupted loads and rewrites.

        Unless the table is ``idle``, directories that a running load may be writing are excluded. Nothing
        is deleted here; that is left to the storage retention policy.
        """
        live_batches = {entry.batch for entry in self.live_entries()}
        next_batch = f"batch-{self.last_entry().entry_no + 1:08d}"
        names = [
            name
            for name in files.list_child_names(self.spark, self.folder)
            if name.startswith("batch-")
        ]
        return [
            f"{self.folder}/{name}"
            for name in names
            if (idle or name < next_batch) and name not in live_batches
        ]

    def _live(self, history: list[LogEntry]) -> tuple[list[LogEntry], bool]:
        """Return the log entries of the live batches, and whether the inherited dataset is still live."""
        replaced = {entry_no for entry in history for entry_no in entry.replaces}
        batches = [
            entry for entry in history if entry.batch and entry.entry_no not in replaced
        ]
        return batches, self.inherited is not None and _INHERITED_ENTRY not in replaced

    def _by_layout(self, batches: list[LogEntry]) -> list[tuple[StructType, list[str]]]:
        paths_by_schema = defaultdict(list)
        for entry in batches:
            paths_by_schema[entry.batch_schema].append(f"{self.folder}/{entry.batch}")
        return [
            (StructType.fromJson(json.loads(schema)), paths)
            for schema, paths in paths_by_schema.items()
        ]

    def _scan(
        self,
        batches: list[LogEntry],
        with_inherited: bool,
        entry_column: str | None = None,
    ) -> DataFrame:
        def add_entry_column(df: DataFrame, entry_no_sql: str) -> DataFrame:
            return (
                df.withColumn(entry_column, F.expr(entry_no_sql).cast("int"))
                if entry_column
                else df
            )

        entry_no_from_path = (
            "regexp_extract(_metadata.file_path, '/batch-([0-9]+)-[^/]+/[^/]+$')"
        )
        scans = [
            add_entry_column(
                self.spark.read.schema(schema).parquet(*folders), entry_no_from_path
            )
            for schema, folders in self._by_layout(batches)
        ]
        if with_inherited or not scans:
            empty_df = create_empty_df(self.spark, self.empty_schema)
            df = self.spark.read.parquet(self.inherited) if with_inherited else empty_df
            scans.append(
                add_entry_column(
                    df.withColumn(LOAD_NO, F.lit(0)), str(_INHERITED_ENTRY)
                )
            )
        return union_with_schema_evolution(scans)


def _column_sql(column: StructField, batch_schema: StructType) -> str:
    """Build the SQL that selects ``column`` from ``batch_schema``, consistent with ``union_with_schema_evolution``."""
    name = quote_identifier(column.name)
    sql_type = column.dataType.simpleString()
    if column.name not in batch_schema.names:
        return (
            f"CAST({0 if column.name == LOAD_NO else 'NULL'} AS {sql_type}) AS {name}"
        )
    if batch_schema[column.name].dataType.simpleString() == sql_type:
        return name
    is_timestamp = isinstance(column.dataType, TimestampType)
    return f"{parse_time_sql(name) if is_timestamp else f'CAST({name} AS {sql_type})'} AS {name}"
