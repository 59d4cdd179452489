"""Control log with one row per completed load, recording its watermark and data location."""

from dataclasses import dataclass, fields, replace
from datetime import datetime
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakeloom.frames import create_empty_df, create_literal_df
from lakeloom.functions.times import EPOCH, from_micros
from lakeloom.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    WATERMARKS_SCHEMA,
    STRING,
    make_schema,
)
from lakeloom.storage import files
from lakeloom.storage.control_table import ControlTable, get_latest_watermark

LOG_SCHEMA = make_schema(
    fuente=STRING,
    ultima_fecha=TIMESTAMP,
    entry_no=INT,
    load_no=INT,
    row_count=LONG,
    batch=STRING,
    batch_schema=STRING,
    replaces=ArrayType(INT),
    stream_batch=LONG,
    stream_id=STRING,
    step=STRING,
    receipt=STRING,
    days=ArrayType(INT),
)

# Operations that modify existing bronze data.
REWIND = "rewind"
CORRECTION = "correction"
ERASURE = "erasure"
REPLAY = "replay"

_ENTRIES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class LogEntry:
    """A single operation in a source's history.

    Attributes:
        mark: the source's watermark as of this entry.
        entry_no: the entry's 1-based sequence number.
        load_no: the load number; None for operations that load no data, such as a rewind.
        row_count, batch, batch_schema: the row count, folder name and JSON schema of the written batch.
        replaces: the earlier entries whose batches this entry supersedes.
        stream_batch, stream_id: for streaming loads, the micro-batch ID and the stream ID from the checkpoint.
        step: ``REWIND``, ``CORRECTION``, ``ERASURE`` or ``REPLAY``; None for a regular load.
        receipt: a Parquet folder recording the operation's input: the landing zone files, the raw
            service responses, the rows that needed correction, or the erased IDs.
        days: for a published table, its dates after the watermark, as days since the epoch.
    """

    mark: datetime
    entry_no: int
    load_no: int | None = None
    row_count: int = 0
    batch: str | None = None
    batch_schema: str | None = None
    replaces: tuple[int, ...] = ()
    stream_batch: int | None = None
    stream_id: str | None = None
    step: str | None = None
    receipt: str | None = None
    days: tuple[int, ...] = ()


@lru_cache(maxsize=256)
def _read_entries(
    spark: SparkSession, folders: tuple[str, ...]
) -> tuple[LogEntry, ...]:
    """Read log entries from committed folders, which are immutable and therefore safe to cache."""
    entries = {}
    log_df = (
        spark.read.schema(LOG_SCHEMA)
        .parquet(*folders)
        .withColumn("mark", F.unix_micros("ultima_fecha"))
    )
    # Concurrent loads can share an entry number; break ties deterministically so all readers agree.
    for row in sorted(
        log_df.drop("ultima_fecha").collect(),
        key=lambda row: (row.entry_no, row.batch or ""),
    ):
        entry = LogEntry(*[row[field.name] for field in fields(LogEntry)])
        entries[row.entry_no] = replace(
            entry,
            mark=from_micros(row.mark),
            replaces=tuple(row.replaces),
            days=tuple(row.days or ()),
        )
    return tuple(entries.values())


@dataclass(frozen=True)
class ControlLog:
    """An append-only Parquet log whose size scales with the number of runs, not the data volume.

    Each entry has its own folder, so sources can log concurrently and partial output from an
    interrupted write is never committed by the next one. A source's entries are periodically copied
    into a snapshot to bound the number of folders a reader opens.

    Attributes:
        inherited: path to a read-only legacy ``(fuente, ultima_fecha)`` table that predates this lake.
        shared: the authoritative watermark table in the warehouse, which other tools may read and append to.
    """

    spark: SparkSession
    folder: str
    inherited: str | None = None
    shared: ControlTable | None = None

    def read(self) -> DataFrame:
        """Return the entries written by this lake for all sources."""
        if not files.exists(self.spark, self.folder):
            return create_empty_df(self.spark, LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def history(self, source: str) -> list[LogEntry]:
        """Return a source's entries, oldest first."""
        folders = self._folders_since_snapshot(source)
        return list(_read_entries(self.spark, folders)) if folders else []

    def last_entry(self, source: str) -> LogEntry:
        """Return the latest entry with the source's current watermark, without reading older entries.

        If the source has no entries, return a placeholder numbered 0 with the legacy watermark or the epoch.
        """
        entry = self._newest(source)
        if self.shared:
            watermarks = [self.shared.mark(source), *([entry.mark] if entry else [])]
            return replace(entry or LogEntry(EPOCH, 0), mark=max(watermarks))
        return entry or LogEntry(self._inherited_mark(source), 0)

    def mark(self, source: str) -> datetime:
        """Return the watermark up to which a source has been loaded."""
        return self.last_entry(source).mark

    def record(self, source: str, entry: LogEntry) -> None:
        """Append an entry. For a load, this is the commit point that makes its rows visible."""
        if self.shared and entry.step == REWIND:
            self.shared.withdraw_after(source, entry.mark)
        row = {**vars(entry), "fuente": source, "ultima_fecha": entry.mark}
        row |= {
            col_name: F.expr(f"array({', '.join(map(str, row[col_name]))})")
            for col_name in ("replaces", "days")
        }
        folder_name = f"{entry.entry_no:08d}-{uuid4().hex}"
        create_literal_df(self.spark, LOG_SCHEMA, [row]).write.parquet(
            f"{self.folder}/{source}/{folder_name}"
        )
        if len(folders := self._folders_since_snapshot(source)) > _ENTRIES_PER_SNAPSHOT:
            snapshot_df = self.spark.read.schema(LOG_SCHEMA).parquet(*folders)
            snapshot_df.coalesce(1).write.parquet(
                f"{self._snapshots(source)}/{folder_name}"
            )
        self.share(source)

    def share(self, source: str) -> None:
        """Add the latest entry's watermark to the shared table if missing, e.g. after an interrupted load."""
        if self.shared and (entry := self._newest(source)):
            self.shared.add_once(
                source, entry.mark, entry.row_count if entry.step is None else None
            )

    def _snapshots(self, source: str) -> str:
        return f"{self.folder}/_snapshots/{source}"

    def _is_finished(self, folder: str) -> bool:
        """Check for the single part file of an entry or snapshot, which appears once its write commits."""
        return any(
            name.startswith("part-")
            for name in files.list_child_names(self.spark, folder)
        )

    def _last_finished(self, parent: str) -> tuple[str, ...]:
        """Return the committed folders with the highest entry number."""
        latest_folders = []
        for folder in reversed(files.children(self.spark, parent)):
            if latest_folders and _parse_entry_number(folder) < _parse_entry_number(
                latest_folders[0]
            ):
                break
            if self._is_finished(folder):
                latest_folders.insert(0, folder)
        return tuple(latest_folders)

    def _newest(self, source: str) -> LogEntry | None:
        folders = self._last_finished(f"{self.folder}/{source}")
        return _read_entries(self.spark, folders)[-1] if folders else None

    def _folders_since_snapshot(self, source: str) -> tuple[str, ...]:
        snapshot = self._last_finished(self._snapshots(source))[-1:]
        snapshot_entry_no = _parse_entry_number(snapshot[0]) if snapshot else 0
        recent_folders = [
            folder
            for folder in files.children(self.spark, f"{self.folder}/{source}")
            if _parse_entry_number(folder) >= snapshot_entry_no
        ]
        return *snapshot, *filter(self._is_finished, recent_folders)

    def _inherited_mark(self, source: str) -> datetime:
        if self.inherited is None:
            return EPOCH
        return get_latest_watermark(
            self.spark.read.schema(WATERMARKS_SCHEMA).parquet(self.inherited), source
        )


def _parse_entry_number(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])
