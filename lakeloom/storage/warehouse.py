"""Warehouse destinations: typed tables in a Spark catalog or accessed through a connector."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from threading import RLock
from typing import Protocol
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.frames import create_empty_df
from lakeloom.storage import files
from lakeloom.storage.scratch import materialize, materialize_with_metrics

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_PROPERTY = "lakeloom.edition"
_STAGING_PREFIXES = ("_staging-", "_temporary", ".spark-staging-")

# Prevents concurrent loads from creating the same table.
_catalog_lock = RLock()


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table's name, schema and optional date partition column, which must be last in the schema."""

    name: str
    schema: StructType
    day_column: str | None = None

    @property
    def partitioning(self) -> list[str]:
        return [self.day_column] if self.day_column else []


class Destination(Protocol):
    """Interface for publishing tables to a warehouse."""

    def read(self, table: TableSpec) -> DataFrame:
        """Return the table's current rows, creating an empty table if it does not exist."""

    def define(self, table: TableSpec) -> None:
        """Create or replace an empty, typed table."""

    def replace(self, table: TableSpec, rows: DataFrame) -> None:
        """Replace the table with ``rows``, discarding its previous data, partitions and schema."""

    def fill(self, table: TableSpec, rows: DataFrame) -> None:
        """Overwrite the table's rows without changing its schema or partitioning."""

    def append(self, table: TableSpec, rows: DataFrame) -> None:
        """Append a small batch of rows to an unpartitioned table. Safe for concurrent writers."""

    def add_days(self, table: TableSpec, rows: DataFrame) -> None:
        """Add complete date partitions idempotently, leaving all other partitions unchanged."""


@dataclass(frozen=True)
class Warehouse:
    """A ``Destination`` backed by a catalog database of Parquet tables under ``folder``.

    A table is replaced by writing a new version to its own ``edition-*`` directory and then pointing
    the table at it, so a failed write leaves the old data intact. The tables are external, so they
    can be registered again in a session whose catalog does not have them.
    """

    spark: SparkSession
    dataset: str
    folder: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+)?", self.dataset):
            raise ValueError(f"{self.dataset!r} is not a valid dataset name.")

    def read(self, table: TableSpec) -> DataFrame:
        self.location(table)
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def location(self, table: TableSpec) -> str:
        """Return the path of the current version, and sync the catalog entry with it."""
        with _catalog_lock:
            if not (published := self._published(table.name)):
                self.define(table)
                return self.location(table)
            self._check_layout(table, published[-1])
            if self._attached_edition(table) != published[-1]:
                self._attach(table, published[-1])
            return published[-1]

    def define(self, table: TableSpec) -> None:
        self._publish(table, self._new_edition(table))

    def replace(self, table: TableSpec, rows: DataFrame) -> None:
        version_path = self._new_edition(table)
        self._writer(table, rows).parquet(version_path, mode="append")
        self._publish(table, version_path)

    def fill(self, table: TableSpec, rows: DataFrame) -> None:
        if published := self._published(table.name):
            self._check_layout(table, published[-1])
        self.replace(table, rows)

    def append(self, table: TableSpec, rows: DataFrame) -> None:
        # Stage separately: concurrent Spark appends share a temporary directory and delete each other's files.
        version_path = self.location(table)
        staging = files.OwnedFolder(self.spark, version_path, "_staging")
        self._writer(table, rows.coalesce(1)).parquet(staging.path, mode="append")
        staging.hand_over(version_path)
        self.spark.catalog.refreshTable(self._name(table))

    def add_days(self, table: TableSpec, rows: DataFrame) -> None:
        """Write date partitions. Existing ones are overwritten only on commit, so ``rows`` may read from them."""
        writer = self._writer(table, rows).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location(table), mode="overwrite")
        self.spark.catalog.recoverPartitions(self._name(table))

    def drop_days(
        self, table: TableSpec, partition_dates: Iterable[date | None]
    ) -> None:
        """Drop the given date partitions and their data. None selects the null-date partition."""
        name = self._name(table)
        empty_df = create_empty_df(self.spark, table.schema).drop(table.day_column)
        for partition_date in partition_dates:
            value = (
                "NULL" if partition_date is None else f"'{partition_date.isoformat()}'"
            )
            partition = f"PARTITION ({table.day_column} = {value})"
            # Dropping an external partition only removes its metadata, so truncate it first.
            self.spark.sql(
                f"INSERT OVERWRITE {name} {partition} SELECT * FROM {{no_rows}}",
                no_rows=empty_df,
            )
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")

    def unused_folders(self, idle: bool = False) -> list[str]:
        """List the versions older than each table's last two published ones, for the retention policy.

        If the warehouse is ``idle``, list all non-current versions, plus leftover staging directories in current ones.
        """
        unused = []
        for name in files.list_child_names(self.spark, self.folder):
            published = self._published(name)
            version_paths = [
                path
                for path in self._editions(name)
                if path.rpartition("/")[2].startswith("edition-")
            ]
            if idle:
                unused += [
                    version_path
                    for version_path in version_paths
                    if version_path not in published[-1:]
                ]
                for current_path in published[-1:]:
                    child_names = files.list_child_names(self.spark, current_path)
                    unused += [
                        f"{current_path}/{child}"
                        for child in child_names
                        if child.startswith(_STAGING_PREFIXES)
                    ]
            elif published:
                unused += [
                    version_path
                    for version_path in version_paths
                    if version_path < published[0]
                ]
        return unused

    def _editions(self, table_name: str) -> list[str]:
        return files.children(self.spark, f"{self.folder}/{table_name}")

    def _published(self, table_name: str) -> list[str]:
        """Return the paths of the last two published versions, oldest first."""
        published = []
        for version_path in reversed(self._editions(table_name)):
            if len(published) < 2 and files.exists(
                self.spark, f"{version_path}/{_PUBLISHED_MARKER}"
            ):
                published.insert(0, version_path)
        return published

    def _new_edition(self, table: TableSpec) -> str:
        versions = re.findall(
            r"/edition-(\d+)-\w+$", "\n".join(self._editions(table.name)), re.MULTILINE
        )
        next_version = max(map(int, versions), default=0) + 1
        return files.OwnedFolder(
            self.spark, f"{self.folder}/{table.name}", f"edition-{next_version:08d}"
        ).path

    def _publish(self, table: TableSpec, version_path: str) -> None:
        files.write_text(
            self.spark, f"{version_path}/_columns", "\n".join(table.schema.names)
        )
        with _catalog_lock:
            files.touch(self.spark, f"{version_path}/{_PUBLISHED_MARKER}")
            self._attach(table, version_path)

    def _check_layout(self, table: TableSpec, version_path: str) -> None:
        if (
            columns := files.read_text(self.spark, f"{version_path}/_columns").split(
                "\n"
            )
        ) != table.schema.names:
            raise ValueError(
                f"{self._name(table)} has the columns {columns}, not {table.schema.names}."
            )

    def _attached_edition(self, table: TableSpec) -> str | None:
        if not self.spark.catalog.tableExists(self._name(table)):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)}").collect()
        ).get(_VERSION_PROPERTY)

    def _attach(self, table: TableSpec, version_path: str) -> None:
        """Register the table under a temporary name, then rename it, so readers never see it without partitions."""
        name = self._name(table)
        temp_name = f"{name}_{uuid4().hex}"
        partition_clause = (
            f"PARTITIONED BY ({table.day_column})" if table.day_column else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.dataset} LOCATION {{folder}}",
            folder=self.folder,
        )
        self.spark.sql(
            f"CREATE TABLE {temp_name} ({table.schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"OPTIONS (partitionOverwriteMode 'static') LOCATION {{path}} TBLPROPERTIES ('{_VERSION_PROPERTY}' = {{path}})",
            path=version_path,
        )
        if table.day_column:
            self.spark.catalog.recoverPartitions(temp_name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"ALTER TABLE {temp_name} RENAME TO {name}")

    def _writer(self, table: TableSpec, rows: DataFrame) -> DataFrameWriter:
        """Build the table's writer. The rebalance hint coalesces small date partitions and splits large ones."""
        rows = rows.to(table.schema)
        output_df = (
            rows.hint("rebalance", table.day_column) if table.day_column else rows
        )
        return output_df.write.option(
            "compression", files.get_parquet_codec(self.spark)
        ).partitionBy(table.partitioning)

    def _name(self, table: TableSpec) -> str:
        return f"{self.dataset}.{table.name}"


@dataclass(frozen=True)
class Connector:
    """A ``Destination`` backed by a Spark data source on the classpath, such as ``bigquery``.

    The dataset must exist, and the connector's writes must be atomic.

    Attributes:
        options: passed to every read and write. ``{table}`` in a value is replaced with the table name.
        partition_option: name of the connector option that sets the date partition column.
    """

    spark: SparkSession
    dataset: str
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_option: str = "partitionField"

    def read(self, table: TableSpec) -> DataFrame:
        try:
            return self.spark.read.load(format=self.format, **self._options(table))
        except (AnalysisException, Py4JJavaError):
            # Missing-table errors vary by connector. An empty append creates the table and is harmless if it exists.
            self.append(table, create_empty_df(self.spark, table.schema))
            return self.spark.read.load(format=self.format, **self._options(table))

    def define(self, table: TableSpec) -> None:
        self._write(table, create_empty_df(self.spark, table.schema), "overwrite")

    def replace(self, table: TableSpec, rows: DataFrame) -> None:
        self._write(table, rows, "overwrite")

    def fill(self, table: TableSpec, rows: DataFrame) -> None:
        self._write(table, rows, "overwrite")

    def append(self, table: TableSpec, rows: DataFrame) -> None:
        self._write(table, rows, "append")

    def add_days(self, table: TableSpec, rows: DataFrame) -> None:
        """Append date partitions, skipping those that already exist.

        Overwriting would be no safer, and a connector without partition-level overwrite would delete all other dates.
        """
        date_col = F.col(table.day_column)
        rows, min_date, max_date = materialize_with_metrics(
            rows, "days", F.min(date_col).cast("string"), F.max(date_col).cast("string")
        )
        existing_df = self.read(table).where(
            date_col.between(F.lit(min_date).cast("date"), F.lit(max_date).cast("date"))
        )
        self.append(
            table,
            rows.join(
                materialize(existing_df.select(date_col).distinct(), "held"),
                table.day_column,
                "left_anti",
            ),
        )

    def _options(self, table: TableSpec) -> dict[str, str]:
        options = {
            name: str(value).replace("{table}", table.name)
            for name, value in self.options.items()
        }
        return options | {"table": f"{self.dataset}.{table.name}"}

    def _write(self, table: TableSpec, rows: DataFrame, mode: str) -> None:
        partition_options = (
            {self.partition_option: table.day_column} if table.day_column else {}
        )
        rows.to(table.schema).write.save(
            format=self.format, mode=mode, **self._options(table), **partition_options
        )
