"""Data lake definition loaded from a JSON configuration: sources, layers and warehouse."""

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeloom import schemas
from lakeloom.bronze.erasure import ERASURES_SCHEMA, skip_erased
from lakeloom.bronze.quarantine import QUARANTINE_SCHEMA
from lakeloom.bronze.table import BronzeTable
from lakeloom.frames import create_empty_df
from lakeloom.reports.routes import ROUTE_DAY_SKETCHES_SCHEMA
from lakeloom.schemas import API, CSV, CURSOR_COLUMNS, SQL
from lakeloom.silver.bookings import BOOKINGS_SCHEMA
from lakeloom.silver.master import MASTER_SCHEMA
from lakeloom.silver.passengers import SILVER_SCHEMA, SILVER_GROUP_KEYS, Sources
from lakeloom.silver.tickets import HISTORY_SCHEMA, HISTORY_KEYS
from lakeloom.sources.base import Source
from lakeloom.sources.csv_drop import CsvDrop
from lakeloom.sources.database import DatabaseTable
from lakeloom.sources.web_service import HttpTransport, Transport, WebService
from lakeloom.storage import files
from lakeloom.storage.control_log import ControlLog
from lakeloom.storage.control_table import ControlTable
from lakeloom.storage.versioned_table import VersionedTable
from lakeloom.storage.warehouse import Connector, Destination, Warehouse

LAYERS = ("bronze", "silver", "gold")
SOURCE_NAMES = (CSV, SQL, API)

_BRONZE_SCHEMAS = {
    CSV: schemas.BRONZE_CHECKINS_SCHEMA,
    SQL: schemas.TICKETS_SCHEMA,
    API: schemas.BRONZE_WEATHER_SCHEMA,
}


def _resolve_secret(setting: dict[str, Any]) -> Any:
    """Resolve ``{"env": "NAME"}`` from the environment, so secrets stay out of configuration files."""
    return os.environ[setting["env"]] if setting.keys() == {"env"} else setting


@dataclass(frozen=True)
class Lake:
    """A data lake's configuration, with accessors for its sources and tables.

    All attributes except ``spark``, ``transport`` and ``given_sources`` are configuration file keys.

    Attributes:
        folders: storage paths of the ``bronze``, ``silver`` and ``gold`` layers.
        dataset: name of the warehouse dataset.
        sources: arguments for ``CsvDrop``, ``DatabaseTable`` and ``WebService``, keyed by ``csv``,
            ``sql`` and ``api``. The web service's ``schema`` is a DDL string.
        http: arguments for the ``HttpTransport`` used to call the web service.
        inherited: legacy Parquet datasets, read in place: a ``control_log``, and bronze data
            keyed by source name.
        landing: streaming input folders where ticket versions (``sql``) and weather updates
            (``api``) arrive as Parquet files.
        connector: arguments for a ``Connector`` to publish through instead of the catalog.
        control_table: whether to store watermarks in the dataset's ``control_ingesta`` table,
            shared with other tools.
        catalog: database in which bronze and silver tables are published as views.
        flight_delays: path to a Parquet dataset of delay reports, used for ``flight_stats``.
        retry_delay_seconds: how long the daily run waits before retrying a step.
        transport: custom transport for the web service; overrides ``http``.
        given_sources: prebuilt sources that override the configured ones.
    """

    spark: SparkSession
    folders: Mapping[str, str]
    dataset: str = "airline_analytics"
    sources: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)
    http: Mapping[str, float] = field(default_factory=dict)
    inherited: Mapping[str, str] = field(default_factory=dict)
    landing: Mapping[str, str] = field(default_factory=dict)
    connector: Mapping[str, Any] | None = field(default=None, repr=False)
    control_table: bool = False
    catalog: str | None = None
    flight_delays: str | None = None
    retry_delay_seconds: float = 300
    transport: Transport | None = None
    given_sources: Mapping[str, Source] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if set(self.folders) != set(LAYERS):
            raise ValueError(f"folders must name exactly {', '.join(LAYERS)}.")
        if unknown := {*self.sources, *self.landing, *self.inherited} - {
            *SOURCE_NAMES,
            "control_log",
        }:
            raise ValueError(f"Unknown sources: {', '.join(sorted(unknown))}.")
        if self.control_table and "control_log" in self.inherited:
            raise ValueError(
                "With control_table, earlier marks belong in that table and cannot be inherited."
            )

    @classmethod
    def from_config(cls, spark: SparkSession, path: str, **overrides: Any) -> Self:
        """Create a lake from a configuration file on any file system that Spark can access."""
        return cls(
            spark,
            **{
                **json.loads(files.read_text(spark, path), object_hook=_resolve_secret),
                **overrides,
            },
        )

    @property
    def log(self) -> ControlLog:
        folder = f"{self.folders['bronze']}/control_log"
        shared_table = self.control_table and ControlTable(self.destination)
        return ControlLog(
            self.spark, folder, self.inherited.get("control_log"), shared_table or None
        )

    @property
    def gold_progress(self) -> ControlLog:
        return self.progress_of(self.folders["gold"])

    @property
    def compacted_folder(self) -> str:
        return f"{self.folders['bronze']}/checkins_compacted"

    @property
    def streams_folder(self) -> str:
        return f"{self.folders['silver']}/streams"

    @property
    def quarantine(self) -> VersionedTable:
        return self._table("bronze", "quarantine", QUARANTINE_SCHEMA)

    @property
    def erasures(self) -> VersionedTable:
        return self._table("bronze", "erasures", ERASURES_SCHEMA)

    @property
    def silver(self) -> VersionedTable:
        name = "passengers_cleaned"
        return replace(
            self._table("silver", name, SILVER_SCHEMA),
            groups=SILVER_GROUP_KEYS,
            view=self._view(name),
        )

    @property
    def bookings(self) -> VersionedTable:
        return self._table("silver", "bookings", BOOKINGS_SCHEMA)

    @property
    def current_tickets(self) -> VersionedTable:
        return self._table(
            "silver", "current_tickets", schemas.TICKETS_SCHEMA, "ticket_id"
        )

    @property
    def ticket_history(self) -> VersionedTable:
        return self._table("silver", "ticket_history", HISTORY_SCHEMA, *HISTORY_KEYS)

    @property
    def passenger_master(self) -> VersionedTable:
        return self._table("silver", "passenger_master", MASTER_SCHEMA, "passenger_id")

    @property
    def route_sketches(self) -> VersionedTable:
        return self._table("silver", "route_day_sketches", ROUTE_DAY_SKETCHES_SCHEMA)

    @property
    def warehouse(self) -> Warehouse:
        """The gold tables in the Spark catalog, for jobs that read them or update individual days."""
        if self.connector:
            raise ValueError(
                "This job needs the gold tables in the catalog, not behind a connector."
            )
        return Warehouse(self.spark, self.dataset, self.folders["gold"])

    @property
    def destination(self) -> Destination:
        """The target for gold tables: the connector if configured, otherwise the warehouse."""
        return (
            Connector(self.spark, self.dataset, **self.connector)
            if self.connector
            else self.warehouse
        )

    def progress_of(self, folder: str) -> ControlLog:
        """Return the control log that tracks processing progress for the data in ``folder``."""
        return ControlLog(self.spark, f"{folder}/progress")

    def bronze(self, name: str) -> BronzeTable:
        """Return a source's bronze table, which filters out incoming rows of erased passengers."""
        table = f"passengers_{name}"
        legacy_path = self.inherited.get(name)
        folder = f"{self.folders['bronze']}/{table}"
        view = self._view(table)
        cursor = CURSOR_COLUMNS[name]
        row_filter = partial(skip_erased, self.erasures)
        return BronzeTable(
            self.spark,
            folder,
            self.log,
            name,
            cursor,
            _BRONZE_SCHEMAS[name],
            legacy_path,
            view,
            row_filter,
        )

    def bronze_rows(self) -> Sources:
        """Read all bronze check-ins, tickets and weather. A source with no data yields an empty DataFrame."""
        return self.bronze(CSV).read(), self.bronze(SQL).read(), self.bronze(API).read()

    def source(self, name: str) -> Source:
        """Return the named source from ``given_sources``, or build it from the configuration."""
        if name in self.given_sources:
            return self.given_sources[name]
        if name not in self.sources:
            raise ValueError(f"The configuration has no source {name!r}.")
        if name == API:
            settings = {
                "failures_folder": f"{self.folders['bronze']}/failed_answers",
                **self.sources[name],
            }
            if "schema" in settings:
                settings["schema"] = StructType.fromDDL(settings["schema"])
            return WebService(
                **settings, transport=self.transport or HttpTransport(**self.http)
            )
        return {CSV: CsvDrop, SQL: DatabaseTable}[name](**self.sources[name])

    def stream(self, name: str) -> DataFrame:
        """Read a source's landing folder as a streaming DataFrame."""
        if name == CSV:
            return self.source(CSV).stream(self.spark)
        if name not in self.landing:
            raise ValueError(
                f"The configuration has no landing folder for the source {name!r}."
            )
        return self.spark.readStream.schema(_BRONZE_SCHEMAS[name]).parquet(
            self.landing[name]
        )

    def delay_reports(self) -> DataFrame:
        """Read the flight delay reports, or return an empty DataFrame if ``flight_delays`` is not set."""
        if self.flight_delays is None:
            return create_empty_df(self.spark, schemas.FLIGHT_DELAYS_SCHEMA)
        return self.spark.read.parquet(self.flight_delays)

    def _view(self, table: str) -> str | None:
        return self.catalog and f"{self.catalog}.{table}"

    def _table(
        self, layer: str, name: str, schema: StructType, *keys: str
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folders[layer]}/{name}", schema, keys)
