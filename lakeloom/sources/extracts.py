"""Read Parquet extracts of the sources, for reporting and for replaying past deliveries."""

from dataclasses import dataclass, replace
from datetime import datetime
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom import schemas


@dataclass(frozen=True)
class Extracts:
    """A reader for the tables stored at ``<folder>/<name>.parquet``.

    ``delivered_at`` records when a row became available for ingestion, which enables
    point-in-time reads. If ``start`` or ``end`` is set, only rows delivered in
    ``[start, end)`` are returned.
    """

    spark: SparkSession
    folder: str
    start: datetime | None = None
    end: datetime | None = None

    def before(self, end: datetime | None) -> Self:
        """Return a view of the extracts limited to rows delivered before ``end``."""
        return replace(self, end=end)

    def deliveries(self, *cutoffs: datetime) -> list[Self]:
        """Split the extracts into consecutive delivery batches at the given cutoffs."""
        return [
            replace(self, start=start, end=end)
            for start, end in pairwise([self.start, *cutoffs, self.end])
        ]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def source_paths(self) -> dict[str, str]:
        """Map each source name to the path of its parsed extract."""
        tables = {
            schemas.CSV: "checkins",
            schemas.SQL: "tickets",
            schemas.API: "weather",
        }
        return {source: self.path(table) for source, table in tables.items()}

    def sources(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the silver layer's inputs: check-ins, tickets and weather."""
        return self.checkins(), self.tickets(), self.weather()

    def checkins(self) -> DataFrame:
        return self._read("checkins", schemas.CHECKINS_SCHEMA)

    def tickets(self) -> DataFrame:
        return self._read("tickets", schemas.TICKETS_SCHEMA)

    def tickets_snapshot(self) -> DataFrame:
        """Read a later full snapshot of the source tickets table."""
        return self._read("tickets_snapshot", schemas.TICKETS_SCHEMA)

    def weather(self) -> DataFrame:
        return self._read("weather", schemas.WEATHER_SCHEMA)

    def checkin_files(self) -> DataFrame:
        return self._read("checkin_files", schemas.CHECKIN_FILES_SCHEMA)

    def weather_responses(self) -> DataFrame:
        return self._read("weather_responses", schemas.WEATHER_RESPONSES_SCHEMA)

    def flight_delays(self) -> DataFrame:
        return self._read("flight_delays", schemas.FLIGHT_DELAYS_SCHEMA)

    def control_log(self) -> DataFrame:
        return self._read("control_log", schemas.WATERMARKS_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(name))
        if self.start is not None:
            df = df.where(F.col("delivered_at") >= F.lit(self.start))
        if self.end is not None:
            df = df.where(F.col("delivered_at") < F.lit(self.end))
        return df
