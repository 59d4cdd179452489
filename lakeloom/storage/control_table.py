"""Load watermarks stored in a warehouse table that other tools can read and append to."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.frames import create_literal_df
from lakeloom.functions.times import EPOCH, from_micros
from lakeloom.schemas import LONG, WATERMARKS_SCHEMA, make_schema
from lakeloom.storage.scratch import materialize
from lakeloom.storage.warehouse import Destination, TableSpec

# ``loaded_rows`` is null unless one of the lake's own loads added the row.
CONTROL_TABLE = TableSpec(
    "control_ingesta", StructType([*WATERMARKS_SCHEMA, *make_schema(loaded_rows=LONG)])
)


def get_latest_watermark(watermarks_df: DataFrame, source: str) -> datetime:
    """Return the maximum watermark for ``source`` (exact match), or the epoch if there is none."""
    max_micros = (
        watermarks_df.where(F.col("fuente") == source)
        .agg(F.unix_micros(F.max("ultima_fecha")))
        .first()[0]
    )
    return from_micros(max_micros) or EPOCH


@dataclass(frozen=True)
class ControlTable:
    """Shared watermark table. A source's watermark is its maximum timestamp, regardless of which tool wrote it."""

    warehouse: Destination

    def read(self) -> DataFrame:
        return self.warehouse.read(CONTROL_TABLE)

    def mark(self, source: str) -> datetime:
        return get_latest_watermark(self.read(), source)

    def add_once(
        self, source: str, watermark: datetime, loaded_rows: int | None
    ) -> None:
        """Insert a watermark row unless a matching row already exists."""
        matching_df = self.read()
        row = {"fuente": source, "ultima_fecha": watermark, "loaded_rows": loaded_rows}
        for col_name, value in row.items():
            matching_df = (
                matching_df
                if value is None
                else matching_df.where(F.col(col_name) == F.lit(value))
            )
        if matching_df.isEmpty():
            self.warehouse.append(
                CONTROL_TABLE,
                create_literal_df(
                    matching_df.sparkSession, CONTROL_TABLE.schema, [row]
                ),
            )

    def withdraw_after(self, source: str, cutoff: datetime) -> None:
        """Delete a source's watermarks after ``cutoff``, since they would otherwise override a rewind."""
        is_after_cutoff = (F.col("fuente") == source) & (
            F.col("ultima_fecha") > F.lit(cutoff)
        )
        self.warehouse.fill(
            CONTROL_TABLE,
            materialize(self.read().where(~is_after_cutoff.eqNullSafe(True)), "marks"),
        )
