"""The source interface used by ingestion jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class SourceUnavailable(RuntimeError):
    """Raised when a source is unreachable or returns an invalid response."""


class Source(Protocol):
    """A source system that can be read as a DataFrame."""

    def check(self, spark: SparkSession) -> None:
        """Raise an error if the source is unreachable. Does not read any rows."""

    def read(self, spark: SparkSession, after: datetime | None = None) -> DataFrame:
        """Return at least the rows that changed after ``after``, or all rows if it is None.

        ``after`` is only an optimization hint. The loader applies the exact filter itself.
        """


@dataclass(frozen=True)
class FrameSource:
    """A source backed by any function that returns a DataFrame."""

    open: Callable[[], DataFrame]

    def check(self, spark: SparkSession) -> None:
        self.open()

    def read(self, spark: SparkSession, after: datetime | None = None) -> DataFrame:
        return self.open()
