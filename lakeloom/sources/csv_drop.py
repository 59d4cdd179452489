"""Read CSV files with headers from a landing zone."""

import re
import time
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from lakeloom.frames import create_empty_df, create_literal_df, union_all
from lakeloom.operators.conform import coerce_to_timestamp, with_timestamp
from lakeloom.schemas import (
    CHECKIN_HEADER,
    CSV,
    CURSOR_COLUMNS,
    TIMESTAMP,
    LONG,
    OPTIONAL_CHECKIN_COLUMNS,
    STRING,
    make_schema,
)
from lakeloom.sources.base import SourceUnavailable
from lakeloom.sources.mixed_headers import parse_csv_lines
from lakeloom.storage import files

# RFC 4180 quoting. Without ``enforceSchema=false``, Spark applies one schema to every file by
# position, so a file with reordered columns would load its values into the wrong columns.
# If unset, ``charToEscapeQuoteEscaping`` is the NUL character, which would be stripped from quoted fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": "false",
}

_HEADER_BYTES = 16 << 10
_FILES_OPENED_AT_ONCE = 32

_BINARY_FILES = make_schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)
_SIZES = make_schema(file_name=STRING, size_bytes=LONG)
_LANDED_AT = "_metadata.file_modification_time"


def _make_string_schema(columns: Sequence[str]) -> StructType:
    return make_schema(**dict.fromkeys(columns, STRING))


def _with_delivery_time(rows: DataFrame) -> DataFrame:
    has_delivered_at = "delivered_at" in rows.columns
    return rows.withColumn(
        "delivered_at",
        (
            coerce_to_timestamp(rows, "delivered_at")
            if has_delivered_at
            else F.col(_LANDED_AT)
        ),
    )


def _group_by_line_ending(
    spark: SparkSession, paths: Collection[str]
) -> dict[str, list[str]]:
    """Group file paths by the line ending of their first line, skipping blank files."""

    def detect_line_ending(path: str) -> str | None:
        head = files.read_first_bytes(spark, path, _HEADER_BYTES).replace(b"\0", b"")
        is_blank = len(head) < _HEADER_BYTES and not head.strip(b"\xef\xbb\xbf\r\n")
        return None if is_blank else re.search(b"\r\n?|\n", head + b"\n")[0].decode()

    paths_by_line_ending = defaultdict(list)
    with ThreadPoolExecutor(_FILES_OPENED_AT_ONCE) as pool:
        for path, line_ending in zip(paths, pool.map(detect_line_ending, paths)):
            if line_ending:
                paths_by_line_ending[line_ending].append(files.literally(path))
    return paths_by_line_ending


def check_file_presence(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Look up each distinct expected file in ``actual_df`` and return ``(file_name, present, size_bytes)``."""
    joined_df = (
        expected_df.select("file_name")
        .distinct()
        .join(actual_df.select(*_SIZES.names), "file_name", "left")
    )
    return joined_df.select(
        "file_name", F.isnotnull("size_bytes").alias("present"), "size_bytes"
    )


@dataclass(frozen=True)
class CsvDrop:
    """A CSV source that reads fields as strings and empty fields as null. A header mismatch fails the read.

    If the files have no ``delivered_at`` column, it is populated from each file's modification time.

    Attributes:
        columns: the header required of every file; defaults to the first file's header.
        line_breaks: whether quoted fields may contain line breaks. Spark can only split a large
            file across tasks when this is disabled.
        mixed_headers: accept any header and map each file's values using its own header. Fields
            must not contain line breaks in this mode.
        expected_files: exact names of files that must exist before loading. An empty file counts as present.
        grace_seconds: how long ``check`` waits before its single retry when an expected file is missing.
        options: additional Spark CSV reader options, such as ``sep`` or ``encoding``.
    """

    folder: str
    columns: Sequence[str] | None = None
    cursor: str = CURSOR_COLUMNS[CSV]
    line_breaks: bool = True
    mixed_headers: bool = False
    expected_files: Sequence[str] = ()
    grace_seconds: float = 300
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.mixed_headers and self.options:
            raise ValueError(
                "Files with mixed headers cannot be read with further options."
            )

    def check(self, spark: SparkSession) -> None:
        if not files.exists(spark, self.folder):
            raise SourceUnavailable(f"The folder {self.folder} does not exist.")
        if None in self._expected_sizes(spark).values():
            time.sleep(self.grace_seconds)
            if missing := [
                name
                for name, size in self._expected_sizes(spark).items()
                if size is None
            ]:
                raise SourceUnavailable(
                    f"The folder {self.folder} lacks {', '.join(missing)}."
                )

    def presence(self, spark: SparkSession) -> DataFrame:
        """Report which expected files currently exist; see ``check_file_presence``."""
        sizes = [
            dict(zip(_SIZES.names, entry))
            for entry in self._expected_sizes(spark).items()
        ]
        sizes_df = (
            create_literal_df(spark, _SIZES, sizes)
            if sizes
            else create_empty_df(spark, _SIZES)
        )
        return check_file_presence(sizes_df, sizes_df.dropna())

    def listing(self, spark: SparkSession) -> DataFrame:
        """List ``(path, modificationTime, length)`` for non-empty files without opening them."""
        return (
            spark.read.format("binaryFile")
            .load(self.folder)
            .select("path", "modificationTime", "length")
        )

    def arrivals(self, spark: SparkSession, files_per_batch: int = 10_000) -> DataFrame:
        """Return a stream that emits each file's ``path`` once."""
        reader = spark.readStream.format("binaryFile").option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.schema(_BINARY_FILES).load(self.folder).select("path")

    def read(
        self,
        spark: SparkSession,
        after: datetime | None = None,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Read rows with the cursor parsed as a timestamp. CSV has no statistics, so ``after`` cannot prune files.

        Args:
            only: paths to read, from ``listing`` or ``arrivals``; defaults to all files.
        """
        return with_timestamp(self.read_as_written(spark, only), self.cursor)

    def read_as_written(
        self, spark: SparkSession, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read rows, leaving the cursor column as a raw string."""
        if self.mixed_headers:
            columns = self.columns or CHECKIN_HEADER + OPTIONAL_CHECKIN_COLUMNS
            return parse_csv_lines(self._lines(spark, only), columns)

        # Set each file's line separator explicitly, because auto-detection would convert a quoted CRLF to LF.
        paths = sorted(
            map(unquote, self.listing(spark).inputFiles()) if only is None else only
        )
        schema = self.columns and _make_string_schema(self.columns)
        scans = []
        for line_ending, group_paths in _group_by_line_ending(spark, paths).items():
            line_sep_option = {"lineSep": line_ending} if self.line_breaks else {}
            scans.append(
                spark.read.options(**line_sep_option | self._dialect()).csv(
                    group_paths, schema
                )
            )
            schema = scans[0].schema
        if not scans:
            return _with_delivery_time(
                create_empty_df(
                    spark,
                    _make_string_schema(
                        [*(self.columns or CHECKIN_HEADER), "delivered_at"]
                    ),
                )
            )
        return union_all(map(_with_delivery_time, scans))

    def whole_files(self, spark: SparkSession) -> DataFrame:
        """Return each unparsed file as ``(file_name, content, delivered_at)`` for inspection before loading."""
        return spark.read.text(self.folder, wholetext=True).select(
            "_metadata.file_name",
            F.col("value").alias("content"),
            F.col(_LANDED_AT).alias("delivered_at"),
        )

    def stream(self, spark: SparkSession, files_per_batch: int = 10_000) -> DataFrame:
        """Return a streaming DataFrame that reads each file once, for stateful jobs.

        All files share one reader, so in a file with CRLF line endings a quoted CRLF becomes LF unless
        ``options`` sets ``lineSep``. To preserve values exactly, call ``read`` on each micro-batch of ``arrivals``.
        """
        if self.mixed_headers or not self.columns:
            raise ValueError(
                "To be read as a stream, the CSV files need one declared header."
            )
        reader = spark.readStream.options(
            **self._dialect(), maxFilesPerTrigger=files_per_batch
        )
        return with_timestamp(
            _with_delivery_time(
                reader.csv(self.folder, _make_string_schema(self.columns))
            ),
            self.cursor,
        )

    def _lines(self, spark: SparkSession, only: Collection[str] | None) -> DataFrame:
        return spark.read.text(
            self.folder if only is None else list(map(files.literally, only))
        ).select(
            "_metadata.file_name",
            F.col("_metadata.file_path").alias("path"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("position"),
            F.col("value").alias("line"),
            F.col(_LANDED_AT).alias("delivered_at"),
        )

    def _dialect(self) -> dict[str, object]:
        return {**_CSV_OPTIONS, "multiLine": self.line_breaks, **self.options}

    def _expected_sizes(self, spark: SparkSession) -> dict[str, int | None]:
        return {
            name: files.get_file_size(spark, f"{self.folder}/{name}")
            for name in self.expected_files
        }
