"""Parse CSV files with schema drift: columns added, dropped or reordered over time.

Each record is parsed using its own file's header. Missing columns, empty fields and missing trailing
fields become null; fields beyond the header are dropped. For duplicate column names, the first is used.
Unrequested columns are collected in the ``other_fields`` map, so one schema covers every header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import with_column_computed_once
from lakeloom.functions.csv_text import (
    split_csv_fields,
    parse_csv_header,
    split_csv_lines,
    unquote,
)
from lakeloom.operators.joins import lookup
from lakeloom.storage.scratch import materialize

OTHER_FIELDS = "other_fields"


def _build_header_mapping(header: Column, columns: Sequence[str]) -> dict[str, Column]:
    """Build expressions that locate the requested columns and any extra ones in a header. Evaluated once per file."""
    other_names = F.array_except(header, F.lit(list(columns)))
    return {
        "places": F.array(*[F.array_position(header, name) - 1 for name in columns]),
        "other_names": other_names,
        "other_places": F.transform(
            other_names, lambda name: F.array_position(header, name) - 1
        ),
    }


def _decode_records(
    lines_df: DataFrame, metadata_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Parse each ``line`` using the ``_build_header_mapping`` columns in the same row."""

    def get_field(index: Column) -> Column:
        return F.get("fields", index.cast("int"))

    other_values = F.transform("other_places", lambda index: unquote(get_field(index)))
    raw_df = lines_df.withColumn("fields", split_csv_fields(F.col("line"))).select(
        *metadata_columns,
        *[get_field(F.col("places")[i]).alias(name) for i, name in enumerate(columns)],
        F.when(
            F.size("other_names") > 0, F.map_from_arrays("other_names", other_values)
        ).alias(OTHER_FIELDS),
    )
    return raw_df.withColumns({name: unquote(F.col(name)) for name in columns})


def parse_csv_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse whole CSV files from the ``content`` column into records, preserving the other input columns."""
    lines = F.col("lines")
    mapped_df = (
        with_column_computed_once(files_df, "lines", split_csv_lines(F.col("content")))
        .where(F.size(lines) > 1)
        .withColumn("header", parse_csv_header(lines))
        .withColumns(
            {
                "lines": F.slice(lines, 2, F.size(lines)),
                **_build_header_mapping(F.col("header"), columns),
            }
        )
        .withColumn("line", F.explode_outer(lines))
    )
    return _decode_records(mapped_df, files_df.drop("content").columns, columns)


def parse_csv_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``(path, position, line)`` rows into records, preserving any other input columns.

    Only the headers are aggregated, so files can be arbitrarily large. Lines that repeat their file's
    header are skipped.
    """
    lines_df = lines_df.where(F.col("line") != "")
    headers_df = (
        lines_df.groupBy("path")
        .agg(F.min_by("line", "position").alias("first_line"))
        .withColumn("header", parse_csv_header(F.array("first_line")))
        .withColumns(_build_header_mapping(F.col("header"), columns))
    )
    lines_df = lines_df.drop("position")
    mapped_df = lookup(
        lines_df, materialize(headers_df.drop("header"), "headers"), ["path"], "inner"
    )
    return _decode_records(
        mapped_df.where("line != first_line"),
        lines_df.drop("path", "line").columns,
        columns,
    )
