"""Pre-ingestion validation of CSV files and API responses."""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import with_column_computed_once
from lakeloom.functions.csv_text import (
    split_csv_fields,
    parse_csv_header,
    split_csv_lines,
)
from lakeloom.functions.json_text import json_field_types
from lakeloom.functions.times import parse_time
from lakeloom.operators.joins import lookup
from lakeloom.schemas import CHECKIN_HEADER, STRING, make_schema
from lakeloom.sources.web_service import decode_responses
from lakeloom.storage.scratch import materialize


def validate_files(files: DataFrame) -> DataFrame:
    """Validate each check-in file's header, count its ragged lines and flag duplicate files.

    Duplicates are detected by SHA-256 digest to avoid shuffling file contents.
    """
    header = F.col("header")
    missing_columns = F.col("missing_columns")
    expected_header = F.lit(list(CHECKIN_HEADER))
    verdict = (
        F.when(header.isNull(), "empty")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when(F.slice(header, 1, len(CHECKIN_HEADER)) != expected_header, "reordered")
        .when(F.size(header) > len(CHECKIN_HEADER), "extra_columns")
        .otherwise("ok")
    )
    ragged_lines = F.filter(
        "lines", lambda line: F.size(split_csv_fields(line)) != F.size(header)
    )
    file_results = materialize(
        with_column_computed_once(files, "lines", split_csv_lines(F.col("content")))
        .withColumn("header", parse_csv_header(F.col("lines")))
        .withColumn(
            "missing_columns",
            F.coalesce(F.array_except(expected_header, header), expected_header),
        )
        .select(
            "file_name",
            verdict.alias("verdict"),
            missing_columns,
            F.greatest(F.size("lines") - 1, F.lit(0)).cast("long").alias("data_lines"),
            F.size(ragged_lines).cast("long").alias("ragged_lines"),
            F.sha2("content", 256).alias("digest"),
        ),
        "files",
    )
    originals = file_results.groupBy("digest").agg(F.min("file_name").alias("original"))
    copy_of = F.nullif("original", "file_name")
    return (
        lookup(file_results, originals, ["digest"])
        .withColumn("copy_of", copy_of)
        .drop("digest", "original")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome, latest timestamp and record counts (total, no valid timestamp, no flight ID)."""
    decoded = decode_responses(
        responses, make_schema(flight_id=STRING, updated_at=STRING)
    )
    timestamps = F.transform("records.updated_at", lambda text: parse_time(text))
    arrays_to_count = {
        "records": F.col("records"),
        "untimed_records": F.filter("times", F.isnull),
        "unkeyed_records": F.filter("records.flight_id", F.isnull),
    }
    return decoded.withColumn("times", timestamps).select(
        "response_id",
        "outcome",
        *[
            F.zeroifnull(F.array_size(items)).cast("long").alias(name)
            for name, items in arrays_to_count.items()
        ],
        F.array_max("times").alias("newest"),
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """List each field name and JSON type in HTTP 200 responses, with counts and first and last seen timestamps."""
    fields = responses.where(F.col("http_status") == HTTPStatus.OK.value).select(
        "response_id", "delivered_at", F.inline(json_field_types(F.col("body")))
    )
    return fields.groupBy("field_name", "json_type").agg(
        F.count("*").alias("records"),
        F.count_distinct("response_id").alias("responses"),
        F.min("delivered_at").alias("first_seen"),
        F.max("delivered_at").alias("last_seen"),
    )
