"""Column profiling: null counts, distinct counts and frequent values."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from lakeloom.frames import create_literal_df, union_all
from lakeloom.operators.aggregates import merge_salt
from lakeloom.schemas import (
    BOOKING_KEYS,
    CHECKIN_HEADER,
    BOOLEAN,
    INT,
    STRING,
    make_schema,
)

_COLUMN_METADATA_SCHEMA = make_schema(
    column_no=INT, table_name=STRING, column_name=STRING, is_text=BOOLEAN
)


def _cast_to_string(column: StructField) -> Column:
    """Cast a column to string, using epoch microseconds for timestamps as local times repeat when DST ends."""
    value = (
        F.unix_micros(column.name)
        if isinstance(column.dataType, TimestampType)
        else F.col(column.name)
    )
    return value.cast("string")


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return column metadata and all values unpivoted to ``(column_no, value)``, scanning each table once."""
    columns, unpivoted_dfs = [], []
    for table, df in tables.items():
        values = df.select(
            F.posexplode(F.array(*map(_cast_to_string, df.schema))).alias(
                "place", "value"
            )
        )
        unpivoted_dfs.append(
            values.select((F.col("place") + len(columns)).alias("column_no"), "value")
        )
        columns += [
            (table, column.name, isinstance(column.dataType, StringType))
            for column in df.schema
        ]
    metadata = [
        dict(zip(_COLUMN_METADATA_SCHEMA.names, (index, *column)))
        for index, column in enumerate(columns)
    ]
    return create_literal_df(
        unpivoted_dfs[0].sparkSession, _COLUMN_METADATA_SCHEMA, metadata
    ), union_all(unpivoted_dfs)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, top value frequency and maximum string length."""
    column_metadata, unpivoted = _unpivot_tables(tables)
    row_count = F.col("count")
    is_null = F.isnull("value")
    count_aggs = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(F.when(is_null, row_count)),
        "distinct_count": F.count("value"),
        "top_count": F.max(F.when(~is_null, row_count)),
    }
    profiles = (
        unpivoted.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            *[expr.alias(name) for name, expr in count_aggs.items()],
            F.max(F.length("value")).alias("max_length"),
        )
    )
    return column_metadata.join(profiles, "column_no", "left").select(
        "table_name",
        "column_name",
        *[F.zeroifnull(name).alias(name) for name in count_aggs],
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def find_frequent_values(
    tables: Mapping[str, DataFrame], min_share: float = 0.002
) -> DataFrame:
    """Estimate which values account for at least ``min_share`` of a column's non-null rows.

    The result includes every such value and none below half that share. Tasks shuffle frequent-item
    sketches instead of raw values. A sketch of n items has a maximum error of 3.5 / n of the row count,
    so it is sized for an error below ``min_share / 4``, and the threshold is ``0.75 * min_share``.
    """
    column_metadata, unpivoted = _unpivot_tables(tables)
    sketch_size = ceil(20 / min_share)
    k = ceil(2 / min_share)
    sketches = (
        unpivoted.where(F.col("value").isNotNull())
        .groupBy("column_no", merge_salt())
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    top_values = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {k})"
    )
    return (
        sketches.groupBy("column_no")
        .agg(top_values.alias("top"), F.sum("rows").alias("total_rows"))
        .join(column_metadata, "column_no")
        .select(
            "table_name",
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .where(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def profile_sources(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame
) -> DataFrame:
    """Profile the source columns used by the silver layer."""
    return profile_columns(
        {
            "checkins": checkins.select(*CHECKIN_HEADER),
            "tickets": tickets.select(
                "passenger_id",
                "name",
                "flight_id",
                "ticket_price",
                "fecha_actualizacion",
            ),
            "weather": weather.select("flight_id", "weather_conditions", "updated_at"),
        }
    )


def frequent_keys(
    checkins: DataFrame, tickets: DataFrame, weather: DataFrame
) -> DataFrame:
    """Find hot keys in the sources' join and grouping columns."""
    return find_frequent_values(
        {
            "checkins": checkins.select(*BOOKING_KEYS, "origin"),
            "tickets": tickets.select(*BOOKING_KEYS),
            "weather": weather.select("flight_id"),
        }
    )
