"""Cast source columns to a target schema and filter rows by timestamp."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from lakeloom.frames import union_all, with_column_computed_once
from lakeloom.functions.times import parse_time


def _is_timestamp_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(column).schema[0].dataType, TimestampType)


def coerce_to_timestamp(df: DataFrame, column: str) -> Column:
    """Convert a timestamp, date or string column to a timestamp. Unparseable values become null."""
    return (
        F.col(column)
        if _is_timestamp_column(df, column)
        else parse_time(F.col(column).cast("string"))
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, source_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, without dropping rows.

    Values that cannot be cast become null. ``source_columns`` maps each renamed output column to
    its input column.
    """
    columns = []
    for field in schema:
        source_col = (source_columns or {}).get(field.name, field.name)
        if isinstance(field.dataType, TimestampType):
            columns.append(coerce_to_timestamp(df, source_col).alias(field.name))
        else:
            columns.append(F.col(source_col).try_cast(field.dataType).alias(field.name))
    return df.select(*columns)


def union_with_schema_evolution(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames whose schema changed over time, filling missing columns with nulls.

    If a column is a string in only some inputs, a plain union fails on values that cannot be cast to its
    other type. Such a column is cast to string instead, or parsed if its other type is a timestamp.
    """
    types_by_column = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        types_by_column[field.name].add(field.dataType)
    mixed_type_cols = {
        name
        for name, data_types in types_by_column.items()
        if len(data_types) > 1 and StringType() in data_types
    }

    def unify_types(df: DataFrame) -> DataFrame:
        for name in mixed_type_cols.intersection(df.columns):
            is_timestamp = TimestampType() in types_by_column[name]
            df = df.withColumn(
                name,
                (
                    coerce_to_timestamp(df, name)
                    if is_timestamp
                    else F.col(name).cast("string")
                ),
            )
        return df

    return union_all(map(unify_types, dfs))


def with_timestamp(
    df: DataFrame, column: str, output_col: str | None = None
) -> DataFrame:
    """Convert ``column`` to a timestamp for filtering, replacing it unless ``output_col`` is given."""
    if _is_timestamp_column(df, column):
        return df.withColumn(output_col or column, F.col(column))
    return with_column_computed_once(
        df, output_col or column, coerce_to_timestamp(df, column)
    )


def filter_valid_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Convert ``column`` to a timestamp and drop rows where it is null or unparseable."""
    return with_timestamp(df, column).where(F.col(column).isNotNull())


def newer_than(df: DataFrame, cursor_col: str, watermark: datetime) -> DataFrame:
    """Return the rows strictly after ``watermark``, unchanged. Rows without a valid timestamp are dropped.

    On a timestamp column the filter is pushed down to the database or the Parquet scan.
    """
    return (
        with_timestamp(df, cursor_col, "_instant")
        .where(F.col("_instant") > F.lit(watermark))
        .drop("_instant")
    )
