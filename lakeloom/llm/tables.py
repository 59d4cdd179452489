"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.frames import union_all
from lakeloom.operators.hot_keys import is_broadcastable
from lakeloom.operators.joins import lookup
from lakeloom.operators.key_filter import KeyFilter
from lakeloom.storage.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join of a wide ``df`` to a materialized ``lookup_df`` that few rows match.

    A bitmap of the lookup keys lets rows that cannot match bypass the shuffle. The remaining rows
    are joined exactly, so a saturated bitmap slows the join but does not change the result.
    """
    if is_broadcastable(lookup_df):
        return lookup(df, lookup_df, join_keys, how)
    key_filter = KeyFilter.of(lookup_df, join_keys)
    return union_all(
        [
            lookup(key_filter.inside(df), lookup_df, join_keys, how),
            key_filter.outside(df),
        ]
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    chunk_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, without moving a group to one partition.

    ``chunk_col`` must be non-decreasing when sorted by ``order_cols``. Running sums are computed within
    each chunk, and only the chunk totals are accumulated across the group.
    """
    chunk_totals = df.groupBy(group_col, chunk_col).agg(F.sum(value).alias("_total"))
    chunk_offset = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy(chunk_col)
    ) - F.col("_total")
    chunk_window = (
        Window.partitionBy(group_col, chunk_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(
            chunk_totals.select(group_col, chunk_col, chunk_offset.alias("_start")),
            [group_col, chunk_col],
        )
        .withColumn(
            output_col, F.col("_start") + F.sum(value).over(chunk_window) - value
        )
        .drop("_start")
    )


def with_component_min(members: DataFrame, value_col: str) -> DataFrame:
    """Add a ``least`` column with the minimum of ``value_col`` per ``component``. ``members`` is read twice."""
    component_mins = members.groupBy("component").agg(F.min(value_col).alias("least"))
    return lookup(members, materialize(component_mins, "least"), ["component"])
