"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from one or more rows of Python values. Missing columns are null.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    structs = [
        F.struct(
            *[F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in schema]
        )
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema. The optimizer prunes it from unions and joins."""
    return (
        spark.range(0)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .where(F.lit(False))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a join condition that compares the join keys with null-safe equality."""
    return reduce(
        and_,
        (
            F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
            for key in join_keys
        ),
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression without re-evaluating it in downstream filters.

    The optimizer inlines a projected expression into every filter that references it. It does not
    inline through a generator, so the expression is evaluated once per row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
