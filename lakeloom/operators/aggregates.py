"""Skew-resistant aggregations that keep per-task state small even if one group holds most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_LOG_UNIT = 1000
_MERGE_SALT_BUCKETS = 256


def merge_salt() -> Column:
    """Return a salt key for a partial merge of sketches, so no single task receives every task's sketches."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_SALT_BUCKETS))


def max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return each key's maximum row by ``order_by`` (nulls lowest), plus any ``aggregates`` over all its rows.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    max_row = F.max(
        F.struct(*order_by, *[name for name in value_cols if name not in order_by])
    )
    return (
        rows.groupBy(*keys)
        .agg(
            max_row.alias("_row"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select(
            *[name if name in keys else f"_row.{name}" for name in rows.columns],
            *aggregates,
        )
    )


def summarise_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, /, **share_conditions: Column
) -> DataFrame:
    """Compute the ``count``, ``mean`` and exact ``median`` of a non-null numeric column per group.

    Spark's built-in median holds all of a group's values in one task's memory. Instead, this counts
    distinct values and assigns them to log-scale buckets about 0.1% wide. Only the bucket totals are
    shuffled to a single task per group, and only the one or two buckets containing the median are
    ranked. Null keys form their own groups.

    Args:
        share_conditions: predicates on ``value_col``; each adds a column with the fraction of matching rows.
    """
    value = F.col(value_col)
    weight = F.col("_weight")
    bucket_count = F.col("_size")
    total_count = F.col("count")
    # Both join keys are non-nullable, so Spark infers no filter and reuses one shuffle for both uses of the counts.
    bucket = F.zeroifnull(
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )
    value_counts = rows.groupBy(*keys, value_col).agg(F.count("*").alias("_weight"))
    value_counts = value_counts.withColumns(
        {"_group": F.struct(*keys), "_band": bucket}
    )

    mean_exprs = {
        "mean": value,
        **{
            name: F.when(condition, 1).otherwise(0)
            for name, condition in share_conditions.items()
        },
    }
    group_window = Window.partitionBy("_group")
    count_below = F.col("_below")
    median_buckets = (
        value_counts.groupBy("_group", "_band")
        .agg(
            F.sum(weight).alias("_size"),
            *[F.sum(expr * weight).alias(name) for name, expr in mean_exprs.items()],
        )
        .withColumns(
            {
                "count": F.sum(bucket_count).over(group_window),
                "_below": F.sum(bucket_count).over(group_window.orderBy("_band"))
                - bucket_count,
            }
        )
        .withColumns(
            {
                name: F.sum(name).over(group_window).cast("double") / total_count
                for name in mean_exprs
            }
        )
        .where(total_count.between(count_below * 2, (count_below + bucket_count) * 2))
    )

    rank = F.col("_rank")
    lower_median = F.min(F.when(rank * 2 >= total_count, value))
    upper_median = F.min(F.when(rank * 2 > total_count, value))
    return (
        value_counts.join(median_buckets, ["_group", "_band"])
        .withColumn(
            "_rank",
            count_below
            + F.sum(weight).over(
                Window.partitionBy("_group", "_band").orderBy(value_col)
            ),
        )
        .groupBy("_group", total_count, *mean_exprs)
        .agg(((lower_median + upper_median).cast("double") / 2).alias("median"))
        .select("_group.*", total_count, "mean", "median", *share_conditions)
    )
