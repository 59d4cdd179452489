"""Skew-aware equi-joins that salt hot keys and return the same result as a regular join.

Adaptive query execution does not split skewed partitions in full outer joins or in joins against
an aggregate on the same key, and this library relies heavily on both. A side within Spark's
broadcast threshold is broadcast instead, which avoids the shuffle entirely.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null
from lakeloom.operators.hot_keys import (
    HotKeys,
    find_hot_keys,
    is_broadcastable,
    deterministic_salt,
)

_CELL = "_cell"
_LEFT_COPIED = "_left_copied"
_RIGHT_COPIED = "_right_copied"


def _salt_and_replicate(rows: DataFrame, hot_keys: HotKeys, is_left: bool) -> DataFrame:
    """Assign one side's rows to cells in each key's grid of left slices by right slices.

    Each row is salted into one slice of its own side and replicated across the other side's slices,
    so every left/right pair shares exactly one cell. A key that is not hot has a single cell. Rows
    with a null key never match and are distributed by their salt.
    """
    left_slices, right_slices = (
        F.coalesce(F.col("_slices")[side], F.lit(1)) for side in (0, 1)
    )
    slices, replicas = (
        (left_slices, right_slices) if is_left else (right_slices, left_slices)
    )
    stride, replica_stride = (right_slices, 1) if is_left else (1, right_slices)
    salt = deterministic_salt(rows)
    offset = (
        F.when(~all_not_null(hot_keys.columns), salt)
        .when(slices > 1, F.pmod(salt, slices) * stride)
        .otherwise(0)
    )
    return (
        hot_keys.with_slices(rows)
        .withColumn(_CELL, offset)
        .withColumn("_copy", F.explode_outer(F.sequence(F.lit(0), replicas - 1)))
        .select(
            *rows.columns,
            (F.col(_CELL) + F.col("_copy") * replica_stride).alias(_CELL),
            (replicas > 1).alias(_LEFT_COPIED if is_left else _RIGHT_COPIED),
        )
    )


def _salted_join(
    left: DataFrame, right: DataFrame, how: str, hot_keys: HotKeys
) -> DataFrame:
    if left.select(*hot_keys.columns).dtypes != right.select(*hot_keys.columns).dtypes:
        raise TypeError(
            f"The keys {hot_keys.columns} must have the same types on both sides."
        )
    left = _salt_and_replicate(left, hot_keys, is_left=True)
    right = _salt_and_replicate(right, hot_keys, is_left=False)
    return left.join(right, [*hot_keys.columns, _CELL], how).drop(_CELL)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        like: a cheaper DataFrame with a similar key distribution to ``rows``, used to detect hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    hot_keys = find_hot_keys(keys, rows if like is None else like)
    if hot_keys is None:
        return rows.join(table, list(keys), how)
    return _salted_join(rows, table, how, hot_keys).drop(_LEFT_COPIED, _RIGHT_COPIED)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Join two DataFrames, either or both of which may be skewed.

    Args:
        how: ``inner``, ``left`` or ``full``.
        like, right_like: cheaper proxies with similar key distributions to ``left`` and ``right``, used
            to detect hot keys. A side cannot use a proxy if the other side's unmatched rows are kept.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"Cannot pair rows by a {how!r} join.")
    if (how == "full" and like is not None) or (
        how != "inner" and right_like is not None
    ):
        raise ValueError(f"A {how} join must look at the true keys of the other side.")
    if how != "full" and is_broadcastable(right):
        return left.join(F.broadcast(right), list(keys), how)
    hot_keys = find_hot_keys(
        keys,
        left if like is None else like,
        right if right_like is None else right_like,
    )
    if hot_keys is None:
        return left.join(right, list(keys), how)

    # A row is only replicated if its key was sampled on the other side, so it has a match in some
    # cell. Replicas without a match are redundant and must not be returned as unmatched rows.
    def is_unmatched_replica(flag_col: str, other_flag_col: str) -> Column:
        return F.col(flag_col).eqNullSafe(True) & F.col(other_flag_col).isNull()

    joined_df = _salted_join(left, right, how, hot_keys)
    is_redundant = is_unmatched_replica(
        _LEFT_COPIED, _RIGHT_COPIED
    ) | is_unmatched_replica(_RIGHT_COPIED, _LEFT_COPIED)
    return joined_df.where(~is_redundant).drop(_LEFT_COPIED, _RIGHT_COPIED)


def reconcile(
    primary: DataFrame,
    fallback: DataFrame,
    keys: Sequence[str],
    how: str = "full",
    like: DataFrame | None = None,
) -> DataFrame:
    """Merge two sources that describe the same entities, keeping unmatched rows from both by default.

    Shared columns are coalesced, preferring ``primary`` over ``fallback``. A key with m and n rows
    produces m * n rows; null keys never match. See ``skew_join`` for ``how`` and ``like``.
    """
    aliases = {
        name: f"_fallback_{name}"
        for name in primary.columns
        if name in fallback.columns and name not in keys
    }
    joined_df = skew_join(
        primary, fallback.withColumnsRenamed(aliases), keys, how, like
    )
    merged_df = joined_df.withColumns(
        {name: F.coalesce(name, alias) for name, alias in aliases.items()}
    )
    return merged_df.drop(*aliases.values())


def enrich(
    facts: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join ``facts`` to ``details``, returning one row per match, or one with nulls if unmatched."""
    return skew_join(facts, details, keys, "left", like)
