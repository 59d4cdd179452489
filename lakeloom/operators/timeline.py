"""Skew-aware ordered window functions that avoid processing a hot key in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeloom.frames import union_all
from lakeloom.operators.hot_keys import find_hot_keys, deterministic_salt
from lakeloom.storage.scratch import materialize

_SEGMENT, _CARRY = "_segment", "_carry"


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and ordered by ``order``. Keys must not be null.

    Regular keys use standard windows. Hot keys are range-partitioned into segments. Each segment is
    windowed independently, then combined with a carry-over value computed from one summary row per
    segment.

    As with any window, the order of rows that tie on ``order`` is nondeterministic.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    segmented: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Build a timeline from ``df``. ``like`` is a cheaper DataFrame with a similar key distribution."""
        hot_keys = find_hot_keys(keys, df if like is None else like)
        if hot_keys is None:
            return cls(keys, order_by, df)
        tagged_df = hot_keys.with_slices(df)
        is_hot = F.isnotnull("_slices")
        segmented_df = (
            tagged_df.where(is_hot)
            .drop("_slices")
            .withColumn(_SEGMENT, deterministic_salt(df))
            .repartitionByRange(hot_keys.total_slices, *keys, *order_by, _SEGMENT)
            .withColumn(_SEGMENT, F.spark_partition_id())
        )
        # Every job resamples the range boundaries, so materialize the segments to keep them stable.
        return cls(
            keys,
            order_by,
            tagged_df.where(~is_hot).drop("_slices"),
            materialize(segmented_df, "segments"),
        )

    def parts(self) -> list[DataFrame]:
        """Return the regular-key rows, which can be grouped by key without a shuffle, and any hot-key rows."""
        return (
            [self.ordinary]
            if self.segmented is None
            else [self.ordinary, self.segmented.drop(_SEGMENT)]
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return union_all(self.parts())

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the last non-null ``value`` before each row."""
        return self._scan(
            name,
            value,
            _last_non_null,
            F.max_by(value, self._place_of(value)),
            F.coalesce,
        )

    def with_next(self, name: str, value: Column) -> Self:
        """Add the first non-null ``value`` after each row."""
        segment_agg = F.min_by(value, self._place_of(value))
        return self._scan(
            name, value, _last_non_null, segment_agg, F.coalesce, backwards=True
        )

    def with_running_count(self, name: str, condition: Column) -> Self:
        """Add a running count of the rows that meet ``condition``, including the current row."""
        increment = F.when(condition, 1).otherwise(0)

        def combine_counts(local_count: Column, carry_count: Column) -> Column:
            return F.zeroifnull(local_count) + F.zeroifnull(carry_count) + increment

        return self._scan(name, increment, F.sum, F.sum(increment), combine_counts)

    def _place_of(self, value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*self.order))

    def _scan(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        segment_agg: Column,
        combine: Callable[[Column, Column], Column],
        backwards: bool = False,
    ) -> Self:
        """Add a column that applies ``agg_func`` to the values before each row (after it, if ``backwards``).

        ``segment_agg`` is the same aggregate over a whole segment. ``combine`` merges a row's result
        within its segment with the carry-over from the segments scanned before it.
        """

        def agg_over(partition_cols: Sequence[str]) -> Column:
            return agg_func(value).over(
                _preceding_rows_window(partition_cols, self.order, backwards)
            )

        regular_df = self.ordinary.withColumn(name, agg_over(self.keys)).withColumn(
            name, combine(F.col(name), F.lit(None))
        )
        if self.segmented is None:
            return replace(self, ordinary=regular_df)

        segment_keys = [*self.keys, _SEGMENT]
        carry_df = (
            self.segmented.groupBy(*segment_keys)
            .agg(segment_agg.alias(_CARRY))
            .withColumn(
                _CARRY,
                agg_func(F.col(_CARRY)).over(
                    _preceding_rows_window(self.keys, [_SEGMENT], backwards)
                ),
            )
        )
        segmented_df = (
            self.segmented.withColumn(name, agg_over(segment_keys))
            .join(materialize(carry_df, "carries"), segment_keys, "left")
            .withColumn(name, combine(F.col(name), F.col(_CARRY)))
            .drop(_CARRY)
        )
        return replace(self, ordinary=regular_df, segmented=segmented_df)
