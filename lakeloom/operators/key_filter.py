"""Filter a large table by the keys in a batch without shuffling the table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import null_safe_join_condition
from lakeloom.operators.hot_keys import is_broadcastable
from lakeloom.storage.scratch import materialize

# Maximum rows in a filter, regardless of the key count. At two longs per row, this is 16 MB.
MAX_WORDS = 1 << 20


def _bitmap_position(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    """Return a key's word index in the bitmap and its bit mask within that word."""
    key_hash = F.xxhash64(*keys)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    return key_hash.bitwiseAND(MAX_WORDS - 1), bit_mask


def _get_key_types(rows: DataFrame, keys: Sequence[Column | str]) -> list[str]:
    return [dtype for _, dtype in rows.select(*keys).dtypes]


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter over a set of keys. Its fixed size makes it safe to broadcast.

    It has no false negatives, even for null keys, but hash collisions cause some false positives.
    Membership is deterministic, so it splits multiple tables consistently. With tens of millions of
    keys the bitmap saturates, and the false positive rate grows instead of the size.
    """

    keys: Sequence[Column | str]
    types: Sequence[str]
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[Column | str]) -> Self:
        """Build a filter from the keys in ``rows``."""
        word, mask = _bitmap_position(keys)
        return cls(
            keys,
            _get_key_types(rows, keys),
            rows.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
        )

    def stored(self) -> Self:
        """Return a materialized copy of the filter for reuse across jobs."""
        return replace(self, words=materialize(self.words, "keys"))

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return self._join(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key does not match the filter."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if _get_key_types(rows, self.keys) != self.types:
            raise TypeError(f"The filter was made for keys of the types {self.types}.")
        word, mask = _bitmap_position(self.keys)
        is_bit_set = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
        return rows.join(F.broadcast(self.words), is_bit_set, how)


def narrow(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter ``table`` to a superset of the rows matching ``batch``, keeping all or none of a key's rows."""
    return table if is_broadcastable(table) else KeyFilter.of(batch, keys).inside(table)


def split_by_key_filter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into candidates for an exact join with ``batch`` and rows that cannot match it.

    If the batch is small enough to broadcast, no bitmap is needed and every row is a candidate.
    """
    if is_broadcastable(batch):
        return table, table.where(F.lit(False))
    key_filter = KeyFilter.of(batch, keys)
    return key_filter.inside(table), key_filter.outside(table)


def _null_safe_join(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return table.alias("table").join(
        batch.alias("batch"), null_safe_join_condition("table", "batch", keys), how
    )


def semi_join(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows of ``table`` whose key is in ``batch`` (null-safe), for inputs of any size."""
    return _null_safe_join(
        split_by_key_filter(table, batch, keys)[0], batch, keys, "left_semi"
    )


def anti_join(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows of ``table`` whose key is not in ``batch`` (null-safe)."""
    candidates_df, unmatched_df = split_by_key_filter(table, batch, keys)
    return _null_safe_join(candidates_df, batch, keys, "left_anti").unionByName(
        unmatched_df
    )
