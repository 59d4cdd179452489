"""Fuzzy join strings by edit distance without comparing all pairs.

Implements the partition filter from Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011). If a string
is split into k + 1 segments, k edits leave at least one segment intact and near its original
position. Comparing only strings that share such a segment therefore misses no matches.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.joins import skew_join


def _explode_segment_hashes(
    df: DataFrame, text_col: str, num_segments: int, specs: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit one row per ``(segment index, length difference, shift)``, with the segment's hash as ``_piece``."""
    specs_array = F.array(*[F.struct(*map(F.lit, spec)) for spec in specs])
    index = F.col("_number")
    length = F.length(text_col) - F.col("_extra")

    def get_offset(segment_index: Column) -> Column:
        return F.floor(segment_index * length / num_segments).cast("int")

    segment = F.substr(
        F.col(text_col),
        get_offset(index) + F.col("_shift") + 1,
        get_offset(index + 1) - get_offset(index),
    )
    return df.select(
        "*", F.inline(specs_array).alias("_number", "_extra", "_shift")
    ).select(*df.columns, F.xxhash64(length, index, segment).alias("_piece"))


def similar_text_join(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    probe_col: str,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Return the distinct row pairs with equal ``keys`` and an edit distance of at most ``max_edits``.

    The result has the columns of both sides plus the Levenshtein ``distance``. Each probe row expands
    to more segments than each target row, so pass the smaller side as ``probes``.
    """
    num_segments = max_edits + 1
    offsets = range(-max_edits, max_edits + 1)
    # At least one intact segment has no more edits than segments before it, and likewise after it.
    probe_specs = [
        (index, length_diff, shift)
        for index, length_diff, shift in product(range(num_segments), offsets, offsets)
        if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
    ]
    target_specs = [(index, 0, 0) for index in range(num_segments)]
    candidates_df = skew_join(
        _explode_segment_hashes(probes, probe_col, num_segments, probe_specs),
        _explode_segment_hashes(targets, target_col, num_segments, target_specs),
        [*keys, "_piece"],
    )
    distance = F.levenshtein(probe_col, target_col, max_edits)
    return (
        candidates_df.drop("_piece")
        .withColumn("distance", distance)
        .where(F.col("distance") >= 0)
        .distinct()
    )
