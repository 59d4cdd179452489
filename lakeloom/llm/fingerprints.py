"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles, using only built-in Spark functions.

A sketch is a sorted ``array<bigint>``. A sketch with fewer than ``k`` hashes holds the whole set, so its
estimates are exact; otherwise their standard error is at most about ``1 / sqrt(k)``. Sketches that are
merged or compared must have been built with the same ``k`` and ``shingle_size``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 128

_HASH_RANGE = 2**63
_SHINGLES_PER_PART = 2048


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two sets. Merging is commutative, associative and idempotent."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def build_sketch(text: Column, k: int = SKETCH_SIZE, shingle_size: int = 5) -> Column:
    """Build a sketch from all of a text's shingles of ``shingle_size`` lower-case words.

    A shorter text is a single shingle; null or blank text gives an empty sketch. Long texts are sketched
    in chunks that are merged incrementally, so only one chunk's hashes are sorted at a time.
    """
    empty = F.array().cast("array<bigint>")

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_size, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(
                    *[F.get(words, start + offset) for offset in range(shingle_size)]
                ),
                1,
            )

        def merge_chunk(acc: Column, start: Column) -> Column:
            starts = F.sequence(
                start, F.least(start + _SHINGLES_PER_PART - 1, last_start)
            )
            return merge_sketches(acc, F.transform(starts, hash_shingle), k)

        chunk_starts = F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_PART))
        return F.when(
            F.size(words) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return _let(F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0), sketch_words)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], sketch_col: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in ``sketch_col`` into one row per value of ``keys``, including null keys.

    Each task emits at most ``k`` hashes per key, so a key may have any number of rows. Chunks of one text
    merge into that text's sketch if they overlap by ``shingle_size - 1`` words. Null sketches count as empty.
    """
    hashes_df = df.select(
        F.struct(*keys).alias("key"), F.explode_outer(sketch_col).alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = hashes_df.withColumn("rank", rank).where(F.col("rank") <= k)
    merged_df = bottom_k_df.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged_df.select("key.*", F.col("hashes").alias(sketch_col))


def _overlap_fraction(hashes: Column, left: Column, right: Column, k: int) -> Column:
    """Return the fraction of ``hashes`` present in both sets, within the hash range that both sketches fully cover."""
    max_hash = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_HASH_RANGE - 1))
    sample_size = _let(
        max_hash, lambda limit: F.size(F.filter(hashes, lambda value: value <= limit))
    )
    return F.try_divide(F.size(F.array_intersect(left, right)), sample_size)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets; 1 if both are empty."""
    return F.when(left == right, 1.0).otherwise(
        _overlap_fraction(F.array_union(left, right), left, right, k)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles contained in ``reference``; 1 if ``query`` is empty.

    The result is null if ``reference`` is so much larger that its sketch's range covers no hash of ``query``.
    """
    return F.when(F.size(query) == 0, 1.0).otherwise(
        _overlap_fraction(query, query, reference, k)
    )


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the number of distinct shingles."""
    return F.coalesce(
        (k - 1) * float(_HASH_RANGE) / (F.get(sketch, k - 1) + 1.0),
        F.size(sketch).cast("double"),
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of sixteen hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_from_hex(hex_string: Column) -> Column:
    """Decode a sketch encoded by ``sketch_to_hex``."""
    return F.transform(
        F.regexp_extract_all(hex_string, F.lit(".{16}"), 0),
        lambda digits: F.conv(digits, 16, 10).cast("long"),
    )
