"""Mix sources to target weights, interleaved so that every contiguous range approximates those weights.

Each source's documents are reshuffled for every epoch, concatenated and split into fixed-size blocks.
The schedule follows the van der Corput sequence: each point falls into one source's interval of the
cumulative weights, and the n-th slot of a source is assigned its n-th block. Any prefix of the schedule
is within a logarithmic number of blocks of every source's share.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.tables import unique_column_name, with_exclusive_prefix_sum
from lakeloom.llm.words import WORD_PATTERN
from lakeloom.storage.scratch import materialize

# Weights are set per source, so the sources table is small. This limit is checked before broadcasting it.
MAX_SOURCES = 1_000_000

_ROW_KEY_COLUMNS = ("row_key", "copy")
_SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_no": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "quota": pa.int64(),
        "first_point": pa.int64(),
        "blocks": pa.int64(),
    }
)

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The sampling and ordering plan for a data mix.

    Attributes:
        documents: ``(row_key, copy, doc_id, source, size, source_size, target)`` for each input row.
        pieces: ``(slot, offset, row_key, copy, doc_id, source, size, epoch, start, length)``. Each piece is
            ``length`` words of a document, from word index ``start``, placed at ``offset`` in the block
            in ``slot``. Slot numbers define the order of the mix and are not contiguous.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` for each input row.

        ``taken`` is the number of words sampled, including repeats.
        """
        sampled_words = self.pieces.groupBy(*_ROW_KEY_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        joined = self.documents.join(sampled_words, list(_ROW_KEY_COLUMNS), "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return each row of the planned ``documents`` once per epoch that samples at least half of it.

        Only the last document of each source can be partially sampled.
        """
        key_col = unique_column_name(documents, "row_key")
        repeats_col = unique_column_name(documents, "times")
        usage = self.pieces.groupBy(*_ROW_KEY_COLUMNS, "epoch", "size").agg(
            F.sum("length").alias("taken")
        )
        counts = (
            usage.where(2 * F.col("taken") >= F.col("size"))
            .groupBy("row_key")
            .count()
            .toDF(key_col, repeats_col)
        )
        deduplicated = documents.withColumn(key_col, _row_key()).dropDuplicates(
            [key_col]
        )
        repeated = deduplicated.join(counts, key_col).withColumn(
            repeats_col, F.explode(F.sequence(F.lit(1), repeats_col))
        )
        return repeated.drop(key_col, repeats_col)


def _row_key() -> Column:
    """Build a 128-bit hash key that distinguishes documents even if their ids are null or duplicated."""
    hash_cols = ["doc_id", F.isnull("source"), "source", F.isnull("text"), "text"]
    return F.struct(
        F.xxhash64(F.lit(1), *hash_cols).alias("high"),
        F.xxhash64(F.lit(2), *hash_cols).alias("low"),
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the shares still below their caps."""
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for index in sorted(
        (index for index, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[index] = min(
            Fraction(caps[index]), total * weights[index] / remaining_weight
        )
        total -= shares[index]
        remaining_weight -= weights[index]
    return shares


def _plan_sources(
    sizes: Mapping, weights: Weights, volume: float, max_epochs: int, block_size: int
) -> list[dict]:
    """Build the ``_SOURCES_SCHEMA`` rows. Each source is assigned one schedule point per block."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative.")
    targets = allocate_capped_shares(
        Fraction(volume) * sum(sizes.values()),
        [Fraction(weights.get(name, 0)) for name in names],
        [max_epochs * sizes[name] for name in names],
    )
    sources, first_point = [], 0
    for source_no, (name, target) in enumerate(zip(names, targets)):
        block_count = -(-round(target) // block_size)
        values = (
            name,
            source_no,
            sizes[name],
            float(target),
            round(target),
            first_point,
            block_count,
        )
        sources.append(dict(zip(_SOURCES_SCHEMA.names, values)))
        first_point += block_count
    return sources


def _schedule_blocks(
    spark: SparkSession, sources: DataFrame, source_count: int, block_count: int
) -> DataFrame:
    """Assign each source's blocks to slots, returning ``(slot, source_no, block)``.

    The first ``2 ** bits`` van der Corput points are the bit-reversed slot numbers. They cover every
    point below ``block_count`` once, so each source gets one slot per block; the other slots stay empty.
    """
    bits = max(block_count - 1, 1).bit_length()
    slot = F.col("slot")
    reversed_bits = [
        F.shiftleft(F.shiftright(slot, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    ]
    points = (
        spark.range(2**bits)
        .toDF("slot")
        .withColumn("point", reduce(Column.bitwiseOR, reversed_bits))
    )

    # Binning by the mean interval width turns the point-in-interval range join into an equi-join.
    def to_bin(point: Column) -> Column:
        return F.floor(point / (block_count // max(source_count, 1) + 1))

    first = F.col("first_point")
    last = F.col("first_point") + F.col("blocks") - 1
    intervals = sources.where(F.col("blocks") > 0).withColumn(
        "cell", F.explode(F.sequence(to_bin(first), to_bin(last)))
    )
    slots = (
        points.withColumn("cell", to_bin(F.col("point")))
        .join(F.broadcast(intervals), "cell")
        .where(F.col("point").between(first, last))
        .select(
            "slot", "source_no", F.shiftright(slot, _chunk_bits(2**bits)).alias("chunk")
        )
    )
    return with_exclusive_prefix_sum(
        slots, "block", F.lit(1), "source_no", "chunk", ["slot"]
    ).drop("chunk")


def _chunk_bits(row_count: int) -> int:
    """Return about half the bit length of ``row_count``, so the chunk count and chunk size are roughly equal."""
    return (row_count.bit_length() + 1) // 2


def _blocks(
    documents: DataFrame, row_count: int, max_epochs: int, block_size: int, seed: int
) -> DataFrame:
    """Split the first ``quota`` words of each source's shuffled epochs into pieces at block boundaries."""
    epoch = F.col("epoch")
    size = F.col("size")
    quota = F.col("quota")
    randomised = (
        documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .where((size > 0) & (epoch * F.col("source_size") < quota))
        .withColumn(
            "draw",
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, *_ROW_KEY_COLUMNS), 1),
        )
        .withColumn(
            "chunk",
            F.struct(
                epoch, F.shiftright("draw", 63 - _chunk_bits(row_count)).alias("range")
            ),
        )
    )
    positioned = with_exclusive_prefix_sum(
        randomised, "position", size, "source_no", "chunk", ["draw", *_ROW_KEY_COLUMNS]
    )

    position = F.col("position")
    block_start = F.col("block") * block_size
    end = F.least(position + size, quota)
    blocks = F.sequence(F.floor(position / block_size), F.floor((end - 1) / block_size))
    piece_start = F.greatest(position, block_start)
    piece_end = F.least(end, block_start + block_size)
    return (
        positioned.where(position < quota)
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "offset": piece_start - block_start,
                "start": piece_start - position,
                "length": piece_end - piece_start,
            }
        )
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_size: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``(doc_id, source, text)`` rows. Sizes are in words, and each source gets its rounded target.

    Null is treated as a separate source. A null or blank text has size 0 and is never sampled. Duplicate
    rows are counted individually, other columns are ignored, and empty input gives an empty mix. The
    result is deterministic for the same rows and seed, regardless of row order or partitioning.

    Args:
        weights: a mapping from source to weight, where missing sources get weight 0; or a sequence that
            is cycled over the sources in code point order, nulls last.
        volume: the size of the mix as a multiple of the total input size.
        max_epochs: the maximum number of times a document can be sampled. A source's shortfall is
            redistributed to the other sources.
    """
    size = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    keyed = documents.select(
        _row_key().alias("row_key"),
        "doc_id",
        F.col("source").cast("string"),
        size.alias("size"),
    )
    counts = keyed.groupBy(*keyed.columns).count()
    sizes = materialize(
        counts.withColumn("copy", F.explode(F.sequence(F.lit(1), "count"))).drop(
            "count"
        ),
        "sizes",
    )

    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"Cannot weigh more than {MAX_SOURCES} sources.")
    source_rows = _plan_sources(
        {row.source: row.size for row in totals},
        weights,
        volume,
        max_epochs,
        block_size,
    )
    spark = documents.sparkSession
    sources = spark.createDataFrame(
        pa.Table.from_pylist(source_rows, _SOURCES_SCHEMA)
    ).withColumnRenamed("source", "name")

    joined = sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    blocks = _blocks(
        joined, sum(row.rows for row in totals), max_epochs, block_size, seed
    )
    schedule = _schedule_blocks(
        spark,
        sources,
        len(source_rows),
        sum(source["blocks"] for source in source_rows),
    )
    pieces = blocks.join(schedule, ["source_no", "block"])
    return MixPlan(
        joined.select(
            *_ROW_KEY_COLUMNS, "doc_id", "source", "size", "source_size", "target"
        ),
        pieces.select(
            "slot",
            "offset",
            *_ROW_KEY_COLUMNS,
            "doc_id",
            "source",
            "size",
            "epoch",
            "start",
            "length",
        ),
    )
