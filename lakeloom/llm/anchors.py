"""Partition documents into balanced shards that tend to co-locate those sharing distinctive words.

A document's anchor is its word with the minimum hash, weighted towards long words (a weighted MinHash).
The probability that two documents share an anchor therefore approximates their overlap in long words.
Anchors get consecutive ranges proportional to their share of the corpus, and the combined range is split
evenly into shards. A rare anchor's documents stay together, while a frequent anchor can span several shards.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.batches import apply_in_chunks
from lakeloom.llm.words import splitmix64, utf8_bytes
from lakeloom.operators.hot_keys import deterministic_salt

# Anchors are counted by hash slot, so the histogram has a fixed size regardless of the corpus.
ANCHOR_SLOTS = 1 << 17

# Words are identified by their stem: a prefix of up to this many bytes with the ASCII case bit cleared.
_STEM_BYTES = 8
_STEM_MASKS = np.array(
    [int.from_bytes(b"\xdf" * length) for length in range(_STEM_BYTES + 1)], np.uint64
)


def anchor_slots(texts: pa.Array) -> np.ndarray:
    """Return the hash slot of each text's anchor, or 0 if the text is null or has no words.

    Each byte in a stem doubles its weight. Length is a proxy for rarity, so anchors need no corpus
    statistics and can be computed and counted in a single pass.
    """
    # Prepend a space to each text and pad the end of the buffer so that full-width stem reads stay in bounds.
    data, offsets = utf8_bytes(pc.binary_replace_slice(texts.fill_null(""), 0, 0, " "))
    padded = np.append(data, np.full(_STEM_BYTES + 1, ord(" "), np.uint8))
    starts, ends = (
        np.flatnonzero(np.diff(padded > ord(" "), prepend=False)).reshape(-1, 2).T
    )
    lengths = np.minimum(ends - starts, _STEM_BYTES)
    stems = (
        np.ndarray(len(padded) - _STEM_BYTES, "<u8", padded, strides=1)[starts]
        & _STEM_MASKS[lengths]
    )

    word_offsets = np.searchsorted(starts, offsets)
    has_words = np.diff(word_offsets) > 0
    min_hashes = np.zeros(len(texts), np.uint64)
    min_hashes[has_words] = np.minimum.reduceat(
        splitmix64(stems) >> lengths.view(np.uint64), word_offsets[:-1][has_words]
    )
    return (min_hashes % ANCHOR_SLOTS).view(np.int64)


def shard_salt(documents: DataFrame) -> Column:
    """Return the salt that positions a row within its anchor's range, reusing the ``draw`` column if present."""
    return (
        F.col("draw") if "draw" in documents.columns else deterministic_salt(documents)
    )


def _assign_shards(
    slots: pa.Array, salts: pa.Array, boundaries: np.ndarray, shard_count: int
) -> pa.Array:
    slots = slots.to_numpy()
    positions = boundaries[slots] + (salts.to_numpy() / 2**64 + 0.5) * (
        boundaries[slots + 1] - boundaries[slots]
    )
    return pa.array(np.minimum(positions, shard_count - 1).astype(np.int32))


def shard_id_from_text(
    documents: DataFrame, slot_fractions: np.ndarray, shard_count: int
) -> Column:
    """Compute each row's shard ID from its ``text``, given the fraction of the corpus in each anchor slot.

    A per-row salt sets the position within the anchor's range, so duplicates are distributed like any other rows.
    """
    boundaries = shard_count * np.append(0, np.cumsum(slot_fractions))

    @F.arrow_udf("int")
    def compute_shard_ids(texts: pa.Array, salts: pa.Array) -> pa.Array:
        return _assign_shards(
            apply_in_chunks(anchor_slots, texts), salts, boundaries, shard_count
        )

    return compute_shard_ids("text", shard_salt(documents))


def shard_id_from_anchor(slot_fractions: np.ndarray, shard_count: int) -> Column:
    """Compute the same shard ID as ``shard_id_from_text`` from precomputed ``anchor`` and ``draw`` columns."""
    boundaries = shard_count * np.append(0, np.cumsum(slot_fractions))

    @F.arrow_udf("int")
    def compute_shard_ids(slots: pa.Array, salts: pa.Array) -> pa.Array:
        return _assign_shards(slots, salts, boundaries, shard_count)

    return compute_shard_ids("anchor", "draw")
