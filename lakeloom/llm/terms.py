"""Represent terms as 64-bit hashes, so that they can be counted without building a vocabulary."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeloom.llm.batches import byte_lengths
from lakeloom.llm.words import (
    PUNCTUATION,
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
    utf8_bytes,
)

_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_BLOCK_BYTES + 1)], np.uint64
)

_SLOT_MASK = (1 << 20) - 1


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string, computed in 8-byte blocks and stable across processes."""
    data, offsets = utf8_bytes(terms)
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.append(data, np.zeros(_BLOCK_BYTES, np.uint8)),
        strides=1,
    )
    lengths = np.diff(offsets)
    hashes = splitmix64(
        blocks[offsets[:-1]] & _BLOCK_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)

    long_indices = np.flatnonzero(lengths > _BLOCK_BYTES)
    tail_counts = (lengths[long_indices] - 1) // _BLOCK_BYTES
    # The remaining blocks are read backwards from the end of the term, so each is full and needs no mask.
    tail_offsets = _BLOCK_BYTES * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = splitmix64(
        splitmix64(
            blocks[np.repeat(offsets[1:][long_indices], tail_counts) - tail_offsets]
        )
        + tail_offsets.view(np.uint64)
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes.view(np.int64)


def hash_term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and term hash of every word in ``texts``. Null texts are treated as empty."""
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(tokens.offsets)
    )
    is_word = byte_lengths(tokens.values) > 0
    return (
        doc_indices[is_word],
        hash_terms(pc.utf8_trim(tokens.values, PUNCTUATION))[is_word],
    )


def first_in_slot(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first hash that maps to each ``TermTable`` slot, in ascending order."""
    return np.sort(np.unique(hashes & _SLOT_MASK, return_index=True)[1])


class TermTable:
    """A hash table with single-probe lookups. Input hashes must map to distinct slots (see ``first_in_slot``)."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._places = np.zeros(
            _SLOT_MASK + 1, np.min_scalar_type(max(len(hashes) - 1, 0))
        )
        self._places[hashes & _SLOT_MASK] = np.arange(len(hashes))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a membership mask and each hash's index in the table. Indices are valid only where the mask is set."""
        indices = self._places.take(hashes & _SLOT_MASK)
        is_found = (
            self._hashes.take(indices) == hashes
            if len(self._hashes)
            else np.zeros(len(hashes), bool)
        )
        return is_found, indices
