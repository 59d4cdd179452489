"""Min-max hashing: each permutation yields two signature values, the set's minimum and its maximum.

Two sets match on either value with a probability equal to their Jaccard similarity, so a signature
needs half the hash evaluations of plain MinHash. The two values of a permutation sample the union
without replacement, which keeps the estimate unbiased and lowers its variance (Ji et al., "Min-Max
Hash for Jaccard Similarity").
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import floor, sqrt

import numpy as np
import pyarrow as pa

from lakeloom.llm.batches import chunk_text_batches
from lakeloom.llm.words import splitmix64, build_shingle_sets

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch binary, parities binary"

_SHINGLE_BATCH_SIZE = 1024
_PREFILTER_STDDEVS = 4.5
_PARITY_SLOT_BITS = 12


def parities(shingles: np.ndarray) -> bytes:
    """Return a bitmap with one bit per hash range, set if the range contains an odd number of shingles.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. The bound is nearly tight unless the sets are very large.
    """
    slots = (shingles >> np.uint64(64 - _PARITY_SLOT_BITS)).view(np.int64)
    return np.packbits(
        np.bincount(slots, minlength=1 << _PARITY_SLOT_BITS).astype(np.uint8) & 1
    ).tobytes()


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes signatures of ``bands * rows`` values over shingles of ``width`` words.

    With the defaults, two sets with similarity 0.75 share no LSH band with a probability of about 2e-6.
    """

    width: int = 5
    bands: int = 48
    rows: int = 5

    @property
    def size(self) -> int:
        return self.bands * self.rows

    @cached_property
    def _factors(self) -> np.ndarray:
        return splitmix64(
            np.arange(self.size, dtype=np.uint64) << np.uint64(32)
        ) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return all minima followed by all maxima, so the values in a band come from different permutations."""
        # Multiplying by an odd number permutes the 32-bit integers, and the shingles are already hashed.
        multipliers = self._factors[: (self.size + 1) // 2, None].astype(np.uint32)
        minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
        maxima = np.zeros(len(multipliers), np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(minima, permuted.min(axis=1), out=minima)
            np.maximum(maxima, permuted.max(axis=1), out=maxima)
        return np.concatenate([minima, maxima])[: self.size]

    def least_agreement(self, similarity: float) -> int:
        """Return the minimum number of matching values. About 1 in 100,000 pairs at this similarity has fewer."""
        return floor(
            self.size * similarity
            - _PREFILTER_STDDEVS * sqrt(self.size * similarity * (1 - similarity))
        )

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``SIGNATURE_SCHEMA`` rows.

        Each row has a digest of the full shingle set, one bucket per band, a sketch with one byte per
        signature value, and the ``parities`` bitmap.
        """
        for batch in chunk_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], self.width)
            hashes = splitmix64(
                np.stack([self.signature(shingles) for shingles in shingle_sets])
                + self._factors
            )
            buckets = hashes.reshape(-1, self.rows).sum(axis=1).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        self.bands * np.arange(len(shingle_sets) + 1), buckets
                    ),
                    "sketch": [row.tobytes() for row in hashes.astype(np.uint8)],
                    "parities": list(map(parities, shingle_sets)),
                }
            )
