"""Vectorised word splitting, hashing and shingling. Words are delimited by ASCII whitespace."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„–—…"


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Texts must not be null."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    data, offsets = utf8_bytes(texts)
    positions = concat_ranges(np.zeros(len(texts), np.int64), np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(splitmix64((positions << 8 | data).view(np.uint64)), out=prefix_sums[1:])
    return splitmix64(np.diff(prefix_sums[offsets]))


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation. Punctuation-only words become empty strings."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with their counts."""
    # Pack each pair into one 64-bit key and sort in place; ``np.unique`` would allocate several copies.
    pairs = np.empty(2 * len(first), "<i4")
    pairs[1::2], pairs[::2] = first, second
    keys = pairs.view("<i8")
    keys.sort()
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    offsets = np.flatnonzero(is_boundary)
    return (
        pairs[1::2][offsets[:-1]],
        pairs[::2][offsets[:-1]],
        np.subtract(offsets[1:], offsets[:-1], dtype=np.int32),
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, treating nulls as empty."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        blanks = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, blanks),
            offsets - np.searchsorted(blanks, offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.lengths)

    def terms(self) -> Self:
        """Return a new instance with ``normalise_words`` applied to every word."""
        encoded = normalise_words(self.vocabulary).dictionary_encode()
        return type(self)(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, ignoring ASCII case.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad between texts so that a short text still fills a complete shingle.
    starts = words.bounds + shingle_size * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    factors = splitmix64(np.arange(shingle_size, dtype=np.uint64)) | np.uint64(1)
    hashes = splitmix64(
        sum(
            factor * padded[offset : offset + starts[-1]]
            for offset, factor in enumerate(factors)
        )
    )

    shingle_counts = np.minimum(
        words.lengths, np.maximum(words.lengths - shingle_size + 1, 1)
    )
    shingle_sets = []
    for start, count in zip(starts.tolist(), shingle_counts.tolist()):
        shingles = np.sort(hashes[start : start + count])
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets
