"""Batch tokenization using a tokenizer definition from the ``tokenizers`` library."""

import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from lakeloom.llm.batches import byte_lengths, chunk_by_size, release_memory
from lakeloom.llm.runs import pack_numbers, unpack_numbers
from lakeloom.llm.terms import TermTable, first_in_slot, hash_terms
from lakeloom.llm.words import Words, lengths_to_offsets

# Input size per tokenizer call. Balances the slowdown on long inputs against the fixed per-call overhead.
_CALL_BYTES = 2048
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# Size limit for each encoder's cache of letter sequences and their token ids.
_MEMO_BYTES = 12 << 20

# Per-word encoding is enabled only if it matches the tokenizer's output for this text.
_PROBE_TEXT = (
    " It's  one\tTEST,\r\n\n12 Straße\x0b\x0c(naïve) \N{COMBINING ACUTE ACCENT}end. ΟΔΟΣ "
    f"{_LATIN_LETTERS}{string.punctuation} "
)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If a tokenizer lowercases its input, drops whitespace and uses an end-of-word suffix, a word's token
    ids do not depend on context. In that case each distinct word is encoded only once, and sequences of
    Latin letters are passed directly to the model. The first sequences seen, which tend to be the most
    frequent, are cached across calls. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the library's word cache: it outlives the model, so worker memory would grow with every task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._model = Tokenizer(self._tokenizer.model)
        self._model.normalizer = normalizers.ByteLevel()
        self._model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
            self._model.normalizer.normalize_str(" ")
        )
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if word_suffix else {}
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(word_suffix)
            ]
        )
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self._table = TermTable(hash_terms(self._known))
        self._is_full = False
        self._goes_by_word = bool(word_suffix) and self._agrees_on(_PROBE_TEXT)

    def _agrees_on(self, text: str) -> bool:
        words = Words.of(pa.array([text]))
        ids, _ = unpack_numbers(
            self._of_words(words.vocabulary).take(words.codes), np.uint32
        )
        return ids.tolist() == _encode_text(self._tokenizer, text)

    def _of_texts(self, texts: pa.Array) -> pa.Array:
        ids = [
            np.array(_encode_text(self._tokenizer, text or ""), np.uint32).tobytes()
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.binary())

    def _of_letter_runs(self, terms: pa.Array) -> pa.Array:
        lengths = byte_lengths(terms)
        chunk_offsets = [
            0,
            *(chunk.stop for chunk in chunk_by_size(lengths, _CALL_BYTES)),
        ]
        lines = pc.binary_join(
            pa.ListArray.from_arrays(chunk_offsets, terms), pa.scalar(" ", terms.type)
        ).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(_encode_text(self._model, line) for line in lines),
            np.uint32,
        )
        word_offsets = np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
        return pack_numbers(
            ids, word_offsets.take(lengths_to_offsets(lengths > 0), mode="clip")
        )

    def _remember(self, terms: pa.Array, ids: pa.Array) -> None:
        hashes = hash_terms(terms)
        candidates = first_in_slot(hashes)
        cached = candidates[
            np.cumsum((byte_lengths(terms) + byte_lengths(ids))[candidates])
            <= _MEMO_BYTES
        ]
        self._known, self._known_ids = terms.take(cached), ids.take(cached)
        self._table, self._is_full = TermTable(hashes[cached]), len(cached) < len(
            candidates
        )

    def _recall(self, terms: pa.Array) -> pa.Array:
        """Return token ids for letter sequences, encoding only those with no exact match in the cache."""
        is_found, indices = self._table.find(hash_terms(terms))
        is_miss = pc.not_equal(
            self._known.take(pa.array(indices, mask=~is_found)), terms
        ).fill_null(True)
        misses = terms.filter(is_miss).dictionary_encode()
        indices = pc.replace_with_mask(
            indices.astype(np.int64), is_miss, pc.add(misses.indices, len(self._known))
        )
        ids = pa.concat_arrays(
            [self._known_ids, self._of_letter_runs(misses.dictionary)]
        )
        if len(misses) and not self._is_full:
            release_memory()
            self._remember(
                pa.concat_arrays([self._known, misses.dictionary.cast(pa.string())]),
                ids,
            )
        return ids.take(indices)

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a Latin-letter prefix plus a punctuation suffix, or whole if it has another form."""
        after_letters = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_splittable = pc.equal(pc.ascii_rtrim(after_letters, string.punctuation), "")
        prefixes = pc.if_else(
            is_splittable, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), ""
        )
        suffixes = pc.if_else(is_splittable, after_letters, words).dictionary_encode()
        suffix_ids = self._of_texts(suffixes.dictionary).take(suffixes.indices)
        return pc.binary_join_element_wise(self._recall(prefixes), suffix_ids, b"")

    def encode(
        self, texts: pa.Array, words: Words, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``eos_id`` after each text, and per-text offsets. Nulls count as empty."""
        if self._goes_by_word:
            packed_ids = self._of_words(words.vocabulary)
            codes = words.codes
            offsets = words.bounds
        else:
            packed_ids = self._of_texts(texts)
            codes = np.arange(len(texts))
            offsets = np.arange(len(texts) + 1)
        release_memory()
        with_eos = pa.concat_arrays(
            [packed_ids, pa.array([np.uint32(eos_id).tobytes()])]
        )
        ids, token_offsets = unpack_numbers(
            with_eos.take(np.insert(codes, offsets[1:], len(packed_ids))), np.uint32
        )
        return ids, token_offsets[offsets + np.arange(len(offsets))].astype(np.int64)
