"""Score texts for toxicity with a bidirectional recurrent network over word and character inputs.

A word enters the network as its own embedding beside the max-pooled embeddings of its character
n-grams, so inflected and unseen spellings are recognised. A text is read in overlapping windows, all
of them, and is as toxic as its worst window. Training uses the same rule, so labels of whole
documents are enough.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.batches import by_portion, release_memory, text_portions
from lakeloom.llm.recurrent import Arrays, new_network, run_network
from lakeloom.llm.training import Adam, Sample, labelled_sample, sigmoid
from lakeloom.llm.words import (
    Words,
    bounds_of,
    count_pairs,
    hash_strings,
    ranges,
    utf8_bytes,
)

WINDOW, STRIDE = 64, 48

_GRAM_BYTES = (4, 5, 6, 7, 8)
_EMBEDDING, _HIDDEN = 4, 8
_TELLING_FEATURES, _COMMON_WORDS = 4096, 1024
_WINDOWS_AT_ONCE = 384
_KEY_SLICES = 13


def _gram_keys(terms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the term number and the packed bytes of every n-gram. A space marks a term's ends."""
    data, bounds = utf8_bytes(pc.binary_join_element_wise(" ", terms, " ", ""))
    packed = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    owners = np.repeat(np.arange(len(terms), dtype=np.int32), np.diff(bounds))
    room = bounds[1:].astype(np.int32)[owners] - np.arange(len(data), dtype=np.int32)
    for size in _GRAM_BYTES:
        fits = room >= size
        yield owners[fits], packed[fits] & np.uint64(256**size - 1)


def _word_keys(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(terms)), hash_strings(terms)


def _known(owners: np.ndarray, keys: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Two rows: the owners of the keys that a vocabulary has, and the keys' places in it."""
    places = pc.index_in(keys, pa.array(vocabulary)).fill_null(-1).to_numpy()
    found = np.flatnonzero(places >= 0)
    return np.stack([owners[found], places[found]])


class _Windows:
    """All windows of some texts, with the model's input for each of their terms."""

    def __init__(self, texts: pa.Array, model: "ToxicityModel"):
        words = Words.of(texts).terms()
        terms = words.vocabulary
        self._weights = model.weights
        self._words = _known(*_word_keys(terms), model.words)
        self._grams = np.hstack(
            [_known(*grams, model.grams) for grams in _gram_keys(terms)]
        )
        # Unknown features add nothing, and the last row pads short windows.
        self._table = np.zeros((len(terms) + 1, 2 * _EMBEDDING), np.float32)
        self._table[self._words[0], :_EMBEDDING] = self._weights["words"][
            self._words[1]
        ]
        for feature, values in enumerate(self._weights["grams"].T, _EMBEDDING):
            np.maximum.at(
                self._table[:, feature], self._grams[0], values[self._grams[1]]
            )

        self._codes = np.append(words.codes, len(terms))
        last_starts = np.maximum(words.lengths - WINDOW, 0)
        counts = -(-last_starts // STRIDE) + 1
        within = np.minimum(
            STRIDE * ranges(np.zeros_like(counts), counts),
            np.repeat(last_starts, counts),
        )
        self._starts = np.repeat(words.bounds[:-1], counts) + within
        self._lengths = np.repeat(np.minimum(words.lengths, WINDOW), counts)
        self.bounds = bounds_of(counts)

    def _terms(self, chosen: np.ndarray | slice) -> np.ndarray:
        positions = np.arange(WINDOW)[:, None]
        return self._codes[
            np.where(
                positions < self._lengths[chosen], self._starts[chosen] + positions, -1
            )
        ]

    def _run(self, chosen: np.ndarray | slice, training: bool = False) -> tuple:
        inputs = self._table.take(self._terms(chosen), axis=0).mT
        return run_network(self._weights, inputs, self._lengths[chosen], training)

    def logits(self) -> np.ndarray:
        """The logit of every window. Those of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""
        firsts = range(0, len(self._starts), _WINDOWS_AT_ONCE)
        return np.concatenate(
            [self._run(slice(first, first + _WINDOWS_AT_ONCE))[0] for first in firsts]
        )

    def gradients(self, labels: np.ndarray, loss_weights: np.ndarray) -> Arrays:
        """The gradients of the weighted log loss of each text's worst window."""
        worst = self.bounds[:-1] + [
            own.argmax() for own in np.split(self.logits(), self.bounds[1:-1])
        ]
        logits, backward = self._run(worst, training=True)
        gradients, d_inputs = backward(
            ((sigmoid(logits) - labels) * loss_weights).astype(np.float32)
        )

        d_table = np.zeros_like(self._table)
        np.add.at(d_table, self._terms(worst), d_inputs.mT)
        gradients |= {
            name: np.zeros_like(self._weights[name]) for name in ("words", "grams")
        }
        gradients["words"][self._words[1]] = d_table[self._words[0], :_EMBEDDING]
        owners, grams = self._grams
        is_pooled = self._weights["grams"][grams] == self._table[owners, _EMBEDDING:]
        np.add.at(gradients["grams"], grams, is_pooled * d_table[owners, _EMBEDDING:])
        return gradients


@dataclass(frozen=True)
class ToxicityModel:
    """The keys of the known words and character n-grams, and all weights. Its size is fixed."""

    words: np.ndarray
    grams: np.ndarray
    weights: Arrays

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text. A null or blank text is scored as one window without words."""
        windows = _Windows(texts, self)
        return sigmoid(
            np.maximum.reduceat(windows.logits(), windows.bounds[:-1]).astype(float)
        )

    def score(self, text: Column) -> Column:
        """``scores`` as a column."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return by_portion(self.scores, texts)

        return toxicity(text.cast("string"))


def _recurring(
    owners: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """The keys that occur several times, with their sums of the ``counts``; a slice at a time, to save memory."""
    slices = (keys % np.uint64(_KEY_SLICES)).astype(np.uint8)
    for number in range(_KEY_SLICES):
        distinct, places = np.unique(keys[slices == number], return_inverse=True)
        clean, toxic = (
            np.bincount(places, per_term[owners[slices == number]])
            for per_term in counts
        )
        yield tuple(values[clean + toxic > 2] for values in (distinct, clean, toxic))


def _select_features(
    owners: np.ndarray, keys: np.ndarray, counts: np.ndarray, common: int
) -> tuple[np.ndarray, np.ndarray]:
    """The most telling and the ``common`` keys, each with a cautious log ratio of its rates in the classes.

    Args:
        counts: per class and term, the number of documents.
    """
    keys, clean, toxic = map(np.concatenate, zip(*_recurring(owners, keys, counts)))
    expected = (
        (clean + np.sqrt(clean) + 1) * (counts[1].sum() + 1) / (counts[0].sum() + 1)
    )
    evidence = np.log(np.maximum((toxic - 1.5 * np.sqrt(toxic)) / (4 * expected), 1))
    telling = np.argsort(-evidence * toxic, kind="stable")[
        : min(_TELLING_FEATURES, np.count_nonzero(evidence))
    ]
    chosen = np.union1d(telling, np.argsort(-clean - toxic, kind="stable")[:common])
    return keys[chosen], evidence[chosen]


def _document_counts(sample: Sample) -> tuple[pa.Array, np.ndarray]:
    """The sample's terms and, per class, the number of documents with each."""
    parts = []
    for batch in list(text_portions([sample.rows])) or [sample.rows]:
        words = Words.of(batch["text"]).terms()
        documents, codes, _ = count_pairs(words.owners(), words.codes)
        labels = batch["label"].to_numpy()[documents]
        counts = [
            np.bincount(codes[labels == label], minlength=len(words.vocabulary))
            for label in (0, 1)
        ]
        parts.append((words.vocabulary, np.float32(counts)))
    vocabularies, counts = zip(*parts)
    terms = pa.concat_arrays(vocabularies).dictionary_encode()
    return terms.dictionary, np.float32(
        [np.bincount(terms.indices, per_class) for per_class in np.hstack(counts)]
    )


def _untrained(sample: Sample, random: np.random.Generator) -> ToxicityModel:
    """A model whose embeddings start out with each feature's evidence, so that few examples suffice."""
    terms, counts = _document_counts(sample)
    word_keys, word_evidence = _select_features(
        *_word_keys(terms), counts, _COMMON_WORDS
    )
    by_size = [
        _select_features(*grams, counts, common=0) for grams in _gram_keys(terms)
    ]
    gram_keys, gram_evidence = map(np.concatenate, zip(*by_size))

    weights = new_network(2 * _EMBEDDING, _HIDDEN, random)
    weights["bias"] += np.log(sample.prior / (1 - sample.prior))
    for name, evidence in (("words", word_evidence), ("grams", gram_evidence)):
        weights[name] = np.abs(
            random.normal(0, 0.02, (len(evidence), _EMBEDDING))
        ).astype(np.float32)
        weights[name][:, 0] += evidence / evidence.max(initial=1)
    return ToxicityModel(word_keys, gram_keys, weights)


def fit_toxicity(sample: Sample, steps: int = 280, seed: int = 0) -> ToxicityModel:
    """Train all weights with Adam. Unless the sample has both classes, every text scores its prior."""
    random = np.random.default_rng(seed)
    model = _untrained(sample, random)
    if sample.has_both_classes():
        optimiser = Adam(
            model.weights,
            dict.fromkeys(model.weights, 0.03) | {"words": 0.002, "grams": 0.002},
            steps,
        )
        for rows, loss_weights in sample.minibatches(steps, 24, random):
            optimiser.step(
                _Windows(sample.rows["text"].take(rows), model).gradients(
                    sample.labels[rows], loss_weights
                )
            )
    return model


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 6000,
    max_bytes: int = 12 << 20,
    steps: int = 280
) -> ToxicityModel:
    """Fit a model to a ``labelled_sample`` of at most ``max_rows`` documents and ``max_bytes`` of text.

    Only ``text`` is an input. Repeated rows teach once, and with no labels every text scores one third.
    """
    texts = documents.select("doc_id", F.col("text").cast("string"))
    model = fit_toxicity(labelled_sample(texts, labels, max_rows, max_bytes), steps)
    release_memory()
    return model
