"""Score document quality with a factorisation machine.

Hashed words, structure statistics and metadata each have a linear weight and a vector of latent factors. Every
pair of features interacts through the dot product of their factors. The sum over all pairs equals half
of (the square of the sum minus the sum of the squares), so a document is scored in linear time.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.batches import apply_in_chunks, chunk_text_batches
from lakeloom.llm.training import (
    Adam,
    TrainingSample,
    sample_labelled_documents,
    sigmoid,
)
from lakeloom.llm.words import (
    PUNCTUATION,
    Words,
    normalise_words,
    lengths_to_offsets,
    count_pairs,
    hash_strings,
    concat_ranges,
)

_WORD_SLOTS, _METADATA_SLOTS = 1 << 15, 1 << 10
_NUM_STATISTICS = 14
_NUM_FEATURES = _NUM_STATISTICS + _METADATA_SLOTS + _WORD_SLOTS
_WORD_PENALTY = 1e-3


def compute_structure_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row of size, layout, word-type and repetition statistics per text. Empty texts get zeros."""
    num_docs = len(texts)
    doc_indices = words.owners()
    vocabulary = words.vocabulary
    word_count = np.maximum(words.lengths, 1)

    def mean_over_words(values: pa.Array) -> np.ndarray:
        return (
            np.bincount(
                doc_indices, values.cast(pa.float64()).to_numpy()[words.codes], num_docs
            )
            / word_count
        )

    term_doc_indices, _, term_freqs = count_pairs(doc_indices, words.codes)
    is_adjacent_repeat = (np.diff(words.codes) == 0) & (np.diff(doc_indices) == 0)
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_count = pc.list_value_length(lines).to_numpy()
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    line_doc_indices, _, _ = count_pairs(
        np.repeat(np.arange(num_docs), line_count), line_codes
    )
    word_lengths = pc.utf8_length(vocabulary)
    punct_counts = pc.subtract(
        word_lengths, pc.utf8_length(pc.utf8_trim(vocabulary, PUNCTUATION))
    )
    sizes = [
        words.lengths,
        words.lengths / line_count,
        mean_over_words(word_lengths),
        mean_over_words(punct_counts),
    ]
    ratios = [
        mean_over_words(pc.equal(punct_counts, word_lengths)),
        mean_over_words(pc.greater(punct_counts, 1)),
        mean_over_words(pc.utf8_is_upper(vocabulary)),
        mean_over_words(pc.utf8_is_title(vocabulary)),
        mean_over_words(
            pc.not_equal(pc.ascii_trim(vocabulary, string.digits), vocabulary)
        ),
        mean_over_words(pc.less(word_lengths, 4)),
        mean_over_words(pc.ends_with(vocabulary, ".")),
        np.bincount(term_doc_indices, term_freqs * (term_freqs - 1.0), num_docs)
        / word_count**2,
        np.bincount(doc_indices[1:], is_adjacent_repeat, num_docs) / word_count,
        1 - np.bincount(line_doc_indices, minlength=num_docs) / line_count,
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


@dataclass(frozen=True)
class SparseFeatures:
    """A CSR feature matrix. Document ``i`` has the ``slots`` and ``values`` at ``bounds[i]:bounds[i + 1]``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        lengths = np.diff(self.bounds)[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return type(self)(
            self.slots[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum each document's entries along the last axis. Every document has at least one entry."""
        return np.add.reduceat(entry_values, self.bounds[:-1], axis=-1)


def _hash_bag_of_words(
    words: Words, hashes: np.ndarray, slot_offset: int, num_slots: int
) -> tuple[np.ndarray, ...]:
    """Return the document indices, slots and L2-normalised values of a hashed bag of words."""
    doc_indices, slots, counts = count_pairs(
        words.owners(), (hashes % np.uint64(num_slots)).astype(np.int32)[words.codes]
    )
    return (
        doc_indices,
        slot_offset + slots,
        np.sqrt(counts / words.lengths[doc_indices]),
    )


def _metadata_tokens(metadata: Sequence[Column]) -> Column:
    """Hash each metadata value, including nulls, to a token and join the tokens with spaces."""
    return F.concat_ws(
        " ",
        *[
            F.xxhash64(F.lit(index), value.cast("string"))
            for index, value in enumerate(metadata)
        ],
    )


@dataclass(frozen=True)
class QualityModel:
    """Standardisation parameters for the statistics, plus the ``bias``, ``linear`` and ``factors`` weights."""

    centres: np.ndarray
    spreads: np.ndarray
    weights: dict[str, np.ndarray]

    def features(self, texts: pa.Array, tags: pa.Array) -> SparseFeatures:
        """Build sparse features from each document's structure statistics, metadata and words."""
        words, tags = Words.of(texts), Words.of(tags)
        statistics = (
            np.clip(
                (compute_structure_statistics(texts, words) - self.centres)
                / self.spreads,
                -5,
                5,
            )
            / 2
        )
        feature_groups = (
            (
                *np.indices(statistics.shape, np.int32).reshape(2, -1),
                statistics.ravel(),
            ),
            _hash_bag_of_words(
                tags, hash_strings(tags.vocabulary), _NUM_STATISTICS, _METADATA_SLOTS
            ),
            _hash_bag_of_words(
                words,
                hash_strings(normalise_words(words.vocabulary)),
                _NUM_STATISTICS + _METADATA_SLOTS,
                _WORD_SLOTS,
            ),
        )
        doc_indices, slots, values = map(np.concatenate, zip(*feature_groups))
        order = np.argsort(doc_indices, kind="stable")
        return SparseFeatures(
            slots[order],
            values[order].astype(np.float32),
            lengths_to_offsets(np.bincount(doc_indices)),
        )

    def logits(self, features: SparseFeatures) -> np.ndarray:
        """Return the sum of the bias, linear terms and pairwise interactions for each document."""
        scaled_factors = (
            self.weights["factors"].take(features.slots, axis=1) * features.values
        )
        interactions = (
            features.sums(scaled_factors) ** 2 - features.sums(scaled_factors**2)
        ).sum(axis=0) / 2
        linear = features.sums(self.weights["linear"][features.slots] * features.values)
        return self.weights["bias"] + linear + interactions

    def gradients(
        self, features: SparseFeatures, d_logits: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the weight gradients from the gradient of the loss with respect to the logits."""
        lengths = np.diff(features.bounds)
        scaled_factors = (
            self.weights["factors"].take(features.slots, axis=1) * features.values
        )
        d_linear = np.repeat(d_logits, lengths) * features.values
        other_factor_sums = (
            np.repeat(features.sums(scaled_factors), lengths, axis=1) - scaled_factors
        )
        return {
            "bias": d_logits.sum(keepdims=True),
            "linear": np.bincount(features.slots, d_linear, _NUM_FEATURES),
            "factors": np.float32(
                [
                    np.bincount(features.slots, d_linear * factor, _NUM_FEATURES)
                    for factor in other_factor_sums
                ]
            ),
        }

    def scores(self, texts: pa.Array, tags: pa.Array) -> np.ndarray:
        """Return a quality score between 0 and 1 for each document."""
        return sigmoid(self.logits(self.features(texts, tags)).astype(float))

    def score(self, text: Column, metadata: Sequence[Column] = ()) -> Column:
        """Return a column that scores the full text, treating null as empty. ``metadata`` must match training."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array, tags: pa.Array) -> pa.Array:
            return apply_in_chunks(self.scores, texts, tags)

        return quality(text.cast("string"), _metadata_tokens(metadata))


def fit_quality_model(
    sample: TrainingSample, rank: int = 8, steps: int = 300, seed: int = 0
) -> QualityModel:
    """Minimise the log loss with Adam. If the sample lacks either class, the model always predicts the prior."""
    rng = np.random.default_rng(seed)
    weights = {
        "bias": np.float32([np.log(sample.prior / (1 - sample.prior))]),
        "linear": np.zeros(_NUM_FEATURES, np.float32),
        "factors": np.zeros((rank, _NUM_FEATURES), np.float32),
    }
    if not sample.has_both_classes():
        return QualityModel(
            np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS), weights
        )

    batches = list(chunk_text_batches([sample.rows]))
    statistics = np.vstack(
        [
            compute_structure_statistics(batch["text"], Words.of(batch["text"]))
            for batch in batches
        ]
    )
    model = QualityModel(
        statistics.mean(axis=0), statistics.std(axis=0) + 0.01, weights
    )
    feature_chunks = [model.features(batch["text"], batch["tags"]) for batch in batches]
    features = SparseFeatures(
        np.concatenate([chunk.slots for chunk in feature_chunks]),
        np.concatenate([chunk.values for chunk in feature_chunks]),
        lengths_to_offsets(
            np.concatenate([np.diff(chunk.bounds) for chunk in feature_chunks])
        ),
    )

    weights["factors"] += rng.normal(0, 0.02, weights["factors"].shape)
    # Apply the L2 penalty to word features only: they are numerous and sparse enough to overfit the sample.
    l2_penalties = np.float32(_WORD_PENALTY) * (
        np.arange(_NUM_FEATURES) >= _NUM_FEATURES - _WORD_SLOTS
    )
    optimiser = Adam(weights, {"bias": 0.05, "linear": 0.05, "factors": 0.02}, steps)
    for row_indices, loss_weights in sample.minibatches(steps, 96, rng):
        batch = features.take(row_indices)
        errors = sigmoid(model.logits(batch)) - sample.labels[row_indices]
        gradients = model.gradients(batch, np.float32(errors * loss_weights))
        for name in ("linear", "factors"):
            gradients[name] += l2_penalties * weights[name]
        optimiser.step(gradients)
    return model


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    *,
    rank: int = 8,
    max_rows: int = 6000,
    max_bytes: int = 16 << 20,
    steps: int = 300,
) -> QualityModel:
    """Train a quality model on a sample of at most ``max_rows`` documents and ``max_bytes`` of text.

    The sample is drawn by ``sample_labelled_documents``. The inputs are ``text`` and the categorical
    ``metadata``, where null is its own category. Duplicate rows count once. If there are no labels,
    every document scores 1/3.
    """
    inputs = documents.select(
        "doc_id", F.col("text").cast("string"), _metadata_tokens(metadata).alias("tags")
    )
    return fit_quality_model(
        sample_labelled_documents(inputs, labels, max_rows, max_bytes), rank, steps
    )
