"""Shared classifier training utilities: size-limited sampling of labelled texts and the Adam optimiser."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import union_all
from lakeloom.llm.batches import chunk_text_batches
from lakeloom.llm.words import build_shingle_sets
from lakeloom.storage.scratch import materialize

_CLASSES = (0, 1)


@dataclass(frozen=True)
class TrainingSample:
    """Sampled rows with ``text`` and ``label``, and the smoothed positive-class prior over all labels."""

    rows: pa.RecordBatch
    prior: float

    @property
    def labels(self) -> np.ndarray:
        return self.rows["label"].to_numpy()

    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.rows)

    def minibatches(
        self, steps: int, batch_size: int, rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield class-balanced batches of row indices, with loss weights that sum to 1.

        Each class is weighted by the square root of its prior to avoid under- or overweighting the minority class.
        """
        indices_by_class = [np.flatnonzero(self.labels == label) for label in _CLASSES]
        weights = np.repeat(
            np.sqrt([1 - self.prior, self.prior], dtype=np.float32), batch_size // 2
        )
        weights /= weights.sum()
        for _ in range(steps):
            yield np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in indices_by_class]
            ), weights


def _drop_near_duplicates(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Drop near-duplicates within each class so that repeated texts are not overweighted in training.

    A row is a near-duplicate if most of its smallest shingle hashes were already seen with the same label.
    """
    seen, is_new = set(), []
    for batch in chunk_text_batches([rows]):
        for shingles, label in zip(
            build_shingle_sets(batch["text"], 5), batch["label"].to_pylist()
        ):
            signature = {(label, shingle) for shingle in shingles[:16].tolist()}
            is_new.append(len(signature & seen) <= 0.6 * len(signature))
            seen |= signature
    return rows.filter(pa.array(is_new, pa.bool_()))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample whole documents by id hash, limiting each class to half of ``max_rows`` and ``max_bytes``.

    Args:
        documents: ``doc_id``, ``text`` and any other model input columns.
        labels: ``(doc_id, label)``. Labels other than 0 and 1 are ignored; conflicting labels resolve to 1.
    """
    label, row_hash = F.col("label"), F.col("draw")
    valid_labels = (
        labels.where(label.isin(*_CLASSES))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    prior = valid_labels.agg((F.count_if(label == 1) + 1) / (F.count("*") + 3)).first()[
        0
    ]
    sampled_labels = union_all(
        valid_labels.where(label == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for value in _CLASSES
    )
    sampled = (
        documents.join(F.broadcast(sampled_labels), "doc_id")
        .withColumns(
            {
                "draw": F.xxhash64("doc_id", "text"),
                "bytes": F.zeroifnull(F.octet_length("text")),
            }
        )
        .where(F.col("bytes") <= max_bytes // 8)
    )
    sampled = materialize(sampled.dropDuplicates(["draw"]), "sample")

    bytes_by_class, cutoffs = [0, 0], [0, 0]
    for row in (
        sampled.select(label, row_hash, "bytes").orderBy(row_hash).take(max_rows)
    ):
        bytes_by_class[row.label] += row.bytes
        if bytes_by_class[row.label] <= max_bytes // 2:
            cutoffs[row.label] = row.draw
    table = (
        sampled.where(row_hash <= F.when(label == 0, cutoffs[0]).otherwise(cutoffs[1]))
        .toArrow()
        .sort_by("draw")
    )
    batch = pa.record_batch([column.combine_chunks() for column in table], table.schema)
    return TrainingSample(_drop_near_duplicates(batch), prior)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Updates named arrays in place, with per-array learning rates that decay to zero over ``steps``."""

    def __init__(
        self,
        parameters: Mapping[str, np.ndarray],
        learning_rates: Mapping[str, float],
        steps: int,
    ):
        self._parameters = parameters
        self._rates = learning_rates
        self._steps = steps
        self._done = 0
        self._means = {name: np.zeros_like(param) for name, param in parameters.items()}
        self._squares = {
            name: np.zeros_like(param) for name, param in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        remaining_fraction = 1 - self._done / self._steps
        self._done += 1
        scale = (
            min(1.0, 2 * remaining_fraction)
            * (1 - 0.99**self._done) ** 0.5
            / (1 - 0.9**self._done)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            param = self._parameters[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= (
                self._rates[name]
                * scale
                * first_moment
                / (np.sqrt(second_moment) + 1e-5)
            )
