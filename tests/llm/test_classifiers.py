"""Gradient checks and holdout accuracy tests for the factorisation machine and the recurrent network."""

import random
import zlib
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import queries
from lakeloom.llm.quality import fit_quality_model, train_quality
from lakeloom.llm.recurrent import init_network, forward_pass
from lakeloom.llm.toxicity import STRIDE, WINDOW, fit_toxicity_model, train_toxicity
from lakeloom.llm.training import TrainingSample, sample_labelled_documents
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_words,
    write_tables,
)
from tests.support import records, sample_dir, table

LABELS_SCHEMA = "doc_id long, label int"
VOCABULARY = random_words("vocabulary", 300)

# Made-up words used as placeholders for insults.
INSULTS = ["zorblax", "zorblaxes", "quixwhy"]


def sample_vocabulary(seed: int, num_words: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=num_words)


def assert_gradient_matches(
    loss_fn: Callable[[], float], values: np.ndarray, gradient: np.ndarray
) -> None:
    for index in np.argsort(-np.abs(gradient), axis=None)[:5]:
        base_loss = loss_fn()
        values.flat[index] += 1e-7
        assert (loss_fn() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[index], rel=1e-3, abs=1e-5
        )
        values.flat[index] -= 1e-7


def test_rnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in init_network(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 3))
    lengths = np.array([6, 2, 0])
    d_outputs = rng.normal(size=3)
    gradients, d_inputs = forward_pass(weights, inputs, lengths, training=True)[1](
        d_outputs
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        assert_gradient_matches(
            lambda: forward_pass(weights, inputs, lengths)[0] @ d_outputs,
            values,
            gradient,
        )


def test_detects_insults_in_any_window_and_with_unseen_spellings():
    texts = [
        " ".join(
            sample_vocabulary(n, 40)
            + [INSULTS[n % 3]] * (n % 4 == 0)
            + sample_vocabulary(-n, n % 90)
        )
        for n in range(400)
    ]
    rows = pa.record_batch(
        {"text": texts, "label": [int(n % 4 == 0) for n in range(400)]}
    )
    model = fit_toxicity_model(TrainingSample(rows, 0.25), steps=120)
    clean_words = sample_vocabulary(999, 5000)
    positions = [0, STRIDE, WINDOW - 1, WINDOW, 2500, 5000]
    toxic_texts = [
        " ".join([*clean_words[:position], word, *clean_words[position:]])
        for position in positions
        for word in ("QUIXWHY!", "zorblax")
    ]
    assert model.scores(pa.array(toxic_texts)).min() > 0.5
    clean_scores = model.scores(pa.array([" ".join(clean_words), *EDGE_CASE_TEXTS]))
    assert clean_scores.max() < 0.5
    assert (
        model.scores(pa.array([" ".join([*clean_words, "zorblaxing"])]))[0]
        > 10 * clean_scores[0]
    )


@pytest.fixture(scope="module")
def interacting():
    """Return a model and holdout rows for a label that only a word-metadata interaction can predict."""
    texts = [
        " ".join(["left", "right"][n % 2 : n % 2 + 1] * 3 + sample_vocabulary(n, 4))
        for n in range(600)
    ]
    rows = pa.record_batch(
        {
            "text": texts,
            "tags": [str(n // 2 % 2) for n in range(600)],
            "label": [(n + n // 2) % 2 for n in range(600)],
        }
    )
    return fit_quality_model(TrainingSample(rows[:400], 0.5), steps=120), rows[400:]


def test_factorisation_machine_learns_word_metadata_interaction(interacting):
    model, holdout = interacting
    assert (
        np.mean(
            (model.scores(holdout["text"], holdout["tags"]) >= 0.5)
            == holdout["label"].to_numpy()
        )
        > 0.97
    )


def test_factorisation_machine_matches_pairwise_sum_and_numerical_gradients(
    interacting,
):
    trained_model, rows = interacting
    weights = {
        name: value.astype(float) for name, value in trained_model.weights.items()
    }
    model = type(trained_model)(trained_model.centres, trained_model.spreads, weights)
    features = model.features(rows["text"][:1], rows["tags"][:1])
    entries = list(zip(features.slots, features.values))
    factors = weights["factors"].T
    pairwise_sum = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(entries, 2)
    )
    assert model.logits(features) == pytest.approx(
        weights["bias"]
        + weights["linear"][features.slots] @ features.values
        + pairwise_sum
    )
    for name, gradient in model.gradients(features, np.ones(1)).items():
        assert_gradient_matches(
            lambda: model.logits(features)[0], weights[name], gradient
        )


def test_sample_respects_size_limits_and_removes_duplicates(spark):
    documents_df = table(
        spark,
        "doc_id long, text string",
        *[(n, " ".join(random_words(min(n, 200), 30))) for n in range(300)],
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        *[(n, int(n >= 200)) for n in range(300)],
        (None, 1),
        (1, None),
        (2, 7),
    )
    sample = sample_labelled_documents(
        documents_df, labels_df, max_rows=100, max_bytes=8000
    )
    assert sample.labels.sum() == 1
    assert (
        3500
        < sum(len(row["text"]) for row in sample.rows.to_pylist() if not row["label"])
        <= 4000
    )


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (3, 1), (3, 0), (1, 0), (4, 0), (6, 0), (5, None), (None, 1)]],
    ids=["none", "odd"],
)
def test_scores_edge_case_rows(spark, train, labels):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    documents_df = table(spark, DOCUMENTS_SCHEMA, *rows).withColumns(
        {"label": F.lit("x"), "draw": F.lit(1), "tags": F.lit(2)}
    )
    score_col = (
        train(documents_df, table(spark, LABELS_SCHEMA, *labels), steps=3)
        .score(F.col("text"))
        .alias("score")
    )
    scores = [row["score"] for row in records(documents_df.select(score_col))]
    assert len(scores) == len(rows) and all(0 < value < 1 for value in scores)
    assert labels or scores == pytest.approx([1 / 3] * len(rows))
    assert documents_df.where("doc_id > 99").select(score_col).collect() == []


@pytest.mark.parametrize(
    ("query", "name", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.98),
        (queries.toxicity_scores, "toxic", 5, 0, 0.93),
    ],
)
def test_predicts_true_labels_when_stored_holdout_labels_are_flipped(
    spark, tmp_path, query, name, folds, fold, accuracy
):
    documents, labels = (
        pq.read_table(f"{sample_dir('sf0.01')}/{table_name}.parquet").to_pylist()
        for table_name in ("documents", "labels")
    )
    holdout_ids = {
        row["doc_id"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    }
    flipped_labels = [
        (row["doc_id"], *[row[name] ^ (row["doc_id"] in holdout_ids)] * 2)
        for row in labels
    ]
    folder = write_tables(
        tmp_path,
        documents=[(row["doc_id"], row["text"]) for row in documents],
        labels=flipped_labels,
    )
    predictions = {row["doc_id"]: row for row in records(query(spark, folder))}
    assert (
        len(predictions) == len(documents)
        and {doc_id for doc_id, row in predictions.items() if row["held_out"]}
        == holdout_ids
    )
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"] == row[name]
                for row in labels
                if row["doc_id"] in holdout_ids
            ]
        )
        >= accuracy
    )
