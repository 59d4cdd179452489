"""Tests for retrieval-based packing: tokenization, the BM25 index and context windows."""

import math
import os
import random
import re
import time
import timeit
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeloom.llm.anchors import anchor_slots, shard_id_from_text
from lakeloom.llm.bm25 import (
    ShardIndex,
    compute_corpus_statistics,
    compute_shard_frequencies,
)
from lakeloom.llm.packing import pack_by_retrieval
from lakeloom.llm.terms import hash_terms, hash_term_occurrences
from lakeloom.llm.tokens import Encoder
from lakeloom.llm.words import Words, normalise_words
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, random_words
from tests.support import get_physical_plan, records, table

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    ), Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = WORD_BPE) -> list[int]:
    return [*encoders(name)[1].encode(text or "", add_special_tokens=False).ids, 2]


def make_topic_text(topic: int, seed: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            random_words(f"topic {topic}", 40) + ["the", "of"] * 10, k=30
        )
    )


def group_by_sequence(pieces: list[dict]) -> list[list[dict]]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    return list(sequences.values())


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=strategies.lists(
        strategies.text() | strategies.text("aAsStéÉßÿ×'.,<|1 \n\x1ć"),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    column = pa.array([*texts, None, "a<|endoftext|>b dogs' it's"])
    ids, offsets = encoders(name)[0].encode(column, Words.of(column), 2)
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in column.to_pylist()
    ]


@pytest.mark.parametrize("other_terms", [0, 60_000])
def test_scores_match_bm25_formula(spark, monkeypatch, other_terms):
    # Lower the common-term limit so that both counting paths contribute to the scores.
    monkeypatch.setattr("lakeloom.llm.bm25._COMMON_TERMS", 20)
    texts = [make_topic_text(n % 3, n) + " the" * n for n in range(12)]
    texts[11] += "".join(f" w{n}" for n in range(other_terms))
    sharded_df = table(
        spark,
        "shard int, text string",
        *[(n // 8, text) for n, text in enumerate(texts)],
    ).repartition(3)
    statistics = compute_corpus_statistics(sharded_df)
    frequencies = (
        compute_shard_frequencies(sharded_df, statistics, 2)
        .where("shard = 0")
        .toArrow()["frequencies"][0]
        .values
    )
    term_counts = [Counter(text.split()) for text in texts]

    def bm25_weight(term: str, counts: Counter) -> float:
        doc_freq = sum(term in other for other in term_counts)
        length_norm = 1.2 * (
            0.25
            + 0.75 * counts.total() / np.mean([other.total() for other in term_counts])
        )
        return (
            math.log(1 + (12 - doc_freq + 0.5) / (doc_freq + 0.5))
            * counts[term]
            * 2.2
            / (counts[term] + length_norm)
        )

    scores = ShardIndex(Words.of(pa.array(texts[:8])), statistics, frequencies).scores(
        0
    )
    assert scores[1:] == pytest.approx(
        [
            sum(bm25_weight(term, counts) for term in term_counts[0])
            for counts in term_counts[1:8]
        ],
        rel=1e-5,
    )


def test_retrieval_uses_all_terms_of_seed_document(spark):
    repeated_terms, other_terms = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in (("a", 32), ("b", 90))
    )
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        (0, f"{repeated_terms} {repeated_terms} {other_terms}"),
        (1, repeated_terms),
        (2, other_terms),
    )
    (window,) = group_by_sequence(
        records(pack_by_retrieval(documents, get_tokenizer_path(WORD_BPE), end_id=2))
    )
    assert [piece["doc_id"] for piece in window] == [0, 2, 1]


def test_packs_every_token_exactly_once_without_gaps(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(make_topic_text(n % 5, n) for n in range(90))]),
        (20, "again"),
        (20, "again"),
        (None, "no id"),
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, *rows).withColumns(
        {"ids": F.lit(0), "offset": F.lit("x")}
    )
    pieces = records(
        pack_by_retrieval(
            documents,
            get_tokenizer_path(WORD_BPE),
            end_id=2,
            window=256,
            shard_documents=40,
        )
    )

    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )
    window_sizes = []
    for sequence in group_by_sequence(pieces):
        end_offsets = np.cumsum([piece["length"] for piece in sequence]).tolist()
        assert [piece["offset"] for piece in sequence] == [0, *end_offsets[:-1]]
        window_sizes.append(end_offsets[-1])
    assert max(window_sizes) == 256 and sum(size < 256 for size in window_sizes) <= 3


def test_windows_group_by_topic_and_can_separate_duplicates(spark):
    rows = [(doc_id, make_topic_text(doc_id % 6, doc_id)) for doc_id in range(240)] * 2
    pieces_df = pack_by_retrieval(
        table(spark, DOCUMENTS_SCHEMA, *rows),
        get_tokenizer_path(WORD_BPE),
        end_id=2,
        window=256,
        separate_copies=True,
    )
    windows = [
        [piece["doc_id"] for piece in sequence]
        for sequence in group_by_sequence(records(pieces_df))
    ]
    assert (
        np.mean([len({doc_id % 6 for doc_id in window}) == 1 for window in windows])
        > 0.85
    )
    assert sum(len(set(window)) < len(window) for window in windows) <= 1


def test_colocates_related_documents_with_many_shards(spark):
    rows = [(doc_id, make_topic_text(doc_id % 100, doc_id)) for doc_id in range(2000)]
    documents = table(spark, DOCUMENTS_SCHEMA, *rows)
    shard = shard_id_from_text(
        documents, compute_corpus_statistics(documents).anchor_shares, 100
    )
    assignments = records(documents.select("doc_id", shard.alias("shard")))
    topic_shard_counts = Counter(
        (row["doc_id"] % 100, row["shard"]) for row in assignments
    )
    # With random sharding, only one document in six would share a shard with another on the same topic.
    assert sum(count for count in topic_shard_counts.values() if count > 1) > 0.6 * len(
        rows
    )


@pytest.mark.parametrize("copied", [make_topic_text(0, 0), None])
def test_heavily_duplicated_text_does_not_skew_shards(spark, copied):
    rows = [
        (doc_id, make_topic_text(doc_id, doc_id) if doc_id % 3 else copied)
        for doc_id in range(3000)
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, *rows)
    shard = shard_id_from_text(
        documents, compute_corpus_statistics(documents).anchor_shares, 20
    )
    shard_sizes = Counter(
        row["shard"] for row in records(documents.select(shard.alias("shard")))
    )
    assert (
        shard_sizes.keys() == set(range(20))
        and max(shard_sizes.values()) < 2.3 * len(rows) / 20
    )


def test_anchor_slots_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "...", *(make_topic_text(n % 2, n) for n in range(10))]
    unbatched_slots = [
        anchor_slots(pa.array([text], pa.string())).item() for text in texts
    ]
    assert anchor_slots(pa.array(texts)).tolist() == unbatched_slots


def test_empty_input_returns_no_pieces(spark):
    assert pack_by_retrieval(
        table(spark, DOCUMENTS_SCHEMA), get_tokenizer_path(WORD_BPE), end_id=2
    ).isEmpty()


def test_each_task_uses_at_most_one_python_worker(spark):
    documents = table(
        spark,
        DOCUMENTS_SCHEMA,
        *[(doc_id, make_topic_text(doc_id % 2, doc_id)) for doc_id in range(8)],
    )
    plan = get_physical_plan(
        pack_by_retrieval(
            documents, get_tokenizer_path(WORD_BPE), end_id=2, shard_documents=4
        )
    )
    operators = re.findall(
        r"^\(\d+\) \w*?(ArrowEvalPython|MapInArrow|Exchange|Scan)", plan, re.MULTILINE
    )
    stages = re.split("Exchange|Scan", " ".join(operators))
    assert max(len(stage.split()) for stage in stages) == 1


def test_scoring_speed_on_executor_is_comparable_to_driver(spark):
    texts = [
        " ".join(f"w{word}" for word in random.Random(seed).sample(range(8000), 300))
        for seed in range(2000)
    ]
    statistics = compute_corpus_statistics(
        table(spark, DOCUMENTS_SCHEMA, (0, texts[0]))
    )

    def measure_scoring_time(_=None) -> float:
        index = ShardIndex(
            Words.of(pa.array(texts)), statistics, pa.array([{"term": 0, "holders": 1}])
        )
        return min(
            timeit.repeat(
                lambda: index.scores(0), timer=time.thread_time, repeat=7, number=100
            )
        )

    assert (
        spark.sparkContext.parallelize([0], 1).map(measure_scoring_time).first()
        < 3 * measure_scoring_time()
    )


def test_reads_input_once_for_statistics_and_once_for_packing(spark, monkeypatch):
    monkeypatch.setattr("lakeloom.llm.bm25._OPENINGS", 0)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read_text(doc_id):
        read_count.add(1)
        return f"text {doc_id % 3}"

    documents = spark.range(10).select(
        F.col("id").alias("doc_id"), read_text("id").alias("text")
    )
    assert (
        len(
            records(
                pack_by_retrieval(documents, get_tokenizer_path(WORD_BPE), end_id=2)
            )
        )
        == 10
    )
    assert read_count.value == 2 * 10


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=strategies.lists(
        strategies.text() | strategies.text("aAÉİẞ.«… \n\x00\x1c", max_size=60),
        max_size=4,
    )
)
def test_term_occurrence_hashes_match_normalised_word_hashes(texts):
    column = pa.array(
        ["cut off", *texts, None, "", "a" * 16 + " " + "a" * 17 + " " + "a" * 24]
    )[1:]
    words = Words.of(column)
    terms = normalise_words(words.vocabulary).take(words.codes)
    row_indices, hashes = hash_term_occurrences(column)
    assert (
        row_indices.tolist() == words.owners().tolist()
        and hashes.tolist() == hash_terms(terms).tolist()
    )
    assert len(set(hashes.tolist())) == len(terms.unique())


def test_encoder_caches_words_across_shards(monkeypatch):
    encoder = Encoder(Path(get_tokenizer_path(WORD_BPE)).read_text(encoding="utf-8"))
    cache_misses = []
    original_encode = encoder._of_letter_runs
    monkeypatch.setattr(
        encoder,
        "_of_letter_runs",
        lambda runs: cache_misses.extend(runs.to_pylist()) or original_encode(runs),
    )
    for text in "Harbour lights, harbour walls.", "Walls of the harbour!":
        column = pa.array([text])
        assert encoder.encode(column, Words.of(column), 2)[
            0
        ].tolist() == reference_token_ids(text)
    assert cache_misses == ["harbour", "lights", "walls", "of", "the"]


@pytest.mark.parametrize("hash_bits", [3, 62])
def test_token_ids_are_correct_with_full_cache_or_hash_collisions(
    monkeypatch, hash_bits
):
    monkeypatch.setattr("lakeloom.llm.tokens._MEMO_BYTES", 2000)
    monkeypatch.setattr(
        "lakeloom.llm.tokens.hash_terms", lambda runs: hash_terms(runs) % 2**hash_bits
    )
    encoder = Encoder(Path(get_tokenizer_path(WORD_BPE)).read_text(encoding="utf-8"))
    for text in (make_topic_text(n % 20, n) for n in range(40)):
        column = pa.array([text], pa.large_string())
        assert encoder.encode(column, Words.of(column), 2)[
            0
        ].tolist() == reference_token_ids(text)
    assert (
        encoder._known.cast(pa.binary()).total_values_length
        + encoder._known_ids.total_values_length
        <= 2000
    )
