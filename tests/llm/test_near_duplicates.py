"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import expected_sql, queries
from lakeloom.llm.min_max_hash import MinMaxHasher
from lakeloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from lakeloom.llm.words import build_shingle_sets
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_words,
    reference_components,
    random_words,
    make_shingles,
)
from tests.support import assert_matches_sql, assert_rows, sample_dir, table


def make_edge_case_texts() -> list[str | None]:
    shared_prefix = random_words("passage", 60)
    chain_words = random_words("road", 400)
    base_words = random_words("base", 150)
    word_lists = [
        *(shared_prefix + random_words(seed, 6 + seed % 12) for seed in range(40)),
        *(chain_words[start : start + 104] for start in range(0, 280, 13)),
        *(replace_words(base_words, 1 + seed % 5, seed) for seed in range(60)),
        *[base_words] * 40,
        # Pairs with a Jaccard similarity of exactly 0.75 and just below it.
        *(random_words("edge", 104)[:length] for length in (104, 79)),
        *(random_words("below", 104)[:length] for length in (104, 78)),
        *(
            replace_words(random_words("long", 30_000), edits, "long edits")
            for edits in (0, 300)
        ),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "É",
        "é",
        *map(" ".join, word_lists),
    ]


def test_shingle_set_sizes_match_reference():
    texts = [*make_edge_case_texts(), "a a a a a a a", "a b c d", "b a c d"]
    assert list(map(len, build_shingle_sets(pa.array(texts)[1:], 5))) == [
        len(make_shingles(text)) for text in texts[1:]
    ]


def test_signature_estimates_are_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHasher()
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (2000, 4), np.uint64)
    estimates = [
        np.mean(hasher.signature(union[:3]) == hasher.signature(union[1:]))
        for union in unions
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.003)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / hasher.size


def test_connected_components_match_brute_force(spark, as_if_large):
    texts = make_edge_case_texts()
    texts_by_id = dict(
        zip(np.random.default_rng(1).permutation(len(texts)).tolist(), texts)
    )
    shingles = {doc_id: make_shingles(text) for doc_id, text in texts_by_id.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 7 * len(shingles[a] & shingles[b])
        >= 3 * (len(shingles[a]) + len(shingles[b]))
        > 0
    ]
    component_ids = reference_components(shingles, edges)
    expected = [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]
    documents = table(
        spark, DOCUMENTS_SCHEMA, *texts_by_id.items(), (None, "one")
    ).repartition(3)
    assert_rows(
        cluster_near_duplicates(documents, tile_size=8),
        [*expected, (None, 1, None, True)],
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    words = random_words(1, 100)
    rows = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (2, " ".join(replace_words(words, 1, 0))),
        (3, None),
        (4, None),
        (None, "x"),
    ]
    documents = table(spark, "doc_id long, text string", *rows).withColumns(
        {"kept": F.lit("a"), "digest": F.lit("b")}
    )
    assert_rows(
        drop_near_duplicates(documents),
        [(*row, "a", "b") for row in (rows[0], *rows[3:])],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, DOCUMENTS_SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.text_near_duplicates(spark, data_dir),
        expected_sql.TEXT_NEAR_DUPLICATES,
        data_dir,
    )
