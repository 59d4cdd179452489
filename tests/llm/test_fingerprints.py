"""Tests that compare bottom-k sketches with exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import fingerprints as prints
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, random_words, make_shingles
from tests.support import get_physical_plan, records, table


def compare_sketches(spark, text_pairs, k=128):
    left_sketch = F.col("first")
    right_sketch = F.col("second")
    pairs_df = table(spark, "one string, other string", *text_pairs).repartition(2)
    sketch_columns = {
        "first": prints.build_sketch(F.col("one"), k),
        "second": prints.build_sketch(F.col("other"), k),
    }
    return pairs_df.withColumns(sketch_columns).select(
        "*",
        prints.estimate_jaccard(left_sketch, right_sketch, k).alias("resemblance"),
        prints.estimate_containment(left_sketch, right_sketch, k).alias("containment"),
        prints.estimate_distinct_count(left_sketch, k).alias("distinct"),
        prints.sketch_from_hex(prints.sketch_to_hex(left_sketch)).alias("reread"),
    )


def test_estimates_are_exact_for_small_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        " ".join(random_words(1, 60)),
        " ".join(replace_words(random_words(1, 60), 2, 0)),
        "a b " * 9000,
    ]
    result_df = compare_sketches(
        spark, [(left, right) for left in texts for right in texts]
    )
    assert "Python" not in get_physical_plan(result_df)
    for row in records(result_df):
        left, right = make_shingles(row["one"]), make_shingles(row["other"])
        assert row["resemblance"] == pytest.approx(
            len(left & right) / len(left | right) if left | right else 1
        )
        assert row["containment"] == pytest.approx(
            len(left & right) / len(left) if left else 1
        )
        assert row["distinct"] == len(left)
        assert row["reread"] == row["first"]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    words = random_words(2, 12_000)
    text_pairs = [
        (" ".join(words[:stop]), " ".join(words[start:]))
        for stop, start in [(3000, 0), (8000, 4000), (5000, 6000)]
    ]
    for row in records(compare_sketches(spark, text_pairs, k=1024)):
        left = make_shingles(row["one"])
        right = make_shingles(row["other"])
        assert len(row["first"]) == 1024
        assert row["resemblance"] == pytest.approx(
            len(left & right) / len(left | right), abs=0.05
        )
        assert row["containment"] == pytest.approx(
            len(left & right) / len(left), abs=0.05
        )
        assert row["distinct"] == pytest.approx(len(left), rel=0.1)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = random_words(3, 5000)
    chunks = [
        ("book", " ".join(words[start : start + 504])) for start in range(0, 5000, 500)
    ]
    texts_df = table(
        spark,
        "key string, text string",
        *chunks,
        *chunks,
        (None, " ".join(words)),
        ("blank", None),
    )
    sketches_df = texts_df.select(
        "key", prints.build_sketch(F.col("text")).alias("hash")
    )
    merged = {
        row["key"]: row["hash"]
        for row in records(prints.merge_sketches_by_key(sketches_df, ["key"], "hash"))
    }
    assert merged["book"] == merged[None] and len(merged["book"]) == 128
    assert merged["blank"] == []
    assert prints.merge_sketches_by_key(sketches_df.limit(0), ["key"], "hash").isEmpty()
