"""Tests for source mixing: per-source targets, block sizes and proportional interleaving."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lakeloom.llm.mixing import allocate_capped_shares, plan_mix
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_words,
    split_words,
)
from tests.support import assert_rows, records, table

SOURCE_COUNTS = {"B": 3, "a": 150, "b": 60, "é": 50, None: 40}
ROWS = [
    (
        1000 * source_index + n,
        " ".join(random_words((source_index, n), 5 + n % 40)),
        "en",
        source,
    )
    for source_index, (source, count) in enumerate(SOURCE_COUNTS.items())
    for n in range(count)
]
ROWS += [
    *((9000 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (None, "long " * 900, None, "b"),
    ROWS[0],
]


def make_mix_plan(documents):
    return plan_mix(documents, (3, 1, 2), volume=1.5, max_epochs=2, block_size=16)


@pytest.fixture(scope="module")
def documents(spark):
    return table(spark, DOCUMENTS_SCHEMA, *ROWS).withColumns(
        {name: F.lit(7) for name in ("size", "row_key", "times", "epoch")}
    )


@pytest.fixture(scope="module")
def mix(documents):
    return make_mix_plan(documents)


def test_redistributes_excess_until_no_cap_is_exceeded():
    weights = list(map(Fraction, (3, 1, 2, 0)))
    assert allocate_capped_shares(Fraction(120), weights, [10, 500, 50, 9]) == [
        10,
        60,
        50,
        0,
    ]
    assert allocate_capped_shares(Fraction(900), weights, [10, 500, 0, 9]) == [
        10,
        500,
        0,
        0,
    ]


def test_each_source_meets_target_regardless_of_partitioning(documents, mix):
    usage = records(mix.usage())
    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    sizes = [
        sum(len(split_words(row[1])) for row in ROWS if row[3] == source)
        for source in SOURCE_COUNTS
    ]
    targets = allocate_capped_shares(
        Fraction(3, 2) * sum(sizes),
        list(map(Fraction, (3, 1, 2, 3, 1))),
        [2 * size for size in sizes],
    )
    for source, size, target in zip(SOURCE_COUNTS, sizes, targets):
        source_rows = [row for row in usage if row["source"] == source]
        assert {(row["source_size"], row["target"]) for row in source_rows} == {
            (size, float(target))
        }
        assert sum(row["taken"] for row in source_rows) == round(target)
        assert all(
            target // size * row["size"]
            <= row["taken"]
            <= -(-target // size) * row["size"]
            for row in source_rows
        )
    assert_rows(make_mix_plan(documents.repartition(5)).usage(), usage)


def test_blocks_have_equal_size_and_every_prefix_preserves_source_proportions(mix):
    blocks = defaultdict(list)
    for piece in records(mix.pieces.orderBy("slot", "offset")):
        assert piece["offset"] == sum(
            previous["length"] for previous in blocks[piece["slot"]]
        )
        blocks[piece["slot"]].append(piece)
    assert sum(
        sum(piece["length"] for piece in block) != 16 for block in blocks.values()
    ) <= len(SOURCE_COUNTS)
    assert all(
        len({piece["source"] for piece in block}) == 1 for block in blocks.values()
    )

    schedule = [block[0]["source"] for block in blocks.values()]
    totals = Counter(schedule)
    running_counts = Counter()
    for count, source in enumerate(schedule, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - count * total / len(schedule)) < 5
            for name, total in totals.items()
        )


def test_whole_document_repeat_counts_match_rounded_usage(documents, mix):
    expected = Counter()
    for row in records(mix.usage().where("size > 0")):
        expected[row["doc_id"]] += (2 * row["taken"] + row["size"]) // (2 * row["size"])
    mixed_df = mix.whole_documents(documents)
    assert mixed_df.columns == documents.columns
    assert Counter(row["doc_id"] for row in records(mixed_df)) == expected


def test_empty_input_returns_empty_mix(spark):
    assert make_mix_plan(table(spark, DOCUMENTS_SCHEMA)).usage().isEmpty()
