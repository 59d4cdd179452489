"""Tests of the casting, window, aggregation and join operators against brute-force reference results."""

import re
from datetime import date
from decimal import Decimal
from itertools import product
from random import Random
from statistics import fmean, median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeloom.operators.aggregates import max_row_per_key, summarise_values
from lakeloom.operators.as_of import as_of_join
from lakeloom.operators.conform import conform_to_schema, newer_than
from lakeloom.operators.similarity import similar_text_join
from lakeloom.operators.timeline import Timeline
from lakeloom.schemas import DOUBLE, TIMESTAMP, STRING, make_schema
from tests.support import assert_rows, utc_timestamp, table


def test_conform_selects_and_renames_columns_and_nulls_invalid_casts(spark):
    df = table(
        spark,
        "id bigint, price string, seen string, day date, extra int",
        (7, "1.5", "2024-01-02T23:30:00-05:00", date(2024, 1, 2), 1),
        (None, "free", "soon", None, 2),
    )
    conformed_df = conform_to_schema(
        df,
        make_schema(key=STRING, price=DOUBLE, seen=TIMESTAMP, day=TIMESTAMP),
        {"key": "id"},
    )
    assert conformed_df.columns == ["key", "price", "seen", "day"]
    assert_rows(
        conformed_df,
        [
            ("7", 1.5, utc_timestamp("2024-01-03 04:30"), utc_timestamp("2024-01-02")),
            (None, None, None, None),
        ],
    )


def test_newer_than_is_exclusive_and_timezone_aware(spark):
    raw_timestamps = [
        "2024-01-02 09:00:00",
        "2024-01-02T04:00:00.000001-05:00",
        "2024-01-02T11:00:00+03:00",
        "later",
        None,
    ]
    df = table(spark, "seen string", *[(ts,) for ts in raw_timestamps])
    assert_rows(
        newer_than(df, "seen", utc_timestamp("2024-01-02 09:00")),
        [(raw_timestamps[1],)],
    )


def test_max_row_per_key_returns_entire_row(spark):
    rows = [("old", 1, 1), (None, 1, 2), ("z", 1, None), ("x", None, None)]
    df = table(spark, "note string, key int, rank int", *rows)
    assert_rows(
        max_row_per_key(df, ["key"], ["rank"], rows=F.count("*")),
        [(None, 1, 2, 3), ("x", None, None, 1)],
    )


def test_medians_are_exact(spark):
    rng = Random(0)
    prices_by_key = {
        "wide": [Decimal(rng.randrange(-(10**5), 10**7)) / 100 for _ in range(500)],
        "narrow": [Decimal(rng.randrange(10**6, 10**6 + 40)) / 100 for _ in range(201)],
        "pair": [Decimal(-1), Decimal(1000)],
        None: [Decimal(0)],
    }
    rows = [(key, price) for key, prices in prices_by_key.items() for price in prices]
    df = table(spark, "key string, price decimal(10,2)", *rows)
    expected = [
        (key, len(v), fmean(v), float(median(v)), fmean(p > 0 for p in v))
        for key, v in prices_by_key.items()
    ]
    assert_rows(
        summarise_values(df, ["key"], "price", paid=F.col("price") > 0), expected
    )


def test_timeline_matches_window_functions_and_splits_hot_key(spark, as_if_large):
    # Values are sparse, so some segments are all null and must propagate a value from another segment.
    hot_rows = [
        ("hot", step, step if step in (3, 4, 150, 280) else None) for step in range(300)
    ]
    df = table(
        spark,
        "key string, step int, value int",
        *hot_rows,
        ("cold", None, 1),
        ("cold", 1, None),
        ("cold", 2, 5)
    )
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("step")
    timeline = (
        Timeline.of(df, ["key"], ["step"])
        .with_previous("previous", value)
        .with_next("next", value)
        .with_running_count("seen", value > 3)
    )
    expected_df = df.select(
        "*",
        F.last(value, ignorenulls=True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous"),
        F.first(value, ignorenulls=True)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next"),
        F.count_if(value > 3).over(window).alias("seen"),
    )
    assert_rows(timeline.rows(), expected_df)
    assert (
        timeline.segmented.groupBy("_segment").count().agg(F.max("count")).first()[0]
        < 60
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_update(spark, forward, either_size):
    rng = Random(1)
    keys = ["hot", "hot", "hot", "cold", None]
    times = [None, *range(30)]
    rows = [(rng.choice([*keys, "no updates"]), rng.choice(times)) for _ in range(200)]
    updates = [
        (rng.choice(keys), rng.choice(times[::3]), update_id) for update_id in range(60)
    ]

    def find_nearest_update(key, time):
        candidates = [
            (t, n) for k, t, n in updates if None not in (key, time, t) and k == key
        ]
        if forward:
            return min(
                (update for update in candidates if update[0] >= time),
                default=(None, None),
            )
        return max(
            (update for update in candidates if update[0] <= time), default=(None, None)
        )

    joined_df = as_of_join(
        table(spark, "key string, time int", *rows),
        table(spark, "key string, since int, number int", *updates),
        ["key"],
        row_time="time",
        update_time="since",
        tie_break=["number"],
        forward=forward,
    )
    assert_rows(joined_df, [(*row, *find_nearest_update(*row)) for row in rows])


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_similarity_join_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = Random(max_edits)

    def generate_rows():
        return {
            (rng.randrange(2), "".join(rng.choices("aé𝒜", k=rng.randrange(10))))
            for _ in range(200)
        }

    probes, targets = generate_rows(), generate_rows()
    pairs = [
        (key, a, b, edit_distance(a, b))
        for (key, a), (target_key, b) in product(probes, targets)
        if key == target_key
    ]
    probe_df = table(spark, "key int, a string", *probes)
    target_df = table(spark, "key int, b string", *targets)
    matches_df = similar_text_join(probe_df, target_df, ["key"], "a", "b", max_edits)
    assert_rows(matches_df, [pair for pair in pairs if pair[-1] <= max_edits])
