"""Tests that skew-aware joins match plain joins and distribute hot keys across partitions."""

from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakeloom.operators import hot_keys, key_filter
from lakeloom.operators.hot_keys import ROWS_PER_TASK, find_hot_keys
from lakeloom.operators.joins import enrich, lookup, skew_join, reconcile
from lakeloom.operators.key_filter import KeyFilter
from tests.support import assert_rows, get_physical_plan, settings, table

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    ROWS_PER_TASK: "500",
}


def make_skewed_df(spark, value_col, rows_per_key):
    """Build a ``(key, value)`` DataFrame with the given row count per key, including many exact duplicates."""
    rng = Random(value_col)
    rows = [
        (key, rng.randrange(20))
        for key, row_count in rows_per_key.items()
        for _ in range(row_count)
    ]
    return table(spark, f"key string, {value_col} int", *rows)


@pytest.fixture
def left(spark):
    return make_skewed_df(
        spark,
        "a",
        {
            "both": 60,
            "left": 90,
            "right": 1,
            "left only": 70,
            "plain": 2,
            "alone": 1,
            None: 50,
        },
    )


@pytest.fixture
def right(spark):
    return make_skewed_df(
        spark,
        "b",
        {"both": 40, "left": 1, "right": 80, "right only": 60, "plain": 3, None: 40},
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_skew_join_matches_plain_join(left, right, how, either_size):
    assert_rows(skew_join(left, right, ["key"], how), left.join(right, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(left, right, how, either_size):
    assert_rows(lookup(left, right, ["key"], how), left.join(right, "key", how))


def test_wrong_hot_key_estimate_does_not_affect_result(spark, left, right, as_if_large):
    unrepresentative_df = make_skewed_df(
        spark, "a", {"plain": 200, "alone": 200, "right only": 200, "absent": 200}
    )
    assert_rows(
        enrich(left, right, ["key"], like=unrepresentative_df),
        left.join(right, "key", "left"),
    )


def test_all_hot_keys_are_salted_when_too_many_to_broadcast(
    left, right, as_if_large, monkeypatch
):
    monkeypatch.setattr(hot_keys, "BROADCAST_KEYS", 1)
    slice_counts_df = find_hot_keys(["key"], left, right).with_slices(
        left.select("key").union(right.select("key")).distinct()
    )
    assert "Broadcast" not in get_physical_plan(slice_counts_df)
    salted_keys_df = slice_counts_df.where("_slices[0] * _slices[1] > 1").select("key")
    assert_rows(
        salted_keys_df,
        [("both",), ("left",), ("right",), ("left only",), ("right only",)],
    )
    assert_rows(
        skew_join(left, right, ["key"], "full"), left.join(right, "key", "full")
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_join_distributes_hot_key_across_partitions(spark, hot_key):
    id_col = F.col("id")
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(id_col < 10_000, hot_key).otherwise(id_col)
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = skew_join(
            skewed_df, spark.range(20_000).toDF("key"), ["key"], "full"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 12


def test_task_retries_do_not_drop_or_duplicate_rows(left, right, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    joined_df = skew_join(
        left.mapInArrow(fail_first_attempt, left.schema), right, ["key"], "full"
    )
    assert_rows(
        joined_df.mapInArrow(fail_first_attempt, joined_df.schema),
        left.join(right, "key", "full"),
    )


def test_joins_respect_broadcast_threshold(spark, left, right):
    assert "BroadcastHashJoin" in get_physical_plan(lookup(left, right, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(
            lookup(left, right, ["key"])
        ) + get_physical_plan(enrich(left, right, ["key"]))


def test_reconcile_coalesces_columns_preferring_primary(spark):
    primary_df = table(
        spark,
        "id int, name string, seat string",
        (1, "Ada", "1A"),
        (2, None, "2B"),
        (None, "Eli", "3C"),
    )
    fallback_df = table(
        spark,
        "id int, name string, paid int",
        (1, "ADA", 10),
        (2, "Bo", 20),
        (None, "Ira", 30),
    )
    expected = [
        (1, "Ada", "1A", 10),
        (2, "Bo", "2B", 20),
        (None, "Eli", "3C", None),
        (None, "Ira", None, 30),
    ]
    assert_rows(reconcile(primary_df, fallback_df, ["id"]), expected)


def test_unsafe_full_joins_are_rejected(left, right):
    with pytest.raises(ValueError, match="cannot be a 'full' join"):
        lookup(left, right, ["key"], "full")
    with pytest.raises(ValueError, match="true keys"):
        skew_join(left, right, ["key"], "full", like=left)


def test_key_filter_splits_rows_without_shuffle(spark, left, as_if_large):
    bitmap_filter = KeyFilter.of(
        table(spark, "key string", ("plain",), (None,), ("absent",)), ["key"]
    ).stored()
    is_match = F.col("key").eqNullSafe("plain") | F.isnull("key")
    assert_rows(bitmap_filter.inside(left), left.where(is_match))
    assert_rows(bitmap_filter.outside(left), left.where(~is_match))
    assert "hashpartitioning" not in get_physical_plan(bitmap_filter.outside(left))


def test_overloaded_key_filter_stays_bounded_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 8)
    bitmap_filter = KeyFilter.of(spark.range(400), ["id"])
    all_ids_df = spark.range(2000)
    matched_ids, unmatched_ids = (
        {row.id for row in filter_fn(all_ids_df).collect()}
        for filter_fn in (bitmap_filter.inside, bitmap_filter.outside)
    )
    assert bitmap_filter.words.count() == 8
    assert (
        matched_ids > set(range(400))
        and unmatched_ids == set(range(2000)) - matched_ids
        and unmatched_ids
    )


def test_key_filter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        KeyFilter.of(spark.range(3), ["id"]).inside(table(spark, "id int", (1,)))
