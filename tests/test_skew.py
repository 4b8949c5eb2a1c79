"""Tests that splitting hot keys redistributes work without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forkcast.operators.joins import lookup_join
from forkcast.operators.profiles import (
    get_latest_records,
    recency_profiles,
    rolling_profiles,
)
from forkcast.operators.running import HistoryWindow, number_rows
from forkcast.operators.skew import find_slices, find_hot_keys
from tests.support import assert_same_rows, physical_plan, rows

ORDER = ["day", "id"]


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third share one hot key, a sixth have a null key, and half fall on the same day."""
    return spark.range(0, 6000, 1, 4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot \"key\"' WHEN id % 6 <> 1 THEN string(id % 997) END AS key",
        "if(hash(id) > 0, 7, pmod(hash(id), 50)) AS day",
        "nullif(id % 11, 0) AS amount",
        "string(pmod(hash(id, 1), 4)) AS kind",
    )


def with_history(history):
    amount = F.col("amount")
    columns = {
        "before": history.count(),
        "total": history.sum(amount),
        "last": history.previous(amount),
    }
    return history.attach({**columns, "same": history.count_equal(amount)})


@pytest.mark.parametrize("keys", [["key"], ["key", "kind"], []])
def test_sliced_history_matches_native_window(events, as_if_large, keys):
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events.withColumns(
        {
            "before": F.count("*").over(preceding_window),
            "total": F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)),
            "last": F.lag("amount").over(window),
            "same": F.count("*").over(preceding_window.partitionBy(*keys, "amount")),
        }
    )
    assert find_slices(events, [keys], ORDER)[0].cuts
    assert_same_rows(with_history(HistoryWindow(events, keys, ORDER)), expected_df)


@pytest.mark.parametrize("condition", ["amount <> 3", "id % 500 < 4"])
def test_filtered_history_window_matches_prefiltered_input(
    events, as_if_large, condition
):
    actual_df = with_history(
        HistoryWindow(events, "key", ORDER).where(F.expr(condition))
    ).where(condition)
    assert_same_rows(
        actual_df, with_history(HistoryWindow(events.where(condition), "key", ORDER))
    )


def test_slice_size_is_bounded_with_skewed_order_column(events, as_if_large):
    sliced_df = find_slices(events, ["key"], ORDER)[0].number(events)
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 6000 / 8
    )


def test_shared_sample_splits_hot_keys_for_multiple_groupings(events, as_if_large):
    for slices in find_slices(events, ["key", ["amount", "key"], "amount"], ORDER):
        sizes_df = slices.number(events).groupBy(*slices.keys, "_slice").count()
        assert sizes_df.agg(F.max("count")).first()[0] < 6000 / 8
        actual_df, expected_df = (
            with_history(HistoryWindow(events, slices.keys, ORDER, spec))
            for spec in (slices, None)
        )
        assert_same_rows(actual_df, expected_df)


def test_history_without_hot_keys_uses_single_shuffle(events):
    plan = physical_plan(
        with_history(HistoryWindow(events.where("length(key) <= 3"), "key", ORDER))
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_history_with_hot_key_shuffles_rows_once(events):
    plan = physical_plan(with_history(HistoryWindow(events, "key", ORDER)))
    assert plan.count("Exchange hashpartitioning(key") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_number_rows_avoids_single_partition(events, as_if_large):
    numbered_df = number_rows(events, "id", "place", start=1)
    assert "SinglePartition" not in physical_plan(numbered_df)
    assert numbered_df.where("place <> id + 1").isEmpty()


def test_get_latest_records_applies_group_limit_before_shuffle(events):
    assert "row_number(), 1, Partial" in physical_plan(
        get_latest_records(events, "key", ORDER)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(events, as_if_large, how):
    lookup_df = (
        events.where("key NOT LIKE '1%'").groupBy("key").agg(F.max("id").alias("top"))
    )
    assert_same_rows(
        lookup_join(events, lookup_df, "key", "id", how),
        events.join(lookup_df, "key", how),
    )


def test_only_hot_keys_are_salted(events, as_if_large):
    assert {key for key, _ in rows(find_hot_keys(events, "key", "id"))} == {
        None,
        'hot "key"',
    }


def test_null_join_keys_are_distributed_across_partitions(spark, as_if_large, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 8,
        }
    )
    requests_df = spark.range(9000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    joined_df = lookup_join(
        requests_df,
        spark.range(9000).selectExpr("id AS key", "1 AS found"),
        "key",
        "id",
    )
    null_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("found").isNull()))
        .collect()
    )
    assert (
        sum(count for _, count in null_counts) == 3000
        and max(count for _, count in null_counts) < 1500
    )


def test_lookup_table_is_broadcast_only_within_size_limit(events, settings):
    lookup_df = events.select("id", F.array_repeat("kind", 50).alias("padding"))
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.forkcast.broadcastBytes": 1_000_000,
        }
    )
    assert "SortMergeJoin" in physical_plan(lookup_join(events, lookup_df, "id", "day"))
    assert "SortMergeJoin" not in physical_plan(
        lookup_join(events, lookup_df.drop("padding"), "id", "day")
    )


@pytest.mark.parametrize("cut", [3, 33, 36, 39, 3000])
def test_rolling_profile_matches_profile_of_preceding_rows(events, as_if_large, cut):
    hot_key_df = events.where("id % 3 = 0")
    actual_df = rolling_profiles(
        hot_key_df, "key", "id", ["day"], ["kind"], block_rows=12
    ).where(F.col("id") == cut)
    expected_df = recency_profiles(
        hot_key_df.where(F.col("id") < cut), "key", "id", ["day"], ["kind"]
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
