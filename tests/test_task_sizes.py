"""Tests that the number of rows sorted per task stays bounded as the table grows."""

import pytest
from pyspark.sql import functions as F

from forkcast.operators.joins import lookup_join
from forkcast.operators.running import HistoryWindow
from tests.support import rows
from tests.test_shuffles import shuffle_inputs


@pytest.fixture
def facts(spark, monkeypatch):
    monkeypatch.setattr("forkcast.operators.skew.TASK_ROWS", 100, raising=False)
    return spark.range(2000).selectExpr("id", "id % 1000 AS key")


def max_partition_rows(df):
    return df.rdd.glom().map(len).max()


def test_history_partition_count_scales_with_row_count(facts):
    history = HistoryWindow(facts, "key", "id")
    counts_df = history.attach({"before": history.count()})
    assert max_partition_rows(counts_df) <= 200
    assert rows(counts_df) == [(n, n % 1000, n // 1000) for n in range(2000)]


def test_history_with_floating_point_key_uses_single_shuffle(facts, capsys):
    history = HistoryWindow(facts.withColumn("key", F.col("key") / 2), "key", "id")
    assert len(shuffle_inputs(history.attach({"before": history.count()}), capsys)) == 1


def test_history_sum_expression_is_evaluated_after_shuffle(facts, capsys):
    history = HistoryWindow(facts, "key", "id")
    (shuffled_columns,) = shuffle_inputs(
        history.attach({"total": history.sum(F.col("id") * 2)}), capsys
    )
    assert shuffled_columns.count("#") == len(facts.columns)


def test_large_lookup_join_partition_count_scales_with_fact_rows(
    spark, facts, as_if_large, capsys
):
    joined_df = lookup_join(
        facts,
        spark.createDataFrame([(n, -n) for n in range(999)], "key long, value long"),
        "key",
        "id",
    )
    assert (
        sum("_salt#" in columns for columns in shuffle_inputs(joined_df, capsys)) == 2
    )
    assert max_partition_rows(joined_df) <= 200
    assert rows(joined_df.select("id", "value")) == [
        (n, -(n % 1000) if n % 1000 < 999 else None) for n in range(2000)
    ]
