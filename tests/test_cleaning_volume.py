"""Tests that cleaning statistics are computed in a single pass over only the required columns."""

import statistics

import pytest
from pyspark.sql import functions as F

from forkcast.operators.cleaning import column_modes, impute_by_band
from forkcast.operators.quantiles import RankIndex
from tests.support import rows


def test_band_medians_scan_each_record_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    scores = [10 + i % 37 / 10_000 for i in range(200)] + [None]

    def read_record(index):
        read_count.add(1)
        return scores[index], "A"

    records = (
        spark.sparkContext.parallelize(range(len(scores)), 2)
        .map(read_record)
        .toDF("score double, grade string")
    )
    imputed_df = impute_by_band(records, "score", "grade", {"A": (0, 14)})
    assert read_count.value == len(scores)
    assert [score for score, _ in rows(imputed_df)] == pytest.approx(
        sorted([*scores[:-1], statistics.median(scores[:-1])])
    )


def test_rank_index_on_value_counts_matches_raw_rows(spark):
    df = spark.range(500).selectExpr("1 + nullif(id * id % 41, 2) / 1e6 AS x")
    raw_index = RankIndex(df, ["x"])
    weighted_index = RankIndex(df.groupBy("x").count(), ["x"], "count")
    assert weighted_index.sizes == raw_index.sizes
    assert weighted_index.quantiles([0, 0.3, 0.5, 1]) == raw_index.quantiles(
        [0, 0.3, 0.5, 1]
    )


def test_column_modes_ignore_nulls_and_break_ties_by_smallest_value(spark):
    data = [("b", None, None), ("a", None, None), ("b", "z", None), ("a", None, None)]
    df = spark.createDataFrame(data, "count string, value string, empty string")
    assert column_modes(df, df.columns) == {"count": "a", "value": "z", "empty": None}
    assert column_modes(df, []) == {}
