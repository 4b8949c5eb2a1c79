"""Tests for metrics, distributions and text search, using inputs small enough to verify by hand."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkcast.operators.distributions import (
    box_stats,
    grouped_density,
    histogram,
    add_log_position,
)
from forkcast.operators.metrics import (
    accuracy,
    classification_report,
    confusion_matrix,
    threshold_sweep,
)
from forkcast.operators.search import find_substring_matches
from tests.support import physical_plan, rows


def scored(spark, *pairs):
    return spark.createDataFrame(
        [("test", *pair) for pair in pairs], "split string, label int, prediction int"
    )


def test_precision_is_zero_for_never_predicted_class(spark):
    report_df = classification_report(
        scored(spark, (0, 1), (1, 1), (1, 1), (1, 1)), ("no", "yes")
    )
    assert {row.line: row[1:5] for row in report_df.collect()} == {
        "no": (0, 0, 0, 1),
        "yes": pytest.approx((0.75, 1, 6 / 7, 3)),
        "macro avg": pytest.approx((0.375, 0.5, 3 / 7, 4)),
        "weighted avg": pytest.approx((0.5625, 0.75, 9 / 14, 4)),
    }


def test_confusion_matrix_includes_empty_cells_and_groups(spark):
    matrix_df = confusion_matrix(scored(spark, (0, 1)), "split", ("test", "train"))
    assert [row[-1] for row in rows(matrix_df)] == [0, 1, 0, 0, 0, 0, 0, 0]


def test_balanced_accuracy_ignores_absent_label(spark):
    assert rows(accuracy(scored(spark, (1, 1), (1, 0)))) == [(2, 0.5, 0.5)]


def test_threshold_sweep_computes_confusion_counts_for_each_score(spark, as_if_large):
    df = spark.range(500).selectExpr("id / 10 AS score", "int(id % 2) AS label")
    assert [row[1:5] for row in rows(threshold_sweep(df, "score"))] == [
        (250 - i // 2, 250 - (i + 1) // 2, i // 2, (i + 1) // 2) for i in range(500)
    ]


def make_grouped_df(spark, **groups):
    return spark.createDataFrame(
        [(name, x) for name, xs in groups.items() for x in xs], "name string, x double"
    )


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    df = make_grouped_df(
        spark, a=[0.0, 0.0, 0.0, 100.0], b=[-50.0, 1.0, 2.0, 3.0, 4.0, None]
    )
    assert rows(box_stats(df, "x", "name", ["a", "b", "c"])) == [
        ("a", 4, 0, 0, 25, 0, 25, 0, 1),
        ("b", 5, 1, 2, 3, 1, 4, 1, 0),
    ]


def test_density_integrates_to_one_and_skips_constant_groups(spark):
    curve = grouped_density(
        make_grouped_df(spark, a=[0.0, 1.0, 1.0, 4.0], b=[0.1] * 3), "x", "name", cut=6
    ).toPandas()
    assert set(curve.name) == {"a"} and len(curve) == 100
    assert curve.density.sum() * np.ptp(curve.x) / 99 == pytest.approx(1)


def test_log_position_is_null_for_zero(spark):
    assert rows(
        add_log_position(make_grouped_df(spark, a=[0.0, 0.01]), "x", "log")
    ) == [("a", 0, None), ("a", 0.01, -2)]


def test_histogram_handles_varying_constant_and_all_null_columns(spark):
    df = spark.createDataFrame(
        [(0, 7, None), (4, 7, None), (None, 7, None)], "a int, b int, c int"
    )
    assert rows(histogram(df, ["a", "b", "c"], bins=2)) == [
        ("a", 0, 0, 2, 1),
        ("a", 1, 2, 4, 1),
        ("b", 0, 6.5, 7, 0),
        ("b", 1, 7, 7.5, 3),
    ]


def test_substring_search_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    texts = [
        "",
        "a" * 70,
        *("".join(rng.choices("aab%🍜", k=rng.randrange(40))) for _ in range(60)),
    ]
    fragments = {
        text[start : start + rng.randrange(1, 70)]
        for text in texts
        for start in range(0, len(text), 5)
    }
    fragments |= {"zzzz", "a" * 71, "a_", ".*"}
    matches_df = find_substring_matches(
        spark.createDataFrame(
            [(fragment,) for fragment in fragments], "fragment string"
        ),
        spark.createDataFrame(list(enumerate(texts)), "id int, body string"),
        F.col("body"),
        "id",
    )
    assert "NestedLoop" not in physical_plan(matches_df)
    assert rows(matches_df) == sorted(
        (fragment, i)
        for fragment in fragments
        for i, text in enumerate(texts)
        if fragment in text
    )
