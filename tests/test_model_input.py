import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from forkcast.operators.encoding import apply_encoders, compare_encoders, fit_encoders
from forkcast.operators.scaling import max_normalize, minmax_normalize, standardize
from forkcast.operators.splits import (
    add_class_weights,
    get_test_rows,
    holdout_latest,
    holdout_random,
    split_proportions,
)
from tests.support import rows


def names(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id int, name string")


def test_encoder_assigns_codes_in_code_point_order(spark):
    sorted_values = ["", "10", "9", "B", "a", "Ｎ", "🍜"]
    encoders = fit_encoders(names(spark, *reversed(sorted_values), "a", None), ["name"])
    assert rows(encoders, "code") == [
        ("name", value, code) for code, value in enumerate(sorted_values)
    ]


def test_unseen_value_raises_unless_configured_as_null(spark):
    encoders = fit_encoders(names(spark, "a", "b"), ["name"])
    new_df = names(spark, "b", "B")
    assert rows(apply_encoders(new_df, encoders, ["name"], "id", unseen="null")) == [
        (0, 1),
        (1, None),
    ]
    with pytest.raises(SparkRuntimeException, match="No code for name value 'B'"):
        apply_encoders(new_df, encoders, ["name"], "id").collect()


def test_new_value_shifts_subsequent_codes(spark):
    old, new = (
        fit_encoders(names(spark, *values), ["name"]) for values in ("acd", "abc")
    )
    assert [row[-1] for row in rows(compare_encoders(old, new))] == [
        "same",
        "added",
        "shifted",
        "removed",
    ]


def test_duplicate_of_holdout_row_stays_in_train(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (2, "a", 5), (3, "a", 1), (4, "b", 1)],
        "row_id int, name string, day int",
    )
    split_df = holdout_latest(df, "name", ["day", "row_id"])
    assert [row[-1] for row in rows(split_df)] == ["train", "test", "train", "test"]


@pytest.mark.parametrize(("size", "held_out"), [(15, 3), (4001, 801)])
def test_random_holdout_has_exact_size_and_is_independent_of_partitioning(
    spark, as_if_large, size, held_out
):
    df = spark.range(size).toDF("row_id")
    test_rows = rows(get_test_rows(holdout_random(df)))
    assert len(test_rows) == held_out
    assert test_rows == rows(
        get_test_rows(holdout_random(df.orderBy(F.desc("row_id")).repartition(7)))
    )
    assert test_rows != rows(get_test_rows(holdout_random(df, seed=1)))


def test_random_holdout_samples_uniformly_across_id_ranges(spark):
    split_df = holdout_random(spark.range(10_000).toDF("row_id"))
    fractions_df = split_df.groupBy(F.floor(F.col("row_id") / 2500)).agg(
        F.avg((F.col("split") == "test").cast("int"))
    )
    assert [fraction for _, fraction in fractions_df.collect()] == pytest.approx(
        [0.2] * 4, abs=0.04
    )


def test_class_weights_give_each_observed_class_equal_total_weight(spark):
    df = spark.createDataFrame(
        [("train", 0), ("train", 1), ("train", 1), ("test", 1)],
        "split string, label int",
    )
    assert rows(add_class_weights(df).select("label", "weight").distinct()) == [
        (0, 2.0),
        (1, 2 / 3),
    ]
    expected = [
        ("test", 1, 1, 0.25, 1.0),
        ("train", 0, 1, 0.75, 1.5),
        ("train", 1, 2, 0.75, 0.75),
    ]
    assert rows(split_proportions(df)) == expected


def test_standardize_uses_only_fit_rows_and_handles_constant_columns(spark):
    df = spark.createDataFrame(
        [(1.0, 0.1), (3.0, 0.1), (10.0, 1.1)], "x double, y double"
    )
    assert rows(standardize(df, ["x", "y"], df.where("x < 5"))) == [
        (-1, 0),
        (1, 0),
        (8, 1),
    ]
    assert rows(standardize(df, ["x", "y"], df.limit(0))) == [(None, None)] * 3


@pytest.mark.parametrize("normalize", [minmax_normalize, max_normalize])
def test_all_zero_column_normalizes_to_zero(spark, normalize):
    assert rows(
        normalize(spark.createDataFrame([(0.0,), (None,)], "x double"), "x", "y")
    ) == [(None, None), (0, 0)]
