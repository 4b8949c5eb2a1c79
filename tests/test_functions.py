from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from forkcast.functions.dates import parse_timestamp
from forkcast.functions.numbers import (
    inverse_decay,
    parse_number,
    safe_divide,
    deterministic_uniform,
)
from forkcast.functions.text import (
    WHITE_SPACE,
    array_mode,
    equals_flag,
    map_values,
    match_form,
    pattern_flag,
    strip,
)
from forkcast.plans.serving import (
    CRITICAL_TEXT,
    NOT_CRITICAL_TEXT,
    UNKNOWN_NAME_TEXT,
    prediction_text,
)


def apply_to_values(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_strip_removes_only_unicode_whitespace(spark):
    texts = [f"{space}a b" for space in WHITE_SPACE] + [
        f"a b{space}" for space in WHITE_SPACE
    ]
    texts += ["", WHITE_SPACE, "~a ", "é", " 🍜\u3000", "\u200bzero width\u200b"]
    assert apply_to_values(spark, strip, [*texts, None]) == [
        *(text.strip(WHITE_SPACE) for text in texts),
        None,
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "007": 7.0,
        " 12.5\t": 12.5,
        "-1": -1.0,
        "+9": 9.0,
        "1e1": 10.0,
        ".5": 0.5,
        "5.\r\n": 5.0,
    }
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "1_0",
        "1,5",
        "0x1p3",
        "１２",
        "\u00a012",
        None,
    ]
    assert apply_to_values(spark, parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_timestamp_accepts_only_valid_timestamps_in_feed_format(spark):
    valid = {
        "1900-01-01T00:00:00.000": datetime(1900, 1, 1),
        "2024-02-29T23:59:59.999": datetime(2024, 2, 29, 23, 59, 59, 999_000),
        "2023-03-12T02:30:00.000": datetime(2023, 3, 12, 2, 30),
    }
    invalid = [
        "2023-02-29T00:00:00.000",
        "2023-01-01T24:00:00.000",
        "2023-01-01T00:00:60.000",
        "2023-01-01",
        "",
        None,
    ]
    invalid += [
        "2023-01-01T00:00:00.000Z",
        "2023-01-01T00:00:00.000\n",
        "0000-01-01T00:00:00.000",
    ]
    assert apply_to_values(spark, parse_timestamp, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_strict_parse_error_includes_invalid_value(spark):
    with pytest.raises(SparkRuntimeException, match="Not a valid timestamp: soon"):
        apply_to_values(spark, lambda col: parse_timestamp(col, strict=True), ["soon"])


def test_flags_are_zero_for_null_but_mapped_values_stay_null(spark):
    values = ["Critical", "Not Critical", "critical", None]
    assert apply_to_values(spark, lambda col: equals_flag(col, "Critical"), values) == [
        1,
        0,
        0,
        0,
    ]
    assert apply_to_values(
        spark, lambda col: pattern_flag(col, "Critical"), values
    ) == [1, 1, 0, 0]
    assert apply_to_values(
        spark, lambda col: map_values(col, {"Critical": 1}), values
    ) == [1, None, None, None]


def test_inverse_decay_peaks_at_one_prior_occurrence(spark):
    decayed = apply_to_values(spark, inverse_decay, range(4), "bigint")
    assert decayed == pytest.approx([0, 0.367879, 0.303265, 0.238843], abs=1e-6)


def test_safe_divide_returns_positive_zero_for_non_positive_or_null_divisor(spark):
    ratios = apply_to_values(
        spark, lambda divisor: safe_divide(F.lit(0), divisor), [0, -1, None], "int"
    )
    assert [str(ratio) for ratio in ratios] == ["0.0"] * 3


def test_match_form_uses_full_unicode_case_mapping(spark):
    assert apply_to_values(spark, match_form, [" Straße\u00a0", "café  bar"]) == [
        "STRASSE",
        "CAFÉ  BAR",
    ]


def test_array_mode_skips_nulls_and_breaks_ties_by_smallest_value(spark):
    arrays = [["b", "a", "b"], ["b", "a"], [None, None, "z"], [None], ["🍜", "Ｎ"]]
    assert apply_to_values(spark, array_mode, arrays, "array<string>") == [
        "b",
        "a",
        "z",
        None,
        "Ｎ",
    ]


def test_prediction_text_maps_predictions_to_messages(spark):
    assert apply_to_values(spark, prediction_text, [1, 0, None], "int") == [
        CRITICAL_TEXT,
        NOT_CRITICAL_TEXT,
        UNKNOWN_NAME_TEXT,
    ]


def test_deterministic_uniform_is_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(20_000).select(
        *(deterministic_uniform(F.col("id"), 1, salt).alias(salt) for salt in "ab")
    )
    low, high, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= low and high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
