"""End-to-end tests on ten records, from raw text to name profiles, with hand-computed expected values."""

import pytest

from forkcast.operators.cleaning import band_medians, coerce_numeric
from forkcast.operators.splits import get_test_rows, holdout_latest
from forkcast.plans.cleaning import GRADE_BANDS, clean_records, fill_scores
from forkcast.plans.features import (
    build_features,
    derive_history,
    with_code_frequency,
    with_restaurant_history,
)
from forkcast.plans.serving import build_name_profiles
from forkcast.presets import DEPLOYED, EXPLORATORY
from tests.samples import ten_records
from tests.support import assert_same_rows


def column(df, name):
    return [row[name] for row in df.orderBy("row_id").collect()]


@pytest.fixture(scope="module")
def records(spark):
    return clean_records(ten_records(spark)).records


@pytest.fixture(scope="module")
def features(records):
    return build_features(records, DEPLOYED)


def test_band_medians_group_by_score_range_not_grade(spark):
    medians = band_medians(
        coerce_numeric(ten_records(spark), "score"), "score", GRADE_BANDS
    )
    assert medians == {"A": 12, "B": 20, "C": 33.5, "overall": 16}


def test_unlisted_grade_is_imputed_with_median_computed_after_other_fills(spark):
    imputed_df = fill_scores(ten_records(spark))
    assert column(imputed_df, "score") == [12, 12, 27, 40, 0, 20, 33.5, 20, 16, 20]
    assert column(imputed_df, "origin") == ["given"] * 6 + [
        "band",
        "band",
        "overall",
        "rest",
    ]


def test_modes_are_computed_before_trimming_whitespace(records):
    uninspected_row = records.where("row_id = 9").first()
    assert (uninspected_row.dba, uninspected_row.violation_code) == ("ALPHA", "04L")
    assert (uninspected_row.action, uninspected_row.cuisine_description) == (
        "Not Yet Inspected",
        "Other",
    )
    assert uninspected_row.critical_flag == "Not Critical"


def test_deployed_history_features(records):
    history_df = derive_history(records, DEPLOYED).rows
    assert column(history_df, "num_inspections") == [-1, 0, -1, 1, 0, -1, 2, 1, -1, 0]
    assert column(history_df, "violation_percentage") == [0, 0, 0, 2, 0, 0, 1, 1, 0, 0]
    assert column(history_df, "num_critical") == [0, 1, 0, 1, 1, 0, 2, 1, 0, 0]
    assert column(history_df, "percentage_critical") == [
        0,
        1,
        0,
        0.5,
        1,
        0,
        2 / 3,
        0.5,
        0,
        0,
    ]
    assert column(history_df, "critical_to_non_critical_ratio") == [
        0,
        1,
        0,
        0.5,
        1,
        0,
        1,
        0.5,
        0,
        0,
    ]
    assert column(history_df, "violation_code_freq_by_camis") == [
        0,
        0,
        0,
        0.5,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert (
        column(history_df, "prev_violation_code")
        == "Unknown 04L Unknown 10F 04L Unknown 04L 04L Unknown 10F".split()
    )
    assert column(with_code_frequency(records), "prior_uses") == [
        1,
        0,
        2,
        3,
        4,
        1,
        0,
        2,
        0,
        1,
    ]


def test_exploratory_history_counts_from_zero_and_includes_closures(records):
    assert column(
        with_restaurant_history(records, EXPLORATORY), "violation_percentage"
    ) == [0, 1, 0, 1, 1, 0, 1, 0.5, 0, 1]


def test_outlier_bounds_are_computed_before_filtering(features):
    assert features.bounds["score"] == pytest.approx((1.08, 39.415))
    assert features.bounds["num_inspections"] == pytest.approx((-1, 1.91))
    assert column(features.rows, "row_id") == [1, 2, 3, 6, 8, 9, 10]


@pytest.mark.parametrize(
    ("preset", "held_out"), [(DEPLOYED, [2, 10]), (EXPLORATORY, [9, 10])]
)
def test_holdout_order_determines_test_row_per_name(features, preset, held_out):
    assert (
        column(
            get_test_rows(holdout_latest(features.rows, "dba", preset.holdout_order)),
            "row_id",
        )
        == held_out
    )


def test_name_profiles(features):
    alpha, beta = build_name_profiles(features.rows).orderBy("dba").collect()
    assert (alpha.score, alpha.inspection_year) == pytest.approx(
        (12.533333, 2005.733333)
    )
    assert (beta.score, beta.inspection_year) == pytest.approx((20.7, 2022.9))
    assert (alpha.boro, beta.boro) == ("East", "Bay")


def test_history_does_not_leak_future_records(records):
    before_cutoff = "inspection_year < 2023"
    partial_df, full_df = (
        derive_history(df, DEPLOYED).rows
        for df in (records.where(before_cutoff), records)
    )
    assert_same_rows(full_df.where(before_cutoff), partial_df)


def test_features_are_independent_of_input_order_and_partitioning(spark, features):
    shuffled_df = (
        ten_records(spark)
        .repartition(7)
        .sortWithinPartitions("row_id", ascending=False)
    )
    assert_same_rows(
        build_features(clean_records(shuffled_df).records, DEPLOYED).rows, features.rows
    )
