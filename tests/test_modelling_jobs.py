"""Tests for jobs without a fixed expected result, checked against brute force or holdout accuracy."""

import numpy as np
import pytest

from forkcast.jobs import cleaning, design, features, modelling
from forkcast.jobs.sql import expected_sql
from forkcast.models.catalog import LOGISTIC
from forkcast.plans.features import OUTLIER_COLUMNS
from forkcast.plans.visits import FORECAST_INPUTS
from forkcast.presets import DEPLOYED
from forkcast.sources.published import Outputs
from tests.samples import SMALL_LEARNERS
from tests.support import mean_recall, run_sql, brute_force_distances

pytestmark = pytest.mark.usefixtures("features_built_once")


def expected(data_dir, job_name):
    return run_sql(data_dir, expected_sql(job_name)).to_pandas()


@pytest.fixture(scope="module")
def train(data_dir):
    return expected(data_dir, "design_matrix_exploratory").query("split == 'train'")


@pytest.fixture(scope="module")
def held_out(data_dir):
    return expected(data_dir, "design_matrix_exploratory").query("split == 'test'")


@pytest.fixture(scope="module")
def minority(data_dir):
    train_pdf = (
        expected(data_dir, "design_matrix")
        .query("split == 'train'")
        .sort_values("row_id")
    )
    return train_pdf[train_pdf.label == train_pdf.label.value_counts().idxmin()]


@pytest.mark.parametrize(
    ("job", "hits"),
    [(design.minority_neighbours, 1.0), (design.approx_minority_neighbours, 0.8)],
)
def test_minority_neighbours(spark, data_dir, settings, minority, job, hits):
    settings({"spark.forkcast.minSliceRows": 100})
    neighbours = job(spark, data_dir).toPandas().sort_values(["row_id", "rank"])
    assert neighbours.row_id.tolist() == minority.row_id.repeat(5).tolist()
    kth_distance = brute_force_distances(minority[DEPLOYED.features].to_numpy())[:, -1:]
    assert (
        neighbours.distance.to_numpy().reshape(-1, 5) <= kth_distance * (1 + 1e-12)
    ).mean() >= hits


def test_smote_balance_samples_only_minority_train_rows(spark, data_dir, minority):
    balanced = design.smote_balance(spark, data_dir).toPandas()
    synthetic = balanced[balanced.row_id.isna()]
    assert balanced.label.mean() == 0.5
    assert {*synthetic.base_row_id, *synthetic.neighbour_row_id} <= set(minority.row_id)
    assert (synthetic[DEPLOYED.whole_features] % 1 == 0).all(axis=None)


def test_smote_to_counts_yields_twice_as_many_critical_rows(spark, data_dir):
    assert dict(
        design.smote_to_counts(spark, data_dir).groupBy("label").count().collect()
    ) == {0: 100_000, 1: 200_000}


def test_features_are_ranked_by_importance(spark, data_dir):
    ranked = modelling.feature_importance(
        spark, data_dir, learner=SMALL_LEARNERS["deep_boosting"]
    ).toPandas()
    ranked = ranked.sort_values("rank")
    assert (
        ranked["rank"].tolist() == list(range(1, 17))
        and ranked.importance.is_monotonic_decreasing
    )
    assert "score" in ranked.feature[:2].tolist()


def test_forecast_excludes_latest_visit_per_restaurant_from_training(spark, data_dir):
    repeat_visits = expected(data_dir, "visit_history").query("prior_visits > 0")

    class SpyLearner:
        def fit(self, examples):
            assert examples.features == FORECAST_INPUTS
            assert (
                examples.rows.count()
                == len(repeat_visits) - repeat_visits.camis.nunique()
            )
            return LOGISTIC.fit(examples)

    forecast_df = modelling.next_visit_forecast(spark, data_dir, SpyLearner())
    latest_dates = repeat_visits.groupby("camis").inspection_date.max().to_dict()
    assert (
        dict(forecast_df.select("camis", "inspection_date").collect()) == latest_dates
    )
    assert mean_recall(forecast_df) > 0.5


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    values = expected(data_dir, "untrimmed_features")
    estimates = features.approx_outlier_bounds(spark, data_dir).collect()
    assert len(estimates) == 10
    for column, percentile, row_count, estimate in estimates:
        assert row_count == len(values)
        assert (values[column] < estimate - 1e-12).sum() <= (
            percentile / 100 + 0.001
        ) * row_count + 1
        assert (values[column] <= estimate + 1e-12).sum() >= (
            percentile / 100 - 0.001
        ) * row_count - 1


def test_approx_outlier_filter_matches_exact_filter_within_tolerance(
    spark, data_dir, tmp_path
):
    result = features.approx_build_features(spark, data_dir, str(tmp_path)).toPandas()
    values = result[list(OUTLIER_COLUMNS)]
    tolerance = 0.001 + 2 / len(result)

    def within_bounds(margin):
        return (
            values.ge(values.quantile(0.01 - margin))
            & values.le(values.quantile(0.99 + margin))
        ).all(axis=1)

    assert len(result) == len(expected(data_dir, "clean_inspections"))
    assert (
        result.kept[within_bounds(-tolerance)].all()
        and not result.kept[~within_bounds(tolerance)].any()
    )
    assert (
        Outputs(spark, str(tmp_path)).table("features").read().count()
        == result.kept.sum()
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approx_frequent_values_are_within_error_bounds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_counts = expected(folder, "raw_value_counts").dropna()
    exact_counts["cells"] = exact_counts.groupby("column_name").num_rows.transform(
        "sum"
    )
    approx_counts = (
        cleaning.approx_frequent_values(spark, folder)
        .toPandas()
        .rename(columns={"num_rows": "estimate"})
    )
    joined = exact_counts.merge(approx_counts, how="outer", on=["column_name", "value"])
    reported = joined.dropna(subset="estimate")
    assert joined[joined.num_rows >= 0.01 * joined.cells].estimate.notna().all()
    assert (reported.num_rows >= 0.005 * reported.cells).all() and (
        reported.num_cells == reported.cells
    ).all()
    assert (
        (reported.estimate - reported.num_rows).abs() <= 0.005 * reported.cells
    ).all()
