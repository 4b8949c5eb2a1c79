"""Tests for the learners, using small ensembles on synthetic data with a known signal."""

import threading
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forkcast.models import catalog, linear
from forkcast.models.boosting import Boosting
from forkcast.models.examples import Examples
from forkcast.models.growing import SplitRules
from forkcast.models.linear import Logistic, coefficients
from forkcast.models.scoring import predict
from forkcast.models.storage import load_model, save_model
from forkcast.models.trees import DecisionTree, split_importances
from forkcast.plans.experiment import Experiment
from forkcast.sources.locations import Location
from tests.support import assert_same_rows, mean_recall

FEATURES = ("signal", "weak", "noise", "constant")


def make_classification_df(spark, seed, size=1500):
    rng = np.random.default_rng(seed)
    signal, weak, noise = rng.normal(size=(3, size))
    label = (3 * signal + weak + rng.logistic(size=size) > 0).astype(np.int32)
    columns = dict(zip(FEATURES, (signal, weak, 1000 * noise, np.ones(size))))
    return spark.createDataFrame(
        pa.table({"row_id": np.arange(size), "label": label, **columns})
    )


@pytest.fixture(scope="module")
def examples(spark):
    return Examples.of(make_classification_df(spark, 0), FEATURES)


def test_catalog_has_expected_hyperparameters():
    deep = catalog.DEEP_BOOSTING
    shallow = catalog.GRADIENT_BOOSTING
    forest = catalog.RANDOM_FOREST
    for boosting in (deep, shallow):
        assert (
            boosting.rounds,
            boosting.learning_rate,
            boosting.row_share,
            boosting.seed,
        ) == (300, 0.05, 0.8, 42)
    assert (deep.rules, deep.feature_share, deep.patience) == (
        SplitRules(15, 2, 1, 0.2, None, 1.0),
        0.8,
        None,
    )
    assert (shallow.rules, shallow.feature_share) == (
        SplitRules(8, 50, 25, 0.0, 4, 1.0),
        1.0,
    )
    assert (shallow.patience, shallow.validation_share) == (10, 0.1)
    assert (forest.trees, forest.rules) == (300, SplitRules(20, 10, 4, 0.0, 4))
    assert catalog.DECISION_TREE == DecisionTree("entropy", 20, 50, 20)
    assert catalog.STACKING.folds == 5 and catalog.STACKING.bases == (
        replace(catalog.LOGISTIC, balanced=False),
        DecisionTree("gini", 10, 50, 20),
        replace(forest, trees=500, rules=SplitRules(15, 10, 4, 0.0, 4)),
        replace(shallow, patience=None),
    )


@pytest.mark.parametrize(("min_split_rows", "leaves"), [(1500, 2), (1501, 1)])
def test_node_below_min_split_rows_is_not_split(
    spark, examples, min_split_rows, leaves
):
    scored_df = predict(
        DecisionTree(max_depth=4, min_split_rows=min_split_rows).fit(examples),
        make_classification_df(spark, 0),
    )
    leaf_stats = scored_df.groupBy("probability").agg(F.avg("label")).collect()
    assert len(leaf_stats) == leaves
    assert all(
        probability == pytest.approx(positive_rate)
        for probability, positive_rate in leaf_stats
    )


def test_single_boosting_round_scales_newton_step_by_learning_rate(spark, examples):
    model = Boosting(
        rounds=1, rules=SplitRules(max_depth=1), row_share=1.0, feature_share=1.0
    ).fit(examples)
    base_log_odds = model.fitted.base_log_odds
    base_prob = 1 / (1 + np.exp(-base_log_odds))
    for probability, positive_rate in (
        predict(model, make_classification_df(spark, 0))
        .groupBy("probability")
        .agg(F.avg("label"))
        .collect()
    ):
        newton_step = (positive_rate - base_prob) / (base_prob * (1 - base_prob))
        assert np.log(probability / (1 - probability)) == pytest.approx(
            base_log_odds + 0.05 * newton_step
        )


def test_boosting_runs_all_rounds_unless_stopped_early(spark):
    noise_examples = Examples.of(make_classification_df(spark, 0), ["noise"])
    # No round can improve by this tolerance, so the first stays the best and early stopping triggers four rounds later.
    learner = replace(catalog.GRADIENT_BOOSTING, rounds=9, patience=4, tolerance=1.0)
    assert len(learner.fit(noise_examples).fitted.trees) == 5
    assert len(replace(learner, patience=None).fit(noise_examples).fitted.trees) == 9
    assert len(catalog.GRADIENT_BOOSTING.fit(noise_examples).fitted.trees) < 60


def test_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="no rows"):
        Examples.of(make_classification_df(spark, 0).limit(0), FEATURES)


def make_barrier_boosting(num_fits):
    """Return a small ``Boosting`` learner whose ``fit`` blocks until ``num_fits`` calls have started."""
    barrier = threading.Barrier(num_fits, timeout=60)

    class BarrierBoosting(Boosting):
        def fit(self, examples):
            barrier.wait()
            return super().fit(examples)

    return BarrierBoosting(rounds=2, rules=SplitRules(max_depth=2))


def test_compare_fits_boosting_models_concurrently(spark, examples, monkeypatch):
    monkeypatch.setattr(Examples, "fits_at_once", 1)
    experiment = Experiment(
        make_classification_df(spark, 0).withColumn("gap", F.lit(0.0)),
        make_classification_df(spark, 1),
        examples,
    )
    assert (
        experiment.compare(dict.fromkeys("ab", make_barrier_boosting(2))).count() == 4
    )


@pytest.fixture
def large_sets(monkeypatch):
    """Force small training sets through the large-dataset code paths."""
    monkeypatch.setattr("forkcast.models.examples.MAX_COPIED_ROWS", 100)


@pytest.mark.parametrize("gap", [None, float("nan")])
def test_missing_feature_value_in_large_dataset_raises(spark, large_sets, gap):
    with pytest.raises(Exception, match="weak is null or NaN"):
        Examples.of(
            make_classification_df(spark, 0).withColumn(
                "weak", F.lit(gap).cast("double")
            ),
            FEATURES,
        ).sample(10)


@pytest.mark.parametrize("balanced", [True, False])
def test_large_logistic_fit_converges_to_same_coefficients_in_few_passes(
    spark, large_sets, monkeypatch, balanced
):
    calls, original_sums = [], linear._sums_over_rows
    monkeypatch.setattr(
        linear,
        "_sums_over_rows",
        lambda *args: calls.append(args) or original_sums(*args),
    )
    monkeypatch.setattr(linear, "START_ROWS", 200)
    large_examples = Examples.of(
        make_classification_df(spark, 0).where("label = 0 OR row_id % 3 = 0"), FEATURES
    )
    learner = Logistic(balanced=balanced, tolerance=1e-14)
    actual = coefficients(learner.fit(large_examples))
    assert 1 <= len(calls) <= 7 and actual["constant"] == 0
    assert actual == pytest.approx(
        coefficients(learner.fit(replace(large_examples, is_large=False))), rel=1e-4
    )


def test_large_logistic_fit_on_single_class_always_predicts_that_class(
    spark, large_sets
):
    model = Logistic().fit(
        Examples.of(make_classification_df(spark, 0).where("label = 1"), FEATURES)
    )
    assert (
        predict(model, make_classification_df(spark, 1))
        .where("probability = 1")
        .count()
        == 1500
    )


@pytest.mark.parametrize(
    "learner",
    [
        catalog.DECISION_TREE,
        DecisionTree("gini", 10, 50, 4),
        DecisionTree(min_leaf_rows=800),
    ],
)
def test_tree_fitted_per_branch_matches_single_fit(
    spark, examples, large_sets, monkeypatch, tmp_path, learner
):
    monkeypatch.setattr("forkcast.models.large_trees.BRANCH_ROWS", 400)
    reference_model = learner.fit(examples)
    per_branch_model = learner.fit(
        Examples.of(make_classification_df(spark, 0), FEATURES)
    )
    assert len(per_branch_model.fitted.trees) == 1
    assert split_importances(per_branch_model) == pytest.approx(
        split_importances(reference_model)
    )
    save_model(per_branch_model, Location(spark, tmp_path))
    assert_same_rows(
        *(
            predict(model, make_classification_df(spark, 1))
            for model in (load_model(Location(spark, tmp_path)), reference_model)
        )
    )
