"""Jobs that train models on the exploratory features. Oversampling is applied to the training set only."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.jobs._inputs import (
    build_design_matrix,
    load_features,
    materialize_design_matrix,
)
from forkcast.jobs._reports import report_scores, report_split
from forkcast.jobs.history import visit_history
from forkcast.models import catalog
from forkcast.models.examples import Examples, Learner
from forkcast.models.linear import Logistic, coefficients
from forkcast.models.trees import split_importances
from forkcast.operators.splits import TEST, count_by_class, get_test_rows, train_rows
from forkcast.plans.design import build_validation_design
from forkcast.plans.experiment import Experiment
from forkcast.plans.visits import forecast_latest_visits
from forkcast.presets import EXPLORATORY
from forkcast.scratch import materialize
from forkcast.sources.published import Outputs


def _build_experiment(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> Experiment:
    design_df = materialize_design_matrix(spark, data_dir, EXPLORATORY)
    report_split(outputs, design_df)
    return Experiment.of(design_df, EXPLORATORY)


def fit_and_score(
    spark: SparkSession, data_dir: str, learner: Learner, out_dir: str | None = None
) -> DataFrame:
    """Train ``learner``, report its metrics on both splits, and return the scored test set."""
    outputs = Outputs(spark, out_dir)
    experiment = _build_experiment(spark, data_dir, outputs)
    # Null out these columns for training rows, since the report only needs their label and prediction.
    test_only_columns = {
        col: F.when(F.col("split") == TEST, F.col(col))
        for col in ("row_id", "probability")
    }
    scored_df = materialize(
        experiment.score(learner.fit(experiment.examples)).withColumns(
            test_only_columns
        ),
        "scored",
    )
    report_scores(outputs, scored_df)
    return get_test_rows(scored_df)


def fit_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the logistic regression baseline and score the test set."""
    return fit_and_score(spark, data_dir, catalog.LOGISTIC, out_dir)


def fit_decision_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a single decision tree and score the test set."""
    return fit_and_score(spark, data_dir, catalog.DECISION_TREE, out_dir)


def fit_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a random forest and score the test set."""
    return fit_and_score(spark, data_dir, catalog.RANDOM_FOREST, out_dir)


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train shallow gradient-boosted trees with early stopping and score the test set."""
    return fit_and_score(spark, data_dir, catalog.GRADIENT_BOOSTING, out_dir)


def fit_stacking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a stacking ensemble of four classifiers with a logistic meta-learner and score the test set."""
    return fit_and_score(spark, data_dir, catalog.STACKING, out_dir)


def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learners: Mapping[str, Learner] = catalog.CANDIDATES,
) -> DataFrame:
    """Train five classifiers on the same oversampled training set and compare them on the same test set."""
    outputs = Outputs(spark, out_dir)
    return outputs.publish(
        "model_comparison",
        _build_experiment(spark, data_dir, outputs).compare(learners),
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = catalog.DEEP_BOOSTING,
) -> DataFrame:
    """Rank the sixteen features by their share of the total split gain in the deep gradient-boosted model."""
    model = learner.fit(
        _build_experiment(spark, data_dir, Outputs(spark, out_dir)).examples
    )
    ranked = sorted(
        split_importances(model).items(), key=lambda item: (-item[1], item[0])
    )
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted logistic regression to convergence and return each term's log-odds coefficient.

    No oversampling is applied. The result is empty unless the training set contains both classes.
    """
    train_df = train_rows(materialize_design_matrix(spark, data_dir, EXPLORATORY))
    coefficients_by_term = {}
    if all(count_by_class(train_df).values()):
        coefficients_by_term = coefficients(
            Logistic(tolerance=1e-14).fit(Examples.of(train_df, EXPLORATORY.features))
        )
    return spark.createDataFrame(
        list(coefficients_by_term.items()), "term string, coefficient double"
    )


def tune_decision_tree(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (10, 15, 20),
    leaf_sizes: Sequence[int] = (4, 20, 25),
) -> DataFrame:
    """Grid search tree depth and leaf size on a validation split of the training set, to avoid test set leakage.

    Ties for ``best`` are broken by smaller depth, then by larger leaf size.
    """
    features_df = load_features(spark, data_dir, EXPLORATORY)
    design_df = materialize(
        build_validation_design(
            build_design_matrix(features_df, EXPLORATORY), features_df, EXPLORATORY
        ),
        "design",
    )
    experiment = Experiment.of(design_df, EXPLORATORY)
    param_grid = list(product(sorted(depths), sorted(leaf_sizes, reverse=True)))
    accuracies = experiment.balanced_accuracies(
        [
            replace(catalog.DECISION_TREE, max_depth=depth, min_leaf_rows=leaf_size)
            for depth, leaf_size in param_grid
        ]
    )
    split_sizes = (experiment.train.count(), experiment.test.count())
    best_trial = accuracies.index(max(accuracies))
    return spark.createDataFrame(
        [
            (*param_grid[trial], *split_sizes, accuracy, trial == best_trial)
            for trial, accuracy in enumerate(accuracies)
        ],
        "max_depth int, min_leaf_rows int, fit_rows bigint, validation_rows bigint, "
        "balanced_accuracy double, best boolean",
    )


def next_visit_forecast(
    spark: SparkSession, data_dir: str, learner: Learner = catalog.LOGISTIC
) -> DataFrame:
    """Predict whether each restaurant's latest visit has a critical violation, using only earlier visits."""
    return forecast_latest_visits(visit_history(spark, data_dir), learner)
