"""Train and evaluate classifiers on a single train/test split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.models.examples import Examples, Learner
from forkcast.models.scoring import Model, predict
from forkcast.operators.metrics import ConfusionMetrics, label_report
from forkcast.operators.skew import ensure_min_partitions
from forkcast.operators.splits import TEST, TRAIN, get_test_rows, train_rows
from forkcast.plans.design import oversample_train_rows
from forkcast.presets import Preset
from forkcast.scratch import materialize
from forkcast.session import map_concurrently


@dataclass(frozen=True)
class Experiment:
    """An oversampled training set and an unmodified test set, prepared once and reused across models."""

    train: DataFrame
    test: DataFrame
    examples: Examples

    @classmethod
    def of(cls, design: DataFrame, preset: Preset) -> Experiment:
        """Create an experiment from a design matrix.

        Only the synthetic rows are materialized. The rest are read from ``design``, which should already be materialized.
        """
        train = oversample_train_rows(design, preset)
        return cls(train, get_test_rows(design), Examples.of(train, preset.features))

    def score(self, model: Model) -> DataFrame:
        """Return ``split``, ``row_id``, ``label``, ``probability`` and ``prediction`` for the training and test rows."""
        train = self.train.withColumn("split", F.lit(TRAIN))
        test = self.test.withColumn("split", F.lit(TEST))
        combined = ensure_min_partitions(
            train.unionByName(test, allowMissingColumns=True), ["row_id", "gap"]
        )
        return predict(model, combined).select(
            "split", "row_id", "label", "probability", "prediction"
        )

    def compare(self, learners: Mapping[str, Learner]) -> DataFrame:
        """Return test metrics per ``model`` and label, along with training and test accuracy."""

        def evaluate(name: str) -> DataFrame:
            scored = self.score(learners[name].fit(self.examples))
            return materialize(
                label_report(scored, "split").withColumn("model", F.lit(name)), "report"
            )

        reports = reduce(DataFrame.union, self.examples.map_fits(evaluate, learners))
        join_keys = ["model", "label"]
        test_metrics = get_test_rows(reports).drop("num_rows", "balanced_accuracy")
        train_metrics = (
            train_rows(reports)
            .select(*join_keys, "num_rows", "accuracy")
            .toDF(*join_keys, "train_rows", "train_accuracy")
        )
        return (
            test_metrics.join(train_metrics, join_keys)
            .withColumn("test_accuracy", F.col("accuracy"))
            .drop("accuracy")
        )

    def balanced_accuracies(self, learners: Sequence[Learner]) -> list[float]:
        """Return each learner's balanced accuracy (mean per-class recall) on the held-out rows."""

        def evaluate(learner: Learner) -> float:
            return (
                predict(learner.fit(self.examples), self.test)
                .agg(ConfusionMetrics().mean_recall())
                .first()[0]
            )

        return map_concurrently(
            self.test.sparkSession, evaluate, learners, self.examples.fits_at_once
        )
