"""Boosted trees with logistic loss and Newton steps (Friedman et al., 2000; Chen and Guestrin, 2016)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import GBTClassifier

from forkcast.models.ensembles import (
    Ensemble,
    bin_edges,
    grow_trees_distributed,
    logistic,
    to_bins,
)
from forkcast.models.examples import MAX_FIT_ROWS, Examples
from forkcast.models.growing import SplitRules, Tree
from forkcast.models.scoring import Model


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting that fits one tree per round to the residuals. The defaults match the production model.

    Rounds are sequential, so they run in a single task on at most ``max_rows`` examples, which are binned once.
    Random sampling is determined by the seed and the round number.
    """

    rounds: int = 300
    learning_rate: float = 0.05
    rules: SplitRules = SplitRules(max_depth=15, min_split_gain=0.2, penalty=1.0)
    row_share: float = 0.8
    feature_share: float = 0.8
    """Fraction of features sampled for each tree."""
    patience: int | None = None
    """Stop early after this many rounds without the validation loss improving by more than ``tolerance``."""
    validation_share: float = 0.1
    tolerance: float = 1e-4
    max_bins: int = 64
    max_rows: int = MAX_FIT_ROWS
    seed: int = 42
    fits_in_one_task: ClassVar[bool] = True

    def fit(self, examples: Examples) -> Model:
        edges, bins, labels = examples.binned_sample(self.max_rows, self.max_bins)
        trees = grow_trees_distributed(
            examples.rows.sparkSession, bins, labels, self.boost, jobs=1
        )
        return Model(examples.features, Ensemble(edges, trees, _base_log_odds(labels)))

    def boost(
        self, bins: np.ndarray, labels: np.ndarray, _job_id: int = 0
    ) -> Iterator[Tree]:
        """Yield one tree per round, with its values already scaled by the learning rate."""
        validation_fraction = self.validation_share if self.patience else 0.0
        validation_mask = np.random.default_rng(self.seed).permutation(
            len(labels)
        ) < math.ceil(validation_fraction * len(labels))
        log_odds = np.full(len(labels), _base_log_odds(labels))
        best_loss, best_round = math.inf, 0
        for round_num in range(1, self.rounds + 1):
            rng = np.random.default_rng([self.seed, round_num])
            features = np.sort(
                rng.permutation(len(bins))[
                    : max(1, round(self.feature_share * len(bins)))
                ]
            )
            sample_mask = (rng.random(len(labels)) < self.row_share) & ~validation_mask
            probs = logistic(log_odds)
            tree = self.rules.grow(
                bins, labels - probs, probs * (1 - probs) * sample_mask, features, rng
            )
            tree = tree._replace(value=tree.value * np.float32(self.learning_rate))
            log_odds += tree.predict(bins)
            yield tree

            if self.patience:
                loss = np.logaddexp(
                    0, (1 - 2.0 * labels[validation_mask]) * log_odds[validation_mask]
                ).mean()
                if loss < best_loss - self.tolerance:
                    best_loss, best_round = loss, round_num
                elif round_num - best_round >= self.patience:
                    return


def _base_log_odds(labels: np.ndarray) -> float:
    return math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))


@dataclass(frozen=True)
class DistributedBoosting:
    """MLlib gradient-boosted trees, for training on a very large dataset in full.

    Each level of each tree runs as a Spark job. MLlib samples features per split, and has no minimum split gain
    based on summed loss.
    """

    rounds: int = 300
    learning_rate: float = 0.05
    max_depth: int = 15
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42

    def fit(self, examples: Examples) -> Model:
        estimator = GBTClassifier(
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )
        return Model(examples.features, estimator.fit(examples.for_mllib()))
