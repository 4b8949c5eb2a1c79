"""Logistic regression."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from forkcast.models.ensembles import as_matrix
from forkcast.models.examples import Examples
from forkcast.models.newton import LogLoss
from forkcast.models.scoring import FEATURES_COL, LogOdds, Model
from forkcast.operators.splits import add_class_weights, count_by_class
from forkcast.session import register_pickle_by_value

# Sample size used to warm-start Newton's method. The warm start saves passes without changing the result.
START_ROWS = 100_000


@dataclass(frozen=True)
class Logistic:
    """Minimises the summed log loss plus ``|coefficients|^2 / (2 * inverse_penalty)`` on unscaled features.

    MLlib caches the examples and takes dozens to hundreds of passes, so large datasets use Newton's method instead.
    """

    inverse_penalty: float = 1.0
    balanced: bool = True
    max_iterations: int = 1000
    tolerance: float = 1e-6

    def fit(self, examples: Examples) -> Model:
        if examples.is_large:
            return Model(examples.features, self._fit_by_newton(examples))
        # MLlib regularises the mean loss, not the sum. Balanced weights average 1, so divide by the row count.
        estimator = LogisticRegression(
            family="binomial",
            regParam=1 / (self.inverse_penalty * examples.rows.count()),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        if self.balanced:
            fitted = estimator.setWeightCol("weight").fit(
                add_class_weights(examples.for_mllib())
            )
        else:
            fitted = estimator.fit(examples.for_mllib())
        return Model(examples.features, LogOdds.of(fitted))

    def _fit_by_newton(self, examples: Examples) -> LogOdds:
        class_counts = np.array(list(count_by_class(examples.rows).values()))
        num_features = len(examples.features)
        if not class_counts.all():
            return LogOdds(
                [0.0] * num_features, math.inf if class_counts[1] else -math.inf
            )
        values, labels = examples.sample(START_ROWS)
        # The median of a constant feature is exact, so the feature is centred to 0 and gets a coefficient of 0.
        centre = np.median(values, axis=0)
        std = (values - centre).std(axis=0)
        class_weights = (
            class_counts.sum() / (2 * class_counts) if self.balanced else np.ones(2)
        )
        loss = LogLoss(
            centre, np.where(std > 0, std, 1.0), class_weights, 1 / self.inverse_penalty
        )
        minimise = partial(
            loss.minimise, max_steps=self.max_iterations, tolerance=self.tolerance
        )

        terms = np.zeros(num_features + 1)
        if labels.min() < labels.max():
            terms = minimise(
                lambda trial_terms: loss.sums(values, labels, trial_terms)
                * (class_counts.sum() / len(labels)),
                terms,
            )
        terms = minimise(partial(_sums_over_rows, examples.rows, loss), terms)
        unscaled_coefs = terms[:-1] / loss.scale
        return LogOdds(
            unscaled_coefs.tolist(), float(terms[-1] - centre @ unscaled_coefs)
        )


def _sums_over_rows(rows: DataFrame, loss: LogLoss, terms: np.ndarray) -> np.ndarray:
    """Aggregate ``LogLoss.sums`` over all rows in a single pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + len(terms) + len(terms) ** 2)
        for batch in batches:
            total += loss.sums(
                as_matrix(batch[FEATURES_COL], len(terms) - 1),
                batch["label"].to_numpy(),
                terms,
            )
        yield pa.record_batch({"place": np.arange(len(total)), "part": total})

    register_pickle_by_value()
    partial_sums_df = rows.select("label", FEATURES_COL).mapInArrow(
        sum_partition, "place bigint, part double"
    )
    return np.array(
        [
            total
            for _, total in sorted(
                partial_sums_df.groupBy("place").sum("part").collect()
            )
        ]
    )


def coefficients(model: Model) -> dict[str, float]:
    """Return the intercept and each feature's coefficient (log-odds per unit) of a fitted ``Logistic``."""
    fitted = model.fitted
    return {
        **dict(zip(model.features, fitted.coefficients)),
        "intercept": fitted.intercept,
    }
