"""Newton's method for the L2-regularised logistic loss.

Each step needs the loss, gradient and Hessian, which are sums over the rows. Their size depends only on the number
of features, so each task can compute partial sums for Spark to aggregate.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-12


@dataclass(frozen=True, eq=False)
class LogLoss:
    """Logistic loss on features standardised as ``(x - centre) / scale``.

    A ``terms`` vector holds the coefficients of the standardised features, followed by the intercept.
    """

    centre: np.ndarray
    scale: np.ndarray
    label_weights: np.ndarray
    penalty: float
    """L2 penalty on the coefficients of the unscaled features."""

    def sums(
        self, values: np.ndarray, labels: np.ndarray, terms: np.ndarray
    ) -> np.ndarray:
        """Return the unregularised loss, gradient and Hessian of these rows as one flat array."""
        design_matrix = np.column_stack(
            [(values - self.centre) / self.scale, np.ones(len(labels))]
        )
        log_odds = design_matrix @ terms
        weight = self.label_weights[labels]
        probability = (1 + np.tanh(log_odds / 2)) / 2
        loss = weight @ np.logaddexp(0, (1 - 2.0 * labels) * log_odds)
        hessian = (
            design_matrix.T * (weight * probability * (1 - probability))
        ) @ design_matrix
        return np.concatenate(
            [[loss], (weight * (probability - labels)) @ design_matrix, hessian.ravel()]
        )

    def minimise(
        self,
        compute_sums: Callable[[np.ndarray], np.ndarray],
        initial_terms: np.ndarray,
        max_steps: int,
        tolerance: float,
    ) -> np.ndarray:
        """Take Newton steps until the predicted relative decrease in loss is within ``tolerance``.

        A step that increases the loss is halved and retried.
        """
        penalties = np.append(self.penalty / self.scale**2, 0.0)
        best_terms = initial_terms
        best_loss = math.inf
        step = np.zeros_like(initial_terms)
        for _ in range(max_steps):
            terms = best_terms - step
            (loss,), gradient, hessian = np.split(
                compute_sums(terms), [1, 1 + len(terms)]
            )
            loss = loss + penalties @ terms**2 / 2
            gradient = gradient + penalties * terms
            if loss > best_loss * (1 + _EPSILON):
                step = step / 2
                continue
            best_terms, best_loss = terms, loss
            step = np.linalg.solve(
                hessian.reshape(len(terms), -1) + np.diag(penalties + _EPSILON * loss),
                gradient,
            )
            if gradient @ step / 2 <= tolerance * loss:
                return best_terms - step
        return best_terms
