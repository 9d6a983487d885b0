"""Optimizers for fitting small models on a bounded sample of labelled rows."""

from collections.abc import Sequence

import numpy as np

from hitmill.llm.arrays import sigmoid

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.98
_CONVERGENCE_TOLERANCE = 1e-3


class Adam:
    """Adam (Kingma and Ba, 2015) with the learning rate decaying linearly to 0 over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._moments = [np.zeros((2, *param.shape)) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to every parameter in place."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= np.sqrt(1 - _SQUARE_DECAY**self._taken) / (
            1 - _MEAN_DECAY**self._taken
        )
        for param, (mean, mean_square), gradient in zip(
            self._parameters, self._moments, gradients
        ):
            mean += (1 - _MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - _SQUARE_DECAY) * (gradient**2 - mean_square)
            param -= step_size * mean / (np.sqrt(mean_square) + 1e-8)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float, prior: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps; return the weights with the intercept last.

    ``l2_penalty`` shrinks the weights towards ``prior``. With no rows, they equal ``prior``.
    """
    design = np.column_stack([features, np.ones(len(features))])
    prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights * (1 - 2 * labels)
        return (
            np.logaddexp(0, margins).sum()
            + l2_penalty / 2 * ((weights - prior_mean) ** 2).sum()
        )

    weights = prior_mean
    while True:
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) + l2_penalty * (weights - prior_mean)
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + l2_penalty * np.eye(len(weights)), gradient
        )
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            return weights
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def predict_log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log-odds of each row, given ``weights`` from ``fit_logistic``."""
    return features @ weights[:-1] + weights[-1]
