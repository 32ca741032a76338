"""Multinomial logistic regression on sparse binary features."""

from typing import NamedTuple

import numpy as np

from txrisk.llm.arrays import sequence_ids, sequence_sums


class SparseRows(NamedTuple):
    """A binary CSR matrix. The active features of row `i` are `features[bounds[i]:bounds[i + 1]]`."""

    features: np.ndarray
    bounds: np.ndarray


class Softmax(NamedTuple):
    """A softmax classifier whose `weights` have shape (n_features, n_classes)."""

    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _softmax(self.logits(rows))

    def logits(self, rows: SparseRows) -> np.ndarray:
        return sequence_sums(self.weights[rows.features], rows.bounds) + self.biases

    def calibrated(self, rows: SparseRows, labels: np.ndarray) -> "Softmax":
        """Return a copy with the temperature and class 0 bias tuned by grid search on held-out rows."""
        logits = self.logits(rows)
        is_first_class = np.arange(len(self.biases)) == 0

        def log_loss(params: tuple[float, float]) -> float:
            probs = _softmax(logits * params[0] + is_first_class * params[1])
            return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).sum()

        scales = np.geomspace(0.5, 2, 13)
        shifts = np.linspace(-3, 3, 13)
        scale, shift = min(
            ((scale, shift) for scale in scales for shift in shifts), key=log_loss
        )
        return Softmax(
            self.weights * scale, self.biases * scale + is_first_class * shift
        )


def fit_softmax(
    rows: SparseRows,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.05,
    n_steps: int = 120,
) -> Softmax:
    """Minimise L2-regularised log loss by AdaGrad with momentum. `shape` is (n_features, n_classes)."""
    feature_order = np.argsort(rows.features, kind="stable")
    row_ids = sequence_ids(rows.bounds)[feature_order]
    feature_bounds = np.searchsorted(
        rows.features[feature_order], np.arange(shape[0] + 1)
    )
    one_hot_labels = np.eye(shape[1])[labels]

    # The last row holds the biases.
    params, squared_grad_sum, velocity = np.zeros((3, shape[0] + 1, shape[1]))
    for _ in range(n_steps):
        errors = Softmax(params[:-1], params[-1]).probabilities(rows) - one_hot_labels
        weight_grad = (
            sequence_sums(errors[row_ids], feature_bounds) + l2_penalty * params[:-1]
        )
        grad = np.vstack([weight_grad, errors.sum(axis=0)])
        squared_grad_sum += grad**2
        velocity = 0.9 * velocity + 0.1 * grad / np.sqrt(squared_grad_sum + 1e-8)
        params -= velocity
    return Softmax(params[:-1], params[-1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
