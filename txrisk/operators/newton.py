"""Logistic regression using a damped Newton method, for data with extreme outliers.

A row with a value of 1e15 acts as a barrier: its loss is zero on the correct side of a hyperplane
and unbounded on the other. Near such a barrier every step is tiny, so standard solvers stop early
even though the optimum may be far away.

Each row is therefore clipped by max norm, which preserves the sign of its margin and smooths the
barrier. The clipping threshold (hardness) is raised 100x at a time, warm-starting each fit, until
the loss converges and matches the unclipped loss. Each pass is one aggregation over all rows.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_HARDNESS_SCHEDULE = 100.0 ** np.arange(1, 8)
_STEP_LENGTHS = 4 * 0.8 ** np.arange(150)
_MAX_STEPS = 40
_TOLERANCE = 1e-6


def fit_weights(
    df: DataFrame, features: Sequence[str], shares: Sequence[float]
) -> tuple[float, dict[str, float], float]:
    """Fit a logistic regression and return the intercept, feature weights and loss.

    No feature may be constant. `shares` holds the per-row loss weights of the genuine and fraud
    classes, in that order.
    """
    scale_exprs = [
        f"percentile_approx(nullif(abs(double({name})), 0), 0.25, 100)"
        for name in features
    ]
    scales = np.array(df.selectExpr(*scale_exprs).first())
    objective = _LogisticObjective(
        df.select("tx_fraud", *features), scales, np.array(shares)
    )
    terms = np.zeros(len(scales) + 1)
    prev_clipped_loss = np.inf
    fits = [(np.log(2), terms)]
    for clip_threshold in _HARDNESS_SCHEDULE:
        terms, clipped_loss, loss = objective.minimise(terms, clip_threshold)
        fits.append((loss, terms))
        if (
            max(abs(clipped_loss - prev_clipped_loss), abs(clipped_loss - loss))
            < _TOLERANCE
        ):
            break
        prev_clipped_loss = clipped_loss
    loss, terms = min(fits, key=lambda fit: fit[0])
    if loss > clipped_loss + _TOLERANCE:
        log.warning(
            "the fit's loss may be up to %g above the lowest", loss - clipped_loss
        )
    return (
        float(terms[0]),
        dict(zip(features, (terms[1:] / scales).tolist())),
        float(loss),
    )


@dataclass(frozen=True)
class _LogisticObjective:
    rows: DataFrame
    scales: np.ndarray
    shares: np.ndarray

    def minimise(
        self, terms: np.ndarray, clip_threshold: float
    ) -> tuple[np.ndarray, float, float]:
        """Fit the clipped rows and return the coefficients, clipped loss and unclipped loss."""
        for steps_left in reversed(range(_MAX_STEPS)):
            totals = self._total(clip_threshold, _compute_derivatives, terms)
            (clipped_loss, loss), gradient, hessian = np.split(
                totals, [2, 2 + len(terms)]
            )
            step = _newton_step(gradient, hessian.reshape(len(terms), -1))
            if -gradient @ step < _TOLERANCE / 10 or not steps_left:
                break
            trials = terms + np.outer(_STEP_LENGTHS, step)
            losses = self._total(clip_threshold, _compute_losses, trials)
            if losses.min() >= clipped_loss:
                break
            terms = trials[losses.argmin()]
        return terms, clipped_loss, loss

    def _total(
        self, clip_threshold: float, batch_fn: Callable, terms: np.ndarray
    ) -> np.ndarray:
        """Sum `batch_fn` over all rows, signed so that a positive margin is a correct prediction."""
        scales, class_weights = self.scales, self.shares

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                labels, *values = (column.to_numpy() for column in batch.columns)
                with np.errstate(over="ignore"):
                    scaled = np.nan_to_num(np.column_stack(values) / scales)
                    clip_factors = clip_threshold / np.abs(scaled).max(
                        axis=1, initial=clip_threshold
                    )
                    inputs = (
                        np.insert(scaled, 0, 1, axis=1)
                        * (clip_factors * (2 * labels - 1))[:, None]
                    )
                    total = total + batch_fn(
                        inputs, clip_factors, class_weights[labels], terms
                    )
            yield pa.record_batch(
                {"place": np.arange(np.size(total)), "sum": np.ravel(total)}
            )

        partial_sums = self.rows.mapInArrow(sum_partition, "place long, sum double")
        return np.array(
            sorted(partial_sums.groupBy("place").agg(F.sum("sum")).collect())
        )[:, 1]


def _compute_derivatives(
    inputs: np.ndarray, shrunk: np.ndarray, shares: np.ndarray, terms: np.ndarray
):
    margins = inputs @ terms
    losses = np.logaddexp(0, -margins)
    log_error_probs = -np.logaddexp(0, margins)
    total_losses = [shares @ losses, shares @ np.logaddexp(0, -margins / shrunk)]
    gradient = -(shares * np.exp(log_error_probs)) @ inputs
    # The loss is linear for very negative margins, so use a curvature that steps back to margin 0.
    curvatures = np.where(
        margins < -10, -1 / np.minimum(margins, -10), np.exp(log_error_probs - losses)
    )
    hessian = (inputs.T * (shares * curvatures)) @ inputs
    return np.concatenate([total_losses, gradient, hessian.ravel()])


def _compute_losses(
    inputs: np.ndarray, _shrunk: np.ndarray, shares: np.ndarray, trials: np.ndarray
):
    return shares @ np.logaddexp(0, -inputs @ trials.T)


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, lightly damped to handle collinear features and zero curvature."""
    preconditioner = 1 / np.sqrt(np.diag(hessian) + 1e-30)
    damped_hessian = hessian * np.outer(
        preconditioner, preconditioner
    ) + 1e-13 * np.eye(len(gradient))
    return -preconditioner * np.linalg.solve(damped_hessian, preconditioner * gradient)
