"""Brute-force reference implementations in plain Python and NumPy, for small inputs."""

from datetime import datetime
from decimal import Decimal, localcontext
from statistics import fmean

import numpy as np

from tests.rows import DAY, HOUR
from txrisk.model import LinearModel
from txrisk.schemas import FEATURES
from txrisk.settings import FEATURE_WINDOWS, Period, FeatureWindows


def truncate_to_second(row: dict) -> datetime:
    return row["tx_datetime"].replace(microsecond=0)


def truncate_to_hour(row: dict) -> datetime:
    return truncate_to_second(row).replace(minute=0, second=0)


def customer_features(
    row: dict, history: list[dict], windows: FeatureWindows = FEATURE_WINDOWS
) -> dict:
    customer_rows = [tx for tx in history if tx["customer_id"] == row["customer_id"]]
    ages = [
        ((truncate_to_second(row) - truncate_to_second(tx)) / DAY, tx["tx_amount"])
        for tx in customer_rows
    ]
    features = {}
    for w in windows.days:
        amounts = [amount for age, amount in ages if 0 <= age <= w]
        features[f"customer_id_nb_tx_{w}"] = len(amounts)
        features[f"customer_id_avg_amount_{w}"] = fmean(amounts) if amounts else None
    return features


def terminal_features(
    row: dict, history: list[dict], windows: FeatureWindows = FEATURE_WINDOWS
) -> dict:
    """Compute terminal transaction counts and fraud rates in windows offset by the label delay."""
    terminal_rows = [tx for tx in history if tx["terminal_id"] == row["terminal_id"]]
    ages = [
        ((truncate_to_hour(row) - truncate_to_hour(tx)) / HOUR, tx["tx_fraud"])
        for tx in terminal_rows
    ]
    delay_hours = 24 * windows.label_delay_days
    pending_labels = [label for age, label in ages if 0 <= age <= delay_hours]
    features = {}
    for w in windows.days:
        labels = [label for age, label in ages if 0 <= age <= delay_hours + 24 * w]
        tx_count = len(labels) - len(pending_labels)
        fraud_count = sum(labels) - sum(pending_labels)
        features[f"terminal_id_nb_tx_{w}"] = tx_count
        features[f"terminal_id_risk_{w}"] = fraud_count / tx_count if tx_count else 0.0
    return features


def history_features(
    row: dict, history: list[dict], windows: FeatureWindows = FEATURE_WINDOWS
) -> dict:
    return customer_features(row, history, windows) | terminal_features(
        row, history, windows
    )


def calendar_features(row: dict) -> dict:
    ts = truncate_to_second(row)
    fields = {
        "tx_datetime": str(ts),
        "ts": ts,
        "year": ts.year,
        "month": ts.month,
        "day": ts.day,
    }
    return fields | {
        "is_weekend": int(ts.weekday() >= 5),
        "is_night": int(ts.hour <= 6),
    }


def feature_table(
    clean_rows: list[dict], windows: FeatureWindows = FEATURE_WINDOWS
) -> list[dict]:
    return [
        row | calendar_features(row) | history_features(row, clean_rows, windows)
        for row in clean_rows
    ]


def filter_by_period(rows: list[dict], period: Period) -> list[dict]:
    start = period.start.replace(tzinfo=None)
    end = period.end.replace(tzinfo=None)
    return [row for row in rows if start <= row["ts"] <= end]


def feature_matrix(rows: list[dict], feature_names=FEATURES) -> np.ndarray:
    return np.array(
        [[row[name] for name in feature_names] for row in rows], dtype=float
    )


def labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["tx_fraud"] for row in rows])


def margins(rows: list[dict], model: LinearModel) -> np.ndarray:
    return model.intercept + feature_matrix(rows) @ np.array(model.weights)


def probabilities(rows: list[dict], model: LinearModel) -> np.ndarray:
    return 1 / (1 + np.exp(-margins(rows, model)))


def log_loss(rows: list[dict], model: LinearModel, balanced: bool = False) -> float:
    losses = np.logaddexp(0, margins(rows, model) * (1 - 2 * labels(rows)))
    return float(losses @ _sample_weights(labels(rows), balanced))


def decision_roc_auc(rows: list[dict], model: LinearModel) -> float:
    is_flagged = margins(rows, model) > 0
    is_fraud = labels(rows) == 1
    return float(1 + is_flagged[is_fraud].mean() - is_flagged[~is_fraud].mean()) / 2


def pairwise_roc_auc(scores: np.ndarray, y_true: np.ndarray) -> float:
    score_diffs = scores[y_true == 1][:, None] - scores[y_true == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def fit_exact_logistic(
    rows: list[dict],
    feature_names=FEATURES,
    penalty: float = 0.0,
    balanced: bool = False,
) -> LinearModel:
    """Fit the exact minimiser of the (penalised) mean log loss using Newton's method."""
    features = feature_matrix(rows, feature_names)
    y_true = labels(rows)
    mean = features.mean(axis=0)
    std = features.std(axis=0, ddof=1)
    design = np.column_stack([np.ones(len(features)), (features - mean) / std])
    ridge = penalty * np.diag([0.0] + [1.0] * len(feature_names))
    sample_weights = _sample_weights(y_true, balanced)
    coefs = np.zeros(len(feature_names) + 1)
    for _ in range(50):
        y_prob = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (sample_weights * (y_prob - y_true)) + ridge @ coefs
        hessian = (design.T * (sample_weights * y_prob * (1 - y_prob))) @ design + ridge
        coefs -= np.linalg.solve(hessian, gradient)
    weights = dict(zip(feature_names, coefs[1:] / std))
    intercept = coefs[0] - (coefs[1:] / std) @ mean
    return LinearModel(intercept, tuple(weights.get(name, 0.0) for name in FEATURES))


def min_log_loss(rows: list[dict], feature_names=FEATURES) -> float:
    """Return the minimum mean log loss, using 80-digit Newton steps to stay stable on outliers."""
    with localcontext(prec=80):
        to_decimal, exp = (np.frompyfunc(func, 1, 1) for func in (Decimal, Decimal.exp))
        design = np.column_stack(
            [np.ones(len(rows)), feature_matrix(rows, feature_names)]
        )
        signed_design = to_decimal(design * (2 * labels(rows) - 1)[:, None])

        def total_loss(margins: np.ndarray) -> Decimal:
            return np.maximum(-margins, 0).sum() + (1 + exp(-abs(margins))).prod().ln()

        margins = to_decimal(np.zeros(len(rows)))
        while True:
            exp_term = exp(-abs(margins))
            neg_gradient = (
                np.where(margins > 0, exp_term, 1) / (1 + exp_term)
            ) @ signed_design
            system = np.column_stack(
                [
                    (signed_design.T * (exp_term / (1 + exp_term) ** 2))
                    @ signed_design,
                    neg_gradient,
                ]
            )
            for pivot in range(len(system)):
                pivot_row = system[pivot] / system[pivot, pivot]
                system -= np.outer(system[:, pivot], pivot_row)
                system[pivot] = pivot_row
            step, current_loss = signed_design @ system[:, -1], total_loss(margins)
            if neg_gradient @ system[:, -1] < 1e-25:
                return float(current_loss) / len(rows)
            while total_loss(margins + step) > current_loss:
                step /= 2
            margins += step


def _sample_weights(y_true: np.ndarray, balanced: bool) -> np.ndarray:
    return (
        0.5 / np.bincount(y_true)[y_true]
        if balanced
        else np.full(len(y_true), 1 / len(y_true))
    )
