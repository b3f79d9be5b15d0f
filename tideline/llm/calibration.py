"""Convert classifier logits to calibrated probabilities with temperature scaling."""

from __future__ import annotations

import numpy as np

TEMPERATURES = np.geomspace(0.1, 10, 81)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Compute cross-entropy with label smoothing, which assumes one extra error to penalize overconfidence."""
    smoothing = 1 / (len(labels) + 2)
    nll = -np.log(np.maximum(softmax(logits.astype(np.float64)), 1e-300))
    return float(
        (1 - smoothing) * nll[np.arange(len(labels)), labels].mean()
        + smoothing * nll.mean()
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss on held-out logits. Returns 1 if there are none."""
    return (
        float(min(TEMPERATURES, key=lambda t: log_loss(logits / t, labels)))
        if len(labels)
        else 1.0
    )
