"""Sparse logistic regression over hashed text features: feature selection, fitting and prediction."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chi-squared critical value for one degree of freedom at p = 0.01.
_CHI_SQUARED_THRESHOLD = 6.63
_LASSO, _RIDGE = 0.3, 0.3
_MAX_ITERATIONS = 40
# The fit has converged when an iteration changes every row's logit by less than this.
_TOLERANCE = 0.01


class Cells(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def restricted(self, features: np.ndarray) -> "Cells":
        """Return only the entries for `features`, reindexed by their position in that array."""
        indices = (
            pc.index_in(self.features, pa.array(features, pa.int32()))
            .fill_null(-1)
            .to_numpy()
        )
        return Cells(
            self.rows[indices >= 0], indices[indices >= 0], self.values[indices >= 0]
        )


class SelectedFeatures(NamedTuple):
    """Features associated with the positive class, each with its positive-to-negative log frequency ratio."""

    features: np.ndarray
    log_ratios: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model over selected sparse `features` and a few dense inputs."""

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def predict(self, cells: Cells, dense: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of `dense`."""
        rows, indices, values = cells.restricted(self.features)
        sparse_logits = np.bincount(rows, values * self.weights[indices], len(dense))
        return _sigmoid(
            sparse_logits + (dense * self.dense_weights).sum(axis=1) + self.bias
        )


def select_features(
    features: np.ndarray,
    doc_freqs: np.ndarray,
    class_counts: np.ndarray,
    max_features: int,
) -> SelectedFeatures:
    """Select the top features associated with the positive class, ranked by chi-squared.

    `class_counts` holds the number of negative and positive texts, and `doc_freqs` holds those counts per feature.
    """
    (neg_freq, pos_freq), (negatives, positives) = doc_freqs.T.astype(
        float
    ), class_counts.astype(float)
    total = negatives + positives
    doc_freq = neg_freq + pos_freq
    excess = np.maximum(pos_freq * negatives - neg_freq * positives, 0)
    chi_squared = (
        total
        * excess**2
        / np.maximum(doc_freq * (total - doc_freq) * positives * negatives, 1)
    )
    significant = np.flatnonzero(
        (pos_freq > 1) & (chi_squared > _CHI_SQUARED_THRESHOLD)
    )
    top = significant[
        np.lexsort((features[significant], -chi_squared[significant]))[:max_features]
    ]
    smoothing = 1 / max(total, 1)
    ratios = (pos_freq[top] / positives + smoothing) / (
        neg_freq[top] / negatives + smoothing
    )
    return SelectedFeatures(features[top], np.log(ratios))


def fit_logistic_regression(
    cells: Cells, dense: np.ndarray, labels: np.ndarray, selected: SelectedFeatures
) -> LinearModel:
    """Fit an elastic-net logistic regression by coordinate descent, ignoring rows whose label is NaN.

    Features are scaled by their log ratios (Wang and Manning, 2012), so a discriminative word needs few examples to
    gain weight. Their weights are non-negative: padding a text with other words can dilute a signal but not cancel it.
    """
    labelled = ~np.isnan(labels)
    rows, indices, values = cells.restricted(selected.features)
    order = np.flatnonzero(labelled[rows])[
        np.argsort(indices[labelled[rows]], kind="stable")
    ]
    offsets = np.searchsorted(indices[order], np.arange(len(selected.features) + 1))
    scaled = values * selected.log_ratios[indices]
    columns = [
        (rows[order[a:b]], scaled[order[a:b]], _LASSO, _RIDGE, 0.0)
        for a, b in zip(offsets, offsets[1:])
    ]
    columns += [
        (labelled, column[labelled], 0.0, _RIDGE, -np.inf) for column in dense.T
    ]
    columns.append((labelled, np.ones(labelled.sum()), 0.0, 1e-3, -np.inf))

    weights = np.zeros(len(columns))
    # With no training examples the model falls back to this prior, which predicts the negative class.
    prior = np.log((np.nansum(labels) + 0.01) / (np.nansum(1 - labels) + 1))
    logits = np.full(len(labels), prior)
    for _ in range(_MAX_ITERATIONS):
        prev_logits = logits.copy()
        for j, (row_index, column, lasso, ridge, min_weight) in enumerate(columns):
            probs = _sigmoid(logits[row_index])
            gradient = (
                ((probs - labels[row_index]) * column).sum()
                + ridge * weights[j]
                + lasso
            )
            hessian = (probs * (1 - probs) * column**2).sum() + ridge
            # Trust region: clip the Newton step so that no row's logit changes by more than 2.
            max_step = 2 / column.max(initial=1e-9)
            step = max(
                min(-gradient / hessian, max_step), -max_step, min_weight - weights[j]
            )
            weights[j] += step
            logits[row_index] += step * column
        if np.abs(logits - prev_logits).max(initial=0) < _TOLERANCE:
            break
    sparse_weights, dense_weights, bias = np.split(
        weights, [len(selected.features), len(weights) - 1]
    )
    return LinearModel(
        selected.features,
        sparse_weights * selected.log_ratios,
        dense_weights,
        float(prior + bias[0]),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
