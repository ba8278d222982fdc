"""Classifier chains of sparse logistic regression models (Read et al., "Classifier Chains").

Each model predicts one category from a row's features and the probabilities predicted by earlier
models in the chain. Training uses out-of-fold probabilities: each comes from a model fitted
without that row, so it is as noisy as the probabilities seen at inference time.
"""

from dataclasses import dataclass

import numpy as np

from tagtide.llm.training import sigmoid

_MAX_SWEEPS = 60
_MAX_STEP_SIZE = 2.0
_CONVERGENCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class SparseInputs:
    """A sparse feature matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(
            self.rows, weights[self.columns] * self.values, self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return each column's weighted sum."""
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, self.shape[1]
        )

    def with_column(self, values: np.ndarray) -> "SparseInputs":
        """Return a copy with a dense column appended."""
        n_rows, n_columns = self.shape
        return SparseInputs(
            (n_rows, n_columns + 1),
            np.append(self.rows, np.arange(n_rows)),
            np.append(self.columns, np.full(n_rows, n_columns)),
            np.append(self.values, values),
        )

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        starts = np.searchsorted(self.columns[order], np.arange(1, self.shape[1]))
        return [
            (self.rows[indices], self.values[indices])
            for indices in np.split(order, starts)
        ]


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model whose trailing weights apply to earlier models' predictions."""

    bias: float
    weights: np.ndarray

    def predict(self, features: SparseInputs) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.bias + features.times(self.weights))


def predict_chain(
    models: list[LogisticModel], features: SparseInputs
) -> list[np.ndarray]:
    """Return the predicted probabilities for each category, in chain order."""
    probabilities = []
    for model in models:
        probabilities.append(model.predict(features))
        features = features.with_column(probabilities[-1])
    return probabilities


def fit_chain(
    features: SparseInputs, targets: list[np.ndarray], folds: np.ndarray, penalty: float
) -> list[LogisticModel]:
    """Fit one model per array of binary labels in `targets`. `folds` holds each row's fold id."""
    models = []
    for target in targets:
        models.append(
            fit_logistic(features, target, np.ones(len(target), bool), penalty)
        )
        if len(models) < len(targets):
            features = features.with_column(
                predict_out_of_fold(features, target, folds, penalty)
            )
    return models


def predict_out_of_fold(
    features: SparseInputs, target: np.ndarray, folds: np.ndarray, penalty: float
) -> np.ndarray:
    """Predict each fold's rows using a model trained on the other folds."""
    probabilities = np.zeros(len(target))
    for fold in np.unique(folds):
        held_out = folds == fold
        probabilities[held_out] = fit_logistic(
            features, target, ~held_out, penalty
        ).predict(features)[held_out]
    return probabilities


def fit_logistic(
    features: SparseInputs, target: np.ndarray, train_mask: np.ndarray, penalty: float
) -> LogisticModel:
    """Fit logistic regression with an L1 `penalty` on the `train_mask` rows by coordinate descent.

    With no positive examples, the model predicts a probability near zero for every row.
    """
    positive_rate = (target[train_mask].sum() + 0.01) / (train_mask.sum() + 1)
    bias = float(np.log(positive_rate / (1 - positive_rate)))
    weights = np.zeros(features.shape[1])
    if len(np.unique(target[train_mask])) < 2:
        return LogisticModel(bias, weights)
    logits = np.full(len(target), bias)
    columns = features.by_column()

    def take_newton_step(
        rows: np.ndarray, values: np.ndarray, weight: float, l1_penalty: float
    ) -> float:
        """Take one Newton step along a coordinate, update the logits and return the signed step."""
        probabilities = sigmoid(logits[rows])
        masked_values = train_mask[rows] * values
        curvature = (masked_values * values) @ (
            probabilities * (1 - probabilities)
        ) + 1e-9
        linear_term = weight * curvature + masked_values @ (
            target[rows] - probabilities
        )
        new_weight = (
            np.sign(linear_term) * max(abs(linear_term) - l1_penalty, 0.0) / curvature
        )
        step = min(max(new_weight - weight, -_MAX_STEP_SIZE), _MAX_STEP_SIZE)
        logits[rows] += step * values
        return step

    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        abs_gradients = np.abs(
            features.column_sums(train_mask * (target - sigmoid(logits)))
        )
        active_set = np.flatnonzero((abs_gradients > penalty) | (weights != 0))
        for column in active_set[np.argsort(-abs_gradients[active_set], kind="stable")]:
            weights[column] += take_newton_step(
                *columns[column], weights[column], penalty
            )
        bias_step = take_newton_step(
            np.arange(len(target)), np.ones(len(target)), bias, 0.0
        )
        bias += bias_step
        if (
            np.abs(weights - prev_weights).max(initial=abs(bias_step))
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return LogisticModel(bias, weights)
