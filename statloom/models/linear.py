"""Least-squares and logistic regression.

The logistic fit uses Newton's method. With tens of features it converges to full precision
in about five passes over the data, whereas Spark ML's quasi-Newton solver takes sixty or more.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from statloom.functions.columns import quoted, sql_double
from statloom.functions.numeric import sigmoid
from statloom.models.examples import Examples, Predictor, packed_totals, with_vectors
from statloom.operators.scaling import to_double_array

MAX_STEPS = 100
LOCAL_STEPS = 12
BATCH_ROWS = 4096
# Stop after the first Newton step whose predicted decrease in the summed loss is below this value.
CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: np.ndarray

    def terms(self, feature_names: Sequence[str]) -> list[tuple[str, float]]:
        """Return the parameters as ``(name, value)`` pairs, starting with the intercept."""
        return [
            ("intercept", self.intercept),
            *zip(feature_names, self.coefficients.tolist()),
        ]

    def effects(self, features_col: str = "features") -> Column:
        """Multiply each element of the features array by its coefficient."""
        return expr(f"array({', '.join(self._products(features_col))})")

    def score(self, features_col: str = "features") -> Column:
        """Return the intercept plus all effects: the prediction, or the log-odds for a logistic model."""
        return expr(
            " + ".join([sql_double(self.intercept), *self._products(features_col)])
        )

    def probability(self, features_col: str = "features") -> Column:
        """Return the probability of class 1 for a logistic model."""
        return sigmoid(self.score(features_col))

    def _products(self, features_col: str) -> list[str]:
        return [
            f"{sql_double(weight)} * {quoted(features_col)}[{i}]"
            for i, weight in enumerate(self.coefficients)
        ]


def fit_least_squares(
    rows: DataFrame, columns: Sequence[str], label: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept using the normal equations. ``rows`` must not be empty."""
    train_df = with_vectors(
        rows.select(
            to_double_array(columns).alias("features"), col(label).alias("label")
        )
    )
    model = LinearRegression(solver="normal", tol=1e-12).fit(train_df)
    return LinearModel(model.intercept, model.coefficients.toArray())


def fit_logistic(
    examples: Examples, teacher: Predictor | None = None
) -> LinearModel | None:
    """Fit an L2-regularised logistic regression, or return None unless both classes are present.

    Minimises the summed log loss plus half the sum of squared coefficients; the intercept is not penalised.
    If ``teacher`` is given, its predicted classes are used as the labels.
    """
    if not examples.n:
        return None

    def pack_block(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bit-pack the binary columns and precompute the labels so the teacher runs only once per block."""
        is_binary = ((features == 0) | (features == 1)).all(axis=0)
        labels = labels if teacher is None else (teacher(features) > 0.5).astype(float)
        return (
            labels,
            is_binary,
            np.packbits(features == 1, axis=1),
            features[:, ~is_binary],
        )

    def approximate_block_loss(labels: np.ndarray, *packed: np.ndarray) -> np.ndarray:
        """Build a quadratic approximation of the block's loss around the block's optimum.

        Returns the positive label count, then the approximation's gradient and Hessian at the origin.
        """
        features = _restore_features(*packed)
        weights = _fit_matrix(features, labels, LOCAL_STEPS)
        _, gradient, hessian = _unpack_loss_and_derivatives(
            _loss_and_derivatives(features, labels, weights)
        )
        return np.r_[labels.sum(), gradient - hessian @ weights, hessian.ravel()]

    with packed_totals(examples.rows, examples.blocks, pack_block) as sum_blocks:
        n_positives, gradient, hessian = _unpack_loss_and_derivatives(
            sum_blocks(approximate_block_loss)
        )
        if n_positives in (0, examples.n):
            return None
        initial_weights = -np.linalg.solve(
            hessian + np.diag(_penalty_mask(len(gradient))), gradient
        )

        def objective(weights: np.ndarray) -> np.ndarray:
            return sum_blocks(
                lambda labels, *packed: _loss_and_derivatives(
                    _restore_features(*packed), labels, weights
                )
            )

        weights = _minimise_newton(
            objective, initial_weights, MAX_STEPS, loss_at_origin=examples.n * np.log(2)
        )
    return LinearModel(float(weights[0]), weights[1:])


def fit_logistic_locally(
    features: np.ndarray, labels: np.ndarray
) -> LinearModel | None:
    """Fit the :func:`fit_logistic` model in memory, for hand-labelled data too small to justify a Spark job."""
    if len(set(labels)) < 2:
        return None
    weights = _fit_matrix(features, labels, MAX_STEPS)
    return LinearModel(float(weights[0]), weights[1:])


def _restore_features(
    is_binary: np.ndarray, packed_bits: np.ndarray, non_binary_features: np.ndarray
) -> np.ndarray:
    """Rebuild a block's feature matrix from its bit-packed binary columns and its non-binary columns."""
    features = np.unpackbits(packed_bits, axis=1, count=len(is_binary)).astype(float)
    features[:, ~is_binary] = non_binary_features
    return features


def _fit_matrix(features: np.ndarray, labels: np.ndarray, max_steps: int) -> np.ndarray:
    origin = np.zeros(features.shape[1] + 1)
    return _minimise_newton(
        lambda weights: _loss_and_derivatives(features, labels, weights),
        origin,
        max_steps,
        np.inf,
    )


def _minimise_newton(
    objective: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    max_steps: int,
    loss_at_origin: float,
):
    """Minimise the L2-penalised loss by Newton's method, backtracking halfway to the best weights if it increases."""
    penalty_mask = _penalty_mask(len(weights))
    best_weights = np.zeros_like(weights)
    best_loss = loss_at_origin
    for _ in range(max_steps):
        loss, gradient, hessian = _unpack_loss_and_derivatives(objective(weights))
        loss = loss + penalty_mask @ weights**2 / 2
        gradient = gradient + penalty_mask * weights
        if loss > best_loss * (1 + 1e-12):
            weights = (weights + best_weights) / 2
            continue
        step = np.linalg.solve(hessian + np.diag(penalty_mask), gradient)
        best_weights = weights
        best_loss = loss
        weights = weights - step
        if gradient @ step < CONVERGENCE_TOLERANCE:
            return weights
    return best_weights


def _loss_and_derivatives(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the summed log loss, its gradient and its Hessian at ``weights`` as one flat array."""
    offsets = range(BATCH_ROWS, len(labels), BATCH_ROWS)
    return sum(
        _batch_loss_and_derivatives(*batch, weights)
        for batch in zip(np.split(features, offsets), np.split(labels, offsets))
    )


def _batch_loss_and_derivatives(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    design = np.c_[np.ones(len(features)), features]
    log_odds = design @ weights
    softplus = np.logaddexp(0, log_odds)
    weighted_design = design * np.exp(log_odds / 2 - softplus)[:, None]
    residual = np.exp(log_odds - softplus) - labels
    return np.r_[
        (softplus - labels * log_odds).sum(),
        residual @ design,
        (weighted_design.T @ weighted_design).ravel(),
    ]


def _unpack_loss_and_derivatives(
    flat: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    n_weights = int(np.sqrt(len(flat)))
    return (
        flat[0],
        flat[1 : n_weights + 1],
        flat[n_weights + 1 :].reshape(n_weights, n_weights),
    )


def _penalty_mask(n_weights: int) -> np.ndarray:
    return np.r_[0.0, np.ones(n_weights - 1)]
