"""Limited-memory BFGS (L-BFGS), with the line search and constants that Spark ML uses to train neural networks."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# TRIALS applies separately to the bracketing and zoom phases of the line search.
CORRECTIONS, TRIALS = 10, 10
SUFFICIENT_FALL, SUFFICIENT_FLATNESS = 1e-4, 0.9
TOLERANCE = 1e-6

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(objective: Objective, weights: np.ndarray, max_iter: int) -> np.ndarray:
    """Return the weights after ``max_iter`` L-BFGS steps, stopping early if the loss no longer decreases."""
    history, n_iter = deque(maxlen=CORRECTIONS), 0
    loss, gradient = objective(weights)
    while n_iter < max_iter and np.linalg.norm(gradient) > max(
        TOLERANCE * abs(loss), 1e-8
    ):
        direction = _lbfgs_direction(gradient, history)
        initial = _LineSearchTrial(0.0, loss, gradient @ direction, gradient)
        accepted = _line_search(
            objective,
            weights,
            direction,
            initial,
            1.0 if n_iter else 1 / np.linalg.norm(direction),
        )
        if accepted is None:
            if not history:
                break
            history.clear()
            continue
        history.append((accepted.length * direction, accepted.gradient - gradient))
        weights = weights + accepted.length * direction
        loss = accepted.loss
        gradient = accepted.gradient
        n_iter += 1
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta / (grad_delta @ grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    initial: _LineSearchTrial,
    step_size: float,
) -> _LineSearchTrial | None:
    """Find a step satisfying the strong Wolfe conditions by bracketing, then zooming. Return None on failure."""
    low = initial
    high = None
    bracket_iters = 0
    zoom_iters = 0
    while (zoom_iters if high else bracket_iters) < TRIALS:
        bracket_iters, zoom_iters = (
            (bracket_iters, zoom_iters + 1) if high else (bracket_iters + 1, 0)
        )
        loss, gradient = objective(weights + step_size * direction)
        trial = _LineSearchTrial(step_size, loss, gradient @ direction, gradient)
        if (
            not loss <= initial.loss + SUFFICIENT_FALL * step_size * initial.slope
            or loss >= low.loss
        ):
            high = trial
        elif abs(trial.slope) <= SUFFICIENT_FLATNESS * abs(initial.slope):
            return trial
        else:
            if trial.slope * (high.length - low.length if high else 1) >= 0:
                high = low
            low = trial
        step_size = (
            _cubic_interpolate(*sorted((low, high), key=lambda bound: bound.length))
            if high
            else 1.5 * step_size
        )
    return None


def _cubic_interpolate(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step size that minimises the cubic through two trials, clamped away from both endpoints."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
