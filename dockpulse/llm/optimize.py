"""Projected L-BFGS optimizer for fitting this package's small models on size-limited samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, free: np.ndarray
) -> np.ndarray:
    """Compute the search direction for the ``free`` parameters by L-BFGS two-loop recursion."""
    pairs = [(step * free, grad_diff * free) for step, grad_diff in history]
    pairs = [(step, grad_diff) for step, grad_diff in pairs if step @ grad_diff > 1e-12]
    direction, alphas = gradient * free, []
    for step, grad_diff in reversed(pairs):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if pairs:
        direction = (
            direction * (pairs[-1][0] @ pairs[-1][1]) / (pairs[-1][1] @ pairs[-1][1])
        )
    else:
        direction = direction / max(np.abs(direction).max(), 1)
    for (step, grad_diff), alpha in zip(pairs, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return -direction


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    steps: int = 300,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimize ``objective``, which returns its value and gradient, subject to ``lower_bound``."""
    point = initial_point
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(steps):
        direction = _lbfgs_direction(
            gradient, history, free=(point > lower_bound) | (gradient < 0)
        )
        for step_size in 0.5 ** np.arange(30):
            trial = np.maximum(point + step_size * direction, lower_bound)
            trial_value, trial_gradient = objective(trial)
            if trial_value <= value + _SUFFICIENT_DECREASE * min(
                gradient @ (trial - point), 0
            ):
                break
        if value - trial_value <= tolerance * max(abs(value), 1):
            if not history:
                break
            history.clear()
            continue
        history.append((trial - point, trial_gradient - gradient))
        point = trial
        value = trial_value
        gradient = trial_gradient
    return point
