"""Limited-memory BFGS (L-BFGS) for fitting small convex models on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    tolerance: float = 1e-6,
    history_size: int = 10,
) -> np.ndarray:
    """Minimize ``objective``, stopping when the relative decrease in loss is at most ``tolerance``.

    ``objective`` must return a non-negative loss and its gradient.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    while True:
        step = (
            _lbfgs_direction(gradient, history)
            if history
            else -gradient / max(1.0, np.linalg.norm(gradient))
        )
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step):
            step = step / 2
            if not np.abs(step).max() > 1e-12:
                return params
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= tolerance * max(loss, 1.0):
            return params + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
