"""L-BFGS optimizer for the smooth loss functions of models fitted on a bounded sample."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 8


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    else:
        direction = direction / max(1.0, np.linalg.norm(gradient))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-5,
    max_steps: int = 2000,
) -> np.ndarray:
    """Minimize a loss using L-BFGS with backtracking line search.

    Stops once the relative loss decrease is at most ``tolerance``. Warns if not converged after ``max_steps``.
    """
    x, (loss, gradient), history = x0, loss_and_gradient(x0), deque(maxlen=HISTORY_SIZE)
    for _ in range(max_steps):
        step = _search_direction(gradient, history)
        new_loss, new_gradient = loss_and_gradient(x + step)
        while step.any() and not new_loss <= loss + 1e-4 * (gradient @ step):
            step = step / 2
            new_loss, new_gradient = loss_and_gradient(x + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        loss_decrease = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if loss_decrease <= tolerance * max(abs(loss), 1.0):
            return x
    warnings.warn(
        f"the fit has not converged after {max_steps} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return x
