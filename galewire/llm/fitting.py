"""L-BFGS minimization of smooth loss functions, for fitting small models to bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimize(
    loss_fn: LossFunction, params: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the relative improvement falls below ``tolerance``.

    ``loss_fn`` returns the loss, which must be bounded below, and its gradient.
    """
    loss, gradient = loss_fn(params)
    history = deque(maxlen=20)
    while True:
        step = _descent_direction(gradient, history)
        while not (trial := loss_fn(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
            if not np.abs(step).max() > 1e-12:
                return params
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(abs(loss), 1.0):
            return params
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
