"""Numerical helpers for fitting small models on a bounded sample."""

from collections.abc import Callable

import numpy as np

# Default moment decay rates (beta1, beta2) of the Adam optimiser (Kingma and Ba, 2015).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softplus(logits: np.ndarray) -> np.ndarray:
    """Compute ``-log(1 - sigmoid(logits))`` without overflow."""
    return np.logaddexp(0, logits)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    learning_rate: float,
    lower_bounds: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay to zero, clipping parameters to ``lower_bounds``."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params)
        first_moment = MEAN_DECAY * first_moment + (1 - MEAN_DECAY) * gradient
        second_moment = SQUARE_DECAY * second_moment + (1 - SQUARE_DECAY) * gradient**2
        rms = np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-8
        update = (
            learning_rate
            * (1 - step / n_steps)
            * first_moment
            / (1 - MEAN_DECAY**step)
            / rms
        )
        params = np.maximum(params - update, lower_bounds)
    return params
