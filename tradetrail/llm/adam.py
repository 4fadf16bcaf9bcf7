"""Adam optimiser for training the small classifiers."""

from collections.abc import Callable, Sequence

import numpy as np


def minimise(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
    never_negative: Sequence[np.ndarray] = (),
) -> None:
    """Update `params` in place with Adam (Kingma and Ba, 2015), decaying `rate` linearly to 0."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
        for param in never_negative:
            param.clip(min=0, out=param)
