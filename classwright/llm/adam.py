"""Adam optimiser for the small models that are fitted on size-limited samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_BETAS = (0.9, 0.999)
_EPSILON = 1e-8


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update the parameters in place using Adam (Kingma and Ba, 2015), with linear learning rate decay to zero."""
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - _BETAS[1] ** step)
            / (1 - _BETAS[0] ** step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradient_fn(), moments, strict=True
        ):
            first_moment += (1 - _BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - _BETAS[1]) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
