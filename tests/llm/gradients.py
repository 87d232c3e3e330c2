"""Finite-difference gradient checks for backpropagation."""

from collections.abc import Callable

import numpy as np
import pytest


def assert_gradient(
    loss_fn: Callable[[], float], params: np.ndarray, gradient: np.ndarray
) -> None:
    """Assert that `gradient` matches the loss's central difference along a random perturbation of `params`."""
    step = 1e-6 * np.random.default_rng(0).normal(size=params.shape)
    losses = []
    for delta in (step, -2 * step, step):
        params += delta
        losses.append(loss_fn())
    assert (losses[0] - losses[1]) / 2 == pytest.approx(
        (gradient * step).sum(), rel=1e-4, abs=1e-13
    )
