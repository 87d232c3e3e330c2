"""Least squares for the few thousand days of one series, fitted inside a task."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearFit:
    """A linear model; the first coefficient is the constant."""

    coefficients: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """One prediction per row."""
        return self.coefficients[0] + inputs @ self.coefficients[1:]


def least_squares(inputs: np.ndarray, target: np.ndarray) -> LinearFit:
    """The least-squares fit of smallest norm, which is unique although a rolling mean repeats the lags."""
    design = np.column_stack([np.ones(len(inputs)), inputs])
    return LinearFit(np.linalg.lstsq(design, target, rcond=None)[0])
