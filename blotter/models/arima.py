"""One regression with seasonal ARIMA errors, differenced once and once seasonally, fitted inside a task.

With B the backshift, s the period and x the regressors, the model of a series y is

    ar(B) * seasonal_ar(B^s) * (1 - B) * (1 - B^s) * (y - x @ effects) = ma(B) * seasonal_ma(B^s) * shocks

and the fit minimises the sum of squared shocks (conditional least squares; Box and Jenkins, 1970). After a
z-transform each polynomial in B is a plain factor, so the recursive filters become a few array operations.
"""

from typing import NamedTuple

import numpy as np

MAX_STEPS = 5_000

# A fit has converged once no free parameter's slope has a larger cosine than this with the shocks.
_TOLERANCE = 1e-5
_MAX_REFLECTION = 0.999
_WARM_UP_SEASONS = 8

# Daily counts are mostly noise around a slow level, which puts the first moving-average terms near -1.
_INITIAL_MA_GUESS = -0.9


class ArimaOrder(NamedTuple):
    """The ordinary and seasonal autoregressive and moving-average orders."""

    p: int
    q: int
    seasonal_p: int = 0
    seasonal_q: int = 1


class ArimaFit(NamedTuple):
    """The information criterion of a fit, its forecast, and whether it reached a minimum within `MAX_STEPS`."""

    aic: float
    forecast: np.ndarray
    converged: bool


def fit_arima(
    values: np.ndarray, regressors: np.ndarray, order: ArimaOrder, period: int = 7
) -> ArimaFit:
    """Fit `values` and forecast the days by which `regressors`, one row per day, reach past them."""
    problem = _ArimaProblem(values, regressors, order, period)
    best, converged = _least_squares(problem)
    variance = max(best.squared_error / len(values), 1e-12)
    aic = len(values) * (np.log(2 * np.pi * variance) + 1) + 2 * (
        len(best.parameters) + 1
    )
    return ArimaFit(aic, problem.forecast(best), converged)


class _ZTransform:
    """A z-transform taken inside the unit circle, where the wrap-around of a long filter has died out."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._size = 1 << (2 * length).bit_length()
        self._damping = 1e-8 ** (np.arange(length) / self._size)
        self.backshift = self.of(np.array([0.0, 1.0]))

    def of(self, values: np.ndarray) -> np.ndarray:
        return np.fft.rfft(values * self._damping[: values.shape[-1]], self._size)

    def inverse(self, transformed: np.ndarray) -> np.ndarray:
        return (
            np.fft.irfft(transformed, self._size)[..., : self._length] / self._damping
        )


class _Candidate(NamedTuple):
    """Parameters with the filter that they define, the shocks that it leaves, and the shocks' derivatives."""

    parameters: np.ndarray
    whitening: np.ndarray
    shocks: np.ndarray
    slopes: np.ndarray

    @property
    def squared_error(self) -> float:
        return self.shocks @ self.shocks


class _ArimaProblem:
    """A series and an order. Parameters are the four polynomials' reflection coefficients, then the effects."""

    def __init__(
        self, values: np.ndarray, regressors: np.ndarray, order: ArimaOrder, period: int
    ) -> None:
        n_observed, n_days = len(values), len(regressors)
        self._n_observed = n_observed
        self._order = order
        self._transform = _ZTransform(n_days)
        # Days before the series are taken to follow its early seasonal pattern. Starting from single noisy
        # days instead would bias the moving-average terms.
        self._baseline = _initial_seasonal_pattern(values, period, n_days)
        centred = [
            column - _initial_seasonal_pattern(column[:n_observed], period, n_days)
            for column in regressors.T
        ]
        # Seasonal differencing erases a regressor that repeats every season, such as a weekend flag.
        varying = [
            column for column in centred if np.abs(column[:n_observed]).max() > 1e-9
        ]

        backshift = self._transform.backshift
        self._series = self._transform.of(values - self._baseline[:n_observed])
        self._regressors = self._transform.of(np.reshape(varying, (-1, n_days)))
        self.bounds = np.repeat([_MAX_REFLECTION, np.inf], [sum(order), len(varying)])
        self._differencing = (1 - backshift) * (1 - backshift**period)
        self._lags = [
            backshift ** (step * np.arange(1, count + 1))[:, None]
            for count, step in zip(order, (1, 1, period, period), strict=True)
        ]

    def first_guess(self) -> np.ndarray:
        parameters = np.zeros(sum(self._order) + len(self._regressors))
        _, ma, _, seasonal_ma, _ = self._parts(parameters)
        ma[:1] = seasonal_ma[:1] = _INITIAL_MA_GUESS
        return parameters

    def evaluate(self, parameters: np.ndarray) -> _Candidate:
        *reflections, effects = self._parts(parameters)
        polynomials = [
            _polynomial_terms(part) @ lags
            for part, lags in zip(reflections, self._lags, strict=True)
        ]
        ar, ma, seasonal_ar, seasonal_ma = (
            1 + polynomial[0] for polynomial in polynomials
        )
        whitening = self._differencing * ar * seasonal_ar / (ma * seasonal_ma)
        shocks = whitening * (self._series - effects @ self._regressors)
        factors = (ar, -ma, seasonal_ar, -seasonal_ma)
        slopes = [
            terms[1:] * (shocks / factor)
            for terms, factor in zip(polynomials, factors, strict=True)
        ]
        rows = self._transform.inverse(
            np.vstack([shocks, *slopes, -whitening * self._regressors])
        )
        return _Candidate(
            parameters,
            whitening,
            rows[0, : self._n_observed],
            rows[1:, : self._n_observed],
        )

    def forecast(self, fitted: _Candidate) -> np.ndarray:
        """The days after the series, if no further shocks come."""
        effects = self._parts(fitted.parameters)[-1]
        path = (
            effects @ self._regressors
            + self._transform.of(fitted.shocks) / fitted.whitening
        )
        return (self._baseline + self._transform.inverse(path))[self._n_observed :]

    def _parts(self, parameters: np.ndarray) -> list[np.ndarray]:
        return np.split(parameters, np.cumsum(self._order))


def _polynomial_terms(reflections: np.ndarray) -> np.ndarray:
    """A polynomial's terms, then their slope in each reflection coefficient. It is stable if all lie within ±1."""
    terms = np.zeros((len(reflections) + 1, len(reflections)))
    for k, reflection in enumerate(reflections):
        mirrored = terms[:, :k][:, ::-1].copy()
        terms[:, :k] += reflection * mirrored
        terms[0, k], terms[k + 1, :k], terms[k + 1, k] = reflection, mirrored[0], 1
    return terms


def _least_squares(problem: _ArimaProblem) -> tuple[_Candidate, bool]:
    """Levenberg-Marquardt steps within the bounds, more cautious after each that gains less than it promised."""
    best = problem.evaluate(problem.first_guess())
    caution = 1e-4
    for _ in range(MAX_STEPS):
        is_held = (np.abs(best.parameters) >= problem.bounds) & (
            best.slopes @ best.shocks * best.parameters < 0
        )
        slopes = best.slopes * ~is_held[:, None]
        gradient = slopes @ best.shocks
        curvature = slopes @ slopes.T
        if (
            gradient**2
            <= _TOLERANCE**2 * np.diag(curvature) * max(best.squared_error, 1e-6)
        ).all():
            return best, True
        step = np.linalg.lstsq(
            curvature + caution * np.diag(np.diag(curvature)), gradient, rcond=None
        )[0]
        trial = problem.evaluate(
            np.clip(best.parameters - step * ~is_held, -problem.bounds, problem.bounds)
        )
        gain = best.squared_error - trial.squared_error
        promised = step @ (2 * gradient - curvature @ step)
        factor = 0.3 if gain > 0.75 * promised else 1 if gain > 0.25 * promised else 4
        caution = np.clip(caution * factor, 1e-12, 1e12)
        best = trial if gain > 0 else best
    return best, False


def _initial_seasonal_pattern(
    values: np.ndarray, period: int, length: int
) -> np.ndarray:
    """The mean of the first few seasons, repeated to `length` days."""
    seasons = min(_WARM_UP_SEASONS, len(values) // period)
    return np.resize(
        values[: seasons * period].reshape(seasons, period).mean(axis=0), length
    )
