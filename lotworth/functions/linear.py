"""Fit and evaluate linear models from ``Moments`` without rescanning the data.

The objective matches MLlib's ``LinearRegression``::

    MSE / 2  +  L * A * sum(|w * s|)  +  L * (1 - A) * sum((w * s)**2) / (2 * t)

where ``L`` is ``reg_param``, ``A`` is ``elastic_net_param``, ``w`` is a feature's weight, and ``s``
and ``t`` are the population standard deviations of that feature and the label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lotworth.functions.moments import Moments

# An eigenvalue below this fraction of the largest one indicates collinear features.
_COLLINEARITY_TOLERANCE = 1e-10
# Convergence tolerance for standardised weights, also used as a negligible ridge term.
_ZERO_TOLERANCE = 1e-12
# Residual variance below this fraction of the label variance is treated as rounding noise.
ROUNDING_TOLERANCE = 1e-14


@dataclass(frozen=True)
class FitSettings:
    """Regularisation strength, L1 ratio and maximum number of iterations."""

    reg_param: float = 0.3
    elastic_net_param: float = 0.8
    max_iter: int = 100

    def __post_init__(self) -> None:
        if not (
            self.reg_param >= 0
            and 0 <= self.elastic_net_param <= 1
            and self.max_iter >= 1
        ):
            raise ValueError(f"Out of range: {self}")


DEFAULT_SETTINGS = FitSettings()
NO_PENALTY = FitSettings(reg_param=0.0)


@dataclass(frozen=True)
class LinearFit:
    """An intercept and one coefficient per feature, in the original units."""

    label: str
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    @property
    def terms(self) -> dict[str, float]:
        return {
            **dict(zip(self.features, self.coefficients)),
            "intercept": self.intercept,
        }


@dataclass(frozen=True)
class Metrics:
    """Regression metrics: None without rows or a model. ``r2`` is None for a constant label."""

    row_count: int
    mean_error: float | None = None
    rmse: float | None = None
    r2: float | None = None


def fit_linear(
    moments: Moments, features: Sequence[str], label: str, settings: FitSettings
) -> LinearFit | None:
    """Fit an elastic net model, or return None for empty input. Constant features get weight 0."""
    if not moments.count:
        return None
    stats = moments.select([*features, label])
    weights = np.zeros(len(features))
    label_std = stats.deviation[-1]
    varying_idx, std, correlation = _standardise(stats)
    if label_std and varying_idx.size:
        target = stats.covariance[varying_idx, -1] / (std * label_std)
        reg_strength = settings.reg_param / label_std
        l1_ratio = settings.elastic_net_param
        gram = correlation + reg_strength * (1 - l1_ratio) * np.eye(varying_idx.size)
        solution = _minimise(gram, target, reg_strength * l1_ratio, settings.max_iter)
        weights[varying_idx] = solution * label_std / std
    intercept = float(stats.mean[-1] - weights @ stats.mean[:-1])
    return LinearFit(label, tuple(features), intercept, tuple(weights.tolist()))


def compute_metrics(fit: LinearFit | None, moments: Moments) -> Metrics:
    """Evaluate the fit on the data summarised by ``moments``, which may be held-out data."""
    if fit is None or not moments.count:
        return Metrics(moments.count)
    stats = moments.select([*fit.features, fit.label])
    residual_weights = np.append(np.negative(fit.coefficients), 1.0)
    mean_error = float(residual_weights @ stats.mean - fit.intercept)
    residual_var = float(residual_weights @ stats.covariance @ residual_weights)
    label_var = float(stats.covariance[-1, -1])
    mse = mean_error**2 + (
        residual_var if residual_var > ROUNDING_TOLERANCE * label_var else 0.0
    )
    r2 = 1 - mse / label_var if label_var > 0 else None
    return Metrics(moments.count, mean_error, mse**0.5, r2)


def objective(fit: LinearFit, moments: Moments, settings: FitSettings) -> float:
    """Evaluate the elastic net objective for the given fit."""
    std = moments.select([*fit.features, fit.label]).deviation
    scaled_coefs = std[:-1] * fit.coefficients
    l1_ratio = settings.elastic_net_param
    ridge = scaled_coefs @ scaled_coefs / (2 * std[-1]) if std[-1] else 0.0
    penalty = settings.reg_param * (
        l1_ratio * np.abs(scaled_coefs).sum() + (1 - l1_ratio) * ridge
    )
    return float(compute_metrics(fit, moments).rmse ** 2 / 2 + penalty)


def standard_errors(fit: LinearFit, moments: Moments) -> dict[str, float]:
    """Return the standard error of each term of an unregularised fit, where defined."""
    stats = moments.select([*fit.features, fit.label])
    varying_idx, std, correlation = _standardise(stats)
    dof = stats.count - varying_idx.size - 1
    eigenvalues = np.linalg.eigvalsh(correlation)
    if dof <= 0 or np.any(
        eigenvalues <= _COLLINEARITY_TOLERANCE * eigenvalues.max(initial=0.0)
    ):
        return {}
    mse_per_dof = compute_metrics(fit, moments).rmse ** 2 / dof
    inverse = np.linalg.inv(correlation)
    centre = stats.mean[varying_idx] / std
    variances = (
        np.append(np.diag(inverse) / std**2, 1 + centre @ inverse @ centre)
        * mse_per_dof
    )
    terms = [*(fit.features[i] for i in varying_idx), "intercept"]
    return dict(zip(terms, np.sqrt(variances).tolist()))


def _standardise(stats: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, standard deviations and correlation matrix of non-constant features.

    The label must be the last variable in ``stats``.
    """
    varying_idx = np.flatnonzero(stats.deviation[:-1])
    std = stats.deviation[varying_idx]
    return (
        varying_idx,
        std,
        stats.covariance[np.ix_(varying_idx, varying_idx)] / np.outer(std, std),
    )


def _minimise(
    gram: np.ndarray, target: np.ndarray, l1: float, max_iter: int
) -> np.ndarray:
    """Minimise ``b @ gram @ b / 2 - target @ b + l1 * sum(|b|)``.

    Each iteration runs a coordinate descent sweep to choose the signs, then a linear solve for
    the optimal weights with those signs. This converges to the exact minimum in a few iterations,
    even when correlated features would make plain coordinate descent slow.
    """
    if not l1:
        return (
            np.linalg.pinv(gram, rcond=_COLLINEARITY_TOLERANCE, hermitian=True) @ target
        )
    gram = gram + _ZERO_TOLERANCE * np.eye(len(target))
    weights = np.zeros(len(target))
    for _ in range(max_iter):
        prev_weights = weights.copy()
        for j, row in enumerate(gram):
            residual_corr = target[j] - row @ weights + row[j] * weights[j]
            weights[j] = (residual_corr - np.clip(residual_corr, -l1, l1)) / row[j]
        weights = _solve_active_set(gram, target, l1, weights)
        if np.abs(weights - prev_weights).max() <= _ZERO_TOLERANCE:
            break
    return weights


def _solve_active_set(
    gram: np.ndarray, target: np.ndarray, l1: float, weights: np.ndarray
) -> np.ndarray:
    """Minimise over the non-zero weights, removing any that reach zero from the active set."""
    while True:
        active_idx = np.flatnonzero(weights)
        candidate = np.zeros(len(weights))
        rhs = target[active_idx] - l1 * np.sign(weights[active_idx])
        candidate[active_idx] = np.linalg.solve(
            gram[np.ix_(active_idx, active_idx)], rhs
        )
        flipped_idx = np.flatnonzero(candidate * weights < 0)
        if not flipped_idx.size:
            return candidate
        step_sizes = weights[flipped_idx] / (
            weights[flipped_idx] - candidate[flipped_idx]
        )
        weights = weights + step_sizes.min() * (candidate - weights)
        weights[flipped_idx[step_sizes.argmin()]] = 0.0
