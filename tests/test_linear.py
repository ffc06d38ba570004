"""Tests for fitting linear models from moments, with a focus on degenerate inputs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotworth.functions.linear import (
    DEFAULT_SETTINGS,
    NO_PENALTY,
    FitSettings,
    Metrics,
    fit_linear,
    compute_metrics,
    objective,
    standard_errors,
)
from lotworth.functions.moments import Moments

FEATURES = ("a", "b", "c", "d", "e")


def compute_moments(x, y):
    matrix = np.column_stack([x, y])
    return Moments(
        (*FEATURES, "y"), len(y), matrix.mean(0), np.cov(matrix.T, bias=True)
    )


def sample(seed, size=200, shape="plain"):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(size, 5))
    if shape == "correlated":
        x = x[:, :1] + x / 300
    if shape == "dependent":
        x[:, 3], x[:, 4] = x[:, 0], x[:, 1] - 2 * x[:, 2]
    y = (x @ rng.normal(size=5) + rng.normal(size=size)) * 1000
    return x * [1, 1e5, 0.01, 30, 1] + [2015, 0, 5, 0, 0], y


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    size=st.sampled_from([2, 4, 6, 200]),
    shape=st.sampled_from(["plain", "correlated", "dependent"]),
    strength=st.sampled_from([0.003, 0.3, 30, 3000]),
    mix=st.sampled_from([0, 0.5, 0.8, 1]),
)
def test_fit_satisfies_kkt_conditions(seed, size, shape, strength, mix):
    x, y = sample(seed, size, shape)
    fit = fit_linear(compute_moments(x, y), FEATURES, "y", FitSettings(strength, mix))
    weights = fit.coefficients * x.std(0)
    residuals = y - fit.intercept - x @ fit.coefficients
    l2_gradient = strength * (1 - mix) * weights / y.std()
    neg_gradient = ((x - x.mean(0)) / x.std(0)).T @ residuals / size - l2_gradient
    l1_penalty, tol = strength * mix, 1e-7 * y.std()
    assert abs(residuals.mean()) < tol
    assert np.all(np.abs(neg_gradient) <= l1_penalty + tol)
    assert neg_gradient[weights != 0] == pytest.approx(
        l1_penalty * np.sign(weights[weights != 0]), abs=tol
    )


def test_merged_moments_match_full_dataset():
    x, y = sample(1)
    empty_moments = Moments.empty((*FEATURES, "y"))
    merged = (
        compute_moments(x[:30], y[:30])
        + empty_moments
        + compute_moments(x[30:], y[30:])
    )
    assert merged.count == 200
    assert merged.mean == pytest.approx(compute_moments(x, y).mean)
    assert merged.covariance == pytest.approx(compute_moments(x, y).covariance)


def test_subtracted_moments_match_remaining_rows():
    x, y = sample(1)
    remaining = compute_moments(x, y) - compute_moments(x[:30], y[:30])
    assert remaining.count == 170
    assert remaining.mean == pytest.approx(compute_moments(x[30:], y[30:]).mean)
    assert remaining.covariance == pytest.approx(
        compute_moments(x[30:], y[30:]).covariance
    )
    assert (remaining - remaining).count == 0


def test_constant_label_gives_zero_coefficients():
    moments = compute_moments(sample(1)[0], np.full(200, 7.0))
    fit = fit_linear(moments, FEATURES, "y", DEFAULT_SETTINGS)
    assert (fit.intercept, fit.coefficients) == (7.0, (0.0,) * 5)
    assert objective(fit, moments, DEFAULT_SETTINGS) == 0
    assert compute_metrics(fit, moments) == Metrics(200, 0.0, 0.0, None)


def test_constant_features_give_intercept_only_model():
    y = sample(1)[1]
    moments = compute_moments(np.ones((200, 5)), y)
    fit = fit_linear(moments, FEATURES, "y", NO_PENALTY)
    assert fit.coefficients == (0.0,) * 5
    assert standard_errors(fit, moments) == {
        "intercept": pytest.approx(y.std(ddof=1) / 200**0.5)
    }


@pytest.mark.parametrize(
    ("size", "shape"), [(6, "plain"), (3, "plain"), (200, "dependent")]
)
def test_degenerate_fit_minimizes_rmse_and_has_no_standard_errors(size, shape):
    x, y = sample(2, size, shape)
    moments = compute_moments(x, y)
    centred = x - x.mean(0)
    fit = fit_linear(moments, FEATURES, "y", NO_PENALTY)
    ols_coefs = np.linalg.lstsq(centred / x.std(0), y - y.mean(), rcond=1e-9)[
        0
    ] / x.std(0)
    assert compute_metrics(fit, moments).rmse == pytest.approx(
        np.std(y - centred @ ols_coefs), abs=1e-3
    )
    assert standard_errors(fit, moments) == {}


@pytest.mark.parametrize("values", [(-1, 0.5, 10), (1, 1.5, 10), (1, 0.5, 0)])
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        FitSettings(*values)
