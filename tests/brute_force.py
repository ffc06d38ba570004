"""Brute-force NumPy reference implementation of the regression, independent of the library's."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

from lotworth.plans.features_sql import FEATURIZED_LISTINGS
from lotworth.roles import CAR_ROLES
from tests.compare import run_sql

FEATURES = list(CAR_ROLES.features)


def bucket(*keys) -> int:
    text = "|".join(map(str, [*keys, 42]))
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 100


def featurize_listings(data_dir: str) -> pd.DataFrame:
    df = run_sql(data_dir, f"FROM {FEATURIZED_LISTINGS}").to_pandas()
    return df.assign(bucket=[bucket(key) for key in df.listing_id])


def with_indexes(cleaned: pd.DataFrame) -> pd.DataFrame:
    indexes = {}
    for name in CAR_ROLES.categorical:
        counts = cleaned[name].value_counts()
        labels = sorted(counts.index, key=lambda value: (-counts[value], value))
        indexes[f"{name}_index"] = [
            [*labels, None].index(value) for value in cleaned[name]
        ]
    return cleaned.assign(**indexes)


@dataclass
class LinearModel:
    features: list[str]
    intercept: float
    weights: np.ndarray

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self.intercept + df[self.features].to_numpy(float) @ self.weights

    def errors(self, df: pd.DataFrame) -> np.ndarray:
        return df.selling_price.to_numpy(float) - self.predict(df)


def fit(
    df: pd.DataFrame, reg_param=0.3, l1_ratio=0.8, features=FEATURES
) -> LinearModel | None:
    """Fit an elastic net by coordinate descent to convergence, or OLS if ``reg_param`` is 0."""
    if df.empty:
        return None
    x = df[features].to_numpy(float)
    y = df.selling_price.to_numpy(float)
    varying = np.ptp(x, axis=0) > 0
    scaled = np.asfortranarray(
        (x[:, varying] - x[:, varying].mean(0)) / x[:, varying].std(0)
    )
    solution = np.zeros(varying.sum())
    residual = y - y.mean()
    if not reg_param:
        solution = np.linalg.lstsq(scaled, residual)[0]
    max_step = y.std() if reg_param else 0
    while max_step > 1e-13 * y.std():
        max_step = 0
        for j, column in enumerate(scaled.T):
            ols_coef = column @ residual / len(y) + solution[j]
            soft_thresholded = np.sign(ols_coef) * max(
                abs(ols_coef) - reg_param * l1_ratio, 0
            )
            step = (
                soft_thresholded / (1 + reg_param * (1 - l1_ratio) / y.std())
                - solution[j]
            )
            solution[j] += step
            residual -= step * column
            max_step = max(max_step, abs(step))
    weights = np.zeros(len(features))
    weights[varying] = solution / x[:, varying].std(0)
    return LinearModel(features, y.mean() - x.mean(0) @ weights, weights)


def rmse(model: LinearModel | None, df: pd.DataFrame) -> float | None:
    return (
        None if model is None or df.empty else np.sqrt(np.mean(model.errors(df) ** 2))
    )


def r2(model: LinearModel | None, df: pd.DataFrame) -> float | None:
    if model is None or df.selling_price.nunique() < 2:
        return None
    return 1 - rmse(model, df) ** 2 / df.selling_price.to_numpy(float).var()


def objective(
    model: LinearModel, df: pd.DataFrame, reg_param=0.3, l1_ratio=0.8
) -> float:
    scaled = model.weights * df[model.features].to_numpy(float).std(0)
    ridge = (scaled**2).sum() / (2 * (df.selling_price.to_numpy(float).std() or 1))
    return rmse(model, df) ** 2 / 2 + reg_param * (
        l1_ratio * np.abs(scaled).sum() + (1 - l1_ratio) * ridge
    )
