"""Means and covariances: sufficient statistics for fitting and evaluating a linear model.

``moment_aggregates`` computes them in Spark, and ``pool_moments`` merges partial results. Both
use centred covariances throughout to avoid precision loss on columns with large means.
``Moments`` holds one aggregated row, whose size depends only on the number of variables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import quoted

# Column names for aggregated moments. Covariances store the upper triangle in row-major order.
COUNT, MEANS, COVARIANCES, LOWS, HIGHS = MOMENT_COLUMNS = (
    "_count",
    "_means",
    "_covariances",
    "_lows",
    "_highs",
)


def _pairs(items: Sequence) -> list[tuple]:
    return list(combinations_with_replacement(items, 2))


def _array(name: str, exprs: list[str]) -> Column:
    return F.expr(f"array({', '.join(exprs)}) AS {name}")


def moment_aggregates(variables: Sequence[str]) -> list[Column]:
    """Build the ``MOMENT_COLUMNS`` aggregates for the variables. Also usable as streaming state."""
    values = [f"double({quoted(name)})" for name in variables]
    cov_exprs = [
        f"var_pop({a})" if a == b else f"covar_pop({a}, {b})" for a, b in _pairs(values)
    ]
    return [
        F.count("*").alias(COUNT),
        _array(MEANS, [f"avg({value})" for value in values]),
        _array(COVARIANCES, cov_exprs),
        _array(LOWS, [f"min({value})" for value in values]),
        _array(HIGHS, [f"max({value})" for value in values]),
    ]


def pool_moments(
    rows: DataFrame,
    by: Sequence[str],
    n_vars: int,
    constants: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Merge rows of ``moment_aggregates`` over ``n_vars`` variables, grouped by ``by``.

    The pooled covariance is the weighted mean of the input covariances plus the covariance of
    the input means around the group mean. ``constants`` names columns that are constant within
    each partial aggregate; they are appended as variables. ``extra_aggs`` are additional
    aggregates to compute per group.
    """

    def elements(column: str) -> list[str]:
        return [*(f"{column}[{i}]" for i in range(n_vars)), *map(quoted, constants)]

    def weighted_means(values: list[str]) -> list[str]:
        return [f"sum({COUNT} * ({value})) / sum({COUNT})" for value in values]

    keyed_df = rows.withColumn("_group", F.struct(*map(quoted, by)))
    means_df = keyed_df.groupBy("_group").agg(
        _array("_centre", weighted_means(elements(MEANS)))
    )
    deltas = {
        f"_gap{i}": F.expr(f"{mu} - _centre[{i}]")
        for i, mu in enumerate(elements(MEANS))
    }
    within_cov = {
        pair: f"{COVARIANCES}[{i}]" for i, pair in enumerate(_pairs([*deltas][:n_vars]))
    }
    cov_exprs = [
        f"{within_cov.get((a, b), 0)} + {a} * {b}" for a, b in _pairs([*deltas])
    ]
    return (
        keyed_df.join(means_df, "_group")
        .withColumns(deltas)
        .groupBy(*map(quoted, by))
        .agg(
            F.sum(COUNT).alias(COUNT),
            _array(MEANS, weighted_means(elements(MEANS))),
            _array(COVARIANCES, weighted_means(cov_exprs)),
            _array(LOWS, [f"min({low})" for low in elements(LOWS)]),
            _array(HIGHS, [f"max({high})" for high in elements(HIGHS)]),
            *extra_aggs,
        )
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, means and population covariances of named variables.

    ``+`` merges the moments of disjoint sets of rows, and ``-`` removes a subset's contribution.
    """

    variables: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def empty(cls, variables: Sequence[str]) -> Moments:
        n_vars = len(variables)
        return cls(tuple(variables), 0, np.zeros(n_vars), np.zeros((n_vars, n_vars)))

    @classmethod
    def from_row(cls, row: Any, variables: Sequence[str]) -> Moments:
        """Unpack one aggregated row. Covariances of constant variables are set to exactly zero."""
        if not row or not row[COUNT]:
            return cls.empty(variables)
        covariance = np.zeros((len(variables), len(variables)))
        upper_idx = np.triu_indices(len(variables))
        covariance[upper_idx] = covariance.T[upper_idx] = row[COVARIANCES]

        is_constant = np.equal(row[LOWS], row[HIGHS])
        covariance[is_constant, :] = covariance[:, is_constant] = 0.0
        mean = np.where(is_constant, row[LOWS], row[MEANS])
        return cls(tuple(variables), row[COUNT], mean, covariance)

    def __add__(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        self_weight = self.count / count
        other_weight = other.count / count
        delta = other.mean - self.mean
        within = self_weight * self.covariance + other_weight * other.covariance
        between = self_weight * other_weight * np.outer(delta, delta)
        return Moments(
            self.variables, count, self.mean + other_weight * delta, within + between
        )

    def __sub__(self, other: Moments) -> Moments:
        if other.count == self.count:
            return Moments.empty(self.variables)
        return self + replace(other, count=-other.count)

    def select(self, variables: Sequence[str]) -> Moments:
        indices = [self.variables.index(name) for name in variables]
        covariance = self.covariance[np.ix_(indices, indices)]
        return Moments(tuple(variables), self.count, self.mean[indices], covariance)

    @property
    def means(self) -> dict[str, float]:
        return dict(zip(self.variables, self.mean.tolist()))

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.covariance).clip(min=0.0))

    @property
    def overflowed(self) -> list[str]:
        """Names of the variables whose variance overflows a double."""
        return [
            name
            for name, std in zip(self.variables, self.deviation)
            if not np.isfinite(std)
        ]
