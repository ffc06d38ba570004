"""Iteratively remove rows with large residuals and refit the model."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import quoted
from lotworth.functions.linear import NO_PENALTY, Metrics, compute_metrics
from lotworth.functions.moments import COUNT, COVARIANCES, HIGHS, LOWS, MEANS, Moments
from lotworth.operators.model import PriceModel, prediction_expr
from lotworth.operators.summary import Summary, summary_with_rows
from lotworth.roles import CAR_ROLES, ColumnRoles
from lotworth.session import configured
from lotworth.sources.storage import ScratchFolder

# Recompute the moments when a standard deviation falls below this fraction of its initial value.
_MIN_REMAINING_FRACTION = 0.01
# Each fit adds a condition to the filter, and the JVM does not JIT-compile methods over 8000
# bytes. With this limit Spark runs a long filter as several small methods.
_LONG_FILTER_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class Refit:
    """An unregularized fit with its training metrics and outlier count."""

    model: PriceModel
    metrics: Metrics
    outlier_rows: int


def trim_outliers(
    raw_df: DataFrame,
    roles: ColumnRoles = CAR_ROLES,
    max_fits: int = 10,
    rmse_multiple: float = 3.0,
    min_error: float = 1.0,
) -> list[Refit]:
    """Fit and permanently drop outliers, repeating until none remain or ``max_fits`` is reached.

    An outlier's absolute error exceeds both ``min_error`` and ``rmse_multiple`` times the RMSE.
    The input is parsed and indexed once. Each fit then costs one filtered scan of the materialized
    features. Only the outliers are aggregated, and their moments are subtracted for the next fit.
    """
    spark = raw_df.sparkSession
    with ScratchFolder(spark) as scratch:
        with summary_with_rows(raw_df, roles) as (summary, features_df):
            numeric_df = scratch.store(features_df.select(*roles.features, roles.label))
        with configured(spark, _LONG_FILTER_CODEGEN_CONF):
            return list(
                islice(
                    _iter_refits(summary, numeric_df, rmse_multiple, min_error),
                    max_fits,
                )
            )


def _iter_refits(
    summary: Summary, features_df: DataFrame, rmse_multiple: float, min_error: float
) -> Iterator[Refit]:
    label = summary.roles.label
    moments = initial_moments = summary.moments().select(
        (*summary.roles.features, label)
    )
    is_inlier = F.lit(True)
    while moments.count:
        if moments is not initial_moments and _has_precision_loss(
            summary, moments, initial_moments
        ):
            moments = _compute_shifted_moments(
                features_df.filter(is_inlier), near=moments
            )
        fit = summary.fit(moments, NO_PENALTY)
        metrics = compute_metrics(fit, moments)
        is_outlier = F.abs(F.col(label) - prediction_expr(fit)) > max(
            min_error, rmse_multiple * metrics.rmse
        )
        outlier_moments = _compute_shifted_moments(
            features_df.filter(is_outlier & is_inlier), near=moments
        )
        yield Refit(summary.model(fit), metrics, outlier_moments.count)
        if not outlier_moments.count:
            return
        moments = moments - outlier_moments
        is_inlier = is_inlier & ~is_outlier


def _compute_shifted_moments(df: DataFrame, near: Moments) -> Moments:
    """Compute moments from values shifted by the approximate means in ``near``.

    The shift makes plain sums numerically stable, and they are cheap to compile.
    """
    columns = [quoted(name) for name in near.variables]
    deltas = [
        f"({name} - {mean!r}D)" for name, mean in zip(columns, near.mean.tolist())
    ]
    row_idx, col_idx = np.triu_indices(len(columns))
    agg_exprs = (
        [f"sum({delta})" for delta in deltas],
        [f"sum({deltas[i]} * {deltas[j]})" for i, j in zip(row_idx, col_idx)],
        [f"min(double({name}))" for name in columns],
        [f"max(double({name}))" for name in columns],
    )
    arrays = [F.expr(f"array({', '.join(exprs)})") for exprs in agg_exprs]
    count, sums, products, mins, maxs = df.agg(F.count("*"), *arrays).first()
    if not count:
        return Moments.empty(near.variables)
    shift = np.divide(sums, count)
    covariances = np.divide(products, count) - shift[row_idx] * shift[col_idx]
    row = {
        COUNT: count,
        MEANS: near.mean + shift,
        COVARIANCES: covariances,
        LOWS: mins,
        HIGHS: maxs,
    }
    return Moments.from_row(row, near.variables)


def _has_precision_loss(summary: Summary, remaining: Moments, initial: Moments) -> bool:
    """Check whether subtraction left a standard deviation or the RMSE too small to be reliable."""
    rmse = compute_metrics(summary.fit(remaining, NO_PENALTY), remaining).rmse
    thresholds = _MIN_REMAINING_FRACTION * initial.deviation
    return rmse < thresholds[-1] or bool((remaining.deviation < thresholds).any())
