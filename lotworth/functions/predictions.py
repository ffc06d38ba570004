"""Expressions for linear model scoring and error metrics."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_index(labels: Column, value: Column) -> Column:
    """Return the zero-based index in ``labels``, or the array length for null or unseen values."""
    position = F.coalesce(F.array_position(labels, value.cast("string")), F.lit(0))
    return F.pmod(position - 1, F.array_size(labels) + 1).cast("double")


def weighted_sum(
    intercept: Column | float,
    weights: Iterable[Column | float],
    features: Iterable[Column],
) -> Column:
    """Return the intercept plus the weighted sum of features, or null if any feature is null."""
    terms = (
        feature * weight for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, start=F.lit(intercept))


def error_aggregates(label: Column, prediction: Column) -> dict[str, Column]:
    """Build single-pass aggregates for ``row_count``, ``mean_error``, ``rmse`` and ``r2``.

    The error metrics are null for empty input. ``r2`` is also null if the label is constant.
    """
    residual = label.cast("double") - prediction
    mse = F.avg(residual * residual)
    return {
        "row_count": F.count(residual),
        "mean_error": F.avg(residual),
        "rmse": F.sqrt(mse),
        "r2": F.when(
            F.min(label) < F.max(label), 1 - F.try_divide(mse, F.var_pop(label))
        ),
    }
