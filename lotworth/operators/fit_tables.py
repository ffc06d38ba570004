"""Build report tables for models fitted on all featured rows of a summary, without a rescan.

If there are no featured rows, no model is fitted and the model tables are empty.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations_with_replacement

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from lotworth.functions.linear import (
    DEFAULT_SETTINGS,
    NO_PENALTY,
    FitSettings,
    LinearFit,
    compute_metrics,
    objective,
    standard_errors,
)
from lotworth.operators.summary import Summary
from lotworth.sources.tables import create_small_df


def covariance_table(summary: Summary) -> DataFrame:
    """Return pairwise means, population covariance and correlation of the features and label."""
    variables = (*summary.roles.features, summary.roles.label)
    moments, rows = summary.moments(), []
    for names in combinations_with_replacement(variables, 2):
        pair = moments.select(names)
        covariance = pair.covariance[0, 1]
        std_product = pair.deviation.prod()
        stats = [
            *pair.mean,
            covariance,
            covariance / std_product if std_product else None,
        ]
        rows.append(
            (*names, pair.count, *(stats if pair.count else [None] * len(stats)))
        )
    return create_small_df(
        summary.spark,
        rows,
        "variable_a string, variable_b string, row_count bigint, mean_a double, mean_b double, "
        "covariance double, correlation double",
    )


def elastic_net_table(
    summary: Summary, settings: FitSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the coefficient of each ``term`` in original units, with the final objective value."""
    moments, rows = summary.moments(), []
    if fit := summary.fit(moments, settings):
        final_objective = objective(fit, moments, settings)
        rows = [
            (term, value, moments.count, final_objective)
            for term, value in fit.terms.items()
        ]
    schema = "term string, coefficient double, row_count bigint, objective double"
    return create_small_df(summary.spark, rows, schema)


def least_squares_table(summary: Summary) -> DataFrame:
    """Return the unpenalised coefficient and ``std_error`` of each ``term``.

    The standard error is null for a constant feature. It is null for all terms if the remaining
    features are linearly dependent, or if there are no more rows than terms.
    """
    moments, rows = summary.moments(), []
    if fit := summary.fit(moments, NO_PENALTY):
        std_errors = standard_errors(fit, moments)
        rows = [
            (term, value, std_errors.get(term), moments.count)
            for term, value in fit.terms.items()
        ]
    schema = "term string, coefficient double, std_error double, row_count bigint"
    return create_small_df(summary.spark, rows, schema)


def single_feature_table(
    summary: Summary, settings: FitSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a univariate regression per ``feature`` and return its slope, intercept and RMSE."""
    moments = summary.moments()
    rows = [
        (feature, *fit.coefficients, fit.intercept, compute_metrics(fit, moments).rmse)
        for feature in summary.roles.features
        if (fit := summary.fit(moments, settings, [feature]))
    ]
    schema = "feature string, slope double, intercept double, rmse double"
    return create_small_df(summary.spark, rows, schema)


def penalty_path_table(
    summary: Summary,
    reg_params: Sequence[float],
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the fit, non-zero coefficient count, objective and RMSE for each ``reg_param``."""
    moments, rows = summary.moments(), []
    for reg_param in reg_params:
        fit_settings = replace(settings, reg_param=reg_param)
        if fit := summary.fit(moments, fit_settings):
            num_active = sum(weight != 0 for weight in fit.coefficients)
            metrics = (
                objective(fit, moments, fit_settings),
                compute_metrics(fit, moments).rmse,
            )
            rows.append(
                (reg_param, fit.intercept, fit.coefficients, num_active, *metrics)
            )
    return create_small_df(
        summary.spark,
        rows,
        "reg_param double, intercept double, coefficients array<double>, active_features int, "
        "objective double, rmse double",
    )


def convergence_table(
    summary: Summary, model: LinearRegressionModel | None
) -> DataFrame:
    """Report how close MLlib's optimiser came to the optimal fit on the summary's rows.

    Returns one row: the model and its metrics, the objective at the start and after each iteration,
    the minimum objective, and ``excess``, the optimality gap relative to that minimum.
    """
    schema = (
        "max_iter int, iterations int, row_count bigint, intercept double, "
        "coefficients array<double>, rmse double, r2 double, objective_history array<double>, "
        "objective double, least_objective double, excess double"
    )
    if model is None:
        return create_small_df(summary.spark, [], schema)
    roles, moments = summary.roles, summary.moments()
    settings = FitSettings(
        model.getRegParam(), model.getElasticNetParam(), model.getMaxIter()
    )
    fit = LinearFit(
        roles.label, roles.features, model.intercept, tuple(model.coefficients)
    )
    metrics = compute_metrics(fit, moments)
    final_objective = objective(fit, moments, settings)
    optimal_fit = summary.fit(
        moments, FitSettings(settings.reg_param, settings.elastic_net_param)
    )
    min_objective = objective(optimal_fit, moments, settings)
    # MLlib records the objective in units of the label's variance.
    variance = moments.select([roles.label]).covariance.item()
    row = (
        settings.max_iter,
        model.summary.totalIterations,
        moments.count,
        fit.intercept,
        fit.coefficients,
        metrics.rmse,
        metrics.r2,
        [value * variance for value in model.summary.objectiveHistory],
        final_objective,
        min_objective,
        final_objective / min_objective - 1 if min_objective else 0.0,
    )
    return create_small_df(summary.spark, [row], schema)
