"""Model evaluation on held-out data, and model selection.

Each study scans the raw data once, however many models it fits. The scan aggregates moments per
bucket range, fold or month, and all fits and metrics are derived from them. ``bucket`` is an
expression from 0 to 99, such as ``key_bucket``. Buckets >= ``TRAIN_PERCENT`` form the test set.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.dates import utc_month
from lotworth.functions.linear import (
    DEFAULT_SETTINGS,
    NO_PENALTY,
    FitSettings,
    compute_metrics,
)
from lotworth.operators.splits import (
    TEST,
    TRAIN,
    TRAIN_PERCENT,
    VALIDATION,
    bucket_range_name,
    assign_train_validation_test,
    assign_train_test,
)
from lotworth.operators.summary import summarize
from lotworth.roles import CAR_ROLES, ColumnRoles
from lotworth.sources.tables import create_small_df

# Relative tolerance within which an MSE is considered tied with the minimum.
_TIE_TOLERANCE = 1e-9


def tune(
    raw_df: DataFrame,
    bucket: Column,
    reg_params: Sequence[float],
    elastic_net_params: Sequence[float],
    roles: ColumnRoles = CAR_ROLES,
) -> DataFrame:
    """Run a grid search and return the ``validation_rmse`` of each hyperparameter pair.

    The best pair is marked ``chosen``, with ties broken by smaller values. Only that pair is refit
    on train plus validation data and gets a ``test_rmse``. Returns no rows if any split is empty.
    """
    summary = summarize(raw_df, roles, assign_train_validation_test(bucket))
    train_moments, validation_moments, test_moments = (
        summary.moments([split]) for split in (TRAIN, VALIDATION, TEST)
    )
    results = []
    if train_moments.count and validation_moments.count and test_moments.count:
        rmse_by_params = {
            params: compute_metrics(
                summary.fit(train_moments, FitSettings(*params)), validation_moments
            ).rmse
            for params in product(reg_params, elastic_net_params)
        }
        best_params = min(
            rmse_by_params, key=lambda params: (rmse_by_params[params], params)
        )
        test_rmse = compute_metrics(
            summary.fit(train_moments + validation_moments, FitSettings(*best_params)),
            test_moments,
        ).rmse
        results = [
            (
                *params,
                rmse,
                params == best_params,
                test_rmse if params == best_params else None,
            )
            for params, rmse in rmse_by_params.items()
        ]
    return create_small_df(
        raw_df.sparkSession,
        results,
        "reg_param double, elastic_net_param double, validation_rmse double, chosen boolean, "
        "test_rmse double",
    )


def cross_validate(
    raw_df: DataFrame,
    bucket: Column,
    num_folds: int,
    roles: ColumnRoles = CAR_ROLES,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run k-fold cross-validation and return metrics per ``fold`` (``bucket % num_folds``)."""
    summary = summarize(raw_df, roles, bucket % num_folds)
    results = []
    for fold in range(num_folds):
        train_moments = summary.moments(
            train_fold for train_fold in range(num_folds) if train_fold != fold
        )
        test_metrics = compute_metrics(
            summary.fit(train_moments, settings), summary.moments([fold])
        )
        results.append(
            (
                fold,
                train_moments.count,
                test_metrics.row_count,
                test_metrics.rmse,
                test_metrics.r2,
            )
        )
    schema = "fold int, train_rows bigint, test_rows bigint, rmse double, r2 double"
    return create_small_df(raw_df.sparkSession, results, schema)


def errors_by_training_share(
    raw_df: DataFrame,
    bucket: Column,
    train_percents: Sequence[int],
    roles: ColumnRoles = CAR_ROLES,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute a learning curve by training on the buckets below each ``train_percent``."""
    if max(train_percents) > TRAIN_PERCENT:
        raise ValueError(f"Shares above {TRAIN_PERCENT}% would train on test rows")
    upper_bounds = sorted({*train_percents, TRAIN_PERCENT, 100})
    summary = summarize(
        raw_df,
        roles,
        bucket_range_name(bucket, {bound: bound for bound in upper_bounds}),
    )
    test_moments, results = summary.moments([100]), []
    for percent in train_percents:
        train_moments = summary.moments(
            bound for bound in upper_bounds if bound <= percent
        )
        fit = summary.fit(train_moments, settings)
        rmse_values = (
            compute_metrics(fit, train_moments).rmse,
            compute_metrics(fit, test_moments).rmse,
        )
        results.append((percent, train_moments.count, test_moments.count, *rmse_values))
    return create_small_df(
        raw_df.sparkSession,
        results,
        "train_percent int, train_rows bigint, test_rows bigint, train_rmse double, "
        "test_rmse double",
    )


def errors_without_each_feature(
    raw_df: DataFrame,
    bucket: Column,
    roles: ColumnRoles = CAR_ROLES,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a feature ablation on the same rows; ``left_out`` is ``none`` for the baseline."""
    summary = summarize(raw_df, roles, assign_train_test(bucket))
    train_moments = summary.moments([TRAIN])
    test_moments = summary.moments([TEST])
    results = []
    for excluded_feature in (*roles.features, None):
        fit = summary.fit(
            train_moments,
            settings,
            [name for name in roles.features if name != excluded_feature],
        )
        results.append(
            (
                excluded_feature or "none",
                compute_metrics(fit, train_moments).rmse,
                compute_metrics(fit, test_moments).rmse,
            )
        )
    schema = "left_out string, train_rmse double, test_rmse double"
    return create_small_df(raw_df.sparkSession, results, schema)


def select_features_forward(
    raw_df: DataFrame, bucket: Column, roles: ColumnRoles = CAR_ROLES
) -> DataFrame:
    """Run forward selection, adding the feature that minimizes training RMSE at each step.

    Fits are unregularized and ties go to the earlier feature. Returns no rows without training data.
    """
    summary = summarize(raw_df, roles, assign_train_test(bucket))
    train_moments = summary.moments([TRAIN])
    test_moments = summary.moments([TEST])
    selected, results = [], []
    while train_moments.count and (
        candidates := [name for name in roles.features if name not in selected]
    ):
        fits = {
            name: summary.fit(train_moments, NO_PENALTY, [*selected, name])
            for name in candidates
        }
        rmse_by_feature = {
            name: compute_metrics(fit, train_moments).rmse for name, fit in fits.items()
        }
        min_mse = min(rmse_by_feature.values()) ** 2
        best_feature = next(
            name
            for name in candidates
            if rmse_by_feature[name] ** 2 <= min_mse * (1 + _TIE_TOLERANCE)
        )
        selected.append(best_feature)
        results.append(
            (
                len(selected),
                best_feature,
                rmse_by_feature[best_feature],
                compute_metrics(fits[best_feature], test_moments).rmse,
            )
        )
    schema = "step int, feature string, train_rmse double, test_rmse double"
    return create_small_df(raw_df.sparkSession, results, schema)


def backtest(
    raw_df: DataFrame,
    time_column: str,
    min_train_rows: int,
    roles: ColumnRoles = CAR_ROLES,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run an expanding-window backtest on each UTC month with enough prior training rows.

    Rows with a null timestamp contribute to the vocabulary, but not to training or testing.
    """
    summary = summarize(raw_df, roles, F.unix_date(utc_month(time_column)))
    train_moments, results = summary.moments([]), []
    for month in sorted(summary.parts):
        month_moments = summary.parts[month]
        if train_moments.count >= max(min_train_rows, 1):
            test_metrics = compute_metrics(
                summary.fit(train_moments, settings), month_moments
            )
            mean_label = month_moments.means[roles.label]
            row_counts = (train_moments.count, month_moments.count)
            results.append(
                (
                    month,
                    *row_counts,
                    mean_label,
                    mean_label - test_metrics.mean_error,
                    test_metrics.rmse,
                )
            )
        train_moments += month_moments
    return create_small_df(
        raw_df.sparkSession,
        results,
        "test_month date, train_rows bigint, test_rows bigint, mean_label double, "
        "mean_prediction double, rmse double",
    )
