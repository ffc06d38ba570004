"""Per-group model fitting. Groups are aggregated to moments first, so skew is not a concern."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotworth.functions import linear, moments
from lotworth.functions.linear import (
    DEFAULT_SETTINGS,
    FitSettings,
    fit_linear,
    compute_metrics,
)
from lotworth.functions.moments import COUNT, MOMENT_COLUMNS, Moments
from lotworth.operators.cells import PART
from lotworth.operators.cleaning import FEATURED, STAGE_COLUMN
from lotworth.operators.splits import TEST, TRAIN
from lotworth.operators.summary import Summary

# Two features are treated as collinear if their squared correlation exceeds this value.
_COLLINEARITY_THRESHOLD = 0.999999

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(linear)
cloudpickle.register_pickle_by_value(moments)


def compare_group_models(
    summary: Summary,
    group_col: str,
    min_train_rows: int,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit one model per category and compare its test RMSE with that of the global model.

    The summary's parts must be the train and test splits. Returns ``train_rows``, ``test_rows``,
    ``rmse`` and ``global_rmse`` per category. Fitting runs on the executors, so it scales to any
    number of groups.
    """
    features = summary.roles.features
    label = summary.roles.label
    variables = summary.layout.variables
    global_fit = summary.fit(summary.moments([TRAIN]), settings)

    def fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train_moments, test_moments = (
                [Moments.from_row(row, variables) for row in batch[split].to_pylist()]
                for split in ("_train", "_test")
            )
            fits = [
                fit_linear(train, features, label, settings) for train in train_moments
            ]
            group_rmses = [
                compute_metrics(fit, test).rmse for fit, test in zip(fits, test_moments)
            ]
            global_rmses = [
                compute_metrics(global_fit, test).rmse for test in test_moments
            ]
            yield pa.record_batch(
                {
                    group_col: batch[group_col],
                    "train_rows": pa.array(
                        [train.count for train in train_moments], pa.int64()
                    ),
                    "test_rows": pa.array(
                        [test.count for test in test_moments], pa.int64()
                    ),
                    "rmse": pa.array(group_rmses, pa.float64()),
                    "global_rmse": pa.array(global_rmses, pa.float64()),
                }
            )

    moments_struct = F.struct(*MOMENT_COLUMNS)
    groups_df = (
        summary.pooled_by(group_col)
        .filter(F.col(STAGE_COLUMN) == FEATURED)
        .groupBy(group_col)
        .agg(
            F.first(
                F.when(F.col(PART) == TRAIN, moments_struct), ignorenulls=True
            ).alias("_train"),
            F.first(
                F.when(F.col(PART) == TEST, moments_struct), ignorenulls=True
            ).alias("_test"),
        )
        .filter(F.col("_train")[COUNT] >= min_train_rows)
    )
    key_ddl = groups_df.select(group_col).schema.toDDL()
    return groups_df.mapInArrow(
        fit_groups,
        f"{key_ddl}, train_rows bigint, test_rows bigint, rmse double, global_rmse double",
    )


def fit_two_features_per_group(
    df: DataFrame,
    group_col: str,
    feature_a: str,
    feature_b: str,
    label: str,
    min_rows: int,
) -> DataFrame:
    """Fit closed-form least squares on two features per group, in a single aggregation.

    Returns ``row_count``, ``intercept``, ``first_weight``, ``second_weight`` and ``rmse``. The
    last four are null if a feature is constant or the two are collinear.
    """
    stats_df = df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        (
            (F.min(feature_a) < F.max(feature_a))
            & (F.min(feature_b) < F.max(feature_b))
        ).alias("varies"),
        F.avg(feature_a).alias("a"),
        F.avg(feature_b).alias("b"),
        F.avg(label).alias("y"),
        F.var_pop(feature_a).alias("aa"),
        F.var_pop(feature_b).alias("bb"),
        F.var_pop(label).alias("yy"),
        F.covar_pop(feature_a, feature_b).alias("ab"),
        F.covar_pop(feature_a, label).alias("ay"),
        F.covar_pop(feature_b, label).alias("by"),
    )
    mean_a, mean_b, mean_y, var_a, var_b, var_y, cov_ab, cov_ay, cov_by = map(
        F.col, stats_df.columns[3:]
    )
    is_solvable = F.col("varies") & (
        cov_ab * cov_ab <= var_a * var_b * _COLLINEARITY_THRESHOLD
    )
    determinant = F.when(is_solvable, var_a * var_b - cov_ab * cov_ab)
    weight_a = F.try_divide(cov_ay * var_b - cov_by * cov_ab, determinant)
    weight_b = F.try_divide(cov_by * var_a - cov_ay * cov_ab, determinant)
    # Use the expanded formula, since the simplified one amplifies rounding error in the weights.
    residual_var = (
        var_y
        + weight_a * (weight_a * var_a + weight_b * cov_ab - 2 * cov_ay)
        + weight_b * (weight_a * cov_ab + weight_b * var_b - 2 * cov_by)
    )
    return stats_df.filter(F.col("row_count") >= min_rows).select(
        group_col,
        "row_count",
        (mean_y - weight_a * mean_a - weight_b * mean_b).alias("intercept"),
        weight_a.alias("first_weight"),
        weight_b.alias("second_weight"),
        F.when(residual_var <= var_y * linear.ROUNDING_TOLERANCE, 0.0)
        .otherwise(F.sqrt(residual_var))
        .alias("rmse"),
    )
