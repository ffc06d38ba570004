"""Holdout evaluation and model selection for the price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.columns import with_columns_no_pushdown
from lotworth.operators import studies
from lotworth.operators.cleaning import clean
from lotworth.operators.evaluation import residuals
from lotworth.operators.features import add_features
from lotworth.operators.intervals import error_intervals
from lotworth.operators.model import prediction_expr
from lotworth.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    assign_train_validation_test,
)
from lotworth.operators.summary import Summary
from lotworth.operators.training import train
from lotworth.plans.market import (
    read_cleaned_listings,
    listing_bucket,
    listing_split_label,
    read_listings,
    read_listings_as_stored,
    summarize_listings,
)
from lotworth.roles import CAR_ROLES

REG_PARAMS = (0.3, 300.0, 3_000.0, 30_000.0)
ELASTIC_NET_PARAMS = (0.0, 0.5, 0.8, 1.0)
FOLDS = 5
TRAIN_PERCENTS = (5, 10, 20, 40, 80)
INTERVAL_LEVELS = (50, 80, 90, 95)
MIN_BACKTEST_ROWS = 100

_METRICS = ("train_rows", "test_rows", "train_rmse", "rmse", "r2")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the listings and compute RMSE and R-squared on the other 20%.

    Returns one row that includes both split sizes and the ``train_rmse`` for comparison. The split
    is by id, so results are reproducible.
    """
    run = train(read_listings_as_stored(spark, data_dir), side=listing_split_label())
    return run.to_table().select(*_METRICS)


def holdout_metrics_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``holdout_metrics`` with a training-only vocabulary to avoid data leakage."""
    raw_df = read_listings_as_stored(spark, data_dir)
    run = train(raw_df, side=listing_split_label(), train_only_vocabulary=True)
    return run.to_table().select(*_METRICS)


def holdout_residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and return each test listing's price, rounded prediction and absolute error.

    These are the rows that ``holdout_metrics`` evaluates. The result is empty if there are no
    training listings.
    """
    summary = summarize_listings(spark, data_dir, listing_split_label())
    test_df = read_cleaned_listings(spark, data_dir).filter(
        listing_split_label() == TEST
    )
    report = residuals(
        _predict(summary, test_df), CAR_ROLES.label, ["listing_id", "car_name"]
    )
    return report if TRAIN in summary.parts else report.limit(0)


def holdout_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate prediction intervals on the validation set and measure coverage on the test set.

    Uses a 60/20/20 train/validation/test split. Returns one row per ``level``: the prediction plus
    or minus ``half_width`` should contain that percentage of prices, and ``coverage`` is the
    fraction it actually contained.
    """
    split_label = assign_train_validation_test(listing_bucket())
    summary = summarize_listings(spark, data_dir, split_label)
    split_df = with_columns_no_pushdown(
        read_listings(spark, data_dir), {"set": split_label}
    )
    errors = _predict(summary, clean(split_df.filter(F.col("set") != TRAIN))).select(
        F.abs(F.col(CAR_ROLES.label) - F.col("prediction")).alias("error"),
        (F.col("set") == VALIDATION).alias("calibrates"),
    )
    return error_intervals(errors, INTERVAL_LEVELS)


def tune_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the regularization parameters on the validation set and test the best pair.

    Returns one row per pair of regularization strength and L1 ratio. Only the ``chosen`` pair is
    refitted on the training and validation sets and given a ``test_rmse``, so the test set does
    not influence the selection.
    """
    raw_df = read_listings_as_stored(spark, data_dir)
    return studies.tune(raw_df, listing_bucket(), REG_PARAMS, ELASTIC_NET_PARAMS)


def cross_validate_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the model's error and its variability with five-fold cross-validation.

    Returns one row per fold. Each featurized listing is in exactly one test fold.
    """
    return studies.cross_validate(
        read_listings_as_stored(spark, data_dir), listing_bucket(), FOLDS
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's error at increasing training set sizes.

    Returns one row per ``train_percent``, all evaluated on the same test set. More data helps only
    while ``test_rmse`` is still decreasing.
    """
    raw_df = read_listings_as_stored(spark, data_dir)
    return studies.errors_by_training_share(raw_df, listing_bucket(), TRAIN_PERCENTS)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by evaluating a model trained without it.

    Returns one row per ``left_out`` feature, plus a ``none`` row for the full model.
    """
    raw_df = read_listings_as_stored(spark, data_dir)
    return studies.errors_without_each_feature(raw_df, listing_bucket())


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by greedily adding the one that reduces the training error most.

    Returns one row per ``step``. For a smaller model, stop where ``test_rmse`` stops improving.
    """
    return studies.select_features_forward(
        read_listings_as_stored(spark, data_dir), listing_bucket()
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: evaluate each month with a model fitted on all earlier listings.

    Returns one row per UTC month with at least 100 earlier listings. A gap between ``mean_price``
    and ``mean_prediction`` indicates price drift that the model has not captured.
    """
    monthly_metrics = studies.backtest(
        read_listings_as_stored(spark, data_dir), "listed_at", MIN_BACKTEST_ROWS
    )
    return monthly_metrics.withColumnRenamed("mean_label", "mean_price")


def _predict(summary: Summary, cleaned_df: DataFrame) -> DataFrame:
    """Add features and a ``prediction`` fitted on the training split (null if that is empty)."""
    fit = summary.fit(summary.moments([TRAIN]))
    return add_features(cleaned_df, summary.vocabulary).withColumn(
        "prediction", prediction_expr(fit)
    )
