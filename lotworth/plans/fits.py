"""Fit the price model and its variants, and report coefficients and diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.columns import aggregate_and_unpivot
from lotworth.functions.linear import NO_PENALTY, FitSettings, fit_linear
from lotworth.functions.predictions import error_aggregates
from lotworth.operators import fit_tables
from lotworth.operators.features import add_features
from lotworth.operators.group_fits import (
    compare_group_models,
    fit_two_features_per_group,
)
from lotworth.operators.mllib import build_assembler, build_elastic_net
from lotworth.operators.model import prediction_expr
from lotworth.operators.splits import TEST, TRAIN
from lotworth.operators.summary import summarize, summary_with_rows
from lotworth.plans.market import (
    read_cleaned_listings,
    listing_split_label,
    read_listings_as_stored,
    summarize_listings,
)
from lotworth.roles import CAR_ROLES

PATH_REG_PARAMS = (
    0.3,
    30.0,
    300.0,
    3_000.0,
    10_000.0,
    30_000.0,
    100_000.0,
    1_000_000.0,
)
MIN_TRAIN_ROWS_PER_FUEL = 100
MIN_ROWS_PER_NAME = 30


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net on all featurized listings and return its coefficients and intercept.

    Returns one row per ``term``. A coefficient is the change in price per unit of its feature.
    """
    return fit_tables.elastic_net_table(summarize_listings(spark, data_dir))


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ordinary least squares coefficients, with standard errors where defined.

    Returns one row per ``term``. A coefficient within about two standard errors of 0 may not be
    statistically significant.
    """
    return fit_tables.least_squares_table(summarize_listings(spark, data_dir))


def single_feature_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the features by fitting a univariate price model on each.

    Returns one row per feature with its elastic net's ``slope``, ``intercept`` and ``rmse``.
    """
    return fit_tables.single_feature_table(summarize_listings(spark, data_dir))


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularization path, showing coefficients shrink to zero as the penalty grows.

    Returns one row per ``reg_param`` with the model, its number of ``active_features`` and its
    ``rmse``.
    """
    return fit_tables.penalty_path_table(
        summarize_listings(spark, data_dir), PATH_REG_PARAMS
    )


def fit_with_iteration_cap(
    spark: SparkSession, data_dir: str, max_iter: int = 10
) -> DataFrame:
    """Run MLlib's optimizer for at most ``max_iter`` iterations and report on convergence.

    Returns one row with the resulting model. An ``excess`` near 0 means the objective is already
    at its minimum, so more iterations would not help.
    """
    estimator = build_elastic_net(settings=FitSettings(max_iter=max_iter))
    with summary_with_rows(read_listings_as_stored(spark, data_dir)) as (
        summary,
        features_df,
    ):
        model = (
            estimator.fit(build_assembler().transform(features_df))
            if summary.parts
            else None
        )
        return fit_tables.convergence_table(summary, model)


def fit_per_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model fitted per fuel type with the global model on that fuel's listings.

    Returns one row per fuel (including null) with at least 100 training listings, giving the test
    ``rmse`` of the per-fuel model and the ``global_rmse`` of the global model.
    """
    summary = summarize_listings(spark, data_dir, listing_split_label())
    return compare_group_models(summary, "fuel", MIN_TRAIN_ROWS_PER_FUEL)


def fit_per_car_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on year and kilometres driven for each common car name.

    Returns one least squares fit per name with at least 30 cleaned listings. The fit is null when
    either feature is constant or the two are collinear.
    """
    listings = read_cleaned_listings(spark, data_dir).filter(F.isnotnull("car_name"))
    fits = fit_two_features_per_group(
        listings, "car_name", "year", "km_driven", CAR_ROLES.label, MIN_ROWS_PER_NAME
    )
    return fits.withColumnsRenamed(
        {"first_weight": "year_weight", "second_weight": "km_weight"}
    )


def fit_log_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a price model with a log-price model on listings with a positive price.

    The log-price model never predicts a negative price. Its errors in price units are not linear
    in the features, so both models are evaluated in a second scan over the test listings.
    """
    price = F.col(CAR_ROLES.label)
    summary = summarize(
        read_listings_as_stored(spark, data_dir),
        part=F.when(price > 0, listing_split_label()),
        extra_labels={"log_price": F.log(price)},
    )
    train_moments = summary.moments([TRAIN])
    price_fit, log_price_fit = (
        fit_linear(train_moments, CAR_ROLES.features, label, NO_PENALTY)
        for label in (CAR_ROLES.label, "log_price")
    )
    predictions = {
        "price": prediction_expr(price_fit),
        "log_price": F.exp(prediction_expr(log_price_fit)),
    }
    test_df = read_cleaned_listings(spark, data_dir).filter(
        (price > 0) & (listing_split_label() == TEST)
    )
    scored_df = add_features(test_df, summary.vocabulary).withColumns(predictions)
    target_metrics = []
    for target in predictions:
        errors = error_aggregates(price, F.col(target))
        target_metrics.append(
            {
                "target": F.lit(target),
                "train_rows": F.lit(train_moments.count).cast("bigint"),
                "test_rows": F.count("*"),
                "rmse": errors["rmse"],
                "r2": errors["r2"],
                "negative_predictions": F.count_if(F.col(target) < 0),
            }
        )
    return aggregate_and_unpivot(scored_df, target_metrics)
