"""Monitor the performance of saved models against listing prices and actual sale prices.

If ``models_dir`` is given, a job uses the model or registry that a training job saved there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.dates import utc_month
from lotworth.functions.numbers import is_finite
from lotworth.operators.evaluation import (
    calibration,
    evaluate,
    evaluate_segments,
    resampled_rmse,
    residuals,
    top_errors_per_group,
)
from lotworth.operators.outcomes import realized_error
from lotworth.operators.registry import score_with_every_model
from lotworth.operators.sketches import approx_quantiles
from lotworth.operators.stock import current_stock
from lotworth.plans.market import (
    read_cleaned_listings,
    load_latest_model,
    deduplicate_requests,
    read_requests,
    read_model_registry,
)
from lotworth.plans.scoring import SCORED, score_requests_as_of
from lotworth.roles import CAR_ROLES
from lotworth.sources.tables import read_table

ERROR_PERCENTILES = (50, 90, 99)
WORST_PER_NAME = 3
PRICE_BAND_WIDTH = 100_000
RESAMPLES = 200

_PRICE = CAR_ROLES.label


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute RMSE and R-squared for every saved model on the same listings.

    Returns one row per model. Each model indexes the categories using its own label lists.
    """
    registry = read_model_registry(spark, data_dir, models_dir)
    scored_df = score_with_every_model(read_cleaned_listings(spark, data_dir), registry)
    metrics = evaluate(scored_df, _PRICE, by=["model_id"]).drop("mean_error")
    return (
        registry.select("model_id")
        .join(metrics, "model_id", "left")
        .fillna(0, ["row_count"])
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Estimate each saved model's error quantiles, which are more robust to outliers than RMSE.

    Returns one row per model and percentile (50, 90, 99) of its absolute errors on the listings.
    The relative rank error of each ``error_estimate`` is below 0.1%.
    """
    registry = read_model_registry(spark, data_dir, models_dir)
    scored_df = score_with_every_model(read_cleaned_listings(spark, data_dir), registry)
    error = F.abs(F.col(_PRICE) - F.col("prediction"))
    quantiles = approx_quantiles(
        scored_df, registry.select("model_id"), error, ERROR_PERCENTILES
    )
    return quantiles.withColumnsRenamed(
        {"value_count": "row_count", "estimate": "error_estimate"}
    )


def residual_report(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Report each listing's price, rounded prediction and absolute error for the latest model.

    Returns one row per cleaned listing with non-null ``seats``. The error is computed from the
    rounded prediction.
    """
    scored_df = _score_listings(spark, data_dir, models_dir)
    return residuals(scored_df, _PRICE, ["listing_id", "car_name"])


def error_by_segment(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute the latest model's bias and error by fuel, seller type, transmission and owner.

    Returns one row per column and category, including null. A positive ``mean_error`` means the
    model underpredicts listing prices in that segment.
    """
    scored_df = _score_listings(spark, data_dir, models_dir)
    return evaluate_segments(scored_df, _PRICE, CAR_ROLES.categorical)


def error_by_dealer(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compare the prices of each dealer's current stock with the latest model's predictions.

    Returns one row per dealer whose latest valid upload has a car with a price and all numeric
    features. A large ``rmse`` can also indicate misaligned columns in an upload.
    """
    _, model = load_latest_model(spark, data_dir, models_dir)
    stock = current_stock(read_table(spark, data_dir, "dealer_uploads"))
    return evaluate(
        model.transform(stock.filter(F.isnotnull(_PRICE))), _PRICE, by=["dealer_id"]
    )


def worst_errors_per_car_name(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the three listings with the largest absolute error for each car name.

    Intended for manual review. ``error_rank`` starts at 1. Listings with a null name are excluded.
    """
    report = residual_report(spark, data_dir, models_dir)
    top_errors = top_errors_per_group(report, "car_name", "listing_id", WORST_PER_NAME)
    return top_errors.select(
        "car_name", "error_rank", "listing_id", _PRICE, "prediction", "error"
    )


def calibration_by_price_band(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compare the mean predicted and actual price within each band of predicted prices.

    Returns one row per non-empty band of width 100,000. For a well-calibrated model, the two means
    agree in every band.
    """
    bands = calibration(
        residual_report(spark, data_dir, models_dir), _PRICE, PRICE_BAND_WIDTH
    )
    return bands.withColumnRenamed("mean_label", "mean_price")


def bootstrap_rmse(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute the latest model's RMSE on 200 bootstrap resamples to estimate its uncertainty.

    Returns one row per resample, with its size. Sampling is derived from the listing ids, so
    results are reproducible.
    """
    return resampled_rmse(
        residual_report(spark, data_dir, models_dir), "listing_id", RESAMPLES
    )


def evaluate_asking_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate sellers' asking prices against actual sale prices, as a baseline for the models.

    Returns one row. Each deal with a matching request is counted once, under ``skipped_rows`` if
    it has no sale price or no finite asking price.
    """
    asking_price = F.col("asking_price")
    prediction = F.when(is_finite(asking_price), asking_price).alias("prediction")
    quotes = deduplicate_requests(read_requests(spark, data_dir), prediction)
    return realized_error(read_table(spark, data_dir, "closed_deals"), quotes).drop(
        "mean_error"
    )


def realized_error_by_month(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Evaluate point-in-time quotes against actual sale prices, per month and model.

    Each closed deal with a price and a request scored by ``score_requests_as_of`` is counted once,
    in the UTC month it closed. A positive ``mean_error`` means the quotes were too low.
    """
    quotes = score_requests_as_of(spark, data_dir, models_dir).filter(
        F.col("status") == SCORED
    )
    deals = (
        read_table(spark, data_dir, "closed_deals")
        .filter(F.isnotnull(_PRICE) & F.isnotnull("closed_at"))
        .withColumn("closed_month", utc_month("closed_at"))
    )
    errors = realized_error(deals, quotes, by=["closed_month", "model_id"])
    return errors.withColumnRenamed("row_count", "deal_count").drop("skipped_rows")


def _score_listings(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    _, model = load_latest_model(spark, data_dir, models_dir)
    return model.transform(read_cleaned_listings(spark, data_dir))
