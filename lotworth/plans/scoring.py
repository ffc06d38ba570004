"""Score price requests with saved models from the registry.

If ``models_dir`` is given, a job uses the model or registry that a training job saved there.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.predictions import weighted_sum
from lotworth.operators.registry import score_as_of
from lotworth.plans.market import (
    read_cleaned_listings,
    load_latest_model,
    deduplicate_requests,
    read_requests,
    read_model_registry,
    score_with_latest_model,
)
from lotworth.sources.storage import Output, new_shared_path

log = logging.getLogger(__name__)

NO_MODEL = "no_model"
INCOMPLETE = "incomplete"
SCORED = "scored"


def to_scoring_results(scored_df: DataFrame) -> DataFrame:
    """Select the scoring output columns, adding a ``status`` that explains null predictions."""
    status = (
        F.when(F.isnull("model_id"), NO_MODEL)
        .when(F.isnull("prediction"), INCOMPLETE)
        .otherwise(SCORED)
    )
    return scored_df.select(
        "request_id", "model_id", status.alias("status"), "prediction"
    )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score every request with the latest model, overwriting the previous predictions.

    Requests missing a numeric feature are skipped. They are marked ``incomplete`` in the output
    table, and their count is logged. Returns one row per scored request with its ``model_id`` and
    ``prediction``.
    """
    scored_df = score_with_latest_model(
        read_requests(spark, data_dir), data_dir, models_dir
    )
    output = Output(spark, output_dir or new_shared_path(spark, "predictions"))
    results_df = output.replace(
        to_scoring_results(deduplicate_requests(scored_df, "model_id", "prediction"))
    )
    skipped_count = results_df.filter(F.col("status") == INCOMPLETE).count()
    level = logging.WARNING if skipped_count else logging.INFO
    log.log(level, "Skipped %d requests that lack a numeric feature", skipped_count)
    return results_df.filter(F.col("status") == SCORED).drop("status")


def score_requests_as_of(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Backfill predictions using the latest model as of each request's timestamp.

    Returns one row per request. Its ``status`` is no_model if the timestamp is null or predates
    all models, incomplete if a numeric feature is missing, and scored otherwise.
    """
    registry_df = read_model_registry(spark, data_dir, models_dir)
    scored_df = score_as_of(read_requests(spark, data_dir), registry_df, "requested_at")
    return to_scoring_results(deduplicate_requests(scored_df, "model_id", "prediction"))


def explain_predictions(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Decompose each prediction into the average listing's price plus per-feature contributions.

    Returns one row per request scored by the latest model. ``base_price`` and ``contributions``
    (in feature order) sum to ``prediction``.
    """
    _, model = load_latest_model(spark, data_dir, models_dir)
    features = model.roles.features
    means_row = (
        model.transform(read_cleaned_listings(spark, data_dir))
        .agg(*map(F.avg, features))
        .first()
    )
    means = [F.lit(mean).cast("double") for mean in means_row]
    contributions = [
        (F.col(feature) - mean) * weight
        for feature, mean, weight in zip(features, means, model.coefficients)
    ]
    base_price = weighted_sum(model.intercept, model.coefficients, means)
    scored_df = deduplicate_requests(
        model.transform(read_requests(spark, data_dir)), *features, "prediction"
    )
    return scored_df.select(
        "request_id",
        "prediction",
        base_price.alias("base_price"),
        F.when(base_price.isNotNull(), F.array(*contributions)).alias("contributions"),
    )
