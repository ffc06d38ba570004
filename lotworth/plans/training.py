"""Jobs that train, save, replace and promote price models."""

import logging

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.linear import Metrics
from lotworth.operators.cells import PART
from lotworth.operators.cleaning import parse_units
from lotworth.operators.features import feature_array
from lotworth.operators.mllib import (
    CategoryIndexerModel,
    build_assembler,
    build_elastic_net,
)
from lotworth.operators.model import PriceModel
from lotworth.operators.outcomes import labelled_requests
from lotworth.operators.outliers import trim_outliers
from lotworth.operators.registry import get_latest_model, append_model
from lotworth.operators.reports import describe_published_run, publish_run
from lotworth.operators.splits import TEST, TRAIN, keyed_side
from lotworth.operators.summary import summary_with_rows
from lotworth.operators.training import TrainingRun, train
from lotworth.plans.market import (
    read_updated_listings,
    listing_split_label,
    read_listings_as_stored,
    load_latest_model,
    deduplicate_requests,
    read_requests,
    read_model_registry,
)
from lotworth.roles import CAR_ROLES
from lotworth.sources.csv_files import read_raw
from lotworth.sources.export import read_export
from lotworth.sources.storage import Output, ScratchFolder, new_shared_path
from lotworth.sources.tables import read_table, create_small_df

log = logging.getLogger(__name__)

# CSV rows have no ID, so these columns form the split key. Duplicates land in the same split.
CSV_SPLIT_KEY = ("year", "selling_price", "km_driven")


def train_and_evaluate_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main CSV training pipeline (``python -m lotworth``) on the bulk export.

    Cleans and validates the rows, trains on a random 80% and evaluates on the rest. Returns one
    row with the cleaned row count, validation issues, split sizes, weights in feature order and
    metrics. Weights and metrics are null if the training set is empty.
    """
    with ScratchFolder(spark) as scratch:
        run = train(
            read_export(
                spark, data_dir, read_raw, keyed=True, folder=scratch.new_path()
            )
        )
    log.info("Trained on the export\n%s", run.describe())
    return run.to_table().select(
        F.col("cleaned_rows").alias("total_rows"),
        "issues",
        "featured_rows",
        "test_rows",
        "intercept",
        "coefficients",
        "train_rmse",
        "rmse",
        "r2",
    )


def train_report_and_save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the export with a deterministic split, then publish the reports and the model.

    This is the scheduled job. It overwrites the previous run's outputs; see ``publish_run`` for
    the reports. Returns one row with the counts, test metrics and ``model_path``.
    """
    run, model_path = _train_and_publish(
        spark, data_dir, output_dir or new_shared_path(spark, "training")
    )
    count_columns = (
        "raw_rows",
        "cleaned_rows",
        "feature_count",
        "train_rows",
        "test_rows",
    )
    return run.to_table().select(
        *count_columns, "rmse", "r2", F.lit(model_path).alias("model_path")
    )


def show_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scheduled training job and print its reports, like ``python -m lotworth report``.

    Returns the report's key statistics by ``section`` and ``item``. ``row_count`` holds the rows
    per stage and the nulls per required column. ``value`` holds the numeric column statistics and
    the test metrics.
    """
    folder = output_dir or new_shared_path(spark, "training")
    run, _ = _train_and_publish(spark, data_dir, folder)
    print(describe_published_run(spark, folder))

    run_row = run.to_table().first()
    stages = ("raw_rows", "cleaned_rows", "train_rows", "test_rows")
    rows = [("rows", name, run_row[name], None) for name in stages]
    rows += [
        ("nulls", name, count, None)
        for name, count in run.validation.null_counts.items()
    ]
    rows += [("metrics", name, None, run_row[name]) for name in ("rmse", "r2")]
    stat_fields = {
        "mean": "mean",
        "stddev": "stddev",
        "min": "min_number",
        "max": "max_number",
    }
    for stats in Output(spark, f"{folder}/reports").read(table="profile").collect():
        if (name := stats.column_name) in (CAR_ROLES.label, *CAR_ROLES.numeric):
            rows += [
                (section, name, None, stats[field])
                for section, field in stat_fields.items()
            ]
    return create_small_df(
        spark, rows, "section string, item string, row_count long, value double"
    )


def retrain_and_replace_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the listings, then retrain on the updated listings and overwrite the saved model.

    Each model is saved and reloaded before evaluation. Returns one row of counts and test metrics
    per run. Listings keep their split assignment across runs, so the metrics are comparable.
    """
    folder = output_dir or new_shared_path(spark, "model")
    original_df = read_listings_as_stored(spark, data_dir)
    updated_df = read_updated_listings(spark, data_dir)
    rows = []
    for run_no, raw_df in enumerate((original_df, updated_df), start=1):
        run = train(raw_df, side=listing_split_label())
        test_metrics = run.summary.evaluate(
            _save_and_load(spark, run.model, folder), TEST
        )
        counts = (
            run.summary.raw_rows,
            run.validation.total_rows,
            run.train_metrics.row_count,
        )
        rows.append(
            (
                run_no,
                *counts,
                test_metrics.row_count,
                test_metrics.rmse,
                test_metrics.r2,
            )
        )
    return create_small_df(
        spark,
        rows,
        "run_no int, raw_rows bigint, cleaned_rows bigint, train_rows bigint, test_rows bigint, "
        "rmse double, r2 double",
    )


def train_save_reload_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a ``model``, then reload it to score the requests and write ``predictions``.

    Scoring needs only the model directory. Returns ``features`` and ``prediction`` for each request
    that has all numeric features, or an empty DataFrame if there was no training data.
    """
    folder = output_dir or new_shared_path(spark, "pricing")
    trained_model = train(
        read_listings_as_stored(spark, data_dir), side=listing_split_label()
    ).model
    if model := _save_and_load(spark, trained_model, f"{folder}/model"):
        scored_df = model.transform(read_requests(spark, data_dir))
        deduped_df = deduplicate_requests(
            scored_df, *model.roles.features, "prediction"
        )
        predictions_df = deduped_df.select(
            "request_id", feature_array(model.roles), "prediction"
        )
    else:
        schema = "request_id bigint, features array<double>, prediction double"
        predictions_df = create_small_df(spark, [], schema)
    return Output(spark, f"{folder}/predictions").replace(predictions_df)


def train_mllib_model_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train ``pyspark.ml`` stages, save them together, then reload them to score the requests.

    For users who need an MLlib model. Returns the ``prediction`` for each request that has all
    numeric features, and a ``model_path`` that ``LinearRegressionModel.load`` can read without
    this library. The ``indexer`` stage is saved in a sibling directory.
    """
    raw_df = read_listings_as_stored(spark, data_dir)
    with summary_with_rows(raw_df, part=listing_split_label()) as (
        summary,
        features_df,
    ):
        if TRAIN not in summary.parts:
            return create_small_df(
                spark, [], "request_id bigint, prediction double, model_path string"
            )
        regression = build_elastic_net().fit(
            build_assembler().transform(features_df.filter(F.col(PART) == TRAIN))
        )
    with Output(
        spark, output_dir or new_shared_path(spark, "mllib-model")
    ).publishing() as path:
        CategoryIndexerModel(CAR_ROLES.categorical, summary.vocabulary).save(
            f"{path}/indexer"
        )
        regression.save(model_path := f"{path}/regression")

    indexer = CategoryIndexerModel.load(f"{path}/indexer")
    assembled_df = build_assembler().transform(
        indexer.transform(parse_units(read_requests(spark, data_dir)))
    )
    scored_df = deduplicate_requests(
        LinearRegressionModel.load(model_path).transform(assembled_df), "prediction"
    )
    return scored_df.withColumn("model_path", F.lit(model_path))


def promote_better_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a candidate, compare it with the incumbent on the test set and save the better model.

    Both evaluations reuse the single scan that trained the candidate. Returns one row of test
    metrics per ``contender``; the incumbent is ``kept`` unless the candidate's RMSE is lower. The
    output directory can be passed as ``models_dir`` to the scoring and monitoring jobs.
    """
    run = train(read_listings_as_stored(spark, data_dir), side=listing_split_label())
    models = {
        "candidate": run.model,
        "incumbent": load_latest_model(spark, data_dir)[1],
    }
    metrics = {
        name: run.summary.evaluate(model, TEST) for name, model in models.items()
    }
    best_name = (
        "candidate"
        if _has_lower_rmse(metrics["candidate"], metrics["incumbent"])
        else "incumbent"
    )
    models[best_name].save(spark, output_dir or new_shared_path(spark, "model"))
    return create_small_df(
        spark,
        [
            (name, m.row_count, m.rmse, m.r2, name == best_name)
            for name, m in metrics.items()
        ],
        "contender string, test_rows bigint, rmse double, r2 double, kept boolean",
    )


def release_model_and_reprice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the updated listings, register the model if it is better, and rescore requests.

    Publishes a ``registry`` of the existing models, plus the candidate if its test RMSE is lower
    than the incumbent's. Scoring jobs accept this registry as ``models_dir``. Returns the published
    ``predictions``: one row per complete request, with the latest registered model's prediction
    and the incumbent's ``previous_prediction``.
    """
    folder = output_dir or new_shared_path(spark, "release")
    models_df = read_model_registry(spark, data_dir)
    registry = Output(spark, f"{folder}/registry")
    incumbent_id, incumbent = get_latest_model(models_df)
    run = train(read_updated_listings(spark, data_dir), side=listing_split_label())
    incumbent_metrics = run.summary.evaluate(incumbent, TEST)
    promoted = _has_lower_rmse(run.metrics, incumbent_metrics)
    log.info(
        "Candidate: %s. Incumbent: %s. Promoted: %s",
        run.metrics,
        incumbent_metrics,
        promoted,
    )
    models_df = registry.replace(
        append_model(models_df, run.model) if promoted else models_df
    )

    _, previous_model = get_latest_model(
        models_df.filter(F.col("model_id") == incumbent_id)
    )
    model_id, model = get_latest_model(models_df)
    baseline_df = previous_model.transform(read_requests(spark, data_dir))
    scored_df = model.transform(
        baseline_df.withColumnRenamed("prediction", "previous_prediction")
    )
    release_columns = [
        F.lit(promoted).alias("promoted"),
        F.lit(model_id).cast("bigint").alias("model_id"),
    ]
    predictions_df = deduplicate_requests(
        scored_df, *release_columns, "previous_prediction", "prediction"
    )
    return Output(spark, f"{folder}/predictions").replace(predictions_df)


def learn_from_closed_deals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on requests labelled with actual sale prices, and compare with the incumbent model.

    Publishes the ``model`` and the ``labelled`` table, which has one row per deal with a matching
    request. Deals for the same request land in the same split. Returns one row with the counts and
    both models' test metrics.
    """
    folder = output_dir or new_shared_path(spark, "feedback")
    deals_df = read_table(spark, data_dir, "closed_deals")
    deals_df = deals_df.select("deal_id", "request_id", CAR_ROLES.label).distinct()
    output = Output(spark, f"{folder}/labelled")
    labelled_df = output.replace(
        labelled_requests(deals_df, read_requests(spark, data_dir))
    )
    run = train(labelled_df, side=keyed_side("request_id"))
    if run.model:
        run.model.save(spark, f"{folder}/model")
    incumbent_metrics = run.summary.evaluate(
        load_latest_model(spark, data_dir)[1], TEST
    )
    return run.to_table().select(
        (deals_df.count() - F.col("raw_rows")).alias("unmatched_deals"),
        F.col("raw_rows").alias("labelled_rows"),
        *("cleaned_rows", "train_rows", "test_rows", "rmse", "r2"),
        F.lit(incumbent_metrics.rmse).cast("double").alias("incumbent_rmse"),
        F.lit(incumbent_metrics.r2).cast("double").alias("incumbent_r2"),
    )


def refit_without_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively refit without outliers (placeholder or mistyped prices) and save the final model.

    Listings whose absolute residual exceeds three times the RMSE are excluded from later fits.
    Runs at most ten fits and returns one row per fit with its row count, training metrics and
    outlier count.
    """
    refits = trim_outliers(read_listings_as_stored(spark, data_dir))
    if refits:
        refits[-1].model.save(spark, output_dir or new_shared_path(spark, "model"))
    return create_small_df(
        spark,
        [
            (
                round_no,
                fit.metrics.row_count,
                fit.metrics.rmse,
                fit.metrics.r2,
                fit.outlier_rows,
            )
            for round_no, fit in enumerate(refits, start=1)
        ],
        "round_no int, row_count bigint, rmse double, r2 double, outlier_rows bigint",
    )


def _train_and_publish(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[TrainingRun, str]:
    """Train on the export with a deterministic split and publish the results.

    Returns the run and its model path. The run's materialized rows are released on return.
    """
    with ScratchFolder(spark) as scratch:
        raw_df = read_export(spark, data_dir, folder=scratch.new_path())
        run = train(raw_df, side=keyed_side(*CSV_SPLIT_KEY), store_rows=scratch)
        return run, publish_run(run, folder)


def _has_lower_rmse(candidate: Metrics, incumbent: Metrics) -> bool:
    return (
        None not in (candidate.rmse, incumbent.rmse) and candidate.rmse < incumbent.rmse
    )


def _save_and_load(
    spark: SparkSession, model: PriceModel | None, folder: str
) -> PriceModel | None:
    if model is None:
        return None
    model.save(spark, folder)
    return PriceModel.load(spark, folder)
