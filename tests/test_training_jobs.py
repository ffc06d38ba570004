"""End-to-end tests for the training jobs, including their persisted outputs."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from lotworth import Output, PriceModel
from lotworth.operators.registry import get_latest_model
from lotworth.plans import features_sql, ingest_sql, scoring, scoring_sql, training
from lotworth.plans.market_sql import CLEANED_LISTINGS, DEALS, NUMERIC_COLUMNS, REQUESTS
from lotworth.plans.monitoring_sql import SCORED_BY_ALL_MODELS
from lotworth.sources.tables import read_table
from lotworth.streaming.requests import stream_score_requests
from tests import markets
from tests.brute_force import (
    FEATURES,
    LinearModel,
    bucket,
    featurize_listings,
    fit,
    r2,
    rmse,
    with_indexes,
)
from tests.compare import assert_same_rows, to_tuples, run_sql


def compute_holdout_metrics(features_pdf):
    """Fit the exact model on buckets below 80 and return train/test counts, test RMSE and R2."""
    train = features_pdf[features_pdf.bucket < 80]
    test = features_pdf[features_pdf.bucket >= 80]
    model = fit(train)
    return len(train), len(test), rmse(model, test), r2(model, test)


def prepare_export(market):
    cleaned_pdf = run_sql(market, ingest_sql.LOAD_CLEAN_TABLE_FROM_CSV).to_pandas()
    features_pdf = with_indexes(cleaned_pdf).dropna(subset=[*FEATURES, "selling_price"])
    keys = features_pdf[["year", "selling_price", "km_driven"]].astype(int).to_numpy()
    return cleaned_pdf, features_pdf.assign(bucket=[bucket(*key) for key in keys])


def test_train_and_evaluate_from_csv(spark, market):
    cleaned_pdf, features_pdf = prepare_export(market)
    run = training.train_and_evaluate_from_csv(spark, market).first()
    row_count = len(features_pdf)
    assert (run.total_rows, run.featured_rows) == (len(cleaned_pdf), row_count)
    if not row_count:
        assert run[1:] == (["DataFrame is empty"], 0, 0, None, None, None, None, None)
        return
    null_counts = cleaned_pdf.drop(columns="car_name").isna().sum()
    assert run.issues == [
        f"Column '{name}' has {n} null values" for name, n in null_counts.items() if n
    ]
    assert abs(run.test_rows - row_count / 5) <= 2 * row_count**0.5
    total_sse = (
        run.train_rmse**2 * (row_count - run.test_rows) + run.rmse**2 * run.test_rows
    )
    model = LinearModel(FEATURES, run.intercept, np.array(run.coefficients))
    assert total_sse == pytest.approx(row_count * rmse(model, features_pdf) ** 2)
    assert (
        total_sse
        <= 1.2 * row_count * rmse(fit(features_pdf, reg_param=0), features_pdf) ** 2
    )


def test_scheduled_run(spark, market, tmp_path):
    cleaned_pdf, features_pdf = prepare_export(market)
    raw_count = run_sql(market, ingest_sql.READ_CSV_WITH_SCHEMA).num_rows
    assert_same_rows(
        training.train_report_and_save_model(spark, market, str(tmp_path)),
        [
            (
                raw_count,
                len(cleaned_pdf),
                10,
                *compute_holdout_metrics(features_pdf),
                str(tmp_path / "model"),
            )
        ],
    )


def test_scheduled_run_replaces_reports_and_model(spark, sample, odd, tmp_path):
    training.train_report_and_save_model(spark, sample, str(tmp_path))
    run = training.train_report_and_save_model(spark, odd, str(tmp_path)).first()
    reports_dir = Output(spark, str(tmp_path / "reports")).current().path
    row_counts = {
        "schema": 12,
        "raw_preview": 10,
        "featured_preview": 5,
        "profile": 12,
        "null_counts": 11,
        "summary": 1,
        "coefficients": 11,
    }
    assert {
        name: spark.read.parquet(f"{reports_dir}/{name}").count() for name in row_counts
    } == row_counts

    features_pdf = prepare_export(odd)[1]
    model = fit(features_pdf[features_pdf.bucket < 80])
    test = features_pdf[features_pdf.bucket >= 80]
    assert PriceModel.load(spark, run.model_path).coefficients == pytest.approx(
        model.weights
    )
    prices = test.selling_price.astype(int)
    predictions = np.round(model.predict(test)).tolist()
    expected = zip(test.car_name, prices, predictions, abs(prices - predictions))
    assert_same_rows(spark.read.parquet(f"{reports_dir}/residuals"), expected)


def test_retraining(spark, market, tmp_path):
    merged = run_sql(market, ingest_sql.MERGE_LISTING_CHANGES).to_pylist()
    updated_market = markets.write(tmp_path / "changed", car_listings=merged)
    expected = []
    for run_no, data_dir in enumerate((market, updated_market), start=1):
        counts = [
            run_sql(data_dir, f"FROM {t}").num_rows
            for t in ("car_listings", CLEANED_LISTINGS)
        ]
        expected.append(
            (run_no, *counts, *compute_holdout_metrics(featurize_listings(data_dir)))
        )

    model_dir = str(tmp_path / "model")
    assert_same_rows(
        training.retrain_and_replace_model(spark, market, model_dir), expected
    )
    if latest_model := fit(featurize_listings(updated_market).query("bucket < 80")):
        assert PriceModel.load(spark, model_dir).coefficients == pytest.approx(
            latest_model.weights
        )


def expected_request_scores(market):
    index_query = features_sql.INDEX_REQUEST_CATEGORIES
    query = f"SELECT i.*, {NUMERIC_COLUMNS} FROM ({index_query}) AS i JOIN {REQUESTS} USING (request_id)"
    requests = run_sql(market, query).to_pandas().dropna()
    model = fit(featurize_listings(market).query("bucket < 80"))
    vectors = requests[FEATURES].to_numpy(float).tolist()
    return (
        list(zip(requests.request_id, vectors, model.predict(requests)))
        if model
        else []
    )


def test_reloaded_model_scores_requests(spark, market, tmp_path):
    scored_df = training.train_save_reload_and_score(spark, market, str(tmp_path))
    assert_same_rows(scored_df, expected_request_scores(market), absolute=1e-3)
    assert_same_rows(Output(spark, str(tmp_path / "predictions")).read(), scored_df)


def test_reloaded_mllib_model_scores_requests(spark, sample, tmp_path):
    scored_df = training.train_mllib_model_and_score(spark, sample, str(tmp_path))
    expected = [
        (request_id, price) for request_id, _, price in expected_request_scores(sample)
    ]
    assert_same_rows(scored_df.drop("model_path"), expected, absolute=10)
    assert LinearRegressionModel.load(scored_df.first().model_path).numFeatures == 10


@pytest.mark.parametrize(
    "job", [training.train_save_reload_and_score, training.train_mllib_model_and_score]
)
def test_returns_no_predictions_without_listings(spark, tmp_path, job):
    market = markets.write(tmp_path, price_requests=[markets.make_car(request_id=1)])
    assert job(spark, market).count() == 0


def test_model_promotion(spark, market, tmp_path):
    features_pdf = featurize_listings(market)
    model_id, incumbent = get_latest_model(read_table(spark, market, "price_models"))
    predictions = run_sql(
        market, f"FROM {SCORED_BY_ALL_MODELS} WHERE model_id = {model_id}"
    )
    test = predictions.to_pandas().merge(
        features_pdf[features_pdf.bucket >= 80][["listing_id"]]
    )
    new_metrics = compute_holdout_metrics(features_pdf)[2:]
    old_metrics = (None, None)
    if len(test):
        mse = np.mean((test.selling_price - test.prediction) ** 2)
        old_metrics = (mse**0.5, 1 - mse / test.selling_price.var(ddof=0))
    promoted = bool(len(test) and new_metrics[0] < old_metrics[0])

    assert_same_rows(
        training.promote_better_model(spark, market, str(tmp_path)),
        [
            ("candidate", len(test), *new_metrics, promoted),
            ("incumbent", len(test), *old_metrics, not promoted),
        ],
    )
    assert (PriceModel.load(spark, str(tmp_path)) != incumbent) == promoted


def test_promoted_model_scores_batch_and_streaming_requests(spark, tmp_path):
    requests = [
        {**row, "request_id": row["listing_id"]}
        for row in markets.make_listings(20, seed=2)
    ]
    market = markets.write(
        tmp_path, car_listings=markets.make_listings(500), price_requests=requests
    )
    model_dir = str(tmp_path / "model")
    assert training.promote_better_model(spark, market, model_dir).first().kept
    for job in (scoring.score_requests, stream_score_requests):
        scored_df = job(spark, market, models_dir=model_dir).select(
            "request_id", "prediction"
        )
        assert_same_rows(
            scored_df,
            [row[::2] for row in expected_request_scores(market)],
            absolute=1e-3,
        )


@pytest.mark.parametrize("promoted", [True, False])
def test_model_release(spark, tmp_path, promoted):
    tables = markets.make_edge_case_tables() | {
        "car_listings": markets.make_listings(500 if promoted else 0)
    }
    tables["listing_changes"] = [row for row in tables["listing_changes"] if promoted][
        :5
    ]
    market = markets.write(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    old_prices = {
        row[0]: row[2] for row in to_tuples(run_sql(market, scoring_sql.SCORE_REQUESTS))
    }
    merged = run_sql(market, ingest_sql.MERGE_LISTING_CHANGES).to_pylist()
    updated_market = markets.write(
        tmp_path / "changed", **tables | {"car_listings": merged}
    )
    new_prices = {
        row[0]: row[2] for row in expected_request_scores(updated_market)
    } or old_prices
    expected = [
        (key, promoted, 10 if promoted else 4, old_prices[key], new_prices[key])
        for key in old_prices
    ]
    for _ in range(2):
        release_df = training.release_model_and_reprice(spark, market, output_dir)
        assert_same_rows(release_df, expected, absolute=1e-3)
        assert Output(spark, f"{output_dir}/registry").read().count() == 6 + promoted
    scored_df = scoring.score_requests(
        spark, market, models_dir=f"{output_dir}/registry"
    )
    assert_same_rows(scored_df, release_df.select(scored_df.columns))


def test_training_on_closed_deals(spark, market, tmp_path):
    requests_subquery = "(SELECT DISTINCT * FROM price_requests) AS r"
    columns = "r.*, selling_price, request_id AS listing_id"
    query = f"SELECT {columns} FROM {DEALS} JOIN {requests_subquery} USING (request_id)"
    labelled = run_sql(market, query).to_pylist()
    models = run_sql(market, "FROM price_models").to_pylist()
    deals_market = markets.write(
        tmp_path / "in", car_listings=labelled, price_models=models
    )
    deals = run_sql(market, f"FROM {DEALS}")
    cleaned = run_sql(deals_market, f"FROM {CLEANED_LISTINGS}")
    counts = (deals.num_rows - len(labelled), len(labelled), cleaned.num_rows)
    incumbent = training.promote_better_model(spark, deals_market).collect()[1]
    assert_same_rows(
        training.learn_from_closed_deals(spark, market, str(tmp_path / "out")),
        [
            (
                *counts,
                *compute_holdout_metrics(featurize_listings(deals_market)),
                incumbent.rmse,
                incumbent.r2,
            )
        ],
        rel=1e-7,
    )
    assert Output(spark, str(tmp_path / "out/labelled")).read().count() == len(labelled)


@pytest.mark.parametrize("market", ["odd", "empty"], indirect=True)
def test_run_report_metrics(spark, market, capsys):
    cleaned_pdf, features_pdf = prepare_export(market)
    rows = training.show_run_report(spark, market).collect()
    report = {
        (r.section, r.item): r.value if r.row_count is None else r.row_count
        for r in rows
    }
    train_count, _, expected_rmse, _ = compute_holdout_metrics(features_pdf)
    assert len(report) == len(rows) == 45
    assert report["rows", "cleaned_rows"] == len(cleaned_pdf)
    assert report["rows", "train_rows"] == train_count
    assert report["nulls", "seats"] == cleaned_pdf.seats.isna().sum()
    if train_count:
        assert report["stddev", "engine"] == pytest.approx(cleaned_pdf.engine.std())
        assert report["metrics", "rmse"] == pytest.approx(expected_rmse)
        assert f"RMSE: {expected_rmse:.2f}" in capsys.readouterr().out


def test_refit_saves_model_unaffected_by_placeholder_prices(spark, tmp_path):
    listings = [
        {**row, "selling_price": 1000 * row["year"] if row["listing_id"] % 50 else 1}
        for row in markets.make_listings(500)
    ]
    market = markets.write(tmp_path / "in", car_listings=listings)
    model_dir = str(tmp_path / "model")
    fits = training.refit_without_outliers(spark, market, model_dir).collect()
    assert [(row.row_count, row.outlier_rows) for row in fits] == [(500, 10), (490, 0)]
    assert PriceModel.load(spark, model_dir).fit.terms["year"] == pytest.approx(1000)
