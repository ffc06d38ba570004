"""Check each model study against a brute-force reference fitted on the collected rows."""

import math
from itertools import product

import numpy as np
import pytest

from lotworth.plans import fits, holdout, training
from lotworth.plans.features_sql import FEATURE_VECTORS_TRAIN_ONLY
from tests import markets
from tests.brute_force import (
    FEATURES,
    LinearModel,
    featurize_listings,
    fit,
    objective,
    r2,
    rmse,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def constant_features(tmp_path_factory):
    listings = markets.make_listings(400, seller_type="Private", mileage="23.4 kmpl")
    return markets.write(tmp_path_factory.mktemp("features"), car_listings=listings)


@pytest.fixture(scope="module", params=["sample", "odd", "empty", "constant_features"])
def market(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(market):
    return featurize_listings(market)


@pytest.fixture
def sides(rows):
    return rows[rows.bucket < 80], rows[rows.bucket >= 80]


def assert_rows_close(actual, expected):
    assert_same_rows(actual, expected, rel=1e-7)


def terms(model):
    return (
        list(zip([*FEATURES, "intercept"], [*model.weights, model.intercept]))
        if model
        else []
    )


def test_elastic_net(spark, market, rows):
    model = fit(rows)
    expected = [(*term, len(rows), objective(model, rows)) for term in terms(model)]
    assert_rows_close(fits.fit_elastic_net(spark, market), expected)


def test_least_squares(spark, market, rows):
    model, std_errors = fit(rows, reg_param=0), {}
    if model:
        design = rows[[name for name in FEATURES if rows[name].nunique() > 1]].assign(
            intercept=1
        )
        residual_variance = (model.errors(rows) ** 2).sum() / (
            len(rows) - design.shape[1]
        )
        inverse_gram_diagonal = (np.linalg.pinv(design.to_numpy(float)) ** 2).sum(
            axis=1
        )
        std_errors = dict(
            zip(design, np.sqrt(residual_variance * inverse_gram_diagonal))
        )
    expected = [
        (name, value, std_errors.get(name), len(rows)) for name, value in terms(model)
    ]
    assert_rows_close(fits.fit_least_squares(spark, market), expected)


def test_regularization_path(spark, market, rows):
    expected = []
    for reg_param in (0.3, 30.0, 300.0, 3e3, 1e4, 3e4, 1e5, 1e6):
        if model := fit(rows, reg_param):
            summary = (
                model.intercept,
                list(model.weights),
                int(np.count_nonzero(model.weights)),
            )
            expected.append(
                (
                    reg_param,
                    *summary,
                    objective(model, rows, reg_param),
                    rmse(model, rows),
                )
            )
    assert_rows_close(fits.regularization_path(spark, market), expected)


def test_iteration_cap(spark, market, rows):
    reports = fits.fit_with_iteration_cap(spark, market, max_iter=3).collect()
    assert len(reports) == (not rows.empty)
    for report in reports:
        capped_model = LinearModel(
            FEATURES, report.intercept, np.array(report.coefficients)
        )
        assert (report.iterations, report.row_count) == (3, len(rows))
        assert report.objective == pytest.approx(objective(capped_model, rows))
        assert report.least_objective == pytest.approx(objective(fit(rows), rows))
        assert report.excess > 1e-6
        assert report.objective_history == sorted(
            report.objective_history, reverse=True
        )
        assert report.objective_history[-1] == pytest.approx(report.objective)


def test_model_per_fuel(spark, market, sides):
    train, test = (split.fillna({"fuel": "<null>"}) for split in sides)
    expected = []
    for fuel, fuel_train in train.groupby("fuel"):
        if len(fuel_train) >= 100:
            fuel_test = test[test.fuel == fuel]
            rmses = rmse(fit(fuel_train), fuel_test), rmse(fit(train), fuel_test)
            expected.append(
                (
                    None if fuel == "<null>" else fuel,
                    len(fuel_train),
                    len(fuel_test),
                    *rmses,
                )
            )
    assert_rows_close(fits.fit_per_fuel(spark, market), expected)


def test_log_price(spark, market, sides):
    train, test = (split[split.selling_price > 0] for split in sides)
    expected = []
    for target, transform, inverse in (
        ("price", np.positive, np.positive),
        ("log_price", np.log, np.exp),
    ):
        metrics = (None, None, 0)
        if model := fit(
            train.assign(selling_price=transform(train.selling_price)), reg_param=0
        ):
            predictions = inverse(model.predict(test))
            mse = np.mean((test.selling_price - predictions) ** 2)
            r_squared = 1 - mse / test.selling_price.var(ddof=0)
            metrics = (mse**0.5, r_squared, int((predictions < 0).sum()))
        expected.append((target, len(train), len(test), *metrics))
    assert_rows_close(fits.fit_log_price(spark, market), expected)


def holdout_row(train, test):
    model = fit(train)
    return len(train), len(test), rmse(model, train), rmse(model, test), r2(model, test)


def test_holdout_metrics(spark, market, sides):
    assert_rows_close(holdout.holdout_metrics(spark, market), [holdout_row(*sides)])


def test_holdout_metrics_with_training_vocabulary(spark, market):
    columns = ", ".join(
        f"features[{i}] AS {name}" for i, name in enumerate(FEATURES, start=1)
    )
    rows = run_sql(
        market, f"SELECT *, {columns} FROM ({FEATURE_VECTORS_TRAIN_ONLY})"
    ).to_pandas()
    expected = holdout_row(rows[rows.side == "train"], rows[rows.side == "test"])
    assert_rows_close(holdout.holdout_metrics_train_only(spark, market), [expected])


def test_holdout_residuals(spark, market, sides):
    train, test = sides
    rounded_predictions = np.round(fit(train).predict(test)) if len(train) else []
    expected = [
        (
            row.listing_id,
            row.car_name,
            row.selling_price,
            value,
            abs(row.selling_price - value),
        )
        for row, value in zip(test.itertuples(), rounded_predictions)
    ]
    assert_rows_close(holdout.holdout_residual_report(spark, market), expected)


def test_price_intervals(spark, market, rows, as_if_large):
    model = fit(rows[rows.bucket < 60])
    calibration = rows[rows.bucket.between(60, 79)]
    test = rows[rows.bucket >= 80]
    expected = []
    for level in (50, 80, 90, 95):
        interval_stats = (None, None)
        if model:
            rank = math.ceil((len(calibration) + 1) * level / 100)
            half_width = np.sort(np.abs(model.errors(calibration)))[rank - 1]
            interval_stats = (
                half_width,
                np.mean(np.abs(model.errors(test)) <= half_width),
            )
        expected.append((level, len(calibration), len(test), *interval_stats))
    assert_rows_close(holdout.holdout_price_intervals(spark, market), expected)


def test_tuning(spark, market, rows, sides):
    train = rows[rows.bucket < 60]
    validation = rows[rows.bucket.between(60, 79)]
    grid = [] if rows.empty else product((0.3, 300.0, 3e3, 3e4), (0.0, 0.5, 0.8, 1.0))
    trials = sorted((rmse(fit(train, *params), validation), params) for params in grid)
    expected = [
        (
            *params,
            val_rmse,
            rank == 0,
            None if rank else rmse(fit(sides[0], *params), sides[1]),
        )
        for rank, (val_rmse, params) in enumerate(trials)
    ]
    assert_rows_close(holdout.tune_elastic_net(spark, market), expected)


def test_cross_validation(spark, market, rows):
    expected = []
    for fold in range(5):
        train = rows[rows.bucket % 5 != fold]
        test = rows[rows.bucket % 5 == fold]
        model = fit(train)
        expected.append(
            (fold, len(train), len(test), rmse(model, test), r2(model, test))
        )
    assert_rows_close(holdout.cross_validate_price_model(spark, market), expected)


def test_learning_curve(spark, market, rows, sides):
    expected = [
        (percent, *holdout_row(rows[rows.bucket < percent], sides[1])[:4])
        for percent in (5, 10, 20, 40, 80)
    ]
    assert_rows_close(holdout.learning_curve(spark, market), expected)


def test_ablation(spark, market, sides):
    expected = []
    for excluded in (*FEATURES, "none"):
        model = fit(sides[0], features=[name for name in FEATURES if name != excluded])
        expected.append((excluded, *(rmse(model, split) for split in sides)))
    assert_rows_close(holdout.feature_ablation(spark, market), expected)


def test_forward_selection(spark, market, sides):
    (train, test), selected, expected = sides, [], []
    for step in range(1, 11) if len(train) else ():
        models = {
            f: fit(train, 0, features=[*selected, f])
            for f in FEATURES
            if f not in selected
        }
        min_mse = min(rmse(model, train) for model in models.values()) ** 2
        best = next(
            f
            for f, model in models.items()
            if rmse(model, train) ** 2 <= min_mse * (1 + 1e-9)
        )
        selected.append(best)
        expected.append(
            (step, best, rmse(models[best], train), rmse(models[best], test))
        )
    assert_rows_close(holdout.forward_feature_selection(spark, market), expected)


def test_backtest(spark, market, rows):
    dated_rows = rows[rows.listed_at.notna()]
    months = np.array(
        [timestamp.date().replace(day=1) for timestamp in dated_rows.listed_at]
    )
    expected = []
    for month in set(months):
        train = dated_rows[months < month]
        test = dated_rows[months == month]
        if len(train) >= 100:
            model = fit(train)
            means = test.selling_price.mean(), model.predict(test).mean()
            expected.append((month, len(train), len(test), *means, rmse(model, test)))
    assert_rows_close(holdout.monthly_backtest(spark, market), expected)


def test_refit_without_outliers(spark, market, rows):
    expected = []
    while len(rows) and len(expected) < 10 and (not expected or expected[-1][-1]):
        model = fit(rows, reg_param=0)
        is_outlier = np.abs(model.errors(rows)) > max(1, 3 * rmse(model, rows))
        metrics = rmse(model, rows), r2(model, rows)
        expected.append((len(expected) + 1, len(rows), *metrics, int(is_outlier.sum())))
        rows = rows[~is_outlier]
    assert_rows_close(training.refit_without_outliers(spark, market), expected)
