"""Tests for the training operator and its fitted model, including parity with MLlib."""

from dataclasses import astuple

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from lotworth import (
    CAR_ROLES,
    ColumnRoles,
    DataQualityError,
    PriceModel,
    clean,
    evaluate,
    feature_stages,
    fit_regression,
    keyed_side,
    train,
)
from lotworth.functions.linear import NO_PENALTY
from lotworth.operators.vocabulary import TableVocabulary
from tests import markets
from tests.markets import make_car, create_cars_df

ALL_TRAIN = "'train'"


@pytest.fixture
def raw(spark):
    return create_cars_df(spark, *markets.make_listings(600))


def test_coefficients_and_metrics_match_mllib(raw):
    split = keyed_side("km_driven")
    features_df = feature_stages().fit(clean(raw)).transform(clean(raw))
    mllib_model = fit_regression(features_df.filter(split == "train"))
    run = train(raw, side=split)
    assert run.model.coefficients == pytest.approx(
        mllib_model.coefficients.toArray(), rel=1e-3
    )

    scored_df = mllib_model.transform(features_df.filter(split == "test"))
    recomputed = evaluate(scored_df, "selling_price").first()
    for metric in ("rmse", "r2"):
        expected = RegressionEvaluator(
            labelCol="selling_price", metricName=metric
        ).evaluate(scored_df)
        assert recomputed[metric] == pytest.approx(expected)
        assert getattr(run.metrics, metric) == pytest.approx(expected, rel=1e-5)


def test_feature_stages_match_string_indexer_and_skip_incomplete_rows(spark, raw):
    cleaned_df = clean(
        raw.union(
            create_cars_df(
                spark, make_car(seats=None), make_car(fuel=None), make_car(owner="Rare")
            )
        )
    )
    features_df = feature_stages().fit(cleaned_df).transform(cleaned_df)
    indexer = StringIndexer(inputCols=CAR_ROLES.categorical, outputCols=list("abcd"))
    rows = (
        indexer.setHandleInvalid("keep")
        .fit(cleaned_df)
        .transform(features_df)
        .collect()
    )
    assert len(rows) == 602
    for row in rows:
        assert list(row.features) == [
            row[name] for name in (*CAR_ROLES.numeric, *"abcd")
        ]


def test_saved_model_round_trips_and_scores_raw_unlabelled_rows(spark, raw, tmp_path):
    train(raw.limit(50)).model.save(spark, str(tmp_path))
    model = train(raw).model
    model.save(spark, str(tmp_path))
    assert PriceModel.load(spark, str(tmp_path)) == model

    unlabelled_df = create_cars_df(
        spark, make_car(fuel="Steam"), make_car(seats=None)
    ).drop("selling_price")
    scored_rows = model.transform(unlabelled_df, keep_incomplete=True).collect()
    assert model.transform(unlabelled_df).collect() == scored_rows[:1]
    assert (scored_rows[0].fuel_index, scored_rows[1].prediction) == (3, None)
    assert scored_rows[0].prediction == pytest.approx(530_000, rel=0.05)


@pytest.mark.parametrize("store_rows", [False, True])
def test_holdout_predictions_reproduce_reported_metrics(raw, store_rows):
    run = train(raw, store_rows=store_rows)
    recomputed = evaluate(run.test_predictions(), "selling_price").first()
    assert tuple(recomputed) == pytest.approx(astuple(run.metrics))


def test_scoring_requires_categorical_column_with_nonzero_coefficient(raw):
    with pytest.raises(Exception, match="owner"):
        train(raw).model.transform(raw.drop("owner"))


def test_high_cardinality_model_can_be_trained_saved_and_applied(
    spark, tmp_path, as_if_large
):
    df = spark.range(4000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 1500)) AS shop",
        "id * 2 + id % 11 AS price",
    )
    run = train(df, ColumnRoles("price", ("id",), ("shop",)), keyed_side("id"))
    run.model.save(spark, str(tmp_path))
    loaded = PriceModel.load(spark, str(tmp_path))
    assert isinstance(loaded.vocabulary, TableVocabulary)
    recomputed = evaluate(
        loaded.transform(df.filter(keyed_side("id") == "test")), "price"
    ).first()
    assert run.metrics.rmse == pytest.approx(recomputed.rmse)
    assert run.summary.evaluate(loaded, "test").rmse == pytest.approx(recomputed.rmse)


def test_fit_is_numerically_stable_for_large_mean_and_small_variance(spark):
    df = spark.range(1000).selectExpr("1e12 + id / 8 AS clock", "3e9 + id / 4 AS price")
    run = train(df, ColumnRoles("price", ("clock",)), F.expr(ALL_TRAIN), NO_PENALTY)
    assert run.model.coefficients == pytest.approx([2.0], rel=1e-12)


def test_trains_with_only_categorical_features(spark):
    df = spark.range(90).selectExpr("id < 60 AS cheap", "if(id < 60, 10, 25) AS price")
    model = train(
        df, ColumnRoles("price", (), ("cheap",)), F.expr(ALL_TRAIN), NO_PENALTY
    ).model
    assert (model.intercept, *model.coefficients) == pytest.approx((10, 15))


def test_decimal_features_are_parsed_from_strings(spark):
    df = spark.range(50).selectExpr(
        "if(id = 0, 'n/a', string(id / -4)) AS x", "string(id) AS y"
    )
    run = train(
        df, ColumnRoles("y", ("x",), required=("x",)), F.expr(ALL_TRAIN), NO_PENALTY
    )
    assert run.validation.issues == ["Column 'x' has 1 null values"]
    assert run.model.coefficients == pytest.approx([-4.0])
    assert run.model.transform(df).count() == 49


def test_single_row_gives_constant_model_and_no_test_metrics(spark):
    run = train(create_cars_df(spark, make_car()), side=F.expr(ALL_TRAIN))
    assert (run.model.intercept, set(run.model.coefficients)) == (500_000, {0})
    assert (run.metrics.row_count, run.metrics.rmse, run.train_metrics.rmse) == (
        0,
        None,
        0,
    )


def test_missing_categorical_column_is_reported_and_raises_only_in_strict_mode(raw):
    run = train(raw.drop("owner"))
    assert run.validation.issues == ["Missing columns: ['owner']"]
    assert run.model.fit.terms["owner_index"] == 0
    assert run.metrics.r2 > 0.9
    assert run.model.transform(raw.drop("owner")).count() == 600
    with pytest.raises(DataQualityError):
        train(raw.drop("owner"), strict=True)


def test_missing_critical_column_raises_with_column_name(raw):
    with pytest.raises(Exception, match="max_power"):
        train(raw.drop("max_power"))
