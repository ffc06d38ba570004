"""Tests for valid but extreme input values. All data is synthetic."""

import random

import numpy as np
import pytest

from lotworth import ColumnRoles, DataQualityError, keyed_side, train
from lotworth.plans import cleaning, fits, holdout
from lotworth.streaming.listings import stream_refit_model
from tests import markets
from tests.brute_force import featurize_listings, fit, objective, rmse


def market_with_huge_prices(folder, predicate):
    """Write a dataset where matching listings cost 2e9 plus a small year term and noise below 20."""
    rng = random.Random(0)
    rows = markets.make_listings(3000)
    for row in filter(predicate, rows):
        row["selling_price"] = 2_000_000_000 + row["year"] - 2000 + rng.randrange(20)
    market = markets.write(folder, car_listings=rows)
    return market, featurize_listings(market)


def test_streaming_refit_minimizes_objective_on_huge_prices(spark, tmp_path):
    market, rows = market_with_huge_prices(tmp_path, lambda row: True)
    actual = stream_refit_model(spark, market).first().objective
    assert actual == pytest.approx(objective(fit(rows), rows), rel=1e-5)


def test_fit_preserves_precision_for_small_group_with_huge_prices(spark, tmp_path):
    market, rows = market_with_huge_prices(tmp_path, lambda row: row["fuel"] == "Gas")
    gas_rows = rows[rows.fuel == "Gas"]
    expected = rmse(
        fit(gas_rows[gas_rows.bucket < 80]), gas_rows[gas_rows.bucket >= 80]
    )
    rmse_by_fuel = {
        row.fuel: row.rmse for row in fits.fit_per_fuel(spark, market).collect()
    }
    assert rmse_by_fuel["Gas"] == pytest.approx(expected, rel=1e-5)


def test_backtest_preserves_precision_for_early_months_with_huge_prices(
    spark, tmp_path
):
    market, rows = market_with_huge_prices(
        tmp_path, lambda row: row["listed_at"].month <= 2
    )
    extra_rows = [
        {**row, "listing_id": -1 - row["listing_id"]}
        for row in markets.make_listings(3000)
    ]
    markets.append(
        market,
        "car_listings",
        [row for row in extra_rows if row["listed_at"].month > 2],
    )
    rows = featurize_listings(market)
    months = np.array([ts.month for ts in rows.listed_at])
    february = min(holdout.monthly_backtest(spark, market).collect())
    assert february.rmse == pytest.approx(
        rmse(fit(rows[months == 1]), rows[months == 2]), rel=1e-5
    )


def test_all_cleaning_jobs_treat_double_overflow_as_unparseable(spark, tmp_path):
    market = markets.write(
        tmp_path, car_listings=[markets.make_car(listing_id=1, mileage="9" * 400)]
    )
    assert cleaning.parse_unit_numbers(spark, market).first().mileage is None
    formats_df = cleaning.unit_text_forms(spark, market).filter(
        "column_name = 'mileage'"
    )
    assert formats_df.collect() == [("mileage", "#", 1, 0, None, None)]
    assert cleaning.clean_listings(spark, market).count() == 0
    assert cleaning.dropped_listings(spark, market).first().unreadable_columns == [
        "mileage"
    ]


@pytest.mark.parametrize("job", [holdout.holdout_metrics, fits.fit_least_squares])
def test_overflow_when_squaring_raises_with_column_name(spark, tmp_path, job):
    rows = [
        *markets.make_listings(100),
        markets.make_car(listing_id=100, mileage="9" * 160),
    ]
    with pytest.raises(DataQualityError, match=r"\['mileage'\]"):
        job(spark, markets.write(tmp_path, car_listings=rows))


def test_column_names_do_not_collide_with_aggregate_aliases(spark):
    names = ("products", "sums", "nulls", "row_count")
    df = spark.range(200).selectExpr(
        "id", "2 * id AS y", *[f"id % 2 AS {n}" for n in names]
    )
    run = train(df, ColumnRoles("y", ("id",), names, required=names), keyed_side("id"))
    assert run.metrics.r2 == pytest.approx(1, abs=1e-3)
