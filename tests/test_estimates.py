"""Check that approximate and randomized results stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from lotworth.operators.sketches import frequent_values
from lotworth.plans import monitoring, quality
from lotworth.plans.cleaning_sql import CLEAN_LISTINGS
from lotworth.plans.monitoring_sql import SCORED_BY_ALL_MODELS, RESIDUAL_REPORT
from lotworth.sources.tables import CAR_COLUMNS
from tests import markets
from tests.compare import run_sql


def assert_at_percentile(estimate, values, percentile):
    size = len(values)
    if not size:
        assert estimate is None
        return
    rank = percentile * size / 100
    tolerance = 0.001 * size + 1
    sorted_values = np.sort(values)
    min_rank = max(math.ceil(rank - tolerance), 1)
    max_rank = min(math.floor(rank + tolerance), size)
    assert (
        sorted_values[min_rank - 1] - 1e-6
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-6
    )


def test_numeric_quantiles(spark, market):
    cleaned = run_sql(market, CLEAN_LISTINGS)
    rows = quality.approx_numeric_quantiles(spark, market).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 49
    for name, percentile, count, estimate in rows:
        values = cleaned[name].drop_null().to_numpy()
        assert count == len(values)
        assert estimate is None or estimate in values
        assert_at_percentile(estimate, values, percentile)


def test_all_null_column_has_null_quantiles(spark, tmp_path):
    market = markets.write(tmp_path, car_listings=markets.make_listings(9, seats=None))
    rows = quality.approx_numeric_quantiles(spark, market).collect()
    assert [row[2:] for row in rows if row.column_name == "seats"] == [(0, None)] * 7


def test_error_quantiles(spark, market):
    query = f"SELECT model_id, abs(selling_price - prediction) e FROM {SCORED_BY_ALL_MODELS}"
    errors = run_sql(market, query).to_pandas()
    models = run_sql(market, "FROM price_models")
    rows = monitoring.approx_error_quantiles(spark, market).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 3 * models.num_rows
    for model_id, percentile, count, estimate in rows:
        model_errors = errors.e[errors.model_id == model_id]
        assert count == len(model_errors)
        assert_at_percentile(estimate, model_errors, percentile)


def test_distinct_counts(spark, market):
    listings = run_sql(market, "FROM car_listings")
    rows = quality.approx_distinct_counts(spark, market).collect()
    assert tuple(row.column_name for row in rows) == CAR_COLUMNS
    for name, count, estimate in rows:
        values = listings[name].drop_null()
        assert count == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.03)


def test_frequent_names(spark, market):
    counts = Counter(
        run_sql(market, "FROM car_listings")["car_name"].drop_null().to_pylist()
    )
    total = counts.total()
    rows = quality.frequent_car_names(spark, market).collect()
    assert {row.car_name for row in rows} >= {
        n for n in counts if counts[n] >= 0.005 * total
    }
    for name, estimate, total_rows in rows:
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total
        assert total_rows == total


def test_finds_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 150 = 1 THEN '' ELSE string(id) END AS name"
    rows = frequent_values(
        spark.range(600_000).selectExpr(name_expr), "name", 0.005
    ).collect()
    assert {row.name: row.count_estimate for row in rows} == pytest.approx(
        {"hot": 200_000, "": 4_000}, abs=300
    )


def test_bootstrap_rmse(spark, market):
    squared_errors = run_sql(market, RESIDUAL_REPORT)["error"].to_numpy() ** 2
    size = len(squared_errors)
    rows = sorted(monitoring.bootstrap_rmse(spark, market).collect())
    assert [row.resample_no for row in rows] == list(range(1, 201))
    assert rows == sorted(monitoring.bootstrap_rmse(spark, market).collect())
    assert all(abs(row.row_count - size) <= 6 * size**0.5 for row in rows)
    if not size:
        assert {row.rmse for row in rows} == {None}
        return
    resampled_mse = np.array([row.rmse**2 for row in rows])
    std_error = squared_errors.std() / size**0.5
    assert resampled_mse.mean() == pytest.approx(
        squared_errors.mean(), abs=std_error / 2
    )
    assert resampled_mse.std() == pytest.approx(std_error, rel=0.25)
