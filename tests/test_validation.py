import pytest

from lotworth import CAR_ROLES, DataQualityError, clean, summarize, validate
from lotworth.operators.validation import check_columns
from lotworth.plans.holdout import holdout_metrics
from lotworth.plans.quality import request_column_checks, validation_issues
from lotworth.sources.tables import create_small_df
from tests.compare import to_tuples, run_sql
from tests.markets import make_car, create_cars_df


def test_complete_rows_have_no_issues(spark):
    cleaned_df = clean(
        create_cars_df(spark, make_car(), make_car(car_name=None, fuel=""))
    )
    assert validate(cleaned_df).as_dict() == {"total_rows": 2, "issues": []}


def test_empty_dataframe_suppresses_other_issues(spark):
    assert validate(create_cars_df(spark).drop("fuel")).as_dict() == {
        "total_rows": 0,
        "issues": ["DataFrame is empty"],
    }


def test_missing_columns_are_reported_first_without_null_counts(spark):
    raw_df = create_cars_df(
        spark, make_car(seats=None), make_car(seats=None, owner=None)
    ).drop("transmission", "fuel")
    result = validate(clean(raw_df))
    assert result.issues == [
        "Missing columns: ['fuel', 'transmission']",
        "Column 'owner' has 1 null values",
        "Column 'seats' has 2 null values",
    ]
    assert summarize(raw_df).validation == result


def write_market_without_columns(spark, folder, *columns):
    raw_df = create_cars_df(spark, make_car(), make_car(owner=None)).selectExpr(
        "1L AS listing_id", "*"
    )
    raw_df.drop(*columns).write.parquet(f"{folder}/car_listings.parquet")
    return str(folder)


@pytest.mark.parametrize("absent", [["fuel", "seats"], ["engine"]])
def test_validation_job_reports_columns_missing_from_stored_listings(
    spark, tmp_path, absent
):
    issues_df = validation_issues(
        spark, write_market_without_columns(spark, tmp_path, *absent)
    )
    assert issues_df.first() == (
        2,
        [f"Missing columns: {absent}", "Column 'owner' has 1 null values"],
    )


def test_training_jobs_detect_missing_columns(spark, tmp_path, caplog):
    holdout_metrics(spark, write_market_without_columns(spark, tmp_path / "a", "fuel"))
    assert "Missing columns: ['fuel']" in caplog.text
    with pytest.raises(DataQualityError, match="engine"):
        holdout_metrics(
            spark, write_market_without_columns(spark, tmp_path / "b", "engine")
        )


def test_issues_log_warnings_and_raise_only_in_strict_mode(spark, caplog):
    result = validate(create_cars_df(spark, make_car(seats=None)), CAR_ROLES).report()
    assert "Column 'seats' has 1 null values" in caplog.text
    with pytest.raises(DataQualityError, match="seats"):
        result.report(strict=True)


def test_column_checks_distinguish_nulls_nans_and_type_mismatches(spark):
    rows = [(1, 1.0, "a"), (2, float("nan"), None), (3, None, "c")]
    df = create_small_df(spark, rows, "id int, price double, year string")
    expected_types = {"id": "int", "price": "double", "year": "int", "seats": "int"}
    assert check_columns(df, expected_types).collect() == [
        ("id", "int", "int", 3, 0, 0, "ok"),
        ("price", "double", "double", 3, 1, 1, "has_gaps"),
        ("year", "int", "string", 3, 1, 0, "type_mismatch"),
        ("seats", "int", None, 3, None, None, "missing"),
    ]


def test_request_files_are_validated_per_column(spark, market):
    checks = {
        row.column_name: row for row in request_column_checks(spark, market).collect()
    }
    count_exprs = "count(*), count(*) - count(asking_price), count(*) FILTER (isnan(asking_price))"
    assert [checks["asking_price"][3:6]] == to_tuples(
        run_sql(market, f"SELECT {count_exprs} FROM price_requests")
    )
    assert len(checks) == 15
    assert all(row.found_type == row.expected_type for row in checks.values())
