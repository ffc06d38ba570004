"""Test jobs against hand-calculated results for a small synthetic dataset."""

from datetime import date

import pytest

from lotworth.plans import cleaning, ingest, monitoring, quality, scoring, uploads
from lotworth.streaming.listings import stream_upsert_listings
from lotworth.streaming.requests import stream_daily_validation
from tests import markets
from tests.compare import assert_same_rows
from tests.markets import HEADER, timestamp_at, make_car, csv_line


def model(model_id, day, intercept):
    """Build a model record that predicts intercept - km_driven, plus 10 for non-diesel cars."""
    weights = [0.0, -1.0, 0.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0, 0.0]
    fields = {
        "intercept": intercept,
        "coefficients": weights,
        "fuel_labels": ["Diesel"],
    }
    return markets.model(model_id, timestamp_at(days=day), **fields)


def make_change(change_id, listing_id, change_type, day, **overrides):
    fields = {
        "change_type": change_type,
        "changed_at": timestamp_at(days=day),
        "received_at": timestamp_at(),
    }
    return make_car(change_id=change_id, listing_id=listing_id, **fields, **overrides)


def make_upload(upload_id, dealer_id, day, *lines):
    fields = {
        "uploaded_at": timestamp_at(days=day),
        "csv_text": "\r\n".join(lines) or None,
    }
    return {"upload_id": upload_id, "dealer_id": dealer_id, **fields}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write the test tables. Model 3, the latest, predicts 440,000 for the default car (60,000 km)."""
    january_end = timestamp_at(days=31, microseconds=-1)
    line = csv_line(make_car())
    return markets.write(
        tmp_path_factory.mktemp("examples"),
        price_models=[
            model(9, 5, 400_000.0),
            model(2, 10, 1.0),
            model(3, 10, 500_000.0),
        ],
        car_listings=[
            make_car(listing_id=1, listed_at=january_end),
            make_car(
                listing_id=2,
                listed_at=january_end,
                selling_price=380_000,
                engine="1,142 CC",
            ),
            make_car(listing_id=3, listed_at=january_end, selling_price=440_000),
            make_car(
                listing_id=4,
                listed_at=january_end,
                selling_price=440_000,
                engine="998 CC",
            ),
            make_car(
                listing_id=5,
                car_name=None,
                km_driven=500_011,
                selling_price=9,
                fuel=None,
            ),
            make_car(listing_id=6, listed_at=january_end, engine="CC"),
            make_car(listing_id=7, listed_at=timestamp_at(days=31), seats=None),
        ],
        listing_changes=[
            make_change(11, 1, "update", 1, seats=2),
            *[make_change(10, 1, "update", 1, seats=3)] * 2,
            make_change(13, 2, "delete", 1),
            make_change(12, 2, "update", 2, seats=4),
            make_change(14, 3, "delete", 1),
            make_change(15, 4, "update", 1, engine=None),
            make_change(16, 8, "update", 1, seats=8),
            make_change(17, 9, "delete", 1),
        ],
        price_requests=[
            make_car(
                request_id=1,
                requested_at=timestamp_at(days=4),
                asking_price=float("nan"),
            ),
            *[
                make_car(
                    request_id=2,
                    requested_at=timestamp_at(days=5),
                    km_driven=100_000,
                    fuel="Gas",
                )
            ]
            * 2,
            make_car(request_id=3, requested_at=timestamp_at(days=10)),
            make_car(request_id=4, requested_at=timestamp_at(days=10), engine="CC"),
            make_car(request_id=5, seats=None),
        ],
        dealer_uploads=[
            make_upload(
                2,
                1,
                1,
                f"﻿{HEADER},seats",
                f"{line},many",
                " ",
                csv_line(make_car(fuel=None)),
            ),
            make_upload(
                1, 1, 1, HEADER, csv_line(make_car(selling_price="3000000000"))
            ),
            make_upload(3, 1, 2, HEADER.replace("year", "Year"), line),
            make_upload(4, 2, 1, HEADER, line),
            make_upload(5, 2, 2, "", HEADER),
            make_upload(6, 3, 1),
        ],
        listing_csv_lines=markets.make_export_rows(
            {
                1: [
                    line,
                    " ",
                    '"a,b",x',
                    f"{line},",
                    csv_line(make_car(km_driven=" 7", seats="5.0")),
                ]
            }
        ),
    )


def test_upload_issues(spark, market):
    assert sorted(uploads.validate_uploads(spark, market).collect()) == [
        (1, 1, []),
        (2, 2, ["Column 'fuel' has 1 null values"]),
        (3, 1, ["Missing columns: ['year']"]),
        (4, 1, []),
        (5, 0, ["DataFrame is empty"]),
        (6, 0, ["DataFrame is empty"]),
    ]


def test_schema_check_ignores_byte_order_mark_and_duplicate_column(spark, market):
    assert set(uploads.upload_schema_conformity(spark, market).collect()) == {
        (1, "selling_price", "type_mismatch", "bigint"),
        (3, "year", "missing", None),
        (3, "Year", "unexpected", None),
    }


def test_upload_id_breaks_ties_and_header_only_upload_clears_stock(spark, market):
    stock_df = uploads.replace_dealer_stock(spark, market)
    rows = stock_df.select(
        "dealer_id", "upload_id", "row_no", "fuel", "seats"
    ).collect()
    assert sorted(rows) == [(1, 2, 1, "Diesel", 5), (1, 2, 2, None, 5)]


def test_error_by_dealer(spark, market):
    rmse = ((60_000**2 + 59_990**2) / 2) ** 0.5
    assert_same_rows(
        monitoring.error_by_dealer(spark, market), [(1, 2, 59_995.0, rmse, None)]
    )


def test_malformed_lines(spark, market):
    assert sorted(
        ingest.malformed_csv_lines(spark, market).drop("line_text").collect()
    ) == [
        (1, 4, "too_few_fields", 2, ["year"]),
        (1, 5, "too_many_fields", 13, []),
        (1, 6, "bad_integer", 12, ["km_driven", "seats"]),
    ]


@pytest.mark.parametrize(
    ("job", "unclean"),
    [
        (ingest.merge_listing_changes, {(4, 5, 15), (6, 5, None)}),
        (stream_upsert_listings, set()),
    ],
)
def test_change_id_breaks_ties_and_later_update_restores_deleted_listing(
    spark, market, job, unclean
):
    merged_df = job(spark, market).select("listing_id", "seats", "change_id")
    clean_rows = {(1, 2, 11), (2, 4, 12), (5, 5, None), (7, None, None), (8, 8, 16)}
    assert_same_rows(merged_df, clean_rows | unclean)


def test_scoring_uses_model_as_of_request_time_if_available(spark, market):
    assert sorted(scoring.score_requests_as_of(spark, market).collect()) == [
        (1, None, "no_model", None),
        (2, 9, "scored", 300_010),
        (3, 3, "scored", 440_000),
        (4, 3, "incomplete", None),
        (5, None, "no_model", None),
    ]


def test_explain_predictions(spark, market):
    # The five complete listings average 148,002.2 km, and one of them is non-diesel.
    contributions = [0.0, 48_002.2, 0.0, 0.0, 0.0, 0.0, 8.0, 0.0, 0.0, 0.0]
    explanation_df = scoring.explain_predictions(spark, market).filter("request_id = 2")
    assert_same_rows(explanation_df, [(2, 400_010.0, 351_999.8, contributions)])


def test_feature_drift(spark, market):
    # All five requests are at or below 100,000 km, but only five of the six listings are.
    drift_df = quality.request_feature_drift(spark, market).filter(
        "feature IN ('km_driven', 'seats')"
    )
    assert_same_rows(
        drift_df,
        [
            ("km_driven", 6, 800_011 / 6, 5, 68_000.0, 1 / 6),
            ("seats", 5, 5.0, 4, 5.0, 0.0),
        ],
    )


def test_category_drift(spark, market):
    fuel_drift_df = quality.request_category_drift(spark, market).filter(
        "column_name = 'fuel'"
    )
    assert_same_rows(
        fuel_drift_df.select(
            "category",
            "listing_count",
            "request_count",
            "listing_share",
            "request_share",
        ),
        [
            ("Diesel", 5, 4, 5 / 6, 0.8),
            (None, 1, 0, 1 / 6, 0.0),
            ("Gas", 0, 1, 0.0, 0.2),
        ],
    )


def test_unit_text_formats(spark, market):
    assert set(cleaning.unit_text_forms(spark, market).collect()) == {
        ("engine", "# CC", 5, 5, 998, 1200),
        ("engine", "#,# CC", 1, 1, 1, 1),
        ("engine", "CC", 1, 0, None, None),
        ("mileage", "#.# kmpl", 7, 7, 19.5, 19.5),
        ("max_power", "# bhp", 7, 7, 80, 80),
    }


def test_monthly_data_quality(spark, market):
    assert set(cleaning.monthly_data_quality(spark, market).collect()) == {
        (date(2025, 1, 1), "Private", 5, 1, 0, 0, 0.8),
        (date(2025, 2, 1), "Private", 1, 0, 1, 0, 0.0),
        (None, "Private", 1, 0, 0, 1, 1.0),
    }


def test_prediction_just_below_zero_falls_in_a_negative_band(spark, market):
    assert_same_rows(
        monitoring.calibration_by_price_band(spark, market),
        [
            (-100_000, 1, -1.0, 9.0, 10.0),
            (400_000, 4, 440_000.0, 440_000.0, 60_000 / 2**0.5),
        ],
    )


def test_equal_errors_are_ranked_by_id(spark, market):
    assert sorted(monitoring.worst_errors_per_car_name(spark, market).collect()) == [
        ("Corvid Wren", 1, 1, 500_000, 440_000, 60_000),
        ("Corvid Wren", 2, 2, 380_000, 440_000, 60_000),
        ("Corvid Wren", 3, 3, 440_000, 440_000, 0),
    ]


def test_daily_validation_counts_include_duplicate_requests(spark, market):
    rows = stream_daily_validation(spark, market).collect()
    assert len(rows) == 4 * 11
    assert {row for row in rows if row.null_count or row.unreadable_count} == {
        (date(2025, 1, 5), "asking_price", 1, 0, 1),
        (date(2025, 1, 6), "asking_price", 2, 2, 0),
        (date(2025, 1, 11), "asking_price", 2, 2, 0),
        (date(2025, 1, 11), "engine", 2, 0, 1),
        (None, "asking_price", 1, 1, 0),
        (None, "seats", 1, 1, 0),
    }
